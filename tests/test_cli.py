"""Tests for the command-line interface. The relay record is synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from skyledger import cli, operations
from skyledger.plans.catalog import discover_jobs
from skyledger.tables.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, web_ui: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    jobs = dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())
    assert list(jobs) == list(discover_jobs()) and all(
        description.endswith(".") for description in jobs.values()
    )


def test_run_writes_result_and_fails_if_output_exists(
    spark, sample_dir, tmp_path, session
):
    output = str(tmp_path / "result")
    command = ["run", "allowlist_coverage", "--data", sample_dir, "--output", output]
    cli.main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    assert_same_rows(
        spark.read.parquet(output),
        discover_jobs()["allowlist_coverage"](spark, sample_dir),
    )


def test_commands_share_warehouse_and_are_idempotent(
    spark, sample_dir, tmp_path, session
):
    warehouse, relays, log, output = (
        tmp_path / name for name in ("warehouse", "relays", "log", "reports")
    )

    def run_twice(command: str) -> dict[str, int]:
        inventories = []
        for _ in range(2):
            cli.main([*command.split(), "--warehouse", str(warehouse)])
            inventories.append(
                collect_rows(
                    operations.build_inventory(Warehouse(spark, str(warehouse)))
                )
            )
        assert_same_rows(*inventories)
        return {
            month: n_rows
            for table, month, n_rows, *_ in inventories[0]
            if table == "telem_partition"
        }

    backfill_counts = run_twice(
        f"backfill --data {sample_dir} --since 2024-10-01 --until 2025-01-01"
    )
    assert sorted(backfill_counts) == ["2024_10", "2024_11", "2024_12"] and all(
        backfill_counts.values()
    )
    route_counts = run_twice(f"route --data {sample_dir}")
    assert route_counts["2024_11"] > backfill_counts["2024_11"]

    log.mkdir()
    relays.mkdir()
    (relays / "new.jsonl").write_text(
        json.dumps({"ts": "2024-11-18T00:00:00Z", "device": "observers", "msg": {}})
    )
    serve_counts = run_twice(f"serve --relays {relays} --user-log {log} --once")
    assert serve_counts == route_counts | {"2024_11": route_counts["2024_11"] + 1}
    assert run_twice("compact --as-of 2024-12-15") == serve_counts

    paths_before = sorted(warehouse.rglob("*"))
    run_twice(
        f"report --since 2024-11-01 --until 2024-11-30T23:59:59.999999 --output {output}"
    )
    files = sorted(output.glob("telemetry_report/generation=*/*.parquet"))
    timestamps = [
        ts for file in files for ts in pq.ParquetFile(file).read()["ts_utc"].to_pylist()
    ]
    assert (
        timestamps == sorted(timestamps) and len(timestamps) == serve_counts["2024_11"]
    )
    assert sorted(warehouse.rglob("*")) == paths_before
    assert sorted(run_twice("roll --as-of 2024-12-15")) == [
        "2024_11",
        "2024_12",
        "2025_01",
    ]
