"""Generate small raw tables of edge cases. All data is synthetic, and much of it is deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.instrument import CAMERAS, STAGES
from skyledger.sources.archive import SCHEMAS

_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}

# Month, range and night boundaries, a DST gap in the session time zone, and timestamps from faulty clocks.
ANCHOR_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31T23:59:50",
        "2000-01-01",
        "2024-09-08T00:30",
        "2024-10-01",
        "2024-11-01",
        "2024-11-18",
        "2024-11-18T12:00",
        "2024-11-20",
        "2024-12-01",
        "2025-01-01",
        "2025-01-15",
    )
]
HOT_KEY_TIMESTAMP = datetime(2024, 11, 18, 0, 5)
MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '"text"',
    "7",
    "link down",
    '{"state": 2',
    '{"state": 2} x',
    "{'state': 2}",
]
MESSAGES = [
    "",
    "loop lost",
    "LOOP-lost; Loop",
    "looping, lost",
    'say "hi"\n\\ λ',
    "ok",
    "lost\nloop",
    None,
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.85 else self.pick(*alternatives)

    def instant(self) -> datetime:
        if self.random.random() < 0.2:
            return HOT_KEY_TIMESTAMP
        seconds = self.pick(
            0,
            0,
            3,
            10,
            60,
            600,
            900,
            1800,
            -10,
            -1800,
            self.random.randrange(-4000, 4000),
        )
        return self.pick(*ANCHOR_TIMESTAMPS) + timedelta(
            seconds=seconds, microseconds=self.pick(0, 0, 0, 1, -1, 900_000)
        )

    def payload(self, **fields: str) -> str | None:
        members = [
            (self.mostly(key, key, key.upper()), self.mostly(value, value, "null"))
            for key, value in fields.items()
        ]
        self.random.shuffle(members)
        colon, comma = self.pick((": ", ", "), (":", ","), (" :\n", " ,\t"))
        return self.mostly(
            "{" + comma.join(f'"{key}"{colon}{value}' for key, value in members) + "}",
            *MALFORMED_PAYLOADS,
        )

    def status(self) -> str | None:
        return self.payload(
            observing=self.pick("true", "true", "true", '"true"', "false", '"True"'),
            obsName=self.pick('"A"', '"A"', '"\\u0041"', '"a"', '"B "', '""'),
            observer=self.pick('"ann"', '"ann"', '"bö"', '""'),
        )

    def camera(self) -> str | None:
        return self.payload(
            exptime=self.pick(
                "1.50", "1.5", "0.00001", '"30"', "1e-3", "1e999", '"fast"', "0"
            ),
            emGain=self.pick("1", "100", "100.0", "-3"),
            adcSpeed=self.pick("10", '" 10"', "true"),
            shutter=self.pick(
                '{"state": 1}',
                '{"state": "1"}',
                '{"state": 0}',
                '{"state": 1.0}',
                '"open"',
            ),
            roi=self.pick(
                '{"h": 64, "w": 32}',
                '{"w": "8", "h": 8}',
                '{"h": 1234567890, "w": 1}',
                '{"h": 4}',
            ),
            cooler='{"state": 3, "deep": {"er": [1, {"h": 2}]}}',
        )

    def telemetry(self) -> tuple:
        seeing = self.pick(
            "0.5", "0.50", "0.7", '"0.9"', "4", "-1", '"nan"', "0", "6e-1", '"1d"'
        )
        device, ec, msg = self.pick(
            ("observers", "telem_observer", self.status()),
            (
                "holoop",
                self.pick("telem_loopgain", "other"),
                self.payload(state=self.pick("0", "1", "2", '"2"')),
            ),
            ("tcsi", "telem_telsee", self.payload(dimm_fwhm_corr=seeing)),
            (self.pick(*CAMERAS), "telem_stdcam", self.camera()),
            (
                self.pick("fwsci1", *STAGES),
                "telem_stage",
                self.payload(presetName=self.pick('"r"', '"é"', '""')),
            ),
            ("rack", "telem_heat", self.payload(state="2", celsius="41.5")),
        )
        return (
            self.mostly(self.instant(), self.instant(), None),
            self.mostly(device, None, device.upper(), f"{device} ", "λ" * 50, "d" * 51),
            msg,
            self.mostly(ec, None, ec.upper(), "😀" * 20, "e" * 21),
        )

    def log_row(self) -> tuple:
        message = json.dumps(self.pick(*MESSAGES), ensure_ascii=self.pick(True, False))
        return (
            self.mostly(self.instant(), self.instant(), None),
            self.mostly("desk", "aft", None, 'a "b"\\', "λ" * 50, "d" * 51),
            self.mostly("user_log", None, "USER_LOG", "alarm"),
            self.payload(
                message=self.mostly(message, '"\\u006coop lost"', "1.50"),
                author='"lost loop"',
            ),
        )

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:3] * 40
        self.random.shuffle(rows)
        return rows

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        arrival_times = [
            self.pick(*ANCHOR_TIMESTAMPS[3:], datetime(2025, 3, 9)) for _ in range(80)
        ]
        return self.repeated(
            [
                (batch_id := self.random.randrange(80), arrival_times[batch_id], *row)
                for row in rows
            ]
        )

    def line(self) -> str:
        ts, device, msg, ec = self.telemetry()
        iso_ts = ts and ts.isoformat() + self.pick("Z", "+00:00", "-03:00")
        raw_ts = self.mostly(
            iso_ts,
            "2024-11-31T02:00:00Z",
            "2024-11-18T02:00:00",
            "2024-11-18T02:00:00.1234567Z",
            5,
        )
        fields = {
            "ts": json.dumps(raw_ts),
            "device": json.dumps(device),
            "ec": json.dumps(ec),
        }
        text = self.payload(**fields, msg=msg or "null", hop="1") or "  "
        return text.replace("\n", "\r")

    def session(self, pid: int, sampled_at: datetime) -> tuple:
        age = timedelta(seconds=self.pick(0, 60, 60.000001, 500))
        return (
            pid,
            self.pick(
                "SELECT 1",
                " select\t22\n",
                "SELECT É",
                "",
                "<insufficient privilege>",
                None,
            ),
            self.pick("active", "idle in transaction", "idle", "IDLE", None),
            self.pick(sampled_at - age, ANCHOR_TIMESTAMPS[1], None),
            sampled_at,
            3,
        )

    def counters(self, table_name: str, sampled_at: datetime) -> tuple:
        return (
            "public",
            table_name,
            self.pick(0, 3, 3, 7),
            self.pick(0, 10, 2**62 + 1),
            self.pick(None, 5),
            sampled_at,
        )


def make_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _RowGenerator(seed)
    telemetry_rows = [generator.telemetry() for _ in range(2400)]
    log_rows = [generator.log_row() for _ in range(600)]
    snapshot_times = sorted({generator.instant() for _ in range(25)})
    partitions_by_parent = {
        "telem_partition": ("telem", (10, 11, 12)),
        "user_log_partition": ("user_log", (11, 12)),
        "test_telem_partition": ("partition", (8, 9, 11)),
    }
    return {
        "telem": generator.repeated(telemetry_rows[:2200]),
        "telem_sensors": telemetry_rows[1000:],
        "user_log": generator.repeated(log_rows[:480]),
        "active_observing": generator.repeated(
            [
                (generator.mostly(generator.instant(), None), generator.status())
                for _ in range(150)
            ]
        ),
        "telem_resend": generator.delivered(telemetry_rows[2050:]),
        "user_log_resend": generator.delivered(log_rows[400:]),
        "telem_lines": [
            *generator.repeated(
                [
                    (name, generator.line())
                    for name in ("relay.jsonl", "a/b c+%41=.txt", "") * 100
                ]
            ),
            ("blank.jsonl", " "),
        ],
        "db_activity": generator.repeated(
            [generator.session(pid, ts) for pid in range(8) for ts in snapshot_times]
        ),
        "table_stats": generator.repeated(
            [
                generator.counters(name, ts)
                for name in ("t", "T", "")
                for ts in snapshot_times
            ]
        ),
        "partition_catalog": [
            (f"{prefix}_2024_{month:02d}", parent, date(2024, month, 1))
            for parent, (prefix, months) in partitions_by_parent.items()
            for month in months
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all raw tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            [
                (name, _ARROW_TYPES[data_type])
                for name, data_type in map(str.split, schema.split(","))
            ]
        )
        records = [
            dict(zip(arrow_schema.names, row)) for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
