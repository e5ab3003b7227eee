"""Extract settings from device payloads in wide format (sparse columns) or long format (one row per value)."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from skyledger.functions.payload import with_fields
from skyledger.instrument import SETTINGS, Setting
from skyledger.operators.filters import (
    drop_null_timestamps,
    filter_allowlist,
    filter_any_not_null,
    is_allowlisted,
)


def _field_alias(path: str) -> str:
    return f"_field_{path.replace('.', '__')}"


def _field_paths(settings: Sequence[Setting]) -> dict[str, str]:
    return {_field_alias(path): path for setting in settings for path in setting.paths}


@cache
def _setting_expressions(*settings: Setting) -> dict[str, Column]:
    emitter_filters = {
        emitter: is_allowlisted([emitter])
        for emitter in {setting.emitter for setting in settings}
    }

    def build_value_expr(setting: Setting) -> Column:
        value, *remaining_fields = (col(_field_alias(path)) for path in setting.paths)
        for field in remaining_fields:
            value = concat(value, lit("x"), field)
        return when(emitter_filters[setting.emitter], value)

    return {setting.name: build_value_expr(setting) for setting in settings}


def _extract_emitter_fields(
    telemetry: DataFrame, settings: Sequence[Setting]
) -> DataFrame:
    emitter_events = filter_allowlist(
        drop_null_timestamps(telemetry), [setting.emitter for setting in settings]
    )
    return with_fields(emitter_events, _field_paths(settings))


def widen(
    telemetry: DataFrame,
    settings: Sequence[Setting] = SETTINGS,
    drop_invalid: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one sparse row per event with ``ts``, the ``keep`` columns and a string column per setting.

    Values are not forward-filled. Payloads from unrelated emitters are parsed only when ``drop_invalid``
    is set, in order to drop malformed ones.
    """
    relevant_payload = when(
        is_allowlisted(setting.emitter for setting in settings), col("msg")
    )
    parsed = with_fields(
        telemetry,
        _field_paths(settings),
        "msg" if drop_invalid else relevant_payload,
        (),
        drop_invalid,
    )
    return parsed.select(
        "ts",
        *keep,
        *(expr.alias(name) for name, expr in _setting_expressions(*settings).items()),
    )


def setting_rows(
    telemetry: DataFrame, settings: Sequence[Setting] = SETTINGS
) -> DataFrame:
    """Return the rows of ``widen`` that have a non-null timestamp and at least one non-null setting."""
    exprs = _setting_expressions(*settings)
    wide_df = _extract_emitter_fields(telemetry, settings).select(
        "ts", *(exprs[name].alias(name) for name in exprs)
    )
    return filter_any_not_null(wide_df, list(exprs))


def setting_reports(
    telemetry: DataFrame, settings: Sequence[Setting] = SETTINGS
) -> DataFrame:
    """Return settings in long format (``setting``, ``ts``, ``setting_value``), without null timestamps or values."""
    exprs = _setting_expressions(*settings)
    by_device: dict[str, list[Column]] = {}
    for setting in settings:
        setting_struct = struct(
            lit(setting.name).alias("setting"),
            exprs[setting.name].alias("setting_value"),
        )
        by_device.setdefault(setting.device, []).append(setting_struct)
    device_settings = coalesce(
        *(when(col("device") == name, array(*by_device[name])) for name in by_device)
    )
    long_df = _extract_emitter_fields(telemetry, settings).select(
        "ts", inline(device_settings)
    )
    return long_df.filter(isnotnull("setting_value")).select(
        "setting", "ts", "setting_value"
    )
