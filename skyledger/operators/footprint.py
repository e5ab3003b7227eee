"""Time ranges covered by a delivery, used as predicates to prune scans of stored tables."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_micros

from skyledger.functions.clock import HOUR, to_micros, slot
from skyledger.functions.logic import any_of
from skyledger.operators.filters import drop_null_timestamps

MAX_RANGES = 8


@dataclass(frozen=True)
class Footprint:
    """A small set of inclusive ranges, in epoch microseconds, that together cover every event in a delivery."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, events: DataFrame) -> "Footprint":
        """Collect the distinct event hours to the driver and split them into ranges at the largest gaps."""
        hours = sorted(
            hour
            for (hour,) in drop_null_timestamps(events)
            .select(slot("ts", HOUR))
            .distinct()
            .collect()
        )
        if not hours:
            return cls(())
        gaps = sorted(
            (gap for gap in pairwise(hours) if gap[1] - gap[0] > 1),
            key=lambda gap: gap[0] - gap[1],
        )
        boundaries = [
            hours[0],
            *(hour for gap in sorted(gaps[: MAX_RANGES - 1]) for hour in gap),
            hours[-1],
        ]
        hour_us = to_micros(HOUR)
        return cls(
            tuple(
                (first * hour_us, (last + 1) * hour_us - 1)
                for first, last in zip(boundaries[::2], boundaries[1::2])
            )
        )

    def widened(
        self, earlier: timedelta = timedelta(), later: timedelta = timedelta()
    ) -> "Footprint":
        return Footprint(
            tuple(
                (low - to_micros(earlier), high + to_micros(later))
                for low, high in self.ranges
            )
        )

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Build a predicate for closed intervals that overlap any range. A null end means the interval is open-ended."""
        start = col(start_col)
        end = col(end_col)
        is_open_ended = isnull(end_col)
        return any_of(
            (start <= high) & ((end >= low) | is_open_ended)
            for low, high in self._bounds()
        )

    def contains(self, ts: str = "ts") -> Column:
        return any_of(col(ts).between(low, high) for low, high in self._bounds())

    def contains_month(self, month_col: str) -> Column:
        """Build a predicate for month keys whose month overlaps any range."""
        month_bounds = np.array(self.ranges, "datetime64[us]").astype("datetime64[M]")
        key_ranges = {
            tuple(str(month).replace("-", "_") for month in bounds)
            for bounds in month_bounds
        }
        return any_of(
            col(month_col).between(*key_range) for key_range in sorted(key_ranges)
        )

    def _bounds(self) -> list[tuple[Column, Column]]:
        return [
            (timestamp_micros(lit(low)), timestamp_micros(lit(high)))
            for low, high in self.ranges
        ]
