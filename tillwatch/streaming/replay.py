"""Replay archived rows through a streaming job in their original arrival order.

Part boundaries are independent of the cluster configuration.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import MICROS_PER_SECOND
from tillwatch.functions.columns import floor_div
from tillwatch.operators.ordering import with_row_number
from tillwatch.scratch import scratch_folder
from tillwatch.sources.feed import EARLIEST, SegmentLog
from tillwatch.sources.tables import ROWS_PER_BATCH

# Enough parts to stop a job midway and verify that it resumes.
MIN_PARTS = 3


class Replay:
    """Stages an archive in parts for incremental delivery, with a scratch directory for the job's output."""

    def __init__(self, archive: DataFrame, part_number: Column) -> None:
        self.folder = scratch_folder(archive.sparkSession, "replay")
        self.checkpoint = f"{self.folder}/checkpoint"
        self._feed = SegmentLog(
            archive.sparkSession,
            f"{self.folder}/feed",
            archive.drop("_arrival_no").schema,
        )
        self._pending = self._feed.stage(archive, part_number)

    @classmethod
    def by_period(cls, archive: DataFrame, period_seconds: int) -> Self:
        """Split by arrival period, numbered from the epoch. Use when results depend on batch boundaries."""
        return cls(
            archive,
            floor_div(unix_micros("arrived_at"), period_seconds * MICROS_PER_SECOND),
        )

    @classmethod
    def in_equal_parts(
        cls,
        archive: DataFrame,
        tiebreak_cols: Sequence[str],
        most_rows: int = ROWS_PER_BATCH,
    ) -> Self:
        """Split evenly into at least `MIN_PARTS` parts, row count permitting. `tiebreak_cols` break arrival ties."""
        rows_per_part = min(max(math.ceil(archive.count() / MIN_PARTS), 1), most_rows)
        numbered = with_row_number(
            archive, "_arrival_no", ["arrived_at", *tiebreak_cols]
        )
        return cls(numbered, floor_div(col("_arrival_no") - 1, rows_per_part))

    @property
    def pending(self) -> list[int]:
        """Sorted numbers of the non-empty parts that have not been delivered yet."""
        return sorted(self._pending)

    def stream(
        self, starting_offsets: str = EARLIEST, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return a stream with one micro-batch per part, unless the source `options` split parts further."""
        return self._feed.read_stream(starting_offsets, self.checkpoint, options)

    def deliver(self, part: int) -> None:
        """Deliver a pending part to the stream. Empty parts are skipped."""
        if part in self._pending:
            self._feed.deliver(self._pending.pop(part))

    def run(
        self,
        query: StreamingQuery,
        parts: Iterable[int] | None = None,
        after_each: Callable[[], None] | None = None,
    ) -> None:
        """Deliver `parts` (by default, all pending parts) to a running query, then stop it."""
        try:
            query.processAllAvailable()
            for part in self.pending if parts is None else parts:
                self.deliver(part)
                query.processAllAvailable()
                if after_each:
                    after_each()
        finally:
            query.stop()
