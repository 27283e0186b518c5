"""An append-only directory of numbered segments that can be read as a stream."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tillwatch.schemas import LONG
from tillwatch.sources.files import SharedPath

EARLIEST, LATEST = STARTING_POSITIONS = ("earliest", "latest")

_WRITE_OPTIONS = {
    # Small row groups let many tasks read a segment in parallel, even if few tasks wrote it.
    "parquet.block.size": str(4 * 1024 * 1024),
    # Segments are typically read once, so favor write speed over file size.
    "parquet.enable.dictionary": "false",
    "zlib.compress.level": "BEST_SPEED",
}


class SegmentLog:
    """A log of Parquet segments, each written to a staging directory and published atomically by rename.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self._columns = schema.names
        self._schema = StructType([*schema, StructField("segment", LONG)])

    def next_segment(self) -> int:
        """Return the next segment number."""
        return max(self.folder.numbered("segment="), default=-1) + 1

    def _staging(self) -> SharedPath:
        return self.folder / f"_staged-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, partition_expr: Column) -> dict[int, SharedPath]:
        """Stage one segment per value of `partition_expr` in a single pass. Empty segments are omitted."""
        staging_dir = self._staging()
        segmented_df = df.select(*self._columns, partition_expr.alias("part"))
        segmented_df.write.options(**_WRITE_OPTIONS).partitionBy("part").parquet(
            str(staging_dir)
        )
        return {
            index: staging_dir / f"part={index}"
            for index in staging_dir.numbered("part=")
        }

    def deliver(self, staging_dir: SharedPath) -> None:
        """Publish a staged directory as the next segment."""
        staging_dir.move_to(self.folder / f"segment={self.next_segment()}")

    def append(self, df: DataFrame, compression: str = "snappy") -> None:
        """Append `df` as one segment, preserving row order within each partition."""
        staging_dir = self._staging()
        df.select(*self._columns).write.options(**_WRITE_OPTIONS).parquet(
            str(staging_dir), compression=compression
        )
        self.deliver(staging_dir)

    def read(self) -> DataFrame:
        """Read all published segments."""
        return (
            self.spark.read.schema(self._schema)
            .parquet(str(self.folder))
            .drop("segment")
        )

    def read_stream(
        self,
        starting_position: str = EARLIEST,
        checkpoint_dir: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Stream all segments, or only those published from now on if starting from `latest`.

        The starting position is saved in `checkpoint_dir` on the first run and reused on every
        restart. Files in a skipped backlog are never opened. `options` are passed to the
        file source, for example maxBytesPerTrigger.
        """
        if starting_position not in STARTING_POSITIONS:
            raise ValueError(
                f"The starting position must be one of {STARTING_POSITIONS}: {starting_position!r}"
            )
        self.folder.make_folder()
        first_segment = self.next_segment() if starting_position == LATEST else 0
        if checkpoint_dir is not None:
            first_segment = int(
                (SharedPath(self.spark, checkpoint_dir) / "first_segment").remember(
                    str(first_segment)
                )
            )
        stream = (
            self.spark.readStream.schema(self._schema)
            .options(**(options or {}))
            .parquet(str(self.folder))
        )
        return stream.filter(col("segment") >= first_segment).drop("segment")
