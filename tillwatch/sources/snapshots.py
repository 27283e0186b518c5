"""Snapshot storage for small results that are republished after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.files import SharedPath
from tillwatch.sources.store import Batch
from tillwatch.sources.tables import create_empty_df

# With a five-second trigger, readers have one minute before their snapshot is overwritten.
SNAPSHOTS_KEPT = 12


class SnapshotStore:
    """Stores recent snapshots in rotating directories so that readers never see a partial write.

    A directory is complete once it contains a `_batch` marker with the ID of the batch that wrote it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._schema = schema

    def publish(self, df: DataFrame, batch: Batch) -> None:
        """Write the snapshot for a batch, overwriting its previous attempt or the oldest snapshot."""
        slot_path = self._slot(batch.id)
        df.write.mode("overwrite").parquet(str(slot_path))
        (slot_path / "_batch").remember(str(batch.id))

    def before(self, batch: Batch) -> DataFrame:
        """Return the previous batch's snapshot, or an empty DataFrame for the first batch."""
        return self._read(batch.id - 1)

    def latest(self) -> DataFrame:
        """Return the latest complete snapshot, or an empty DataFrame if none exists."""
        markers = (
            self._slot(slot_id) / "_batch" for slot_id in self._folder.numbered("slot-")
        )
        return self._read(
            max(
                (int(marker.read_text()) for marker in markers if marker.exists()),
                default=-1,
            )
        )

    def _slot(self, batch_id: int) -> SharedPath:
        return self._folder / f"slot-{batch_id % SNAPSHOTS_KEPT}"

    def _read(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(str(self._slot(batch_id)))
