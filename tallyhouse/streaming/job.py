"""Base class for streaming jobs, with warehouse checkpoints and exactly-once micro-batches."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schema import Layout, to_ddl
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.journal import CommitLog, all_steps
from tallyhouse.sources.landing import BYTES_PER_BATCH
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope
from tallyhouse.sources.warehouse import Table, View, Warehouse

# State has one row per order and never expires, so it is stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_QUERY_ID = "sql.streaming.queryId"


def batch_partitioned_table(layer: str, name: str, layout: Layout) -> Table:
    """Define a table with one partition per micro-batch."""
    return Table(layer, name, {**layout, "batch_no": "bigint"}, partition_by="batch_no")


class StreamJob(ABC):
    """A streaming job that can be stopped and restarted at any time without loss or duplicates.

    Spark's checkpoint gives a retried batch the same number and rows, and the job's commit log
    records each batch number once. No job sets a watermark, so late corrections always apply.
    """

    name: str
    # Tables whose committed batches are exposed to SQL.
    tables: tuple[Table, ...] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        views = {View.of(table): all_steps for table in self.tables}
        self.journal = CommitLog(warehouse, self.name, views)

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation, whose new and updated rows go to ``store``."""
        return source_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Must be safe to retry until the batch is committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def store_and_commit(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write an uncommitted batch, then commit it to make it visible."""
        self.store(batch_df, batch_no)
        self.journal.commit(batch_no)

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Trigger at ``interval`` if given; otherwise process all available data and stop.
        ``STATE_SETTINGS`` are applied as defaults and don't override the session's own values.
        """
        conf = source_df.sparkSession.conf
        for key, value in STATE_SETTINGS.items():
            conf.set(key, conf.get(key, None) or value)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .trigger(**trigger)
        )
        checkpoint = self.warehouse.path("_streams", self.name)
        return writer.foreachBatch(self._store_once).start(
            checkpointLocation=checkpoint
        )

    def replay(self, path: str, layout: Layout, min_batches: int = 3) -> DataFrame:
        """Stream a Parquet table through the job in size-limited batches and return the result.

        Batches consist of whole files, so a table with too few files is hash-repartitioned first.
        """
        spark = self.warehouse.spark
        schema = to_ddl(layout)
        files = [
            name
            for name in Folder(spark.sparkContext, path).names()
            if name[0] not in "._"
        ]
        if len(files) < min_batches:
            df, path = spark.read.schema(schema).parquet(path), create_scratch_folder(
                spark, "inbox"
            )
            df.repartition(min_batches, *layout).write.parquet(path)
        batch_bytes = math.ceil(Folder(spark.sparkContext, path).size() / min_batches)
        reader = spark.readStream.option(
            "maxBytesPerTrigger", min(batch_bytes, BYTES_PER_BATCH)
        )
        self.start(reader.schema(schema).parquet(path)).awaitTermination()
        return self.result()

    def _store_once(self, batch_df: DataFrame, batch_no: int) -> None:
        self._require_own_checkpoint()
        if self.journal.pending([batch_no]):
            with scratch_scope(self.warehouse.spark):
                self.store_and_commit(batch_df, batch_no)
        else:
            # The batch is already committed, but Spark only updates its state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    def _require_own_checkpoint(self) -> None:
        """Fail if the job's tables were written using a different checkpoint.

        A new checkpoint numbers its batches from 0, so they would be skipped as already committed.
        """
        query_id = self.warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID)
        marker_folder = self.warehouse.folder("_stream_ids", self.name)
        if not marker_folder.names():
            marker_folder.mark(query_id)
        elif query_id not in marker_folder.names():
            raise RuntimeError(
                f"The checkpoint of {self.name} is not the one that fed its tables."
            )
