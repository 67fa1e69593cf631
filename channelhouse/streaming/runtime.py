"""Shared streaming infrastructure: session setup, an exactly-once sink and keyed tables.

No stream here uses a watermark. Files can arrive weeks late and some posts are future-dated,
so any watermark would drop valid rows.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.scratch import scratch_scope
from channelhouse.session import parallelism
from channelhouse.sources.filesystem import Folder
from channelhouse.sources.warehouse import Snapshot, Transaction, Warehouse

# A stream compacts a table's small writes once its write count exceeds this threshold.
MAX_WRITES = 48

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Transformation = Callable[[DataFrame], DataFrame]


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with defaults tuned for streaming.

    State is stored on disk, since without a watermark it outgrows the heap. File listing for
    large batches uses one task per core instead of one task per file.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
    }
    session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if key in defaults or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose update cost scales with the changes, not the table size.

    Changes are appended, and ``merge`` reduces them to one row per key, both on read and during
    compaction.
    """

    name: str
    merge: Transformation

    def read(self, snapshot: Snapshot) -> DataFrame:
        df = snapshot.read(self.name)
        return self.merge(df) if len(snapshot.folders(self.name)) > 1 else df


@dataclass(frozen=True)
class WarehouseSink:
    """A streaming sink that writes to a warehouse and checkpoints its progress.

    Without an ``interval`` such as ``"1 minute"``, the stream processes all available data and
    stops. Restarting it with the same ``checkpoint`` resumes where it left off.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
        merge: Transformation = lambda df: df,
    ) -> StreamingQuery:
        """Process each micro-batch in a transaction that records its id, so replays are idempotent.

        ``merge`` is applied to the rows of a table's small writes when they are compacted.
        """
        checkpoint = Folder(self.warehouse.spark, self.checkpoint)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            job_id = f"stream-{json.loads(checkpoint.read_text('metadata'))['id']}"
            if self.warehouse.has_committed(job_id, batch_id):
                # Stateful operators must still process the batch to rebuild their state.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(), self.warehouse.transaction(
                job_id, batch_id
            ) as transaction:
                process_batch(transaction, batch)
                for table in list(transaction.changes):
                    if len(transaction.folders(table)) > MAX_WRITES:
                        transaction.merge_small_writes(table, merge)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint.uri)

    def upsert(
        self,
        table: KeyedTable,
        stream: DataFrame,
        compute_changes: Transformation,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Upsert each micro-batch into a table. ``compute_changes`` must return one row per key."""

        def append_changes(transaction: Transaction, batch: DataFrame) -> None:
            transaction.append(table.name, compute_changes(batch))

        return self.start(stream, append_changes, output_mode, table.merge)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a key to one task, whereas partial aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    even on replay.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )
