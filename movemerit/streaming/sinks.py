"""Idempotent sinks for exactly-once output. A replayed micro-batch overwrites its own rows."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from movemerit.operators.keyed import conform_to_schema
from movemerit.operators.ordering import get_top_n_per_key
from movemerit.sources.store import Store

# Keep streaming state on disk in RocksDB unless the session overrides these defaults.
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_STREAM_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table that a stream updates incrementally by writing each micro-batch's changes.

    With a ``key``, rows are upserts, and a row marked ``removed`` is a tombstone that deletes its
    key. The changelog is compacted into a snapshot every ``compact_every`` batches. Without a key,
    the table is append-only, and every ``compact_every`` small directories are merged into one.
    ``part`` is an integer SQL expression to partition by, so that a batch can read only the
    partitions it affects.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    compact_every: int = 50
    part: str | None = None

    def read(self, store: Store, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding ``before_batch`` if given."""
        return self.current(self.changes(store, before_batch))

    def changes(
        self,
        store: Store,
        before_batch: int | None = None,
        partition_filter: Callable[[int], bool] | None = None,
    ) -> DataFrame:
        """Read the raw changelog. Filter it by key before ``current`` to resolve only those keys."""
        changes_df = store.read(self.name, self._written_schema, partition_filter)
        return (
            changes_df
            if before_batch is None
            else changes_df.filter(F.col("batch_id") < before_batch)
        )

    def current(self, changes_df: DataFrame) -> DataFrame:
        """Resolve a changelog into the current rows, dropping the change metadata columns."""
        return self._standing(changes_df).drop("batch_id", "removed")

    def write(self, store: Store, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes, compacting the table when due."""
        partition_expr = F.expr(self.part) if self.part else None
        if self.key and batch_id and batch_id % self.compact_every == 0:
            store.replace(
                self.name,
                self._standing(self.changes(store, batch_id)),
                part=partition_expr,
            )
        changes_df = conform_to_schema(
            df, self._written_schema, batch_id=F.lit(batch_id), removed=F.lit(False)
        )
        store.replace_slice(
            self.name, "batch_id", batch_id, changes_df, part=partition_expr
        )
        if not self.key:
            store.compact(self.name, self.compact_every)

    @property
    def _written_schema(self) -> str:
        return f"{self.schema}, batch_id bigint" + (
            ", removed boolean" if self.key else ""
        )

    def _standing(self, changes_df: DataFrame) -> DataFrame:
        if not self.key:
            return changes_df
        latest_df = get_top_n_per_key(
            changes_df, self.key, [F.desc("batch_id"), "removed"]
        )
        return latest_df.filter(~F.col("removed"))


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that is checkpointed in the store under ``name``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates, which suits scheduled jobs.
    """
    spark = stream_df.sparkSession
    aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def write_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful queries disable AQE. Their operators are already planned, so restore the setting.
        with _override_conf(batch.sparkSession, aqe_settings):
            write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder.child(f"_progress/{name}"))
        .trigger(**trigger)
        .foreachBatch(write_batch_with_aqe)
    )
    # A query copies the session config when it starts, so override it only during startup.
    with _QUERY_START_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STREAM_SETTINGS.items()
        }
        with _override_conf(spark, settings):
            return writer.start()


@contextmanager
def reused(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across multiple actions so that streaming state is updated only once."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
