"""Run a streaming query until it has processed all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from offerrank.session import session_setting

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame], object], checkpoint_dir: str
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows.

    A micro-batch can be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    _run_available_now(df.sparkSession, writer, checkpoint_dir)


def append_to_table(df: DataFrame, path: str, checkpoint_dir: str) -> DataFrame:
    """Append the stream to a Parquet table with exactly-once semantics and return the table."""
    _run_available_now(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        checkpoint_dir,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Run the query to completion with the ``availableNow`` trigger, defaulting to the RocksDB state store.

    Late rows must not be dropped, so there are no watermarks and state grows with the keys. RocksDB keeps it off-heap.
    """
    with session_setting(
        spark,
        _STATE_STORE_SETTING,
        spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER),
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
