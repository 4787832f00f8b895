"""Reading tables as streams and running micro-batch jobs to completion.

Streams read the Parquet files of one table as they land.  Every job keeps its
progress in a checkpoint location; the sinks are change logs whose
merges are idempotent, so a batch replayed after a failure or restart leaves
the same result (exactly-once results over at-least-once delivery).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sightline.columns import TABLE_SCHEMAS


def table_source(tables_dir: str, name: str) -> str:
    """Where the files of table ``name`` lie, as a stream source.

    The braces make a pattern of the path, which streams a table stored as one
    file as well as a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def stream_table(spark: SparkSession, source: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """All Parquet files arriving in ``source``, read with the declared schema of table ``name``.

    ``source`` is a folder that receives only this table, or a path from
    :func:`table_source`.
    """
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All stores of an executor share one limited cache; a count of rows would cost a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on the executors' disks.

    Spark's default holds all state in the executors' memory.  A stream copies the
    session's settings when it starts, so they are put back at once; a provider that
    the caller has chosen stays.  A stream that is restarted goes on with the provider
    of its checkpoint.
    """
    mine = {k: v for k, v in _ROCKSDB.items() if spark.conf.get(k, None) is None}
    mine = mine if _PROVIDER in mine else {}
    try:
        for k, v in mine.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k in mine:
            spark.conf.unset(k)


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    """Start ``handle(batch, batch_id)`` for each micro-batch of ``stream``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running, triggering as data arrives.
    """
    writer = (stream.writeStream.foreachBatch(handle)
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
