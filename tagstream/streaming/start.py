"""Starting a stream with a checkpoint and with state that lives on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagstream.session import ROCKSDB_PROVIDER

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "HDFSBackedStateStoreProvider"
_COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Within this block new streams keep their state in RocksDB, whoever built the session.

    Spark's default holds every key in executor memory, and de-duplication never forgets
    one. A store other than that default was chosen on purpose and stays.

    RocksDB looks every key up once more as it is written, only to report how many there
    are. It does so here only if the session asks for it."""
    wanted = {}
    if spark.conf.get(_PROVIDER).endswith(_IN_MEMORY):
        wanted[_PROVIDER] = ROCKSDB_PROVIDER
    if spark.conf.get(_COUNT_KEYS, None) is None:
        wanted[_COUNT_KEYS] = "false"
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Start ``writer`` under ``checkpoint``; with ``wait`` it has finished on return.

    A checkpoint keeps the state store it was made with, so one from before with its state
    in memory goes on that way."""
    with state_on_disk(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
    if wait:
        query.awaitTermination()
    return query
