"""Readers for the landed tables, as batch DataFrames or as streams.

A table ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of
files). Streams read the same data with a declared schema; a stream over one
landed file is read through its folder with a file-name filter, because the
file source only lists folders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagstream import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "statuses": schemas.STATUSES,
    "feed_messages": schemas.FEED_MESSAGES,
    "stored_posts": schemas.POSTS,
    "stored_tag_counts": schemas.STORED_TAG_COUNTS,
    "keywords": schemas.KEYWORDS,
    "text_lines": schemas.TEXT_LINES,
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(root, name))


def read_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of the landed statuses."""
    return read_table(spark, root, "statuses")


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the parquet files at ``path`` with a declared schema.

    ``path`` may be a folder that receives files over time, or one file; one
    file is read through its folder with a file-name filter."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one landed table with its declared schema."""
    return read_stream(spark, table_path(root, name), TABLE_SCHEMAS[name], max_files_per_trigger)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())
