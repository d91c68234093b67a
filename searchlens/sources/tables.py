"""Reading the Parquet tables a deployment keeps in one folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder.  Readers select only the columns a job needs, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, schema: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files, or a single one, read in place as a stream, oldest first.

    A micro-batch takes so many files or bytes at most; only one of these limits can be given."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.isFile(place):  # a stream reads folders: take its own, but only this file
        reader = reader.option("pathGlobFilter", place.getName())
        path = place.getParent().toString()
    return reader.parquet(path)


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines with the file each came from: ``file_name, line``."""
    return read_table(spark, data_dir, "click_lines").select("file_name", "line")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dump of topic records: topic, partition, offset, timestamp, key, value."""
    return read_table(spark, data_dir, "topic_records")


def log_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """A binary-file listing of archives: path, modification_time, length, content."""
    return read_table(spark, data_dir, "log_archives")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words").select("word")


def store_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sorted-set store state: db, zkey, member, score."""
    return read_table(spark, data_dir, "store_dump").select("db", "zkey", "member", "score")


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_requests").select(
        "request_id", "requested_at", "path", "query_string")
