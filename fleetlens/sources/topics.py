"""The event and metrics topics, read as batch or stream.

Stored topic tables are Parquet with the record columns of ``schemas``; a live
Kafka topic maps onto the same columns, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when the files give fewer splits than cores.

    A topic table stored as one file with one row group scans as a single task,
    and the JSON parsing after it would run on one core.  Large inputs already
    split into many tasks and are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_event_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.EVENT_RECORD).parquet(path)


def read_metric_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.METRIC_RECORD).parquet(path)


def stream_records(spark: SparkSession, path: str, schema: str = schemas.EVENT_RECORD,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic table as a stream: each new file under ``path`` is new input, in file order.

    A table stored as a single file is streamed from its folder, restricted to
    that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  streaming: bool = True, with_key: bool = True,
                  starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic from its earliest offset, mapped onto the stored record columns."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    cols = [F.col("partition").alias("topic_partition"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("broker_ts")]
    if with_key:
        cols.append(F.col("key").cast("string").alias("record_key"))
    cols.append(F.col("value").cast("string").alias("value"))
    return raw.select(*cols)


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet",
                   kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Write messages (value, and a key if there is one) to files or, given servers and a topic, to Kafka."""
    if kafka_servers:
        (messages.select(*(c for c in ("key", "value") if c in messages.columns)).write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        return
    messages.write.mode("overwrite").format(fmt).save(path)
