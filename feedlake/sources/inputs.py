"""Readers for the input tables: Parquet files or folders named ``<table>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedlake.schemas import INPUT_SCHEMAS, Schema, to_ddl
from feedlake.sources.files import Folder

BATCH_BYTES_PER_CORE = 256 * 2**20

# By default, a file stream ignores files over a week older than the newest one, which could skip backfilled files.
UNLIMITED_FILE_AGE = "1000000d"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of raw documents, repartitioning it across all cores if it has too few partitions.

    Documents repeated across polls compress so well that even a small file can be expensive to parse.
    """
    df = read_input(spark, data_dir, table_name)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if _has_too_few_partitions(df)
        else df
    )


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "feed_staging")


def create_stream_reader(
    spark: SparkSession, schema: Schema, whole_backlog: bool = False
) -> DataStreamReader:
    """Create a file stream reader with no file age limit and micro-batches sized to the cluster.

    Jobs that need rows in time order across files should set ``whole_backlog`` to read the backlog in one batch.
    """
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader if whole_backlog else reader.option("maxBytesPerTrigger", batch_bytes)


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read an input table as a stream that processes each new file once."""
    reader = create_stream_reader(spark, INPUT_SCHEMAS[table_name], whole_backlog)
    path = f"{data_dir}/{table_name}.parquet"
    if Folder(spark, path).exists():
        return reader.parquet(path)
    # The file stream source accepts a single file only if its path is a glob pattern.
    df = reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")
    if _has_too_few_partitions(read_input(spark, data_dir, table_name)):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def _has_too_few_partitions(df: DataFrame) -> bool:
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
