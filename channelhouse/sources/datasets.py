"""Readers for the input tables, each a ``<name>.parquet`` file or folder in one data directory.

The directory may also be a warehouse root, whose tables then take precedence over those files.
"""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.schemas import INPUT_TABLES
from channelhouse.session import parallelism
from channelhouse.sources.filesystem import Folder
from channelhouse.sources.warehouse import Warehouse

# By default, Spark's file source ignores files more than a week older than the newest file.
ACCEPT_OLD_FILES = {"maxFileAge": "36500d"}
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_PER_TASK = 256 * 1024 * 1024


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the Parquet paths of an input table."""
    return Warehouse(spark, data_dir).snapshot().folders(name) or [
        f"{data_dir}/{name}.parquet"
    ]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        *table_paths(spark, data_dir, name)
    )


def load_packed_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``lake_files`` or ``image_files`` for a job with expensive per-file processing.

    A table too small for Spark to split across all cores is repartitioned by path.
    """
    files_df = load_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/{name}.parquet").size() < cores * _MIN_SPLIT_BYTES
    )
    return files_df.repartition(cores, files_df.columns[0]) if is_small else files_df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole: bool = False
) -> DataFrame:
    """Read the files arriving in ``<name>.parquet`` as a stream.

    A large backlog is split into several micro-batches. Set ``whole`` to disable this rate limit
    when files that arrive together must be processed in the same micro-batch.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(**ACCEPT_OLD_FILES)
    if not whole:
        reader = reader.option(
            "maxBytesPerTrigger", parallelism(spark) * _BATCH_BYTES_PER_TASK
        )
    # The file source requires a folder or a glob; using a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
