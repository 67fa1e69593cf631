"""Publish models as tables and views that can be queried with SQL."""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.sources.jdbc import Database
from channelhouse.sources.warehouse import Snapshot


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view, which is recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite a table in the session catalog with ``df``."""
    df.write.saveAsTable(name, format="parquet", mode="overwrite")
    return df.sparkSession.table(name)


def register_tables(snapshot: Snapshot) -> None:
    """Register each table in a warehouse snapshot as a temporary view of the same name."""
    for table in snapshot.tables:
        materialize_view(snapshot.read(table), table)


def read_table(
    spark: SparkSession, name: str, database: Database | None = None
) -> DataFrame:
    """Read a table or view from ``database`` if given, otherwise from the session catalog."""
    return spark.table(name) if database is None else database.read(spark, name)
