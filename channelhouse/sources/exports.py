"""Serialize results as JSON records for serving."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from channelhouse.functions.payload import json_object
from channelhouse.functions.times import format_iso


def record_fields(df: DataFrame, column_names: Sequence[str]) -> list[Column]:
    """Return the named columns for JSON output, with timestamps as ISO-8601 strings in UTC."""
    return [
        (
            format_iso(name).alias(name)
            if isinstance(df.schema[name].dataType, TimestampType)
            else F.col(name)
        )
        for name in column_names
    ]


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``json`` column as an object keyed by column name, keeping nulls."""
    return df.select(json_object(*record_fields(df, df.columns)).alias("json"))
