"""DataFrame utilities for reusing computation within and across query plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def conform(rows: DataFrame, schema: str) -> DataFrame:
    """Cast columns to the types declared in the DDL ``schema``, leaving other columns unchanged."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return rows.withColumns(casts) if casts else rows


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate their expressions.

    Spark pushes a filter below a projection by inlining the expression, which would parse the same
    text several times. A generator acts as a barrier to this predicate pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as a model's classes, raising if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"at most {limit} {description} are supported")
    return collected
