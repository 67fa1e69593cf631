"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.payload import (
    COUNTERS,
    is_invalid_counter,
    extract_top_level_fields,
)
from channelhouse.functions.times import run_timestamp
from channelhouse.models.dimensions import CHANNEL_TYPES
from channelhouse.models.staging import drop_null_ids, filter_not_null
from channelhouse.operators.frames import with_columns_no_pushdown, union_batches
from channelhouse.operators.skew import lookup

# Columns with not-null and uniqueness constraints, by table.
REQUIRED_COLUMNS = {
    "raw_messages": ("message_id", "channel_name", "message_date"),
    "dim_channels": ("channel_key", "channel_name"),
    "dim_dates": ("date_key", "full_date"),
    "fct_messages": ("message_id", "channel_key", "date_key"),
}
UNIQUE_COLUMNS = {
    "dim_channels": ("channel_key", "channel_name"),
    "dim_dates": ("date_key", "full_date"),
    "fct_messages": ("message_id",),
}


class QualityGateError(RuntimeError):
    """Raised to stop the job when checks fail and the caller requires them to pass."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``(unique_field, n_records)`` per duplicate single or composite key. Nulls pass."""
    key = F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
    grouped = filter_not_null(df, *columns).groupBy(key.alias("unique_field"))
    return grouped.agg(F.count("*").alias("n_records")).filter(F.col("n_records") > 1)


def check_accepted_values(
    df: DataFrame, column: str, accepted: DataFrame | Sequence[object]
) -> DataFrame:
    """Return ``(value_field, n_records)`` for each value not in ``accepted``.

    ``accepted`` is a list or a single-column DataFrame. Nulls pass.
    """
    grouped = filter_not_null(df, column).groupBy(F.col(column).alias("value_field"))
    counts = grouped.agg(F.count("*").alias("n_records"))
    if not isinstance(accepted, DataFrame):
        return counts.filter(~F.col("value_field").isin(list(accepted)))
    # Avoid an anti join: Spark would push it below the aggregation, where hot keys cause skew.
    accepted_df = accepted.toDF("value_field").withColumn("listed", F.lit(True))
    unmatched = counts.join(accepted_df, "value_field", "left").filter(
        F.col("listed").isNull()
    )
    return unmatched.drop("listed")


def is_future(column: str, as_of: datetime | None = None) -> Column:
    return F.col(column) > run_timestamp(as_of)


def check_no_future_dates(
    messages: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the messages dated strictly after ``as_of`` (default: now). Null dates pass."""
    future_messages = messages.filter(is_future("message_date", as_of))
    return future_messages.select("message_id", "channel_name", "message_date")


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. The ``fails`` predicate is true for rows that violate it."""

    name: str
    table: str
    column: str
    fails: Column


@dataclass(frozen=True)
class TableCheck:
    """A table-level check. The first column of ``violations`` holds the failing values."""

    name: str
    table: str
    column: str
    violations: DataFrame


Check = RowCheck | TableCheck


def standard_checks(
    tables: Mapping[str, DataFrame], tracked: DataFrame, as_of: datetime | None = None
) -> list[Check]:
    """Build the 18 standard checks for the raw table and the star schema."""
    accepted_values = {
        ("raw_messages", "channel_name"): tracked.select("channel_name"),
        ("dim_channels", "channel_type"): CHANNEL_TYPES,
    }
    checks: list[Check] = [
        RowCheck("not_null", table, column, F.col(column).isNull())
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    checks += [
        TableCheck("unique", table, column, check_unique(tables[table], column))
        for table, columns in UNIQUE_COLUMNS.items()
        for column in columns
    ]
    for (table, column), accepted in accepted_values.items():
        violations = check_accepted_values(tables[table], column, accepted)
        checks.append(TableCheck("accepted_values", table, column, violations))
    is_future_date = is_future("message_date", as_of)
    return [
        *checks,
        RowCheck("no_future_dates", "fct_messages", "message_date", is_future_date),
    ]


def _check_metadata_columns(check: Check) -> list[Column]:
    metadata = {
        "check_name": check.name,
        "table_name": check.table,
        "column_name": check.column,
    }
    return [F.lit(value).alias(name) for name, value in metadata.items()]


def run_quality_suite(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one ``(check_name, table_name, column_name, failures, status)`` row per check.

    All row-level checks on a table are evaluated in a single scan.
    """

    def to_result(check: Check, failures: Column) -> Column:
        return F.struct(*_check_metadata_columns(check), failures.alias("failures"))

    row_checks: dict[str, list[Column]] = {}
    aggregations = []
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks.setdefault(check.table, []).append(
                to_result(check, F.count_if(check.fails))
            )
        else:
            aggregations.append((check.violations, [to_result(check, F.count("*"))]))
    aggregations += [(tables[table], exprs) for table, exprs in row_checks.items()]
    results = [df.agg(F.array(*exprs).alias("outcomes")) for df, exprs in aggregations]
    report = union_batches(*results).select(F.inline("outcomes"))
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def failing_rows(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, with nulls for columns from other tables."""

    def get_failures(check: Check) -> DataFrame:
        df = tables[check.table].select(*_check_metadata_columns(check), "*")
        if isinstance(check, RowCheck):
            return df.filter(check.fails)
        failing_values = check.violations.select(
            check.violations[0].alias(check.column)
        )
        return lookup(df, failing_values, [check.column], "left_semi")

    return union_batches(*map(get_failures, checks))


def require_passing(report: DataFrame) -> None:
    """Raise ``QualityGateError`` listing the failed checks, if ``report`` contains any."""
    failed = [
        f"{row.check_name} on {row.table_name}.{row.column_name} ({row.failures})"
        for row in report.filter(F.col("status") == "fail").collect()
    ]
    if failed:
        raise QualityGateError(f"failed checks: {', '.join(sorted(failed))}")


def find_duplicate_message_ids(raw: DataFrame) -> DataFrame:
    """Return the message IDs that fail the uniqueness check, with counts to diagnose the cause.

    Multiple channels indicate an ID collision, multiple scrapes a rescrape, and more records than
    scrapes a reload.
    """
    scrape_counts = (
        drop_null_ids(raw).groupBy("message_id", "channel_name", "scraped_at").count()
    )
    channel_counts = scrape_counts.groupBy("message_id", "channel_name").agg(
        F.sum("count").alias("n_records"), F.count("*").alias("n_scrapes")
    )
    id_counts = channel_counts.groupBy(F.col("message_id").alias("unique_field")).agg(
        F.sum("n_records").alias("n_records"),
        F.count("channel_name").alias("n_channels"),
        F.sum("n_scrapes").alias("n_scrapes"),
    )
    return id_counts.filter(F.col("n_records") > 1)


def find_invalid_raw_rows(raw: DataFrame) -> DataFrame:
    """Return full raw rows failing a not-null check or strict staging, with the failed ``rules``."""
    with_counters = with_columns_no_pushdown(
        raw, _counters=extract_top_level_fields("raw_data", COUNTERS)
    )
    failure_conditions = {
        **{
            f"null_{name}": F.col(name).isNull()
            for name in REQUIRED_COLUMNS["raw_messages"]
        },
        **{
            f"bad_{name}": is_invalid_counter(F.col("_counters")[name])
            for name in COUNTERS
        },
    }
    failed_rules = [
        F.when(condition, rule) for rule, condition in failure_conditions.items()
    ]
    invalid = with_counters.filter(F.coalesce(*failed_rules).isNotNull())
    return invalid.select(
        *raw.columns, F.array_compact(F.array(*failed_rules)).alias("rules")
    )
