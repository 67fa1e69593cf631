"""Full rebuilds, incremental loads and data quality checks for the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.models.dimensions import (
    build_dim_channels,
    build_dim_dates,
    extend_dim_channels,
    extend_dim_dates,
)
from channelhouse.models.facts import build_fct_messages
from channelhouse.models.quality import (
    REQUIRED_COLUMNS,
    failing_rows,
    require_passing,
    run_quality_suite,
    standard_checks,
)
from channelhouse.models.staging import STAGING_VIEW, stage_messages
from channelhouse.sources.catalog import materialize_view
from channelhouse.sources.warehouse import Transaction, Warehouse

_FAILED_ROW_COLUMNS = (
    "check_name table_name column_name channel_key date_key channel_name channel_type message_id"
    " message_date scraped_at"
).split()


def rebuild_star_schema(
    transaction: Transaction, tracked: DataFrame, tz: str = "UTC", strict: bool = False
) -> None:
    """Rebuild both dimensions and the fact table from the raw table.

    A rebuild reassigns surrogate keys, so all three tables are replaced in one transaction. The
    dimensions scan only a few narrow columns, so staging is a view and is not cached.
    """
    raw = transaction.read("raw_messages")
    staged = materialize_view(stage_messages(raw, tz, strict), STAGING_VIEW)
    channels = transaction.replace("dim_channels", build_dim_channels(staged, tracked))
    dates = transaction.replace("dim_dates", build_dim_dates(staged))
    transaction.replace(
        "fct_messages", _cluster_by_channel(build_fct_messages(staged, channels, dates))
    )


def _cluster_by_channel(fact: DataFrame) -> DataFrame:
    """Cluster rows by channel within each file, so that channel filters can skip Parquet pages."""
    return fact.sortWithinPartitions("channel_name", "message_date")


def extend_star_schema(
    warehouse: Warehouse,
    new_raw: DataFrame,
    tracked: DataFrame,
    batch_id: int,
    tz: str = "UTC",
) -> bool:
    """Incrementally load a batch of raw rows, preserving existing surrogate keys.

    Cost scales with the batch and the dimensions; the existing fact table is not read. New fact
    rows record their raw ``id`` and ``batch``. Returns False without making changes if the batch
    was already committed.
    """
    transaction_name = f"star-batch-{batch_id}"
    if warehouse.has_committed(transaction_name):
        return False
    staged = stage_messages(new_raw, tz, keep=["id"]).withColumn(
        "batch", F.lit(batch_id)
    )
    with warehouse.transaction(transaction_name) as transaction:
        channels = extend_dim_channels(
            transaction.read("dim_channels"), staged, tracked
        )
        dates = extend_dim_dates(transaction.read("dim_dates"), staged)
        fact = build_fct_messages(
            staged,
            transaction.replace("dim_channels", channels),
            transaction.replace("dim_dates", dates),
            keep=["id", "batch"],
        )
        transaction.append("fct_messages", _cluster_by_channel(fact))
    return True


def check_warehouse(
    transaction: Transaction,
    tracked: DataFrame,
    as_of: datetime | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the standard data quality checks, then write and return ``quality_report``.

    Failed checks raise ``QualityGateError`` with ``fail_on_error`` and are otherwise only reported.
    """
    tables = {table: transaction.read(table) for table in REQUIRED_COLUMNS}
    results = run_quality_suite(tables, standard_checks(tables, tracked, as_of))
    report = transaction.replace("quality_report", results.hint("rebalance"))
    if fail_on_error:
        require_passing(report)
    return report


def list_failed_rows(
    transaction: Transaction, tracked: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Replace ``failed_mart_rows`` with the dimension and fact rows that fail a standard check."""
    tables = {table: transaction.read(table) for table in REQUIRED_COLUMNS}
    checks = standard_checks(tables, tracked, as_of)
    failures = failing_rows(
        tables, [check for check in checks if check.table != "raw_messages"]
    )
    return transaction.replace(
        "failed_mart_rows", failures.select(*_FAILED_ROW_COLUMNS)
    )
