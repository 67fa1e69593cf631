"""Load lake files into the append-only raw table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.models.purges import exclude_purged_rows, exclude_purged_lake_files
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import cached, conform
from channelhouse.operators.ranking import first_per_group
from channelhouse.operators.skew import fits_broadcast
from channelhouse.schemas import POST_KEY, RECORD_COLUMNS, WAREHOUSE_TABLES
from channelhouse.scratch import materialize
from channelhouse.sources.jdbc import Database
from channelhouse.sources.lake import (
    file_report,
    parse_lake_files,
    read_lake_files,
    to_raw_rows,
)
from channelhouse.sources.warehouse import Transaction

logger = logging.getLogger(__name__)


class RejectedFileError(ValueError):
    """Raised when a file is rejected during a strict load."""


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for one load. Per-file details are in the ``load_log`` table."""

    files_loaded: int
    files_rejected: int
    records_added: int
    records_skipped: int


def load_lake(
    transaction: Transaction,
    lake_root: str,
    strict: bool = False,
    only_new: bool = False,
) -> LoadReport:
    """Load every JSON file in the lake with ``load_files``. A missing lake is treated as empty."""
    return load_files(
        transaction, read_lake_files(transaction.spark, lake_root), strict, only_new
    )


def load_files(
    transaction: Transaction,
    files: DataFrame,
    strict: bool = False,
    only_new: bool = False,
) -> LoadReport:
    """Append the records from ``(file_path, content)`` files, loading each file atomically.

    An invalid file is logged with its rejection reason, or fails the load if ``strict``. Reloading
    a file appends duplicate records unless ``only_new`` is set. Purged channels are excluded.
    """
    is_ok = F.col("status") == "ok"
    with cached(
        parse_lake_files(exclude_purged_lake_files(files, transaction))
    ) as parsed:
        load_log = transaction.append("load_log", file_report(parsed))
        totals = load_log.agg(
            F.count_if(is_ok), F.count_if(~is_ok), F.sum("n_records")
        ).fillna(0)
        n_loaded, n_rejected, n_records = totals.first()
        if strict and n_rejected:
            example = load_log.filter(~is_ok).orderBy("file_path").first()
            raise RejectedFileError(
                f"{n_rejected} file(s) do not load, such as {example.file_path}: {example.reason}"
            )
        added = append_raw_messages(transaction, to_raw_rows(parsed), only_new)
    n_added = added.count() if only_new else n_records
    report = LoadReport(n_loaded, n_rejected, n_added, n_records - n_added)
    logger.info("%s", report)
    return report


def append_raw_messages(
    transaction: Transaction, incoming: DataFrame, only_new: bool = False
) -> DataFrame:
    """Append lake rows to the raw table with new ids and return the stored rows."""
    incoming = exclude_purged_rows(incoming, transaction)
    if only_new:
        incoming = insert_if_absent(incoming, transaction.read("raw_messages"))
    return transaction.append_with_ids(
        "raw_messages", incoming.select(*RECORD_COLUMNS, "file_path")
    )


def insert_if_absent(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows not in ``existing``, deduplicated by post key (first write wins).

    Rows with a null channel name or message id cannot be deduplicated and are always included.
    """
    earliest_first = [F.asc_nulls_last("scraped_at"), "file_path", "position"]
    keyed_rows = filter_not_null(incoming, *POST_KEY)
    deduped = first_per_group(keyed_rows, POST_KEY, earliest_first)
    existing_keys = (
        _prune_existing_rows(filter_not_null(existing, *POST_KEY), keyed_rows)
        .select(*POST_KEY)
        .distinct()
    )
    null_key_rows = incoming.filter(
        F.col("channel_name").isNull() | F.col("message_id").isNull()
    )
    return deduped.join(existing_keys, POST_KEY, "left_anti").unionByName(null_key_rows)


def _prune_existing_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep only existing rows at or above their channel's minimum incoming message id.

    Pruning is skipped if it would need a shuffle. A scrape contains a channel's latest posts, so
    most of a long history is filtered out during the scan.
    """
    min_ids = materialize(
        incoming.groupBy("channel_name").agg(F.min("message_id").alias("lowest_id"))
    )
    if not fits_broadcast(min_ids):
        return existing
    return existing.join(min_ids, "channel_name").filter(
        F.col("message_id") >= F.col("lowest_id")
    )


def import_table(
    transaction: Transaction, table: str, database: Database, source_table: str
) -> DataFrame:
    """Overwrite the raw or detections table with a copy of a database table, preserving ids."""
    source = database.read(transaction.spark, source_table, split_by="id")
    return transaction.replace(table, conform(source, WAREHOUSE_TABLES[table]))
