"""CLI commands that modify a warehouse."""

import json
import logging
from argparse import ArgumentParser, Namespace
from datetime import UTC, datetime
from functools import partial

from channelhouse.cli.common import (
    add_input_options,
    add_warehouse_command,
    load_input_table,
    load_detector,
    open_warehouse,
)
from channelhouse.plans import upkeep
from channelhouse.plans.loading import import_table
from channelhouse.plans.purging import purge_channel
from channelhouse.plans.refresh import (
    STAGES,
    RefreshConfig,
    RefreshError,
    refresh_warehouse,
)
from channelhouse.sources.jdbc import SETTING_PREFIX, Database

logger = logging.getLogger(__name__)

_MAINTENANCE_JOBS = {
    "compact": upkeep.compact_raw_messages,
    "quarantine": upkeep.quarantine_raw_rows,
    "current": upkeep.rebuild_current_messages,
}


def add_commands(commands) -> None:
    add_job_command = partial(add_warehouse_command, commands)
    _add_refresh_options(
        add_job_command(
            "refresh", _run_refresh, "land, load, rebuild, check and enrich"
        )
    )

    import_parser = add_job_command(
        "adopt", _import_table, "start a table from existing data"
    )
    import_parser.add_argument("table", choices=["raw_messages", "image_detections"])
    source_group = import_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--parquet", help="Parquet data, which is used where it lies"
    )
    source_group.add_argument(
        "--jdbc-table", help=f"table to copy, given the {SETTING_PREFIX}* settings"
    )

    maintenance_parser = add_job_command(
        "upkeep",
        _run_maintenance,
        "drop reloaded rows, set bad ones aside or store the posts",
    )
    maintenance_parser.add_argument("job", choices=_MAINTENANCE_JOBS)

    purge_parser = add_job_command(
        "purge", _run_purge, "remove a channel's rows, and bar and list its files"
    )
    purge_parser.add_argument("channel")
    purge_parser.add_argument(
        "--tables", help="folder of input tables; by default the warehouse's"
    )
    purge_parser.add_argument(
        "--lake", required=True, help="root folder of the message lake"
    )
    purge_parser.add_argument(
        "--store", required=True, help="folder that image paths are relative to"
    )
    add_job_command(
        "unused", _list_unused_folders, "list the folders that no table needs any more"
    )


def _add_refresh_options(parser: ArgumentParser) -> None:
    add_input_options(parser)
    parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="time of the run, by default now; give a stopped run's time to resume it",
    )
    parser.add_argument("--tz", default="UTC", help="time zone of the date dimension")
    parser.add_argument(
        "--strict", action="store_true", help="fail on a bad file or counter"
    )
    parser.add_argument(
        "--fail-on-error", action="store_true", help="stop if a data check fails"
    )


def _run_refresh(options: Namespace) -> int:
    needs_export = {"land", "photos"} & set(options.stages)
    config = RefreshConfig(
        as_of=options.as_of,
        tracked=load_input_table(options, "tracked_channels"),
        lake_root=options.lake,
        store_root=options.store,
        exported=load_input_table(options, "source_messages") if needs_export else None,
        detector=load_detector(options) if "enrich" in options.stages else None,
        tz=options.tz,
        strict=options.strict,
        only_new=options.only_new,
        fail_on_error=options.fail_on_error,
    )
    logger.info("refreshing as of %s", config.as_of.isoformat())
    try:
        statuses = refresh_warehouse(open_warehouse(options), config, options.stages)
    except RefreshError as error:
        logger.exception("the refresh stopped")
        statuses = error.statuses
    print(json.dumps({"as_of": config.as_of.isoformat(), "stages": statuses}))
    return int("failed" in statuses.values())


def _import_table(options: Namespace) -> None:
    warehouse = open_warehouse(options)
    with warehouse.transaction() as transaction:
        if transaction.folders(options.table):
            raise SystemExit(f"the warehouse already has {options.table}")
        if options.parquet:
            transaction.adopt(options.table, options.parquet)
        elif database := Database.from_settings(warehouse.spark):
            import_table(transaction, options.table, database, options.jdbc_table)
        else:
            raise SystemExit(f"set {SETTING_PREFIX}url to the database to copy from")


def _run_maintenance(options: Namespace) -> None:
    with open_warehouse(options).transaction() as transaction:
        result = _MAINTENANCE_JOBS[options.job](transaction)
    print(json.dumps({"job": options.job, "rows": result.count()}))


def _run_purge(options: Namespace) -> None:
    tracked_channels = load_input_table(options, "tracked_channels")
    with open_warehouse(options).transaction() as transaction:
        counts = purge_channel(
            transaction, options.channel, tracked_channels, options.lake, options.store
        )
    for row in counts.orderBy("store").collect():
        print(json.dumps(row.asDict()))


def _list_unused_folders(options: Namespace) -> None:
    for folder in open_warehouse(options).unused_folders():
        print(folder)
