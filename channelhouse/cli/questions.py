"""CLI query commands that print results as JSON Lines or write them to a Parquet folder."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from channelhouse.analytics import messages, overview
from channelhouse.cli.common import (
    add_command,
    add_warehouse_command,
    get_or_create_session,
    open_warehouse,
)
from channelhouse.models.staging import STAGING_VIEW, stage_messages
from channelhouse.queries.catalog import QUERIES
from channelhouse.sources.catalog import materialize_view, register_tables
from channelhouse.sources.exports import to_json_records
from channelhouse.sources.warehouse import Snapshot
from channelhouse.streaming.activity import SLIDING_ACTIVITY, posting_bursts
from channelhouse.streaming.messages import DAILY_FAULTS, LIVE_CHANNELS, LIVE_MESSAGES

# Larger results are not printed and must be written to a folder by the executors.
MAX_PRINTED_ROWS = 10_000

_PARSERS = {str: str, int: int, bool: json.loads, datetime: datetime.fromisoformat}
_PARSERS |= {param_type | None: parse for param_type, parse in _PARSERS.items()}


def add_commands(commands) -> None:
    def add_query_command(name: str, query: Callable, help_text: str) -> ArgumentParser:
        parser = add_warehouse_command(commands, name, _run_warehouse_query, help_text)
        parser.set_defaults(ask=query)
        _add_output_option(parser)
        return parser

    add_query_command("channels", _query_channels, "all channels, busiest first")
    recent_parser = add_query_command(
        "recent",
        _query_recent_messages,
        "the newest messages, of all channels or of one",
    )
    recent_parser.add_argument("--channel")
    recent_parser.add_argument("--limit", type=int)
    add_query_command(
        "search", _search_messages, "the newest messages that hold a term"
    ).add_argument("term")
    detections_parser = add_query_command(
        "detections", _query_top_detections, "the most often detected objects"
    )
    detections_parser.add_argument("--limit", type=int, default=10)
    add_query_command("stats", _query_stats, "the warehouse's totals")
    add_query_command(
        "sql", _run_sql, "run Spark SQL on the warehouse's tables"
    ).add_argument("statement")

    add_command(commands, "list", _list_queries, "list the ready-made queries")
    query_parser = add_command(commands, "query", _run_query, "run a ready-made query")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "tables", help="folder of input tables, or root folder of a warehouse"
    )
    query_parser.add_argument("parameters", nargs="*", metavar="parameter=value")
    _add_output_option(query_parser)


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new Parquet folder; by default JSON Lines are printed"
    )


def _run_warehouse_query(options: Namespace) -> None:
    snapshot = open_warehouse(options).snapshot()
    if not snapshot.tables:
        raise SystemExit(f"there is no warehouse at {options.warehouse}")
    _write_result(options.ask(snapshot, options), options.output)


def _query_channels(tables: Snapshot, _: Namespace) -> DataFrame:
    return overview.list_channels(tables.read("dim_channels"))


def _query_recent_messages(tables: Snapshot, options: Namespace) -> DataFrame:
    fct_messages = tables.read("fct_messages")
    limit_kwargs = {} if options.limit is None else {"limit": options.limit}
    if options.channel is None:
        return messages.recent_messages(fct_messages, **limit_kwargs)
    return messages.channel_messages(fct_messages, options.channel, **limit_kwargs)


def _search_messages(tables: Snapshot, options: Namespace) -> DataFrame:
    return messages.search_messages(tables.read("fct_messages"), options.term)


def _query_top_detections(tables: Snapshot, options: Namespace) -> DataFrame:
    return overview.top_detections(tables.read("image_detections"), options.limit)


def _query_stats(tables: Snapshot, _: Namespace) -> DataFrame:
    return overview.warehouse_stats(
        tables.read("fct_messages"), tables.read("image_detections")
    )


def _run_sql(tables: Snapshot, options: Namespace) -> DataFrame:
    register_tables(tables)
    materialize_view(stage_messages(tables.read("raw_messages")), STAGING_VIEW)
    for table in (LIVE_MESSAGES, LIVE_CHANNELS, DAILY_FAULTS, SLIDING_ACTIVITY):
        materialize_view(table.read(tables), table.name)
    materialize_view(posting_bursts(tables), "posting_bursts")
    return tables.spark.sql(options.statement)


def _list_queries(_: Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    query = QUERIES[options.name]
    declared_params = list(inspect.signature(query).parameters.values())[2:]
    param_types = {
        param.name: param.annotation
        for param in declared_params
        if param.annotation in _PARSERS
    }
    required_params = {
        param.name for param in declared_params if param.default is param.empty
    }
    raw_params = dict(arg.partition("=")[::2] for arg in options.parameters)
    if not required_params <= raw_params.keys() <= param_types.keys():
        raise SystemExit(
            f"{options.name} takes {', '.join(param_types) or 'no parameters'}"
        )
    parsed_params = {
        name: _PARSERS[param_types[name]](value) for name, value in raw_params.items()
    }
    _write_result(
        query(get_or_create_session(options), options.tables, **parsed_params),
        options.output,
    )


def _write_result(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
        return
    records = to_json_records(result).take(MAX_PRINTED_ROWS + 1)
    if len(records) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"the result has over {MAX_PRINTED_ROWS:,} rows; write it with --output"
        )
    for record in records:
        print(record.json)
