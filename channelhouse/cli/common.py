"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from channelhouse.imaging.detectors import Detector, build_template_detector
from channelhouse.imaging.neural import load_onnx_detector
from channelhouse.session import build_session
from channelhouse.sources.datasets import load_table
from channelhouse.sources.warehouse import Warehouse


def add_command(commands, name: str, run: Callable, purpose: str) -> ArgumentParser:
    parser = commands.add_parser(name, help=purpose, description=purpose)
    parser.set_defaults(run=run)
    return parser


def add_warehouse_command(
    commands, name: str, run: Callable, purpose: str
) -> ArgumentParser:
    parser = add_command(commands, name, run, purpose)
    parser.add_argument("warehouse", help="root folder of the warehouse")
    return parser


def add_input_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", help="folder of input tables; by default the warehouse's"
    )
    parser.add_argument("--lake", required=True, help="root folder of the message lake")
    parser.add_argument("--store", help="folder that image paths are relative to")
    parser.add_argument(
        "--only-new", action="store_true", help="skip known posts and images"
    )
    parser.add_argument(
        "--model", help="an ONNX detector to use in place of the templates"
    )
    parser.add_argument(
        "--classes", help="its class names, one per line, if the model has none"
    )


def get_or_create_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(get_or_create_session(options), options.warehouse)


def load_input_table(options: Namespace, table: str) -> DataFrame:
    return load_table(
        get_or_create_session(options), options.tables or options.warehouse, table
    )


def load_detector(options: Namespace) -> Detector:
    if options.model is None:
        return build_template_detector(load_input_table(options, "detector_classes"))
    return load_onnx_detector(
        get_or_create_session(options), options.model, options.classes
    )
