"""End-to-end tests for the warehouse refresh, through the Python API and the CLI."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from channelhouse.cli import main
from channelhouse.cli.streams import STREAMS
from channelhouse.models.quality import QualityGateError
from channelhouse.plans.refresh import (
    STAGES,
    RefreshConfig,
    RefreshError,
    refresh_warehouse,
)
from channelhouse.queries import marts
from tests.support.detectors import StubDetector
from tests.support.rows import (
    message,
    encode_pgm,
    collect_rows,
    tracked_channels,
    utc,
    write_tables,
    write_tree,
)

BLACK, WHITE = (encode_pgm([[grey] * 16] * 8) for grey in (0, 255))
EXPORTED_POST = {
    "id": 3,
    "date": "2025-03-30 05:00:00+00:00",
    "message": "Hand cream",
    "media": {"_": "MessageMediaPhoto"},
}
LAKE_RECORD = {"channel_name": "shop", "message_id": 2, "raw": {"views": "1.2K"}}
DOWNSTREAM_STAGES = ["load", "build", "check", "enrich"]


@pytest.fixture
def data_dir(tmp_path):
    """Seed one post each in the raw table, lake and export, plus five the export overwrites."""
    run_at = utc("2025-03-30 06:00")
    source_row = {
        "channel_name": "shop",
        "run_at": run_at,
        "payload": json.dumps(EXPORTED_POST),
    }
    stored_images = {"1.jpg": WHITE, "2.jpg": b"", "3.jpg": BLACK[:-1]}
    return write_tables(
        tmp_path / "tables",
        tracked_channels=[{"channel_name": "shop", "channel_type": "Medical"}],
        source_messages=[{**source_row, "photo": BLACK}],
        lake_files=[
            {
                "file_path": "2025-03-30/deeper/shop.json",
                "content": json.dumps([LAKE_RECORD]),
            },
            {
                "file_path": "2025-03-30/shop.json",
                "content": json.dumps([LAKE_RECORD] * 5),
            },
        ],
        raw_messages=[
            message("shop", 1, "2025-01-01"),
            message("shop", None, "2025-01-01"),
        ],
        image_files=[
            {"image_path": f"data/raw/images/shop/{name}", "content": content}
            for name, content in stored_images.items()
        ],
        image_detections=[{"detected_class": "cup"}],
        saved_searches=[{"search_id": 1, "term": "cream"}],
        detector_classes=[{"class_id": 0, "class_name": "person", "pixels": [0] * 64}],
    )


@pytest.fixture
def run(spark, tmp_path):
    return RefreshConfig(
        as_of=utc("2025-04-01"),
        tracked=tracked_channels(spark, shop="Medical"),
        lake_root=write_tree(tmp_path / "lake", {"day/shop.json": [LAKE_RECORD]}),
        store_root=write_tree(tmp_path / "store", {"shop/2.jpg": []}),
        detector=StubDetector(),
    )


def test_each_stage_reads_upstream_output(spark, data_dir):
    assert dict(collect_rows(marts.refresh_warehouse(spark, data_dir))) == {
        "raw_rows": 4,
        "fact_rows": 3,
        "channel_rows": 1,
        "date_rows": 3,
        # One null ID, plus a null date in each of the raw, date dimension and fact tables.
        "failed_checks": 4,
        # The existing row, one for the white image, and two person detections in the new 3.jpg.
        "detection_rows": 4,
        "failed_images": 1,
    }


def test_refresh_stops_at_failed_stage_and_resumes_on_restart(warehouse, run):
    with pytest.raises(RefreshError) as exc_info:
        refresh_warehouse(warehouse, replace(run, strict=True), DOWNSTREAM_STAGES)
    assert list(exc_info.value.statuses.values()) == [
        "done",
        "failed",
        "not run",
        "not run",
    ]
    assert warehouse.read("dim_channels").isEmpty()

    statuses = refresh_warehouse(warehouse, run, DOWNSTREAM_STAGES)
    assert list(statuses.values()) == ["skipped", "done", "done", "done"]
    assert (
        warehouse.read("raw_messages").count()
        == warehouse.read("fct_messages").count()
        == 1
    )

    tables_before = warehouse.snapshot().tables
    for timestamp in ("2025-04-01T00:00Z", "2025-04-01", "2025-04-01T03:00+03:00"):
        rerun_config = replace(run, as_of=datetime.fromisoformat(timestamp))
        assert set(
            refresh_warehouse(warehouse, rerun_config, DOWNSTREAM_STAGES).values()
        ) == {"skipped"}
    assert warehouse.snapshot().tables == tables_before


def test_quality_gate_fails_refresh_after_saving_report_and_again_on_restart(
    warehouse, run
):
    for _ in range(2):
        with pytest.raises(RefreshError) as exc_info:
            refresh_warehouse(
                warehouse, replace(run, fail_on_error=True), DOWNSTREAM_STAGES
            )
        assert isinstance(exc_info.value.__cause__, QualityGateError)
    assert warehouse.read("quality_report").count() == 18
    assert warehouse.read("image_detections").isEmpty()


def test_missing_inputs_raise_before_any_stage_runs(warehouse, run):
    with pytest.raises(ValueError, match="stage enrich needs detector"):
        refresh_warehouse(warehouse, replace(run, detector=None), DOWNSTREAM_STAGES)
    assert warehouse.snapshot().tables == {}


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs a CLI command, asserts success and returns its stdout lines."""

    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.splitlines()

    return run_cli


def field(lines, name):
    return [json.loads(line)[name] for line in lines]


def test_cli_builds_and_queries_warehouse(command, data_dir, tmp_path):
    warehouse_dir = tmp_path / "house"
    command(
        "adopt",
        warehouse_dir,
        "raw_messages",
        "--parquet",
        f"{data_dir}/raw_messages.parquet",
    )
    path_args = [
        "--tables",
        data_dir,
        "--lake",
        tmp_path / "lake",
        "--store",
        tmp_path / "store",
    ]
    assert field(command("refresh", warehouse_dir, *path_args), "stages") == [
        dict.fromkeys(STAGES, "done")
    ]

    assert field(command("channels", warehouse_dir), "total_posts") == [2]
    assert field(command("recent", warehouse_dir), "message_id") == [3, 1]
    assert field(
        command("recent", warehouse_dir, "--channel", "shop", "--limit", 1),
        "message_id",
    ) == [3]
    assert field(command("search", warehouse_dir, "CREAM"), "message_text") == [
        "Hand cream"
    ]
    assert field(command("detections", warehouse_dir), "detection_count") == [2]
    assert field(command("stats", warehouse_dir), "total_with_images") == [1]
    assert field(
        command("sql", warehouse_dir, "SELECT count(*) AS n FROM stg_messages"), "n"
    ) == [2]
    assert field(command("query", "message_id_gaps", warehouse_dir), "gap_start") == [2]
    assert field(command("upkeep", warehouse_dir, "quarantine"), "rows") == [1]
    assert command("unused", warehouse_dir) == []
    command("upkeep", warehouse_dir, "quarantine")
    assert len(command("unused", warehouse_dir)) == 1


def test_purged_channel_is_not_reloaded_and_its_files_are_listed(
    command, data_dir, tmp_path
):
    warehouse_dir, lake_dir, store_dir = (
        tmp_path / name for name in ("house", "lake", "store")
    )
    path_args = ["--tables", data_dir, "--lake", lake_dir, "--store", store_dir]
    mixed_records = [
        {"message_id": 8, "channel_name": name} for name in ("shop", "Shop", None)
    ]
    write_tree(
        lake_dir, {"old/mixed.json": mixed_records, "old/deep/shop.json.tmp": b""}
    )
    command("refresh", warehouse_dir, *path_args)
    first_output, second_output = (
        command("purge", warehouse_dir, "shop", *path_args) for _ in range(2)
    )
    remaining = dict(
        zip(field(first_output, "store"), field(first_output, "items_after"))
    )
    assert (
        remaining["raw_messages"],
        remaining["lake_files"],
        remaining["image_detections"],
    ) == (2, 1, 0)
    assert (
        field(second_output, "items_before")
        == field(second_output, "items_after")
        == list(remaining.values())
    )
    purged_uris = field(
        command("sql", warehouse_dir, "SELECT uri FROM purged_files"), "uri"
    )
    assert sorted(uri.split("/")[-1] for uri in purged_uris) == [
        "3.jpg",
        "shop.json",
        "shop.json.tmp",
    ]

    command("refresh", warehouse_dir, *path_args, "--stages", "load", "build", "enrich")
    assert field(command("channels", warehouse_dir), "channel_name") == ["Shop", None]
    assert command("detections", warehouse_dir) == []


def test_watch_ingests_each_lake_file_exactly_once(command, warehouse, tmp_path):
    for files in (
        {"1/a.json": [LAKE_RECORD]},
        {"2/a.json": [LAKE_RECORD], "2/_b.json": [{}]},
    ):
        command("watch", warehouse.root, "--lake", write_tree(tmp_path / "lake", files))
    assert warehouse.read("raw_messages").count() == 3


def test_all_streams_consume_lake_and_image_store_concurrently(
    command, data_dir, tmp_path
):
    post = {
        **LAKE_RECORD,
        "message_date": "2025-03-01T10:00:00Z",
        "message_text": "Hand cream",
    }
    for day in ("2025-03-01", "2025-03-02"):
        lake_dir = write_tree(
            tmp_path / "lake", {f"{day}/_shop.json": [{**post, "scraped_at": day}]}
        )
        store_dir = write_tree(tmp_path / "store", {f"shop/{day}.jpg": WHITE})
        path_args = ["--lake", lake_dir, "--store", store_dir]
        command("watch", data_dir, *path_args, "--only-new", "--streams", *STREAMS)

    expected = {
        "count(*) FROM raw_messages": 1,
        "count(*) FROM image_detections": 2,
        "count(*) FROM live_messages": 1,
        "total_posts FROM live_channels": 2,
        "count(*) FROM search_alerts": 1,
        "sum(future_rows) FROM daily_faults": 1,
        "sum(posts) FROM sliding_activity": 4,
        "posts FROM posting_bursts": 1,
    }
    subqueries = ", ".join(f"(SELECT {query})" for query in expected)
    [actual] = field(
        command("sql", data_dir, f"SELECT array({subqueries}) AS totals"), "totals"
    )
    assert dict(zip(expected, actual)) == expected
