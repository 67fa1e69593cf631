"""Tests that streaming output is independent of arrival order, batching and restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from channelhouse.analytics.overview import list_channels
from channelhouse.functions.times import in_utc
from channelhouse.queries.definitions import sql_definition
from channelhouse.sources.datasets import load_table, stream_table
from channelhouse.sources.warehouse import Warehouse
from channelhouse.streaming import activity, detections, files, messages, runtime
from channelhouse.streaming.feeds import keep_polling
from channelhouse.streaming.runtime import WarehouseSink, create_stream_session
from tests.support.comparison import connect_duckdb
from tests.support.detectors import StubDetector
from tests.support.rows import (
    make_arrow_table,
    collect_rows,
    tracked_channels,
    utc,
    collect_values,
    write_tree,
)

# Stream name -> (job, additional input table, result reader).
STREAMS = {
    "stream_current_messages": (
        messages.track_current_messages,
        None,
        lambda snapshot: messages.LIVE_MESSAGES.read(snapshot).drop("id"),
    ),
    "stream_channel_stats": (
        messages.track_channel_stats,
        "tracked_channels",
        lambda snapshot: list_channels(messages.LIVE_CHANNELS.read(snapshot)),
    ),
    "stream_search_alerts": (
        messages.raise_search_alerts,
        "saved_searches",
        lambda snapshot: snapshot.read("search_alerts"),
    ),
    "stream_quality_monitor": (
        messages.monitor_quality,
        "tracked_channels",
        messages.DAILY_FAULTS.read,
    ),
    "stream_sliding_activity": (
        activity.track_sliding_activity,
        None,
        activity.SLIDING_ACTIVITY.read,
    ),
    "stream_posting_bursts": (
        activity.track_posting_bursts,
        None,
        activity.posting_bursts,
    ),
    "stream_message_detections": (
        detections.link_detections,
        "image_detections",
        lambda snapshot: snapshot.read("message_detections"),
    ),
}
STREAMED_TABLES = ["raw_messages", "image_detections"]
CRASH_POINTS = [None, "before the commit", "after the commit"]


class CrashingWarehouse(Warehouse):
    """Warehouse that fails once a batch is written, just before or just after the commit."""

    def __init__(self, spark, root, crash_point):
        super().__init__(spark, root)
        publish = self._manifests.publish

        def simulate_crash(name, content):
            if crash_point == "after the commit":
                publish(name, content)
            raise OSError(f"crashed {crash_point}")

        self._manifests.publish = simulate_crash


def drain_stream(start_query, warehouse, checkpoint, crash_point):
    """Process all available input, first simulating a failed run if `crash_point` is set."""
    if crash_point:
        crashing_warehouse = CrashingWarehouse(
            warehouse.spark, warehouse.root, crash_point
        )
        with pytest.raises(StreamingQueryException, match=crash_point):
            start_query(
                WarehouseSink(crashing_warehouse, str(checkpoint))
            ).awaitTermination()
    start_query(WarehouseSink(warehouse, str(checkpoint))).awaitTermination()


@pytest.fixture(scope="module")
def streamed(spark, awkward_dir, tmp_path_factory):
    """Run all `STREAMS` concurrently over three batches and snapshot their shared warehouse."""
    folder = tmp_path_factory.mktemp("streams")
    warehouse = Warehouse(spark, folder / "warehouse")
    session = create_stream_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def read_source(table):
        if table in STREAMED_TABLES:
            return stream_table(session, str(folder), table)
        return load_table(session, awkward_dir, table)

    def run_stream(name, crash_point):
        job, extra_table, _ = STREAMS[name]
        inputs = [
            read_source(table) for table in ("raw_messages", extra_table) if table
        ]
        drain_stream(
            lambda sink: job(sink, *inputs), warehouse, folder / name, crash_point
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(runtime, "MAX_WRITES", 1)
        for batch_index, crash_point in enumerate(CRASH_POINTS):
            for table in STREAMED_TABLES:
                rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
                shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
                batch = rows.take(shuffled_indices[batch_index :: len(CRASH_POINTS)])
                pq.write_to_dataset(batch, folder / f"{table}.parquet")
            list(pool.map(run_stream, STREAMS, [crash_point] * len(STREAMS)))
    return warehouse.snapshot()


def test_each_matching_post_raises_one_alert_referencing_a_matching_row(
    streamed, awkward_dir
):
    with connect_duckdb(awkward_dir) as connection:
        matches = connection.sql(f"""WITH {sql_definition("_matches")}
            SELECT search_id, channel_name, message_id, id FROM matches
            WHERE channel_name IS NOT NULL""").fetchall()
    alerts = collect_rows(streamed.read("search_alerts"))
    assert set(alerts) <= set(matches)
    assert sorted(alert[:3] for alert in alerts) == sorted(
        {match[:3] for match in matches}
    )


@pytest.fixture
def lake(spark, tmp_path):
    return files.create_lake_feed(
        spark, str(tmp_path / "lake"), str(tmp_path / "journal")
    )


def test_lake_files_are_loaded_exactly_once_across_crashes(warehouse, lake, tmp_path):
    for day, crash_point in enumerate(CRASH_POINTS):
        # The malformed files are synthetic test data.
        new_files = {
            "a b.json": [{"message_id": day}] * 2,
            "cut.json": b"[{",
            "empty.json": b"",
        }
        write_tree(tmp_path / "lake" / f"day={day}" / "deep", new_files)
        lake.poll()
        start_query = partial(files.ingest_lake_incremental, lake=lake)
        drain_stream(start_query, warehouse, tmp_path / "progress", crash_point)

    raw_df = warehouse.read("raw_messages")
    assert collect_rows(raw_df.orderBy("id"), "file_path", "message_id") == [
        (f"day={day}/deep/a b.json", day) for day in (0, 0, 1, 1, 2, 2)
    ]
    assert len(set(collect_values(raw_df, "id"))) == 6
    assert (
        sorted(collect_values(warehouse.read("load_log"), "status"))
        == ["malformed"] * 6 + ["ok"] * 3
    )


def test_images_are_scored_exactly_once_across_crashes(spark, warehouse, tmp_path):
    image_feed = files.create_image_feed(
        spark, str(tmp_path / "store"), str(tmp_path / "journal")
    )
    images_df = files.read_image_stream(image_feed)
    detector = StubDetector()
    for message_id, crash_point in enumerate(CRASH_POINTS):
        name = f"{message_id}.jpg"
        new_files = {f"shop/{name}": [[1, 0.5]], f"_late/{name}": [], name: b"?"}
        write_tree(tmp_path / "store", new_files)
        image_feed.poll()
        start_query = partial(
            files.enrich_images_incremental, files=images_df, detector=detector
        )
        drain_stream(start_query, warehouse, tmp_path / "progress", crash_point)

    detection_rows = collect_rows(
        warehouse.read("image_detections"), "detected_class", "message_id"
    )
    assert sorted(detection_rows) == [
        (name, message_id) for name in ("bottle", "none") for message_id in range(3)
    ]
    failed_paths = collect_values(warehouse.read("failed_images"), "image_path")
    assert sorted(failed_paths) == ["0.jpg", "1.jpg", "2.jpg"]


def test_file_is_reloaded_only_when_content_changes(warehouse, lake, tmp_path):
    start_query = partial(files.ingest_lake_incremental, lake=lake)
    # Rewrite the file with identical content, then modify it twice before the next stream run.
    for versions in ([1], [1, 2, 3]):
        for message_id in versions:
            write_tree(
                tmp_path / "lake", {"day/.shop.json": [{"message_id": message_id}]}
            )
            lake.poll()
        drain_stream(start_query, warehouse, tmp_path / "progress", None)
    assert sorted(collect_values(warehouse.read("raw_messages"), "message_id")) == [
        1,
        3,
    ]


def test_replaying_same_day_rescrapes_loads_each_run_once(
    spark, warehouse, lake, tmp_path
):
    runs = [
        {
            "channel_name": "_shop",
            "run_at": utc(f"2025-03-30 0{hour}:00"),
            "payload": '{"id": 1}',
        }
        for hour in (9, 1, 1)
    ]
    pq.write_table(
        make_arrow_table("source_messages", runs), tmp_path / "source_messages.parquet"
    )
    exported_df = stream_table(spark, str(tmp_path), "source_messages", whole=True)
    tracked_df = tracked_channels(spark, _shop=None)
    start_query = partial(
        files.land_and_load_runs, exported=exported_df, tracked=tracked_df, lake=lake
    )
    drain_stream(start_query, warehouse, tmp_path / "progress", "after the commit")
    scrape_times = collect_values(
        warehouse.read("raw_messages").orderBy("id"), "scraped_at"
    )
    assert [timestamp.hour for timestamp in map(in_utc, scrape_times)] == [1, 9]
    [landed_record] = json.loads((tmp_path / "lake/2025-03-30/_shop.json").read_text())
    assert landed_record["scraped_at"] == "2025-03-30T09:00:00+00:00"


def test_running_stream_ingests_hidden_file(warehouse, lake, tmp_path):
    sink = WarehouseSink(warehouse, str(tmp_path / "progress"), "1 second")
    query = files.ingest_lake_incremental(sink, lake)
    with ThreadPoolExecutor(1) as pool:
        polling_future = pool.submit(keep_polling, [lake], [query], sink.interval)
        write_tree(tmp_path / "lake", {"day/_shop.json": [{"message_id": 1}]})
        deadline = time.monotonic() + 120
        while warehouse.read("raw_messages").isEmpty() and time.monotonic() < deadline:
            time.sleep(0.5)
        query.stop()
        polling_future.result()
    assert collect_values(warehouse.read("raw_messages"), "file_path") == [
        "day/_shop.json"
    ]


def test_late_rows_scan_only_same_and_adjacent_days(spark, tmp_path):
    day_micros = detections.MAX_DELAY_MICROS
    spark.range(0, 40 * day_micros, day_micros // 2, 40).toDF("time").write.parquet(
        str(tmp_path / "stored")
    )
    batch_df = spark.createDataFrame(
        [(5 * day_micros,), (38 * day_micros + 1,), (39 * day_micros,)], "time long"
    )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    filtered_df = detections.filter_to_adjacent_days(
        stored_df, "time", batch_df, "time"
    )
    assert {row.time // day_micros for row in filtered_df.collect()} == {
        4,
        5,
        6,
        37,
        38,
        39,
    }
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 12
