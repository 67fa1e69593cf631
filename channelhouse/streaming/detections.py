"""Stream-stream join of scraped photo posts with their subsequent detections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import cached, union_batches
from channelhouse.operators.skew import join_many_to_many
from channelhouse.schemas import POST_KEY
from channelhouse.sources.warehouse import Transaction
from channelhouse.streaming.runtime import WarehouseSink

MAX_DELAY_MICROS = 24 * MICROS_PER_HOUR


def link_detections(
    sink: WarehouseSink, raw: DataFrame, detections: DataFrame
) -> StreamingQuery:
    """Join scrapes to same-image detections up to a day later and append to ``message_detections``.

    Either side may arrive first, and arbitrarily late, so both are retained indefinitely. They are
    stored in time-sorted Parquet tables instead of a state store, so a batch reads only its own and
    adjacent days and uses a regular batch join, which can spread a hot image key across tasks.
    """
    scrapes = filter_not_null(raw, "image_path", "scraped_at").select(
        F.col("id").alias("raw_id"),
        *POST_KEY,
        "image_path",
        F.unix_micros("scraped_at").alias("scraped_micros"),
    )
    boxes = filter_not_null(detections, "image_path", "created_at").select(
        F.col("id").alias("detection_id"),
        "detected_class",
        "image_path",
        F.unix_micros("created_at").alias("created_micros"),
    )

    def join_batch(transaction: Transaction, batch: DataFrame) -> None:
        existing_scrapes = transaction.read("seen_scrapes")
        with cached(batch):
            batch_scrapes = filter_not_null(batch, "raw_id").select(*scrapes.columns)
            batch_boxes = filter_not_null(batch, "detection_id").select(*boxes.columns)
            new_scrapes = transaction.append(
                "seen_scrapes", _sort_by_time(batch_scrapes)
            )
            new_boxes = transaction.append("seen_boxes", _sort_by_time(batch_boxes))
        all_boxes = transaction.read("seen_boxes")
        candidate_boxes = filter_to_adjacent_days(
            all_boxes, "created_micros", new_scrapes, "scraped_micros"
        )
        candidate_scrapes = filter_to_adjacent_days(
            existing_scrapes, "scraped_micros", new_boxes, "created_micros"
        )
        pairs = _join_scrapes_to_boxes(new_scrapes, candidate_boxes).union(
            _join_scrapes_to_boxes(candidate_scrapes, new_boxes)
        )
        transaction.append("message_detections", pairs)

    return sink.start(union_batches(scrapes, boxes), join_batch, merge=_sort_by_time)


def _sort_by_time(rows: DataFrame) -> DataFrame:
    """Sort either join side so that each Parquet page and file covers a narrow time range."""
    time_columns = [
        column
        for column in ("scraped_micros", "created_micros")
        if column in rows.columns
    ]
    return rows.orderBy(time_columns) if time_columns else rows


def filter_to_adjacent_days(
    stored: DataFrame,
    stored_time_column: str,
    incoming: DataFrame,
    incoming_time_column: str,
) -> DataFrame:
    """Filter stored rows to the days of the incoming rows and the days adjacent to them.

    Only distinct days are collected, which bounds the data on the driver. Each run of consecutive
    days gets its own range predicate, so the scan skips the days between a late row and today.
    """
    day = F.col(incoming_time_column) - F.pmod(
        incoming_time_column, F.lit(MAX_DELAY_MICROS)
    )
    ranges = []
    for (day_start,) in sorted(incoming.select(day).distinct().collect()):
        start = day_start - MAX_DELAY_MICROS
        end = day_start + 2 * MAX_DELAY_MICROS
        ranges.append(
            (ranges.pop()[0] if ranges and start <= ranges[-1][1] else start, end)
        )
    return stored.filter(_in_any_range(F.col(stored_time_column), ranges))


def _in_any_range(time: Column, ranges: list[tuple[int, int]]) -> Column:
    """Check whether ``time`` is in any half-open range, using a balanced OR tree to limit depth."""
    if len(ranges) > 1:
        return _in_any_range(time, ranges[::2]) | _in_any_range(time, ranges[1::2])
    return time.between(ranges[0][0], ranges[0][1] - 1) if ranges else F.lit(False)


def _join_scrapes_to_boxes(scrapes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Range-join on image and day, so each scrape is compared with only two days of boxes."""
    day = F.expr(f"scraped_micros div {MAX_DELAY_MICROS}")
    scrapes_by_day = scrapes.withColumn("day", F.explode(F.array(day, day + 1)))
    boxes_by_day = boxes.withColumn(
        "day", F.expr(f"created_micros div {MAX_DELAY_MICROS}")
    )
    delay = F.col("created_micros") - F.col("scraped_micros")
    return (
        join_many_to_many(scrapes_by_day, boxes_by_day, ["image_path", "day"])
        .filter(delay.between(0, MAX_DELAY_MICROS))
        .select(
            "raw_id",
            "detection_id",
            *POST_KEY,
            "detected_class",
            F.floor(delay / MICROS_PER_SECOND).alias("delay_seconds"),
        )
    )
