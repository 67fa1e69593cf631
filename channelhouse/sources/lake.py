"""Read and write the message lake: JSON files of scraped records, by scrape day and channel.

A landed lake has one JSON array per file, ``<YYYY-MM-DD>/<channel>.json``. A compacted lake has
JSON Lines in ``scrape_day=<day>`` partitions. Both layouts are read into the same columns.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.functions.payload import (
    has_long_number,
    is_present,
    json_object,
    variant_as_exact_type,
    parse_json_strict,
    quote_fractional_numbers,
    serialize_payload,
    unquote_fractions,
    with_nested_json,
)
from channelhouse.functions.times import parse_timestamp
from channelhouse.operators.frames import with_columns_no_pushdown
from channelhouse.schemas import MAX_NAME_LENGTH
from channelhouse.sources.exports import record_fields
from channelhouse.sources.files import list_files, read_files, write_files
from channelhouse.sources.filesystem import Folder

LAKE_SUFFIX = ".json"
# Most file systems limit file names to 255 bytes.
_MAX_STEM_BYTES = 240

# JSON keys of a lake record: the raw payload and the remaining fields.
PAYLOAD_KEY = "raw"
RECORD_KEYS = (
    "channel_name",
    "message_id",
    "message_date",
    "message_text",
    "has_image",
    "image_path",
    "scraped_at",
)

# Variants distinguish a missing key from a JSON null, and a number from a numeric string.
_VARIANTS = ", ".join(f"{key}: variant" for key in RECORD_KEYS)
_ARRAY_FILE_SCHEMA = f"array<struct<{PAYLOAD_KEY}: string, {_VARIANTS}>>"
_JSON_LINE_SCHEMA = f"""
    file_path string, position int, {PAYLOAD_KEY} variant, channel_name string, message_id bigint,
    message_date timestamp, message_text string, has_image boolean, image_path string,
    scraped_at timestamp, scrape_day string
"""


def read_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read JSON files as ``(file_path, content)``. A missing lake yields no rows."""
    files = list_files(spark, root, LAKE_SUFFIX).withColumnRenamed("path", "file_path")
    return read_files(files, root, "file_path")


def parse_lake_files(files: DataFrame, any_name: bool = False) -> DataFrame:
    """Parse and validate ``(file_path, content)`` into ``(file_path, status, reason, records)``.

    The status is ``ignored`` for other file extensions, ``malformed`` unless the content is a JSON
    array of objects, ``invalid`` if any value violates the schema, and ``ok`` otherwise. Only
    ``ok`` files have records. ``any_name`` skips the raw table's channel name length check.
    """
    is_json = F.col("file_path").endswith(LAKE_SUFFIX)
    text = F.when(is_json, F.col("content").cast("string"))
    parsed_df = with_columns_no_pushdown(
        files, found=parse_json_strict(text, _ARRAY_FILE_SCHEMA)
    )
    payloads = _extract_payloads(text, F.col("found")[PAYLOAD_KEY])
    records = F.zip_with(
        "found", payloads, lambda rec, raw: _validate_record(rec, raw, any_name)
    )
    validated_df = with_columns_no_pushdown(parsed_df, checked=records)

    validated = F.col("checked")
    is_malformed = validated.isNull() | F.exists(validated, F.isnull)
    invalid_key = F.array_min(validated.misfit)
    status = (
        F.when(~is_json, "ignored")
        .when(is_malformed, "malformed")
        .when(invalid_key.isNotNull(), "invalid")
        .otherwise("ok")
    )
    reason = (
        F.when(~is_json, f"the name does not end in {LAKE_SUFFIX}")
        .when(is_malformed, "not a JSON array of objects")
        .otherwise(F.concat(F.lit("a value of "), invalid_key, F.lit(" does not fit")))
    )
    records = F.when(status == "ok", validated.record)
    return validated_df.select(
        "file_path",
        status.alias("status"),
        reason.alias("reason"),
        records.alias("records"),
    )


def _extract_payloads(text: Column, payloads: Column) -> Column:
    """Extract the payloads of a file's records as JSON strings.

    Parsing payloads as strings is fast, but it conflates nulls with missing keys, unquotes string
    values and loses precision on long numbers. The few affected files are parsed again.
    """
    has_ambiguous = F.exists(payloads, F.isnull) | text.rlike(
        rf'"{PAYLOAD_KEY}"\s*:\s*"'
    )
    quoted = F.from_json(
        quote_fractional_numbers(text), f"array<struct<{PAYLOAD_KEY}: string>>"
    )
    lossless_payloads = F.transform(quoted[PAYLOAD_KEY], unquote_fractions)
    payloads = F.when(has_long_number(text), lossless_payloads).otherwise(payloads)

    def disambiguate(payload: Column, variant: Column) -> Column:
        is_ambiguous = (
            payload.isNull() | variant_as_exact_type(variant, "string").isNotNull()
        )
        return F.when(is_ambiguous, serialize_payload(variant)).otherwise(payload)

    variants = F.from_json(text, f"array<struct<{PAYLOAD_KEY}: variant>>")[PAYLOAD_KEY]
    return F.when(
        has_ambiguous, F.zip_with(payloads, variants, disambiguate)
    ).otherwise(payloads)


def _validate_record(record: Column, payload: Column, any_name: bool) -> Column:
    """Cast a record to the raw table's types and return it with its first invalid key, if any."""
    fields = {
        "message_id": variant_as_exact_type(record.message_id, "bigint"),
        "channel_name": record.channel_name.try_cast("string"),
        "message_date": parse_timestamp(record.message_date.try_cast("string")),
        "message_text": record.message_text.try_cast("string"),
        "has_image": F.when(record.has_image.isNull(), False).otherwise(
            variant_as_exact_type(record.has_image, "boolean")
        ),
        "image_path": record.image_path.try_cast("string"),
        "scraped_at": parse_timestamp(record.scraped_at.try_cast("string")),
        "raw_data": payload,
    }

    def validate_fields(typed: Column) -> Column:
        is_too_long = (
            F.lit(False) if any_name else F.length(typed.channel_name) > MAX_NAME_LENGTH
        )
        invalid_key = F.when(is_too_long, "channel_name")
        for key in ("message_id", "message_date", "has_image", "scraped_at"):
            invalid_key = invalid_key.when(
                typed[key].isNull() & is_present(record[key]), key
            )
        return F.struct(typed.alias("record"), invalid_key.alias("misfit"))

    typed_record = F.struct(*[value.alias(key) for key, value in fields.items()])
    return F.when(
        record.isNotNull(), F.transform(F.array(typed_record), validate_fields)[0]
    )


def to_raw_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode ``ok`` files into one row per record, with its ``file_path`` and ``position``."""
    # A non-outer explode would make Spark infer a filter that evaluates the records again.
    df = parsed_df.select(
        "file_path", F.posexplode_outer("records").alias("position", "record")
    )
    return df.filter(F.col("position").isNotNull()).select(
        "file_path", "position", "record.*"
    )


def file_report(parsed_df: DataFrame) -> DataFrame:
    """Report each file's status, reason, record count and number of null message IDs."""

    def count_elements(values: Column) -> Column:
        return F.coalesce(F.array_size(values), F.lit(0)).cast("long")

    message_ids = F.col("records.message_id")
    return parsed_df.select(
        "file_path",
        "status",
        "reason",
        count_elements(message_ids).alias("n_records"),
        count_elements(F.filter(message_ids, F.isnull)).alias("null_ids"),
    )


def scrape_day(file_path: Column | str) -> Column:
    """Extract the scrape day from the first segment of a lake file path."""
    return F.substring_index(file_path, "/", 1)


def read_message_lake(
    spark: SparkSession, root: str, layout: Literal["array", "lines"] = "array"
) -> DataFrame:
    """Read a landed (``array``) or compacted (``lines``) lake as raw rows.

    Files that fail parsing or validation are skipped; ``file_report`` lists them with a reason.
    """
    if layout == "array":
        df = to_raw_rows(parse_lake_files(read_lake_files(spark, root), any_name=True))
        return df.withColumn("scrape_day", scrape_day("file_path"))
    if layout != "lines":
        raise ValueError(f"unknown lake layout: {layout}")
    folders = [root] if Folder(spark, root).exists() else []
    lines_df = spark.read.schema(_JSON_LINE_SCHEMA).json(folders, mode="FAILFAST")
    return lines_df.withColumn("raw_data", serialize_payload(F.col(PAYLOAD_KEY))).drop(
        PAYLOAD_KEY
    )


def _serialize_record(df: DataFrame, *extra_keys: str) -> Column:
    """Serialize a raw row as a lake record with ISO-8601 timestamps and a nested JSON payload."""
    fields = json_object(*record_fields(df, [*RECORD_KEYS, *extra_keys]))
    payload = F.coalesce("raw_data", F.lit("null"))
    # Literal line breaks in JSON are always insignificant whitespace, so they are safe to strip.
    for line_break in "\r\n":
        payload = F.replace(payload, F.lit(line_break))
    return with_nested_json(fields, PAYLOAD_KEY, payload).alias("text")


def lake_file_name(channel_name: Column) -> Column:
    """Build a channel's escaped file name. Overlong names are truncated and get a hash suffix."""
    stem = channel_name
    for character, escape in {"%": "%25", "/": "%2F", "\0": "%00"}.items():
        stem = F.replace(stem, F.lit(character), F.lit(escape))
    truncated_stem = F.concat_ws(
        "~", F.left(stem, F.lit(40)), F.sha2(channel_name, 256)
    )
    safe_stem = F.when(F.octet_length(stem) <= _MAX_STEM_BYTES, stem).otherwise(
        truncated_stem
    )
    return F.concat(safe_stem, F.lit(LAKE_SUFFIX))


def write_message_lake(df: DataFrame, root: str) -> DataFrame:
    """Write raw rows as one file per ``scrape_date`` and channel, newest message first.

    Each file holds one scrape, so the scrape limit keeps it small. Only the file for the same
    day and channel is overwritten. Returns ``n_records`` per day and channel.
    """
    scrapes_df = df.groupBy("scrape_date", "channel_name").agg(
        F.collect_list(F.struct("message_id", _serialize_record(df))).alias("records")
    )
    lines = F.array_join(F.sort_array("records", asc=False).text, ",\n  ")
    file_name = lake_file_name(F.col("channel_name"))
    files = scrapes_df.select(
        "scrape_date",
        "channel_name",
        F.size("records").cast("long").alias("n_records"),
        F.concat_ws("/", F.col("scrape_date").cast("string"), file_name).alias("path"),
        F.concat(F.lit("[\n  "), lines, F.lit("\n]\n")).alias("content"),
    )
    return write_files(files, root).drop("path", "error")


def write_compacted_lake(df: DataFrame, root: str) -> None:
    """Write raw rows as JSON Lines partitioned by scrape day, using dynamic partition overwrite.

    Rows are range-partitioned by day and path, so a small day produces one file and a large day
    several. Sampling the range boundaries takes an extra pass over ``df``, which should be cached.
    """
    dated_df = df.withColumn("scrape_day", scrape_day("file_path"))
    partitioned_df = dated_df.repartitionByRange("scrape_day", "file_path", "position")
    lines_df = partitioned_df.select(
        "scrape_day", _serialize_record(df, "file_path", "position")
    )
    writer = lines_df.write.partitionBy("scrape_day")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)
