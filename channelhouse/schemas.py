"""Schemas of the input tables and the core warehouse tables."""

# Message ids are only unique within a channel, so a post needs a composite key.
POST_KEY = ["channel_name", "message_id"]

# Maximum length of a channel or class name in the warehouse, in characters.
MAX_NAME_LENGTH = 100

RAW_MESSAGES = """
    id bigint, message_id bigint, channel_name string, message_date timestamp,
    message_text string, has_image boolean, image_path string, scraped_at timestamp,
    raw_data string
"""

# Columns of the scraped record: every raw column except the id assigned at load time.
RECORD_COLUMNS = [column.split()[0] for column in RAW_MESSAGES.split(",")[1:]]

INPUT_TABLES = {
    "raw_messages": RAW_MESSAGES,
    "tracked_channels": "channel_name string, channel_type string",
    "source_messages": "channel_name string, run_at timestamp, payload string, photo binary",
    "lake_files": "file_path string, modified_at timestamp, content string",
    "image_files": "image_path string, modified_at timestamp, content binary",
    "image_detections": """
        id bigint, message_id bigint, channel_name string, image_path string,
        detected_class string, confidence_score double, created_at timestamp
    """,
    "image_labels": "image_path string, judged_category string",
    "detector_classes": "class_id bigint, class_name string, pixels array<int>",
    "product_terms": "term string, product_name string",
    "saved_searches": "search_id bigint, term string",
}

# Reading one of these tables before its first write returns an empty DataFrame.
WAREHOUSE_TABLES = {
    "raw_messages": f"{RAW_MESSAGES}, file_path string",
    "image_detections": """
        id bigint, message_id bigint, channel_name string, image_path string, box_index int,
        detected_class string, confidence_score double, image_category string,
        created_at timestamp
    """,
    "dim_channels": """
        channel_key bigint, channel_name string, channel_type string, first_post_date timestamp,
        last_post_date timestamp, total_posts bigint, total_images bigint
    """,
    "dim_dates": """
        date_key bigint, full_date timestamp_ntz, year int, month int, day int, week_of_year int,
        day_of_week int, day_name string, month_name string, is_weekend boolean
    """,
    "fct_messages": """
        message_id bigint, channel_key bigint, date_key bigint, channel_name string,
        message_date timestamp, message_text string, text_length int, has_image boolean,
        image_path string, views int, forwards int, scraped_at timestamp
    """,
    "load_log": "file_path string, status string, reason string, n_records bigint, null_ids bigint",
    "failed_images": "image_path string, error string",
    "live_messages": """
        channel_name string, message_id bigint, message_date timestamp, message_text string,
        has_image boolean, views int, forwards int, scraped_at timestamp, id bigint
    """,
    "live_channels": """
        channel_name string, first_post_date timestamp, last_post_date timestamp,
        total_posts bigint, total_images bigint, channel_type string
    """,
    "daily_faults": """
        scrape_day date, n_rows bigint, null_ids bigint, null_channels bigint, null_dates bigint,
        unlisted_rows bigint, future_rows bigint, bad_rows bigint
    """,
    "search_alerts": "search_id bigint, channel_name string, message_id bigint, raw_id bigint",
    "sliding_activity": """
        channel_name string, window_start timestamp, window_end timestamp, posts bigint
    """,
    "posting_slots": """
        channel_name string, slot bigint, burst_start timestamp, burst_end timestamp, posts bigint
    """,
    "seen_scrapes": """
        raw_id bigint, channel_name string, message_id bigint, image_path string,
        scraped_micros bigint
    """,
    "seen_boxes": """
        detection_id bigint, detected_class string, image_path string, created_micros bigint
    """,
    "message_detections": """
        raw_id bigint, detection_id bigint, channel_name string, message_id bigint,
        detected_class string, delay_seconds bigint
    """,
}
