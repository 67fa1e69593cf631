"""Small input tables that cover as many edge cases as the inputs allow.

All data is synthetic, including the deliberately malformed files and payloads.
Values are drawn from short lists so that ties, duplicates and boundary cases are common.
"""

import json
import random
from datetime import timedelta, timezone

import numpy as np

from tests.support.rows import encode_pgm, utc

HOT_CHANNEL = "vexumbra_pharma"
# The last two names sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
TRACKED_CHANNELS = {
    HOT_CHANNEL: "Pharmaceutical",
    "Zed care": "Medical",
    "beta": "Cosmetics",
    "_hidden": None,
    "ጤና": "Veterinary",
    "ﬁne": "Medical",
    "😀shop": "Cosmetics",
}
CHANNELS = [
    *TRACKED_CHANNELS,
    *[HOT_CHANNEL] * 5,
    "Beta",
    " beta",
    "@beta",
    "stranger",
    "",
]
TERMS = {
    "cream": "Cream",
    "crème": "Cream",
    "ክሬም": "Cream",
    "serum": "Serum",
    "serums": "Serum",
    "gloves": "gloves",
    "b12": "Vitamin B12",
    "መድሃኒት": "Ä tonic",
    "unsold": "Unsold",
}
SEARCH_QUERIES = [
    *[
        "cream",
        "CREAM",
        "cream",
        "CRÈME",
        " serum ",
        "serum%birr",
        "c_eam",
        "💊",
        "_💊",
        "absent",
    ],
    *[
        "50%",
        "50\\%",
        "50\\",
        "\\\\",
        "s\\erum",
        "[a-z]",
        "(new)",
        "birr_",
        "%",
        "_",
        "",
        None,
    ],
]
CLASSES = ["person", "bottle", "cup", "Person"]

_LINES = [
    *[
        "Cream 90 birr",
        "CRÈME 1,250.50 Birr",
        "ክሬም 90ETB",
        "cream 0 birr",
        "cream 9,000 etb\r",
    ],
    *[
        "Serum 2 for 300 birr or 160 birr",
        "serum, serums 310birr",
        "serum and cream 400 birr",
    ],
    *[
        "Gloves\t15 ETB",
        "gloves 15\u00a0birr",
        "B12 75 birr",
        "b12birr",
        "መድሃኒት 💊 40 birr",
    ],
    *[
        "creams",
        "sreum",
        "serun",
        "glovs",
        "cre\u0301am",
        "መድሀኒት",
        "off by 50%",
        "(NEW) a\\b",
    ],
    *[
        "💊 #Sale 💊 #ጤና",
        "Order: @Desk_1 @desk_1",
        "ask @other9 or me@",
        "a b c d e",
        "",
    ],
    "SOLD OUT",
]
_COUNTERS = [0, 1, 10, 10, 12, 15, 20, 400, -3, 2**31 - 1, "12", None]
_INVALID_COUNTERS = ["1.2K", 17.5, 5_000_000_000, "", True, {"views": 3}, [4]]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    "7",
    '"views"',
    '{"id": 5, "views": 5, "me',
]
_DAYS = [
    "2024-11-03",
    "2024-11-30",
    "2024-12-01",
    "2024-12-08",
    "2024-12-30",
    "2025-01-15",
]
_OFFSETS = [timedelta(minutes=m) for m in (0, 0, 30, 60, 91, 360, 1350, 1440)]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    images = {generator.image_path(): generator.picture() for _ in range(150)}
    unusual_paths = [
        "top.jpg",
        "a/007.jpg",
        "a/7 (1).jpg",
        "a/7.JPG",
        "a/7.jpg.tmp",
        "a/b%20c/.8.jpg",
    ]
    images |= {path: generator.picture() for path in (*unusual_paths, f"a/{2**63}.jpg")}
    return {
        "tracked_channels": [
            {"channel_name": name, "channel_type": channel_type}
            for name, channel_type in {
                **TRACKED_CHANNELS,
                "never_loaded": "Medical",
            }.items()
        ],
        "raw_messages": generator.with_repeats(
            [generator.raw_row() for _ in range(1200)]
        ),
        "source_messages": generator.with_repeats(
            [generator.exported_row() for _ in range(200)]
        ),
        "lake_files": [generator.lake_file(index) for index in range(70)],
        "image_files": [
            {"image_path": path, "modified_at": generator.time(), "content": content}
            for path, content in images.items()
        ],
        "image_detections": generator.with_repeats(
            [row for _ in range(250) for row in generator.scoring()]
        ),
        "image_labels": generator.with_repeats(
            [generator.verdict() for _ in range(400)]
        ),
        "detector_classes": [
            {
                "class_id": 10 - index,
                "class_name": name,
                "pixels": template.ravel().tolist(),
            }
            for index, (name, template) in enumerate(zip(CLASSES, generator.templates))
        ],
        "product_terms": [
            {"term": term, "product_name": name} for term, name in TERMS.items()
        ],
        "saved_searches": [
            {"search_id": n, "term": term} for n, term in enumerate(SEARCH_QUERIES)
        ],
    }


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.pixels = np.random.default_rng(seed)
        # Two classes share a template, so their scores always tie.
        self.templates = self.pixels.integers(0, 256, (3, 8, 8))[[0, 1, 2, 2]]

    def mostly(self, default, alternatives=(None,), rate=0.06):
        return self.choice(alternatives) if self.random() < rate else default

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def without_some_keys(self, fields):
        return {key: value for key, value in fields.items() if self.random() > 0.05}

    def time(self):
        timestamp = utc(self.choice(_DAYS)) + self.choice(_OFFSETS)
        return timestamp + timedelta(microseconds=self.mostly(0, [-1, 1], 0.2))

    def post_time(self):
        edge_timestamps = map(
            utc,
            ["2021-01-01", "2025-04-01", "2025-04-01 00:00:00.000001", "2031-05-05"],
        )
        return self.mostly(self.time(), [None, *edge_timestamps], 0.1)

    def message_id(self):
        return self.mostly(
            self.randrange(1, 45), [7, 7, 7, 7, 0, -2, 1023, 1025, 2**40], 0.25
        )

    def image_path(self):
        return f"data/raw/images/{self.choice(list(TRACKED_CHANNELS))}/{self.message_id()}.jpg"

    def text(self):
        return self.mostly(
            "\n".join(self.choices(_LINES, k=self.choice([1, 1, 2, 3, 9])))
        )

    def payload(self, message_id, text):
        def random_counter():
            return self.mostly(self.choice(_COUNTERS), _INVALID_COUNTERS, 0.1)

        def random_entity():
            entity_type = self.mostly("MessageEntityHashtag", ["MessageEntityUrl"], 0.2)
            span = {
                "offset": self.randrange(-1, 5),
                "length": self.choice([0, 1, 2, 5, 900]),
            }
            return self.without_some_keys({"_": entity_type, **span})

        def random_reaction():
            emoticon = self.choice(["🔥", "❤", "❤\ufe0f", None])
            return {
                "emoticon": emoticon,
                "count": self.choice([1, 2, 9, 0, -1, 1.5, None]),
            }

        source = {
            "channel_name": self.choice([*CHANNELS, "gone"]),
            "message_id": self.message_id(),
        }
        posted_at = self.post_time()
        fields = {
            "id": message_id,
            "date": self.mostly(posted_at and str(posted_at), ["soon"]),
            "edit_date": self.mostly(str(self.time()), [None, "soon", 7], 0.3),
            "message": text,
            "media": self.choice(
                [None, {"_": "MessageMediaPhoto"}, {"_": "Poll", "views": 1}]
            ),
            "views": random_counter(),
            "forwards": random_counter(),
            "grouped_id": self.mostly(None, [1, 2, 2**60], 0.3),
            "fwd_from": self.mostly(None, [self.without_some_keys(source)], 0.5),
            "reply_to": self.mostly(
                None, [{"reply_to_msg_id": self.message_id()}], 0.6
            ),
            "entities": self.mostly(
                [random_entity() for _ in range(self.randrange(4))]
            ),
            "reactions": self.mostly(
                {"results": [random_reaction() for _ in range(self.randrange(4))]}
            ),
        }
        return self.without_some_keys(fields)

    def payload_text(self, message_id, text):
        serialized = json.dumps(
            self.payload(message_id, text), ensure_ascii=self.random() < 0.5
        )
        return self.mostly(serialized, _MALFORMED_PAYLOADS)

    def raw_row(self):
        message_id = self.mostly(self.message_id())
        text = self.text()
        return {
            "message_id": message_id,
            "channel_name": self.mostly(self.choice(CHANNELS)),
            "message_date": self.post_time(),
            "message_text": text,
            "has_image": self.choice([True, False, None]),
            "image_path": self.mostly(self.image_path(), rate=0.5),
            "scraped_at": self.mostly(self.time()),
            "raw_data": self.payload_text(message_id, text),
        }

    def exported_row(self):
        message_id = self.mostly(self.message_id(), [None, "seven", 7.5, True, 2**63])
        return {
            "channel_name": self.choice(CHANNELS),
            "run_at": utc("2025-03-30") + self.choice(_OFFSETS[-3:]),
            "payload": self.payload_text(message_id, self.text()),
            "photo": self.mostly(self.picture(), rate=0.4),
        }

    def lake_record(self):
        record = self.raw_row()
        for key in ("message_date", "scraped_at"):
            tz = timezone(timedelta(hours=self.choice([0, 3, -5.5])))
            record[key] = record[key] and record[key].astimezone(tz).isoformat()
        payload = self.payload(record["message_id"], record["message_text"])
        record["raw"] = self.mostly(payload, [None, '{"views": 3}', 7, []], 0.1)
        return self.without_some_keys(record)

    def lake_file(self, index):
        invalid_records = [
            *[{"message_id": value} for value in ("seven", 7.5, 2**63)],
            {"message_date": "yesterday"},
            {"scraped_at": "2025-02-30T00:00:00+00:00"},
            {"has_image": "perhaps"},
            {"channel_name": "ሀ" * 101},
        ]
        last_record = self.mostly(
            {"channel_name": "ሀ" * 100}, [*invalid_records, None, 7, []], 0.25
        )
        text = json.dumps(
            [*(self.lake_record() for _ in range(self.randrange(7))), last_record],
            indent=2,
        )
        directory = self.choice(
            ["2025-03-01/", "2025-03-02/", "2025-03-02/_late/a b/", "007/", ""]
        )
        extension = self.mostly(".json", [".JSON", ".json.tmp"])
        return {
            "file_path": f"{directory}channel {index}{extension}",
            "modified_at": self.time(),
            "content": self.mostly(
                text, ["", "[]", "{}", "null", text[:-9], text + text], 0.2
            ),
        }

    def picture(self):
        def random_tile():
            noise = self.pixels.integers(-1, 2, (8, 8)) * self.choice(
                [0, 0, 1, 12, 36, 200]
            )
            return (self.choice(list(self.templates)) + noise).clip(0, 255)

        greyscale = np.block([[random_tile() for _ in range(3)] for _ in range(2)])
        encoded = encode_pgm(
            greyscale[: self.choice([1, 8, 13, 16]), : self.choice([7, 8, 20, 24])]
        )
        return self.mostly(
            encoded, [b"", encoded[:-1], encoded + b"\n", b"<html>404</html>"], 0.12
        )

    def scoring(self):
        path = self.image_path()
        channel, stem = path.removesuffix(".jpg").split("/")[-2:]
        image_fields = {
            "image_path": self.mostly(path),
            "created_at": self.mostly(self.time()),
        }
        return [
            {
                **image_fields,
                "channel_name": self.mostly(channel),
                "message_id": self.mostly(int(stem)),
                "detected_class": self.choice([*CLASSES, "person", "none", None]),
                "confidence_score": self.choice(
                    [0.0, 0.15, 0.35, 0.5, 0.501, 0.95, 1.0, None]
                ),
            }
            for _ in range(self.randrange(1, 5))
        ]

    def verdict(self):
        category = self.choice(
            ["promotional", "promotional", "product_display", "unclear", None]
        )
        return {"image_path": self.image_path(), "judged_category": category}
