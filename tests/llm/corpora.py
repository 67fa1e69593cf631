"""Small synthetic corpora that cover edge cases."""

import random
import re
import string

import pyarrow as pa

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa te vi zo pa é ü ñ ße".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words terms line line_no row block bucket fingerprint feature score start text_hash n_words"
    " component kept trains toxic count template shingles offset item_id"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").translate(_LOWER_ASCII))


def generate_text(rng, n_words, syllables=3):
    """Generate random words. Fewer ``syllables`` give a smaller vocabulary."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=syllables)) for _ in range(n_words)
    )


def make_edge_case_documents(long_text_words=30_000):
    """Return ``(doc_id, text)`` rows that cover edge cases.

    Includes null, blank and long texts, unusual whitespace, and null and duplicate ids.
    """
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 40)
    shared_text = generate_text(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "ONE"),
        (9005, "no break em \x1c\x85 nul\x00 İI ǅ 😀 ሰላም é ÉCOLE"),
        (9006, generate_text(rng, long_text_words)),
        (9007, "again " * (long_text_words // 10)),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, generate_text(rng, 25)),
        (9009, shared_text),
        (None, shared_text),
        (None, None),
        (-4, f"  {shared_text}\n\n{duplicate_text}\r\n"),
    ]


def make_df(spark, rows, columns=("doc_id", "text"), partitions=3):
    """Build a DataFrame of an id and string columns, plus extra columns to test name collisions."""
    types = [pa.int64(), *[pa.string()] * (len(columns) - 1)]
    data_arrays = {
        name: pa.array([row[i] for row in rows], types[i])
        for i, name in enumerate(columns)
    }
    conflicting_arrays = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["clash"] * len(rows), pa.string())
    )
    return spark.createDataFrame(
        pa.table(conflicting_arrays | data_arrays)
    ).repartition(partitions)
