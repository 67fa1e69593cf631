"""Column expressions for processing document text."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# A sequence of letters, combining marks and digits: a word without its punctuation.
TERM = r"[\p{L}\p{M}\p{N}]+"
# Sentinel for null ids in joins and sorts, so that those documents sort last.
MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY = ["doc_id", "text_hash"]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses ``lower`` as a fast path."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: Column, pattern: str = WORD) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def terms(text: Column) -> Column:
    """Tokenize the text into lowercase words, dropping punctuation."""
    return words(F.lower(text), TERM)


def joined_terms(text: Column) -> Column:
    """Return the ``terms`` joined by single spaces.

    For speed, the regex matches whole phrases and tries ASCII letters before Unicode classes.
    """
    phrase_pattern = f"{TERM}+(?: ?+(?:[{string.ascii_lowercase}]++|{TERM}+))*+"
    return F.array_join(words(F.lower(text), phrase_pattern), " ")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` and copying it out of its row only once."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def window_starts(items: Column, length: Column | int, step: int = 1) -> Column:
    """Return the 1-based starts of sliding windows. A shorter array has one partial window."""
    return F.sequence(
        F.lit(1), F.greatest(F.size(items) - length + step, F.lit(1)), F.lit(step)
    )


def select_with_document_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and a non-null ``DOCUMENT_KEY`` that distinguishes texts sharing an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc_id")
    return documents.select(doc_id, F.xxhash64("text").alias("text_hash"), *columns)


def pack_rows_with_key(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return select_with_document_key(documents, F.struct("*").alias("row"))


def restore_original_id(column: str = "doc_id") -> Column:
    """Restore the input id from a ``DOCUMENT_KEY`` id by mapping ``MAX_DOC_ID`` back to null."""
    return F.nullif(F.col(column), F.lit(MAX_DOC_ID)).alias(column)
