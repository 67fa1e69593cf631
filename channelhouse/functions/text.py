"""Column expressions that extract words, prices, handles and entity spans from post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
PRICE_PATTERN = r"[0-9][0-9,]*+(?:\.[0-9]++)?(?= ?(?i:birr|etb))"
HANDLE_PATTERN = r"@([a-z0-9_]+)"


def text_length(text: Column | str) -> Column:
    """Return the number of code points, including whitespace."""
    return F.length(text)


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase runs of letters, marks and digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def is_content_word(word: Column) -> Column:
    """Return true for words of four or more characters with no digits, so not for ``500mg``."""
    return (F.length(word) >= 4) & ~word.rlike(r"\p{Nd}")


def price(line: Column | str) -> Column:
    """Extract the first birr amount, e.g. 1250.5 from ``1,250.50 Birr``, or null if absent."""
    return F.replace(F.regexp_substr(line, F.lit(PRICE_PATTERN)), F.lit(",")).try_cast(
        "double"
    )


def handles(text: Column | str) -> Column:
    """Extract the distinct ``@handles``, lowercased and without the ``@`` prefix."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(HANDLE_PATTERN), 1)
    )


def utf16_span(text: Column | str, offset: Column, length: Column) -> Column:
    """Extract a substring by offset and length in UTF-16 code units, as used by the source.

    Return null if the span is empty, is out of bounds or splits a surrogate pair.
    """
    utf16_bytes = F.encode(text, "UTF-16BE")
    byte_offset = offset.cast("long") * 2
    byte_length = length.cast("long") * 2

    def splits_surrogate_pair(position: Column) -> Column:
        high_byte = F.hex(F.substring(utf16_bytes, (position + 1).cast("int"), 1))
        return high_byte.between("DC", "DF")

    is_in_bounds = (
        (byte_offset >= 0)
        & (byte_length > 0)
        & (byte_offset + byte_length <= F.length(utf16_bytes))
    )
    has_valid_boundaries = ~splits_surrogate_pair(byte_offset) & ~splits_surrogate_pair(
        byte_offset + byte_length
    )
    span = F.substring(
        utf16_bytes, (byte_offset + 1).cast("int"), byte_length.cast("int")
    )
    return F.when(
        is_in_bounds, F.when(has_valid_boundaries, F.decode(span, "UTF-16BE"))
    )
