"""Normalize text into a template with typed placeholders for numbers, names and units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.texts import sanitize_text, words

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN = r"[0-9]++(?:[.,:/][0-9]++)*+|[\p{L}\p{M}\p{N}]+|[%\p{Sc}]"
# English number words, units, and function words (not names, even when they start a sentence).
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen half twice"
).split()
_COUNTED_UNITS = (
    "second minute hour day week month year millimeter centimeter meter kilometer millimetre"
    " centimetre metre kilometre yard mile acre milligram gram kilogram ton ounce pound lb"
    " milliliter liter litre cup pint quart gallon degree cent dollar euro watt volt byte"
).split()
_OTHER_UNITS = (
    "inch inches foot feet mm cm m km ft mg g kg oz ml l mph percent % $ € £ ¥".split()
)
_FUNCTION_WORDS = (
    "a after all an and are as at before but by can did do does each every for from he her his how"
    " i if in is it its no not of on or she so that the their then there these they this to was we"
    " what when where which while who why with you"
).split()


def add_template_columns(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: lowercase ``tokens`` and their ``template``.

    Words with an uppercase letter count as names, except function words. Punctuation is dropped.
    """
    units = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]

    def normalize_token(raw_token: Column, token: Column) -> Column:
        return (
            F.when(((token >= "0") & (token < ":")) | token.isin(_NUMBER_WORDS), NUMBER)
            .when(token.isin(units), UNIT)
            .when((raw_token != token) & ~token.isin(_FUNCTION_WORDS), NAME)
            .otherwise(token)
        )

    return (
        df.withColumn("text", words(sanitize_text(), _TOKEN))
        .withColumn("tokens", F.transform("text", lambda raw_token: F.lower(raw_token)))
        .withColumn("template", F.zip_with("text", "tokens", normalize_token))
        .drop("text")
    )
