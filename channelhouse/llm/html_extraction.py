"""Extract the main text of web pages, using shallow block features to remove boilerplate.

Following Kohlschütter et al. (2010), a decision tree classifies each block by the word count and
link density of the block and its two neighbors. It also uses the region inferred from the markup.
"""

from importlib.resources import files

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.batches import arrow_schema, map_column
from channelhouse.llm.decision_tree import Split, fit_tree, predict
from channelhouse.llm.html_blocks import Region, text_blocks
from channelhouse.llm.texts import sanitize_text
from channelhouse.operators.frames import collect_at_most

MAX_LABELED_BLOCKS = 20_000
_BLOCKS_SCHEMA = """
    blocks array<struct<text: string, words: int, link_words: int, heading: int, region: int>>
"""


def labeled_blocks(spark: SparkSession) -> DataFrame:
    """Load hand-labeled blocks from synthetic pages with common layouts."""
    with (files(__package__) / "labeled_blocks.csv").open(encoding="utf-8") as file:
        blocks = pd.read_csv(file).reset_index(names="position")
    blocks["region"] = [int(Region[name.upper()]) for name in blocks["region"]]
    return spark.createDataFrame(pa.Table.from_pandas(blocks))


def train_block_classifier(labeled: DataFrame, max_depth: int = 8) -> Split | bool:
    """Fit a decision tree to a DataFrame with the ``labeled_blocks`` schema.

    Raises an error if there are more than ``MAX_LABELED_BLOCKS`` training rows.
    """
    block = F.struct("position", "words", "link_words", "heading", "region", "is_main")
    pages = labeled.groupBy("page").agg(
        F.sort_array(F.collect_list(block)).alias("blocks")
    )

    def build_example(block: Column, position: Column) -> Column:
        features = (
            value.alias(name) for name, value in _build_block_features(position).items()
        )
        return F.struct(*features, block["is_main"].cast("int").alias("is_main"))

    examples = pages.select(F.inline(F.transform("blocks", build_example))).dropna()
    rows = collect_at_most(examples, MAX_LABELED_BLOCKS, "labeled blocks")
    train_pdf = pd.DataFrame(rows, columns=examples.columns)
    return fit_tree(
        train_pdf.drop(columns="is_main"), train_pdf["is_main"].to_numpy(), max_depth
    )


def extract_main_text(pages: DataFrame, classifier: Split | bool) -> DataFrame:
    """Extract each page's main content, with one block per line.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_blocks`` for every input row,
    regardless of its ID. The text is empty if ``html`` is null, empty or has no main blocks.
    Malformed markup is parsed leniently, and ``<br>`` counts as a space. Long pages are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    blocks_type = arrow_schema(_BLOCKS_SCHEMA).field("blocks").type
    parsed = map_column(
        pages.select("page_id", "url", sanitize_text("html").alias("html")),
        "html",
        lambda html_batch: [
            pa.array(map(text_blocks, html_batch.to_pylist()), blocks_type)
        ],
        _BLOCKS_SCHEMA,
    )
    main_blocks = F.filter(
        "blocks",
        lambda _, position: predict(classifier, _build_block_features(position)),
    )
    extracted = parsed.withColumn("text", F.array_join(main_blocks["text"], "\n"))
    sizes = F.length("text").cast("long").alias("n_chars"), F.size("blocks").alias(
        "n_blocks"
    )
    return extracted.select("page_id", "url", "text", *sizes)


def _build_block_features(position: Column) -> dict[str, Column]:
    """Build features for the block at ``position``. Features of missing neighbors default to 0."""
    features = {name: F.get("blocks", position)[name] for name in ("region", "heading")}
    for prefix, offset in (("own", 0), ("previous", -1), ("next", 1)):
        block = F.get("blocks", position + offset)
        density = block["link_words"] / F.greatest(block["words"], F.lit(1))
        features[f"{prefix}_link_density"] = F.coalesce(density, F.lit(0.0))
        features[f"{prefix}_words"] = F.coalesce(block["words"], F.lit(0))
    return features
