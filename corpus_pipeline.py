"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last preserve their input columns. Null and empty texts pass the filters and are treated as
duplicates of each other, so one of them is retained, as with any group of duplicate rows. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.byte_bpe import Vocabulary, decode_tokens, encode_documents
from channelhouse.llm.decontamination import drop_contaminated
from channelhouse.llm.line_dedup import remove_repeated_lines
from channelhouse.llm.near_dedup import drop_near_duplicates
from channelhouse.llm.queries import RANK_FILE, digest_columns, toxicity_model
from channelhouse.llm.tables import load_corpus_table
from channelhouse.llm.texts import TERM
from channelhouse.llm.toxicity import drop_toxic
from channelhouse.scratch import materialize, rolling_table, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labeled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and drop documents that have no words left as a result."""
    other_columns = F.struct("*").dropFields("text").alias("rest")
    return (
        remove_repeated_lines(docs.select("doc_id", "text", other_columns))
        .filter((F.size("removed_lines") == 0) | F.col("text").rlike(TERM))
        .select("text", "rest.*")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(docs.columns)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and the decoded bytes."""
    vocabulary = Vocabulary.load(spark, RANK_FILE)
    decoded = decode_tokens(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", *digest_columns(), "token_ids")


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus's documents.

    Each intermediate result is materialized as Parquet and deleted once the next one is written.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with rolling_table() as replace_table:
        for _, stage in cleaning_stages:
            with scratch_scope():
                docs = replace_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
