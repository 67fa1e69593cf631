"""Queries that run each operator on a full corpus table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.byte_bpe import Vocabulary, decode_tokens, encode_documents
from channelhouse.llm.decontamination import find_leaks
from channelhouse.llm.html_extraction import (
    extract_main_text,
    labeled_blocks,
    train_block_classifier,
)
from channelhouse.llm.language_model import score_documents
from channelhouse.llm.license_scan import scan_licenses
from channelhouse.llm.license_templates import standard_templates
from channelhouse.llm.line_dedup import remove_repeated_lines
from channelhouse.llm.near_dedup import find_near_duplicates
from channelhouse.llm.repetition import evaluate_repetition
from channelhouse.llm.substring_dedup import remove_repeated_passages
from channelhouse.llm.tables import load_corpus_table
from channelhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
_LANGUAGE_MODEL_FOLDS = 7
_TOXICITY_FOLDS = 4
_HELD_OUT_FOLD = 2


def is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds, assigned by the CRC32 of ``doc_id``; null for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
        == _HELD_OUT_FOLD
    )


def digest_columns() -> list[Column]:
    """Return the token count and SHA-256 digests of ``token_ids`` and the ``decoded`` bytes."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under a trigram model trained on 6/7 of the corpus."""
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS)
    scores = score_documents(load_corpus_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, ads, comments and other boilerplate."""
    classifier = train_block_classifier(labeled_blocks(spark))
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"), classifier)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both outputs."""
    vocabulary = Vocabulary.load(spark, RANK_FILE)
    encoded = encode_documents(
        load_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return decode_tokens(encoded, vocabulary).select("doc_id", *digest_columns())


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return evaluate_repetition(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).withColumn(
        "n_removed", F.size("removed_lines")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, verbatim or with substituted values."""
    tables = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(*tables).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_contains("leaks.reparameterized", True).alias("reparameterized"),
        F.coalesce(F.array_max("leaks.covered"), F.lit(0.0)).alias("covered"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common license notices and their positions in the documents."""
    return scan_licenses(
        load_corpus_table(spark, data_dir, "documents"), standard_templates(spark)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 3/4 of the labels, holding out the rest for evaluation."""
    labels = load_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(_TOXICITY_FOLDS)
    )
    return train_toxicity_model(load_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(_TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(load_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and kept text checksum."""
    zero = F.lit(0).cast("long")
    return remove_repeated_passages(
        load_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        F.aggregate(
            "removed_spans", zero, lambda acc, span: acc + span["length"]
        ).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
