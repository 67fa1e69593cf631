"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

A probe into one global tree would visit a fraction of all fingerprints. Instead, each pigeonhole
bucket has its own tree, and a fingerprint searches only the trees of its buckets, which contain
all its neighbors. Trees are built on the executors and stored in shards of bounded size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.batches import arrow_schema, to_list_array
from channelhouse.llm.bk_trees import BKForest, build_forest, search_forest
from channelhouse.llm.simhash import explode_buckets, pigeonhole_masks, simhash
from channelhouse.llm.texts import (
    DOCUMENT_KEY,
    restore_original_id,
    select_with_document_key,
    pack_rows_with_key,
    lower_ascii,
    sanitize_text,
    window_starts,
    words,
)
from channelhouse.operators.graphs import connected_components
from channelhouse.operators.skew import (
    broadcast_if_small,
    lookup,
    lookup_reference_table,
)
from channelhouse.scratch import materialize
from channelhouse.session import parallelism

SHARD_ROWS = 4_096
_TREE_ROWS = 128
_SHARD_FIELDS = ("doc_id", *BKForest._fields)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id`` (its component's smallest id).

    Fingerprints within Hamming distance ``max_distance`` are linked into connected components.
    A text shorter than a shingle is treated as one shingle; null or blank text has fingerprint 0.

    Rows with the same id and text are deduplicated. Different texts with the same id are separate
    documents. Null ids sort last. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    clustered = _assign_components(documents, shingle_words, max_distance, shard_rows)
    labeled = clustered.withColumn("component_id", F.col("component.doc_id"))
    return labeled.select(
        restore_original_id(), "fingerprint", restore_original_id("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each ``find_near_duplicates`` component."""
    clustered = _assign_components(documents, shingle_words, max_distance, SHARD_ROWS)
    min_id_docs = clustered.filter(F.col("doc_id") == F.col("component.doc_id"))
    keys_to_keep = min_id_docs.groupBy("component", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    retained = pack_rows_with_key(documents).join(
        materialize(keys_to_keep), DOCUMENT_KEY, "left_semi"
    )
    return retained.dropDuplicates(DOCUMENT_KEY).select("row.*")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = select_with_document_key(
        documents, words(lower_ascii(sanitize_text())).alias("words")
    )
    starts = tokenized.withColumn(
        "start", F.explode(window_starts(F.col("words"), shingle_words))
    )
    shingle = F.array_join(F.slice("words", "start", shingle_words), " ")
    feature = F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)
    return simhash(starts.withColumn("feature", feature), DOCUMENT_KEY)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return each document's key, ``fingerprint`` and ``component`` (smallest connected node)."""
    fingerprints = materialize(_compute_fingerprints(documents, shingle_words))
    # Collapse identical fingerprints so that exact duplicates are searched as a single node.
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = link_fingerprints(nodes, max_distance, shard_rows)
    components = materialize(
        nodes.select("fingerprint", F.struct("doc_id", "fingerprint").alias("node"))
        .join(connected_components(edges), "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    return lookup(fingerprints, components, ["fingerprint"], "inner")


def link_fingerprints(
    nodes: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all nodes within ``max_distance`` of each other.

    ``nodes`` holds materialized ``(doc_id, fingerprint)`` rows. Each part of a shard is probed by
    itself and by the shard's later parts, which spreads a hot bucket across tasks. The trees are
    broadcast if their total size is small, and otherwise shuffled to the tasks that probe them.
    """
    parts = materialize(_build_shards(nodes, max_distance, shard_rows))
    probes = parts.select("shard", F.struct(*_SHARD_FIELDS).alias("probes"), "part")
    probes = probes.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), "part"))
    )
    trees = parts.select("shard", "part", F.struct(*_SHARD_FIELDS).alias("forest"))
    repartitioned = probes.repartition(parallelism(nodes.sparkSession), "shard", "part")
    node_type = "struct<doc_id: bigint, fingerprint: bigint>"
    return repartitioned.join(broadcast_if_small(trees), ["shard", "part"]).mapInArrow(
        partial(_search_shards, radius=max_distance), f"a {node_type}, b {node_type}"
    )


def _build_shards(nodes: DataFrame, max_distance: int, shard_rows: int) -> DataFrame:
    """Build one row of BK-trees per ``shard`` and ``part``, of up to about ``shard_rows`` nodes."""
    n_nodes = nodes.count()
    masks = pigeonhole_masks(max_distance, n_nodes, _TREE_ROWS)
    shards_at_half_load = math.ceil(2 * n_nodes * len(masks) / shard_rows)
    n_shards = max(shards_at_half_load, 2 * parallelism(nodes.sparkSession))
    sharded = explode_buckets(nodes, masks).withColumn(
        "shard", F.pmod("bucket", F.lit(n_shards))
    )
    part_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / shard_rows).alias("n_parts")
    )
    skewed_shards = materialize(part_counts.filter("n_parts > 1"))
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_parts", F.lit(1)))
    schema_ddl = "shard bigint, part bigint" + "".join(
        f", {f} array<bigint>" for f in _SHARD_FIELDS
    )
    schema = arrow_schema(schema_ddl)

    def build_part(rows: pa.Table) -> pa.Table:
        forest = build_forest(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy())
        fields = (
            to_list_array(field, [len(rows)])
            for field in (rows["doc_id"].to_numpy(), *forest)
        )
        return pa.table([rows["shard"][:1], rows["part"][:1], *fields], schema=schema)

    salted = lookup_reference_table(sharded, skewed_shards, ["shard"]).withColumn(
        "part", salt
    )
    return salted.groupBy("shard", "part").applyInArrow(build_part, schema_ddl)


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe each forest, merging matches so a dense group emits an edge per node, not per pair."""
    for batch in batches:
        for sides in zip(batch["probes"], batch["forest"]):
            (probe_ids, trees, fingerprints, _), (node_ids, *fields) = (
                [side[name].values.to_numpy() for name in _SHARD_FIELDS]
                for side in sides
            )
            forest = BKForest(*fields)
            all_nodes = np.c_[
                np.r_[probe_ids, node_ids], np.r_[fingerprints, forest.fingerprints]
            ]
            nodes, inverse = np.unique(all_nodes, axis=0, return_inverse=True)
            roots = np.arange(len(nodes))
            for probes, matches in search_forest(forest, trees, fingerprints, radius):
                roots = _merge_components(
                    roots, inverse[probes], inverse[len(trees) + matches]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            endpoints = (
                pa.StructArray.from_arrays(
                    list(nodes[indices].T), ["doc_id", "fingerprint"]
                )
                for indices in (non_roots, roots[non_roots])
            )
            yield pa.record_batch(list(endpoints), ["a", "b"])


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a`` with ``b`` and return each node's new root, the smallest in its component."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
