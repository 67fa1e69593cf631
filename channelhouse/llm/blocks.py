"""Compute corpus-wide n-gram statistics and join them back to the source documents.

The corpus is materialized once as blocks of a few hundred thousand words. Each block pre-aggregates
to one value per distinct key. These partial aggregates are shuffled into buckets by key, reduced,
and joined back to the blocks. A key contributes one entry per block regardless of its frequency, so
common words and passages cause no skew. Shuffling keys as arrays takes half the bytes of shuffling
one row per key.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.batches import (
    TokenizedTexts,
    arrow_schema,
    to_list_array,
    map_batches,
    split_words,
)
from channelhouse.operators.frames import union_batches
from channelhouse.scratch import materialize
from channelhouse.session import parallelism

_KEYS_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Multi-megabyte rows need small row groups, or a reader would decode a whole file at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


class Block(NamedTuple):
    """A batch of documents, split into non-text columns and tokenized text."""

    documents: pa.StructArray
    words: TokenizedTexts


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
    )


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, length: int, width: int = 1
) -> np.ndarray:
    """Hash the ``length`` words at each start offset into a row of ``width`` 64-bit values."""
    keys = np.tile(
        np.arange(1, width + 1, dtype=np.uint64) * _ODD_MULTIPLIER, (len(starts), 1)
    )
    for offset in range(length):
        keys ^= hashes[starts + offset, None]
        keys *= _ODD_MULTIPLIER
        keys ^= keys >> np.uint64(32)
    return keys


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key and each row's group ID, with IDs ascending by key."""
    order = np.argsort(keys[:, 0]) if keys.shape[1] == 1 else np.lexsort(keys.T[::-1])
    sorted_keys = keys[order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def reduce_groups(
    reducer: np.ufunc, group_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the sum (``np.add``) or minimum (``np.minimum``) of each group."""
    identity = np.iinfo(np.int64).max if reducer is np.minimum else 0
    reduced = np.full(group_ids.max(initial=-1) + 1, identity, np.int64)
    reducer.at(reduced, group_ids, values.astype(np.int64, copy=False))
    return reduced


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus materialized as blocks. ``size`` is its word count plus its document count."""

    blocks: DataFrame
    size: int

    @classmethod
    def store(cls, documents: DataFrame, block_bytes: int) -> "BlockedCorpus":
        """Tokenize the ``text`` column and materialize it as blocks of whole documents."""
        document_type = documents.drop("text").schema.simpleString()
        schema_ddl = f"documents array<{document_type}>, lengths array<bigint>, words binary, size bigint"

        def pack_block(batch: pa.RecordBatch) -> list:
            words = split_words(batch["text"])
            per_document = batch.drop_columns("text").to_struct_array(), words.lengths
            list_columns = (
                to_list_array(values, [len(batch)]) for values in per_document
            )
            return [*list_columns, [_compress(words)], [len(words.codes) + len(batch)]]

        packed = map_batches(documents, pack_block, schema_ddl, "text", block_bytes)
        with_block_id = packed.withColumn("block", F.monotonically_increasing_id())
        blocks = materialize(with_block_id, _LARGE_ROW_WRITE_OPTIONS)
        return cls(blocks, blocks.agg(F.sum("size")).first()[0] or 0)

    def map(
        self, func: Callable[..., Sequence], schema_ddl: str, *aggregates: DataFrame
    ) -> DataFrame:
        """Return the columns ``func`` computes from each block and its slice of each aggregate."""
        return self._map(lambda _, *args: func(*args), schema_ddl, aggregates)

    def reduce(
        self,
        mapper: Callable[..., tuple[np.ndarray, np.ndarray]],
        reducer: np.ufunc,
        *aggregates: DataFrame,
    ) -> DataFrame:
        """Aggregate by key the ``(keys, values)`` that ``mapper`` returns for each block.

        The result can be passed as an aggregate to ``map`` or ``reduce``. Each block then receives
        the reduced values of its distinct keys, indexed by the group IDs from ``group_keys``.
        """
        n_tasks = parallelism(self.blocks.sparkSession)
        n_buckets = max(
            _BUCKETS_PER_TASK * n_tasks, math.ceil(self.size / _KEYS_PER_BUCKET)
        )

        def combine_and_partition(block_id: int, *args) -> list:
            keys, values = mapper(*args)
            unique_indices, group_ids = group_keys(keys)
            keys = keys[unique_indices]
            # Range-partition the keys so that sorting results by bucket restores key order.
            bucket_ids = (keys[:, 0] >> np.uint64(32)) * np.uint64(
                n_buckets
            ) >> np.uint64(32)
            buckets, sizes = np.unique(bucket_ids.astype(np.int64), return_counts=True)
            return [
                np.full(len(buckets), block_id),
                buckets,
                to_list_array(keys.view(np.int64).ravel(), sizes * keys.shape[1]),
                to_list_array(reduce_groups(reducer, group_ids, values), sizes),
            ]

        result_ddl = "block bigint, bucket bigint, n_keys bigint, values array<bigint>"
        schema = arrow_schema(result_ddl)

        def reduce_bucket(partials: pa.Table) -> pa.Table:
            values = pc.list_flatten(partials["values"]).to_numpy()
            keys = pc.list_flatten(partials["keys"]).to_numpy().reshape(len(values), -1)
            _, group_ids = group_keys(keys)
            reduced = reduce_groups(reducer, group_ids, values)
            results = to_list_array(
                reduced[group_ids], pc.list_value_length(partials["values"]).to_numpy()
            )
            n_keys = np.zeros(len(partials), np.int64)
            n_keys[0] = np.count_nonzero(reduced)
            return pa.table(
                [partials["block"], partials["bucket"], n_keys, results], schema=schema
            )

        partial_ddl = (
            "block bigint, bucket bigint, keys array<bigint>, values array<bigint>"
        )
        buckets = self._map(combine_and_partition, partial_ddl, aggregates).groupBy(
            "bucket"
        )
        return materialize(
            buckets.applyInArrow(reduce_bucket, result_ddl), _LARGE_ROW_WRITE_OPTIONS
        )

    def _map(
        self,
        func: Callable[..., Sequence],
        schema_ddl: str,
        aggregates: Sequence[DataFrame],
    ) -> DataFrame:
        schema = arrow_schema(schema_ddl)
        n_aggregates = len(aggregates)

        def process_block(
            row: pa.Table | pa.RecordBatch, *aggregate_values: np.ndarray
        ) -> list:
            encoded = pa.ipc.open_stream(row["words"][0].as_buffer()).read_next_batch()[
                "word"
            ]
            lengths = row["lengths"][0].values.to_numpy()
            words = TokenizedTexts(
                encoded.dictionary, encoded.indices.to_numpy(), lengths
            )
            block = Block(row["documents"][0].values, words)
            return list(func(row["block"][0].as_py(), block, *aggregate_values))

        if not aggregates:
            return map_batches(
                self.blocks, process_block, schema_ddl, "words", batch_bytes=1
            )

        def process_cogroup(row: pa.Table, results: pa.Table) -> pa.Table:
            slices = (
                results.filter(pc.equal(results["answer"], n))
                for n in range(n_aggregates)
            )
            values = [
                pc.list_flatten(s.sort_by("bucket")["values"]).to_numpy()
                for s in slices
            ]
            return pa.table(process_block(row, *values), schema=schema)

        tagged = (df.withColumn("answer", F.lit(n)) for n, df in enumerate(aggregates))
        cogrouped = self.blocks.groupBy("block").cogroup(
            union_batches(*tagged).groupBy("block")
        )
        return cogrouped.applyInArrow(process_cogroup, schema_ddl)


def _compress(words: TokenizedTexts) -> bytes:
    """Serialize words as a dictionary-encoded, zstd-compressed Arrow IPC stream.

    This takes under three bytes per word, even in shuffles, where arrays would take twice as much.
    """
    encoded = pa.record_batch(
        {"word": pa.DictionaryArray.from_arrays(words.codes, words.vocabulary)}
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write(encoded)
    return sink.getvalue().to_pybytes()


def count_nonzero_keys(aggregate: DataFrame) -> int:
    """Count the distinct keys in the corpus whose reduced value is nonzero."""
    return aggregate.agg(F.sum("n_keys")).first()[0] or 0
