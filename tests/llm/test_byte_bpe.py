import random
import sys
import unicodedata
from collections import Counter

import pytest

from channelhouse.llm.byte_bpe import Vocabulary, decode_tokens, encode_documents
from tests.llm.corpora import make_df, make_edge_case_documents
from tests.llm.plain import make_tiktoken_encoder
from tests.support.rows import collect_rows, collect_values

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_matches_tiktoken(spark, rows, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    result = decode_tokens(
        encode_documents(make_df(spark, rows), vocabulary), vocabulary
    )
    actual = Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in collect_rows(result)
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = Counter(
        (doc_id, tuple(encode(text)), text.encode()) for doc_id, text in texts
    )
    assert [row[0] for row in actual - expected] == []
    assert actual.total() == len(rows)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_public_vocabularies_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    texts = [
        "It's <|endoftext|> we'LL  see\n\n\n  1234567 ... ሰላም ",
        "a" * 5_001,
        "".join(rng.choices("etaoinshr", k=8_192)),
        " " * 300 + "x",
        *("".join(rng.choices("ab '\n\x1c\x85 é1.😀", k=40)) for _ in range(300)),
    ]
    rows = make_edge_case_documents() + list(enumerate(texts))
    assert_matches_tiktoken(spark, rows, Vocabulary.load(spark, name))


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(f"{char}'s " for char in assigned[i : i + 50])
        for i in range(0, len(assigned), 50)
    ]
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.tiktoken")
    assert_matches_tiktoken(spark, list(enumerate(texts)), vocabulary)


def test_handles_arbitrary_rank_order_and_tied_pairs(spark):
    rng = random.Random(2)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(120)
    )
    vocabulary = Vocabulary.from_ranks(
        BYTE_RANKS | {token: 300 + i for i, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("aabc", k=length % 70)) for length in range(500)]
    assert_matches_tiktoken(spark, list(enumerate(texts)), vocabulary)


def test_invalid_token_ids_decode_to_null(spark):
    vocabulary = Vocabulary.from_ranks(BYTE_RANKS | {b"hi": 257})
    id_sequences = [[257, 255], [], None, [1, None], [256], [258], [-1]]
    encoded = spark.createDataFrame(
        [(ids, 7) for ids in id_sequences], "token_ids array<int>, decoded int"
    )
    assert collect_values(decode_tokens(encoded, vocabulary), "decoded") == [
        b"hi\xff",
        b"",
        *[None] * 5,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, rows):
    assert_matches_tiktoken(spark, rows, Vocabulary.from_ranks(BYTE_RANKS))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})
