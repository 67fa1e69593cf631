"""Brute-force reference implementations of the operators in pure Python."""

import math
from collections import Counter

import tiktoken
import xxhash

from tests.llm.corpora import split_lowercase_words, words

END_TOKEN = None


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_simhash(hashes):
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return {node: find_root(node) for node in nodes}


class ReferenceNgramModel:
    """An n-gram model that applies the operator's smoothing recursively over in-memory counts."""

    def __init__(self, texts, order, smoothing):
        self.order, self.smoothing = order, smoothing
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.vocabulary = {ngram[-1] for ngram in ngrams}
        self.total = len(ngrams)

    def grams(self, text):
        tokens = (END_TOKEN, *split_lowercase_words(text), END_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.vocabulary) + 1)
        prior = self.smoothing.prior
        floor = self.smoothing.floor
        lower_order_prob = self.probability(ngram[1:])
        smoothed_prob = (self.counts[ngram] + prior * lower_order_prob) / (
            self.counts[ngram[:-1]] + prior
        )
        return (1 - floor) * smoothed_prob + floor * lower_order_prob

    def row(self, doc_id, text):
        ngrams = self.grams(text)
        in_vocab_count = sum(ngram[-1] in self.vocabulary for ngram in ngrams)
        unigram_log_prob = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            in_vocab_count,
            self.total,
            unigram_log_prob,
            log_prob,
        )


def fingerprint(text):
    tokens = split_lowercase_words(text)
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    return compute_simhash(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def count_words_in_repeated_ngrams(tokens, ngram_size):
    ngrams = list(zip(*(tokens[offset:] for offset in range(ngram_size))))
    counts = Counter(ngrams)
    return len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(ngram_size)
        }
    )


def compute_repetition_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    lines = [line for line in (text or "").split("\n") if words(line)]
    repetition_counts = len(lines) - len(set(lines)), count_words_in_repeated_ngrams(
        tokens, 3
    )
    return len(tokens), sum(map(len, tokens)), symbol_count, *repetition_counts


def make_tiktoken_encoder(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary
