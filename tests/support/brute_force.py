"""Brute-force reference implementations of the library's core operations, in plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import regex

from channelhouse.queries.definitions import sql_definition
from tests.support.comparison import connect_duckdb


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_latest_posts(data_dir):
    """Return each post's latest scraped row as a dict, with its ``views`` and JSON ``payload``."""
    with connect_duckdb(data_dir) as connection:
        posts = connection.sql(f"WITH {sql_definition('_posts')} FROM posts")
        return posts.to_arrow_table().to_pylist()


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (text or "").lower())


def compute_product_vectors(data_dir):
    """Return each channel's L2-normalized vector of post counts per product."""
    product_by_term = {
        row["term"]: row["product_name"] for row in read_rows(data_dir, "product_terms")
    }
    mentions = defaultdict(Counter)
    for post in read_latest_posts(data_dir):
        for product in {
            product_by_term.get(word) for word in words(post["message_text"])
        } - {None}:
            mentions[post["channel_name"]][product] += 1
    products = sorted(set(product_by_term.values()))
    vectors = {
        channel: [counts[name] for name in products]
        for channel, counts in mentions.items()
    }
    return {
        channel: np.array(vector) / np.linalg.norm(vector)
        for channel, vector in vectors.items()
    }


def solve_page_rank(nodes, weights, damping=0.85):
    """Compute PageRank over ``{(source, target): weight}`` by solving its linear system."""
    nodes = list(nodes)
    transitions = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )
