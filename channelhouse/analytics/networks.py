"""Graph analytics on channels and posts linked by forwards, replies and shared contacts.

``posts`` comes from ``latest_posts``, with the payload's ``fwd_from`` or ``reply_to``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.payload import variant_as_exact_type
from channelhouse.functions.text import handles
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import union_batches
from channelhouse.operators.graphs import connected_components, page_rank, trace_roots
from channelhouse.operators.skew import lookup, salted_join
from channelhouse.schemas import POST_KEY
from channelhouse.scratch import materialize


def _source_channel() -> Column:
    name = F.try_variant_get(F.try_parse_json("fwd_from"), "$.channel_name", "variant")
    return variant_as_exact_type(name, "string")


def channel_influence(posts: DataFrame) -> DataFrame:
    """Compute each channel's PageRank in the forwarding graph, weighted by forward count."""
    other_channel = F.nullif(_source_channel(), F.col("channel_name"))
    pair_counts = materialize(
        posts.groupBy(
            F.col("channel_name").alias("node"), other_channel.alias("target")
        ).count()
    )
    forwards = filter_not_null(pair_counts, "target")
    endpoints = union_batches(
        pair_counts.select("node"),
        forwards.select("node", F.col("count").alias("sent")),
        forwards.select(
            F.col("target").alias("node"), F.col("count").alias("received")
        ),
    )
    channels = materialize(
        endpoints.groupBy("node")
        .agg(
            F.sum("received").alias("forwards_in"), F.sum("sent").alias("forwards_out")
        )
        .fillna(0)
    )
    edges = materialize(
        lookup(forwards, channels, ["node"]).select(
            F.col("node").alias("source"),
            "target",
            (F.col("count") / F.col("forwards_out")).alias("share"),
        )
    )
    ranked = channels.join(page_rank(channels, edges), "node")
    return ranked.withColumnsRenamed({"node": "channel_name", "rank": "influence"})


def _resolve_post_trees(
    posts: DataFrame, parent_channel: Column, parent_id: Column
) -> DataFrame:
    """Resolve each post's ``root`` ancestor, its ``depth`` and the ``size`` of its tree.

    A post whose parent was never scraped is a root. All three are null if the ancestry has a cycle.
    """
    parent = F.struct(
        parent_channel.alias("channel_name"), parent_id.alias("message_id")
    )
    nodes = materialize(
        posts.select(F.struct(*POST_KEY).alias("node"), parent.alias("parent"))
    )
    children = filter_not_null(nodes, "parent.channel_name", "parent.message_id")
    # Force a sort-merge join: post keys compress so well that Spark would broadcast millions.
    candidate_parents = nodes.select(F.col("node").alias("parent")).hint("merge")
    edges = materialize(
        salted_join(children, candidate_parents, ["parent"], "left_semi")
    )

    descendants = trace_roots(edges)
    tree_sizes = descendants.groupBy("root").agg((F.count("*") + 1).alias("size"))
    node_attributes = union_batches(
        nodes.select("node"),
        edges.select("node", F.lit(True).alias("has_parent")),
        lookup(descendants, tree_sizes, ["root"]),
        tree_sizes.withColumnRenamed("root", "node"),
    )
    merged = node_attributes.groupBy("node").agg(
        *[F.max(name).alias(name) for name in ("has_parent", "root", "depth", "size")]
    )
    root_defaults = {"root": F.col("node"), "depth": F.lit(0), "size": F.lit(1)}
    return merged.withColumns(
        {
            name: F.coalesce(name, F.when(F.col("has_parent").isNull(), value))
            for name, value in root_defaults.items()
        }
    )


def forward_cascades(posts: DataFrame) -> DataFrame:
    """Trace every post back through its chain of forwards to the original post."""
    source_id = F.get_json_object("fwd_from", "$.message_id").try_cast("long")
    return _resolve_post_trees(posts, _source_channel(), source_id).select(
        "node.*",
        F.col("root.channel_name").alias("root_channel"),
        F.col("root.message_id").alias("root_message_id"),
        F.col("depth").cast("int"),
        F.col("size").alias("cascade_size"),
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """Return each in-channel thread's root post with its reply count, depth and last reply id."""
    reply_to_id = F.get_json_object("reply_to", "$.reply_to_msg_id").try_cast("long")
    replies = _resolve_post_trees(posts, F.col("channel_name"), reply_to_id).filter(
        F.col("depth") > 0
    )
    return replies.groupBy("root.channel_name", "root.message_id").agg(
        F.count("*").alias("replies"),
        F.max("depth").cast("int").alias("depth"),
        F.max("node.message_id").alias("last_reply_id"),
    )


def seller_networks(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Group channels into connected components by the contact handles they share for orders.

    A channel uses a handle if at least ``min_posts`` of its own posts contain it; forwards are
    excluded because they carry another seller's contacts. Each channel is linked only to the first
    channel, by name, that uses the handle, which gives the same components as linking every pair.
    """
    channel_handles = materialize(
        posts.filter(F.col("fwd_from").isNull())
        .select("channel_name", F.explode(handles("message_text")).alias("handle"))
        .groupBy(F.col("channel_name").alias("node"), "handle")
        .count()
        .filter(F.col("count") >= min_posts)
    )
    representatives = channel_handles.groupBy("handle").agg(F.min("node").alias("b"))
    edges = lookup(channel_handles, representatives, ["handle"]).withColumnRenamed(
        "node", "a"
    )
    channels = materialize(
        channel_handles.groupBy("node")
        .agg(F.count("*").alias("handles"))
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("channel_name"),
            "handles",
            F.coalesce("component", "node").alias("network_name"),
        )
    )
    sizes = channels.groupBy("network_name").agg(F.count("*").alias("network_size"))
    return lookup(channels, sizes, ["network_name"]).select(
        *channels.columns, "network_size"
    )
