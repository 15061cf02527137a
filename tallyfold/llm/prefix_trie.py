"""The trie of conversation beginnings: which conversations start alike, and how much text that would save.

A node is a sequence of turns with which at least one conversation starts.  Its name is an exclusive-or of hashes of the turns
and their positions, so the names of a conversation of any length are running values over pieces of it.  Counts of a
node come from one aggregation by name.  Totals of subtrees come from shards, tries of some of the conversations that are written
as balanced parentheses; nodes that several shards share are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.balanced_trie import subtree_totals
from tallyfold.llm.conversations import digests, numbered_turns
from tallyfold.llm.storage import stored
from tallyfold.session import ship_package

PIECE = 256                  # turns of a conversation that are handled together
IDS_AT_ONCE = 10_000
NODE = ["depth", "high", "low"]
NO_IDS = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of an empty text


def turn_names(conversations: DataFrame) -> DataFrame:
    """Conversations in the form that ``prefix_trie`` reads: ``conv_id, position``, two hashes of role and text (``high, low``)
    and ``n_bytes`` of the text.  A null role or text counts as empty."""
    filled = conversations.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    return numbered_turns(filled, high=F.xxhash64("role", "text"), low=F.xxhash64("text", F.lit(1), "role"),
                          n_bytes=F.octet_length("text").cast("long"))


def _named_steps(turns: DataFrame, piece: int) -> DataFrame:
    """Every turn as a step from one node to the next: names of both, and the conversation's number of turns."""
    own = turns.select("conv_id", ((F.col("position") - 1) / piece).cast("long").alias("piece"), F.col("position").alias("depth"),
                       F.xxhash64("position", "high").alias("high"), F.xxhash64("position", "low").alias("low"), "n_bytes")
    pieces = own.groupBy("conv_id", "piece").agg(F.bit_xor("high").alias("piece_high"), F.bit_xor("low").alias("piece_low"),
                                                 F.max("depth").alias("last"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.select("conv_id", "piece", F.max("last").over(whole).alias("n_turns"),
                          *(F.coalesce(F.bit_xor(f"piece_{c}").over(before), F.lit(0)).alias(f"base_{c}") for c in ("high", "low")))
    here = Window.partitionBy("conv_id", "piece").orderBy("depth")
    name = lambda c: F.bit_xor(c).over(here).bitwiseXOR(F.col(f"base_{c}"))
    return (own.join(bases, ["conv_id", "piece"]).withColumns({"node_high": name("high"), "node_low": name("low")})
            .select("conv_id", "piece", "depth", "n_turns", "n_bytes", F.col("node_high").alias("high"), F.col("node_low").alias("low"),
                    F.col("node_high").bitwiseXOR(F.col("high")).alias("parent_high"),
                    F.col("node_low").bitwiseXOR(F.col("low")).alias("parent_low")))


def _shard_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals within one shard, the trie of a batch of pieces."""
    for batch in batches:
        if not batch.num_rows:
            continue
        steps = batch.column("steps")
        lengths, flat = steps.value_lengths().to_numpy().astype(np.int64), steps.flatten()
        depth, high, low, leaf, saved = (flat.field(c).to_numpy() for c in ("depth", "high", "low", "is_leaf", "saved"))
        order = np.lexsort((low, high))
        new = (np.diff(high[order], prepend=high[order[0]]) != 0) | (np.diff(low[order], prepend=low[order[0]]) != 0)
        nodes = np.empty(len(order), np.int64)
        nodes[order] = np.cumsum(new)
        values = np.column_stack([np.zeros(len(saved), np.int64), saved])
        values[np.cumsum(lengths) - 1] += np.column_stack([batch.column("later_leaves"), batch.column("later_saved")])
        first, leaves, totals = subtree_totals(lengths, nodes, leaf == 1, values)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (depth[first], high[first], low[first], leaves + totals[:, 0], totals[:, 1])],
                                         [*NODE, "n_leaves", "saved"])


def _subtree_totals(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved`` of every node below the root.

    Each node counts for its smallest conversation alone, so copies of a conversation add nothing and are left out.
    """
    ship_package(steps.sparkSession)
    owned = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("is_leaf"), "saved")
    zero = F.lit(0).cast("long")
    pieces = (steps.select("conv_id", "piece", *NODE).join(owned.withColumn("owned", F.lit(1)), ["conv_id", "depth"], "left")
              .groupBy("conv_id", "piece")
              .agg(F.sort_array(F.collect_list(F.struct(*NODE, F.coalesce("is_leaf", zero).alias("is_leaf"), F.coalesce("saved", zero).alias("saved"))))
                   .alias("steps"), F.count("owned").alias("n_owned"), F.sum("is_leaf").alias("leaves"), F.sum("saved").alias("saved")))
    pieces = stored(pieces)
    to_end = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    later = to_end.rowsBetween(Window.unboundedPreceding, -1)
    ahead = stored(pieces.select("conv_id", "piece", F.sum("n_owned").over(to_end).alias("n_owned"),
                                 *(F.coalesce(F.sum(c).over(later), zero).alias(f"later_{c}") for c in ("leaves", "saved")))
                   .filter("n_owned > 0").drop("n_owned"))
    # Pieces that begin alike lie together, so shards share few nodes; the conversation itself divides very common beginnings.
    near = [F.col("piece"), F.col("steps")[0]["high"], F.try_element_at("steps", F.lit(2))["high"], F.col("conv_id")]
    shards = pieces.select("conv_id", "piece", "steps").join(ahead, ["conv_id", "piece"]).repartitionByRange(*near)
    partial = shards.select("steps", "later_leaves", "later_saved").mapInArrow(
        _shard_totals, "depth long, high long, low long, n_leaves long, saved long")
    return partial.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, piece: int = PIECE) -> DataFrame:
    """Nodes of the trie of all conversations.

    ``turns`` are as ``turn_names`` gives them, with positions 1, 2, ... in each conversation; ``conversations`` (``conv_id``)
    names all conversations, those without turns included.  Returns for each node ``conv_id`` (the smallest conversation that
    starts with it), ``depth`` (turns from the start; the root has 0), ``parent_conv_id`` (null for the root), ``n_convs`` that
    start with it, ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_bytes`` (text of its subtree that
    need not be stored again for a second conversation) and ``ends_sha256`` (digest of the conversations that end there).
    Without conversations there is no node.
    """
    steps = stored(_named_steps(turns, piece))
    ids = conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct()
    zero = F.lit(0).cast("long")
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        *(zero.alias(c) for c in NODE), "n_convs", "conv_id", *(F.lit(None).cast("long").alias(c) for c in ("parent_high", "parent_low")),
        zero.alias("n_bytes"))
    below = steps.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                     *(F.min(c).alias(c) for c in ("parent_high", "parent_low", "n_bytes")))
    counted = stored(root.unionByName(below))
    children = (counted.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"),
                                                    F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children")))
    nodes = stored(counted.join(children, NODE, "left").withColumns(
        {"n_children": F.coalesce("n_children", zero), "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}))

    inner = nodes.filter("depth > 0")
    everything = nodes.agg(F.count_if(F.col("n_children") == 0).alias("n_leaves"), F.sum("saved").alias("saved")).select(
        *(zero.alias(c) for c in NODE), "n_leaves", "saved")
    totals = _subtree_totals(steps, inner).unionByName(everything)
    whole = nodes.drop("saved").join(totals, NODE).join(_ends(steps, ids), NODE, "left")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("conv_id").alias("parent_conv_id"))
    return stored(whole).join(parents, ["depth", "parent_high", "parent_low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"),
        F.coalesce("sha256", F.lit(NO_IDS)).alias("ends_sha256"))


def _ends(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """Digest of the conversations that end at a node: their ids in order, joined by commas."""
    zero = F.lit(0).cast("long")
    ended = steps.filter("depth = n_turns").select(*NODE, "conv_id")
    without = ids.join(ended, "conv_id", "left_anti").select(*(zero.alias(c) for c in NODE), "conv_id")
    group = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("ids")
    pieces = (ended.unionByName(without).groupBy(*NODE, group).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
              .select(*NODE, "ids", F.array_join(F.transform("conv_ids", lambda c: c.cast("string")), ",").alias("listed")))
    return digests(pieces.repartition(*NODE).sortWithinPartitions(*NODE, "ids"), NODE, "listed", ",")
