"""Dimension members: natural keys, surrogate keys and key remaps.

Natural keys are compared by their match keys (trimmed, lower case) and null equals null.
The dimension grows with the data, so no join to it is hinted as a broadcast: adaptive
execution picks broadcast or sort-merge from the measured size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def null_safe_join_condition(left: Sequence[str], right: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)])


def highest_key_per_member(dim: DataFrame, key_parts: Sequence[Column], names: Sequence[str],
                           key_col: str = "Project_Key") -> DataFrame:
    """One row per natural key (as match keys): the highest surrogate key.  A member registered
    twice resolves to its later key."""
    return (dim.select(*[p.alias(n) for p, n in zip(key_parts, names)], F.col(key_col))
            .groupBy(*names).agg(F.max(key_col).alias(key_col)))


def attach_keys(rows: DataFrame, row_parts: Sequence[Column], dim_members: DataFrame, member_names: Sequence[str],
                key_col: str = "Project_Key") -> DataFrame:
    """Give each row the key of its natural key (null when unregistered); a key the row carried
    is replaced.  Row count is kept: the member side has one row per natural key."""
    row_names = [f"_rk{i}" for i in range(len(row_parts))]
    tagged = rows.drop(key_col) if key_col in rows.columns else rows
    tagged = tagged.select("*", *[p.alias(n) for p, n in zip(row_parts, row_names)])
    members = dim_members.select(*[F.col(n).alias(f"_dk{i}") for i, n in enumerate(member_names)], F.col(key_col))
    cond = null_safe_join_condition(row_names, [f"_dk{i}" for i in range(len(member_names))])
    out = tagged.join(members, cond, "left")
    return out.drop(*row_names, *[f"_dk{i}" for i in range(len(member_names))])


def find_new_members(rows: DataFrame, row_parts: Sequence[Column], dim: DataFrame, dim_parts: Sequence[Column],
                     names: Sequence[str]) -> DataFrame:
    """Distinct natural keys (as match keys) of ``rows`` that no dimension member has."""
    keys = rows.select(*[p.alias(n) for p, n in zip(row_parts, names)]).distinct()
    known = dim.select(*[p.alias(f"_d_{n}") for p, n in zip(dim_parts, names)]).distinct()
    return keys.join(known, null_safe_join_condition(names, [f"_d_{n}" for n in names]), "left_anti")


def first_row_per_key(rows: DataFrame, names: Sequence[str], attributes: Sequence[str],
                      order: Sequence[str] = ("_file", "_row")) -> DataFrame:
    """Attributes of each natural key's first row by ``order`` (a partial-then-final aggregate)."""
    best = rows.groupBy(*names).agg(
        F.min_by(F.struct(*[F.col(a) for a in attributes], *[F.col(o).alias(f"_o_{o}") for o in order]),
                 F.struct(*order)).alias("_first"))
    return best.select(*names, *[F.col(f"_first.{a}").alias(a) for a in attributes],
                       *[F.col(f"_first._o_{o}").alias(o) for o in order])


def assign_surrogate_keys(new_members: DataFrame, order: Sequence[str], floor: Column | int,
                          key_col: str = "Project_Key", partitions: int | None = None) -> DataFrame:
    """Number members consecutively above ``floor`` (the current maximum key) in ``order``.

    Distributed: the members are range-partitioned and sorted on ``order``, written to the
    checkpoint folder (so every retry sees the same partitions), then each row's key is its
    partition's offset plus its rank inside the partition.  Only one count per partition
    reaches the driver.  ``order`` must identify a member, so keys are the same on every run
    and for every partition count.
    """
    spark = new_members.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (new_members.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranked = materialize(ranked)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    # One row per partition: bounded by the partition count, so the broadcast is safe.
    keyed = ranked.join(F.broadcast(offsets), "_pid")
    base = floor if isinstance(floor, Column) else F.lit(floor)
    return keyed.withColumn(key_col, (base + F.col("_offset") + F.col("_local") + 1).cast("long")).drop("_pid", "_local", "_offset")


def remap_pairs_from_duplicates(dim: DataFrame, names: Sequence[str], key_col: str = "Project_Key") -> DataFrame:
    """For members registered more than once under one natural key, each key points to the next
    higher key of the same natural key: ``(old_key, new_key)``."""
    w = Window.partitionBy(*names).orderBy(key_col)
    return (dim.select(*names, key_col)
            .withColumn("new_key", F.lead(key_col).over(w))
            .filter(F.col("new_key").isNotNull())
            .select(F.col(key_col).alias("old_key"), "new_key"))


def resolve_key_chains(pairs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow remaps ``old_key -> new_key`` through chains to each key's final key.

    Pointer jumping: every round replaces each target by its own target, so a chain of length
    L resolves in about log2(L) rounds of one join each.  Lineage is cut with a checkpoint
    every round.  A cycle would never settle, so it raises after ``max_rounds``.
    """
    cur = materialize(pairs.select("old_key", F.col("new_key").alias("final_key")).distinct())
    for _ in range(max_rounds):
        nxt = cur.alias("a").join(cur.select(F.col("old_key").alias("_o"), F.col("final_key").alias("_f")),
                                  F.col("a.final_key") == F.col("_o"), "left")
        nxt = nxt.select(F.col("a.old_key").alias("old_key"), F.coalesce(F.col("_f"), F.col("a.final_key")).alias("final_key"),
                         F.col("_f").isNotNull().alias("_moved"))
        nxt = materialize(nxt)
        if nxt.filter(F.col("_moved")).limit(1).count() == 0:
            return nxt.drop("_moved")
        cur = nxt.drop("_moved")
    raise RuntimeError("key remaps do not settle; they may contain a cycle")


def remap_facts(facts: DataFrame, finals: DataFrame, key_col: str = "Project_Key") -> DataFrame:
    """Move facts from remapped keys to their final keys; other facts are unchanged."""
    f = finals.select(F.col("old_key").alias("_old"), F.col("final_key").alias("_final"))
    j = facts.join(f, F.col(key_col) == F.col("_old"), "left")
    return j.withColumn(key_col, F.coalesce(F.col("_final"), F.col(key_col))).drop("_old", "_final").select(*facts.columns)
