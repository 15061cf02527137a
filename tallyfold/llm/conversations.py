"""Turns of conversations in order, for conversations of any length.

A conversation may hold a large share of all rows, so nothing here gathers a whole conversation in one place: turns are
sorted over all tasks, and only the number of rows before each task's first conversation is carried over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfold.llm.storage import stored
from tallyfold.session import ship_package

ORDER = ["conv_id", "turn", "role", "text", "copy"]


def numbered_turns(conversations: DataFrame, **kept: Column) -> DataFrame:
    """``conv_id``, ``position`` (1, 2, ... in each conversation) and the ``kept`` columns of every turn.

    Turns are in the order of ``turn`` (null first), then of ``role`` and ``text``, so the order of tied turns does not
    depend on how the table is stored; repeated rows follow each other.  Rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    ship_package(conversations.sparkSession)
    rows = (conversations.filter("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
            .withColumn("copy", F.monotonically_increasing_id()))
    ordered = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    ordered = ordered.select("conv_id", *(column.alias(name) for name, column in kept.items()))
    schema = T.StructType([*ordered.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("place", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            conversation = batch.column("conv_id").to_numpy()
            if not len(conversation):
                continue
            starts = np.flatnonzero(np.concatenate([[True], conversation[1:] != conversation[:-1]]))
            places = np.arange(1, len(conversation) + 1) - np.repeat(starts, np.diff([*starts, len(conversation)]))
            if conversation[0] == last:
                places[:starts[1] if len(starts) > 1 else None] += seen
            last, seen = conversation[-1], places[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(places), part, np.int32)), pa.array(places)],
                                             names=schema.names)

    placed = stored(ordered.mapInArrow(number, schema))
    counts = placed.groupBy("conv_id", "part").agg(F.max("place").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a task can go on from an earlier task, so this has no more rows than there are tasks.
    continued = counts.withColumn("before", F.sum("n").over(earlier)).filter("before IS NOT NULL").drop("n")
    return placed.join(F.broadcast(continued), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("position"), *kept)


def digests(rows: DataFrame, keys: list[str], value: str, separator: str) -> DataFrame:
    """SHA-256 (lowercase hexadecimal) of the ``value`` strings of each key, joined by ``separator``.

    Rows of a key must follow each other in one partition, in the order of the result.  They are read as a stream, so a key
    of any size takes little memory.
    """
    schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField("sha256", T.StringType())])
    arrow, joint = to_arrow_schema(schema), separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            named = zip(*(batch.column(k).to_pylist() for k in keys))
            for key, text in zip(named, batch.column(value).to_pylist()):
                if key == current:
                    state.update(joint)
                else:
                    if state:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in done], schema=arrow)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, (*current, state.hexdigest())))], schema=arrow)

    return rows.select(*keys, value).mapInArrow(digest, schema)
