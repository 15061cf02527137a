"""Repair conversations so that turns alternate, with the cheapest edits, also in conversations of any length.

The cheapest edits are a shortest path (Viterbi) over the roles that a repaired conversation may have next.  A long
conversation is cut into chunks that run at the same time.  Costs to the end of the conversation are needed from the right, so each
chunk starts from a guess and runs again from its right end once its neighbour's costs are known.  It stops where
the new costs differ from the old ones by a constant, since nothing to the left depends on constants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.conversations import numbered_turns
from tallyfold.llm.storage import stored
from tallyfold.llm.text import ASCII_BLANKS
from tallyfold.session import ship_package

CHUNK = 65_536
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3   # costs; the last one for a truncated turn that stays
NOWHERE = 1_000_000

# What a repaired conversation may end with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MADE = {s: STATE_OF[roles[-1]] for s, roles in FOLLOWS.items()}   # where a made-up or renamed turn leads
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# A turn is one letter: the initial of its role (s, u, a or another, -), as a capital if it is truncated.  A blank or repeated
# turn must go; its role still counts for the order of roles.
GONE = {"s": "1", "u": "2", "a": "3", "-": "4"}
INITIALS = str.maketrans("SUA_1234", "sua-sua-")
IN_ORDER = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)


@cache
def step(after: Costs, turn: str) -> tuple[Costs, int, tuple[tuple[str, int], ...]]:
    """Costs before a turn, given those after it.

    Returns the costs less their minimum, that minimum, and for each state the edits up to and with this turn and the
    state they lead to.  Of equally cheap edits the first by initial (D, I, K, R) is taken.
    """
    extra = TRUNCATED if turn in "SUA_" else 0
    role = turn.lower() if turn in "suaSUA" else ""

    def moves(state: int) -> Iterator[tuple[str, int, int]]:
        yield "D", DELETE + after[state], state
        if role and role in FOLLOWS[state]:
            yield "K", KEEP + extra + after[STATE_OF[role]], STATE_OF[role]
        if turn not in "1234":
            yield "R", REROLE + extra + after[MADE[state]], MADE[state]

    best = [min(cost for _, cost, _ in moves(s)) for s in range(4)]
    for _ in range(3):
        best = [min(best[s], INSERT + best[MADE[s]]) for s in range(4)]

    def edits(state: int) -> tuple[str, int]:
        cheapest = {edit: end for edit, cost, end in moves(state) if cost == best[state]}
        if "D" not in cheapest and best[state] == INSERT + best[MADE[state]]:
            rest, end = edits(MADE[state])
            return "I" + rest, end
        edit = min(cheapest)
        return edit, cheapest[edit]

    least = min(best)
    return tuple(c - least for c in best), least, tuple(edits(s) for s in range(4))


def costs_before(turns: str, after: Costs, guessed: Costs | None = None, known: Costs | None = None) -> Costs:
    """Costs before a chunk up to a constant.  If those for ``guessed`` are ``known``, stops where both agree."""
    for turn in reversed(turns):
        if after == guessed:
            return known
        after = step(after, turn)[0]
        if guessed:
            guessed = step(guessed, turn)[0]
    return after


def trace(turns: str, after: Costs, starts: range | list[int], is_last: bool) -> list[tuple[str, int, int]]:
    """The cheapest edits of a chunk from each of the ``starts``: initials, their cost, and the state at the end."""
    choices, end_costs, constant = [], after, 0
    for turn in reversed(turns):
        after, least, edits = step(after, turn)
        constant += least
        choices.append(edits)
    found = []
    for start in starts:
        state, made = start, []
        for edits in reversed(choices):
            edit, state = edits[state]
            made.append(edit)
        cost = constant + after[start] - end_costs[state]
        if is_last:
            made.append("I" * (end_costs[state] // INSERT))
            cost += end_costs[state]
        found.append(("".join(made), cost, state))
    return found


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's first fault and its letter."""
    bare = F.btrim("text", F.lit(ASCII_BLANKS))
    initial = F.left("role", F.lit(1))
    marks = stored(turns.select(
        "conv_id", "position", "turn", "role", F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low"),
        (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial")))
    first = (marks.filter("NOT blank").groupBy("conv_id", "role", "high", "low").agg(F.min("position").alias("position"))
             .select("conv_id", "position", F.lit(True).alias("is_first")))
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    gone = F.translate("initial", "".join(GONE), "".join(GONE.values()))
    letter = (F.when(F.col("fault").isNull(), F.col("initial"))
              .when(F.col("fault") == "truncated", F.translate(F.upper("initial"), "-", "_")).otherwise(gone))
    return (marks.join(first, ["conv_id", "position"], "left").withColumn("fault", fault)
            .select("conv_id", "position", "turn", "fault", letter.alias("letter")))


def _costs_ahead(chunks: DataFrame) -> DataFrame:
    """``conv_id, chunk, after, start``: costs after each chunk and the state it starts in, for conversations of several chunks."""
    costs = "array<int>"
    neighbours = Window.partitionBy("conv_id").orderBy("chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            befores = []
            for turns, after, guessed, known in zip(*(batch.column(c).to_pylist() for c in ("letters", "after", "guessed", "before"))):
                befores.append(known if after == guessed else list(costs_before(
                    turns, tuple(after), guessed and tuple(guessed), known and tuple(known))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "chunk", "letters", "after")),
                                              pa.array(befores, pa.list_(pa.int32()))], ["conv_id", "chunk", "letters", "guessed", "before"])

    at_end = F.array(*map(F.lit, AT_END))
    unknown = F.lit(None).cast(costs)
    schema = f"conv_id long, chunk long, letters string, guessed {costs}, before {costs}"
    waiting = chunks.select("conv_id", "chunk", "letters", at_end.alias("after"), unknown.alias("guessed"), unknown.alias("before"))
    while True:
        done = stored(waiting.mapInArrow(run, schema))
        ahead = stored(done.select("conv_id", "chunk", F.coalesce(F.lead("before").over(neighbours), at_end).alias("after")))
        waiting = done.join(ahead, ["conv_id", "chunk"])
        if waiting.filter("after != guessed").isEmpty():
            break

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[end for _, _, end in trace(turns, tuple(after), range(4), False)]
                     for turns, after in zip(batch.column("letters").to_pylist(), batch.column("guessed").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "chunk", "guessed")), pa.array(found, pa.list_(pa.int32()))],
                                             ["conv_id", "chunk", "after", "ends"])

    def follow(table: pa.Table) -> pa.Table:
        table, state, starts = table.sort_by("chunk"), NOTHING, []
        for end in table.column("ends").to_pylist():
            starts.append(state)
            state = end[state]
        return table.drop_columns("ends").append_column("start", pa.array(starts, pa.int32()))

    return (done.mapInArrow(ends, f"conv_id long, chunk long, after {costs}, ends {costs}")
            .groupBy("conv_id").applyInArrow(follow, f"conv_id long, chunk long, after {costs}, start int"))


def _audited(marked: DataFrame, chunk: int) -> DataFrame:
    """The edits of every chunk: ``conv_id, chunk, position`` of its first turn, ``audit, cost`` and ``illegal`` pairs of roles."""
    chunks = stored(marked.groupBy("conv_id", F.floor((F.col("position") - 1) / chunk).alias("chunk"))
                    .agg(F.sort_array(F.collect_list(F.struct("position", "letter"))).alias("turns"))
                    .select("conv_id", "chunk", F.col("turns")[0]["position"].alias("position"), F.array_join("turns.letter", "").alias("letters")))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    edges = chunks.select("conv_id", "chunk", F.right("letters", F.lit(1)).alias("letter")).select(
        "conv_id", "chunk", F.lag("letter").over(order).alias("previous"), F.lead("chunk").over(order).isNull().alias("is_last"))
    edges = stored(edges.filter("previous IS NOT NULL OR NOT is_last"))
    several = chunks.join(edges, ["conv_id", "chunk"])
    if not edges.isEmpty():
        edges = edges.join(_costs_ahead(several), ["conv_id", "chunk"])
    else:
        edges = edges.withColumns({"after": F.lit(None).cast("array<int>"), "start": F.lit(None).cast("int")})

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            audits, prices, illegal = [], [], []
            for letters, previous, after, start, is_last in zip(*(
                    batch.column(c).to_pylist() for c in ("letters", "previous", "after", "start", "is_last"))):
                [(edits, cost, _)] = trace(letters, tuple(after or AT_END), [start or NOTHING], is_last is not False)
                audits.append(edits)
                prices.append(cost)
                roles = ((previous or "") + letters).translate(INITIALS)
                illegal.append(sum(a + b not in IN_ORDER for a, b in zip(roles, roles[1:])))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "chunk", "position")), pa.array(audits, pa.string()),
                                              pa.array(prices, pa.int64()), pa.array(illegal, pa.int64())],
                                             ["conv_id", "chunk", "position", "audit", "cost", "illegal"])

    return stored(chunks.join(edges, ["conv_id", "chunk"], "left").mapInArrow(
        audit, "conv_id long, chunk long, position long, audit string, cost long, illegal long"))


def _repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits.  Each task reads whole conversations as a stream: a chunk's edits, then its turns."""
    none = F.lit(None).cast("string")
    rows = (turns.select("conv_id", "position", none.alias("audit"), "role", "text")
            .unionByName(audits.select("conv_id", "position", "audit", none.alias("role"), none.alias("text"))))
    in_order = ["conv_id", "position", F.col("audit").isNull()]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, edits, done, n_edits = None, NOTHING, "", 0, 0
        for batch in batches:
            made: list[tuple] = []

            def insert(up_to: int) -> None:
                nonlocal state, done
                while done < up_to and edits[done] == "I":
                    state, done = MADE[state], done + 1
                    made.append((current, "I", ROLE_NAMES[state], ""))

            for conversation, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if conversation != current:
                    current, state = conversation, NOTHING
                if audit is not None:
                    edits, done, n_edits = audit, 0, len(audit.rstrip("I"))
                    continue
                insert(n_edits)
                action, done = edits[done], done + 1
                if action == "R":
                    state = MADE[state]
                    made.append((current, action, ROLE_NAMES[state], text))
                elif action == "K":
                    state = STATE_OF[role[0]]
                    made.append((current, action, role, text))
                if done == n_edits:
                    insert(len(edits))
            columns = list(zip(*made)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                                             ["conv_id", "edit", "role", "text"])

    return rows.repartition("conv_id").sortWithinPartitions(*in_order).mapInArrow(edit, "conv_id long, edit string, role string, text string")


def repair_conversations(conversations: DataFrame, chunk: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """Find faults in ``conversations`` (``conv_id, turn, role, text``) and repair them with the cheapest edits.

    Turns are taken by ``turn`` (null first), ties by role and text.  A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text came earlier in the conversation) or ``truncated`` (no closing ``.``, ``!`` or ``?``).  Blank
    and repeated turns are deleted.  The others are kept, given another role or deleted, and empty turns are inserted, so that a
    system turn may come first and user and assistant turns alternate, ending with the assistant.

    Returns two tables.  The first has one row for each conversation: ``conv_id``, missing turn numbers (``gaps``), counts of the faults
    and of neighbours whose roles are out of order (``illegal``), the ``cost`` and the ``audit``, the initials of the edits: Delete,
    Insert, Keep, Rerole.  The second has the repaired turns, ``conv_id, edit, role, text``, with those of a conversation in one
    partition and in order.  Null roles and texts count as empty; rows without a ``conv_id`` are left out.
    """
    ship_package(conversations.sparkSession)
    filled = conversations.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    turns = numbered_turns(filled, turn=F.col("turn"), role=F.col("role"), text=F.col("text"))
    marked = stored(_marked(turns))
    audits = _audited(marked, chunk)
    missing = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = marked.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    edits = (audits.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                           F.sort_array(F.collect_list(F.struct("chunk", "audit"))).alias("chunks"))
             .select("conv_id", "illegal", "cost", F.array_join("chunks.audit", "").alias("audit")))
    return faults.join(edits, "conv_id"), _repaired(turns, audits)
