"""Repair of conversations whose turns are out of order or damaged.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant; it may also be empty. The repair with
the least cost keeps a turn (0), changes its role to user or assistant (2),
deletes it (3) or inserts an empty one (2). Blank turns and those that repeat an
earlier role and text must go. Keeping a truncated turn costs 1 more. Of equally
cheap repairs, the one whose audit (the edits' initials in order) comes first in
ASCII order is taken.

After each turn a repair is in one of four states: nothing yet, after the system
turn, after a user turn, after an assistant turn. By Hirschberg's divide and
conquer, the costs of reaching each state in the middle of a conversation meet
the costs of finishing from there; the best crossing splits the problem in two.
So memory stays linear in the turns, and a long conversation can be solved in
blocks by different tasks: only four states' costs a block travel between them.

Every edit but an insertion uses up one turn, so no audit of the same turns is
the beginning of another. That makes the order of audits at the crossing decide
the order of whole audits.

Defined cases: a null conversation id is a conversation of its own; null turns
come first; rows with equal turn numbers are taken by role, then by a hash of the
text; a role is known by its first letter, and any but s, u and a fits nowhere;
null roles and texts count as one space; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtrail.llm.tables import cut, slices

VISIBLE = r"[^\x20\x09-\x0D]"
START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns solved in one piece.
BLOCK_TURNS = 2_000
NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}
#: Cost of ending in each state: that of the turns still to insert.
ENDINGS = (0, 4, 2, 0)


def _due(state: int) -> tuple[str, int]:
    """Initial of the role that continues a state, and the state after it."""
    return ("a", ASSISTANT) if state == USER else ("u", USER)


def _steps(role: str, truncated: bool) -> list[list[tuple[int, int, str]]]:
    """For each state before a turn: the states after it, with cost and audit.
    More than one insertion before a turn never pays."""
    out = []
    for before in range(4):
        steps = [(before, 3, "D")]
        for state, cost, audit in ((before, 0, ""), (_due(before)[1], 2, "I")):
            due, after = _due(state)
            if role == due:
                steps.append((after, cost + truncated, f"{audit}K"))
            elif role == "s" and state == START:
                steps.append((SYSTEM, cost + truncated, f"{audit}K"))
            steps.append((after, cost + 2 + truncated, f"{audit}R"))
        out.append(steps)
    return out


#: Kinds of turns: the role's initial (x: any other), upper case if truncated.
STEPS = {c.upper() if cut_off else c: _steps(c, cut_off) for c in "suax" for cut_off in (False, True)}


def reach(kinds: str, start: int) -> list[tuple[int, int]]:
    """Cost of reaching each state after the turns, and the place of its audit
    in ASCII order among the four."""
    found = {start: (0, 0)}
    for kind in kinds:
        steps, best = STEPS[kind], {}
        for state, (cost, place) in found.items():
            for after, more, audit in steps[state]:
                option = (cost + more, place, audit)
                if after not in best or option < best[after]:
                    best[after] = option
        order = sorted(best, key=lambda s: best[s][1:])
        found = {state: (best[state][0], place) for place, state in enumerate(order)}
    return [found.get(state, (NEVER, 4)) for state in range(4)]


def finish(kinds: str, ends: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of the turns from each state, given the cost of every end."""
    for kind in reversed(kinds):
        ends = tuple(min(cost + ends[after] for after, cost, _ in steps) for steps in STEPS[kind])
    return ends


@lru_cache(100_000)
def solve(kinds: str, start: int, ends: tuple[int, ...]) -> tuple[tuple[str, ...], int]:
    """The edits of every turn on the best way from ``start``, and its end."""
    if not kinds:
        return (), start
    if len(kinds) == 1:
        _, audit, after = min((cost + ends[after], audit, after) for after, cost, audit in STEPS[kinds][start])
        return (audit,), after
    half = len(kinds) // 2
    forward, backward = reach(kinds[:half], start), finish(kinds[half:], ends)
    crossing = min(range(4), key=lambda s: (forward[s][0] + backward[s], forward[s][1]))
    left, _ = solve(kinds[:half], start, tuple(0 if s == crossing else NEVER for s in range(4)))
    right, end = solve(kinds[half:], crossing, ends)
    return left + right, end


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def blocks_path(blocks: list[dict]) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Where each block of one conversation starts, and the cost of its ends,
    from the ``ways`` through every block."""
    costs = [ENDINGS]
    for b in reversed(blocks):
        costs.append(tuple(min(b["ways"][8 * i + 2 * j] + costs[-1][j] for j in range(4)) for i in range(4)))
    start = START
    for b, ends in zip(blocks, costs[-2::-1]):
        if b is blocks[-1]:
            yield start, ENDINGS
            return
        ways = b["ways"][8 * start:8 * start + 8]
        crossing = min(range(4), key=lambda j: (ways[2 * j] + ends[j], ways[2 * j + 1]))
        yield start, tuple(0 if j == crossing else NEVER for j in range(4))
        start = crossing


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns (conv_id, turn, role, row: a hash of the text) with their
    number of copies and ``fault``: blank, duplicate or truncated. A duplicate
    has an earlier turn of its role and text; the copies of a turn come on top."""
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    rows = (turns.select("conv_id", "turn", "role", F.xxhash64("text").alias("row"), last.alias("last"))
            .groupBy("conv_id", "turn", "role", "row", "last").agg(F.count("*").alias("copies")))
    key = ["conv_id", "role", "row"]
    first = (rows.groupBy(*(F.col(c).alias(f"first_{c}") for c in key)).agg(F.min(F.struct("turn")).alias("first")))
    rows = rows.join(first, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in key]).drop(*(f"first_{c}" for c in key))
    fault = (F.when(F.col("last") == "", "blank").when(~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).drop("first", "last")


BLOCKS = """conv_id long, place long, whole boolean, kinds string, ways array<long>, first string, last string,
            illegal long, turns array<struct<turn: long, role: string, row: long, copies: long, fault: string>>"""


def blocks_of_turns(marked: DataFrame) -> DataFrame:
    """Turns in order, as blocks of at most ``BLOCK_TURNS``.

    Turns are sorted over all tasks, so a very long conversation spreads over
    many. ``whole`` blocks certainly are full conversations; for others ``ways``
    has cost and place in order from each state to each. ``kinds`` are those of
    the turns that may stay; ``illegal`` counts neighbours in the block whose
    roles don't follow each other.
    """
    order = ["conv_id", "turn", "role", "row"]

    def block(rows: list[dict], place: int, whole: bool) -> dict:
        roles = [r["role"][:1] for r in rows]
        kinds = "".join((k if k in ("s", "u", "a") else "x").upper() if r["fault"] else (k if k in ("s", "u", "a") else "x")
                        for k, r in zip(roles, rows) if r["fault"] in (None, "truncated"))
        return {"conv_id": rows[0]["conv_id"], "place": place, "whole": whole, "kinds": kinds,
                "ways": None if whole else [n for start in range(4) for way in reach(kinds, start) for n in way],
                "first": roles[0], "last": roles[-1], "turns": rows,
                "illegal": sum(r["copies"] - 1 for r in rows)  # copies stand side by side
                + sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        rows: list[dict] = []
        cut_off = True  # the first conversation may have begun in another task
        for batch in slices(batches):
            done = []
            for row in batch.to_pylist():
                new = bool(rows) and row["conv_id"] != rows[0]["conv_id"]
                if new or len(rows) >= BLOCK_TURNS:
                    done.append(block(rows, place, new and not cut_off))
                    rows, place, cut_off = [], place + 1, not new
                rows.append(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist([block(rows, place, False)] if rows else [], schema)

    schema = arrow_schema(BLOCKS)
    return (marked.select(*order, "copies", "fault").repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(gather, BLOCKS))


def joined_blocks(blocks: DataFrame) -> DataFrame:
    """For blocks that may be parts of a conversation: place, start, ends and
    whether the role before the block and its first one don't follow each other."""
    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["place"])
        before = [None, *(r["last"] for r in rows)]
        return pa.Table.from_pylist(
            [{"place": r["place"], "start": start, "ends": list(ends),
              "joint": int(last is not None and last + r["first"] not in ("su", "ua", "au"))}
             for r, last, (start, ends) in zip(rows, before, blocks_path(rows))], arrow)

    schema = "place long, start int, ends array<long>, joint long"
    arrow = arrow_schema(schema)
    return blocks.where("NOT whole").select("conv_id", "place", "ways", "first", "last").groupBy("conv_id").applyInArrow(join, schema)


EDITS = "conv_id long, place long, at int, edit string, times long, cost long, turn long, old_role string, role string, row long"


def edits(blocks: DataFrame) -> DataFrame:
    """Every edit in order of (place, at). ``times`` is above 1 only for copies
    deleted one after another; ``row`` is null for inserted turns."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            out = []
            for b in batch.to_pylist():
                state, ends = b["start"] or START, tuple(b["ends"] or ENDINGS)
                audits, _ = solve(b["kinds"], state, ends)
                todo, at = iter(audits), 0

                def add(edit: str, cost: int, role: str | None, turn: dict | None = None, times: int = 1) -> None:
                    nonlocal at
                    turn = turn or {}
                    out.append({"conv_id": b["conv_id"], "place": b["place"], "at": at, "edit": edit, "times": times,
                                "cost": cost, "turn": turn.get("turn"), "old_role": turn.get("role"), "role": role,
                                "row": turn.get("row")})
                    at += 1

                for turn in b["turns"]:
                    copies = turn["copies"]
                    if turn["fault"] in (None, "truncated"):
                        copies -= 1
                        for edit in next(todo):
                            due, after = _due(state)
                            if edit == "D":
                                add(edit, 3, None, turn)
                                continue
                            if edit == "K" and turn["role"][:1] == "s":
                                after = SYSTEM
                            role = turn["role"] if edit == "K" else ROLES[due]
                            own = None if edit == "I" else turn
                            add(edit, (edit != "K") * 2 + (edit != "I" and turn["fault"] is not None), role, own)
                            state = after
                    if copies:
                        add("D", 3 * copies, None, turn, copies)
                while ends == ENDINGS and state not in (START, ASSISTANT):
                    due, state = _due(state)
                    add("I", 2, ROLES[due])
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = arrow_schema(EDITS)
    return (blocks.join(joined_blocks(blocks), "place", "left")
            .select("conv_id", "place", "kinds", "turns", "start", "ends").mapInArrow(apply, EDITS))


def without_nulls(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))


def with_texts(found: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the text of every edit's turn, empty for inserted ones."""
    key = {"conv_id": "of_conv", "turn": "of_turn", "old_role": "of_role", "row": "of_row"}
    texts = (turns.select(F.col("conv_id").alias("of_conv"), F.col("turn").alias("of_turn"), F.col("role").alias("of_role"),
                          F.xxhash64("text").alias("of_row"), "text")
             .groupBy(*key.values()).agg(F.min("text").alias("text")))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in key.items()]
    return found.join(texts, same, "left").select(*found.columns, F.coalesce("text", F.lit("")).alias("text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair, in order of (place, at):
    conv_id, place, at, edit (K, R, I), role and text."""
    turns = without_nulls(turns)
    found = edits(cut(blocks_of_turns(marked_turns(turns)))).where("edit != 'D'")
    return with_texts(found, turns).select("conv_id", "place", "at", "edit", "role", "text")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    Returns conv_id; gaps, how many turn numbers are missing; blank, duplicate
    and truncated turns; illegal neighbours; the repair's cost and audit; and
    repaired_sha256, a digest of the repaired ``role:text`` lines. The digest of
    a conversation takes its turns one after another, never all at once.
    """
    turns = without_nulls(turns)
    marked = cut(marked_turns(turns))
    blocks = cut(blocks_of_turns(marked))

    def turns_with(fault: str) -> Column:
        return F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))

    surplus = F.sum(F.when(F.coalesce("fault", F.lit("")).isin("", "truncated"), F.col("copies") - 1).otherwise(0))
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        turns_with("blank").alias("blank"), (turns_with("duplicate") + surplus).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"))
    illegal = (blocks.select("conv_id", "place", "illegal").join(joined_blocks(blocks), "place", "left")
               .groupBy("conv_id").agg(F.sum(F.col("illegal") + F.coalesce("joint", F.lit(0))).alias("illegal")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, cost, audit, text = None, 0, [], None

        def report() -> dict:
            return {"conv_id": conv, "cost": cost, "audit": "".join(audit), "repaired_sha256": (text or sha256()).hexdigest()}

        for batch in slices(batches):
            done = []
            for row in batch.to_pylist():
                if audit and row["conv_id"] != conv:
                    done.append(report())
                    cost, audit, text = 0, [], None
                conv = row["conv_id"]
                cost += row["cost"]
                audit.append(row["edit"] * row["times"])
                if row["edit"] != "D":
                    line = f"{row['role']}:{row['text']}".encode()
                    if text is None:
                        text = sha256(line)
                    else:
                        text.update(b"\n" + line)
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist([report()] if audit else [], schema)

    columns = "conv_id long, cost long, audit string, repaired_sha256 string"
    schema = arrow_schema(columns)
    repaired = (with_texts(edits(blocks), turns).select("conv_id", "place", "at", "edit", "times", "cost", "role", "text")
                .repartition("conv_id").sortWithinPartitions("conv_id", "place", "at").mapInArrow(digest, columns))
    out = faults
    for part in (illegal, repaired):
        part = part.withColumnRenamed("conv_id", "own")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")
    return out.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
