"""Cheapest repair of the turn structure of conversations, by an agenda of weighted deductions.

A repaired conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. An item says how many turns are dealt with and which
role came last; its weight is the cost so far and the audit, one letter for each edit. Each
edit deduces a new item from an old one. The agenda always takes the lightest item next, so
an item is final when it is taken, and the search ends with the goal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cost of each edit. A truncated turn that stays costs a little more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# What came last: nothing, a system, a user or an assistant turn. The next role's initial leads on; the goals are where a conversation may end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
GOALS = frozenset({NOTHING, ASSISTANT})
LEGAL_PAIRS = frozenset({"su", "ua", "au"})
BLANKS = " \t\n\v\f\r"
# A long conversation is repaired in blocks of so many turns, so audits stay short inside the agenda.
BLOCK_TURNS = 256


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or empty


def _missing_role(last: int) -> str:
    """The role that an inserted or changed turn must have."""
    return "assistant" if last == USER else "user"


def lightest(turns: tuple[Turn, ...], last: int, goals: frozenset[int] | None = None) -> dict[int, tuple[int, str]]:
    """Cost and audit of the lightest way through all turns, for each role that can come last.

    With ``goals``, the search ends with the first of them. Of equal costs, the smaller
    audit wins: two audits of one item never begin with each other, as only insertions
    could follow, so adding an edit keeps their order.
    """
    agenda, final, ends = [(0, 0, "", last)], set(), {}
    while agenda:
        cost, done, audit, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(turns):
            if goals is None or last in goals:
                ends[last] = (cost, audit)
                if goals is not None:
                    break
        else:
            turn = turns[done]
            heappush(agenda, (cost + DELETE, done + 1, audit + "D", last))
            if turn.fault not in ("blank", "duplicate"):
                stays = cost + TRUNCATED * (turn.fault == "truncated")
                if (kept := NEXT.get((last, turn.role[:1]))) is not None:
                    heappush(agenda, (stays + KEEP, done + 1, audit + "K", kept))
                heappush(agenda, (stays + REROLE, done + 1, audit + "R", NEXT[last, _missing_role(last)[0]]))
        heappush(agenda, (cost + INSERT, done, audit + "I", NEXT[last, _missing_role(last)[0]]))
        if goals is None and len(ends) == 4:
            break
    return ends


def apply_edits(turns: tuple[Turn, ...], last: int, audit: str) -> Iterator[str]:
    """The repaired turns as ``role:text``."""
    left = iter(turns)
    for edit in audit:
        turn = Turn("", "", "") if edit == "I" else next(left)
        if edit != "D":
            role = turn.role if edit == "K" else _missing_role(last)
            last = NEXT[last, role[0]]
            yield f"{role}:{turn.text}"


class Way(NamedTuple):
    """The lightest repair so far for one role that came last."""

    cost: int
    audit: str
    digest: "hashlib._Hash"


def repair(turns: Iterator[Turn]) -> tuple[int, str, str]:
    """Cost, audit and SHA-256 of the repaired turns, joined by line breaks. Reads the turns once."""
    ways, blocks = {NOTHING: Way(0, "", hashlib.sha256())}, batched(turns, BLOCK_TURNS)
    block = next(blocks, ())
    while True:
        following = next(blocks, None)
        goals = GOALS if following is None else None
        found = {}
        for start, way in ways.items():
            for end, (cost, audit) in lightest(block, start, goals).items():
                new = (way.cost + cost, way.audit + audit, start, audit)
                found[end] = min(found.get(end, new), new)
        if goals:
            best = min(found, key=found.get)
            found = {best: found[best]}
        reached = {}
        for end, (cost, whole, start, audit) in found.items():
            digest, before = ways[start].digest.copy(), start != NOTHING
            for turn in apply_edits(block, start, audit):
                digest.update(("\n" * before + turn).encode("utf-8", "surrogatepass"))
                before = True
            reached[end] = Way(cost, whole, digest)
        if goals:
            return cost, whole, reached[best].digest.hexdigest()
        ways, block = reached, following


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _report(rows: Iterator[tuple]) -> dict:
    """Counts and repair of one conversation, read as a stream in the order of its turns."""
    counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    highest = before = None

    def turns() -> Iterator[Turn]:
        nonlocal highest, before
        for _, turn, role, text, repeated, present in rows:
            if not present:
                continue
            if turn is not None and turn != highest:
                # Turns come in order, so a number that is skipped shows at once.
                counts["gaps"] += 0 if highest is None else turn - highest - 1
                highest = turn
            said = text.rstrip(BLANKS)
            fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else ""
            if fault:
                counts[fault] += 1
            if before is not None:
                counts["illegal"] += before + role[:1] not in LEGAL_PAIRS
            before = role[:1]
            yield Turn(role, text, fault)

    cost, audit, digest = repair(turns())
    return counts | {"cost": cost, "audit": audit, "repaired_sha256": digest}


_RESULT = pa.schema([(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its faults, and the cost, audit and digest of its cheapest repair.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name conv_ids that have
    lost all their turns. Counted are gaps (turn numbers left out), blank, duplicate (role and
    text as in an earlier turn) and truncated turns (no closing mark), each turn by its first
    fault, and illegal, neighbours whose roles may not follow each other. The audit lists the
    edits: K keep, R change the role, D delete, I insert an empty turn.

    Turns go by number, nulls first, then by role and text. Null roles and texts count as
    empty. A conversation without turns has zeros, an empty audit and the digest of nothing.
    Other columns are ignored. A conversation is read as a stream: however long it is, only
    a block of its turns and its audit are held.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rows = rows.select("*", earlier.alias("repeated"), F.lit(True).alias("present"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named.withColumn("present", F.lit(False)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = ((conv_id, _report(of)) for conv_id, of in groupby(_rows(batches), key=lambda row: row[0]))
        for some in batched(reports, 1024):
            ids, found = zip(*some)
            table = pa.RecordBatch.from_pylist(list(found), schema=_RESULT)
            yield pa.RecordBatch.from_arrays([pa.array(ids), *table.columns], names=["conv_id", *_RESULT.names])

    counts = ", ".join(f"{n} long" for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return ordered.mapInArrow(scan, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
