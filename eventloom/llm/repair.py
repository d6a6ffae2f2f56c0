"""Repair of conversations whose turns are missing, repeated, cut off or in a wrong order.

A conversation should be one optional system turn and then exchanges of a user and an
assistant. A generalised LR parser reads the damaged turns and tries every edit: keep a
turn, give it another role, delete it, or insert an empty one. Its stacks form a graph:
what may follow depends only on a stack's top, so stacks with equal tops are merged, and of
these the one with the least (cost, edits) stays. As soon as all stacks share their lower
part, the turns below are settled and leave memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..shipping import ship_package

# Initials of the roles that may follow each stack top. "" is the bottom; a closed exchange has the top "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MISSING = {"": "", "a": "", "u": "a", "s": "ua"}  # turns to insert before the conversation may end
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SLACK = DELETE + 2 * INSERT  # any stack can go on like any other for this much more, so dearer ones are dropped
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
SETTLE = 256  # turns held before the parser first looks for those that are settled
FIELDS = ["turn", "role", "text", "edit", "old_role", "fault", "cost"]
TYPES = "turn long, role string, text string, edit string, old_role string, fault string, cost long"

# A stack top: its initial, the cost above the cheapest top, and the place of its edits in ASCII order among all tops.
Top = tuple[str, int, int]


@lru_cache(4096)
def step(tops: tuple[Top, ...], initial: str, fault: str | None) -> tuple[tuple[Top, ...], dict[str, tuple]]:
    """Reads one turn: the new tops, and for each the top below it, its edits and the turn's new initial."""
    best: dict[str, tuple] = {}

    def reach(top: str, *way) -> None:  # way: cost, order of the edits so far, new edits, top below, new initial
        if top not in best or way < best[top]:
            best[top] = way

    for below, cost, order in tops:
        reach(below, cost + DELETE, order, "D", below, "")
        if fault in (BLANK, DUPLICATE):
            continue
        extra = cost + (TRUNCATED if fault == CUT else 0)
        for edit, new, price in (("K", initial, 0), ("R", "u", REROLE), ("R", "a", REROLE)):
            if new in FOLLOWS[below]:
                reach(new, extra + price, order, edit, below, new)
            for between in FOLLOWS[below]:
                if between in ROLES and new in FOLLOWS[between]:
                    reach(new, extra + price + INSERT, order, "I" + edit, below, new)
    least = min(way[0] for way in best.values())
    ranked = sorted((top for top in best if best[top][0] <= least + SLACK), key=lambda top: best[top][1:3])
    return (tuple((top, best[top][0] - least, i) for i, top in enumerate(ranked)),
            {top: (below, edits, new) for top, (_, _, edits, below, new) in best.items()})


class Conversation:
    """Parses one conversation turn by turn and gives its edited turns back as they settle."""

    def __init__(self) -> None:
        self.tops: tuple[Top, ...] = (("", 0, 0),)
        self.held: list[tuple] = []
        self.seen: set[bytes] = set()
        self.check_at = SETTLE

    def fault(self, role: str, text: str) -> str | None:
        last = LAST_CHARACTER.search(text)
        if not last:
            return BLANK
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if digest in self.seen:
            return DUPLICATE
        self.seen.add(digest)
        return None if last[0] in ".!?" else CUT

    def read(self, turn: int | None, role: str, text: str) -> list[tuple]:
        fault = self.fault(role, text)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
        self.tops, links = step(self.tops, initial, fault)
        self.held.append((turn, role, text, fault, links))
        if len(self.held) < self.check_at:
            return []
        tops = {top for top, _, _ in self.tops}
        for i in range(len(self.held) - 1, -1, -1):
            if len(tops) == 1:
                done, self.held = self.held[:i + 1], self.held[i + 1:]
                self.check_at = len(self.held) + SETTLE
                return self.edited(done, tops.pop())
            tops = {self.held[i][4][top][0] for top in tops}
        self.check_at *= 2
        return []

    def end(self) -> list[tuple]:
        top = min(self.tops, key=lambda t: (t[1] + INSERT * len(MISSING[t[0]]), t[2]))[0]
        return self.edited(self.held, top) + [self.inserted(i) for i in MISSING[top]]

    @staticmethod
    def inserted(initial: str) -> tuple:
        return None, ROLES[initial], "", "I", None, None, INSERT

    def edited(self, turns: list[tuple], top: str) -> list[tuple]:
        """The rows of ``turns``, followed down the stack that ends in ``top``."""
        rows = []
        for turn, role, text, fault, links in reversed(turns):
            below, edits, new = links[top]
            cost = {"K": 0, "R": REROLE, "D": DELETE}[edits[-1]]
            cost += TRUNCATED if fault == CUT and edits[-1] != "D" else 0
            role_now = {"K": role, "R": ROLES.get(new), "D": None}[edits[-1]]
            rows.append((turn, role_now, text, edits[-1], role, fault, cost))
            if edits[0] == "I":
                rows.append(self.inserted(next(i for i in FOLLOWS[below] if i in ROLES and new in FOLLOWS[i])))
            top = below
        return rows[::-1]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, parser, ids, rows, size = None, None, [], [], 0

    def batch() -> pa.RecordBatch:
        types = pa.int64(), *[pa.string()] * 5, pa.int64()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], ["conv_id", *FIELDS])

    def put(found: list[tuple]) -> None:
        nonlocal size
        ids.extend([current] * len(found))
        rows.extend(found)
        size += sum(len(r[2]) for r in found)

    for received in batches:
        kind = received.schema.field("conv_id").type
        for conv_id, turn, role, text in zip(*(received.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if parser is None or conv_id != current:
                if parser is not None:
                    put(parser.end())
                current, parser = conv_id, Conversation()
            put(parser.read(turn, role, text))
            if len(rows) >= 10_000 or size > 1 << 24:
                yield batch()
                ids, rows, size = [], [], 0
    if parser is not None:
        put(parser.end())
    if rows:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns of ``turns (conv_id, turn, role, text)`` with their edits, each conversation in order.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted, with an empty text and no
    ``turn``); rows other than D are the repaired conversation. ``role`` is the new role and
    ``old_role`` the given one; ``fault`` is blank, duplicate, truncated or null; ``cost`` is the
    row's share of the least cost. Turns are read by ``turn`` (nulls first), then role and text.
    A null role or text counts as one space, so that the turn is neither legal nor filled. Rows
    without ``conv_id`` are one conversation. Other columns are ignored; no rows give no rows.

    A conversation passes through one task as a sorted stream. Held of it are a digest per
    distinct turn and the turns that are not settled yet, not the whole.
    """
    ship_package(turns.sparkSession)
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, f"conv_id {kind}, {TYPES}"))


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal, current, found, done = {"su", "ua", "au"}, None, None, []

    def close() -> None:
        found["gaps"] = found["last"] - found["first"] + 1 - found["turns"] if found["turns"] else 0
        done.append((current, *(found[c] for c in COUNTS), "".join(found["edits"]), found["digest"].hexdigest()))

    def batch() -> pa.RecordBatch:
        types = kind, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)],
                                          ["conv_id", *COUNTS, "audit", "repaired_sha256"])

    for received in batches:
        kind = received.schema.field("conv_id").type
        columns = (received.column(c).to_pylist() for c in ("conv_id", *FIELDS))
        for conv_id, turn, role, text, edit, old_role, fault, cost in zip(*columns):
            if found is None or conv_id != current:
                if found is not None:
                    close()
                current = conv_id
                found = dict.fromkeys([*COUNTS, "turns"], 0) | {
                    "first": None, "last": None, "before": None, "edits": [], "digest": hashlib.sha256(), "lines": False}
            found["edits"].append(edit)
            found["cost"] += cost
            if fault:
                found[fault] += 1
            if edit != "I":
                if found["before"] is not None:
                    found["illegal"] += found["before"][:1] + old_role[:1] not in legal
                found["before"] = old_role
                if turn is not None and turn != found["last"]:
                    found["first"] = turn if found["first"] is None else found["first"]
                    found["last"], found["turns"] = turn, found["turns"] + 1
            if edit != "D":
                line = ("\n" if found["lines"] else "") + f"{role}:{text}"
                found["digest"].update(line.encode("utf-8", "surrogatepass"))
                found["lines"] = True
        if len(done) >= 5000:
            yield batch()
            done = []
    if found is not None:
        close()
    if done:
        yield batch()


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: what was wrong, the least cost, all edits in order (``audit``) and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbouring turns whose roles may not follow each other. The digest is the SHA-256 of the
    repaired turns as lines ``role:text``. With ``conversations``, every ``conv_id`` in it has a
    row; one without turns has zeros and empty texts.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = repair_conversations(turns).mapInArrow(
        _summarise, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    known = conversations.select(F.col("conv_id").alias("known")).distinct()
    return known.join(found, F.col("known").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("known").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
