"""Repair the turns of damaged conversations with the fewest changes.

A whole conversation alternates between user and assistant, may open with a
system turn and ends with an assistant.  Turns are kept, given another role,
deleted or inserted, at a cost each; of equally cheap repairs the one whose
edits spell the least string is taken.

Turns are dealt out once, by conversation, and sorted there.  A first pass reads
them from the last to the first and carries the costs of finishing the
conversation from each place in the pattern; it leaves one byte on every turn
that says which edit is best from each place.  Spark's sort then turns the
rows round, spilling what doesn't fit, and a second pass follows those bytes.
Neither pass holds more than a batch of a conversation of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a turn that breaks off adds ``COMPLETE`` unless it is deleted.
RELABEL, DELETE, INSERT, COMPLETE = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"

# Places in the pattern: nothing yet, after the system turn, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_WHOLE = (_START, _ASSISTANT)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The role that a new or relabelled turn takes at each place.
_WANTED = ("user", "user", "assistant", "user")
_EDITS = "DIKR"
_NEVER = 1 << 20


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs from each place when turns may be inserted first."""
    for _ in range(2):  # two inserted turns reach every place that inserts can reach
        costs = [min(c, INSERT + costs[_NEXT[p, _WANTED[p][0]]]) for p, c in enumerate(costs)]
    return tuple(costs)


END_COSTS = _with_inserts([0 if p in _WHOLE else _NEVER for p in range(4)])


@lru_cache(maxsize=1 << 16)
def step_back(later: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int, int]:
    """Costs from each place with one more turn in front, less their minimum; that minimum; and the best edits.

    ``later`` are the costs behind the turn.  The best edit from place ``p`` is
    number ``best >> 2 * p & 3`` of ``_EDITS``.
    """
    more = COMPLETE if fault == "truncated" else 0
    keepable = fault not in ("blank", "duplicate")
    options = []
    for place in range(4):
        keep = _NEXT.get((place, initial))
        relabel = _NEXT[place, _WANTED[place][0]]
        options.append({
            "D": DELETE + later[place],
            "K": more + later[keep] if keepable and keep is not None else _NEVER,
            "R": RELABEL + more + later[relabel] if keepable else _NEVER,
        })
    costs = _with_inserts([min(o.values()) for o in options])
    best = 0
    for place, option in enumerate(options):
        option["I"] = INSERT + costs[_NEXT[place, _WANTED[place][0]]]
        edit = next(i for i, e in enumerate(_EDITS) if option[e] == costs[place])
        best |= edit << 2 * place
    least = min(costs)
    return tuple(c - least for c in costs), least, best


def _marked(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns dealt out by conversation, each with its first fault: blank, duplicate or truncated."""
    rows = turns.select(
        F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).alias("role"), F.col(text_col).alias("text"),
    ).repartition("conv")
    # The window groups by more than the conversation, so it needs no other shuffle.
    same = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    )
    return rows.withColumn("fault", fault)


def _order(last_first: bool) -> list[str | Column]:
    """Turns in order, null ones first; those of equal number by role and text, repeats behind what they repeat."""
    columns = [F.col("turn"), F.col("role"), F.col("text"), F.col("fault") == "duplicate"]
    return ["conv", *(c.desc_nulls_last() if last_first else c.asc_nulls_first() for c in columns)]


_TURN = "conv string, turn long, role string, text string, fault string"


def _best_edits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``best``, the best edit of each turn from each place; turns come last first."""
    conv, costs = Ellipsis, END_COSTS
    for frame in frames:
        best = []
        for own, role, fault in zip(frame["conv"], frame["role"], frame["fault"]):
            if own != conv:
                conv, costs = own, END_COSTS
            costs, _, edits = step_back(costs, (role or "")[:1], fault)
            best.append(edits)
        yield frame.assign(best=np.array(best, np.int16))


def _follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per edit, in order; see ``repair_edits``."""
    conv, place, turns = Ellipsis, _START, 0

    def insert(out: list) -> None:
        nonlocal place
        role = _WANTED[place]
        out.append((conv, None, None, "", "", "I", role))
        place = _NEXT[place, role[0]]

    for frame in frames:
        out = []
        for own, turn, role, text, fault, best in frame.itertuples(index=False):
            if own != conv:
                while turns and place not in _WHOLE:
                    insert(out)
                conv, place, turns = own, _START, 0
            turns += 1
            while (edit := _EDITS[best >> 2 * place & 3]) == "I":
                insert(out)
            new = None if edit == "D" else role if edit == "K" else _WANTED[place]
            out.append((conv, turn, role, text, fault, edit, new))
            if new is not None:
                place = _NEXT[place, new[0]]
        yield _edit_rows(out)
    out = []
    while turns and place not in _WHOLE:
        insert(out)
    yield _edit_rows(out)


def _edit_rows(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv", "turn", "role", "text", "fault", "edit", "new_role"])
    return frame.assign(turn=frame["turn"].astype("Int64"))


def repair_edits(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv, turn, role, text, fault, edit, new_role``: every edit of every conversation.

    The rows of a conversation lie in one partition, in order.  ``edit`` is K
    (keep), R (another role), D (delete) or I (insert an empty turn); ``fault``
    is blank, duplicate (role and text came before), truncated (no ``.``, ``!`` or
    ``?`` at the end) or empty.  Blank and duplicate turns are always deleted.
    ``conv`` is the conversation's id as text.

    Turns without a number come first; those of equal number are ordered by role
    and text.  A null text is blank, a null role fits nowhere, and turns without a
    conversation form one of their own.
    """
    marked = _marked(turns, conv_col, turn_col, role_col, text_col)
    backward = marked.sortWithinPartitions(*_order(last_first=True)).mapInPandas(_best_edits, f"{_TURN}, best short")
    forward = backward.sortWithinPartitions(*_order(last_first=False))
    return forward.mapInPandas(_follow, f"{_TURN}, edit string, new_role string")


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: id, number from 0, role and text of every turn that is left or new.

    Columns have the names of the input's; see ``repair_edits`` for odd rows.
    """
    kind = turns.schema[conv_col].dataType.simpleString()

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, after = Ellipsis, 0
        for frame in frames:
            if not len(frame):
                continue
            fresh = np.array([a != b for a, b in zip(frame["conv"], [conv, *frame["conv"][:-1]])])
            place = np.arange(len(frame))
            start = np.maximum.accumulate(np.where(fresh, place, -after))
            place = place - start
            conv, after = frame["conv"].iloc[-1], int(place[-1]) + 1
            yield frame.assign(turn=place)

    left = repair_edits(turns, conv_col, turn_col, role_col, text_col).where("edit != 'D'")
    rows = left.select("conv", "turn", F.col("new_role").alias("role"), "text")
    return rows.mapInPandas(number, "conv string, turn long, role string, text string").select(
        F.col("conv").cast(kind).alias(conv_col), F.col("turn").alias(turn_col), F.col("role").alias(role_col),
        F.col("text").alias(text_col),
    )


class _Tally:
    """What is counted of one conversation while its edits pass by."""

    def __init__(self, conv: str | None):
        from hashlib import sha256

        self.conv, self.audit, self.digest = conv, [], sha256()
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.distinct = self.illegal = self.cost = self.left = 0

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
            initial = (role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit != "D":
            self.cost += COMPLETE if fault == "truncated" else 0
            line = f"{new_role}:{text or ''}"
            self.digest.update((line if self.left == 0 else "\n" + line).encode("utf-8", "replace"))
            self.left += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


_REPORT = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and repair of each conversation, one row each.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles can't follow one another; ``cost`` and ``audit`` (the
    edits' letters) describe the repair, and ``repaired_sha256`` is that of its
    ``role:text`` lines.  ``conversations`` may name ids that have no turns left:
    they get zeros and an empty audit.
    """

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally = None
        for frame in frames:
            done = []
            turn = [None if pd.isna(t) else int(t) for t in frame["turn"]]
            columns = (frame[c] for c in ("role", "text", "fault", "edit", "new_role"))
            for conv, *edit in zip(frame["conv"], turn, *columns):
                if tally is None or tally.conv != conv:
                    done += [tally.row()] if tally else []
                    tally = _Tally(conv)
                tally.add(*edit)
            yield pd.DataFrame(done, columns=_REPORT)
        if tally:
            yield pd.DataFrame([tally.row()], columns=_REPORT)

    kind = turns.schema[conv_col].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = repair_edits(turns, conv_col, turn_col, role_col, text_col).mapInPandas(
        report, f"conv string, {counts}, audit string, repaired_sha256 string"
    )
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("string").alias("id")).distinct()
        found = ids.join(found, F.col("id").eqNullSafe(F.col("conv")), "left").withColumn("conv", F.col("id"))
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return found.select(
        F.col("conv").cast(kind).alias(conv_col), *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in _REPORT[1:])
    )
