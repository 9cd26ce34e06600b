"""Cheapest repair of broken conversations, by generalised LR parsing.

A sound conversation is empty, or an optional system turn and then exchanges of a user
and an assistant turn.  Damaged ones are parsed with edits: every turn may be kept,
deleted or given another role, and empty turns may be inserted.  All parses run side by
side on a graph-structured stack.  Completed exchanges are reduced at once, so a stack is
at most three symbols deep and is written as these symbols; parses with equal stacks
become one, the cheaper, and among equally cheap ones that with the smaller audit text.

Turns stream through sorted tasks: what all parses agree on is given out at once, so even
a huge conversation never lies in memory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# The cheapest parse can always follow another one's further edits at this extra cost or less.
SLACK = 5
ROLES = {"u": "user", "a": "assistant"}

EDITS = "conv_id bigint, edit string, cost int, fault string, turn bigint, old_role string, role string, text string"


def shifted(stack: str, symbol: str) -> str | None:
    """The stack after a turn with this role initial, reduced; None where the grammar forbids it.

    ``s``, ``u`` stand for single turns, ``t`` for one or more complete exchanges.
    """
    if symbol == "s" and not stack or symbol == "u" and not stack.endswith("u"):
        return stack + symbol
    if symbol == "a" and stack.endswith("u"):
        return stack[:-1].removesuffix("t") + "t"
    return None


class Parses:
    """All parses of one conversation that may still turn out cheapest: stack -> (cost, audit, edits).

    Audit and edits leave out what was given out already.
    """

    def __init__(self):
        self.tops = {"": (0, "", ())}
        self._insert()

    def _offer(self, tops: dict, stack: str | None, parse: tuple) -> bool:
        if stack is None or stack in tops and tops[stack][:2] <= parse[:2]:
            return False
        tops[stack] = parse
        return True

    def _insert(self) -> None:
        waiting = list(self.tops)
        while waiting:
            stack = waiting.pop()
            cost, audit, edits = self.tops[stack]
            for symbol, role in ROLES.items():
                after = shifted(stack, symbol)
                if self._offer(self.tops, after, (cost + INSERT, audit + "I", (*edits, ("I", INSERT, None, None, None, role, "")))):
                    waiting.append(after)

    def read(self, fault: str | None, turn: int | None, role: str, text: str) -> None:
        """Continue every parse with one more turn."""
        tops: dict = {}
        own = TRUNCATED if fault == "truncated" else 0
        for stack, (cost, audit, edits) in self.tops.items():
            self._offer(tops, stack, (cost + DELETE, audit + "D", (*edits, ("D", DELETE, fault, turn, role, None, text))))
            if fault in ("blank", "duplicate"):
                continue
            self._offer(tops, shifted(stack, role[:1]), (cost + own, audit + "K", (*edits, ("K", own, fault, turn, role, role, text))))
            for symbol, new in ROLES.items():
                self._offer(tops, shifted(stack, symbol), (
                    cost + REROLE + own, audit + "R", (*edits, ("R", REROLE + own, fault, turn, role, new, text))))
        self.tops = tops
        self._insert()
        least = min(cost for cost, _, _ in self.tops.values())
        self.tops = {stack: parse for stack, parse in self.tops.items() if parse[0] <= least + SLACK}

    def agreed(self) -> tuple:
        """The first edits, if all parses share them; they are left out from now on."""
        common = len(os.path.commonprefix([edits for _, _, edits in self.tops.values()]))
        given = next(iter(self.tops.values()))[2][:common]
        if common:
            self.tops = {stack: (cost, audit[common:], edits[common:]) for stack, (cost, audit, edits) in self.tops.items()}
        return given

    def cheapest(self) -> tuple:
        """The remaining edits of the best complete parse."""
        return min(parse for stack, parse in self.tops.items() if not stack or stack.endswith("t"))[2]


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` with each conversation in one task, in order of its turns.

    ``fault`` is the first that holds of ``blank``, ``duplicate`` (role and text seen
    earlier in the conversation) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end).
    """
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    plain = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                         *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")])
    # Both sorts use the one exchange by conversation.
    same = Window.partitionBy("conv_id", F.sha2(F.to_json(F.struct("role", "text")), 256)).orderBy(*order)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return plain.repartition("conv_id").withColumn("seen", F.row_number().over(same)) \
        .select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("conv_id", *order)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation sound at the least cost, in order.

    Reads ``conv_id, turn, role, text``; turns are ordered by ``turn`` (null first),
    then role and text.  Returns ``conv_id``, ``edit`` (K keep, R other role, D delete,
    I insert), its ``cost``, the turn's ``fault``, ``turn``, ``old_role``, the new
    ``role`` (null if deleted) and ``text``.  A null role or text counts as one space.
    Blank and duplicate turns are always deleted.  Rows of one conversation follow
    each other in one partition.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parses, out = None, None, []

        def batch_of(rows: list) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                              [field.split()[0] for field in EDITS.split(", ")])

        for batch in batches:
            for conv, turn, role, text, fault in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if parses is None or conv != current:
                    if parses is not None:
                        out += [(current, *edit) for edit in parses.cheapest()]
                    current, parses = conv, Parses()
                parses.read(fault, turn, role, text)
                out += [(conv, *edit) for edit in parses.agreed()]
            if out:
                yield batch_of(out)
                out = []
        rest = [] if parses is None else [(current, *edit) for edit in parses.cheapest()]
        if rest:
            yield batch_of(rest)

    return with_faults(turns).mapInArrow(repair, EDITS)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: faults, cost, audit and a hash of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose role initials
    cannot follow each other, ``audit`` the edits' initials.  ``repaired_sha256`` is the
    hash of all ``role:text`` lines that remain.
    """
    schema = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string, repaired_sha256 string")
    names = [field.split()[0] for field in schema.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def close() -> None:
            gaps = state["last"] - state["first"] + 1 - state["turns"] if state["turns"] else 0
            done.append((current, gaps, state["blank"], state["duplicate"], state["truncated"], state["illegal"], state["cost"],
                         "".join(state["audit"]), state["hash"].hexdigest()))

        for batch in batches:
            for conv, edit, cost, fault, turn, old, role, text in zip(*(batch.column(i).to_pylist() for i in range(8))):
                if state is None or conv != current:
                    if state is not None:
                        close()
                    current = conv
                    state = dict(first=None, last=None, turns=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0,
                                 before=None, audit=[], hash=hashlib.sha256(), lines=0)
                state["cost"] += cost
                state["audit"].append(edit)
                if fault:
                    state[fault] += 1
                if old is not None:
                    if state["before"] is not None and state["before"] + old[:1] not in ("su", "ua", "au"):
                        state["illegal"] += 1
                    state["before"] = old[:1]
                    if turn is not None and turn != state["last"]:
                        state["first"] = turn if state["first"] is None else state["first"]
                        state["last"], state["turns"] = turn, state["turns"] + 1
                if role is not None:
                    state["hash"].update((("\n" if state["lines"] else "") + f"{role}:{text}").encode())
                    state["lines"] += 1
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
                done = []
        if state is not None:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)

    return edits.mapInArrow(report, schema)
