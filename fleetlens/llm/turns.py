"""Repair of conversations whose turns are damaged.

A conversation is well formed if it has an optional system turn and then pairs of a user's
and an assistant's turn, or no turn at all.  Turns may be kept, given another role or
deleted, and empty ones inserted, each at a cost.  The cheapest edits come from a Viterbi
search over the four places that a conversation can be at.

The best way to each place is a path in a tree of back pointers.  Each step counts what
leads on from it, and branches that no way uses any more go.  Once the ways to all places
share their first steps, those are certain and are handed out.  Ways that can no longer win,
whatever follows, are given up.  So only undecided turns are held, however long a
conversation is.  Ways of equal cost are compared by all their undecided edits.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits.  A turn that ends amid a sentence costs more unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Places of a conversation, and the next one after a turn whose role has this initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: BRIDGE[x][y] is what it costs at most to go on from y in place of x.
BRIDGE = ((0, 10, 7, 2), (0, 0, 5, 0), (5, 5, 0, 5), (0, 10, 5, 0))
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\v\f\r"

REPORT = ("conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
          "audit STRING, repaired_sha256 STRING")
REPAIRED = "conv_id BIGINT, place BIGINT, edit STRING, role STRING, text STRING"


class Step:
    """An edit on the way to a place, and the step before it."""

    __slots__ = ("before", "edit", "role", "uses")

    def __init__(self, before: Step | None, edit: str, role: str | None):
        self.before, self.edit, self.role, self.uses = before, edit, role, 1
        if before:
            before.uses += 1


class Repair:
    """The cheapest edits of one conversation, handed out in order once they are certain.

    ``emit`` gets the initial of each edit (Keep, Rerole, Delete or Insert), the role of the
    turn it leaves and its text, both None for a deleted turn.  Of equally cheap edits, those
    whose initials come first in ASCII order are taken.
    """

    def __init__(self, emit: Callable[[str, str | None, str | None], None]):
        self.emit = emit
        self.root = Step(None, "", None)
        self.ways = {START: (0, self.root)}
        self.undecided: deque[tuple[str, str]] = deque()
        self._insert(self.ways)

    def _edits(self, step: Step) -> list[Step]:
        """The undecided steps up to this one, the last one first."""
        steps = []
        while step is not self.root:
            steps.append(step)
            step = step.before
        return steps

    def _initials(self, step: Step) -> str:
        return "".join(s.edit for s in reversed(self._edits(step)))

    @staticmethod
    def _give_up(step: Step) -> None:
        step.uses -= 1
        while not step.uses and step.before:
            step = step.before
            step.uses -= 1

    def _offer(self, ways: dict[int, tuple[int, Step]], place: int, cost: int, before: Step, edit: str,
               role: str | None) -> None:
        """Go to ``place`` this way if it is the best so far."""
        if place in ways:
            least, step = ways[place]
            if cost > least or cost == least and self._initials(before) + edit >= self._initials(step):
                return
            self._give_up(step)
        ways[place] = cost, Step(before, edit, role)

    def _insert(self, ways: dict[int, tuple[int, Step]]) -> None:
        for place, role in ((START, "user"), (SYSTEM, "user"), (ASSISTANT, "user"), (USER, "assistant")):
            if place in ways:
                cost, step = ways[place]
                self._offer(ways, NEXT[place, role[0]], cost + INSERT, step, "I", role)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """The next turn.  ``must_go`` if it has to be deleted."""
        self.undecided.append((role, text))
        ways: dict[int, tuple[int, Step]] = {}
        for place, (cost, step) in self.ways.items():
            self._offer(ways, place, cost + DELETE, step, "D", None)
            if must_go:
                continue
            cost += TRUNCATED * truncated
            for edit, more, other in (("K", 0, role), ("R", REROLE, "user"), ("R", REROLE, "assistant")):
                if (place, other[:1]) in NEXT:
                    self._offer(ways, NEXT[place, other[:1]], cost + more, step, edit, other)
        self._insert(ways)
        hopeless = [x for x, (cost, _) in ways.items() if any(cost > c + BRIDGE[x][y] for y, (c, _) in ways.items())]
        for _, step in [*self.ways.values(), *map(ways.pop, hopeless)]:
            self._give_up(step)
        self.ways = ways
        if self.root.uses == 1:
            self._decide(self._edits(next(iter(ways.values()))[1]))

    def _decide(self, steps: list[Step]) -> None:
        """Hand out those of ``steps`` that all ways share."""
        while steps and self.root.uses == 1:
            step = self.root = steps.pop()
            step.before = None
            role, text = ("", "") if step.edit == "I" else self.undecided.popleft()
            self.emit(step.edit, step.role, None if step.role is None else text)

    def finish(self) -> int:
        """Hand out the remaining edits and return the cost of all."""
        cost, step = min((self.ways[x] for x in (START, ASSISTANT) if x in self.ways),
                         key=lambda way: (way[0], self._initials(way[1])))
        for x, (_, other) in self.ways.items():
            if other is not step:
                self._give_up(other)
        self._decide(self._edits(step))
        return cost


class Report:
    """Faults and edits of one conversation, gathered turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.n_turns = 0
        self.first = self.last = self.role = None
        self.audit: list[str] = []
        self.digest, self.any_left = hashlib.sha256(), False
        self.repair = Repair(self._edited)

    def _edited(self, edit: str, role: str | None, text: str | None) -> None:
        if role is not None:
            self.digest.update(("\n" * self.any_left + f"{role}:{text}").encode())
            self.any_left = True
        self.audit.append(edit)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.n_turns = turn, self.n_turns + 1
        if self.role is not None and self.role[:1] + role[:1] not in LEGAL:
            self.illegal += 1
        self.role = role
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def rows(self) -> list[tuple]:
        cost = self.repair.finish()
        gaps = self.last - self.first + 1 - self.n_turns if self.n_turns else 0
        return [(self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest())]


class Repaired(Report):
    """The edits of one conversation and the turns they leave, one row each."""

    def __init__(self, conv_id: int | None):
        self.edited: list[tuple] = []
        self.place = 0
        super().__init__(conv_id)

    def _edited(self, edit: str, role: str | None, text: str | None) -> None:
        self.edited.append((self.conv_id, self.place, edit, role, text))
        self.place += 1

    def take(self) -> list[tuple]:
        """The edits that became certain since the last time."""
        taken, self.edited = self.edited, []
        return taken

    def rows(self) -> list[tuple]:
        self.repair.finish()
        return self.take()


def _by_conversation(turns: DataFrame, kind: type[Report], schema: str) -> DataFrame:
    """Rows of ``kind`` for each conversation, whose turns pass one by one."""
    kinds = [pa.int64() if c.endswith("BIGINT") else pa.string() for c in schema.split(", ")]
    names = [c.split()[0] for c in schema.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    done += now.rows() if now else []
                    now = kind(conv_id)
                now.add(*turn)
            if isinstance(now, Repaired):
                done += now.take()
            if done:
                yield table(done)
        if now and (done := now.rows()):
            yield table(done)

    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
            .mapInArrow(read, schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    ``place`` numbers the edits of a conversation from 0, and ``edit`` is K (kept), R (given
    another role), D (deleted) or I (inserted).  Role and text are those of the turn left, and
    null where it was deleted.  Null roles and texts count as empty ones.
    """
    return _by_conversation(turns, Repaired, REPAIRED)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its repair.

    Turns follow one another by ``turn``, null first, then by role and text.  ``gaps`` counts
    missing turn numbers.  A turn is blank, a duplicate of an earlier one of the conversation,
    or truncated, which is to end without a full stop, question or exclamation mark; only the
    first of these counts.  ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has the initials of all edits and ``repaired_sha256`` a digest of what they leave.

    ``conversations`` may list further conversations by conv_id.  Those without turns have no
    faults and no edits.  Null roles and texts count as empty ones, and a null conv_id as one conversation.
    """
    report = _by_conversation(turns, Report, REPORT)
    if conversations is None:
        return report
    every = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    nothing = {c: 0 for c in report.columns[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(v)).alias(c) for c, v in nothing.items()))
