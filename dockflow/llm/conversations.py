"""Repairing the turns of conversations by the cheapest edits.

A well-formed conversation has an optional system turn, then user and assistant
turns by turns, the assistant last; or no turn at all. Iterative deepening A* finds
the edits: a depth-first search tries deletions, insertions, kept turns and changed
roles, in this order, within a bound on the cost that rises until a repair fits. States that
failed are remembered with the cost they had left, so none is searched twice for nothing.
The first repair found is the cheapest one, and the first by order among equals.

Long conversations are searched in blocks of turns, once for each pair of states at a block's ends.
The cheapest way to each end state goes on to the next block, and edits that all ways
share are passed on at once. So a conversation of any length needs little memory, though one
task reads it from end to end.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 32
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}
#: A conversation's state is the initial of the last turn it keeps; these states can end one.
ENDS = ("", "a")
EDIT_COLUMNS = "step long, edit string, turn {turn}, fault string, old_role string, role string, text string"
REPORT_COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _due(state: str) -> str:
    """Initial of the role that an inserted or changed turn takes after ``state``."""
    return "a" if state == "u" else "u"


def _fits(state: str, initial: str) -> bool:
    return initial == _due(state) or (state == "" and initial == "s")


def _least(kind: str) -> int:
    """What a turn costs at least once the conversation has begun."""
    return {"x": 3, "$": 0}.get(kind, (0 if kind in "uaUA" else 2) + kind.isupper())


@lru_cache(maxsize=1 << 16)
def cheapest_edits(kinds: str, start: str, goal: str) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from state ``start`` to ``goal``, or None without any.

    ``kinds`` has a letter per turn: s, u, a or o for the role, a capital if the text is cut off, x if
    the turn must go, and $ for the end of the conversation, which is its own goal.
    """
    if (goal == "" and start != "") or (goal == "s" and start != "s" and (start != "" or "s" not in kinds.lower())):
        return None
    rest, system = [0], [False]
    for kind in reversed(kinds):
        rest.append(rest[-1] + _least(kind))
        system.append(system[-1] or kind in "sS")
    rest, system = rest[::-1], system[::-1]
    failed: dict[tuple[int, str], int] = {}

    def search(at: int, state: str, left: int) -> str | None:
        # One system turn can stay at its role if nothing stands before it.
        if rest[at] - 2 * (state == "" and system[at]) > left or failed.get((at, state), -1) >= left:
            return None
        if at == len(kinds):
            return "" if state == goal else None
        kind, due = kinds[at], _due(state)
        if kind != "$" and left >= 3 and (path := search(at + 1, state, left - 3)) is not None:
            return "D" + path
        if left >= 2 and (path := search(at, due, left - 2)) is not None:
            return "I" + path
        if kind == "$":
            if state in ENDS:
                return ""
        elif kind != "x":
            cut = kind.isupper()
            if _fits(state, kind.lower()) and left >= cut and (path := search(at + 1, kind.lower(), left - cut)) is not None:
                return "K" + path
            if left >= 2 + cut and (path := search(at + 1, due, left - 2 - cut)) is not None:
                return "R" + path
        failed[at, state] = left
        return None

    for bound in count(rest[0] - 2 * (start == "" and system[0])):
        if (path := search(0, start, bound)) is not None:
            return bound, path


def _fault(text: str, repeated: bool) -> str | None:
    seen = text.rstrip(SPACES)
    if not seen:
        return "blank"
    if repeated:
        return "duplicate"
    return None if seen[-1] in ".!?" else "truncated"


def _kind(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault else initial


def edit_turns(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of one conversation, whose turns come in order as (turn, role, text, repeated)."""
    ways = {"": (0, "")}  # state: cost so far and the edits not yet passed on
    held: deque[tuple] = deque()
    state, step = "", 0
    block = list(islice(turns, BLOCK_TURNS))
    while block:
        following = list(islice(turns, BLOCK_TURNS))
        block = [(turn, role, text, _fault(text, repeated)) for turn, role, text, repeated in block]
        kinds = "".join(_kind(role, fault) for _, role, _, fault in block) + ("" if following else "$")
        held.extend(block)
        reached = {}
        for goal in ("", "s", "u", "a") if following else ("$",):
            found = [(cost + more[0], path + more[1]) for start, (cost, path) in ways.items() if (more := cheapest_edits(kinds, start, goal))]
            if found:
                reached[goal] = min(found)
        shared = commonprefix([path for _, path in reached.values()])
        ways = {goal: (cost, path[len(shared) :]) for goal, (cost, path) in reached.items()}
        for edit in shared:
            step += 1
            if edit == "I":
                state = _due(state)
                yield step, EDITS[edit], None, None, None, ROLES[state], ""
                continue
            turn, role, text, fault = held.popleft()
            if edit == "D":
                yield step, EDITS[edit], turn, fault, role, None, None
                continue
            state = role[:1] if edit == "K" else _due(state)
            yield step, EDITS[edit], turn, fault, role, role if edit == "K" else ROLES[state], text
        block = following


def report_edits(edits: Iterable[tuple]) -> tuple:
    """Counts, cost, initials of the edits and digest of the repaired text of one conversation."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = cost = turns = 0
    first = last = previous = None
    audit, digest, separator = [], hashlib.sha256(), ""
    for _, edit, turn, fault, old_role, role, text in edits:
        audit.append(edit[0].upper())
        cost += {"delete": 3, "keep": 0}.get(edit, 2) + (fault == "truncated" and edit != "delete")
        if old_role is not None:
            illegal += previous is not None and previous + old_role[:1] not in ("su", "ua", "au")
            previous = old_role[:1]
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        if role is not None:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    gaps = last - first + 1 - turns if turns else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in range(0, len(batch), 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(part, 1000).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _edited(turns: DataFrame) -> DataFrame:
    """Edits in order of conversation and step. No exchange may follow where that order matters."""
    from pyspark.sql.pandas.types import to_arrow_schema

    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", space("role"), space("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    kind = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    columns = f"conv_id {kind['conv_id']}, " + EDIT_COLUMNS.format(turn=kind["turn"])
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], columns).schema)

    def repair(batches):
        edits = (
            (conv, *edit) for conv, part in groupby(_rows(batches), key=lambda row: row[0])
            for edit in edit_turns(row[1:] for row in part)
        )
        yield from _batches(edits, schema)

    return rows.mapInArrow(repair, columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation well-formed at the least cost, and its repaired turns.

    ``turns`` has conv_id, turn (a whole number), role and text; other columns are ignored. Turns are taken
    in order of turn, null first, then role and text. Null roles and texts count as one
    space; turns without a conv_id form one conversation. Blank turns and repeated ones (role and
    text seen earlier) are deleted. Deleting costs 3, a new role or an inserted empty turn 2, keeping
    a turn whose text does not end in ``.``, ``!`` or ``?`` 1.

    Returns conv_id, step (from 1), edit (delete, insert, keep, rerole), turn, fault (blank, duplicate,
    truncated), old_role, role and text. Deleted turns have no role and text, inserted ones no
    turn and old_role. The rows with a role, by step, are the repaired conversation.
    """
    return _edited(turns)


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and the cost, edits and digest of its repair.

    See :func:`repair_conversations` for the input. Returns conv_id, gaps (turn numbers missing between
    the first and last), blank, duplicate, truncated, illegal (neighbours whose roles can't follow
    each other), cost, audit (initials of the edits) and repaired_sha256 (of ``role:text`` lines).
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT_COLUMNS}"
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], columns).schema)

    def report(batches):
        parts = groupby(_rows(batches), key=lambda row: row[0])
        yield from _batches(((conv, *report_edits(row[1:] for row in part)) for conv, part in parts), schema)

    return _edited(turns).mapInArrow(report, columns)
