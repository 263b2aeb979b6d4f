"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong role.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. The cheapest edits are found by a Viterbi search over
the four states of that pattern. Each state's best edits are a path in a tree of
back pointers. Nodes that no state descends from any more are released; once all
states descend from one node its edits are final and leave the tree, so memory
holds only what is still open, however long the conversation.

Among equally cheap edits the alphabetically first ones win. Every state keeps
its rank in that order. Paths that differ stay in order whatever follows, so a
tie between complete open paths is settled by the ranks of their parents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# What the conversation may go on with: anything, its first user turn, an assistant turn, the next user turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
# Adjacent roles, by their first letters, that need no repair.
LEGAL = {"su", "ua", "au"}
# (state, other): what going on from ``state`` can cost more than going on from ``other``, at most. Where only
# ``other`` may keep a system turn, ``state`` deletes it; an insertion leads from one role to the other.
MOST_BEHIND = {
    (ASSISTANT, SYSTEM): 0, (ASSISTANT, START): DELETE_COST, (ASSISTANT, USER): INSERT_COST,
    (USER, ASSISTANT): INSERT_COST, (USER, SYSTEM): INSERT_COST, (USER, START): INSERT_COST + DELETE_COST,
}
BATCH = 4096


def next_role(state: int) -> str:
    """The role that an inserted or changed turn takes."""
    return "assistant" if state == USER else "user"


def _after(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, or None if the role does not fit."""
    if initial == "s" and state == START:
        return SYSTEM
    return _after(state) if initial == next_role(state)[0] else None


def steps(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """``(from state, to state, cost, edits)``: the best way over one turn for every two states.

    Edits are up to two insertions, then what happens to the turn itself.
    """
    best = {}
    cut = TRUNCATED_COST if fault == "truncated" else 0
    for start in range(4):
        state = start
        for inserted in range(3):
            ways = [(DELETE_COST, DELETE, state)]
            if fault not in ("blank", "duplicate"):
                ways += [(cut, KEEP, _kept(state, initial)), (REROLE_COST + cut, REROLE, _after(state))]
            for cost, edit, end in ways:
                if end is not None:
                    way = (cost + inserted * INSERT_COST, INSERT * inserted + edit)
                    best[start, end] = min(best.get((start, end), way), way)
            state = _after(state)
    return [(start, end, *way) for (start, end), way in best.items()]


class Node:
    """Edits over one turn, and the nodes that build on them."""

    __slots__ = ("parent", "heirs", "state", "edits", "cost", "turn")

    def __init__(self, parent: Node | None, state: int, edits: str, cost: int, turn: dict | None):
        self.parent, self.state, self.edits, self.cost, self.turn = parent, state, edits, cost, turn
        self.heirs: list[Node] = []
        if parent is not None:
            parent.heirs.append(self)


class Repair:
    """The search over one conversation's turns."""

    def __init__(self):
        self.root = Node(None, START, "", 0, None)
        # By state: cost, rank among the states' edits, and node.
        self.survivors = {START: (0, 0, self.root)}
        self.known: dict[tuple[str, str | None], list] = {}

    def add(self, turn: dict) -> Iterator[dict]:
        """Go on over one turn; gives the rows that have become final."""
        kind = (turn["role"][:1], turn["fault"])
        if kind not in self.known:
            self.known[kind] = steps(*kind)
        best = {}
        for start, end, cost, edits in self.known[kind]:
            if start in self.survivors:
                total, rank, _ = self.survivors[start]
                way = (total + cost, rank, edits, cost, start)
                if end not in best or way < best[end]:
                    best[end] = way
        # States that can no longer catch up would keep all their edits open.
        best = {end: way for end, way in best.items() if not any(
            state in best and way[0] > best[state][0] + behind
            for (state, other), behind in MOST_BEHIND.items() if other == end)}
        old = [node for _, _, node in self.survivors.values()]
        order = {end: place for place, end in enumerate(sorted(best, key=lambda e: best[e][1:3]))}
        self.survivors = {end: (total, order[end], Node(self.survivors[start][2], start, edits, cost, turn))
                          for end, (total, _, edits, cost, start) in best.items()}
        for node in old:
            self._release(node)
        yield from self._final()

    def _release(self, node: Node) -> None:
        while not node.heirs and node is not self.root:
            node.parent.heirs.remove(node)
            node = node.parent

    def _final(self) -> Iterator[dict]:
        while len(self.root.heirs) == 1:
            self.root = self.root.heirs[0]
            self.root.parent = None
            yield from _rows(self.root)

    def finish(self) -> Iterator[dict]:
        """Complete the conversation; gives all rows that were still open."""
        ends = []
        for state, (cost, rank, node) in self.survivors.items():
            inserted, end = 0, state
            while end not in COMPLETE:
                inserted, end = inserted + 1, _after(end)
            ends.append((cost + inserted * INSERT_COST, rank, inserted, state, node))
        _, _, inserted, state, node = min(ends, key=lambda e: e[:2])
        for _, _, other in list(self.survivors.values()):
            if other is not node:
                self._release(other)
        yield from self._final()
        yield from _rows(Node(None, state, INSERT * inserted, inserted * INSERT_COST, None))


def _rows(node: Node) -> Iterator[dict]:
    """One row for each of a node's edits; the last row bears what is left of the node's cost."""
    state, left = node.state, node.cost
    for edit in node.edits:
        if edit == INSERT:
            yield {"edit": edit, "turn": None, "role": next_role(state), "text": "", "fault": None,
                   "illegal": False, "cost": INSERT_COST}
            state, left = _after(state), left - INSERT_COST
        else:
            role = next_role(state) if edit == REROLE else node.turn["role"]
            yield {**node.turn, "edit": edit, "role": role, "cost": left}


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    end = text.rstrip(WHITE_SPACE)[-1:]
    return "blank" if not end else "duplicate" if repeated else "truncated" if end not in SENTENCE_ENDS else None


def _each_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Conversation ids with their rows, one at a time; a conversation may span batches."""
    rows = (row for batch in batches for start in range(0, len(batch), BATCH)
            for row in batch.slice(start, BATCH).to_pylist())
    return groupby(rows, key=lambda row: row["conversation"])


def _repaired(turns: Iterator[dict]) -> Iterator[dict]:
    repair, last = Repair(), None
    for turn in turns:
        initial = turn["role"][:1]
        yield from repair.add({"turn": turn["turn"], "role": turn["role"], "text": turn["text"],
                               "fault": fault_of(turn["text"], turn["repeated"]),
                               "illegal": last is not None and last + initial not in LEGAL})
        last = initial
    yield from repair.finish()


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "") + 100
        if size > 1 << 24:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The edits that repair every conversation, one row each, in order.

    Returns ``conversation``, ``edit`` (K keep, R change the role, D delete, I
    insert), ``turn`` (null for insertions), ``role`` and ``text`` after the
    edit, ``fault`` of the original turn, ``illegal`` if its role could not
    follow the one before, and ``cost``. Without the rows that have edit D, the
    roles and texts are the repaired conversation.

    Blank and repeated turns must go; turns cut off in mid-sentence may stay at a
    cost. Turns are taken in order of their number, null first, then of role and
    text. Null roles and texts count as one space. A table without rows gives none.

    A conversation's rows stay together in one task, adjacent and in order, and
    are read as a stream: its length is bounded by no task's memory.
    """
    space = F.lit(" ")
    ordered = ["conversation", F.asc_nulls_first("turn"), "role", "text"]
    content = F.xxhash64("role", "text")
    rows = turns.select(
        F.col(id_column).alias("conversation"), F.col(turn_column).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_column), space).alias("role"), F.coalesce(F.col(text_column), space).alias("text"))
    same = Window.partitionBy("conversation", content, "role", "text").orderBy(F.asc_nulls_first("turn"))
    # The window and the order below both keep the one shuffle by conversation.
    flagged = (rows.repartition("conversation").withColumn("repeated", F.row_number().over(same) > 1)
               .sortWithinPartitions(*ordered, "repeated"))
    kind = dict(rows.dtypes)["conversation"]
    arrow = pa.schema([("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                       ("fault", pa.string()), ("illegal", pa.bool_()), ("cost", pa.int64())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = arrow.insert(0, first.schema.field("conversation"))
        found = ({"conversation": conversation, **row}
                 for conversation, own in _each_conversation(chain([first], batches))
                 for row in _repaired(own))
        yield from _in_batches(found, schema)

    return flagged.mapInArrow(repair, f"conversation {kind}, edit string, turn bigint, role string, text string, "
                                      "fault string, illegal boolean, cost bigint")


def _summary(rows: Iterator[dict]) -> dict:
    faults, audit = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}, []
    digest, kept, first, last, turns = hashlib.sha256(), 0, None, None, 0
    for row in rows:
        audit.append(row["edit"])
        faults["cost"] += row["cost"]
        faults["illegal"] += row["illegal"]
        if row["fault"]:
            faults[row["fault"]] += 1
        if row["turn"] is not None and row["turn"] != last:
            first, last, turns = row["turn"] if first is None else first, row["turn"], turns + 1
        if row["edit"] != DELETE:
            digest.update(f"{chr(10) if kept else ''}{row['role']}:{row['text']}".encode())
            kept += 1
    return {"gaps": last - first + 1 - turns if turns else 0, **faults, "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest()}


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose row order it relies on.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate``, ``truncated``
    and ``illegal`` count faults; ``audit`` strings the edits together, and
    ``repaired_sha256`` is the digest of the repaired turns as lines of role and text.
    """
    kind = dict(repaired.dtypes)["conversation"]
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conversation"), *((c, pa.int64()) for c in counts),
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from _in_batches(({"conversation": conversation, **_summary(own)}
                                for conversation, own in _each_conversation(chain([first], batches))), schema)

    return repaired.mapInArrow(summarise, f"conversation {kind}, {', '.join(f'{c} bigint' for c in counts)}, "
                                          "audit string, repaired_sha256 string")
