"""Conversation repair against a search through all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from stageflow.llm import conversation_repair
from stageflow.llm.conversation_repair import Repair, fault_of, repair_conversations, summarise_repairs

PATTERN = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, conversation string, edit int"


def judged(turns: list[tuple]) -> list[dict]:
    """Turns in order with their faults."""
    seen, found = set(), []
    for turn, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])):
        found.append({"turn": turn, "role": role, "text": text, "fault": fault_of(text, (role, text) in seen),
                      "illegal": False})
        seen.add((role, text))
    return found


def cheapest(turns: list[dict]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines of the best of all possible edits."""
    options = []
    for turn in turns:
        cut = 5 * (turn["fault"] == "truncated")
        kept = [("K", cut), ("R", 1 + cut)] if turn["fault"] not in ("blank", "duplicate") else []
        options.append([("D", 2), *kept])
    gaps = [range(3)] * (len(turns) + 1)
    best = None
    for edits in itertools.product(*options):
        for inserted in itertools.product(*gaps):
            cost = sum(c for _, c in edits) + 5 * sum(inserted)
            audit = "".join("I" * n + e for n, (e, _) in zip(inserted, edits)) + "I" * inserted[-1]
            if best and (cost, audit) >= best[:2]:
                continue
            roles, lines = "", []
            rest = iter(turns)
            for edit in audit:
                turn = None if edit == "I" else next(rest)
                if edit != "D":
                    role = turn["role"] if edit == "K" else "assistant" if roles[-1:] == "u" else "user"
                    roles += role[:1]
                    lines.append(f"{role}:{turn['text'] if turn else ''}")
            if PATTERN.fullmatch(roles):
                best = cost, audit, lines
    return best


def random_turns(seed: int, most: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(draw.choice([0, 1, 2, 3, 5, None]), draw.choice(["user", "assistant", "system", "tool", " "]),
             draw.choice(["Yes.", "No!", "cut off", " \n", "", "Why? "])) for _ in range(draw.randint(0, most))]


def test_edits_equal_the_best_of_all():
    for seed in range(150):
        turns = judged(random_turns(seed, 4))
        repair = Repair()
        rows = [row for turn in turns for row in repair.add(turn)] + list(repair.finish())
        cost, audit, lines = cheapest(turns)
        assert ("".join(r["edit"] for r in rows), sum(r["cost"] for r in rows)) == (audit, cost)
        assert [f"{r['role']}:{r['text']}" for r in rows if r["edit"] != "D"] == lines


def test_final_edits_leave_memory():
    repair, most = Repair(), 0
    for i in range(3000):
        role = "user" if i % 2 == 0 or i % 97 == 0 else "assistant"
        list(repair.add({"turn": i, "role": role, "text": f"{i}.", "fault": None, "illegal": False}))
        nodes = {id(n) for _, _, node in repair.survivors.values() for n in iter_up(node)}
        most = max(most, len(nodes))
    assert most < 250


def iter_up(node):
    while node is not None:
        yield node
        node = node.parent


def test_conversations_on_spark(spark):
    talks = {i: random_turns(i, 5) for i in range(60)} | {99: [(1, "user", "x" * 200_000 + "."), (4, "assistant", "Ok.")]}
    talks[98] = [(None, "user", "Hi."), (None, "user", "Hi.")]
    rows = [(c, turn, None if role == " " else role, None if text == "" else text, "x", "y", 1)
            for c, own in talks.items() for turn, role, text in own]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conversation: r for r in summarise_repairs(repair_conversations(table)).collect()}
    assert found.keys() == {c for c, own in talks.items() if own}
    for c, row in found.items():
        turns = judged([(turn, role, text or " ") for turn, role, text in talks[c]])
        cost, audit, lines = cheapest(turns)
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(t["fault"] == fault for t in turns)
        initials = [t["role"][:1] for t in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t["turn"] for t in turns} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert summarise_repairs(repair_conversations(table.where("false"))).count() == 0
    assert conversation_repair.repair_conversations(table.where("conv_id = 99")).count() == 2
