"""Conversation repair against all possible edits; the turns are made up for these tests."""

import hashlib
import heapq
import re

import numpy as np
from dropwise.llm import conversations
from dropwise.llm.conversations import repair_conversations, summarise_repairs

SOUND = re.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string, at string"


def _cheapest(turns):
    """The least cost and letters of all edits, found by trying them in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, read, roles = heapq.heappop(heap)
        if (edits, read, roles) in seen:
            continue
        seen.add((edits, read, roles))
        if read == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if read < len(turns):
            initial, fault = turns[read]
            late = 3 * (fault == "truncated")
            heapq.heappush(heap, (cost + 4, edits + "D", read + 1, roles))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + late, edits + "K", read + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + late + 3, edits + "R", read + 1, roles + role))
        for role in "ua":
            if len(roles) < 2 * len(turns) + 2 and re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + 3, edits + "I", read, roles + role))


def test_edits_equal_those_of_a_full_search():
    draw = np.random.default_rng(3)
    for _ in range(400):
        turns = [(str(draw.choice(list("suaauua "))), draw.choice([None, None, None, "blank", "truncated"])) for _ in range(draw.integers(0, 6))]
        stacks = conversations._merged(iter([conversations.Stack(0, "", (conversations.START, None))]))
        for role, fault in turns:
            stacks = conversations._edited(stacks, role, fault)
        assert min(s[:2] for state, s in stacks.items() if state in conversations.SOUND) == _cheapest(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Well?"), (1, 5, "assistant", "Yes"), (1, None, "user", " "),
        (2, 1, "user", "A?"), (2, 1, "user", "A?"), (2, 2, "assistant", "B."), (3, 4, None, None), (None, 1, "user", "Q?")]
    repaired = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], COLUMNS))
    found = {r.conv_id: r for r in summarise_repairs(repaired).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        "1": (2, 1, 0, 1, 2, 10, "DKKIKK"), "2": (0, 0, 1, 0, 1, 4, "KDK"), "3": (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI")}
    text = "system:Be kind.\nuser:Hi!\nassistant:\nuser:Well?\nassistant:Yes"
    assert found["1"].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found["3"].repaired_sha256 == hashlib.sha256().hexdigest()
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_long_conversations_are_read_as_a_stream(spark):
    turns = spark.range(30_000).selectExpr("1L as conv_id", "id as turn", "if(id % 7 = 3, 'user', if(id % 2 = 0, 'user', 'assistant')) as role", "concat(id, '.') as text")
    row = summarise_repairs(repair_conversations(turns)).first()
    assert len(row.audit.replace("I", "")) == 30_000 and row.cost == 3 * sum(k % 7 == 3 and k % 2 for k in range(30_000))
