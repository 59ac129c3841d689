"""Conversation repair on small made-up conversations, compared with an exhaustive search."""

import heapq
import random
import re

from freshet.llm import conversation_repair
from freshet.llm.conversation_repair import EditSearch, find_faults, repair_conversations

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")
ROLES = ["user", "assistant", "user", "assistant", "system", "tool"]
TEXTS = ["a.", "b.", "c!", "d?", "e", "f.", " ", "g.", "h"]


def every_edit_list(turns):
    """Cheapest edits by trying all lists in order of cost."""
    faults, best, heap = find_faults(turns), None, [(0, "", 0, "")]
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if i == len(turns) and WELL_FORMED.match(roles):
            best = min(best or (cost, edits), (cost, edits))
            continue
        if not any(WELL_FORMED.match(roles + rest) for rest in ("", "a", "ua")):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", i, roles + role))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, roles + turns[i][0][0]))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, roles + role))
    return best


def search(turns):
    return EditSearch([role[0] for role, _ in turns], find_faults(turns)).run()


def test_edits_equal_an_exhaustive_search():
    pick = random.Random(1)
    for _ in range(300):
        turns = [(pick.choice(ROLES), pick.choice(TEXTS)) for _ in range(pick.randrange(4))]
        assert search(turns) == every_edit_list(turns), turns


def test_long_conversations_give_the_same_edits_in_stretches(monkeypatch):
    pick = random.Random(2)
    turns = [(pick.choice(ROLES), f"{i}{pick.choice('..x')}") for i in range(60)]
    whole = search(turns)
    monkeypatch.setattr(conversation_repair, "STRETCH", 7)
    assert search(turns) == whole
    assert len(search(turns * 40)[1]) >= 2400  # 2,400 turns, most of them repeated


def test_conversations_are_reported_and_repaired(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, 0, "user", "Well?"), (1, 0, "user", "Well?"), (2, None, None, None),
            (2, 5, "assistant", "cut off"), (3, 0, "user", "Hi."), (3, 1, "assistant", "Ho."), (4, 1, "", "odd role!")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    brief = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert brief(got[1]) == (2, 0, 1, 0, 1, 4, "KDK")
    assert brief(got[2]) == (0, 1, 0, 1, 1, 8, "DD")
    assert brief(got[3]) == (0, 0, 0, 0, 0, 0, "KK")
    assert brief(got[4]) == (0, 0, 0, 0, 0, 4, "D")
    assert [tuple(t) for t in got[1].turns] == [("user", "Well?"), ("assistant", "Yes.")] and got[2].turns == []
    assert repair_conversations(turns.limit(0)).count() == 0
