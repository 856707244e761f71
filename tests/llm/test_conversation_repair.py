import hashlib
import re
from itertools import product

import numpy as np

from viewtrail.llm import conversation_repair as repair


def faults(rows):
    """rows: (turn, role, text) in order."""
    seen, out = set(), []
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0d]+", "", text)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else
                   "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Every sequence of edits with up to two insertions in a place, tried out."""
    found = faults(rows)
    best = None
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]

    def go(i, cost, audit, turns):
        nonlocal best
        for new in inserts:
            now, more, edits = [*turns, *((r, "") for r in new)], cost + 2 * len(new), audit + "I" * len(new)
            if best and more > best[0]:
                continue
            if i == len(rows):
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in now)):
                    best = min(best or (99, "", []), (more, edits, now))
                continue
            _, role, text = rows[i]
            go(i + 1, more + 3, edits + "D", now)
            if found[i] in (None, "truncated"):
                more += found[i] is not None
                go(i + 1, more, edits + "K", [*now, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, more + 2, edits + "R", [*now, (other, text)])

    go(0, 0, "", [])
    return best


def expected(rows):
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    found, turns = faults(rows), [t for t, _, _ in rows if t is not None]
    roles = [r[:1] for _, r, _ in rows]
    cost, audit, kept = cheapest(rows)
    text = "\n".join(f"{r}:{x}" for r, x in kept)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, found.count("blank"), found.count("duplicate"),
            found.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


def reports(spark, conversations):
    rows = [(c, t, r, x, "y") for c, own in conversations.items() for t, r, x in own]
    rows = [rows[i] for i in np.random.default_rng(1).permutation(len(rows))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    return {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df).collect()}


def made_up_conversations(n, longest, rng):
    """Turns made up for the test, with repeats, blanks and foreign roles."""
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None, ""], ["Yes.", "No?", "and", "Go!\n", " \t", "", None, "é…", "a.", "b."]
    out = {}
    for c in range(n):
        own = []
        for turn in range(rng.integers(1, longest + 1)):
            role = roles[rng.integers(len(roles))] if rng.random() < 0.5 else ("user", "assistant")[turn % 2]
            row = (int(turn * 2 if rng.random() < 0.2 else turn + 10 * (turn > 2)) + 100 * turn, role, texts[rng.integers(len(texts))])
            own += [row] * (1 + (rng.random() < 0.1))
        out[c] = own
    return out


def test_equals_exhaustive_search(spark, monkeypatch):
    conversations = made_up_conversations(250, 4, np.random.default_rng(3))
    conversations[None] = [(None, "user", "Hello."), (1, "assistant", "Yes."), (5, "user", "b")]
    conversations[999] = [(None, "user", None)]
    want = {c: expected(own) for c, own in conversations.items()}
    assert reports(spark, conversations) == want
    monkeypatch.setattr(repair, "BLOCK_TURNS", 2)  # long conversations are solved in blocks
    assert reports(spark, conversations) == want


def test_crossings_keep_the_least_audit():
    """Divide and conquer against keeping the least audit of every state."""
    for kinds in map("".join, product("suaxUA", repeat=5)):
        best = {repair.START: (0, "")}
        for kind in kinds:
            new = {}
            for state, (cost, audit) in best.items():
                for after, more, edit in repair.STEPS[kind][state]:
                    new[after] = min(new.get(after, (99, "")), (cost + more, audit + edit))
            best = new
        cost, audit = min((c + repair.ENDINGS[s], a) for s, (c, a) in best.items())
        assert "".join(repair.solve(kinds, repair.START, repair.ENDINGS)[0]) == audit


def test_long_conversation_in_blocks_and_turns_with_texts(spark, monkeypatch):
    rng = np.random.default_rng(6)
    own = made_up_conversations(1, 400, rng)[0] + [(10 ** 6 + i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)]
    whole = reports(spark, {7: own, 8: own[:5]})
    monkeypatch.setattr(repair, "BLOCK_TURNS", 16)
    assert reports(spark, {7: own, 8: own[:5]}) == whole
    df = spark.createDataFrame([(7, *row) for row in own], "conv_id long, turn long, role string, text string")
    rows = repair.repaired_turns(df).orderBy("place", "at").collect()
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in rows))
    text = "\n".join(f"{r.role}:{r.text}" for r in rows)
    assert hashlib.sha256(text.encode()).hexdigest() == whole[7][-1]


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(df).count() == 0
    assert repair.repaired_turns(df).count() == 0
