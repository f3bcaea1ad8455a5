"""Repairs of made-up conversations against a plain search of all repairs."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from planprep.llm.conversation_repair import cheapest_repair, conversation_reports, repair
from planprep.llm.streams import joined_sha256

COLUMNS = "conv_id long, turn long, role string, text string"


def by_hand(codes):
    """The least cost and first audit, from a table of all prefixes."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(0, ""): (0, "")}
    for done in range(len(codes) + 1):
        for _ in range(6):  # insertions stay on the same turn
            for (at, last), (cost, audit) in list(best.items()):
                if at == done:
                    new = "a" if last == "u" else "u"
                    best[at, new] = min(best.get((at, new), (9e9, "")), (cost + 2, audit + "I"))
        if done == len(codes):
            break
        code = codes[done]
        for (at, last), (cost, audit) in list(best.items()):
            if at != done:
                continue
            moves = [(3, "D", last)]
            if code != "-":
                cut = code.isupper()
                moves.append((2 + cut, "R", "a" if last == "u" else "u"))
                if code.lower() in after[last]:
                    moves.append((cut, "K", code.lower()))
            for extra, letter, new in moves:
                best[at + 1, new] = min(best.get((at + 1, new), (9e9, "")), (cost + extra, audit + letter))
    return min(best[n] for n in ((len(codes), ""), (len(codes), "a")) if n in best)


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(5)
    for length in range(12):
        for _ in range(150):
            codes = "".join(rng.choice("suauaUAoO-") for _ in range(length))
            assert cheapest_repair(codes) == by_hand(codes), codes


def test_long_conversation():
    codes = "s" + "uauuaA-" * 300
    assert cheapest_repair(codes) == by_hand(codes)


# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 4, "user", "Same."), (2, 4, "user", "Same."), (2, 7, "assistant", "cut off"), (2, 7, "assistant", "Done. \n"),
    (3, None, None, None), (3, None, "user", " \t"), (3, 1, "tool", "x"),
    (4, 2, "assistant", "First."), (4, 1, "assistant", "x" * 100_000),
    (None, 1, "user", "No name."), (5, None, "user", "A."), (5, None, "assistant", "B."),
]


def plain_reports(turns):
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        groups[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {}
    for conv, rows in groups.items():
        rows.sort()
        codes, seen, faults = "", set(), [0, 0, 0]
        for _, _, role, text in rows:
            end = text.strip(" \t\n\v\f\r")[-1:]
            fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
            seen.add((role, text))
            if fault is not None:
                faults[fault] += 1
            code = role[0] if role[:1] and role[0] in "sua" else "o"
            codes += "-" if fault in (0, 1) else code.upper() if fault == 2 else code
        numbers = {n for known, n, _, _ in rows if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        starts = [role[:1] for _, _, role, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
        cost, audit = by_hand(codes)
        lines, last, queue = [], "", list(rows)
        for letter in audit:
            _, _, role, text = queue.pop(0) if letter != "I" else (0, 0, "", "")
            if letter == "D":
                continue
            if letter != "K":
                role = "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
        found[conv] = (gaps, *faults, illegal, cost, audit, "\n".join(lines))
    return found


def test_reports_and_repaired_turns(spark):
    rows = [(*t, "other", 1) for t in TURNS]
    turns = spark.createDataFrame(rows, COLUMNS + ", audit string, kind int")
    reports, repaired = repair(turns)
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                         "\n".join(texts[r.conv_id])) for r in reports.collect()}
    assert found == plain_reports(TURNS)


def test_digests_follow_the_order_of_the_turns(spark):
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(5000)], COLUMNS)
    _, repaired = repair(turns.repartition(7))
    found = joined_sha256(repaired, "conv_id", "text", "|").collect()
    assert [tuple(r) for r in found] == [(1, sha256("|".join(f"Line {i}." for i in range(5000)).encode()).hexdigest())]


@pytest.mark.parametrize("part", [0, 1])
def test_no_turns(spark, part):
    assert repair(spark.createDataFrame([], COLUMNS))[part].count() == 0


def test_reports_need_no_repair_of_sound_conversations(spark):
    turns = spark.createDataFrame(TURNS[:3], COLUMNS)
    assert conversation_reports(turns).first().audit == "KKK"
