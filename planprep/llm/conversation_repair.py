"""Repairs the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Turns may be kept, given another role or deleted, and empty
turns may be inserted.  The possible repairs form a lattice: a node says how
many turns are dealt with and which role came last.

The cheapest way through is found from both ends (bidirectional Dijkstra).  The
two searches go on until no crossing of equal cost can be missing, and of all
cheapest repairs the one whose audit comes first in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import stored
from planprep.llm.streams import gathered, per_group

BLANKS = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: The role that came last, or none; each with the role a new turn gets next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Where a kept turn leads to, by its role's initial and the last role.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

Node = tuple[int, int]

REPORT = ("conv_id {id}, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
          " audit string")


def edits(codes: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """The edits possible at ``node``, in the alphabet's order: letter, cost
    and the node each leads to.

    ``codes`` has a letter per turn: its role's initial, in upper case if the
    text is truncated, or ``-`` if the turn has to go.
    """
    done, last = node
    code = codes[done] if done < len(codes) else None
    if code:
        yield "D", DELETE, (done + 1, last)
    yield "I", INSERT, (done, NEXT[last])
    if code and code != "-":
        extra = TRUNCATED if code.isupper() else 0
        if (kept := KEPT.get((code.lower(), last))) is not None:
            yield "K", extra, (done + 1, kept)
        yield "R", REROLE + extra, (done + 1, NEXT[last])


def edits_into(codes: str, node: Node) -> Iterator[tuple[int, Node]]:
    """Cost and origin of each edit that leads to ``node``."""
    done, last = node
    for origin in ((at, role) for at in (done - 1, done) if at >= 0 for role in range(4)):
        for _, cost, reached in edits(codes, origin):
            if reached == node:
                yield cost, origin


@lru_cache(maxsize=100_000)
def cheapest_repair(codes: str) -> tuple[int, str]:
    """The least cost and, of all repairs at that cost, the first audit."""
    start, goals = (0, START), [(len(codes), START), (len(codes), ASSISTANT)]
    ahead, behind = {start: 0}, dict.fromkeys(goals, 0)  # least cost from the start, to the end
    heaps = [[(0, start)], [(0, goal) for goal in goals]]
    settled: tuple[set[Node], set[Node]] = (set(), set())
    best = behind.get(start, float("inf"))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        known, other = (behind, ahead) if back else (ahead, behind)
        cost, node = heappop(heaps[back])
        if node in settled[back]:
            continue
        settled[back].add(node)
        near = edits_into(codes, node) if back else ((c, n) for _, c, n in edits(codes, node))
        for step, reached in near:
            total = cost + step
            if total < known.get(reached, float("inf")):
                known[reached] = total
                heappush(heaps[back], (total, reached))
            if reached in other:
                best = min(best, total + other[reached])

    def leads_on(spent: int, node: Node) -> bool:
        """Whether a cheapest repair passes ``node`` at this cost."""
        return ((node in settled[1] and spent + behind[node] == best)
                or (node in useful and spent == ahead[node]))

    useful: set[Node] = set()
    for node in sorted(settled[0], key=lambda n: (ahead[n], n[0]), reverse=True):
        if ((node in goals and ahead[node] == best)
                or any(leads_on(ahead[node] + cost, reached) for _, cost, reached in edits(codes, node))):
            useful.add(node)
    audit, spent, node = [], 0, start
    while node not in goals or spent < best:
        letter, cost, node = next(e for e in edits(codes, node) if leads_on(spent + e[1], e[2]))
        audit.append(letter)
        spent += cost
    return best, "".join(audit)


def inspect(conversation: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The report on one conversation from its turns in order."""
    codes, initials, seen = [], [], set()
    blank = duplicate = truncated = 0
    numbers, first, last = 0, None, None
    for _, turn, initial, end, digest in rows:
        if turn is not None and turn != last:
            numbers += 1
            first, last = turn if first is None else first, turn
        initials.append(initial)
        if end == "":
            blank += 1
            codes.append("-")
        elif digest in seen:
            duplicate += 1
            codes.append("-")
        else:
            cut = end not in ".!?"
            truncated += cut
            code = initial if initial in ("s", "u", "a") else "o"
            codes.append(code.upper() if cut else code)
        seen.add(digest)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = last - first + 1 - numbers if numbers else 0
    yield (*conversation, len(codes), gaps, blank, duplicate, truncated, illegal, *cheapest_repair("".join(codes)))


def plain(turns: DataFrame) -> DataFrame:
    """The four columns of ``turns``, role and text never null."""
    return turns.select("conv_id", "turn", *[F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text")])


def conversation_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, null first, and equal numbers by role
    and text.  A null role or text is empty; rows without a ``conv_id`` are one
    conversation.  Each turn counts for its first fault: ``blank``,
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (no
    closing ``.``, ``!`` or ``?``).  ``illegal`` counts neighbours whose roles
    cannot follow each other and ``gaps`` the missing turn numbers.

    ``audit`` has a letter per edit: Delete, Insert, Keep, Rerole.  A task reads
    its turns as a stream and keeps a few bytes for each turn of one
    conversation, never its texts.  An empty table gives no rows.
    """
    rows = gathered(plain(turns), ["conv_id"], ["turn", "role", "text"])
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marks = rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), end.alias("end"),
                        F.unhex(F.md5(F.concat_ws("\0", "role", "text"))).alias("digest"))
    return per_group(marks, inspect, REPORT.format(id=turns.schema["conv_id"].dataType.simpleString()))


def repaired(conversation: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of one conversation after the edits of its audit, which is
    the text of the first row."""
    audit = next(rows)[-1]
    last = START
    position = 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)[-2:]
        if letter == "D":
            continue
        if letter == "K":
            last = KEPT[role[0], last]
        else:
            last = NEXT[last]
            role = NAMES[last]
        yield (*conversation, position, role, text)
        position += 1


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of every turn after the
    repairs that ``reports`` (see ``conversation_reports``) names.

    The turns of a conversation come together and in order.  Texts pass through
    as a stream, so a conversation may be longer than memory.
    """
    audits = reports.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType)
                            .alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = audits.unionByName(plain(turns).withColumn("kind", F.lit(1)))
    rows = gathered(both, ["conv_id"], ["kind", "turn", "role", "text"]).select("conv_id", "role", "text")
    return per_group(rows, repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long,"
                                     " role string, text string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored reports on all conversations, and their repaired turns."""
    reports = stored(conversation_reports(turns), "conversation_reports")
    return reports, repaired_turns(turns, reports)
