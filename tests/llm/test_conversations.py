"""Repairs against a search of all edits; all conversations are made up."""

import heapq
import random
import re
from hashlib import sha256

from wattgrid.llm import conversations as C

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def cheapest(letters):
    """Cost and edits by Dijkstra's search over (turns done, roles given)."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(letters) and last in ("", "a"):
            return cost, edits
        follows = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", at, follows))
        if at == len(letters):
            continue
        heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
        letter = letters[at]
        if letter != "x":
            extra = 5 if letter.isupper() else 0
            heapq.heappush(heap, (cost + 1 + extra, edits + "R", at + 1, follows))
            if letter.lower() == follows or (letter.lower(), last) == ("s", ""):
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, letter.lower()))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(4)
    sequences = ["".join(draw.choices("xsuaoSUAO", [2, 1, 6, 6, 1, 1, 2, 2, 1], k=draw.randrange(14))) for _ in range(3000)]
    sequences += ["uuuuuuu", "ua" * 70 + "Ux", "u", "s", ""]
    known = {}
    assert C.cheapest_edits(sequences[:1500], known) + C.cheapest_edits(sequences[1500:], known) == list(map(cheapest, sequences))


def test_a_grammar_unfolds_to_its_sequences():
    sequences = ["uaua" * 9, "uuu", "uuuu", "", "sua", "xxxxx"]
    compressed, rules = C.grammar(sequences)

    def unfold(sign):
        return chr(sign) if sign < 256 else unfold(rules[sign - 256][0]) + unfold(rules[sign - 256][1])

    assert ["".join(map(unfold, signs[:-1].tolist())) for signs in compressed] == sequences
    assert rules and len(compressed[0]) < 12


def by_hand(rows):
    """The report of one conversation, told from the definition of its faults."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", r[3] or " "))
    rows = [(r[1], r[2] or " ", r[3] or " ") for r in rows]
    faults, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, ""
    for i, (_, role, text) in enumerate(rows):
        fault = ("blank" if not re.search("[^\x20\x09-\x0d]", text) else
                 "duplicate" if (role, text) in [r[1:] for r in rows[:i]] else
                 "truncated" if not re.search("[.!?][\x20\x09-\x0d]*\\Z", text) else None)
        if fault:
            faults[fault] += 1
        letter = role[0] if role[0] in "sua" else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    numbers = {r[0] for r in rows if r[0] is not None}
    cost, audit = cheapest(letters)
    lines, given, left = [], "", iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            given = role if edit == "K" else "assistant" if given[:1] == "u" else "user"
            lines.append(f"{given}:{text}")
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(), illegal, cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def test_reports_of_whole_conversations(spark):
    draw = random.Random(8)
    texts = ["Yes.", "No", "", None, " \n", "Well?\n", "a.b", "Fine!  ", "ünd."]
    rows = [(draw.choice([None, *range(60)]), draw.choice([None, *range(7)]), draw.choice(["user", "assistant", "system", "tool", None]),
             draw.choice(texts)) for _ in range(400)]
    rows += [(99, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(300)] + rows[:50]
    wanted = {conv: by_hand([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    found = C.repair_report(spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 as audit", "2 as _role")).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)


def test_no_conversations(spark):
    assert C.repair_report(spark.createDataFrame([], COLUMNS)).count() == 0
