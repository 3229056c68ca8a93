"""Repairing the structure of conversations with the fewest changes.

A sound conversation is an optional system turn and then user and assistant
turns by turns, the user first and the assistant last; or nothing at all.
Turns can be kept, given another role, deleted or inserted, each at a cost.

Per conversation only the roles and faults of its turns matter, one letter
each.  What a run of letters does is a matrix: for each kind of turn before
it and each at its end, the lowest cost and the edits that reach it.  Runs
that repeat become the rules of a grammar (Re-Pair: the most frequent pair of
neighbours becomes a new sign, again and again), each rule's matrix is the
product of the two it consists of, and every conversation with that run uses
it.  Edits are ropes, pairs of the ropes of the parts, and are only written
out where two of them cost the same.

Turns are sorted by conversation in Spark and pass through the tasks one
after another, so a conversation of any length needs one letter of memory per
turn and no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.operators.ranking import join_null_safe
from wattgrid.session import materialize, ship_package

# What each edit costs, and what a turn costs that stays although it is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Kinds of turns that the last one so far can be; a conversation may end with the first or the last of them.
NONE, SYSTEM, USER, ASSISTANT = range(4)
SOUND_PAIRS = ("su", "ua", "au")
BUFFERED_LETTERS = 1 << 18
BATCH_CHARS = 1 << 22

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def written(rope: Rope) -> str:
    """The edits of a rope as text."""
    out, open_parts = [], [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            open_parts += (part[1], part[0])
    return "".join(out)


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The way of lower cost; of equal ones that whose edits come first in the alphabet.

    Two ways of one cost through the same turns never begin with one another,
    since the longer would have more inserts; so what comes first stays so
    whatever follows.
    """
    if a is None or b is None:
        return b if a is None else a
    if a[0] != b[0]:
        return min(a, b, key=lambda way: way[0])
    return a if written(a[1]) <= written(b[1]) else b


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a`` and then ``b``."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for i in range(4):
        for k in range(4):
            if (first := a[i][k]) is None:
                continue
            for j in range(4):
                if (second := b[k][j]) is not None:
                    out[i][j] = cheaper(out[i][j], (first[0] + second[0], (first[1], second[1])))
    return out


def _next_role(before: int) -> int:
    return ASSISTANT if before == USER else USER


def _inserts() -> Matrix:
    """The cheapest inserts, none included, from each kind of last turn to each other."""
    out: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for i in range(4):
        once = _next_role(i)
        out[i][once] = cheaper(out[i][once], (INSERT, "I"))
        twice = _next_role(once)
        out[i][twice] = cheaper(out[i][twice], (2 * INSERT, "II"))
    return out


def _letter_matrix(letter: str) -> Matrix:
    """The edits of one turn: ``x`` must go; others are the initial of their role, in upper case if cut off."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for before in range(4):
        out[before][before] = (DELETE, "D")
        if letter == "x":
            continue
        extra, role = CUT_OFF if letter.isupper() else 0, letter.lower()
        after = _next_role(before)
        out[before][after] = cheaper(out[before][after], (REROLE + extra, "R"))
        if role == ("u" if after == USER else "a"):
            out[before][after] = cheaper(out[before][after], (extra, "K"))
        if role == "s" and before == NONE:
            out[before][SYSTEM] = (extra, "K")
    return product(INSERTS, out)


INSERTS = _inserts()
LETTERS = {letter: _letter_matrix(letter) for letter in "xsuaoSUAO"}


def grammar(sequences: list[str]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """The sequences with frequent pairs of neighbours replaced by rules, and the rules.

    Signs below 256 are letters; sign 256 + i is rule i, a pair of signs.
    """
    end = -1
    signs = np.concatenate([np.append(np.frombuffer(s.encode(), np.uint8).astype(np.int64), end) for s in sequences])
    rules: list[tuple[int, int]] = []
    while len(signs) > 1:
        width = 256 + len(rules)
        pairs = np.where((signs[:-1] != end) & (signs[1:] != end), signs[:-1] * width + signs[1:], end)
        found, times = np.unique(pairs[pairs != end], return_counts=True)
        # A rule has to save something worth another pass over all signs.
        if not len(found) or times.max() < max(2, len(signs) // 1000):
            break
        best = found[times.argmax()]
        places = np.flatnonzero(pairs == best)
        if best // width == best % width:
            # In a run of one sign every second pair overlaps the one before.
            run = np.cumsum(np.diff(places, prepend=-2) > 1)
            starts = np.searchsorted(run, run)
            places = places[(np.arange(len(places)) - starts) % 2 == 0]
        signs[places] = width
        signs = np.delete(signs, places + 1)
        rules.append((int(best // width), int(best % width)))
    return np.split(signs, np.flatnonzero(signs == end) + 1)[:-1], rules


def cheapest_edits(sequences: list[str], known: dict[str, Matrix]) -> list[tuple[int, str]]:
    """Cost and edits of each sequence of letters; ``known`` keeps the matrices of rules for later calls."""
    compressed, rules = grammar(sequences)
    texts, matrices = {ord(c): c for c in LETTERS}, {ord(c): m for c, m in LETTERS.items()}
    for i, (left, right) in enumerate(rules, 256):
        texts[i] = texts[left] + texts[right]
        if texts[i] not in known:
            known[texts[i]] = product(matrices[left], matrices[right])
        matrices[i] = known[texts[i]]
    out = []
    for signs in compressed:
        parts = [matrices[s] for s in signs[:-1].tolist()]
        while len(parts) > 1:
            parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends = product(parts[0], INSERTS)[NONE] if parts else [(0, "")] * 4
        cost, rope = cheaper(ends[NONE], ends[ASSISTANT])
        out.append((cost, written(rope)))
    return out


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_IN_ORDER = ("turn", "_role", "_head", "_hash1", "_hash2")
_SPACE = r"[\x20\x09-\x0D]"


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them: turn, nulls first, then role and text (its start and hashes)."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("_role"), F.substring(text, 1, 16).alias("_head"),
                        F.xxhash64(text).alias("_hash1"), F.xxhash64(text, F.lit(1)).alias("_hash2"), text.alias("_text"))


def _sorted(rows: DataFrame, *first: Column) -> DataFrame:
    """All rows of a conversation one after another in one partition."""
    return rows.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), *first, *[F.col(c).asc_nulls_first() for c in _IN_ORDER])


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that make it sound.

    ``gaps`` are turn numbers missing between the first and the last;
    ``blank`` turns have no text, ``duplicate`` ones repeat the role and text
    of an earlier one and ``truncated`` ones do not end with a full stop, an
    exclamation or a question mark (the first of these counts); ``illegal``
    are neighbours whose roles do not follow one another.  ``audit`` has a
    letter per edit: K keeps a turn, R changes its role, D deletes it and I
    inserts one without text.  Blank and duplicate turns are always deleted.

    Null roles are unknown roles, null texts are blank, turns without a
    number come first, and turns of one number are ordered by role and text.
    An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    rows = _keyed(turns)
    blank = ~F.col("_text").rlike(r"[^\x20\x09-\x0D]")
    cut_off = ~F.col("_text").rlike(rf"[.!?]{_SPACE}*\z")
    # Copies are counted before they are moved.
    rows = rows.groupBy("conv_id", *_IN_ORDER).agg(
        F.count(F.lit(1)).alias("copies"), F.first(blank).alias("_blank"), F.first(cut_off).alias("_cut_off"))
    same = Window.partitionBy("conv_id", "_role", "_hash1", "_hash2").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("_blank"), F.lit("blank")).when(F.row_number().over(same) > 1, F.lit("duplicate"))
             .when(F.col("_cut_off"), F.lit("truncated")).otherwise(F.lit("")))
    rows = _sorted(rows.withColumn("_fault", fault)).select(
        "conv_id", "turn", F.substring("_role", 1, 1).alias("initial"), F.col("_fault").alias("fault"), "copies")
    id_type = turns.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", id_type), *[T.StructField(c, T.LongType()) for c in REPORT],
                           T.StructField("audit", T.StringType())])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Matrix] = {}
        waiting, size, ids = [], 0, None

        def solved() -> pa.RecordBatch:
            distinct = list(dict.fromkeys(letters for *_, letters in waiting))
            edits = dict(zip(distinct, cheapest_edits(distinct, known), strict=True))
            columns = list(zip(*[(conv, *report, *edits[letters]) for conv, report, letters in waiting], strict=True))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], ids), *[pa.array(c, pa.int64()) for c in columns[1:-1]],
                                               pa.array(columns[-1], pa.string())], names=["conv_id", *REPORT, "audit"])

        for conv, report, letters in _described(batches):
            ids = ids or conv.type
            waiting.append((conv.as_py(), report, letters))
            size += len(letters)
            if size >= BUFFERED_LETTERS:
                yield solved()
                waiting, size = [], 0
        if waiting:
            yield solved()

    return rows.mapInArrow(plan, schema)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, tuple[int, ...], str]]:
    """Each conversation with its numbers of gaps, faults and illegal neighbours, and its letters."""
    conv = None
    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(1, 5)]
        for own, turn, initial, fault, copies in zip(batch.column(0), *columns, strict=True):
            if conv is None or own != conv:
                if conv is not None:
                    yield conv, ((last or 0) - (first or 0) + (numbers > 0) - numbers, *faults.values(), illegal), "".join(letters)
                conv, first, last, numbers, before, illegal, letters = own, None, None, 0, None, 0, []
                faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            illegal += (before is not None and before + initial not in SOUND_PAIRS) + copies - 1
            before = initial
            if fault:
                faults[fault] += 1
            faults["blank" if fault == "blank" else "duplicate"] += copies - 1
            letter = initial if initial in ("s", "u", "a") else "o"
            letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            letters.append("x" * (copies - 1))
    if conv is not None:
        yield conv, ((last or 0) - (first or 0) + (numbers > 0) - numbers, *faults.values(), illegal), "".join(letters)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations in order: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    ``plans`` come from ``repair_plans``.  Texts are shuffled once, each
    conversation after its plan.
    """
    ship_package(turns.sparkSession)
    rows = _keyed(turns).withColumn("audit", F.lit(None).cast("string"))
    nothing = {f.name: F.lit(None).cast(f.dataType) for f in rows.schema if f.name not in ("conv_id", "audit")}
    rows = _sorted(rows.unionByName(plans.select("conv_id", "audit").withColumns(nothing)), F.col("audit").isNull())
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("turn", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return rows.select("conv_id", "audit", F.col("_role").alias("role"), F.col("_text").alias("text")).mapInArrow(_edited, schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each plan to the rows that follow it."""
    audit, at, before, number, conv = "", 0, "", 0, None
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, before, number
            while audit[at:at + 1] == "I":
                before = "assistant" if before[:1] == "u" else "user"
                out.append((conv, number, before, ""))
                at, number = at + 1, number + 1

        size = 0
        for own, plan, role, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if plan is not None:
                conv, audit, at, before, number = own, plan, 0, "", 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    before = role if edit == "K" else "assistant" if before[:1] == "u" else "user"
                    out.append((conv, number, before, text))
                    number += 1
                    size += len(text)
            insert()
            if size >= BATCH_CHARS:
                yield _turn_batch(out, batch)
                out, size = [], 0
        if out:
            yield _turn_batch(out, batch)


def _turn_batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    types = [like.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)],
                                      names=["conv_id", "turn", "role", "text"])


def turn_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of the lines ``role:text`` of each conversation, for rows just as ``repaired_turns`` returns them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conv, state = [], None, None
        for batch in batches:
            for own, number, role, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if number == 0:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = own, sha256()
                state.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            if done:
                yield _digest_batch(done, batch)
                done = []
        if state is not None:
            yield _digest_batch([(conv, state.hexdigest())], batch)

    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    return repaired.mapInArrow(digest, schema)


def _digest_batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    convs, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(convs, like.schema.field(0).type), pa.array(digests, pa.string())],
                                      names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest edits and the digest of what they make of it."""
    plans = materialize(repair_plans(turns))
    digests = turn_digests(repaired_turns(turns, plans))
    return join_null_safe(plans, digests, ["conv_id"], "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())))
