"""Mixing sources to target weights.

A mix of a given total is shared among the sources by weight.  No source is
repeated more than ``max_epochs`` times: a source whose share is larger is
clamped and the excess is shared by weight among the others, until no share
is above its limit (capped water-filling).  A source's share then becomes
whole repetitions of all its documents and one fractional repetition, for
which documents are taken in a seeded random order.

Only per-source totals reach the driver, one number at a time.  The random
order is a range-partitioned sort of narrow rows, so a source that holds a
third of all documents is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators.ranking import global_positions, join_null_safe, weighted_positions
from wattgrid.session import materialize
from wattgrid.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 100_000


def beside(rows: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to one row per key, broadcast if they are few and shuffled otherwise; null matches null."""
    few = small.count() <= BROADCAST_ROWS
    return join_null_safe(rows, F.broadcast(small) if few else small, keys, "left")


def word_count(text: str | Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def share_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): shares of ``total`` by weight, clamped by epochs.

    Each round clamps every source whose share of what is left reaches its
    limit.  If all sources together cannot reach ``total``, each gets its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        state = sources.agg(F.count_if(full), F.sum(F.when(full, limit)),
                            F.sum(F.when(~full, F.col("weight")))).first()
        if state[0] == clamped or not state[2]:
            break
        clamped, level = state[0], (total - (state[1] or 0.0)) / state[2]
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)) if state[2] else limit)


def mix_sources(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 42) -> DataFrame:
    """How often the mix takes each row of ``docs`` (columns doc_id, source, size).

    ``weights`` has a ``weight`` per ``source``; ``total_share`` is the size of
    the mix as a share of all sizes.  Returns all rows with ``source_size``,
    ``target`` (of the source), ``repeats`` and ``taken`` (repeats times size).

    The fractional repetition goes through the documents in seeded order and
    takes each one that still fits, so no document that is left out would fit
    what is missing to the target.  Reruns agree.  A null source
    is a source of its own; rows of size 0 are taken as often as whole
    repetitions say; repeated rows count separately; an empty table gives an
    empty result.
    """
    sources = materialize(join_null_safe(
        docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, ["source"]))
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    goals = share_targets(sources, total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    goals = materialize(goals.select(
        "source", "source_size", "target", F.floor(epochs + F.lit(1e-9)).cast("int").alias("whole"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))

    order = [F.col("source").asc_nulls_first(), F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("doc_id")]
    ends = materialize(weighted_positions(docs, order, "size", "end"))
    steps = beside(goals, fractional_steps(ends, goals), ["source"])
    placed = beside(ends, steps, ["source"])
    in_part = F.exists("steps", lambda s: (F.col("size") <= s["open"]) & (F.col("end") <= s["last"]))
    repeats = F.col("whole") + F.coalesce(in_part & (F.col("size") > 0), F.lit(False)).cast("int")
    return (placed.withColumn("repeats", repeats)
            .withColumn("taken", F.col("repeats") * F.col("size"))
            .select(*docs.columns, "source_size", "target", "repeats", "taken"))


def fractional_steps(ends: DataFrame, goals: DataFrame) -> DataFrame:
    """(source, steps): which rows of ``ends`` (source, size, end) to take so that each source gets its ``rest``.

    Going through a source in order of ``end``, each row that fits what is
    still open is taken.  A step goes up to the first row that does not fit;
    the next one goes on behind it with the rows that still can.  So the rows
    taken are those with ``size <= open`` and ``end <= last`` for some step.
    What is open shrinks below the size of a row drawn by lot at every step,
    so the number of steps grows with the logarithm of the number of rows.
    """
    rows = ends.where(F.col("size") > 0).select("source", "size", "end")
    left = goals.select("source", F.col("rest").alias("open"))
    summed, done = rows.withColumn("sum", F.col("end")), []
    while True:
        starts = summed.groupBy("source").agg(F.min(F.col("sum") - F.col("size")).alias("start"))
        upto = F.col("sum") - F.col("start")
        fits = upto <= F.col("open")
        step = materialize(beside(summed, join_null_safe(left, starts, ["source"]), ["source"]).groupBy("source").agg(
            F.max("open").alias("open"),
            F.coalesce(F.max(F.when(fits, F.col("end"))), F.min(F.col("end") - F.col("size"))).alias("last"),
            F.coalesce(F.max(F.when(fits, upto)), F.lit(0)).alias("filled")))
        done.append(step)
        left = step.select("source", (F.col("open") - F.col("filled")).alias("open"), "last")
        later = materialize(beside(rows, left, ["source"]).where(
            (F.col("size") <= F.col("open")) & (F.col("end") > F.col("last"))).select("source", "size", "end"))
        if later.isEmpty():
            break
        rows, left = later, left.drop("last")
        summed = weighted_positions(rows, [F.col("end")], "size", "sum")
    return reduce(DataFrame.unionByName, done).groupBy("source").agg(
        F.collect_list(F.struct("open", "last")).alias("steps"))


def ranked_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight per source: ``cycle`` repeated over the sources in code point order, null last."""
    ranked = global_positions(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    turn = F.pmod(F.col("pos") - 1, F.lit(len(cycle))).cast("int")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, cycle)), turn + 1).alias("weight"))


def sized(docs: DataFrame) -> DataFrame:
    """Narrow rows (doc_id, source, size in words) of documents, stored once for the steps that reread them."""
    return materialize(docs.select("doc_id", "source", word_count("text").alias("size")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: 150% of all words, shared 5 to 2 to 1 over the sources, two epochs at most."""
    docs = sized(read_table(spark, tables_dir, "documents"))
    return mix_sources(docs, ranked_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, with its columns.

    Rows with the same id, source and text are taken equally often.
    """
    key = ["doc_id", "source", "text_key"]
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_key"))
    narrow = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                                     word_count("text").alias("size")))
    taken = mix_sources(narrow, ranked_weights(narrow)).groupBy(*key).agg(
        F.ceil(F.avg("repeats")).cast("int").alias("times")).where(F.col("times") > 0)
    return (join_null_safe(rows, taken, key)
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*"))
