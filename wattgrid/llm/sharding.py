"""Sharding a corpus by a k-d tree over text metadata.

Every document is a point whose coordinates are statistics of its text.  The
tree splits the whole corpus at weighted medians (weight: bytes), each cell
along its widest dimension, until each leaf holds the bytes of one shard.
Shards are thus nearly equal in bytes and hold similar texts.  Equal texts
have equal coordinates and stay together.  Those whose copies fill a good part
of a shard would leave no even cut, so they get their shard first, and the
tree fills what room is left.  Only copies that do not fit into one shard are
spread by document.

All cells of a level are split together: one distributed histogram brackets
the medians and a second one inside the brackets refines them.  The driver
holds only the tree and the histograms of one level (at most shards times
bins cells); the finished tree is a plain column expression.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators.ranking import global_positions
from wattgrid.session import materialize
from wattgrid.sources.tables import read_table

ROW_OVERHEAD_BYTES = 16
BINS = 1024
# Share of a coordinate's range over which points with the same statistic are spread by a hash.
SPREAD = 1 / 1024
# Texts whose copies fill this part of a shard get their shard before the others; there are at most 16 per shard.
HEAVY_PART = 1 / 16


class Split(NamedTuple):
    """A cut of one cell: points up to ``at`` in ``dim`` go left, where ``left`` of ``shards`` shards lie."""

    dim: str
    at: float
    left: int


def unit_hash(*columns: Column | str) -> Column:
    """A hash of the columns as a number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def text_coordinates(spread: list[int]) -> dict[str, Column]:
    """Metadata dimensions of a text, scaled to 0..1: its length and its share of non-ASCII bytes.

    Copies of the texts whose hash is in ``spread`` are not at one point.
    """
    text, key = F.coalesce("text", F.lit("")), F.xxhash64("text")
    jitter = unit_hash(F.lit(1), "text")
    if spread:
        jitter = F.when(key.isin(spread), unit_hash(F.lit(2), "doc_id", "source")).otherwise(jitter)
    n_bytes = F.octet_length(text)
    return {
        "length": F.log2(n_bytes + F.lit(1)) / F.lit(32.0) + jitter * F.lit(SPREAD),
        "non_ascii": (n_bytes - F.length(text)) / (n_bytes + F.lit(1)) + jitter * F.lit(SPREAD),
    }


def _cell_of(tree: dict[tuple[int, int], Split], first: int, shards: int) -> Column:
    """The first shard of the cell a row falls into, by the splits made so far."""
    split = tree.get((first, shards))
    if split is None:
        return F.lit(first)
    return F.when(F.col(split.dim) <= F.lit(split.at), _cell_of(tree, first, split.left)).otherwise(
        _cell_of(tree, first + split.left, shards - split.left))


def _histogram(points: DataFrame, cell: Column, ranges: dict[int, tuple[str, float, float]]) -> dict:
    """Per cell the weight in each of BINS equal bins of its range, and below the range (bin -1)."""
    bin_of = F.lit(None).cast("int")
    for first, (dim, low, high) in ranges.items():
        place = F.floor((F.col(dim) - F.lit(low)) / F.lit(max(high - low, 1e-300)) * BINS).cast("int")
        bin_of = F.when(F.col("cell") == first, F.greatest(F.lit(-1), F.least(F.lit(BINS), place))).otherwise(bin_of)
    found = defaultdict(lambda: [0] * (BINS + 2))
    for row in (points.withColumn("cell", cell).where(F.col("cell").isin(list(ranges)))
                .groupBy("cell", bin_of.alias("bin")).agg(F.sum("size").alias("size")).collect()):
        found[row["cell"]][row["bin"] + 1] += row["size"]
    return found


def _median_bins(histogram: dict, shares: dict[int, float]) -> dict[int, int]:
    """Per cell the bin in which the wanted share of its weight is reached."""
    bins = {}
    for first, sizes in histogram.items():
        wanted, total = shares[first] * sum(sizes), 0
        for k, size in enumerate(sizes):
            total += size
            if total >= wanted:
                bins[first] = min(max(k - 1, 0), BINS - 1)
                # Of the two edges of the bin, the nearer one is the cut.
                if total - wanted > wanted - (total - size):
                    bins[first] -= 1
                break
    return bins


def place_heavy(sizes: dict[int, int], room: list[float]) -> dict[int, int]:
    """A shard for each text, the largest first and each where most room is left; takes its size off ``room``."""
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        placed[key] = max(range(len(room)), key=lambda shard: (room[shard], -shard))
        room[placed[key]] -= size
    return placed


def build_tree(points: DataFrame, dims: list[str], room: list[float]) -> dict[tuple[int, int], Split]:
    """Splits of all cells, keyed by a cell's first shard and number of shards.

    Shards are filled in proportion to their ``room``.
    """
    shards, room = len(room), [max(r, 0.0) for r in room]
    tree: dict[tuple[int, int], Split] = {}
    cells = [(0, shards)]
    while cells := [c for c in cells if c[1] > 1]:
        cell = _cell_of(tree, 0, shards)
        spans = {row["cell"]: row for row in points.groupBy(cell.alias("cell")).agg(
            *[F.min(d).alias(f"min_{d}") for d in dims], *[F.max(d).alias(f"max_{d}") for d in dims]).collect()}
        ranges, shares = {}, {}
        for first, n in cells:
            if row := spans.get(first):
                dim = max(dims, key=lambda d: row[f"max_{d}"] - row[f"min_{d}"])
                ranges[first] = (dim, row[f"min_{dim}"], row[f"max_{dim}"])
                shares[first] = sum(room[first:first + n // 2]) / (sum(room[first:first + n]) or 1.0)
        for _ in range(2):
            histogram = _histogram(points, cell, ranges) if ranges else {}
            for first, k in _median_bins(histogram, shares).items():
                dim, low, high = ranges[first]
                width = (high - low) / BINS
                # The refined range reaches one bin further to either side than the bin of the cut.
                ranges[first] = (dim, low + k * width, low + (k + 2) * width)
        for first, n in cells:
            dim, low, high = ranges.get(first, (dims[0], 0.0, 0.0))
            tree[first, n] = Split(dim, (low + high) / 2, n // 2)
        cells = [part for first, n in cells for part in ((first, n // 2), (first + n // 2, n - n // 2))]
    return tree


def shard_by_tree(docs: DataFrame, shards: int) -> DataFrame:
    """All rows of ``docs`` with ``size`` (UTF-8 bytes plus overhead) and ``shard`` from 0.

    A null text has no bytes and no length; equal texts share a shard if they
    fit into one; fewer distinct texts than shards leave some shards empty; an
    empty table gives an empty result; further columns are kept, but for
    earlier ones of these two names.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("bigint")

    def stored(spread: list[int]) -> DataFrame:
        return materialize(docs.select(size.alias("size"), F.xxhash64("text").alias("key"),
                                       *[c.alias(d) for d, c in text_coordinates(spread).items()]))

    points = stored([])
    full = (points.agg(F.sum("size")).first()[0] or 0) / shards
    copies = points.groupBy("key").agg(F.sum("size").alias("size"))
    heavy = {r["key"]: r["size"] for r in copies.where(F.col("size") > full * HEAVY_PART).collect()}
    spread = [key for key, total in heavy.items() if total > full]
    if spread:
        points = stored(spread)
    room = [full] * shards
    fixed = place_heavy({key: total for key, total in heavy.items() if total <= full}, room)
    dims = text_coordinates(spread)
    tree = build_tree(points.where(~F.col("key").isin(list(fixed))) if fixed else points, list(dims), room)
    # Longer than any column's name, so that none is overwritten.
    mark = "_" * max(map(len, docs.columns))
    placed = docs.withColumns({f"{mark}{d}": c for d, c in dims.items()} | {f"{mark}key": F.xxhash64("text")})
    named = {cell: split._replace(dim=f"{mark}{split.dim}") for cell, split in tree.items()}
    shard = _cell_of(named, 0, shards)
    if fixed:
        given = F.create_map(*[F.lit(x) for item in fixed.items() for x in item])
        shard = F.coalesce(F.try_element_at(given, F.col(f"{mark}key")), shard)
    return placed.withColumns({"size": size, "shard": shard.cast("int")}).drop(*[f"{mark}{d}" for d in (*dims, "key")])


def with_slots(placed: DataFrame) -> DataFrame:
    """Adds ``slot``: the place of a row in its shard, without gaps from 0."""
    ranked = global_positions(placed, [F.col("shard"), F.col("doc_id"), F.col("text_crc32")])
    starts = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()
    before, start = {}, 0
    for row in sorted(starts):
        before[row["shard"]] = start
        start += row["n"]
    offset = F.lit(0)
    for shard, n in before.items():
        offset = F.when(F.col("shard") == shard, F.lit(n)).otherwise(offset)
    return ranked.withColumn("slot", (F.col("pos") - 1 - offset).cast("bigint")).drop("pos")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, each with its place in its shard."""
    docs = read_table(spark, tables_dir, "documents")
    placed = materialize(shard_by_tree(docs, 40).select(
        "doc_id", "size", F.crc32(F.col("text").cast("binary")).alias("text_crc32"), "shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                     F.lit(None).cast("int").alias("grown_shard"))
