"""Choosing a few rows that best stand for all rows (k medoids).

A choice is good when no exchange of one chosen row for any other lowers the
sum of all rows' distances to their nearest chosen row.  Each pass weighs
every such exchange: the rows and the candidates are cut into blocks, every
pair of blocks is one group of a shuffle, and only the k changes of cost of
each candidate leave it.  So memory is bounded by two blocks, however many
rows there are.

The first choice is settled on a sample of at most ``START_ROWS`` rows, which
leaves few exchanges to the passes over all rows; these alone decide when the
choice is final.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.session import ship_package

BLOCK_ROWS = 1000
START_ROWS = 1000
# An exchange must save more than this share of the cost; less is rounding.
LEAST_SAVING = 1e-9


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Euclidean distances of all ``points`` to one."""
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def exchange_costs(to_chosen: np.ndarray, to_other: np.ndarray) -> np.ndarray:
    """How the cost changes when each chosen row in turn is exchanged for another.

    ``to_chosen`` holds the distance of every row to every chosen row,
    ``to_other`` that to the other one.
    """
    k = to_chosen.shape[1]
    nearest = to_chosen.argmin(axis=1)
    best = to_chosen[np.arange(len(to_chosen)), nearest]
    second = np.partition(to_chosen, 1, axis=1)[:, 1] if k > 1 else np.full(len(best), np.inf)
    kept = np.minimum(to_other - best, 0)
    lost = np.minimum(to_other, second) - best
    return kept.sum() + np.bincount(nearest, weights=lost - kept, minlength=k)


def _settled(points: np.ndarray, k: int) -> np.ndarray:
    """Places of ``k`` of the ``points`` between which no exchange helps."""
    table = np.stack([distances(points, p) for p in points])
    chosen = np.linspace(0, len(points) - 1, k).astype(int)
    while True:
        change = np.stack([exchange_costs(table[:, chosen], table[:, other]) for other in range(len(points))])
        other, place = np.unravel_index(change.argmin(), change.shape)
        if change[other, place] >= -LEAST_SAVING * table[:, chosen].min(axis=1).sum():
            return chosen
        chosen[place] = other


def _best_exchange(points: DataFrame, chosen: np.ndarray, blocks: int):
    """The exchange that saves most, with its change of cost and the cost before it."""
    id_type = points.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("place", T.IntegerType()),
                           T.StructField("change", T.DoubleType()), T.StructField("cost", T.DoubleType())])

    def weigh(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or others.empty:
            return pd.DataFrame({"id": [], "place": [], "change": [], "cost": []})
        data = np.stack(rows["profile"])
        to_chosen = np.stack([distances(data, p) for p in chosen], axis=1)
        change = np.stack([exchange_costs(to_chosen, distances(data, p)) for p in others["profile"]])
        return pd.DataFrame({
            "id": np.repeat(others["id"].to_numpy(), len(chosen)), "place": np.tile(np.arange(len(chosen)), len(others)),
            "change": change.ravel(), "cost": to_chosen.min(axis=1).sum()})

    block, every = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = points.select("id", "profile", block.cast("int").alias("_rows"), every.alias("_others"))
    others = points.select("id", "profile", every.alias("_rows"), block.cast("int").alias("_others"))
    pairs = rows.groupBy("_rows", "_others").cogroup(others.groupBy("_rows", "_others")).applyInPandas(weigh, schema)
    total = pairs.groupBy("id", "place").agg(F.sum("change").alias("change"), F.sum("cost").alias("cost"))
    return total.orderBy("change", "id", "place").first()


def choose_medoids(points: DataFrame, k: int) -> tuple[list, np.ndarray]:
    """Ids and profiles of ``k`` rows between which and all others no exchange lowers the cost.

    ``points`` are stored rows of a unique ``id`` and ``profile``, an array of
    finite numbers of one length.  All rows are chosen where there are no
    more than ``k``.
    """
    ship_package(points.sparkSession)
    n = points.count()
    start = points.orderBy(F.xxhash64("id"), "id").limit(START_ROWS).collect()
    if not start or k < 1:
        return [], np.empty((0, 0))
    profiles = np.array([r["profile"] for r in start])
    places = _settled(profiles, min(k, n))
    ids, chosen = [start[p]["id"] for p in places], profiles[places]
    while k < n:
        found = _best_exchange(points, chosen, math.ceil(n / BLOCK_ROWS))
        if found["change"] >= -LEAST_SAVING * found["cost"]:
            break
        ids[found["place"]] = found["id"]
        chosen[found["place"]] = points.where(F.col("id") == F.lit(found["id"])).first()["profile"]
    return ids, chosen


def assign_medoids(points: DataFrame, ids: list, chosen: np.ndarray) -> DataFrame:
    """Each row's ``id`` with the nearest chosen row and the ``distance`` to it.

    A chosen row stands for itself; between equally near ones the smallest id wins.
    """
    id_type = points.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("medoid", id_type),
                           T.StructField("distance", T.DoubleType())])
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    ids, chosen = [ids[i] for i in order], chosen[order]

    def assign(batches):
        own = {name: place for place, name in enumerate(ids)}
        for batch in batches:
            if batch.empty:
                continue
            data = np.stack(batch["profile"])
            table = np.stack([distances(data, p) for p in chosen], axis=1)
            nearest = [own.get(name, place) for name, place in zip(batch["id"], table.argmin(axis=1), strict=True)]
            yield pd.DataFrame({"id": batch["id"], "medoid": [ids[p] for p in nearest],
                                "distance": table[np.arange(len(data)), nearest]})

    return points.select("id", "profile").mapInPandas(assign, schema)
