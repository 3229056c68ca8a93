"""Least squares per group inside Spark's own window aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A feature of which less than this share is left, once the features before it are taken out,
# says nothing new; what is left of it is rounding.
DEPENDENT = 1e-10


def least_squares(rows: DataFrame, group: str, features: list[str], target: str) -> DataFrame:
    """Per ``group`` the linear function of ``features`` with the least squared error of ``target``.

    Returns ``group``, ``rows``, ``base``, one ``coef_<feature>`` each and
    ``rmse``, the root of the mean squared error of just these numbers.  All
    inputs must be non-null.  A feature that depends on those before it, or
    is constant, gets a coefficient of 0, so the numbers are always defined.

    Features are centred and made orthogonal one after another by sums of
    products over the group (Gram-Schmidt), which stays exact where the
    normal equations lose half of the digits.  All sums are windows on one
    partitioning, so the table is shuffled once; a group is sorted to one task
    and spills to disk.
    """
    over = Window.partitionBy(group)
    names = [*features, target]
    table = rows.select(group, *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(names)])
    last = len(features)
    table = table.select("*", *[F.avg(f"x{i}").over(over).alias(f"mean{i}") for i in range(last + 1)],
                         *[F.sum(F.col(f"x{i}") * F.col(f"x{i}")).over(over).alias(f"size{i}") for i in range(last)])
    table = table.withColumns({f"r{i}": F.col(f"x{i}") - F.col(f"mean{i}") for i in range(last + 1)})
    for i in range(last):
        # What is left of feature i, and how much of it is in each later column.
        table = table.select("*", *[F.sum(F.col(f"r{i}") * F.col(f"r{j}")).over(over).alias(f"dot{i}_{j}")
                                    for j in range(i, last + 1)])
        new = F.col(f"dot{i}_{i}") > DEPENDENT ** 2 * F.col(f"size{i}")
        table = table.withColumns({f"share{i}_{j}": F.when(new, F.col(f"dot{i}_{j}") / F.col(f"dot{i}_{i}"))
                                   .otherwise(F.lit(0.0)) for j in range(i + 1, last + 1)})
        table = table.withColumns({f"r{j}": F.col(f"r{j}") - F.col(f"share{i}_{j}") * F.col(f"r{i}")
                                   for j in range(i + 1, last + 1)})
    # From the orthogonal features back to the given ones, the last first.
    for i in reversed(range(last)):
        later = [F.col(f"share{i}_{j}") * F.col(f"coef{j}") for j in range(i + 1, last)]
        table = table.withColumn(f"coef{i}", sum((-c for c in later), F.col(f"share{i}_{last}")))
    fitted = [F.col(f"coef{i}") * F.col(f"mean{i}") for i in range(last)]
    table = table.withColumn("base", sum((-c for c in fitted), F.col(f"mean{last}")))
    guess = sum((F.col(f"coef{i}") * F.col(f"x{i}") for i in range(last)), F.col("base"))
    error = F.col(f"x{last}") - guess
    return table.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.first("base").alias("base"),
        *[F.first(f"coef{i}").alias(f"coef_{name}") for i, name in enumerate(features)],
        F.sqrt(F.avg(error * error)).alias("rmse"))
