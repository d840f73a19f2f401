"""Product recommendations from the purchase history of similar customers.

Implicit-feedback matrix factorization (MLlib ALS): the number of invoices on which a known
customer bought a product is its confidence weight, and customers with
similar baskets get similar factors.  ALS trains on blocked, partitioned
factor matrices, so no customer or product is gathered in one task.

The best products of a customer are those whose factors have the largest inner product with the
customer's.  ``ProductIndex`` finds them without scoring every product: it groups the products by
direction (k-means) and scores those of the groups nearest to the customer.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.joins import bounded_broadcast
from tillbook.functions.ordering import POSITION, with_global_position
from tillbook.functions.scalars import with_scalars
from tillbook.operators.cleaning import purchases
from tillbook.session import checkpoint_dir

# Groups of products are at most this many, so their centres always fit a broadcast.
MAX_GROUPS = 1024


def _inner(left: str, right: str, size: int) -> Column:
    """Inner product of two array columns, unrolled so that it stays in generated code."""
    return reduce(add, (F.col(left)[i].cast("double") * F.col(right)[i].cast("double") for i in range(size)))


def _norm(column: str, size: int) -> Column:
    return F.sqrt(_inner(column, column, size))


class ProductIndex:
    """Products grouped so that the largest inner products with a customer's factors are found in few groups.

    ``factors`` has ``id`` and ``features``, as ALS returns them.  One more coordinate brings all vectors
    to the length of the longest, so that the largest inner product is the smallest distance; k-means
    then groups them into about ``sqrt(products)`` groups.
    """

    def __init__(self, factors: DataFrame, rank: int, seed: int = 11):
        self.rank = rank
        length = factors.withColumn("_norm", _norm("features", rank))
        longest = length.agg(F.max("_norm").alias("_longest"))
        missing = F.sqrt(F.greatest(F.col("_longest") ** 2 - F.col("_norm") ** 2, F.lit(0.0)))
        even = with_scalars(length, longest).select(
            F.col("id").alias("_item"),
            F.col("features").alias("_of_item"),
            array_to_vector(F.concat(F.col("features").cast("array<double>"), F.array(missing))).alias("_even"),
        )
        self.groups = min(MAX_GROUPS, max(1, math.isqrt(factors.count())))
        if self.groups == 1:
            self.centres = None
            self.items = even.select("_item", "_of_item", F.lit(0).alias("_group"))
            return
        model = KMeans(k=self.groups, seed=seed, featuresCol="_even", predictionCol="_group", maxIter=10).fit(even)
        self.items = model.transform(even).select("_item", "_of_item", "_group")
        self.centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]

    def _nearest_groups(self, users: DataFrame, probes: int) -> DataFrame:
        """Each user with the ``probes`` groups whose centres have the largest inner products with it."""
        if self.centres is None:
            return users.withColumn("_group", F.lit(0))
        # At most MAX_GROUPS centres; an array column compares them within each row.
        centres = users.sparkSession.createDataFrame([(self.centres,)], "_centres array<struct<group int, at array<double>>>")
        by_centre = F.transform(
            "_centres",
            lambda c: F.struct(
                reduce(add, (F.col("_of_user")[i].cast("double") * c["at"][i] for i in range(self.rank))).alias("near"),
                c["group"].alias("group"),
            ),
        )
        best = F.slice(F.sort_array(by_centre, asc=False), 1, probes)
        return with_scalars(users, centres).select("_user", "_of_user", F.explode(best["group"]).alias("_group"))

    def best(self, users: DataFrame, n: int, probes: int) -> DataFrame:
        """The ``n`` best products found per user: ``_user``, ``rank``, ``_item`` and ``score``.

        ``users`` has ``id`` and ``features``.  ``probes`` groups are searched for each; with all of
        them the result is exact.
        """
        asked = users.select(F.col("id").alias("_user"), F.col("features").alias("_of_user"))
        scored = (
            self._nearest_groups(asked, min(probes, self.groups))
            .join(bounded_broadcast(self.items), "_group")
            .select("_user", "_item", _inner("_of_user", "_of_item", self.rank).alias("score"))
        )
        # Spark keeps the best n rows of each task before it shuffles them.
        order = Window.partitionBy("_user").orderBy(F.desc("score"), "_item")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def product_recommendations(
    known: DataFrame, n: int = 10, rank: int = 8, max_iter: int = 10, seed: int = 11, probes: int = 12
) -> DataFrame:
    """Ten recommended stock codes per known customer, best first, with ALS scores.

    Integer ids for customers and products are their positions in sorted order,
    computed by range partitioning (no driver-side index, no single-task window).  The interaction
    table is checkpointed because ALS reads it once per iteration, and the factors because the index does.
    """
    checkpoint_dir(known.sparkSession)
    bought = (
        purchases(known)
        .where(F.col("stockcode").isNotNull())
        .groupBy("customerid", "stockcode")
        .agg(F.count_distinct("invoice").alias("orders"))
        .where(F.col("orders") > 0)
        .checkpoint(eager=True)
    )
    items = with_global_position(bought.select("stockcode").distinct(), [F.col("stockcode").asc()])
    items = items.select("stockcode", (F.col(POSITION) - 1).cast("int").alias("_item"))
    users = with_global_position(bought.select("customerid").distinct(), [F.col("customerid").asc()])
    users = users.select("customerid", (F.col(POSITION) - 1).cast("int").alias("_user"))
    ratings = (
        bought.join(items, "stockcode").join(users, "customerid")
        .select("_user", "_item", F.log1p(F.col("orders").cast("double")).alias("_weight"))
        .checkpoint(eager=True)
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=1.0,
        alpha=5.0,
        implicitPrefs=True,
        userCol="_user",
        itemCol="_item",
        ratingCol="_weight",
        coldStartStrategy="drop",
        seed=seed,
    )
    model = als.fit(ratings)
    index = ProductIndex(model.itemFactors.checkpoint(eager=True), rank, seed)
    found = index.best(model.userFactors.checkpoint(eager=True), n, probes)
    return (
        found.join(users, "_user")
        .join(items, "_item")
        .select("customerid", F.col("rank").cast("int").alias("rank"), "stockcode", "score")
    )
