"""Finding top products through a summary, and recommended products through an index.

All products and customers are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.models.recommend import ProductIndex, product_recommendations
from tillbook.operators.products import approx_top_products_by_quantity, unit_summary


@pytest.mark.parametrize("products, width", [(4, 64), (3000, 256), (3000, 4)])
def test_top_products_with_returns_and_shared_buckets(spark, products, width):
    # Every product sells; the best sellers of each hundred get most units back.
    sold = spark.range(products).select(F.concat(F.lit("p"), "id").alias("description"), (1 + 200_000 / (F.col("id") + 1)).cast("int").alias("quantity"))
    back = sold.where("cast(substr(description, 2) as int) % 3 = 0").withColumn("quantity", -F.col("quantity") + 1)
    lines = sold.union(back).cache()
    totals = lines.groupBy("description").agg(F.sum("quantity").alias("q")).collect()
    expected = sorted(((r.description, r.q) for r in totals), key=lambda r: (-r[1], r[0]))[:10]
    assert [tuple(r) for r in approx_top_products_by_quantity(lines, width=width).collect()] == expected
    assert unit_summary(lines, 3, width).count() <= 3 * width


def test_top_products_of_returns_only(spark):
    lines = spark.createDataFrame([(f"p{i:02}", -i) for i in range(20)], "description string, quantity int")
    assert [r.total_quantity for r in approx_top_products_by_quantity(lines).collect()] == [-i for i in range(10)]
    assert approx_top_products_by_quantity(lines.limit(0)).count() == 0


def test_index_finds_nearly_all_best_products(spark):
    rng = np.random.default_rng(5)
    schema = "id int, features array<float>"
    products, customers = rng.normal(size=(900, 8)) * rng.gamma(2, size=(900, 1)), rng.normal(size=(60, 8))
    tables = [spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(t)], schema) for t in (products, customers)]
    index = ProductIndex(tables[0], 8)
    best = {(u, int(i)) for u, row in enumerate(customers @ products.T) for i in np.argsort(-row)[:10]}

    def found(probes):
        return {(r._user, r._item) for r in index.best(tables[1], 10, probes).collect()}

    assert found(index.groups) == best
    assert len(found(12) & best) >= 0.9 * len(best)


def test_recommendations_beat_the_most_popular_products(spark):
    # Three tastes of 30 products each; every customer buys 12 of their own taste, 4 of which are held out.
    rng = np.random.default_rng(7)
    kept, hidden = [], set()
    for customer in range(150):
        taste = customer % 3
        for n, product in enumerate(rng.choice(30, 12, replace=False)):
            code = f"{taste}-{product}"
            if n < 4:
                hidden.add((customer, code))
            else:
                kept.append((customer, code, f"{customer}-{n}", 0))
    known = spark.createDataFrame(kept, "customerid long, stockcode string, invoice string, is_return int")
    popular = [r.stockcode for r in known.groupBy("stockcode").count().orderBy(F.desc("count"), "stockcode").limit(10).collect()]
    recommended = {(r.customerid, r.stockcode) for r in product_recommendations(known).collect()}
    assert len(recommended & hidden) > 1.5 * len({(c, p) for c in range(150) for p in popular} & hidden)
