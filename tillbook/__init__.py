"""tillbook: retail invoice-line analytics on Apache Spark.

The package turns a raw feed of invoice lines into a clean sales table and
computes revenue trends, rankings, return rates, RFM segments, cohort
retention, churn and lifetime value from it.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans
partial (map-side) aggregation before every shuffle.

Subpackages:

* ``sources``   - readers with declared schemas, export parsing, batch manifests
* ``functions`` - column expressions (title case, month buckets, exact rounding)
                  and distributed ordering primitives
* ``operators`` - cleaning and the analytic reports
* ``plans``     - stored tables: publishing, month layout, incremental loads,
                  the full refresh
* ``streaming`` - Structured Streaming jobs over arriving line files
* ``models``    - MLlib-based scoring, clustering, recommendation and forecasting
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]
