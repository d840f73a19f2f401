"""Ready-to-run reports: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding ``invoice_lines.parquet``,
``invoice_exports.parquet``, ``invoice_batches.parquet``, ``return_notes.parquet`` and
``product_revisions.parquet``.  Every report starts from those tables and cleans them itself, so it can run on its own;
``tillbook.plans.refresh.refresh_reports`` builds the clean tables once and
stores every report in one run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import (
    cleaning,
    cohorts,
    customers,
    ltv,
    margins,
    orders,
    products,
    profiles,
    quality,
    rankings,
    return_reasons,
    returns,
    rfm,
    settlement,
    trends,
)
from tillbook.models import anomalies as M_anomalies
from tillbook.models import churn as M_churn
from tillbook.models import clusters as M_clusters
from tillbook.models import forecast as M_forecast
from tillbook.models import recommend as M_recommend
from tillbook.plans import expiry as E
from tillbook.plans import history as H
from tillbook.plans import incremental as I
from tillbook.plans import line_store as L
from tillbook.plans import refresh as RF
from tillbook.plans import release as RL
from tillbook.plans import storage as S
from tillbook.plans import tables as T
from tillbook.plans.replace import publish_table
from tillbook.schema import RAW_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from tillbook.streaming import watermark as W
from tillbook.sources import exports as X
from tillbook.sources.batches import batch_reconciliation as _reconcile
from tillbook.sources.exclusion import exclusion_terms

# A backlog of batches is loaded in about this many steps, however large it is.
BACKLOG_STEPS = 8


# Sources and cleaning ---------------------------------------------------------------


def load_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.raw_lines(spark, data_dir)


def parse_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export rows; rejected rows are written to a quarantine table first."""
    quarantine = T.workspace(spark, "export_quarantine")
    return X.parse_invoice_exports(T.exports(spark, data_dir), quarantine_path=quarantine)


def invoice_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.export_rejects(T.exports(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(
        T.batches(spark, data_dir),
        T.line_feed(spark, data_dir).select("batch_id"),
        T.exports(spark, data_dir).select("batch_id"),
    )


def _published_clean_tables(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    targets = (T.stored_table(spark, data_dir, name) for name in ("sales", "customer_sales"))
    return S.publish_clean_tables(T.raw_lines(spark, data_dir), exclusion_terms(spark), *targets)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored clean sales and customer tables; return the stored sales."""
    sales_path, _ = _published_clean_tables(spark, data_dir)
    return spark.read.schema(SALES_SCHEMA).parquet(sales_path)


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored clean tables; return the stored customer table."""
    _, known_path = _published_clean_tables(spark, data_dir)
    return spark.read.schema(SALES_SCHEMA).parquet(known_path)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(T.raw_lines(spark, data_dir), exclusion_terms(spark))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_lines_report(T.line_feed(spark, data_dir))


def excluded_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.excluded_lines_report(T.raw_lines(spark, data_dir), exclusion_terms(spark))


# Revenue trends ---------------------------------------------------------------------


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_by_year(T.sales(spark, data_dir))


def revenue_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_by_calendar_month(T.sales(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_revenue(T.sales(spark, data_dir))


def revenue_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_mom_growth(T.sales(spark, data_dir))


def revenue_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_rolling_avg(T.whole_sales(spark, data_dir))


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_by_country_month(T.sales(spark, data_dir))


def country_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.country_mix_shift(T.sales(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.month_close_restatement(T.line_feed(spark, data_dir), exclusion_terms(spark))


def anonymous_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.anonymous_revenue_share(T.sales(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_revenue(T.sales(spark, data_dir))


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekday_hour_revenue(T.sales(spark, data_dir))


# Rankings ---------------------------------------------------------------------------


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_customers(T.known(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_products_by_revenue(T.sales(spark, data_dir))


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_products_by_quantity(T.sales(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_countries(T.sales(spark, data_dir))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_customers_per_country(T.known(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_products_per_country(T.sales(spark, data_dir))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_products_per_month(T.sales(spark, data_dir))


# Returns ----------------------------------------------------------------------------


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_rate_by_product(T.known(spark, data_dir))


def return_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_rate_by_country(T.known(spark, data_dir))


def return_rate_by_product_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_rate_by_product_country(T.known(spark, data_dir))


def return_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_rate_by_month(T.known(spark, data_dir))


def net_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What purchases earned after returns; returned units without a purchase go to a side table."""
    settled = settlement.settle_returns(cleaning.customer_sales(T.whole_sales(spark, data_dir)))
    path = publish_table(settled, T.stored_table(spark, data_dir, "settled_lines"))
    stored = spark.read.schema(settled.schema).parquet(path)
    publish_table(settlement.returns_without_purchase(stored), T.stored_table(spark, data_dir, "returns_without_purchase"))
    return settlement.net_purchases(stored)


def product_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = X.parsed_exports(T.exports(spark, data_dir))
    lines = T.raw_lines(spark, data_dir).unionByName(parsed.select(*RAW_COLUMNS))
    delivered = T.line_feed(spark, data_dir).select("invoice", "batch_id").union(parsed.select("invoice", "batch_id"))
    return return_reasons.product_return_reasons(
        cleaning.customer_sales(cleaning.clean_sales(lines, exclusion_terms(spark))),
        return_reasons.invoice_channels(delivered, T.batches(spark, data_dir)),
        T.return_notes(spark, data_dir),
    )


# RFM --------------------------------------------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(T.known(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(T.known(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm_scores(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_segments(spark, data_dir))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores_approx(rfm.rfm_metrics(T.known(spark, data_dir)))


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_transitions(T.known(spark, data_dir))


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_monthly_revenue(T.known(spark, data_dir), rfm_segments(spark, data_dir))


# Cohorts, churn, lifetime value -----------------------------------------------------


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(T.known(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(T.known(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(T.known(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(T.known(spark, data_dir))


def cohort_retention_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_by_offset(T.known(spark, data_dir))


def cohort_period_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_period_churn(cohort_retention_by_offset(spark, data_dir))


def average_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.average_churn(cohort_period_churn(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.monthly_active_customers(T.known(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.approx_monthly_buyers(T.known(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.new_vs_returning_revenue(T.known(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv.customer_order_summary(T.known(spark, data_dir))


def customer_value_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv.customer_value_metrics(customer_order_summary(spark, data_dir))


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv.customer_ltv(T.known(spark, data_dir))


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv.ltv_by_group(customer_ltv(spark, data_dir), rfm_segments(spark, data_dir), "segment")


def ltv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv.ltv_by_group(
        customer_ltv(spark, data_dir), customer_cohorts(spark, data_dir), "cohort_month"
    )


# Orders -----------------------------------------------------------------------------


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the invoice table (range-partitioned and sorted by invoice) and return it."""
    table = orders.invoice_summary(T.sales(spark, data_dir))
    ordered = table.repartitionByRange("invoice").sortWithinPartitions("invoice")
    path = publish_table(ordered, T.stored_table(spark, data_dir, "invoices"))
    return spark.read.schema(table.schema).parquet(path)


def monthly_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.monthly_order_kpis(T.sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.approx_order_value_quantiles(T.sales(spark, data_dir))


# Products ---------------------------------------------------------------------------


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored product table and return it."""
    table = products.product_dimension(T.sales(spark, data_dir))
    path = publish_table(table, T.stored_table(spark, data_dir, "products"))
    return spark.read.schema(table.schema).parquet(path)


def _costed(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = cleaning.valid_lines(T.raw_lines(spark, data_dir))
    return margins.costed_sales(T.sales(spark, data_dir), T.product_revisions(spark, data_dir), dated)


def costed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored sales with their costs and return them; lines without a known cost also go to a table of their own."""
    table = _costed(spark, data_dir)
    stored = spark.read.schema(table.schema).parquet(publish_table(table, T.stored_table(spark, data_dir, "costed_sales")))
    publish_table(stored.where(F.col("unit_cost").isNull()), T.stored_table(spark, data_dir, "sales_without_cost"))
    return stored


def margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.margin_by_category(_costed(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_abc_classes(T.sales(spark, data_dir))


def product_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_description_conflicts(T.sales(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_changes(T.sales(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.basket_size_distribution(T.sales(spark, data_dir))


def price_elasticity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_elasticity_by_product(T.sales(spark, data_dir))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_pair_counts(T.whole_sales(spark, data_dir))


def association_rules_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.association_rules_pairs(T.whole_sales(spark, data_dir))


def approx_top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_top_products_by_quantity(T.whole_sales(spark, data_dir))


# Feed quality -----------------------------------------------------------------------


def country_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_variants_report(T.raw_lines(spark, data_dir))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals_by_month(T.line_feed(spark, data_dir))


def batch_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_quality_metrics(T.line_feed(spark, data_dir))


# Customer sequences -----------------------------------------------------------------


def customer_interpurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_interpurchase_gaps(T.known(spark, data_dir))


def repeat_purchase_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate_by_cohort(T.known(spark, data_dir))


def customer_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_reactivation(T.known(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored customer table, built from newly stored clean tables, and return it."""
    table = profiles.customer_dimension(customer_sales(spark, data_dir))
    return spark.read.schema(table.schema).parquet(publish_table(table, T.stored_table(spark, data_dir, "customers")))


def customer_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customer_month_history(T.known(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all known-customer lines into a stored country history and return it."""
    path = T.workspace(spark, "country_history")
    known = T.known(spark, data_dir)
    H.merge_country_history(known, known, path)
    return H.read_country_history(spark, path)


def return_to_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.return_to_purchase_match(T.known(spark, data_dir))


def approx_distinct_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_distinct_products_by_country(T.sales(spark, data_dir))


# Stored layouts and loads -----------------------------------------------------------


def sales_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored sales partitioned by invoice month and return what is read back."""
    path = S.write_sales_layout(T.whole_sales(spark, data_dir), T.stored_table(spark, data_dir, "sales_by_month"))
    return S.read_sales_layout(spark, path)


def batch_line_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the line feed by delivery batch and invoice month and return what is read back."""
    root = T.stored_table(spark, data_dir, "lines_by_batch")
    L.store_batches(T.line_feed(spark, data_dir), root)
    return L.stored_lines(spark, root)


def sales_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales, customer and product tables together and describe the release that readers now see."""
    root = T.stored_table(spark, data_dir, "release")
    RL.publish_release(T.raw_lines(spark, data_dir), exclusion_terms(spark), root)
    return RL.release_summary(RL.read_release(spark, root))


def customer_data_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean tables, remove the ids of long-inactive customers from them and return the stored sales.

    These tables are kept apart from those of ``clean_sales``, which hold every customer id.
    """
    targets = [T.stored_table(spark, data_dir, name) for name in ("retained_sales", "retained_customer_sales")]
    S.publish_clean_tables(T.raw_lines(spark, data_dir), exclusion_terms(spark), *targets)
    return spark.read.schema(SALES_SCHEMA).parquet(E.expire_customers(spark, *targets))


def sales_layout_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivered batch, in delivery order, to a new month-partitioned sales store.

    All batches are pending at first, so 25 or more are applied at a time to catch up.
    """
    path = T.workspace(spark, "sales_layout_merge")
    lines, batches = L.store_backlog(T.line_feed(spark, data_dir), f"{path}/lines"), T.batches(spark, data_dir)
    S.merge_batches_into_layout(
        lines, batches, exclusion_terms(spark), f"{path}/sales", f"{path}/applied", batches_per_step=25, backlog_steps=BACKLOG_STEPS
    )
    return S.read_sales_layout(spark, f"{path}/sales").select(*SALES_COLUMNS)


def incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line feed in delivery order, 100 batches or more at a time, into fresh sales tables and return the loaded sales."""
    state = T.workspace(spark, "incremental_sales")
    lines, batches = L.store_backlog(T.line_feed(spark, data_dir), f"{state}/lines"), T.batches(spark, data_dir)
    I.incremental_load(lines, batches, exclusion_terms(spark), state, batches_per_step=100, backlog_steps=BACKLOG_STEPS)
    return I.loaded_sales(spark, state)


def sales_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the till feed and the wholesale export into the sales table, and account for every line.

    The tables stay from run to run: batches loaded before are skipped, so a rerun changes nothing.
    Export rows that don't parse go to a quarantine table.
    """
    state = T.stored_table(spark, data_dir, "sales_load_steps")
    feed, exports, manifest = T.line_feed(spark, data_dir), T.exports(spark, data_dir), T.batches(spark, data_dir)
    ids = feed.select("batch_id").union(exports.select("batch_id")).union(manifest.select("batch_id")).distinct()
    batches = ids.join(manifest, "batch_id", "left")
    loaded = I.loaded_batches(spark, state).select("batch_id")
    if I.next_batches(spark, batches, state, 1):
        parsed = X.parsed_exports(exports).withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
        new = feed.unionByName(parsed.select(*feed.columns)).join(loaded, "batch_id", "left_anti")
        lines = L.store_backlog(new, f"{state}/lines")
        rejects = publish_table(X.export_rejects(exports), f"{state}/quarantine")
        rejected = spark.read.parquet(rejects).select("batch_id")
        I.incremental_load(
            lines, batches, exclusion_terms(spark), state, batches_per_step=100, rejected=rejected, backlog_steps=BACKLOG_STEPS
        )
    ledger = I.loaded_batches(spark, state).join(manifest.select("batch_id", "source"), "batch_id", "left")
    return ledger.select("batch_id", "source", *I.LEDGER_COLUMNS).orderBy("batch_id")


def clean_sales_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the till feed and the parsed wholesale export together; store and return it."""
    publish_table(X.export_rejects(T.exports(spark, data_dir)), T.stored_table(spark, data_dir, "export_quarantine"))
    parsed = X.parsed_exports(T.exports(spark, data_dir))
    combined = T.raw_lines(spark, data_dir).unionByName(parsed.select(*RAW_COLUMNS))
    targets = (T.stored_table(spark, data_dir, name) for name in ("combined_sales", "combined_customer_sales"))
    sales_path, _ = S.publish_clean_tables(combined, exclusion_terms(spark), *targets)
    return spark.read.schema(SALES_SCHEMA).parquet(sales_path)


def reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean tables and store all sixteen reports; one row per stored report."""
    root = T.stored_table(spark, data_dir, "refresh")
    return RF.refresh_reports(T.raw_lines(spark, data_dir), exclusion_terms(spark), root)


def daily_revenue_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a seven-day lateness limit, judged line by line in arrival order."""
    return W.daily_revenue_with_lateness(T.line_feed(spark, data_dir), exclusion_terms(spark))


# Models -----------------------------------------------------------------------------


def customer_clusters_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return M_clusters.customer_clusters_rfm(rfm.rfm_metrics(T.known(spark, data_dir)))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M_churn.churn_risk_scores(T.known(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return M_recommend.product_recommendations(T.known(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M_forecast.product_demand_forecast(T.sales(spark, data_dir))


def invoice_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return M_anomalies.invoice_anomaly_flags(T.sales(spark, data_dir))
