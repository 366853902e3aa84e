"""Runnable jobs: each reads the shop's tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``invoice_lines.parquet``, ``line_feed.parquet`` and
``stock_catalog.parquet``, and returns the result of one analysis over the
whole tables. They are thin compositions of ``shoplens.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    baskets,
    breaks,
    cleaning,
    clustering,
    cohorts,
    cube,
    customers,
    forecast,
    orders,
    propensity,
    quality,
    returns,
    rfm,
    snapshots,
    summaries,
    waiting,
)
from shoplens.plans import reporting
from shoplens.sources import feed
from shoplens.sources.tables import read_invoice_lines, read_line_feed, read_stock_catalog


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_lines(_raw(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.valid_lines(_raw(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_features(_clean(spark, tables_dir))


def _segmented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segments(_features(spark, tables_dir))


# Data quality -------------------------------------------------------------

def dq_overview(spark, tables_dir):
    return quality.dq_overview(_raw(spark, tables_dir))


def dq_null_customers(spark, tables_dir):
    return quality.dq_null_customers(_raw(spark, tables_dir))


def dq_duplicate_groups(spark, tables_dir):
    return quality.dq_duplicate_groups(_raw(spark, tables_dir))


def dq_ranges(spark, tables_dir):
    return quality.dq_ranges(_raw(spark, tables_dir))


def dq_returns(spark, tables_dir):
    return quality.dq_returns(_raw(spark, tables_dir))


def cleaning_audit(spark, tables_dir):
    return quality.cleaning_audit(_raw(spark, tables_dir))


def invoice_consistency(spark, tables_dir):
    return quality.invoice_consistency(_raw(spark, tables_dir))


def revenue_mismatch_profile(spark, tables_dir):
    return quality.revenue_mismatch_profile(_raw(spark, tables_dir))


def catalog_coverage(spark, tables_dir):
    return quality.catalog_coverage(_raw(spark, tables_dir), read_stock_catalog(spark, tables_dir))


# Populations --------------------------------------------------------------

def drop_duplicate_lines(spark, tables_dir):
    return cleaning.drop_duplicate_lines(_raw(spark, tables_dir))


def clean_lines(spark, tables_dir):
    return _clean(spark, tables_dir)


def valid_lines(spark, tables_dir):
    return _valid(spark, tables_dir)


def positive_lines(spark, tables_dir, known_customer: bool = False):
    return cleaning.positive_lines(_raw(spark, tables_dir), known_customer)


# Customers and RFM --------------------------------------------------------

def customer_features(spark, tables_dir):
    return _features(spark, tables_dir)


def customer_country(spark, tables_dir):
    return customers.customer_country(_clean(spark, tables_dir))


def customer_metrics_sql(spark, tables_dir):
    return customers.customer_metrics_sql(_valid(spark, tables_dir))


def customer_lifetime_value(spark, tables_dir):
    return customers.customer_lifetime_value(_features(spark, tables_dir))


def rfm_scores(spark, tables_dir):
    return rfm.rfm_scores(_features(spark, tables_dir))


def rfm_segments(spark, tables_dir):
    return _segmented(spark, tables_dir)


def rfm_ntile_scores(spark, tables_dir):
    return rfm.rfm_ntile_scores(customers.customer_metrics_sql(_valid(spark, tables_dir)))


def approx_rfm_scores(spark, tables_dir):
    return rfm.approx_rfm_scores(_features(spark, tables_dir))


def rfm_by_country(spark, tables_dir):
    return rfm.rfm_by_country(_features(spark, tables_dir))


def rfm_grid(spark, tables_dir):
    return rfm.rfm_grid(_segmented(spark, tables_dir))


def segment_migration(spark, tables_dir, cutoff: dt.datetime = snapshots.DEFAULT_CUTOFF):
    return snapshots.segment_migration(_clean(spark, tables_dir), cutoff)


def monthly_segment_snapshots(spark, tables_dir):
    return snapshots.monthly_segment_snapshots(_clean(spark, tables_dir))


# Orders -------------------------------------------------------------------

def order_totals(spark, tables_dir):
    return orders.order_totals(_valid(spark, tables_dir))


def order_gaps(spark, tables_dir):
    return orders.order_gaps(orders.order_totals(_valid(spark, tables_dir)))


def order_gap_distribution(spark, tables_dir):
    return orders.order_gap_distribution(order_gaps(spark, tables_dir))


def approx_order_value_quantiles(spark, tables_dir):
    return orders.approx_order_value_quantiles(orders.order_totals(_valid(spark, tables_dir)))


def products_bought_together(spark, tables_dir, min_orders: int = 5):
    return baskets.products_bought_together(_clean(spark, tables_dir), min_orders)


def match_returns_to_sales(spark, tables_dir):
    return returns.match_returns_to_sales(_raw(spark, tables_dir))


def repurchase_propensity(spark, tables_dir, cutoff: dt.datetime = propensity.DEFAULT_CUTOFF,
                          horizon: dt.timedelta = propensity.DEFAULT_HORIZON):
    return propensity.repurchase_propensity(_clean(spark, tables_dir), cutoff, horizon)


# Cohorts ------------------------------------------------------------------

def active_months(spark, tables_dir):
    return cohorts.active_months(_valid(spark, tables_dir))


def customer_cohorts(spark, tables_dir):
    return cohorts.customer_cohorts(_clean(spark, tables_dir))


def cohort_retention(spark, tables_dir):
    return cohorts.cohort_retention(_clean(spark, tables_dir))


def cohort_retention_pct(spark, tables_dir):
    return cohorts.cohort_retention_pct(_valid(spark, tables_dir))


def cohort_matrix(spark, tables_dir):
    return cohorts.cohort_matrix(cohorts.cohort_retention(_clean(spark, tables_dir)))


def cohort_revenue(spark, tables_dir):
    return cohorts.cohort_revenue(_clean(spark, tables_dir))


def country_cohort_retention(spark, tables_dir):
    clean = _clean(spark, tables_dir)
    return cohorts.country_cohort_retention(clean, customers.customer_country(clean))


def new_vs_returning_revenue(spark, tables_dir):
    return cohorts.new_vs_returning_revenue(_clean(spark, tables_dir))


# Summaries ----------------------------------------------------------------

def segment_summary(spark, tables_dir):
    return summaries.segment_summary(_segmented(spark, tables_dir))


def top_segment(spark, tables_dir):
    return summaries.top_segment(summaries.segment_summary(_segmented(spark, tables_dir)))


def country_summary(spark, tables_dir):
    return summaries.country_summary(_clean(spark, tables_dir))


def country_performance(spark, tables_dir):
    return summaries.country_performance(cleaning.positive_lines(_raw(spark, tables_dir)))


def monthly_summary(spark, tables_dir):
    return summaries.monthly_summary(_clean(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    return summaries.monthly_revenue(cleaning.positive_lines(_raw(spark, tables_dir)))


def country_monthly_summary(spark, tables_dir):
    return summaries.country_monthly_summary(_clean(spark, tables_dir))


def product_summary(spark, tables_dir):
    return summaries.product_summary(_clean(spark, tables_dir), read_stock_catalog(spark, tables_dir))


def product_monthly_revenue(spark, tables_dir):
    return summaries.product_monthly_revenue(_clean(spark, tables_dir))


def average_order_value(spark, tables_dir):
    return summaries.average_order_value(_clean(spark, tables_dir))


def repeat_customer_rate(spark, tables_dir):
    return summaries.repeat_customer_rate(_features(spark, tables_dir))


def repeat_customer_pct(spark, tables_dir):
    return summaries.repeat_customer_pct(cleaning.positive_lines(_raw(spark, tables_dir), True))


def top_customers(spark, tables_dir):
    return summaries.top_customers(cleaning.positive_lines(_raw(spark, tables_dir), True))


def kpi_overview(spark, tables_dir, by=()):
    return summaries.kpi_overview(_clean(spark, tables_dir), by)


def segment_profiles(spark, tables_dir):
    return summaries.segment_profiles(_segmented(spark, tables_dir))


def customer_tiers(spark, tables_dir):
    return summaries.customer_tiers(_segmented(spark, tables_dir))


def customer_geography(spark, tables_dir):
    return summaries.customer_geography(_segmented(spark, tables_dir))


def unit_price_by_country(spark, tables_dir):
    return summaries.unit_price_by_country(_clean(spark, tables_dir))


def reengagement_list(spark, tables_dir):
    return summaries.reengagement_list(_segmented(spark, tables_dir))


def revenue_cube(spark, tables_dir):
    clean = _clean(spark, tables_dir)
    return cube.revenue_cube(cube.revenue_cells(clean, cube.number_customers(_segmented(spark, tables_dir))))


def approx_monthly_customers(spark, tables_dir):
    return summaries.approx_monthly_customers(_clean(spark, tables_dir))


# Clustering ---------------------------------------------------------------

def scaled_rfm_features(spark, tables_dir):
    return clustering.scaled_rfm_features(_features(spark, tables_dir))


def segment_inertia(spark, tables_dir):
    segmented = _segmented(spark, tables_dir)
    return clustering.segment_inertia(clustering.scaled_rfm_features(segmented), segmented)


def segment_silhouette(spark, tables_dir):
    segmented = _segmented(spark, tables_dir)
    return clustering.segment_silhouette(clustering.scaled_rfm_features(segmented), segmented)


def segment_silhouette_sampled(spark, tables_dir):
    segmented = _segmented(spark, tables_dir)
    return clustering.segment_silhouette(clustering.scaled_rfm_features(segmented), segmented, max_anchors=2000)


def cluster_sweep(spark, tables_dir):
    return clustering.cluster_sweep(clustering.scaled_rfm_features(_features(spark, tables_dir))).sweep


def kmeans_fixed_k(spark, tables_dir, k: int = 4):
    features = _features(spark, tables_dir)
    return clustering.kmeans_fixed_k(clustering.scaled_rfm_features(features), features, k)


def cluster_customers(spark, tables_dir):
    segmented = _segmented(spark, tables_dir)
    return clustering.cluster_customers(segmented, clustering.scaled_rfm_features(segmented))


def cluster_summary(spark, tables_dir):
    segmented = _segmented(spark, tables_dir)
    clustered = clustering.cluster_customers(segmented, clustering.scaled_rfm_features(segmented))
    return clustering.cluster_summary(clustered, segmented)


def cluster_segment_crosstab(spark, tables_dir):
    segmented = _segmented(spark, tables_dir)
    clustered = clustering.cluster_customers(segmented, clustering.scaled_rfm_features(segmented))
    return clustering.cluster_segment_crosstab(clustered)


# Delivery feed ------------------------------------------------------------

def ingest_line_feed(spark, tables_dir):
    return feed.accepted_lines(read_line_feed(spark, tables_dir))


def line_feed_rejects(spark, tables_dir):
    return feed.rejected_lines(read_line_feed(spark, tables_dir))


def feed_file_quality(spark, tables_dir):
    return feed.feed_file_quality(read_line_feed(spark, tables_dir))


def feed_lateness_profile(spark, tables_dir):
    return feed.feed_lateness_profile(read_line_feed(spark, tables_dir))


def feed_redelivery_report(spark, tables_dir):
    return feed.feed_redelivery_report(read_line_feed(spark, tables_dir))


# Behaviour over time -----------------------------------------------------------

def time_to_next_order(spark, tables_dir):
    return waiting.time_to_next_order(orders.order_totals(_valid(spark, tables_dir)))


def revenue_breaks(spark, tables_dir):
    return breaks.revenue_breaks(reporting.reporting_model_job(spark, tables_dir))


def customer_value_forecast(spark, tables_dir):
    return forecast.customer_value_forecast(_clean(spark, tables_dir))
