"""Revenue summaries and dashboard figures.

Every summary is one grouped aggregate with map-side partial aggregation.
Distinct counts are exact (``countDistinct``); ``approx_monthly_customers``
is the one deliberate HyperLogLog estimate. Means are the exact decimal sum
as a double divided by the count, so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import REENGAGEMENT_SEGMENTS, month_start, percent_half_up
from shoplens.operators.ranking import global_row_number


def _mean(c: str):
    return F.sum(c).cast("double") / F.count(c)


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den)


def _money(c: str = "revenue"):
    return F.sum(c).cast("decimal(38,2)")


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Customers, revenue, mean R/F/M and revenue share per segment."""
    per = segmented.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _money("monetary").alias("revenue"),
        _mean("recency").alias("avg_recency"),
        _mean("frequency").alias("avg_frequency"),
        _mean("monetary").alias("avg_monetary"),
    )
    # At most seven rows: a window over the whole result is safe here.
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("revenue_share", F.col("revenue").cast("double") / total.cast("double"))


def top_segment(summary: DataFrame) -> DataFrame:
    """The segment with the most revenue; the smallest name on a tie."""
    return summary.agg(F.min_by("rfm_segment", F.struct((-F.col("revenue")).alias("r"), F.col("rfm_segment"))).alias("top_segment"))


def _by_group(lines: DataFrame, keys) -> DataFrame:
    return lines.groupBy(*keys).agg(
        _money().alias("revenue"),
        F.countDistinct("invoice_no").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def country_summary(clean: DataFrame) -> DataFrame:
    """Revenue, orders and customers per country of the line (null country left out)."""
    return _by_group(clean.where(F.col("country").isNotNull()), ["country"])


def country_performance(positive: DataFrame) -> DataFrame:
    """As country_summary over all positive-quantity lines; null country is a row."""
    return _by_group(positive, ["country"])


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Revenue, orders and customers per calendar month (null dates left out)."""
    return _by_group(
        clean.where(F.col("invoice_date").isNotNull()).withColumn("month", month_start("invoice_date")), ["month"]
    )


def monthly_revenue(positive: DataFrame) -> DataFrame:
    """Revenue and orders per month of positive-quantity lines; null month is a row."""
    return positive.groupBy(month_start("invoice_date").alias("month")).agg(
        _money().alias("revenue"), F.countDistinct("invoice_no").alias("orders")
    )


def country_monthly_summary(clean: DataFrame) -> DataFrame:
    lines = clean.where(F.col("country").isNotNull() & F.col("invoice_date").isNotNull())
    return _by_group(lines.withColumn("month", month_start("invoice_date")), ["country", "month"])


def product_monthly_revenue(clean: DataFrame) -> DataFrame:
    lines = clean.where(F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull())
    return lines.groupBy("stock_code", month_start("invoice_date").alias("month")).agg(
        _money().alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("invoice_no").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def product_summary(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product code: revenue, units, orders, customers and the catalogue text.

    The lines are aggregated first, so the catalogue joins a table with one
    row per code rather than the lines.
    """
    per = clean.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        _money().alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("invoice_no").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )
    listed = catalog.select("stock_code", F.col("description").alias("catalog_description"))
    return per.join(listed, "stock_code", "left")


def average_order_value(clean: DataFrame) -> DataFrame:
    """Mean invoice total, grouping by invoice number alone."""
    per_invoice = clean.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(F.sum("revenue").alias("total"))
    return per_invoice.agg(_ratio(F.sum("total"), F.count("total")).alias("aov"))


def repeat_customer_rate(features: DataFrame) -> DataFrame:
    return features.agg(_ratio(F.count_if(F.col("frequency") > 1), F.count(F.lit(1))).alias("repeat_customer_rate"))


def repeat_customer_pct(positive_known: DataFrame) -> DataFrame:
    """Percent of customers with more than one invoice, two decimals, half up."""
    per = positive_known.groupBy("customer_id").agg(F.countDistinct("invoice_no").alias("orders"))
    return per.agg(percent_half_up(F.count_if(F.col("orders") > 1), F.count(F.lit(1))).alias("repeat_customer_pct"))


def top_customers(positive_known: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-revenue customers, nulls last, ties to the lower id."""
    per = positive_known.groupBy("customer_id").agg(_money().alias("revenue"))
    top = per.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    # At most n rows remain: numbering them in one partition is the top-k itself.
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
    return top.withColumn("place", F.row_number().over(w).cast("int"))


def kpi_overview(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, customers, orders, order value and orders per customer, optionally by columns."""
    pair = F.struct(F.col("customer_id"), F.col("invoice_no"))
    out = clean.groupBy(*by).agg(
        _money().alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("invoice_no").alias("orders"),
        F.countDistinct(F.when(F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull(), pair)).alias("_pairs"),
    )
    return out.select(
        *by,
        "revenue",
        "customers",
        "orders",
        _ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        _ratio(F.col("_pairs"), F.col("customers")).alias("average_frequency"),
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _mean("lifetime_days").alias("avg_lifetime_days"),
        _mean("monetary").alias("avg_lifetime_value"),
        (F.sum("average_order_value") / F.count("average_order_value")).alias("avg_order_value"),
        _mean("total_quantity").alias("avg_total_quantity"),
    )


def customer_tiers(segmented: DataFrame) -> DataFrame:
    """High (M = 5), Mid (M = 3 or 4) and Low value tiers."""
    tier = F.when(F.col("m_score") == 5, "High").when(F.col("m_score").isin(3, 4), "Mid").otherwise("Low")
    per = segmented.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("customers"), _money("monetary").alias("revenue")
    )
    # Three rows at most.
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("revenue_share", F.col("revenue").cast("double") / total.cast("double"))


def customer_geography(segmented: DataFrame) -> DataFrame:
    per = segmented.groupBy("country", "rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), _money("monetary").alias("revenue")
    )
    return per.withColumn("revenue_per_customer", F.col("revenue").cast("double") / F.col("customers"))


def unit_price_by_country(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("avg_unit_price"),
    )


def reengagement_list(segmented: DataFrame) -> DataFrame:
    """Customers to win back, numbered by monetary value (highest first)."""
    targets = segmented.where(F.col("rfm_segment").isin(REENGAGEMENT_SEGMENTS)).select(
        "customer_id", "rfm_segment", "monetary", "recency", "frequency", "last_purchase"
    )
    return global_row_number(
        targets, [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()], name="priority"
    )


def approx_monthly_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month (relative error ``rsd``)."""
    return clean.where(F.col("invoice_date").isNotNull()).groupBy(month_start("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


# DuckDB statements of the summaries over a view named invoice_lines.
def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


def _segmented_sql(select: str) -> str:
    from shoplens.operators.customers import CLEAN_CTE, FEATURES_CTE
    from shoplens.operators.rfm import scores_sql

    return _with(CLEAN_CTE, FEATURES_CTE, scores_sql("features")) + select


def _clean_sql(select: str) -> str:
    from shoplens.operators.customers import CLEAN_CTE

    return _with(CLEAN_CTE) + select


def _positive_sql(select: str, known: bool = False) -> str:
    from shoplens.operators.customers import POSITIVE_CTE

    cte = POSITIVE_CTE.replace("WHERE quantity > 0", "WHERE quantity > 0 AND customer_id IS NOT NULL") if known else POSITIVE_CTE
    return _with(cte) + select


_BY = ("CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT invoice_no)::BIGINT AS orders, "
       "count(DISTINCT customer_id)::BIGINT AS customers")

SEGMENT_SUMMARY_SQL = _segmented_sql(
    "SELECT rfm_segment, count(*)::BIGINT AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(recency) AS DOUBLE) / count(recency) AS avg_recency,"
    " CAST(sum(frequency) AS DOUBLE) / count(frequency) AS avg_frequency,"
    " CAST(sum(monetary) AS DOUBLE) / count(monetary) AS avg_monetary,"
    " CAST(sum(monetary) AS DOUBLE) / CAST(sum(sum(monetary)) OVER () AS DOUBLE) AS revenue_share"
    " FROM segmented GROUP BY rfm_segment"
)

TOP_SEGMENT_SQL = _segmented_sql(
    "SELECT (SELECT rfm_segment FROM (SELECT rfm_segment, sum(monetary) AS revenue FROM segmented GROUP BY 1)"
    " ORDER BY revenue DESC, rfm_segment LIMIT 1) AS top_segment"
)

COUNTRY_SUMMARY_SQL = _clean_sql(f"SELECT country, {_BY} FROM clean WHERE country IS NOT NULL GROUP BY country")

COUNTRY_PERFORMANCE_SQL = _positive_sql(f"SELECT country, {_BY} FROM positive GROUP BY country")

MONTHLY_SUMMARY_SQL = _clean_sql(
    f"SELECT date_trunc('month', invoice_date)::DATE AS month, {_BY} FROM clean"
    " WHERE invoice_date IS NOT NULL GROUP BY 1"
)

MONTHLY_REVENUE_SQL = _positive_sql(
    "SELECT date_trunc('month', invoice_date)::DATE AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,"
    " count(DISTINCT invoice_no)::BIGINT AS orders FROM positive GROUP BY 1"
)

COUNTRY_MONTHLY_SUMMARY_SQL = _clean_sql(
    f"SELECT country, date_trunc('month', invoice_date)::DATE AS month, {_BY} FROM clean"
    " WHERE country IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2"
)

PRODUCT_MONTHLY_REVENUE_SQL = _clean_sql(
    "SELECT stock_code, date_trunc('month', invoice_date)::DATE AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,"
    " sum(quantity)::BIGINT AS units, count(DISTINCT invoice_no)::BIGINT AS orders,"
    " count(DISTINCT customer_id)::BIGINT AS customers FROM clean"
    " WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2"
)

PRODUCT_SUMMARY_SQL = _clean_sql(
    "SELECT p.*, c.description AS catalog_description FROM ("
    " SELECT stock_code, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, sum(quantity)::BIGINT AS units,"
    " count(DISTINCT invoice_no)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers"
    " FROM clean WHERE stock_code IS NOT NULL GROUP BY 1) p LEFT JOIN stock_catalog c USING (stock_code)"
)

AVERAGE_ORDER_VALUE_SQL = _clean_sql(
    "SELECT CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS aov FROM ("
    " SELECT invoice_no, sum(revenue) AS total FROM clean WHERE invoice_no IS NOT NULL GROUP BY 1)"
)

REPEAT_CUSTOMER_RATE_SQL = _segmented_sql(
    "SELECT CAST(count(*) FILTER (WHERE frequency > 1) AS DOUBLE) / nullif(count(*), 0) AS repeat_customer_rate"
    " FROM features"
)

REPEAT_CUSTOMER_PCT_SQL = _positive_sql(
    "SELECT CAST(((count(*) FILTER (WHERE orders > 1)) * 10000 * 2 + count(*)) // (2 * nullif(count(*), 0)) / 100"
    " AS DECIMAL(5,2)) AS repeat_customer_pct"
    " FROM (SELECT customer_id, count(DISTINCT invoice_no) AS orders FROM positive GROUP BY 1)",
    known=True,
)

TOP_CUSTOMERS_SQL = _positive_sql(
    "SELECT customer_id, revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id)::INT AS place"
    " FROM (SELECT customer_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM positive GROUP BY 1)"
    " ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 20",
    known=True,
)

KPI_OVERVIEW_SQL = _clean_sql(
    "SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_id)::BIGINT AS customers,"
    " count(DISTINCT invoice_no)::BIGINT AS orders,"
    " CAST(sum(revenue) AS DOUBLE) / nullif(count(DISTINCT invoice_no), 0) AS average_order_value,"
    " CAST(count(DISTINCT (customer_id, invoice_no)) FILTER (WHERE invoice_no IS NOT NULL) AS DOUBLE)"
    "   / nullif(count(DISTINCT customer_id), 0) AS average_frequency"
    " FROM clean"
)

SEGMENT_PROFILES_SQL = _segmented_sql(
    "SELECT rfm_segment, count(*)::BIGINT AS customers,"
    " CAST(sum(lifetime_days) AS DOUBLE) / count(lifetime_days) AS avg_lifetime_days,"
    " CAST(sum(monetary) AS DOUBLE) / count(monetary) AS avg_lifetime_value,"
    " sum(average_order_value) / count(average_order_value) AS avg_order_value,"
    " CAST(sum(total_quantity) AS DOUBLE) / count(total_quantity) AS avg_total_quantity"
    " FROM segmented GROUP BY 1"
)

CUSTOMER_TIERS_SQL = _segmented_sql(
    "SELECT tier, count(*)::BIGINT AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(monetary) AS DOUBLE) / CAST(sum(sum(monetary)) OVER () AS DOUBLE) AS revenue_share"
    " FROM (SELECT *, CASE WHEN m_score = 5 THEN 'High' WHEN m_score IN (3, 4) THEN 'Mid' ELSE 'Low' END AS tier"
    " FROM segmented) GROUP BY tier"
)

CUSTOMER_GEOGRAPHY_SQL = _segmented_sql(
    "SELECT country, rfm_segment, count(*)::BIGINT AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(monetary) AS DOUBLE) / count(*) AS revenue_per_customer FROM segmented GROUP BY 1, 2"
)

UNIT_PRICE_BY_COUNTRY_SQL = _clean_sql(
    "SELECT country, count(*)::BIGINT AS lines, CAST(sum(unit_price) AS DOUBLE) / count(*) AS avg_unit_price"
    " FROM clean WHERE country IS NOT NULL GROUP BY 1"
)

REENGAGEMENT_LIST_SQL = _segmented_sql(
    "SELECT customer_id, rfm_segment, monetary, recency, frequency, last_purchase,"
    " row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id)::BIGINT AS priority"
    " FROM segmented WHERE rfm_segment IN ('Cannot Lose Them', 'At Risk', 'Need Attention')"
)
