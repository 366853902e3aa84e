"""RFM scoring and segmentation.

Scores come from exact global ranks (``ranking.global_row_number``): the
three orderings are stacked into one table and ranked in a single
range-partitioned sort, keyed (metric, value, customer_id), so no ranking
ever gathers all customers into one task. Ties are broken by ascending
customer id, which makes every score deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ntile_bucket, quantile_bucket, rfm_code, segment_label
from shoplens.operators.customers import CLEAN_CTE, FEATURES_CTE
from shoplens.operators.ranking import global_row_number

SCORE_COLUMNS = ["r_score", "f_score", "m_score", "rfm_score"]


def _stacked_ranks(customers: DataFrame, keys: list[tuple], group_cols: list[str]) -> DataFrame:
    """Rank customers by each (name, sort value[, nulls last]) ordering in one sort; nulls come first by default.

    Returns customer_id, the group columns and, per ordering, ``<name>_rank``
    plus ``_n``, the customer count of the group.
    """
    entries = []
    for i, (_, v, *nulls_last) in enumerate(keys):
        null_slot = (v.isNull() if any(nulls_last) else v.isNotNull()).cast("int")
        entries.append(F.struct(F.lit(i).alias("m"), null_slot.alias("z"), v.cast("decimal(38,2)").alias("v")))
    stacked = customers.select("customer_id", *group_cols, F.explode(F.array(*entries)).alias("e")).select(
        "customer_id", *group_cols, F.col("e.m").alias("_metric"), F.col("e.z").alias("_nulls"), F.col("e.v").alias("_value")
    )
    ranked = global_row_number(
        stacked,
        [F.col("_nulls").asc(), F.col("_value").asc(), F.col("customer_id").asc()],
        partition_by=["_metric", *group_cols],
        name="_rank",
    )
    pieces = [F.max(F.when(F.col("_metric") == i, F.col("_rank"))).alias(f"{name}_rank") for i, (name, *_) in enumerate(keys)]
    per_customer = ranked.groupBy("customer_id", *group_cols).agg(*pieces)
    if group_cols:
        sizes = customers.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        cond = [per_customer[c].eqNullSafe(sizes[c]) for c in group_cols]
        joined = per_customer.join(sizes, cond, "left")
        return joined.select(per_customer["customer_id"], *[per_customer[c] for c in group_cols],
                             *[f"{name}_rank" for name, *_ in keys], "_n")
    n = customers.count()
    return per_customer.withColumn("_n", F.lit(n).cast("long"))


def score_customers(customers: DataFrame, group_cols: list[str] | None = None, bins: int = 5) -> DataFrame:
    """customer_id (+ group columns), r/f/m quantile scores and the RFM code.

    Recency ranks ascending and its score is reversed, so the most recent
    customers score 5 and, among equal recencies, the lower id scores higher.
    Customers without a date come last.
    """
    group_cols = group_cols or []
    ranks = _stacked_ranks(
        customers,
        [("r", F.col("recency"), True), ("f", F.col("frequency")), ("m", F.col("monetary"))],
        group_cols,
    )
    return ranks.select(
        "customer_id",
        *group_cols,
        (F.lit(bins + 1) - quantile_bucket("r_rank", "_n", bins)).cast("int").alias("r_score"),
        quantile_bucket("f_rank", "_n", bins).alias("f_score"),
        quantile_bucket("m_rank", "_n", bins).alias("m_score"),
    ).withColumn("rfm_score", rfm_code())


def rfm_scores(features: DataFrame) -> DataFrame:
    """Quintile scores 1..5 per customer and their three-digit code."""
    scores = score_customers(features)
    return features.select("customer_id", "recency", "frequency", "monetary").join(scores, "customer_id")


def rfm_segments(features: DataFrame) -> DataFrame:
    """Customer features with their scores and named value segment."""
    scores = score_customers(features)
    return features.join(scores, "customer_id").withColumn("rfm_segment", segment_label())


def rfm_ntile_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Equal-count tiles (SQL NTILE) of calendar recency (descending), frequency and monetary."""
    ranks = _stacked_ranks(
        metrics,
        # Unknown recency comes first, so customers without a date score lowest.
        [("r", -F.col("recency")), ("f", F.col("frequency")), ("m", F.col("monetary"))],
        [],
    )
    scores = ranks.select(
        "customer_id",
        ntile_bucket("r_rank", "_n", tiles).alias("r_score"),
        ntile_bucket("f_rank", "_n", tiles).alias("f_score"),
        ntile_bucket("m_rank", "_n", tiles).alias("m_score"),
    ).withColumn("rfm_score", rfm_code())
    return metrics.select("customer_id", "recency", "frequency", "monetary").join(scores, "customer_id")


def rfm_by_country(features: DataFrame) -> DataFrame:
    """Scores and segments ranked within each customer's usual country (null is a group)."""
    scores = score_customers(features, ["country"])
    return scores.withColumn("rfm_segment", segment_label()).select(
        "customer_id", "country", "r_score", "f_score", "m_score", "rfm_score", "rfm_segment"
    )


def _cut_ranks(n: int, bins: int) -> list[int]:
    """Smallest rank of each bucket 2..bins under the quantile cut."""
    cuts = []
    for b in range(2, bins + 1):
        need = b * (n - 1) - (n - 2)  # 5(r-1) >= need
        cuts.append(1 + max(0, -(-need // bins)))
    return cuts


def approx_rfm_scores(features: DataFrame, bins: int = 5, accuracy: int = 10000) -> DataFrame:
    """RFM scores from approximate cut points, with no sort of the customers.

    For each ordering (value, then customer_id) the four cut keys are found
    with three aggregate passes, all combined map-side: approximate
    quantiles of the value, exact counts below and at each candidate, and,
    when a cut falls inside a run of equal values, an approximate quantile
    of customer_id within that run. A score is then 1 + the number of cut
    keys at or below the customer's key, so scores are monotone, and each
    cut sits within about n/accuracy ranks of its exact place.
    """
    metrics = {"r": "recency", "f": "frequency", "m": "monetary"}
    vals = features.select("customer_id", *[F.col(c).cast("double").alias(k) for k, c in metrics.items()])
    # Customers without a date come after all others.
    vals = vals.fillna({"r": 1e18})
    n = vals.count()
    if n <= 1:
        return vals.select(
            "customer_id",
            F.lit(bins).alias("r_score"),
            F.lit(1).alias("f_score"),
            F.lit(1).alias("m_score"),
        ).withColumn("rfm_score", rfm_code())
    cuts = _cut_ranks(n, bins)
    fractions = [(t - 0.5) / n for t in cuts]
    row = vals.agg(*[F.percentile_approx(k, fractions, accuracy).alias(k) for k in metrics]).first()
    candidates = {k: row[k] for k in metrics}
    counts_exprs = []
    for k in metrics:
        for j, v in enumerate(candidates[k]):
            counts_exprs.append(F.count_if(F.col(k) < F.lit(v)).alias(f"{k}_lt_{j}"))
            counts_exprs.append(F.count_if(F.col(k) == F.lit(v)).alias(f"{k}_eq_{j}"))
    counts = vals.agg(*counts_exprs).first()
    keys: dict[str, list[tuple[float, float]]] = {}
    inner = []
    for k in metrics:
        keys[k] = []
        for j, (v, t) in enumerate(zip(candidates[k], cuts)):
            lt, eq = counts[f"{k}_lt_{j}"], counts[f"{k}_eq_{j}"]
            if t <= lt:
                keys[k].append((v, float("-inf")))
            elif t > lt + eq:
                keys[k].append((v, float("inf")))
            else:
                keys[k].append((v, None))
                frac = (t - lt - 0.5) / eq
                inner.append(
                    F.percentile_approx(
                        F.when(F.col(k) == F.lit(v), F.col("customer_id").cast("double")), frac, accuracy
                    ).alias(f"{k}_id_{j}")
                )
    ids = vals.agg(*inner).first() if inner else None
    for k in metrics:
        for j, (v, cid) in enumerate(keys[k]):
            if cid is None:
                keys[k][j] = (v, ids[f"{k}_id_{j}"])

    def bucket(k: str):
        total = F.lit(1)
        for v, cid in keys[k]:
            at_or_above = (F.col(k) > F.lit(v)) | ((F.col(k) == F.lit(v)) & (F.col("customer_id").cast("double") >= F.lit(cid)))
            total = total + F.coalesce(at_or_above, F.lit(False)).cast("int")
        return total

    return vals.select(
        "customer_id",
        (F.lit(bins + 1) - bucket("r")).cast("int").alias("r_score"),
        bucket("f").cast("int").alias("f_score"),
        bucket("m").cast("int").alias("m_score"),
    ).withColumn("rfm_score", rfm_code())


def rfm_grid(segmented: DataFrame) -> DataFrame:
    """Recency x frequency score grid: customers, revenue and mean value per cell."""
    return segmented.groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("revenue"),
        (F.sum("monetary").cast("double") / F.count("monetary")).alias("avg_monetary"),
        F.when(F.min("rfm_segment") == F.max("rfm_segment"), F.min("rfm_segment")).alias("rfm_segment"),
    )


# DuckDB statements of the scores, building on customers.FEATURES_CTE.
def scores_sql(source: str) -> str:
    """Quantile-cut scores over a relation with customer_id, recency, frequency, monetary."""
    return f"""
ranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency NULLS LAST, customer_id) AS rr,
         row_number() OVER (ORDER BY frequency NULLS FIRST, customer_id) AS fr,
         row_number() OVER (ORDER BY monetary NULLS FIRST, customer_id) AS mr
  FROM {source}
), scored AS (
  SELECT *,
    CASE WHEN n <= 1 THEN 5 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END::INT AS r_score,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END::INT AS f_score,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END::INT AS m_score
  FROM ranked
), segmented AS (
  SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
         WHEN r_score <= 2 AND f_score >= 4 THEN 'Cannot Lose Them'
         WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
         WHEN r_score = 3 THEN 'Need Attention'
         ELSE 'Hibernating' END AS rfm_segment
  FROM scored
)"""


NTILE_SQL_BODY = """
rfm AS (
  SELECT customer_id, recency, frequency, monetary FROM metrics
), tiles AS (
  SELECT customer_id, recency, frequency, monetary,
         ntile(5) OVER (ORDER BY recency DESC NULLS FIRST, customer_id)::INT AS r_score,
         ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
         ntile(5) OVER (ORDER BY monetary, customer_id)::INT AS m_score
  FROM rfm
)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score
FROM tiles"""


def _features_sql(select: str) -> str:
    from shoplens.operators.customers import CLEAN_CTE, FEATURES_CTE

    return "WITH " + CLEAN_CTE + ", " + FEATURES_CTE + ", " + scores_sql("features") + " " + select


RFM_SCORES_SQL = _features_sql(
    "SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM segmented"
)

RFM_SEGMENTS_SQL = _features_sql(
    "SELECT customer_id, recency, frequency, monetary, total_quantity, first_purchase, last_purchase, country,"
    " average_order_value, lifetime_days, r_score, f_score, m_score, rfm_score, rfm_segment FROM segmented"
)

RFM_GRID_SQL = _features_sql(
    "SELECT r_score, f_score, count(*)::BIGINT AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(monetary) AS DOUBLE) / count(monetary) AS avg_monetary,"
    " CASE WHEN min(rfm_segment) = max(rfm_segment) THEN min(rfm_segment) END AS rfm_segment"
    " FROM segmented GROUP BY r_score, f_score"
)


def _ntile_sql() -> str:
    from shoplens.operators.customers import METRICS_CTE, VALID_CTE

    return "WITH " + VALID_CTE + ", " + METRICS_CTE + ", " + NTILE_SQL_BODY


RFM_NTILE_SCORES_SQL = _ntile_sql()

RFM_BY_COUNTRY_SQL = (
    "WITH "
    + CLEAN_CTE
    + ", "
    + FEATURES_CTE
    + """, ranked AS (
  SELECT *, count(*) OVER (PARTITION BY country) AS n,
         row_number() OVER (PARTITION BY country ORDER BY recency NULLS LAST, customer_id) AS rr,
         row_number() OVER (PARTITION BY country ORDER BY frequency NULLS FIRST, customer_id) AS fr,
         row_number() OVER (PARTITION BY country ORDER BY monetary NULLS FIRST, customer_id) AS mr
  FROM features
), scored AS (
  SELECT customer_id, country,
    CASE WHEN n <= 1 THEN 5 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END::INT AS r_score,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END::INT AS f_score,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END::INT AS m_score
  FROM ranked
)
SELECT customer_id, country, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'Cannot Lose Them'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score = 3 THEN 'Need Attention'
            ELSE 'Hibernating' END AS rfm_segment
FROM scored"""
)
