"""How likely each customer is to buy again soon, learned from the customers' own past.

The model is trained on earlier cutoffs whose following weeks are already
history, and then scores the customers as they stand at the cutoff itself.
So no score depends on what happened after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days
from shoplens.session import materialize

DEFAULT_CUTOFF = dt.datetime(2025, 10, 1)
DEFAULT_HORIZON = dt.timedelta(days=90)

#: Recent spans, in days, in which orders are counted.
RECENT_DAYS = [30, 90, 180, 365]


def _time(value: dt.datetime):
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def behaviour(clean: DataFrame, cutoffs: list[dt.datetime], horizon: dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """Per cutoff and customer with a line before it: past behaviour, and whether the customer bought in the horizon after it."""
    date = F.col("invoice_date")
    # An invoice becomes one row, with what each cutoff asks of it: so orders are counted without comparing lines again.
    lines = clean.where("invoice_date IS NOT NULL").select("customer_id", "invoice_no", "invoice_date", "revenue")
    invoices = lines.repartition("customer_id", "invoice_no").groupBy("customer_id", "invoice_no").agg(
        F.min(date).alias("first"),
        *[
            column.alias(f"{name}_{i}")
            for i, c in enumerate(cutoffs)
            for name, column in {
                "last": F.max(F.when(date < _time(c), date)),
                "revenue": F.sum(F.when(date < _time(c), F.col("revenue"))),
                "again": F.max((date >= _time(c)) & (date < _time(c + horizon))),
            }.items()
        ],
    )

    def at(i: int, cutoff: dt.datetime) -> list[Column]:
        age = elapsed_days(f"last_{i}", _time(cutoff))
        order = F.col("invoice_no").isNotNull()
        return [
            F.min(age).alias(f"recency_{i}"),
            F.max(F.when(F.col("first") < _time(cutoff), elapsed_days("first", _time(cutoff)))).alias(f"tenure_{i}"),
            F.count_if(order & F.col(f"last_{i}").isNotNull()).alias(f"frequency_{i}"),
            F.coalesce(F.sum(f"revenue_{i}"), F.lit(0)).cast("decimal(38,2)").alias(f"monetary_{i}"),
            *[F.count_if(order & (age < d)).alias(f"orders_{d}_{i}") for d in RECENT_DAYS],
            F.max(f"again_{i}").alias(f"bought_again_{i}"),
        ]

    names = ["recency", "tenure", "frequency", "monetary", *[f"orders_{d}" for d in RECENT_DAYS], "bought_again"]
    customers = invoices.groupBy("customer_id").agg(*[column for i, c in enumerate(cutoffs) for column in at(i, c)])
    states = [F.struct(_time(c).alias("cutoff"), *[F.col(f"{n}_{i}").alias(n) for n in names]) for i, c in enumerate(cutoffs)]
    found = customers.select("customer_id", F.explode(F.array(*states)).alias("state"))
    return found.select("state.cutoff", "customer_id", *[f"state.{n}" for n in names]).where("recency IS NOT NULL")


def _features(customers: DataFrame) -> DataFrame:
    """Log-scaled behaviour as one vector, with recency also in units of the customer's usual gap between orders."""
    gap = F.col("tenure") / F.greatest(F.col("frequency"), F.lit(1))
    columns = [F.log1p(F.col(c).cast("double")) for c in ("recency", "tenure", "frequency", "monetary", *[f"orders_{d}" for d in RECENT_DAYS])]
    columns.append(F.log1p(F.col("recency") / (gap + 1)))
    names = [f"x{i}" for i in range(len(columns))]
    table = customers.select("*", *[c.alias(n) for c, n in zip(columns, names)])
    return VectorAssembler(inputCols=names, outputCol="features").transform(table).drop(*names)


def repurchase_propensity(
    clean: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, horizon: dt.timedelta = DEFAULT_HORIZON, periods: int = 4
) -> DataFrame:
    """Customers before ``cutoff`` with the learned probability that they buy within ``horizon`` after it.

    Trained on the ``periods`` horizons before the cutoff. Without both buyers
    and others among those, everyone gets the share of buyers there, or 0.5 when
    there are no customers to learn from.
    """
    earlier = [cutoff - horizon * i for i in range(1, periods + 1)]
    states = materialize(behaviour(clean, [cutoff, *earlier], horizon))
    is_now = F.col("cutoff") == _time(cutoff)
    history, now = states.where(~is_now), states.where(is_now)
    share = history.agg(F.avg(F.col("bought_again").cast("double"))).first()[0]
    if share is None or share in (0.0, 1.0):
        scored = now.withColumn("score", F.lit(0.5 if share is None else share))
    else:
        learner = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=200)
        model = learner.fit(_features(history).withColumn("label", F.col("bought_again").cast("double")))
        # Sums over rows in another order differ in the last digits, so these are cut.
        scored = model.transform(_features(now)).withColumn("score", F.round(vector_to_array("probability")[1], 6))
    return scored.select("customer_id", "recency", "frequency", "monetary", "bought_again", "score")
