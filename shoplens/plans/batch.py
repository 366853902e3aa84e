"""The whole batch analysis as one Spark job, and its headline row.

``run_retail_insight`` cleans the invoice lines, scores, segments and
clusters the customers, builds cohorts and summaries, and writes every
output under one folder. The cleaned lines and the segmented customer table
are each computed once and cut from their lineage with a reliable
checkpoint, because every later output reads them; nothing is collected to
the driver beyond the one headline row and the few cluster and segment
labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, clustering, cohorts, customers, quality, rfm, summaries
from shoplens.session import materialize, output_dir
from shoplens.sources.sinks import write_audit, write_table
from shoplens.sources.tables import read_invoice_lines, read_transactions_csv

# Output folders written by the batch job, one per result.
OUTPUTS = [
    "cleaned_transactions",
    "customer_segments",
    "cluster_evaluation",
    "cohort_retention_long",
    "cohort_retention_matrix",
    "segment_summary",
    "country_summary",
    "monthly_summary",
    "project_summary",
    "data_quality_audit",
]

SUMMARY_COLUMNS = (
    "raw_rows bigint, clean_rows bigint, customers bigint, orders bigint, revenue decimal(38,2), "
    "aov double, best_k int, best_silhouette double, repeat_customer_rate double, top_segment string"
)


@dataclass
class Insight:
    """The intermediate tables of one batch run, for reuse by callers."""

    raw: DataFrame
    clean: DataFrame
    features: DataFrame
    segmented: DataFrame
    sweep: clustering.Sweep
    segment_summary: DataFrame


def analyse(raw: DataFrame, n_init: int = 20, seed: int = 42, max_anchors: int | None = None) -> Insight:
    """Clean, score, segment and run the clustering sweep, keeping shared tables materialized."""
    clean = materialize(cleaning.clean_lines(raw))
    features = customers.customer_features(clean)
    segmented = materialize(rfm.rfm_segments(features))
    scaled = clustering.scaled_rfm_features(segmented)
    sweep = clustering.cluster_sweep(scaled, n_init=n_init, seed=seed, max_anchors=max_anchors)
    return Insight(raw, clean, features, segmented, sweep, summaries.segment_summary(segmented))


def project_summary(insight: Insight) -> DataFrame:
    """One headline row of the run: sizes, revenue, order value, best k, repeat rate, top segment."""
    spark = insight.raw.sparkSession
    # Every part is one aggregate row; their values make the headline row.
    values = {}
    for part in (
        insight.raw.agg(F.count(F.lit(1)).alias("raw_rows")),
        insight.clean.agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("invoice_no").alias("orders"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        ),
        summaries.average_order_value(insight.clean),
        summaries.repeat_customer_rate(insight.segmented),
        summaries.top_segment(insight.segment_summary),
    ):
        values.update(part.first().asDict())
    values["best_k"] = insight.sweep.best_k
    values["best_silhouette"] = insight.sweep.best_silhouette
    names = [c.split()[0] for c in SUMMARY_COLUMNS.split(", ")]
    row = tuple(values[n] for n in names)
    return spark.createDataFrame([row], SUMMARY_COLUMNS)


def _write(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> None:
    write_table(df, f"{out_dir.rstrip('/')}/{name}", fmt=fmt)


def run_retail_insight(raw: DataFrame, out_dir: str, n_init: int = 20, seed: int = 42,
                       max_anchors: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the whole analysis over ``raw`` and write every output under ``out_dir``.

    Each output is a Parquet folder, or headed CSV with ``fmt="csv"`` (the
    audit is a text folder of six ``name: count`` lines); rerunning into the
    same folder replaces them.
    Returns the headline row as written.
    """
    insight = analyse(raw, n_init=n_init, seed=seed, max_anchors=max_anchors)
    scaled = clustering.scaled_rfm_features(insight.segmented)
    clustered = clustering.cluster_customers(insight.segmented, scaled, insight.sweep)
    customer_table = insight.segmented.join(clustered.drop("rfm_segment"), "customer_id")
    retention = cohorts.cohort_retention(insight.clean)

    _write(insight.clean, out_dir, "cleaned_transactions", fmt)
    _write(customer_table, out_dir, "customer_segments", fmt)
    _write(insight.sweep.sweep, out_dir, "cluster_evaluation", fmt)
    _write(retention, out_dir, "cohort_retention_long", fmt)
    _write(cohorts.cohort_matrix(retention), out_dir, "cohort_retention_matrix", fmt)
    _write(insight.segment_summary, out_dir, "segment_summary", fmt)
    _write(summaries.country_summary(insight.clean), out_dir, "country_summary", fmt)
    _write(summaries.monthly_summary(insight.clean), out_dir, "monthly_summary", fmt)
    _write(project_summary(insight), out_dir, "project_summary", fmt)
    write_audit(quality.cleaning_audit(raw), f"{out_dir.rstrip('/')}/data_quality_audit")

    spark = raw.sparkSession
    reader = spark.read.option("header", True).option("inferSchema", True).csv if fmt == "csv" else spark.read.parquet
    return reader(f"{out_dir.rstrip('/')}/project_summary")


def retail_insight_batch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             n_init: int = 20) -> DataFrame:
    """The batch job over ``tables_dir/invoice_lines.parquet``, writing into ``out_dir``.

    Without ``out_dir`` the outputs go to ``spark.shoplens.outputDir`` or,
    when that is unset, to a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or output_dir(spark, "retail_insight")
    return run_retail_insight(read_invoice_lines(spark, tables_dir), out_dir, n_init=n_init)


def retail_insight_csv_job(spark: SparkSession, csv_path: str, out_dir: str, n_init: int = 20, fmt: str = "parquet") -> DataFrame:
    """The batch job over headed CSV exports of the invoice lines, written into ``out_dir``.

    All lines are loaded first, so a value that would lose content ends the job
    before anything is written. Returns the loaded lines.
    """
    raw = materialize(read_transactions_csv(spark, csv_path))
    run_retail_insight(raw, out_dir, n_init=n_init, fmt=fmt)
    return raw


def project_summary_job(spark: SparkSession, tables_dir: str, n_init: int = 20) -> DataFrame:
    """The headline row alone, without writing any output."""
    return project_summary(analyse(read_invoice_lines(spark, tables_dir), n_init=n_init))
