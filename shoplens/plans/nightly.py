"""The nightly run: deliveries into the history, customer table and summaries anew, changed segments out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import LINE_COLUMNS
from shoplens.operators import cleaning, customers, rfm, summaries
from shoplens.plans.history import merge_feed_into_lines
from shoplens.session import output_dir
from shoplens.sources import feed
from shoplens.sources.sinks import write_table
from shoplens.sources.tables import read_invoice_lines, read_line_feed


def refresh_segments(history: DataFrame, deliveries: DataFrame, state_dir: str, out_dir: str) -> DataFrame:
    """Apply the deliveries and return the customers who are new or changed their segment.

    The merged history lives under ``state_dir``. Written under ``out_dir``:
    ``rejected_lines`` (delivered lines that do not parse), ``clean_lines``,
    ``customer_segments``, ``segment_summary``, ``country_summary`` and
    ``monthly_summary``. Running it again on the same input changes none of them.
    """
    spark = history.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        write_table(table, f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    written(feed.rejected_lines(deliveries), "rejected_lines")
    merged = merge_feed_into_lines(history, deliveries, state_dir).select(*LINE_COLUMNS)
    clean = written(cleaning.clean_lines(merged), "clean_lines")
    after = written(rfm.rfm_segments(customers.customer_features(clean)), "customer_segments")
    written(summaries.segment_summary(after), "segment_summary")
    written(summaries.country_summary(clean), "country_summary")
    written(summaries.monthly_summary(clean), "monthly_summary")

    before = rfm.rfm_segments(customers.customer_features(cleaning.clean_lines(history)))
    return (
        after.select("customer_id", F.col("rfm_segment").alias("segment_after"), "monetary", "last_purchase")
        .join(before.select("customer_id", F.col("rfm_segment").alias("segment_before")), "customer_id", "left")
        .where(~F.col("segment_before").eqNullSafe(F.col("segment_after")))
        .select("customer_id", "segment_before", "segment_after", "monetary", "last_purchase")
    )


def nightly_segment_refresh_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The nightly run over ``invoice_lines`` as history and ``line_feed`` as deliveries."""
    return refresh_segments(
        read_invoice_lines(spark, tables_dir),
        read_line_feed(spark, tables_dir),
        state_dir or output_dir(spark, "nightly_history"),
        out_dir or output_dir(spark, "nightly_tables"),
    )
