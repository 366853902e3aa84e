"""Sales by the segment that the customer was in at the time, with the segment history behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning, snapshots
from shoplens.session import output_dir
from shoplens.sources.sinks import stored, write_table
from shoplens.sources.tables import read_invoice_lines


def write_segment_history(clean: DataFrame, path: str) -> DataFrame:
    """Write every customer's segments with their validity dates, check them and return the table as read back."""
    write_table(snapshots.segment_history(clean), path)
    history = clean.sparkSession.read.parquet(path)
    snapshots.check_stretches(history)
    return history


def segment_at_sale_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every clean line with its customer's segment at the time; the history is written to ``path``.

    The clean lines are written to a folder of their own and read from there, so that they are cleaned once.
    """
    clean = stored(cleaning.clean_lines(read_invoice_lines(spark, tables_dir)), output_dir(spark, "clean_lines"))
    return snapshots.segments_at_sale(clean, write_segment_history(clean, path or output_dir(spark, "segment_history")))
