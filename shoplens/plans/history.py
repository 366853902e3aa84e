"""Tables kept current as deliveries arrive: merged line history, customer totals, monthly lines.

Plain Parquet folders, so no table format beyond Spark's own is needed:

* **Merged line history** (``<state>/lines``), partitioned by
  ``source_file``. The invoice-line history sits in the null partition and
  is written once. Every feed key (source_file, source_line) holds the
  earliest delivered copy seen so far, with the hidden columns
  ``source_landed_at`` and ``reject_reason`` (set when that copy did not
  parse; such keys are held but never shown). A merge rewrites only the
  partitions of the files it touches, from their current rows plus the new
  copies, with dynamic partition overwrite; so merging the same or
  overlapping deliveries again, in any order, leaves the table as it was.
  The new partitions are first written to ``<state>/merging``; a merge that
  stopped while replacing is finished from there before the next one.
* **Customer totals** (``<state>/totals/v=N``) with a ledger of applied
  deliveries (``<state>/applied/v=N``) written after the totals; a version
  counts only once its ledger exists, so a stop at any point resumes from
  the last complete version. Each delivery is merged into the lines, then
  its accepted new lines become exact per-customer deltas
  (``shoplens.operators.increments``) upserted on customer_id.
* **Clean lines by month**: clean lines partitioned by ``order_month``; a
  run replaces the months it writes and no others.

Deliveries are listed on the driver (one row per delivered file, a few per
day), never their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import LINE_COLUMNS, month_start
from shoplens.operators import cleaning, increments
from shoplens.session import materialize, output_dir
from shoplens.sources import feed
from shoplens.sources.tables import INVOICE_LINES_SCHEMA, read_invoice_lines, read_line_feed

MERGED_COLUMNS = [*LINE_COLUMNS, "source_file", "source_line"]

_LINES_SCHEMA = T.StructType(
    [f for f in INVOICE_LINES_SCHEMA.fields]
    + [
        T.StructField("source_line", T.IntegerType()),
        T.StructField("source_landed_at", T.TimestampNTZType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _path(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# Merged line history ---------------------------------------------------------

def read_stored_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every stored row of the merged history, hidden columns and held rejects included."""
    return spark.read.schema(_LINES_SCHEMA).parquet(_path(state_dir, "lines"))


def read_merged_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The merged line history as users see it: history rows and accepted feed lines."""
    return read_stored_lines(spark, state_dir).where(F.col("reject_reason").isNull()).select(*MERGED_COLUMNS)


def build_line_history(history: DataFrame, state_dir: str) -> None:
    """Write the invoice-line history into the null partition; does nothing once written.

    Spark marks a finished write last, so what a stopped run left is replaced.
    """
    spark = history.sparkSession
    if _exists(spark, _path(state_dir, "lines/_SUCCESS")):
        return
    rows = history.select(
        *LINE_COLUMNS,
        F.lit(None).cast("int").alias("source_line"),
        F.lit(None).cast("timestamp_ntz").alias("source_landed_at"),
        F.lit(None).cast("string").alias("reject_reason"),
        F.lit(None).cast("string").alias("source_file"),
    )
    rows.write.mode("overwrite").partitionBy("source_file").parquet(_path(state_dir, "lines"))


def _as_stored(deliveries: DataFrame) -> DataFrame:
    """Delivered rows in the stored layout: typed fields, or the reason they were refused."""
    parsed = feed.parse_feed(deliveries)
    return parsed.select(
        *[F.col(f"t_{c}").alias(c) for c in LINE_COLUMNS],
        F.col("line_no").alias("source_line"),
        F.col("landed_at").alias("source_landed_at"),
        F.col("reason").alias("reject_reason"),
        F.col("file_name").alias("source_file"),
    )


def merge_deliveries(deliveries: DataFrame, state_dir: str) -> None:
    """Merge delivered feed rows into the line history, keyed on (source_file, source_line).

    Per key the earliest ``landed_at`` wins, whether it is already stored or
    new. Only the partitions of the delivered files are read and rewritten.
    """
    spark = deliveries.sparkSession
    if _exists(spark, _path(state_dir, "merging/_SUCCESS")):
        _replace_files(spark, state_dir)
    files = deliveries.select(F.col("file_name").alias("source_file")).distinct()
    if files.isEmpty():
        return
    current = read_stored_lines(spark, state_dir).join(files, "source_file", "left_semi")
    incoming = _as_stored(feed.first_deliveries(deliveries))
    combined = feed.first_deliveries(
        current.unionByName(incoming).withColumnsRenamed(
            {"source_file": "file_name", "source_line": "line_no", "source_landed_at": "landed_at"}
        )
    ).withColumnsRenamed({"file_name": "source_file", "line_no": "source_line", "landed_at": "source_landed_at"})
    # Rebalancing packs small files' lines together and splits those of large ones.
    combined = combined.select(*[f.name for f in _LINES_SCHEMA.fields]).hint("rebalance", "source_file")
    combined.write.mode("overwrite").parquet(_path(state_dir, "merging"))
    _replace_files(spark, state_dir)


def _replace_files(spark: SparkSession, state_dir: str) -> None:
    """Put the partitions waiting in ``merging`` in place; doing so twice gives the same table."""
    merging = _path(state_dir, "merging")
    waiting = spark.read.schema(_LINES_SCHEMA).parquet(merging)
    waiting.write.options(**_DYNAMIC).mode("overwrite").partitionBy("source_file").parquet(_path(state_dir, "lines"))
    spark.createDataFrame([], _LINES_SCHEMA).write.mode("overwrite").parquet(merging)


def merge_feed_into_lines(history: DataFrame, deliveries: DataFrame, state_dir: str) -> DataFrame:
    """Build the history once, merge the deliveries, and return the merged table."""
    build_line_history(history, state_dir)
    merge_deliveries(deliveries, state_dir)
    return read_merged_lines(history.sparkSession, state_dir)


def merge_feed_into_lines_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Invoice-line history plus every accepted delivered line, with its file and line."""
    state_dir = state_dir or output_dir(spark, "line_history")
    return merge_feed_into_lines(read_invoice_lines(spark, tables_dir), read_line_feed(spark, tables_dir), state_dir)


# Customer totals -------------------------------------------------------------

_APPLIED_SCHEMA = "file_name string, landed_at timestamp_ntz"


def _latest_version(spark: SparkSession, state_dir: str) -> int | None:
    """Highest version whose ledger write finished (a ledger may hold no rows)."""
    root = _path(state_dir, "applied")
    if not _exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    # One folder per applied batch of deliveries.
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[2:]))
    return max(versions) if versions else None


def read_customer_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The customer totals of the last complete version."""
    v = _latest_version(spark, state_dir)
    if v is None:
        raise FileNotFoundError(f"no customer totals under {state_dir}")
    return spark.read.schema(increments.CUSTOMER_TOTALS_SCHEMA).parquet(_path(state_dir, f"totals/v={v}"))


def _commit_version(totals: DataFrame, applied: DataFrame, state_dir: str, v: int) -> None:
    totals.write.mode("overwrite").parquet(_path(state_dir, f"totals/v={v}"))
    # The ledger is written last: its presence marks the version complete.
    applied.coalesce(1).write.mode("overwrite").parquet(_path(state_dir, f"applied/v={v}"))


def build_customer_totals(history: DataFrame, state_dir: str) -> None:
    """Initial build: the line history and totals over its clean lines, as version 0."""
    spark = history.sparkSession
    build_line_history(history, state_dir)
    if _latest_version(spark, state_dir) is not None:
        return
    clean = cleaning.clean_lines(read_merged_lines(spark, state_dir).where(F.col("source_file").isNull()))
    _commit_version(increments.customer_totals(clean), spark.createDataFrame([], _APPLIED_SCHEMA), state_dir, 0)


def apply_delivery_batch(deliveries: DataFrame, state_dir: str) -> bool:
    """Merge one batch of deliveries into lines and totals; False when all were applied before.

    A delivery is one (file_name, landed_at). The batch's new customer deltas
    come from the feed rows it placed in the history (those whose stored
    copy has the batch's landing), compared with every other stored line.
    Re-running after a stop between the two writes redoes the same work.
    """
    spark = deliveries.sparkSession
    v = _latest_version(spark, state_dir)
    applied = spark.read.schema(_APPLIED_SCHEMA).parquet(_path(state_dir, f"applied/v={v}"))
    pending = deliveries.join(applied, ["file_name", "landed_at"], "left_anti")
    batch = materialize(pending)
    keys = batch.select("file_name", "landed_at").distinct()
    if keys.isEmpty():
        return False
    merge_deliveries(batch, state_dir)
    stored = read_stored_lines(spark, state_dir).where(F.col("reject_reason").isNull())
    own = keys.withColumnsRenamed({"file_name": "source_file", "landed_at": "source_landed_at"})
    placed = stored.join(own, ["source_file", "source_landed_at"], "left_semi").select(*LINE_COLUMNS)
    others = stored.join(own, ["source_file", "source_landed_at"], "left_anti").select(*LINE_COLUMNS)
    delta = materialize(increments.new_clean_lines(placed, others))
    deltas = increments.customer_deltas(delta.transform(cleaning.with_revenue), increments.clean_filters(others))
    totals = increments.merge_customer_totals(read_customer_totals(spark, state_dir), deltas)
    _commit_version(materialize(totals), applied.unionByName(keys), state_dir, v + 1)
    return True


def upsert_customer_totals(history: DataFrame, deliveries: DataFrame, state_dir: str, per: str = "run") -> DataFrame:
    """Build from history once, then apply the deliveries that wait.

    ``per`` "run" takes all of them in one pass over the history. "day" and
    "delivery" apply them in landing order, one batch each, as nightly runs
    would; the totals are the same.
    """
    spark = history.sparkSession
    build_customer_totals(history, state_dir)
    if per == "run":
        apply_delivery_batch(deliveries, state_dir)
        return read_customer_totals(spark, state_dir)
    group = F.to_date("landed_at") if per == "day" else F.col("landed_at")
    # Deliveries already in the ledger need no slot; each slot checks again after a stop.
    ledger = spark.read.schema(_APPLIED_SCHEMA).parquet(_path(state_dir, f"applied/v={_latest_version(spark, state_dir)}"))
    pending = deliveries.join(ledger, ["file_name", "landed_at"], "left_anti")
    # One row per landing day (or delivery): a few hundred a year.
    slots = [r[0] for r in pending.select(group.alias("slot")).distinct().orderBy("slot").collect()]
    for slot in slots:
        apply_delivery_batch(deliveries.where(group == F.lit(slot)), state_dir)
    return read_customer_totals(spark, state_dir)


def upsert_customer_totals_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Customer totals over history and deliveries, kept by per-delivery upserts."""
    state_dir = state_dir or output_dir(spark, "customer_totals")
    return upsert_customer_totals(read_invoice_lines(spark, tables_dir), read_line_feed(spark, tables_dir), state_dir)


# Clean lines by month -----------------------------------------------------------

def write_clean_lines_by_month(clean: DataFrame, path: str, months: list | None = None) -> DataFrame:
    """Write clean lines partitioned by ``order_month``.

    A full run replaces the whole table, so months that no longer have lines go
    as well. With ``months`` (first days of months) only those are replaced, and
    emptied where no lines are left.
    Returns the table as read back.
    """
    out = clean.withColumn("order_month", month_start("invoice_date"))
    options = {"partitionOverwriteMode": "static"}
    if months is not None:
        out, options = out.where(F.col("order_month").isin(months)), _DYNAMIC
    out.write.options(**options).mode("overwrite").partitionBy("order_month").parquet(path)
    if months is not None:
        filled = {r["order_month"] for r in out.select("order_month").distinct().collect()}
        for month in set(months) - filled:
            clean.limit(0).write.mode("overwrite").parquet(f"{path}/order_month={month}")
    return clean.sparkSession.read.option("basePath", path).parquet(path).select(
        *[F.col(c) for c in clean.columns], F.col("order_month").cast("date")
    )


def write_clean_lines_by_month_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Clean lines of ``tables_dir`` written as a month-partitioned table."""
    path = path or output_dir(spark, "clean_lines_by_month")
    return write_clean_lines_by_month(cleaning.clean_lines(read_invoice_lines(spark, tables_dir)), path)
