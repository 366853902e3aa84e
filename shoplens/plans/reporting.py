"""The dashboard's data model: one table of sales, with customer, product, country and date tables around it.

A missing product, country or date has a row of its own in its table, so every
sale finds exactly one row through each of its keys and no report loses revenue
in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, cohorts, customers, rfm
from shoplens.session import output_dir
from shoplens.sources.sinks import stored, write_table
from shoplens.sources.tables import read_invoice_lines, read_stock_catalog

#: Key of the row for a missing value. Real keys are upper case, so none equals it.
MISSING = "(missing)"

#: Dimension table and its key, which the sales table has under the same name.
KEYS = {"customers": "customer_id", "products": "product_key", "countries": "country_key", "dates": "date_key"}


def _tidy(column: str) -> Column:
    """Text without surrounding blanks and in upper case; null when nothing remains."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def _key(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(MISSING))


def _dimensions(clean: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    listed = catalog.groupBy(_tidy("stock_code").alias("product")).agg(
        F.min_by(F.struct("category", "description", "list_price"), "stock_code").alias("entry")
    )
    sold = clean.select(_tidy("stock_code").alias("product")).distinct()
    products = sold.join(listed, "product", "left").select(_key(F.col("product")).alias("product_key"), "product", "entry.*")
    segmented = rfm.rfm_segments(customers.customer_features(clean))
    cohort = cohorts.customer_cohorts(clean)
    date = F.col("order_date")
    return {
        "customers": segmented.join(cohort.select("customer_id", "cohort_month"), "customer_id", "left"),
        "products": products,
        "countries": clean.select(_tidy("country").alias("country")).distinct().select(_key(F.col("country")).alias("country_key"), "country"),
        "dates": clean.select(F.to_date("invoice_date").alias("order_date")).distinct().select(
            _key(date).alias("date_key"), date, F.year(date).alias("year"), F.quarter(date).alias("quarter"),
            F.month(date).alias("month"), F.dayofweek(date).alias("day_of_week"),
        ),
    }


def check_relationships(sales: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Fail unless each key is unique in its dimension table and every sale's key is found there."""
    for name, table in dimensions.items():
        key = KEYS[name]
        if not table.groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} has rows with the same {key}")
        if not sales.select(key).distinct().join(table.where(F.col(key).isNotNull()), key, "left_anti").isEmpty():
            raise ValueError(f"sales have a {key} that {name} lacks")


def write_reporting_model(clean: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write ``sales`` and its four dimension tables under ``out_dir``, check them, and return the sales joined to all.

    ``clean_lines`` is written there first: all five tables are made from that copy,
    so that the lines are cleaned once.
    """
    spark = clean.sparkSession
    clean = stored(clean, f"{out_dir}/clean_lines")
    sales = clean.select(
        "invoice_no",
        "customer_id",
        _key(_tidy("stock_code")).alias("product_key"),
        _key(_tidy("country")).alias("country_key"),
        _key(F.to_date("invoice_date")).alias("date_key"),
        "quantity",
        "unit_price",
        "revenue",
    )
    for name, table in {"sales": sales, **_dimensions(clean, catalog)}.items():
        write_table(table, f"{out_dir}/{name}")
    sales = spark.read.parquet(f"{out_dir}/sales")
    dimensions = {name: spark.read.parquet(f"{out_dir}/{name}") for name in KEYS}
    check_relationships(sales, dimensions)
    joined = sales
    for name, columns in {
        "customers": ["rfm_segment", "cohort_month"],
        "products": ["product", "category"],
        "countries": ["country"],
        "dates": ["order_date"],
    }.items():
        joined = joined.join(dimensions[name].select(KEYS[name], *columns), KEYS[name])
    return joined.select(
        "invoice_no", "customer_id", "order_date", "product", "category", "country", "rfm_segment", "cohort_month", "quantity", "revenue"
    )


def reporting_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The data model over the clean lines and the catalogue of ``tables_dir``."""
    clean = cleaning.clean_lines(read_invoice_lines(spark, tables_dir))
    return write_reporting_model(clean, read_stock_catalog(spark, tables_dir), out_dir or output_dir(spark, "reporting_model"))
