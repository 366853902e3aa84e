"""Readers for the shop's tables, with declared schemas.

Declaring the schema keeps types stable whatever the files say and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
    ]
)

# The nightly delivery files: provenance plus the nine fields as raw text.
LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + [T.StructField(f.name, T.StringType()) for f in INVOICE_LINES_SCHEMA.fields]
)

STOCK_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DecimalType(10, 2)),
        T.StructField("listed_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "stock_catalog": STOCK_CATALOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def read_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_feed")


def read_stock_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_catalog")


# What spreadsheet and data-frame tools write for a missing value, besides an empty field.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "n/a", "NA", "NULL", "null", "NaN", "-NaN", "nan", "-nan", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed invoice-line CSV exports into the invoice_lines schema.

    Accepts either the shop's snake_case header or the original export's
    CamelCase one (``InvoiceNo``, ``StockCode``, ...). Every field is read as
    text first: fields that are exactly a missing-value token become null, other
    text stays as it is, ids written as ``10001.0`` are accepted, and a value
    that does not parse fails the read instead of silently turning into null.

    Quotes inside a field are doubled, and quoted fields may hold line breaks. So
    a file is read by one task: export large tables as many files.
    """
    raw = spark.read.options(header=True, mode="FAILFAST", multiLine=True, escape='"').csv(path)
    renames = {
        "invoiceno": "invoice_no",
        "stockcode": "stock_code",
        "unitprice": "unit_price",
        "customerid": "customer_id",
        "invoicedate": "invoice_date",
    }
    for c in raw.columns:
        key = c.lower()
        raw = raw.withColumnRenamed(c, renames.get(key, key))

    def text(c: str):
        return F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c))

    def strict(c: str, target: str):
        value = F.when(~F.trim(c).isin(MISSING_TOKENS), F.col(c))
        tidy = F.trim(value)
        parsed = tidy.try_cast(target)
        if target == "timestamp_ntz":
            # Spark would drop a zone and what is finer than a microsecond.
            lossy = ~tidy.rlike(r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,6}0*)?)?)?$")
        else:
            # More decimals than the target holds would be rounded away.
            scale = int(target.rstrip(")").split(",")[1])
            exponent = tidy.rlike("[eE]")
            rounded = (F.length(tidy) > 18) | (tidy.try_cast("decimal(38,18)") != parsed) | ((parsed == 0) & tidy.rlike("^[^eE]*[1-9]"))
            lossy = F.when(exponent, F.coalesce(rounded, F.lit(True))).otherwise(tidy.rlike(rf"\.\d{{{scale}}}\d*[1-9]"))
        lossy |= parsed.isNull()
        return F.when(value.isNotNull() & lossy, F.raise_error(F.concat(F.lit(f"unparsable {c}: "), value))).otherwise(parsed)

    return raw.select(
        text("invoice_no").alias("invoice_no"),
        text("stock_code").alias("stock_code"),
        text("description").alias("description"),
        strict("quantity", "decimal(10,0)").cast("int").alias("quantity"),
        strict("invoice_date", "timestamp_ntz").alias("invoice_date"),
        strict("unit_price", "decimal(12,2)").alias("unit_price"),
        strict("customer_id", "decimal(19,0)").cast("long").alias("customer_id"),
        text("country").alias("country"),
        strict("revenue", "decimal(18,2)").alias("revenue"),
    )
