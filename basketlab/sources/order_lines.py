"""Order-line sources: the declared schema, readers, quarantine and schema report.

The export is read with a declared schema, never by inference, so a load
costs one pass and column types cannot drift between files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.workspace import table_path

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

# Fields a line cannot do without, in the order they are checked.
REQUIRED_FIELDS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "product_id",
    "add_to_cart_order",
    "department_id",
    "reordered",
]

# The source columns of a line, without its landing time.
SOURCE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields if f.name != "received_at"]
ALL_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines stored as Parquet, read with the declared schema."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(path)


def read_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order lines exported as CSV with a header, every field read as text.

    Pass the result to :func:`split_quarantine`, which types each field and
    sets aside lines whose required fields cannot be read.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in ORDER_LINES_SCHEMA.fields])
    return spark.read.schema(text_schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(path)


# Landing times in CSV exports: ISO 8601 with microseconds and offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Names are kept exactly as exported: leading and trailing spaces are data.
CSV_OPTIONS = {
    "header": True,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV export with a header: typed by ``schema`` if given, else by inference.

    Inference costs an extra pass over the file; production loads pass the
    declared schema (:data:`ORDER_LINES_SCHEMA`).
    """
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, landing times to the microsecond."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def sql_view(df: DataFrame, name: str, query: str | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``name``; run ``query`` over it if given."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query) if query is not None else df.sparkSession.table(name)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(path)


def read_departments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEPARTMENTS_SCHEMA).parquet(path)


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``order_lines`` table of a data folder."""
    return read_order_lines(spark, table_path(data_dir, "order_lines"))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``products`` catalogue of a data folder."""
    return read_products(spark, table_path(data_dir, "products"))


def _typed(df: DataFrame, field: T.StructField) -> Column:
    source = df.schema[field.name].dataType
    c = F.col(field.name)
    return c if source == field.dataType else c.try_cast(field.dataType)


def mark_quarantine(df: DataFrame) -> DataFrame:
    """Typed lines with ``failed_field``: the first required field that is NULL, or NULL for a good line."""
    typed = df.select(*[_typed(df, f).alias(f.name) for f in ORDER_LINES_SCHEMA.fields])
    return typed.withColumn("failed_field", F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]))


def tag_status(df: DataFrame) -> DataFrame:
    """Typed lines with ``failed_field`` and a ``status``: ``accepted`` or ``quarantined``."""
    status = F.when(F.col("failed_field").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    return mark_quarantine(df).withColumn("status", status)


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (accepted, quarantined).

    Each field is typed as declared; a value that cannot be read as its type
    becomes NULL.  A line whose required field is NULL goes to quarantine with
    ``failed_field``, the first such field in :data:`REQUIRED_FIELDS` order.
    Every other line is accepted unchanged, so accepted plus quarantined lines
    equal the input.  Both outputs come from one scan when cached by the caller.
    """
    marked = mark_quarantine(df)
    accepted = marked.where(F.col("failed_field").isNull()).drop("failed_field")
    quarantined = marked.where(F.col("failed_field").isNotNull())
    return accepted, quarantined


def schema_report(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, nullable) for each column; reads no rows."""
    spark = df.sparkSession
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)
