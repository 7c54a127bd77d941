"""Readers for raw inputs and stored projections.

Raw tables are read with a fixed schema (never inferred).  Parquet binds the
schema by column name; the CSV feed binds by position, so ``enforce_header``
can make Spark reject files whose header has the columns in another order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from clickpath.functions.attributes import decode_attributes
from clickpath.functions.times import parse_event_time, truncate_to_second
from clickpath.sources import schemas


def read_csv_gz(
    spark: SparkSession, path: str, schema: StructType, enforce_header: bool = False
) -> DataFrame:
    """Read a folder's gzip CSV files (with a header) using a fixed schema.

    An empty field is null, but a quoted one is empty text.
    Other files in the folder are ignored.  Gzip files cannot be split, so
    scan parallelism is bounded by the number of files.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false" if enforce_header else "true")
        .option("pathGlobFilter", "*.csv.gz")
        # With a mark that no field holds, only fields that are missing read as null.
        .option("nullValue", "\0")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read any Parquet table, optionally with a fixed schema bound by column name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw_clickstream(
    spark: SparkSession, path: str, fmt: str = "parquet", enforce_header: bool = False
) -> DataFrame:
    """Raw clickstream rows (text times, attribute text) with the fixed raw schema.

    ``enforce_header`` refuses CSV files whose columns come in another order.
    """
    if fmt == "csv":
        return read_csv_gz(spark, path, schemas.CLICKSTREAM_CSV, enforce_header).withColumn(
            "arrived_at", F.lit(None).cast("timestamp")
        )
    return read_parquet(spark, path, schemas.RAW_CLICKSTREAM)


def read_raw_purchases(
    spark: SparkSession, path: str, fmt: str = "parquet", enforce_header: bool = False
) -> DataFrame:
    """Raw billing rows (text times) with the fixed raw schema.

    ``enforce_header`` refuses CSV files whose columns come in another order.
    """
    if fmt == "csv":
        return read_csv_gz(spark, path, schemas.PURCHASES_CSV, enforce_header).withColumn(
            "arrived_at", F.lit(None).cast("timestamp")
        )
    return read_parquet(spark, path, schemas.RAW_PURCHASES)


def type_clickstream(
    raw: DataFrame,
    keep: tuple[str, ...] = (),
    decode: Callable[[str], Column] = decode_attributes,
) -> DataFrame:
    """Typed clickstream: time parsed, attribute text decoded; one row per raw row.

    ``keep`` names raw columns to carry along (for example ``arrived_at``).
    ``decode`` turns the attribute text into a map, for example
    ``decode_attributes_json``, or ``partial(decode_attributes, strict=True)``
    to fail on malformed text.
    """
    cols = [
        "userId",
        "eventId",
        "eventType",
        parse_event_time("eventTime").alias("eventTime"),
        decode("attributes").alias("attributes"),
    ]
    return raw.select(*cols, *[F.col(c) for c in keep])


def type_purchases(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed purchases: purchase time parsed; one row per raw row."""
    return raw.select(
        "purchaseId",
        parse_event_time("purchaseTime").alias("purchaseTime"),
        "billingCost",
        "isConfirmed",
        *[F.col(c) for c in keep],
    )


def load_clickstream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    enforce_header: bool = False,
    decode: Callable[[str], Column] = decode_attributes,
) -> DataFrame:
    """Typed clickstream read from raw files; nothing is dropped.

    No row fails, unless ``decode`` is strict.
    """
    return type_clickstream(read_raw_clickstream(spark, path, fmt, enforce_header), decode=decode)


def load_purchases(
    spark: SparkSession, path: str, fmt: str = "parquet", enforce_header: bool = False
) -> DataFrame:
    """Typed purchases read from raw files; nothing is dropped or merged."""
    return type_purchases(read_raw_purchases(spark, path, fmt, enforce_header))


def conform_projection(df: DataFrame) -> DataFrame:
    """Bind a stored projection to the stored schema.

    Extra columns (such as a leftover ``id``) are dropped, times stored as
    text are parsed, and ``purchaseTime`` is cut to whole seconds.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    t = F.col("purchaseTime")
    if isinstance(fields.get("purchaseTime"), StringType):
        t = parse_event_time(t)
    cols = []
    for field in schemas.STORED_PROJECTION.fields:
        if field.name == "purchaseTime":
            cols.append(truncate_to_second(t).alias("purchaseTime"))
        elif field.name in fields:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_projection(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored, day-partitioned projection whose files may differ in columns.

    Footers are merged so files with and without the leftover ``id`` column
    read together; the result has exactly the stored projection columns.
    Partition columns stay, so filters on them prune directories.
    """
    return conform_projection(spark.read.option("mergeSchema", "true").parquet(path))
