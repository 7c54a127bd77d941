"""File-to-file jobs: projection, metrics, ingestion, merging and compaction.

Every job checks its inputs and outputs before doing any work: a missing
input or an existing output makes it refuse, writing nothing.  Outputs are
written to a staging folder and published by renaming it when complete, so
readers see none or all of a job's rows and a stopped attempt can simply be
run again.  Jobs return their output read back from storage, so the rows a
caller previews are exactly the stored rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.attributes import ATTRIBUTE_FORMATS
from clickpath.functions.calendar import PARTITION_COLUMNS, with_calendar_columns
from clickpath.operators import metrics, quality
from clickpath.operators.projection import purchase_projection, purchase_projection_by_user
from clickpath.sources import readers, schemas, writers

RULES = ("session", "user")
CHANNEL_RULES = ("ties", "one", "unbeaten")


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STORED_PROJECTION).parquet(path)


def build_projection(
    raw_clicks: DataFrame,
    raw_purchases: DataFrame,
    rule: str = "session",
    chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS,
    attributes: str = "dict",
) -> DataFrame:
    """Projection rows with their year, month and day-of-month partition columns."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    decode = ATTRIBUTE_FORMATS[attributes]
    if rule == "session":
        rows = purchase_projection(
            raw_clicks, raw_purchases, chunk_seconds=chunk_seconds, decode=decode
        )
    else:
        rows = purchase_projection_by_user(raw_clicks, raw_purchases, decode)
    return with_calendar_columns(rows)


def require_decodable(raw_clicks: DataFrame, attributes: str = "dict") -> None:
    """Fail if any event has attribute text that is not in the given format."""
    unread = ATTRIBUTE_FORMATS[attributes]("attributes").isNull()
    found = raw_clicks.where(F.col("attributes").isNotNull() & unread).select("eventId", "attributes").first()
    if found is not None:
        raise ValueError(f"malformed attributes in event {found['eventId']}: {found['attributes'][:200]}")


def projection_job(
    spark: SparkSession,
    clickstream_path: str,
    purchases_path: str,
    projection_path: str,
    rule: str = "session",
    input_format: str = "parquet",
    chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS,
    attributes: str = "dict",
    strict: bool = False,
    enforce_header: bool = False,
) -> DataFrame:
    """Raw clickstream and billing files to a projection partitioned by year, month, date.

    ``rule`` is ``"session"`` (session-level attribution) or ``"user"``.
    ``input_format`` is ``"parquet"`` or ``"csv"`` (gzip CSV folders).
    ``attributes`` is ``"dict"`` (dict-style text) or ``"json"``; with
    ``strict`` an event whose text has another form stops the job before it
    writes, instead of having no attributes.  ``enforce_header`` stops it on a
    CSV file whose header names other columns or has them in another order.
    """
    if attributes not in ATTRIBUTE_FORMATS:
        raise ValueError(f"attributes must be one of {tuple(ATTRIBUTE_FORMATS)}")
    writers.require_inputs(spark, [clickstream_path, purchases_path])
    writers.require_absent(spark, [projection_path])
    clicks = readers.read_raw_clickstream(spark, clickstream_path, input_format, enforce_header)
    purchases = readers.read_raw_purchases(spark, purchases_path, input_format, enforce_header)
    if strict:
        require_decodable(clicks, attributes)
    table = build_projection(clicks, purchases, rule, chunk_seconds, attributes)
    writers.write_atomically(
        spark, projection_path, lambda loc: writers.write_partitioned(table, loc, PARTITION_COLUMNS)
    )
    return _read_stored(spark, projection_path)


def _ranked(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("campaignId"))


def top_campaigns_job(
    spark: SparkSession,
    projection_path: str,
    top_campaigns_path: str,
    n: int = config.TOP_CAMPAIGNS_LIMIT,
) -> DataFrame:
    """Stored projection to the top ``n`` campaigns, saved as Parquet and returned in rank order."""
    writers.require_inputs(spark, [projection_path])
    writers.require_absent(spark, [top_campaigns_path])
    ranking = metrics.top_campaigns(readers.scan_projection(spark, projection_path), n)
    # At most n rows: one file.
    writers.write_atomically(
        spark, top_campaigns_path, lambda loc: writers.write_parquet(ranking.coalesce(1), loc)
    )
    return _ranked(spark.read.schema(schemas.TOP_CAMPAIGNS).parquet(top_campaigns_path))


def top_channels_job(
    spark: SparkSession,
    projection_path: str,
    top_channels_path: str,
    rule: str = "ties",
) -> DataFrame:
    """Stored projection to each campaign's leading channels, saved as Parquet.

    ``rule``: ``"ties"`` (every jointly leading channel, the default),
    ``"one"`` (exactly one per campaign) or ``"unbeaten"`` (no channel of an
    equal campaign beats it; the null campaign keeps all its channels).
    """
    if rule not in CHANNEL_RULES:
        raise ValueError(f"rule must be one of {CHANNEL_RULES}")
    writers.require_inputs(spark, [projection_path])
    writers.require_absent(spark, [top_channels_path])
    stored = readers.scan_projection(spark, projection_path)
    leaders = {
        "ties": metrics.top_channels_with_ties,
        "one": metrics.top_channel,
        "unbeaten": metrics.unbeaten_channels,
    }[rule](stored)
    writers.write_atomically(spark, top_channels_path, lambda loc: writers.write_parquet(leaders, loc))
    return spark.read.schema(schemas.TOP_CHANNELS).parquet(top_channels_path)


def attribution_reports_run(
    spark: SparkSession,
    clickstream_path: str,
    purchases_path: str,
    projection_path: str,
    top_campaigns_path: str,
    top_channels_path: str,
    n: int = config.TOP_CAMPAIGNS_LIMIT,
    input_format: str = "parquet",
    **options,
) -> DataFrame:
    """One run: raw files to the projection, then top campaigns and leading channels.

    Every input and output is checked before anything is written.  Both
    metrics read the projection just written and run side by side.  Further
    ``options`` are those of :func:`projection_job`.
    Returns the top campaigns ranking.
    """
    writers.require_inputs(spark, [clickstream_path, purchases_path])
    writers.require_absent(spark, [projection_path, top_campaigns_path, top_channels_path])
    projection_job(
        spark, clickstream_path, purchases_path, projection_path, input_format=input_format, **options
    )
    with ThreadPoolExecutor(max_workers=2) as pool:
        campaigns = pool.submit(top_campaigns_job, spark, projection_path, top_campaigns_path, n)
        channels = pool.submit(top_channels_job, spark, projection_path, top_channels_path)
        channels.result()
        return campaigns.result()


def merge_day_partitions(
    spark: SparkSession,
    table_path: str,
    clickstream_path: str,
    purchases_path: str,
    arrived_since: str | None,
    input_format: str = "parquet",
) -> DataFrame:
    """Attribute newly loaded raw rows and replace only the day partitions they touch.

    The batch is every raw row whose ``arrived_at`` is at or after
    ``arrived_since``, or every row of the inputs if that is None; its projection
    is built from the batch alone.  CSV rows carry no load time, so CSV inputs
    must hold new rows only and ``arrived_since`` be None.  Day
    partitions present in the batch are overwritten with the batch's rows;
    all other stored partitions are left untouched.  Merging the same batch
    again leaves the table unchanged.
    """
    writers.require_inputs(spark, [table_path, clickstream_path, purchases_path])
    if input_format == "csv" and arrived_since is not None:
        raise ValueError("CSV rows have no arrived_at: pass new files only and arrived_since=None")
    clicks = readers.read_raw_clickstream(spark, clickstream_path, input_format)
    purchases = readers.read_raw_purchases(spark, purchases_path, input_format)
    if arrived_since is not None:
        new = F.col("arrived_at") >= F.lit(arrived_since).cast("timestamp")
        clicks, purchases = clicks.where(new), purchases.where(new)
    batch = build_projection(clicks, purchases)
    (
        batch.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(table_path)
    )
    return readers.scan_projection(spark, table_path)


def compact_projection(spark: SparkSession, projection_path: str, output_path: str) -> DataFrame:
    """Rewrite a stored projection into few large files per day with one uniform schema.

    Every stored row is kept (repeats too); the leftover ``id`` column is
    dropped and times are cut to whole seconds.  The new table appears only
    when complete and the input is left untouched.
    """
    writers.require_inputs(spark, [projection_path])
    writers.require_absent(spark, [output_path])
    stored = readers.scan_projection(spark, projection_path)
    writers.write_atomically(
        spark, output_path, lambda loc: writers.write_partitioned(stored, loc, PARTITION_COLUMNS)
    )
    return _read_stored(spark, output_path)


def ingest_clickstream(
    spark: SparkSession,
    clickstream_path: str,
    clean_path: str,
    quarantine_path: str,
    input_format: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Validate, decode and de-duplicate raw clickstream rows.

    Writes the clean events partitioned by ``event_date`` and, beside them,
    the rejected raw rows with their reason.  Returns both tables read back.
    """
    writers.require_inputs(spark, [clickstream_path])
    writers.require_absent(spark, [clean_path, quarantine_path])
    raw = readers.read_raw_clickstream(spark, clickstream_path, input_format)
    clean = quality.clean_events(raw)
    rejected = quality.quarantined_events(raw)
    # Both tables are complete before either becomes visible.
    staged_clean, staged_rejected = map(writers.staging_path, (clean_path, quarantine_path))
    writers.write_partitioned(clean, staged_clean, ["event_date"])
    writers.write_parquet(rejected, staged_rejected)
    writers.publish(spark, staged_rejected, quarantine_path)
    writers.publish(spark, staged_clean, clean_path)
    clean_schema = clean.schema
    return (
        spark.read.schema(clean_schema).parquet(clean_path),
        spark.read.parquet(quarantine_path),
    )


def upsert_purchases(
    spark: SparkSession, table_path: str | None, batch: DataFrame, output_path: str
) -> DataFrame:
    """Merge a batch of raw billing rows into a purchases table keyed by purchaseId.

    The new table version holds one current row per purchase id (see
    :func:`clickpath.operators.quality.current_purchases`).  ``table_path`` is
    the previous version written by this function (raw rows kept), or None.
    Re-applying a batch changes nothing.  Returns the current rows.
    """
    writers.require_absent(spark, [output_path])
    rows = batch.select(*schemas.RAW_PURCHASES.fieldNames())
    if table_path is not None:
        rows = spark.read.schema(schemas.RAW_PURCHASES).parquet(table_path).unionByName(rows)
    current_raw = quality.current_raw_purchases(rows)
    writers.write_atomically(spark, output_path, lambda loc: writers.write_parquet(current_raw, loc))
    return quality.current_purchases(spark.read.schema(schemas.RAW_PURCHASES).parquet(output_path))

