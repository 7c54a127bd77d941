"""Ordered scans over each key's rows that stay balanced when one key is huge.

Sessionization and attribution need, for every event, running totals over
the same user's earlier events ("how many opens so far") and the last value
of something ("the most recent open").  The direct form is a window
``partitionBy(user).orderBy(time)``, which sends every event of a user to one
task.  That suits nearly all users, but one shared test device or bot can own
a large share of all rows.

:func:`ordered_scan` first counts the rows of every key.  Keys with no more
rows than a task should hold take the plain window.  The rows of the others
are cut into chunks by a column that never decreases along the order (a time
bucket):

1. one grouped aggregate gives a row per ``(key, chunk)`` with the chunk's
   totals, last and first values;
2. a window over that small table gives each chunk what all earlier chunks of
   its key add up to, and an equi-join attaches it to the rows;
3. a window partitioned by ``(key, chunk)`` computes running values inside
   each chunk, in parallel, and adds what was carried.

Results are exact and depend neither on the chunk width nor on the number of
rows from which a key is cut; both only bound the work of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.session import fresh_path

# Keys with more rows than this are scanned in chunks.
ROWS_PER_TASK = 2_000_000
# At most so many keys are scanned in chunks, which bounds the list of them:
# no more keys than this can each hold more than this fraction of all rows.
MOST_CHUNKED_KEYS = 50_000


def time_chunk(ts: Column | str, chunk_seconds: int) -> Column:
    """Chunk number of a timestamp: whole ``chunk_seconds`` spans since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / F.lit(int(chunk_seconds)))


def _large_keys(df: DataFrame, key: list[str], rows_per_task: int) -> DataFrame | None:
    """Keys with more rows than a task should hold, or None if there are none."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__rows"))
    total, largest = counts.agg(F.sum("__rows"), F.max("__rows")).first()
    limit = max(rows_per_task, (total or 0) // MOST_CHUNKED_KEYS)
    if (largest or 0) <= limit:
        return None
    path = fresh_path(df.sparkSession, "large-keys")
    found = counts.where(F.col("__rows") > limit).select(*key)
    found.write.parquet(path)
    return df.sparkSession.read.schema(found.schema).parquet(path)


def ordered_scan(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    chunk: Column,
    sums: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
    lasts_before: dict[str, Column] | None = None,
    firsts: dict[str, Column] | None = None,
    counted: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add running sums, last and first non-null values over each key's rows in order.

    Counting the keys is a Spark job of its own, run when this is called.

    Args:
        df: input rows.
        key: columns whose rows are scanned together (for example the user).
        order: plain columns sorted ascending (nulls first) within a key.
            Rows equal on them must be interchangeable for the outputs
            (identical copies).  Key columns must not be null.
        chunk: a column that never decreases along ``order`` within a key,
            such as :func:`time_chunk` of the leading time column.
        sums: output name -> numeric column; the output is the sum over the
            key's rows up to and including the row, nulls counting as 0.
        lasts: output name -> column; the output is the last non-null value
            over the key's rows up to and including the row.
        lasts_before: like ``lasts`` but over the rows strictly before.
        firsts: output name -> column; the output is the first non-null value
            over the key's rows up to and including the row.
        counted: rows to count instead of those of ``df``, with at least as
            many of each key; spares computing a costly ``df`` twice.
        rows_per_task: keys with more rows than this are scanned in chunks.

    Returns:
        ``df`` with one extra column per entry of ``sums``, ``lasts``,
        ``lasts_before`` and ``firsts``.
    """
    sums, firsts = sums or {}, firsts or {}
    lasts, lasts_before = lasts or {}, lasts_before or {}
    latest = {**lasts, **lasts_before}
    zero = {n: F.lit(0).cast(value_type(df, value)) for n, value in sums.items()}
    staged = df.withColumns({f"__v_{n}": v for n, v in {**sums, **latest, **firsts}.items()})

    def running(rows: DataFrame, parts: list[str], carried: bool) -> DataFrame:
        ordered = Window.partitionBy(*parts).orderBy(*order)
        upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
        before = ordered.rowsBetween(Window.unboundedPreceding, -1)

        outputs = {}
        for n in sums:
            outputs[n] = F.coalesce(F.sum(f"__v_{n}").over(upto), zero[n])
            if carried:
                outputs[n] += F.coalesce(F.col(f"__o_{n}"), zero[n])
        for n in latest:
            outputs[n] = F.last(f"__v_{n}", ignorenulls=True).over(upto if n in lasts else before)
            if carried:
                outputs[n] = F.coalesce(outputs[n], F.col(f"__o_{n}"))
        for n in firsts:
            outputs[n] = F.first(f"__v_{n}", ignorenulls=True).over(upto)
            if carried:
                outputs[n] = F.coalesce(F.col(f"__o_{n}"), outputs[n])
        return rows.withColumns(outputs).select(*df.columns, *sums, *latest, *firsts)

    large = _large_keys(df if counted is None else counted, key, rows_per_task)
    if large is None:
        return running(staged, key, carried=False)

    # The list of large keys is bounded by MOST_CHUNKED_KEYS.
    large = F.broadcast(large)
    parts = [*key, "__chunk"]
    chunked = staged.withColumn("__chunk", chunk).join(large, key, "left_semi")
    position = F.struct(*order)
    summary = chunked.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums],
        *[
            pick(f"__v_{n}", F.when(F.col(f"__v_{n}").isNotNull(), position)).alias(f"__t_{n}")
            for pick, names in ((F.max_by, latest), (F.min_by, firsts))
            for n in names
        ],
    )
    earlier = Window.partitionBy(*key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *parts,
        *[F.sum(f"__t_{n}").over(earlier).alias(f"__o_{n}") for n in sums],
        *[F.last(f"__t_{n}", ignorenulls=True).over(earlier).alias(f"__o_{n}") for n in latest],
        *[F.first(f"__t_{n}", ignorenulls=True).over(earlier).alias(f"__o_{n}") for n in firsts],
    )
    return running(staged.join(large, key, "left_anti"), key, carried=False).unionByName(
        running(chunked.join(carried, parts), parts, carried=True)
    )


def value_type(df: DataFrame, value: Column) -> str:
    """Spark SQL type name of the sum of ``value`` over ``df``."""
    return df.select(F.sum(value)).schema.fields[0].dataType.simpleString()
