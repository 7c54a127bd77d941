"""Mix document sources to target weights by repeating and thinning documents.

The size of a document is its number of words.  Sources, in code-point order
with the null source last, weigh 5, 2, 1, 5, 2, 1, ...; together they are to
fill as many words as the corpus has.  A source is never asked for more than
``max_repeats`` times its own words: what it cannot give is shared again among
the others by weight.

A source whose target is ``rate`` times its size emits every document
``floor(rate)`` times, plus one more copy with a probability equal to the
fraction.  The draw behind that copy is seeded by the document id, so reruns
agree.  Draws are compared with the size-weighted distribution of all draws of
the source, which keeps the words taken near the target even where a few long
documents hold most of a source.

Everything is DataFrame expressions.  A source that holds most rows is summed
before it is shuffled, and the plan joined to the documents has one row per
source.

Defined results: a null or empty text has size 0; a source without words has
target 0 and emits nothing beyond what a rate of 0 gives; repeated rows are
documents of their own; an empty table gives an empty mix; other columns,
whatever their names, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.staging import documents, stored

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
DRAWS = 2048


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id.cast("string")), F.lit(DRAWS)).cast("int")


def source_plan(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source: its size, target, whole copies and the draws that earn one more.

    ``sized`` has ``source``, ``draw`` and ``size``.
    """
    drawn = sized.groupBy("source", "draw").agg(F.sum("size").alias("words"))
    drawn = stored(drawn, "mix-draws")
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(
        F.array(*map(F.lit, map(float, weights))),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    # Sources fill up in order of the room they have per unit of weight.  The
    # level that the remaining ones reach rises until the first one that is
    # not full, and falls behind it, so its maximum is the final level.
    targets = (
        drawn.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (
                F.sum("source_size").over(everything)
                - F.coalesce(F.sum("most").over(before), F.lit(0.0))
            )
            / (
                F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
            ),
        )
        .withColumn(
            "target", F.least("most", F.col("weight") * F.max("level").over(everything))
        )
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .select(
            "source",
            "source_size",
            "target",
            F.floor("rate").cast("int").alias("copies"),
            ((F.col("rate") - F.floor("rate")) * F.col("source_size")).alias("extra_words"),
        )
    )
    so_far = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("words").over(so_far) - F.col("words") / 2
    reached = drawn.select("source", "draw", middle.alias("middle"))
    return (
        targets.alias("t")
        .join(reached.alias("r"), F.col("t.source").eqNullSafe(F.col("r.source")), "left")
        .groupBy("t.source", "source_size", "target", "copies")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("middle") < F.col("extra_words"), F.col("draw"))), F.lit(-1)
            ).alias("last_draw")
        )
    )


def plan_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc`` (the whole row as a struct), ``size``, ``source_size``,
    ``target`` and ``copies``.
    """
    sized = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        docs["source"].alias("source"),
        _draw(docs["doc_id"], seed).alias("draw"),
        word_count(docs["text"]).alias("size"),
    )
    plan = stored(source_plan(sized, weights, max_repeats), "mix-plan")
    return sized.join(plan, sized["source"].eqNullSafe(plan["source"]), "left").select(
        "doc",
        "size",
        "source_size",
        "target",
        (plan["copies"] + (F.col("draw") <= F.col("last_draw")).cast("int")).alias("copies"),
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    return (
        plan_copies(docs, **settings)
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc.*")
    )


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    return plan_copies(docs).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
