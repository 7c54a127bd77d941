"""Sketch-based approximate reports: campaign overlap by MinHash.

A campaign's reached users are summarised by a MinHash signature: for each
of ``num_hashes`` seeded hash functions, the minimum hash over its users.
Signatures are computed with grouped ``min`` aggregates, which Spark
pre-aggregates per task, so a campaign with a huge audience costs one
signature per task.  Candidate pairs come from locality-sensitive banding
(an equi-join on band hashes), and the Jaccard similarity of a pair is
estimated as the share of equal signature positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.reports import used_opens
from clickpath.session import work_dir


def minhash_signatures(members: DataFrame, key: str, item: str, num_hashes: int = 512) -> DataFrame:
    """One row per ``key`` with ``sig``: the array of per-hash minima over its distinct ``item`` values."""
    hashes = [F.xxhash64(F.lit(seed), F.col(item)) for seed in range(num_hashes)]
    pairs = members.select(key, item).distinct()
    mins = pairs.groupBy(key).agg(*[F.min(h).alias(f"h{i}") for i, h in enumerate(hashes)])
    return mins.select(key, F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def similar_pairs(
    signatures: DataFrame, key: str, size: int, rows_per_band: int = 2, min_estimate: float = 0.225
) -> DataFrame:
    """Pairs of keys whose estimated Jaccard similarity is at least ``min_estimate``.

    ``size`` is the signature length.  Columns: ``{key}_a``, ``{key}_b``
    (a < b as text) and ``jaccard``.
    """
    bands = size // rows_per_band
    banded = signatures.select(
        key,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    a, b = banded.alias("a"), banded.alias("b")
    # Candidates are found on band hashes alone; signatures are attached only
    # to the distinct candidate pairs.
    candidates = (
        a.join(
            b,
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col(f"a.{key}") < F.col(f"b.{key}")),
        )
        .select(F.col(f"a.{key}").alias(f"{key}_a"), F.col(f"b.{key}").alias(f"{key}_b"))
        .distinct()
    )
    sig_a = signatures.select(F.col(key).alias(f"{key}_a"), F.col("sig").alias("sig_a"))
    sig_b = signatures.select(F.col(key).alias(f"{key}_b"), F.col("sig").alias("sig_b"))
    with_sigs = candidates.join(sig_a, f"{key}_a").join(sig_b, f"{key}_b")
    equal = F.aggregate(
        F.zip_with("sig_a", "sig_b", lambda x, y: F.when(x == y, 1).otherwise(0)),
        F.lit(0),
        lambda acc, v: acc + v,
    )
    return with_sigs.select(
        f"{key}_a", f"{key}_b", (equal / F.lit(float(size))).alias("jaccard")
    ).where(F.col("jaccard") >= min_estimate)


def approx_campaign_overlap(raw_clicks: DataFrame, num_hashes: int = 512) -> DataFrame:
    """Campaign pairs whose reached-user sets overlap strongly (estimated Jaccard).

    Every pair with Jaccard of at least 0.3 is found with overwhelming
    probability; pairs under 0.15 are excluded (the estimate's standard error
    with 512 hashes is about 0.02).
    """
    opens = used_opens(raw_clicks).where(F.col("campaignId").isNotNull())
    work_dir(raw_clicks.sparkSession)
    # One row per campaign: computed once and kept in the checkpoint folder,
    # since candidate search and scoring both read it.
    signatures = minhash_signatures(opens, "campaignId", "userId", num_hashes).checkpoint()
    pairs = similar_pairs(signatures, "campaignId", num_hashes)
    return pairs.select(
        F.col("campaignId_a").alias("campaign_a"),
        F.col("campaignId_b").alias("campaign_b"),
        "jaccard",
    )
