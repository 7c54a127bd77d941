"""Decoding and amounts at sizes that real logs reach now and then."""

from pyspark.sql import functions as F

from clickpath.functions.attributes import decode_attributes
from clickpath.functions.money import exact_sum
from clickpath.sources.writers import staging_path


def test_a_text_with_very_many_pairs_decodes(spark):
    text = "{" + ",".join(f"'k{i % 60000}': {i}" for i in range(100_000)) + "}"
    rows = spark.createDataFrame([(text,)], "attributes string")
    decoded = rows.select(decode_attributes("attributes").alias("m"))
    found = decoded.select(F.size("m"), F.col("m")["k0"], F.col("m")["k59999"]).first()
    assert tuple(found) == (60_000, "60000", "59999")


def test_very_large_amounts_are_summed(spark):
    rows = spark.createDataFrame([(1e15,), (0.25,), (None,)], "cost double")
    assert rows.select(exact_sum("cost")).first()[0] == 1e15 + 0.25


def test_staging_stays_beside_a_relative_target():
    assert staging_path("projection").startswith(".projection.staging-")
    assert staging_path("/projection").startswith("/.projection.staging-")
    assert staging_path("out/projection/").startswith("out/.projection.staging-")
