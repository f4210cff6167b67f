"""Bounded samples per class."""

from pyspark.sql import functions as F

from ledgerml.llm.samples import per_class_sample


def test_sample_is_full_and_the_same_for_any_partitioning(spark):
    label = F.when(F.col("doc_id") % 100 == 0, "rare").when(F.col("doc_id") % 7 == 0, None).otherwise("common")
    rows = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn("kind", label)
    found = per_class_sample(rows.repartition(40), "kind", 1_000)
    assert {r["kind"]: r["count"] for r in found.groupBy("kind").count().collect()} == {"rare": 600, "common": 1_000}
    again = per_class_sample(rows.repartition(3), "kind", 1_000)
    assert {r["doc_id"] for r in found.collect()} == {r["doc_id"] for r in again.collect()}


def test_sample_of_one_repeated_id_and_of_nothing(spark):
    rows = spark.createDataFrame([(None, 1)] * 30 + [(5, 0)] * 2, "doc_id long, y int")
    assert per_class_sample(rows, "y", 4).groupBy("y").count().count() == 2
    assert per_class_sample(rows.limit(0), "y", 4).count() == 0
