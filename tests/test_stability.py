"""Results that must not depend on partitions, file layout or where the work is done."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerml.operators.neighbors import knn_join
from ledgerml.plans import streams


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/prices.parquet").repartition(3).write.parquet(f"{tmp_path}/prices.parquet")
    found, want = (streams.price_stream_last_close(spark, str(d)) for d in (tmp_path, small_dir))
    assert found.count() > 0 and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_neighbour_ties_across_buckets_go_to_the_smaller_id(spark):
    train = spark.createDataFrame([(9, 0.0), (1, 4.0), (5, 8.0)], "id long, x double").withColumn("z", F.lit(0.0))
    found = knn_join(spark.createDataFrame([(100, 2.0, 0.0)], "id long, x double, z double"), train, ["x", "z"], "id", k=1, rows_per_bucket=1)
    assert found.first().neighbour_id == 1


def test_neighbours_equal_brute_force_with_an_extreme_value_and_equal_rows(spark):
    draw = random.Random(3)
    points = [(i, float(draw.randint(0, 60)), float(draw.randint(0, 5))) for i in range(300)]
    points += [(300, 1e9, 0.0), (301, None, 1.0)] + [(i, 7.0, 2.0) for i in range(302, 400)]
    asked = [(i, x, z) for i, x, z in points if i % 9 == 0] + [(1000, -1e6, 3.0)]
    schema = "id long, x double, z double"
    found = knn_join(spark.createDataFrame(asked, schema), spark.createDataFrame(points, schema), ["x", "z"], "id", 4, 16)
    want = {(q, n, d, rank) for q, x, z in asked for rank, (d, n) in enumerate(
        sorted(((x - a) ** 2 + (z - b) ** 2, i) for i, a, b in points if a is not None)[:4], 1)}
    assert {tuple(r) for r in found.collect()} == want
