import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.count() > 0, name
        assert name == "encoding" or docs.columns == columns, name
    assert docs.where("n_tokens <> size(token_ids)").isEmpty()


def test_stages_take_an_empty_table(spark, small_dir):
    empty = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0, name
