import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerml.operators import merge
from ledgerml.plans import invoices, streams
from ledgerml.streaming import jobs
from tests.oracle import assert_frames_match


def _land(table, folder, start, stop, parts):
    """Write rows [start, stop) of an arrow table into ``parts`` files, in order."""
    n = stop - start
    for i in range(parts):
        a = start + i * n // parts
        b = start + (i + 1) * n // parts
        pq.write_table(table.slice(a, b - a), folder / f"part-{start:07d}-{i:03d}.parquet")


def _sorted_invoices(data_dir):
    t = pq.read_table(f"{data_dir}/invoices.parquet")
    return t.sort_by("loaded_at")


def test_clean_stream_restart_gives_batch_result(spark, tmp_path, small_dir):
    table = _sorted_invoices(small_dir)
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{small_dir}/invoices.parquet").schema
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = table.num_rows // 2
    _land(table, landing, 0, half, 3)
    jobs.clean_stream(jobs.source(spark, str(landing), schema, max_files_per_trigger=1), target, ckpt).awaitTermination()
    _land(table, landing, half, table.num_rows, 4)
    jobs.clean_stream(jobs.source(spark, str(landing), schema, max_files_per_trigger=2), target, ckpt).awaitTermination()
    got = spark.read.parquet(target).toPandas()
    want = invoices.invoice_clean(spark, small_dir).toPandas()
    assert_frames_match(got[list(want.columns)], want)


def test_running_totals_restart_and_late_rows(spark, tmp_path, small_dir):
    table = _sorted_invoices(small_dir)
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{small_dir}/invoices.parquet").schema
    out, ckpt = str(tmp_path / "monthly"), str(tmp_path / "ckpt")
    third = table.num_rows // 3
    _land(table, landing, 0, third, 2)
    jobs.monthly_revenue_stream(jobs.source(spark, str(landing), schema, max_files_per_trigger=1), out, ckpt).awaitTermination()
    _land(table, landing, third, table.num_rows, 3)
    jobs.monthly_revenue_stream(jobs.source(spark, str(landing), schema, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = jobs.read_totals(spark, out, "year_month string, revenue double, invoices bigint, __batch long")
    want = invoices.invoice_clean(spark, small_dir).groupBy("year_month").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("invoices"))
    assert_frames_match(got.toPandas(), want.toPandas(), rel=1e-9, abs_=1e-6)


def test_registered_stream_jobs_match_batch(spark, small_dir):
    clean = invoices.invoice_clean(spark, small_dir)
    want = clean.groupBy("customer").agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("invoices"),
                                         F.sum("amount").alias("revenue"))
    assert_frames_match(streams.customer_running_totals_stream(spark, small_dir).toPandas(), want.toPandas(),
                        rel=1e-9, abs_=1e-6)
    prices = spark.read.parquet(f"{small_dir}/prices.parquet").where(F.col("close").isNotNull())
    last = prices.groupBy("symbol").agg(F.max(F.struct("trade_date", "close")).alias("m")).select(
        "symbol", "m.trade_date", "m.close")
    assert_frames_match(streams.price_stream_last_close(spark, small_dir).toPandas(), last.toPandas())


def test_upsert_is_idempotent_and_order_free(spark, tmp_path, small_dir):
    clean = invoices.invoice_clean(spark, small_dir).select("invoice_id", "ts", "customer", "amount", "loaded_at") \
        .where(F.col("invoice_id") != "nan")
    a = clean.where(F.col("loaded_at") < "2021-01-01")
    b = clean.where(F.col("loaded_at") >= "2021-01-01")
    order = streams.INVOICE_LATEST_ORDER
    r1, r2 = str(tmp_path / "one"), str(tmp_path / "two")
    merge.upsert(clean, r1, ["invoice_id"], order)
    merge.upsert(b, r2, ["invoice_id"], order)
    merge.upsert(a, r2, ["invoice_id"], order)
    merge.upsert(a, r2, ["invoice_id"], order)
    one = merge.read_table(spark, r1, clean.schema).toPandas()
    two = merge.read_table(spark, r2, clean.schema).toPandas()
    assert_frames_match(one, two)
    assert len(one) == clean.select("invoice_id").distinct().count()


def test_stream_jobs_match_duckdb_queries(spark, mid_dir):
    from tests.oracle import assert_matches_sql
    for job, sql in [(streams.invoice_stream_clean, streams.INVOICE_STREAM_CLEAN_SQL),
                     (streams.invoice_stream_monthly_revenue, streams.INVOICE_STREAM_MONTHLY_REVENUE_SQL),
                     (streams.price_stream_last_close, streams.PRICE_STREAM_LAST_CLOSE_SQL),
                     (streams.invoice_latest, streams.INVOICE_LATEST_SQL)]:
        assert_matches_sql(job(spark, mid_dir), sql, mid_dir, rel=1e-9, abs_=1e-6)


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = spark.range(1000).selectExpr("id", "1 as v", "'a' as s")
    merge.upsert(rows, root, ["id"], ["v"], buckets=16)
    merge.upsert(rows.where("id = 7").selectExpr("id", "2 as v", "'b' as s"), root, ["id"], ["v"], version=1, buckets=99)
    merge.upsert(rows.where("id = 7").selectExpr("id", "2 as v", "'b' as s"), root, ["id"], ["v"], version=1)
    assert len(list((tmp_path / "table").glob("version=*0/data/__bucket=*"))) == 16
    assert len(list((tmp_path / "table").glob("version=*1/data/__bucket=*"))) == 1
    merge.upsert(rows.limit(0), root, ["id"], ["v"])
    found = {r.id: (r.v, r.s) for r in merge.read_table(spark, root, rows.schema).collect()}
    assert found == {i: (2, "b") if i == 7 else (1, "a") for i in range(1000)}


def test_upsert_into_a_table_without_rows(spark, tmp_path):
    root, rows = str(tmp_path / "table"), spark.range(5).selectExpr("id", "1 as v")
    assert merge.upsert(rows.limit(0), root, ["id"], ["v"]) == 0 and merge.read_table(spark, root, rows.schema).count() == 0
    assert merge.upsert(rows, root, ["id"], ["v"]) == 1 and merge.read_table(spark, root, rows.schema).count() == 5
