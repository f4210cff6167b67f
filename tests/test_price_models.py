from pyspark.sql import functions as F

from ledgerml.plans import price_models, prices


def test_price_jobs_laws(spark, mid_dir):
    fc = price_models.price_recursive_forecast(spark, mid_dir)
    bounds = prices.load_series(spark, mid_dir).groupBy("symbol").agg(F.min("close").alias("lo"),
                                                                       F.max("close").alias("hi"))
    rows = fc.join(bounds, "symbol").collect()
    per = {}
    for r in rows:
        per.setdefault(r.symbol, []).append(r)
        assert r.lo - 1e-9 <= r.yhat <= r.hi + 1e-9
    assert per and all(sorted(x.step for x in v) == list(range(1, 11)) for v in per.values())
    val = price_models.price_forecast(spark, mid_dir).collect()
    assert val and all(r.mse >= 0 and r.n_validation >= 1 for r in val)
