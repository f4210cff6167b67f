import numpy as np

from ledgerml.operators import joins


def test_rows_of_a_frequent_customer_are_not_sorted_to_find_their_mean(spark):
    rows = spark.range(1000).selectExpr("if(id % 10 = 0, id, -1) AS customer", "id AS amount")
    means = rows.groupBy("customer").avg("amount")
    joined = joins.join_lookup(rows, means, "customer", max_broadcast_bytes=0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert joined.count() == 1000 and joined.where("customer = -1").select("avg(amount)").distinct().count() == 1
