"""Customer-level metrics over the canonical invoice table.

All of them start from one aggregate per customer (last invoice time, row
count, revenue). Partial aggregation runs before the shuffle, so a customer
holding a large share of the rows costs one small partial row per task.
The aggregate is checkpointed once and both the per-customer values and the
global latest invoice time are read from it, so the invoice table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.functions.dates import calendar_features, elapsed_days
from ledgerml.functions.strings import spelling_key
from ledgerml.operators.joins import join_lookup
from ledgerml.operators.ranking import rank_rows
from ledgerml.session import materialize


def customer_activity(clean: DataFrame, customer: str = "customer", ts: str = "ts",
                      amount: str = "amount") -> DataFrame:
    """One row per customer: ``last_ts``, ``frequency`` (rows), ``monetary`` (sum)."""
    return clean.groupBy(F.col(customer).alias("customer")).agg(
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(amount).alias("monetary"),
    )


def _with_latest(activity: DataFrame) -> DataFrame:
    """Attach the largest invoice time of all customers as a scalar."""
    latest = activity.select(F.max("last_ts")).scalar()
    return activity.withColumn("latest_ts", latest)


def rfm(clean: DataFrame, snapshot=None, activity: DataFrame | None = None) -> DataFrame:
    """Recency, frequency, monetary per customer.

    recency = whole days from the customer's last invoice to ``snapshot``
    (default: largest ts + 1 day, so at least 1); frequency counts rows, not
    distinct invoice numbers; monetary is the sum of amounts.
    """
    act = activity if activity is not None else materialize(customer_activity(clean))
    if snapshot is None:
        act = _with_latest(act).withColumn("snapshot", F.col("latest_ts") + F.make_dt_interval(days=F.lit(1)))
    else:
        act = act.withColumn("snapshot", F.lit(snapshot).cast("timestamp_ntz"))
    return act.select(
        "customer",
        elapsed_days(F.col("snapshot"), F.col("last_ts")).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def rfm_as_of(clean: DataFrame, days_window: int = 90) -> DataFrame:
    """``rfm`` of the invoices up to ``days_window`` days before the latest, as a churn model may see them."""
    latest = clean.select(F.max("ts")).scalar()
    return rfm(clean.where(F.col("ts") <= latest - F.make_dt_interval(days=F.lit(days_window))))


def merge_names(clean: DataFrame) -> DataFrame:
    """``(customer, merged_customer, frequency)``: names that differ only in case, white space or
    Unicode composition share the most frequent one (ties: the first by code point)."""
    names = clean.groupBy("customer").agg(F.count(F.lit(1)).alias("frequency"))
    names = materialize(names.withColumn("__key", spelling_key("customer")))
    best = names.groupBy("__key").agg(F.min(F.struct(-F.col("frequency"), F.col("customer"))).alias("__best"))
    return names.join(best, "__key").select("customer", F.col("__best.customer").alias("merged_customer"), "frequency")


def churn_labels(clean: DataFrame, days_window: int = 90, activity: DataFrame | None = None) -> DataFrame:
    """churn = 1 when the customer has no invoice strictly after (largest ts - days_window)."""
    act = _with_latest(activity if activity is not None else materialize(customer_activity(clean)))
    cutoff = F.col("latest_ts") - F.make_dt_interval(days=F.lit(days_window))
    return act.select("customer", (F.col("last_ts") <= cutoff).cast("int").alias("churn"))


def customer_lapse(clean: DataFrame, days_window: int = 90) -> DataFrame:
    """RFM and churn flag per customer, from a single customer aggregate."""
    act = _with_latest(materialize(customer_activity(clean)))
    cutoff = F.col("latest_ts") - F.make_dt_interval(days=F.lit(days_window))
    snapshot = F.col("latest_ts") + F.make_dt_interval(days=F.lit(1))
    return act.select(
        "customer",
        elapsed_days(snapshot, F.col("last_ts")).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        (F.col("last_ts") <= cutoff).cast("int").alias("churn"),
    )


def group_stats(df: DataFrame, key: str = "customer", value: str = "amount",
                mean_name: str = "cust_mean", count_name: str = "cust_count") -> DataFrame:
    """Each key's mean and row count of ``value`` (checkpointed: one row per key)."""
    return materialize(df.groupBy(key).agg(F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name)))


def attach_group_stats(df: DataFrame, key: str = "customer", value: str = "amount",
                       mean_name: str = "cust_mean", count_name: str = "cust_count",
                       stats: DataFrame | None = None) -> DataFrame:
    """Left-join each key's mean and row count of ``value`` back onto the rows."""
    stats = stats if stats is not None else group_stats(df, key, value, mean_name, count_name)
    return join_lookup(df, stats, on=key, how="left")


def ratio_to_group_mean(clean: DataFrame, key: str = "customer", value: str = "amount",
                        epsilon: float = 1e-6, stats: DataFrame | None = None) -> DataFrame:
    """``value / (group mean + epsilon)``; null when that denominator is exactly 0."""
    with_stats = attach_group_stats(clean, key, value, stats=stats)
    denom = F.col("cust_mean") + F.lit(epsilon)
    return with_stats.withColumn("ratio", F.when(denom != 0, F.col(value) / denom))


def fit_customer_lookup(rows: DataFrame) -> DataFrame:
    """Each customer's mean amount, row count and 0-based position in code-point order."""
    stats = rows.groupBy("customer").agg(F.avg("amount").alias("cust_avg"), F.count(F.lit(1)).alias("cust_count"))
    return materialize(rank_rows(stats, ["customer"], name="customer_enc"))


def apply_customer_lookup(clean: DataFrame, lookup: DataFrame, unseen: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Regression features of each invoice; customers missing in ``lookup`` get 0, 0 and the code ``unseen``."""
    coded = join_lookup(clean, lookup, on="customer", how="left")
    return coded.select(
        "invoice_id", "ts", "customer", "amount", *keep,
        F.coalesce(F.col("cust_avg"), F.lit(0.0)).alias("cust_avg"),
        F.coalesce(F.col("cust_count"), F.lit(0)).cast("long").alias("cust_count"),
        *calendar_features("ts"),
        F.coalesce(F.col("customer_enc"), F.lit(unseen)).cast("int").alias("customer_enc"),
    )


def invoice_features(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-invoice regression features and the customer encoder.

    Features: cust_avg, cust_count (the row's own amount included), month,
    dayofweek (Monday 0), is_month_start, is_month_end, customer_enc. The
    customer statistics and codes form one lookup table (one aggregate, one
    distributed rank over customers) joined once onto the invoices.
    Returns ``(features, encoder)`` where the encoder maps customer to code.
    """
    lookup = fit_customer_lookup(clean)
    return apply_customer_lookup(clean, lookup), lookup.select("customer", F.col("customer_enc").cast("int"))
