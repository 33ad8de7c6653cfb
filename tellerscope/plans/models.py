"""Learned reports: rejection risk, volume anomalies and cash-in forecasts.

* **Rejection risk**: accounts reviewed on the monthly sheet are labelled
  rejected or not; a logistic regression (Spark ML) learns from per-account
  transaction behaviour before the first review and scores every account,
  reviewed or not.
* **Volume anomalies**: each daily series (the operator's and every
  competitor's) is compared with its own trailing four weeks; days far from
  that normal pattern are flagged.
* **Cash-in forecast**: each machine's expected daily cash in for the coming
  weeks, from its weekday profile over the last eight weeks, added to the
  cash taken in since its last collection to plan the next one.

All features and profiles are distributed aggregates and windows over small
per-day tables; model fitting runs in Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.functions import ntz_literal
from tellerscope.operators import once_per_tx
from tellerscope.plans.reconciliation import machine_daily_cash
from tellerscope.plans.review import clean_review_sheet
from tellerscope.plans.volume import competitor_daily_volume, internal_daily_volume
from tellerscope.sources import Tables

DEFAULT_AS_OF = dt.date(2021, 3, 31)
SPLIT_SEED = 20210331
TEST_FRACTION = 0.25
# L2 penalty on standardised features: strong enough that, without real
# signal, scores stay near the base rate instead of fitting noise.
REGULARISATION = 0.3

FEATURES = (
    "transactions", "total_cash", "mean_cash", "max_cash", "buy_share", "sell_share", "withdraw_share",
    "wallets", "machines", "active_days", "night_share", "unverified",
)


# ---------------------------------------------------------------- rejection risk


def before_first_review(transactions: DataFrame, accounts: DataFrame, review_log: DataFrame) -> DataFrame:
    """Transactions made before the day of their account's first review; all of those of unreviewed accounts."""
    first = (
        clean_review_sheet(review_log)
        .groupBy(F.col("public_id_clean").alias("public_id"))
        .agg(F.min("review_date").cast("timestamp_ntz").alias("_reviewed"))
        .join(accounts.select("public_id", "account_id"), "public_id")
        .groupBy("account_id")
        .agg(F.min("_reviewed").alias("_reviewed"))
    )
    return (
        transactions.join(first, "account_id", "left")
        .where(F.col("_reviewed").isNull() | (F.col("server_time") < F.col("_reviewed")))
        .drop("_reviewed")
    )


def account_features(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per-account transaction behaviour; accounts without transactions get zeros.

    Wallets, machines and active days are approximate counts, so each task
    sums its rows before the shuffle.
    """
    kind = F.col("tx_type")
    per_account = (
        once_per_tx(transactions.select("tx_id", "account_id", "tx_type", "cash", "wallet", "machine_id", "server_time"))
        .groupBy("account_id")
        .agg(
            F.count("*").cast("double").alias("transactions"),
            F.coalesce(F.sum("cash"), F.lit(0)).cast("double").alias("total_cash"),
            F.coalesce(F.avg(F.col("cash").cast("double")), F.lit(0.0)).alias("mean_cash"),
            F.coalesce(F.max("cash"), F.lit(0)).cast("double").alias("max_cash"),
            F.avg((kind == 0).cast("double")).alias("buy_share"),
            F.avg((kind == 1).cast("double")).alias("sell_share"),
            F.avg((kind == 2).cast("double")).alias("withdraw_share"),
            F.approx_count_distinct("wallet").cast("double").alias("wallets"),
            F.approx_count_distinct("machine_id").cast("double").alias("machines"),
            F.approx_count_distinct(F.to_date("server_time")).cast("double").alias("active_days"),
            F.avg((F.hour("server_time") < 6).cast("double")).alias("night_share"),
        )
    )
    base = accounts.select("account_id", "public_id", F.col("enhanced").isNull().cast("double").alias("unverified"))
    return base.join(per_account, "account_id", "left").na.fill(0.0, [c for c in FEATURES if c != "unverified"])


def review_labels(review_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """One label per reviewed account: rejected in any review or not."""
    return (
        clean_review_sheet(review_log)
        .groupBy(F.col("public_id_clean").alias("public_id"))
        .agg(F.max(F.col("rejected").cast("double")).alias("label"))
        .join(accounts.select("public_id", "account_id"), "public_id")
        .select("account_id", "label")
    )


def holdout_split(key: str = "account_id", seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION):
    """'test' for a hashed, seeded ``test_fraction`` of labelled rows, 'train' for the rest, null when unlabelled."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(100))
    return (
        F.when(F.col("label").isNull(), F.lit(None))
        .when(bucket < int(test_fraction * 100), F.lit("test"))
        .otherwise(F.lit("train"))
    )


def fit_and_score(labelled: DataFrame, features=FEATURES) -> DataFrame:
    """Fit a standardised logistic regression on the 'train' rows and score every row.

    ``labelled`` has the feature columns, ``label`` (1.0, 0.0 or null) and
    ``split``; ``risk_score`` is the fitted probability of label 1, or null if
    there is no row to learn from.
    """
    if labelled.where(F.col("split") == "train").isEmpty():
        return labelled.withColumn("risk_score", F.lit(None).cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=REGULARISATION),
        ]
    )
    model = pipeline.fit(labelled.where(F.col("split") == "train"))
    return model.transform(labelled).withColumn("risk_score", vector_to_array("probability")[1]).drop(
        "_raw", "_features", "rawPrediction", "probability", "prediction"
    )


def rejection_risk_model(review_log: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Score every account with a logistic regression fitted on the reviewed accounts.

    A hashed, seeded split holds out a quarter of the reviewed accounts
    (``split = 'test'``) so the score can be judged on accounts the model
    did not see.
    """
    columns = ["tx_id", "account_id", "tx_type", "cash", "wallet", "machine_id", "server_time"]
    features = account_features(accounts, before_first_review(transactions.select(columns), accounts, review_log))
    labelled = features.join(review_labels(review_log, accounts), "account_id", "left").withColumn(
        "split", holdout_split()
    )
    return fit_and_score(labelled).select(
        "account_id",
        "public_id",
        F.col("label").isNotNull().alias("reviewed"),
        (F.col("label") == 1.0).alias("rejected"),
        "split",
        "risk_score",
        *FEATURES,
    )


# ---------------------------------------------------------------- volume anomalies


def daily_volume_anomalies(
    internal: DataFrame, competitors: DataFrame, history_days: int = 28, threshold: float = 3.0, min_history: int = 14
) -> DataFrame:
    """Flag days whose volume is ``threshold`` standard deviations from the trailing normal.

    The normal pattern of a day is the mean and standard deviation of the
    same series over the ``history_days`` days before it; days with fewer
    than ``min_history`` earlier days are scored but never flagged.
    """
    series = internal.select(F.lit("internal").alias("source"), "day", "amount").unionByName(
        competitors.select("source", "day", "amount")
    ).withColumn("_x", F.col("amount").cast("double"))
    w = Window.partitionBy("source").orderBy(F.unix_date("day")).rangeBetween(-history_days, -1)
    scored = (
        series.withColumn("expected", F.avg("_x").over(w))
        .withColumn("spread", F.stddev_samp("_x").over(w))
        .withColumn("history", F.count("_x").over(w))
    )
    z = F.try_divide(F.col("_x") - F.col("expected"), F.col("spread"))
    return scored.select(
        "source", "day", "amount", "expected", "spread",
        z.alias("z_score"),
        ((F.col("history") >= min_history) & (F.abs(z) >= threshold)).alias("is_anomaly"),
    ).withColumn("is_anomaly", F.coalesce(F.col("is_anomaly"), F.lit(False)))


# ---------------------------------------------------------------- cash-in forecast


def machine_volume_forecast(
    transactions: DataFrame,
    cash_collections: DataFrame,
    machines: DataFrame,
    as_of: dt.date,
    horizon_days: int = 14,
    history_weeks: int = 8,
) -> DataFrame:
    """Expected daily cash in per machine for ``horizon_days`` after ``as_of``.

    The forecast for a day is the machine's mean cash in on that weekday over
    the ``history_weeks`` weeks up to ``as_of`` (missing days count as zero).
    ``projected_since_collection`` adds the forecasts up to that day to the
    cash taken in since the machine's last collection on or before ``as_of``.
    """
    first = as_of - dt.timedelta(days=7 * history_weeks - 1)
    daily = machine_daily_cash(
        transactions.where(
            (F.col("server_time") >= ntz_literal(first))
            & (F.col("server_time") < ntz_literal(as_of + dt.timedelta(days=1)))
        ),
        machines,
    ).select("machine_id", "day", "cash_in")
    active = daily.select("machine_id").distinct()
    grid = active.select(
        "machine_id", F.explode(F.sequence(F.lit(first), F.lit(as_of), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    filled = grid.join(daily, ["machine_id", "day"], "left").withColumn(
        "cash_in", F.coalesce(F.col("cash_in"), F.lit(0)).cast("double")
    )
    profile = filled.groupBy("machine_id", F.dayofweek("day").alias("_dow")).agg(F.avg("cash_in").alias("forecast_cash_in"))

    future = active.select(
        "machine_id",
        F.explode(
            F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon_days)), F.expr("INTERVAL 1 DAY"))
        ).alias("day"),
    ).withColumn("_dow", F.dayofweek("day"))
    forecast = future.join(profile, ["machine_id", "_dow"], "left").withColumn(
        "forecast_cash_in", F.coalesce(F.col("forecast_cash_in"), F.lit(0.0))
    )

    cutoff = ntz_literal(as_of + dt.timedelta(days=1))
    last_collection = (
        cash_collections.where(F.col("time") < cutoff).groupBy("machine_id").agg(F.max("time").alias("last_collection"))
    )
    # Few buys are later than the last collection; only those are de-duplicated.
    waiting = (
        transactions.where((F.col("tx_type") == 0) & (F.col("status") == 1) & (F.col("server_time") < cutoff))
        .join(last_collection, "machine_id", "left")
        .where(F.col("last_collection").isNull() | (F.col("server_time") > F.col("last_collection")))
        .select("tx_id", "machine_id", "cash")
    )
    since = once_per_tx(waiting).groupBy("machine_id").agg(F.sum("cash").cast("double").alias("_since"))
    running = Window.partitionBy("machine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        forecast.join(last_collection, "machine_id", "left")
        .join(since, "machine_id", "left")
        .join(machines.select("machine_id", "machine_number"), "machine_id", "left")
        .select(
            "machine_id", "machine_number", "day", "forecast_cash_in", "last_collection",
            F.coalesce(F.col("_since"), F.lit(0.0)).alias("cash_since_collection"),
            (F.coalesce(F.col("_since"), F.lit(0.0)) + F.sum("forecast_cash_in").over(running)).alias(
                "projected_since_collection"
            ),
        )
    )


# ---------------------------------------------------------------- jobs


def rejection_risk_model_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rejection_risk_model(t.review_log, t.accounts, t.transactions)


def daily_volume_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_volume_anomalies(
        internal_daily_volume(t.transactions, DEFAULT_AS_OF), competitor_daily_volume(t.competitor_exports)
    )


def machine_volume_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return machine_volume_forecast(t.transactions, t.cash_collections, t.machines, DEFAULT_AS_OF)
