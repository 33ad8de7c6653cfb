import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tellerscope.plans import ingest, models
from tellerscope.sources import Tables
from tellerscope.sources.sinks import read_back
from tests.compare import assert_same


def test_ingest_matches_reference_sql(spark, root, duck):
    assert_same(ingest.ingest_transactions_job(spark, root), duck, ingest.INGEST_TRANSACTIONS_SQL)


def test_ingest_writes_curated_and_quarantine(spark, root, tmp_path):
    checked = ingest.ingest_transactions_job(spark, root)
    ingest.write_ingested(checked, str(tmp_path))
    written = read_back(spark, str(tmp_path))
    curated, quarantine = written.where("quality = 'curated'"), written.where("quality = 'quarantine'")
    assert curated.count() + quarantine.count() == checked.count()
    assert curated.where(F.size("issues") > 0).count() == 0
    assert quarantine.where(F.size("issues") == 0).count() == 0


def test_risk_model_learns_a_planted_signal(spark):
    import random

    rng = random.Random(3)
    rows = []
    for i in range(600):
        label = float(i % 2)
        # Made-up accounts for the test: rejected ones move more cash at night.
        values = {f: rng.random() for f in models.FEATURES}
        values["total_cash"] += 2.0 * label
        values["night_share"] += 1.0 * label
        rows.append((i, label, *[values[f] for f in models.FEATURES]))
    labelled = spark.createDataFrame(rows, ["account_id", "label", *models.FEATURES]).withColumn(
        "split", models.holdout_split())
    scored = models.fit_and_score(labelled).where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        scored.select("label", F.col("risk_score").alias("rawPrediction")))
    assert auc > 0.9


def test_risk_model_on_the_tables_is_no_worse_than_the_base_rate(spark, root):
    scored = models.rejection_risk_model_job(spark, root)
    t = Tables(spark, root)
    assert scored.count() == t.accounts.count()
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    train_rate = scored.where(F.col("split") == "train").agg(F.avg(F.col("rejected").cast("double"))).first()[0]
    test = scored.where(F.col("split") == "test").select(F.col("rejected").cast("double").alias("y"), "risk_score")
    eps = 1e-9

    def log_loss(p):
        return F.avg(-(F.col("y") * F.log(p + eps) + (1 - F.col("y")) * F.log(1 - p + eps)))

    model_loss, base_loss = test.agg(log_loss(F.col("risk_score")), log_loss(F.lit(train_rate))).first()
    assert model_loss <= base_loss + 0.05


def test_anomalies_flag_a_spike(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    # Made-up series for the test: a flat week pattern with one spike on day 35.
    amounts = [10 + (i % 7) for i in range(40)]
    amounts[35] = 500
    internal = spark.createDataFrame(list(zip(days, amounts)), "day date, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(30,8)"))
    competitors = spark.createDataFrame([], "source string, day date, amount decimal(30,8)")
    flagged = [r["day"] for r in models.daily_volume_anomalies(internal, competitors).where("is_anomaly").collect()]
    assert flagged == [days[35]]


def test_forecast_beats_predicting_nothing(spark, root):
    t = Tables(spark, root)
    cut = dt.date(2021, 3, 14)
    forecast = models.machine_volume_forecast(t.transactions, t.cash_collections, t.machines, cut, horizon_days=14)
    actual = (
        t.transactions.where((F.col("tx_type") == 0) & (F.col("status") == 1))
        .dropDuplicates(["tx_id"])
        .groupBy("machine_id", F.to_date("server_time").alias("day"))
        .agg(F.sum("cash").cast("double").alias("actual"))
    )
    joined = forecast.join(actual, ["machine_id", "day"], "left").fillna(0.0, ["actual"])
    err = joined.agg(F.sum(F.abs(F.col("forecast_cash_in") - F.col("actual"))).alias("e"),
                     F.sum(F.abs(F.col("actual"))).alias("zero")).collect()[0]
    assert err["e"] < err["zero"]


def test_risk_features_end_at_the_first_review(spark):
    """Reviews and transactions made up for the test: account 1 is reviewed on 5 and 9 January, account 2 never."""
    accounts = spark.createDataFrame([(1, "A"), (2, "B")], "account_id long, public_id string")
    sheet = [("s", day, "a", "Yes", "", "", "", "") for day in ("01/09/2021", "01/05/2021")]
    reviews = spark.createDataFrame(
        sheet, "sheet string, review_date string, public_id string, rejected string, reason string, department string, "
        "month_amount string, life_amount string")
    times = [(k, account, dt.datetime(2021, 1, day, 12)) for k, (account, day) in enumerate([(1, 4), (1, 5), (1, 8), (2, 4), (2, 20)])]
    transactions = spark.createDataFrame(times, "tx_id long, account_id long, server_time timestamp_ntz")
    kept = models.before_first_review(transactions, accounts, reviews)
    assert sorted(r["tx_id"] for r in kept.collect()) == [0, 3, 4]
