import datetime

from pyspark.sql import functions as F

from stayledger.operators import analytics, forecast
from stayledger.sources.tables import load_tables


def test_occupancy_forecast_on_held_out_weeks(spark, sf001):
    t = load_tables(spark, sf001)
    cut = datetime.datetime(2025, 10, 1)
    at_cut = F.lit("2025-10-01").cast("timestamp_ntz")
    # Stays as they were known at the cut: later check-ins unknown, later check-outs still open.
    known = t.booking.where(F.col("check_in") < at_cut).withColumn(
        "check_out", F.when(F.col("check_out") < at_cut, F.col("check_out")))
    past = t.with_(booking=known)
    pred = {r.forecast_date: r.occupied_rooms for r in forecast.occupancy_forecast(past, cut, 28).collect()}
    actual = {r.stay_date: r.occupied_rooms for r in analytics.occupancy_by_day(t).collect()
              if r.stay_date >= cut.date()}
    history = [r.occupied_rooms for r in analytics.occupancy_by_day(past, cut).collect()]
    days = sorted(set(pred) & set(actual))
    assert len(days) == 28
    err = sum(abs(pred[d] - actual[d]) for d in days) / len(days)
    mean = sum(actual[d] for d in days) / len(days)
    flat = sum(history) / len(history)
    baseline = sum(abs(flat - actual[d]) for d in days) / len(days)
    assert err <= 0.25 * mean and err <= baseline, (err, baseline, mean)


def test_stay_length_model_is_no_worse_than_overall_mean(spark, sf001):
    """Held-out stays checked in after the cut, scored by root mean squared
    error, the loss a mean predictor minimises."""
    t = load_tables(spark, sf001)
    closed = t.booking.where(F.col("check_out").isNotNull() & (F.col("check_out") >= F.col("check_in")))
    cut = F.lit("2025-06-01").cast("timestamp_ntz")
    train, test = closed.where(F.col("check_in") < cut), closed.where(F.col("check_in") >= cut)
    model = forecast.train_stay_length(t, train)
    scored = forecast.predict_stay_length(t, test, model).join(
        test.select("booking_id", (F.timestamp_diff("DAY", "check_in", "check_out") + 1).alias("actual")),
        "booking_id")
    overall = model[2]
    stats = scored.agg(F.sqrt(F.avg(F.pow(F.col("predicted_billed_days") - F.col("actual"), 2))).alias("rmse"),
                       F.sqrt(F.avg(F.pow(F.lit(overall) - F.col("actual"), 2))).alias("base"),
                       F.count(F.lit(1)).alias("n")).first()
    assert stats.n == test.count()
    assert stats.rmse <= stats.base * 1.01


def test_every_open_stay_gets_a_prediction(spark, sf001):
    t = load_tables(spark, sf001)
    got = forecast.stay_length_prediction(t)
    assert got.count() == t.booking.where(F.col("check_out").isNull()).count()
    assert got.where(F.col("predicted_billed_days").isNull()).count() == 0


def test_open_stays_given_the_days_they_have_lasted(spark, sf001):
    """Held-out closed stays, cut off part way, against the plain mean raised
    to the days already run up."""
    t = load_tables(spark, sf001)
    at = datetime.datetime(2025, 6, 1)
    cut = F.lit("2025-06-01").cast("timestamp_ntz")
    closed = t.booking.where(F.col("check_out").isNotNull() & (F.col("check_out") >= F.col("check_in")))
    train, test = closed.where(F.col("check_in") < cut), closed.where(F.col("check_in") >= cut)
    days = F.timestamp_diff("DAY", "check_in", "check_out")
    # Each is seen three days before the given time, if it lasted that long.
    shifted = test.where(days >= 3).withColumn("actual", days + 1).withColumn("check_in", F.lit("2025-05-29").cast("timestamp_ntz"))
    got = forecast.predict_open_stays(t, shifted, train, at).join(shifted.select("booking_id", "actual"), "booking_id")
    mean = train.agg(F.avg(days + 1)).first()[0]
    stats = got.agg(F.count(F.lit(1)).alias("n"), F.min("predicted_billed_days").alias("least"),
                    F.sqrt(F.avg(F.pow(F.col("predicted_billed_days") - F.col("actual"), 2))).alias("rmse"),
                    F.sqrt(F.avg(F.pow(F.greatest(F.lit(4.0), F.lit(mean)) - F.col("actual"), 2))).alias("base")).first()
    assert stats.n == shifted.count() and stats.least >= 4
    assert stats.rmse < stats.base
