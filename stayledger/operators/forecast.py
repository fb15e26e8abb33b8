"""Forecasts from the stay history: occupancy ahead and stay lengths.

Both models are aggregates and joins, so they train over the whole history
in one distributed pass and score by a broadcast of a small parameter table.

* Occupancy: level times a weekday factor. The level is the mean of
  occupied rooms over the whole history, weighted by
  ``0.5 ** (age_days / half_life_days)`` so it follows recent shifts; each weekday's
  factor (its mean over the level) is shrunk toward 1 by the number of
  weeks seen, so a weekday effect counts only when the history supports
  it. Open stays are already counted in the recent history, so the level
  carries them forward.
* Stay length: billed days of a stay, predicted as the guest's mean over
  their closed stays shrunk toward the mean of the room's rate-card type,
  ``(n * guest_mean + k * type_mean) / (n + k)``; a guest with no history
  gets the type mean, and a stay whose room has no rate-card type gets the
  overall mean. The shrinkage ``k`` is estimated from the history
  (Buhlmann-Straub credibility: mean within-guest variance over the
  variance of the guests' true means); when guests do not differ, ``k`` is
  infinite and every stay gets its type mean.
* Open stays: a stay that has lasted some days already is no longer a random
  one. Its prediction is the mean of the closed stays of its type that lasted
  at least as long, and never less than the days it has run up.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.expressions import billed_days
from stayledger.functions.joins import broadcast_if
from stayledger.operators.analytics import DEFAULT_AS_OF, occupancy_by_day
from stayledger.operators.reports import priced_rooms, small_rate_card
from stayledger.sources.tables import Tables


def occupancy_forecast(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF,
                       horizon_days: int = 28, weekday_prior: float = 8.0,
                       half_life_days: float = 7.0) -> DataFrame:
    """Forecast occupied rooms for each day of ``horizon_days`` from ``as_of``."""
    rooms = t.room.count()
    start = as_of.date()
    history = occupancy_by_day(t, as_of)
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), F.col("stay_date")) / F.lit(half_life_days))
    level = history.agg((F.sum(weight * F.col("occupied_rooms")) / F.sum(weight))).first()[0] or 0.0
    n = F.col("weeks_seen")
    factor = F.when(F.lit(level) > 0, F.col("weekday_mean") / F.lit(level)).otherwise(F.lit(1.0))
    profile = (history.groupBy(F.dayofweek("stay_date").alias("weekday"))
               .agg(F.avg("occupied_rooms").alias("weekday_mean"),
                    F.coalesce(F.stddev_samp("occupied_rooms"), F.lit(0.0)).alias("sd"),
                    F.count(F.lit(1)).alias("weeks_seen"))
               .withColumn("mean", F.lit(level) * (1 + (factor - 1) * n / (n + F.lit(weekday_prior)))))
    days = (t.room.sparkSession.range(horizon_days)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("forecast_date")))
    # The profile has at most seven rows, one per weekday.
    return (days.withColumn("weekday", F.dayofweek("forecast_date"))
            .join(F.broadcast(profile), "weekday", "left")
            .select("forecast_date",
                    F.col("mean").alias("occupied_rooms"),
                    F.greatest(F.lit(0.0), F.col("mean") - 1.96 * F.col("sd")).alias("occupied_low"),
                    F.least(F.lit(float(rooms)), F.col("mean") + 1.96 * F.col("sd")).alias("occupied_high"),
                    (F.col("mean") / F.lit(float(rooms))).alias("occupancy_rate"),
                    F.col("weeks_seen").cast("bigint").alias("weeks_seen")))


def _stays_with_type(t: Tables, bookings: DataFrame) -> DataFrame:
    rooms = priced_rooms(t).select("room_num", "rate_type")
    return bookings.join(rooms, "room_num", "left")


def credibility_k(by_guest: DataFrame) -> float:
    """Buhlmann-Straub shrinkage from per-guest counts, means and variances."""
    s = by_guest.agg(
        F.sum("guest_stays").alias("n"),
        F.sum(F.col("guest_stays") * F.col("guest_stays")).alias("n2"),
        F.count(F.lit(1)).alias("g"),
        F.sum(F.when(F.col("guest_stays") > 1, (F.col("guest_stays") - 1) * F.col("guest_var"))).alias("ss"),
        F.sum(F.when(F.col("guest_stays") > 1, F.col("guest_stays") - 1)).alias("dof"),
        F.sum(F.col("guest_stays") * F.col("guest_mean")).alias("total"),
    ).first()
    if not s.n or not s.dof or s.g < 2:
        return float("inf")
    within = s.ss / s.dof
    grand = s.total / s.n
    spread = by_guest.agg(F.sum(F.col("guest_stays") * F.pow(F.col("guest_mean") - F.lit(grand), 2))).first()[0]
    between = (spread - (s.g - 1) * within) / (s.n - s.n2 / s.n)
    return within / between if between > 0 else float("inf")


def train_stay_length(t: Tables, closed: DataFrame, prior: float | None = None):
    """Fit the shrinkage model on closed stays: per-guest and per-type
    parameter frames, the overall mean and the shrinkage (estimated when
    ``prior`` is not given)."""
    stays = _stays_with_type(t, closed).withColumn("days", billed_days("check_in", "check_out"))
    overall = stays.agg(F.avg("days")).first()[0]
    by_type = stays.groupBy("rate_type").agg(F.avg("days").alias("type_mean"))
    by_guest = (stays.where(F.col("guest_id").isNotNull()).groupBy("guest_id")
                .agg(F.count(F.lit(1)).alias("guest_stays"), F.avg("days").alias("guest_mean"),
                     F.coalesce(F.var_samp("days"), F.lit(0.0)).alias("guest_var")))
    by_guest = by_guest.checkpoint()
    k = credibility_k(by_guest) if prior is None else prior
    return by_guest, by_type, overall, k


def predict_stay_length(t: Tables, stays: DataFrame, model) -> DataFrame:
    """Predicted billed days for each stay in ``stays``."""
    by_guest, by_type, overall, k = model
    scored = (_stays_with_type(t, stays)
              .join(by_guest, "guest_id", "left")
              .join(broadcast_if(by_type, small_rate_card(t)), "rate_type", "left"))
    base = F.coalesce(F.col("type_mean"), F.lit(overall).cast("double"))
    n = F.coalesce("guest_stays", F.lit(0))
    if k == float("inf"):
        pred = base
    else:
        weight = n / (n + F.lit(k))
        pred = weight * F.coalesce("guest_mean", F.lit(0.0)) + (1 - weight) * base
    return scored.select("booking_id", "guest_id", "room_num", F.col("rate_type").alias("room_type"),
                         F.col("check_in"), n.cast("bigint").alias("guest_closed_stays"),
                         pred.alias("predicted_billed_days"))


def lasting_means(t: Tables, closed: DataFrame) -> DataFrame:
    """(rate_type, least_days, lasting_mean): the mean billed days of closed
    stays that lasted ``least_days`` or more, per type and for each length
    seen. One row a type and length."""
    lengths = (_stays_with_type(t, closed).withColumn("least_days", billed_days("check_in", "check_out"))
               .groupBy("rate_type", "least_days").agg(F.count(F.lit(1)).alias("n")))
    longer = Window.partitionBy("rate_type").orderBy(F.desc("least_days"))
    mean = F.sum(F.col("n") * F.col("least_days")).over(longer) / F.sum("n").over(longer)
    return lengths.select("rate_type", "least_days", mean.alias("lasting_mean"))


def predict_open_stays(t: Tables, stays: DataFrame, closed: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Predicted billed days of ``stays`` that are still open at ``as_of``."""
    free = predict_stay_length(t, stays, train_stay_length(t, closed))
    ran = F.greatest(F.lit(1), billed_days("check_in", F.lit(as_of).cast("timestamp_ntz")))
    free = free.withColumn("_ran", ran)
    means = lasting_means(t, closed).withColumnRenamed("rate_type", "_type")
    # The shortest length seen from the days run up on; the smallest table of the join has one row a type and length.
    met = (free.select("room_type", "_ran").distinct()
           .join(means, F.col("room_type").eqNullSafe(F.col("_type")) & (F.col("least_days") >= F.col("_ran")))
           .groupBy("_type", "_ran").agg(F.min_by("lasting_mean", "least_days").alias("lasting_mean"))
           .withColumnRenamed("_ran", "_days"))
    return (free.join(met, F.col("room_type").eqNullSafe(F.col("_type")) & (F.col("_ran") == F.col("_days")), "left")
            .withColumn("predicted_billed_days", F.when(F.col("_ran") <= 1, F.col("predicted_billed_days"))
                        .otherwise(F.greatest(F.coalesce("lasting_mean", "_ran"), F.col("_ran").cast("double"))))
            .drop("_type", "_ran", "_days", "lasting_mean"))


def stay_length_prediction(t: Tables, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Predicted billed days of every open stay, trained on the closed ones."""
    closed = t.booking.where(F.col("check_out").isNotNull() & (F.col("check_out") >= F.col("check_in")))
    return predict_open_stays(t, t.booking.where(F.col("check_out").isNull()), closed, as_of)
