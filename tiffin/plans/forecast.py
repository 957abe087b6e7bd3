"""Daily demand per city for the next four weeks, checked on the last four known weeks.

The forecast of a day is the city's recent level, carried on by the growth of
all cities together, times the weekday's share. Levels and weekday patterns of
cities with few orders are drawn towards those of all cities, by as much as
their own orders leave open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.categories import city_key
from tiffin.model import Tables
from tiffin.operators.ids import cut_lineage

AHEAD = 28
#: Days from which a city's level is taken, and as many before them for growth: whole weeks.
RECENT = 84
#: Days of data that a city's older share of all orders weighs as.
PRIOR_DAYS = 14
#: Orders that the weekday pattern of all cities weighs as.
PRIOR_ORDERS = 200


def daily_orders(t: Tables) -> DataFrame:
    """(city, day, n): orders per city and day, for orders whose restaurant has a city."""
    cities = t.restaurants.where("city is not null").select("restaurant_id", city_key("city").alias("city"))
    return (t.orders.groupBy("restaurant_id", F.col("order_date").alias("day")).count()
            .join(cities, "restaurant_id").groupBy("city", "day").agg(F.sum("count").alias("n")))


def _counts(daily: DataFrame, *keys: str) -> DataFrame:
    """Orders of the recent days, of the same time before, of all days before, and per weekday."""
    age = F.datediff("origin", "day")
    recent = age < RECENT
    weekdays = [F.coalesce(F.sum(F.when(recent & (F.weekday("day") == d), F.col("n"))), F.lit(0)) for d in range(7)]
    return daily.groupBy("origin", *keys).agg(
        F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("recent"),
        F.coalesce(F.sum(F.when(age.between(RECENT, 2 * RECENT - 1), F.col("n"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(~recent, F.col("n"))), F.lit(0)).alias("older"), F.array(*weekdays).alias("weekdays"))


def forecast_from(daily: DataFrame, origins: DataFrame) -> DataFrame:
    """(city, day, forecast) for the ``AHEAD`` days after each ``origin``, from the days up to it.

    ``origins`` has one row per city and origin. Where nothing was ordered up to
    an origin, its forecasts are 0.
    """
    past = daily.join(origins, "city").where("day <= origin")
    overall = _counts(past, ).withColumnsRenamed({c: f"all_{c}" for c in ("recent", "before", "older", "weekdays")})
    known = origins.join(_counts(past, "city"), ["origin", "city"], "left").join(F.broadcast(overall), "origin", "left")
    # At most one row per origin is broadcast. A city's older share of all orders, at today's volume:
    usual = F.coalesce(F.try_divide(F.col("older") * F.col("all_recent"), F.col("all_older")), F.col("recent"))
    level = (F.col("recent") + usual * (PRIOR_DAYS / RECENT)) / (RECENT + PRIOR_DAYS)
    growth = F.when((F.col("all_before") > 0) & (F.col("all_recent") > 0), F.col("all_recent") / F.col("all_before")).otherwise(1.0)
    ahead = known.withColumns({"level": level, "growth": growth, "step": F.explode(F.sequence(F.lit(1), F.lit(AHEAD)))})
    ahead = ahead.withColumn("day", F.expr("date_add(origin, step)"))
    weekday = F.weekday("day")
    pattern = F.try_divide(F.get("all_weekdays", weekday), F.col("all_recent"))
    share = (F.get("weekdays", weekday) + PRIOR_ORDERS * pattern) / (F.col("recent") + PRIOR_ORDERS)
    carried = F.pow("growth", (F.col("step") + (RECENT - 1) / 2) / RECENT)
    return ahead.select("city", "day", F.coalesce(F.col("level") * carried * 7 * share, F.lit(0.0)).alias("forecast"))


def city_demand_forecast(t: Tables) -> DataFrame:
    """Each city's orders on the last ``AHEAD`` known days and the expected ones on these and the next.

    The known days are forecast from older orders only, so comparing them with
    ``actual`` shows what to expect of the days to come, whose ``actual`` is null.
    """
    daily = cut_lineage(daily_orders(t), "daily-orders")
    last = daily.select(F.max("day")).scalar()
    origins = daily.select("city").distinct().select("city", F.explode(F.array(F.date_sub(last, AHEAD), last)).alias("origin"))
    forecast = forecast_from(daily, origins).join(daily, ["city", "day"], "left")
    actual = F.when(F.col("day") <= last, F.coalesce("n", F.lit(0))).cast("long")
    return forecast.select("city", "day", actual.alias("actual"), "forecast")
