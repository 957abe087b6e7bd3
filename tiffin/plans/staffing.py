"""How busy riders and cities are, to plan shifts: deliveries per active hour and orders open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.categories import city_key
from tiffin.functions.numeric import rounded_ratio
from tiffin.functions.timeofday import SECONDS_PER_DAY
from tiffin.model import Tables
from tiffin.operators.dealing import dealt_by
from tiffin.operators.intervals import covered_seconds, most_open, split_at_midnight
from tiffin.plans.riders import DELIVERED


def _seconds_between(start: str, end: str) -> Column:
    """Seconds from one time of day to the next occurrence of another."""
    return F.pmod(F.col(end) - F.col(start), F.lit(SECONDS_PER_DAY))


def rider_utilisation(t: Tables, shifts: DataFrame) -> DataFrame:
    """Delivered rows per active hour of each rider and day.

    Shifts that overlap, or were sent twice, count once, and time after
    midnight belongs to the next day. Shifts without a rider or an end are
    left out. A delivery belongs to the day on which it arrived, whether or not
    its rider had a shift then; without active time the rate is null.
    """
    shifts = shifts.where("rider_id is not null and end_time is not null")
    pieces = split_at_midnight(shifts, ["rider_id"], "shift_date", F.col("start_time"), _seconds_between("start_time", "end_time"))
    active = covered_seconds(pieces, ["rider_id"])
    day = F.when(F.col("delivery_time") < F.col("order_time"), F.date_add("order_date", 1)).otherwise(F.col("order_date"))
    delivered = (t.deliveries.where((F.col("delivery_status") == DELIVERED) & F.col("rider_id").isNotNull())
                 .join(t.orders.select("order_id", "order_date", "order_time"), "order_id")
                 .groupBy("rider_id", day.alias("day")).agg(F.count("*").alias("delivered")))
    return active.join(delivered, ["rider_id", "day"], "full").select(
        "rider_id", "day", F.coalesce("seconds", F.lit(0)).cast("long").alias("active_seconds"),
        F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        rounded_ratio(F.coalesce("delivered", F.lit(0)), "seconds", factor=3600).alias("delivered_per_hour"))


def peak_open_orders(t: Tables) -> DataFrame:
    """Per city and day the most orders under way in one second, and the first such second.

    An order is under way from its time to its latest delivered row's, after
    midnight if that is smaller. Orders that never arrived, and restaurants
    without a city, are left out; a city's spellings merge.
    """
    arrived = t.deliveries.where((F.col("delivery_status") == DELIVERED) & F.col("delivery_time").isNotNull())
    total = t.deliveries.count()
    open_for = (dealt_by(arrived.select("order_id", "delivery_time"), ["order_id"], total)
                .join(t.orders.select("order_id", "restaurant_id", "order_date", "order_time"), "order_id")
                .groupBy("order_id", "restaurant_id", "order_date", "order_time").agg(F.max(_seconds_between("order_time", "delivery_time")).alias("seconds")))
    cities = t.restaurants.where("city is not null").select("restaurant_id", city_key("city").alias("city"))
    pieces = split_at_midnight(open_for.join(cities, "restaurant_id"), ["city"], "order_date", F.col("order_time"), F.col("seconds"))
    return most_open(dealt_by(pieces, ["city", "day"], total), ["city"])
