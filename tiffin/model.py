"""Data model: the five marketplace tables and the raw order feed.

Each table has one explicit schema, so nothing is inferred when reading.
Times of day are integer seconds after midnight (0-86399); money is
``decimal(10,2)`` and every sum of it is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AMOUNT = T.DecimalType(10, 2)
# Sums of amounts: 10 more digits than one amount, so no realistic total overflows.
MONEY = T.DecimalType(20, 2)

RESTAURANTS = T.StructType([
    T.StructField("restaurant_id", T.LongType(), False),
    T.StructField("restaurant_name", T.StringType(), False),
    T.StructField("city", T.StringType(), True),
    T.StructField("opening_hours", T.StringType(), True),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("reg_date", T.DateType(), True),
])

RIDERS = T.StructType([
    T.StructField("rider_id", T.LongType(), False),
    T.StructField("rider_name", T.StringType(), False),
    T.StructField("sign_up", T.DateType(), True),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("restaurant_id", T.LongType(), True),
    T.StructField("order_item", T.StringType(), True),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("order_time", T.IntegerType(), False),
    T.StructField("order_status", T.StringType(), True),
    T.StructField("total_amount", AMOUNT, False),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("delivery_status", T.StringType(), True),
    T.StructField("delivery_time", T.IntegerType(), True),
    T.StructField("rider_id", T.LongType(), True),
])

# The raw feed: one row per line of the hourly CSV files, all text but the
# first three columns, exactly as received.
ORDER_FEED = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("restaurant_id", T.StringType(), True),
    T.StructField("order_item", T.StringType(), True),
    T.StructField("order_date", T.StringType(), True),
    T.StructField("order_time", T.StringType(), True),
    T.StructField("order_status", T.StringType(), True),
    T.StructField("total_amount", T.StringType(), True),
])

# One row per work shift of a rider; an end earlier than the start falls on the next day.
RIDER_SHIFTS = T.StructType([
    T.StructField("shift_id", T.LongType(), False),
    T.StructField("rider_id", T.LongType(), True),
    T.StructField("shift_date", T.DateType(), False),
    T.StructField("start_time", T.IntegerType(), False),
    T.StructField("end_time", T.IntegerType(), True),
])

# What users did in the app: one row per event, with times that carry no zone.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("props", T.StringType(), True),
])

# Vectors that stand for items, texts or users; alike ones point in the same direction.
EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType()), True),
    T.StructField("label", T.IntegerType(), True),
])

ORDER_COLUMNS = [f.name for f in ORDERS.fields]

# Logical table name -> schema. "orders" is stored as "food_orders".
SCHEMAS = {
    "restaurants": RESTAURANTS,
    "customers": CUSTOMERS,
    "riders": RIDERS,
    "orders": ORDERS,
    "deliveries": DELIVERIES,
}

# Tables beside the five that the marketplace's schema declares.
OTHER_SCHEMAS = {
    "order_feed": ORDER_FEED,
    "rider_shifts": RIDER_SHIFTS,
    "events": EVENTS,
    "embeddings": EMBEDDINGS,
}

STORED_NAMES = {
    "restaurants": "restaurants",
    "customers": "customers",
    "riders": "riders",
    "orders": "food_orders",
    "deliveries": "deliveries",
}

# Declared text lengths (characters) of the schema's VARCHAR columns.
TEXT_LIMITS = {
    ("restaurants", "restaurant_name"): 100,
    ("restaurants", "city"): 50,
    ("restaurants", "opening_hours"): 50,
    ("customers", "customer_name"): 100,
    ("riders", "rider_name"): 100,
    ("orders", "order_item"): 255,
    ("orders", "order_status"): 20,
    ("deliveries", "delivery_status"): 20,
}

PRIMARY_KEYS = {
    "restaurants": "restaurant_id",
    "customers": "customer_id",
    "riders": "rider_id",
    "orders": "order_id",
    "deliveries": "delivery_id",
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("deliveries", "order_id", "orders", "order_id"),
    ("deliveries", "rider_id", "riders", "rider_id"),
]

# Columns declared NOT NULL, keys included.
REQUIRED = {
    "restaurants": ["restaurant_id", "restaurant_name"],
    "customers": ["customer_id", "customer_name"],
    "riders": ["rider_id", "rider_name"],
    "orders": ["order_id", "order_date", "order_time", "total_amount"],
    "deliveries": ["delivery_id"],
}

# Times of day, held as seconds after midnight and written as 'HH:MM:SS' in text files.
TIME_COLUMNS = {("orders", "order_time"), ("deliveries", "delivery_time")}

# Column defaults declared by the schema.
DEFAULTS = {
    ("orders", "order_status"): "Pending",
    ("deliveries", "delivery_status"): "Pending",
}


@dataclass(frozen=True)
class Tables:
    """The five marketplace tables as DataFrames."""

    restaurants: DataFrame
    customers: DataFrame
    riders: DataFrame
    orders: DataFrame
    deliveries: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {name: self.get(name) for name in SCHEMAS}
        values.update(frames)
        return Tables(**values)


def nullable(schema: T.StructType) -> T.StructType:
    """The same columns, every one nullable.

    NOT NULL is a declared constraint that stored files need not honour;
    reads use this form so no plan relies on it, and the quality jobs check it.
    """
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def stored_name(name: str) -> str:
    """The file or table name a logical table is stored under."""
    return STORED_NAMES.get(name, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<stored name>.parquet`` with its declared schema."""
    schema = SCHEMAS.get(name) or OTHER_SCHEMAS[name]
    return spark.read.schema(nullable(schema)).parquet(f"{data_dir.rstrip('/')}/{stored_name(name)}.parquet")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the five tables from a folder of Parquet files."""
    return Tables(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})
