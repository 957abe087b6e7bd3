"""Data quality: null audits, incomplete rows and the schema's constraints as table-wide checks.

Parquet tables neither enforce keys nor reject nulls in required columns, so
each declared constraint becomes a job over the whole table: keys are
counted per value (one shuffle, map-side combined), references are checked
with anti joins, and null and length checks are conditional counts merged
from every partition in one pass.
"""

from __future__ import annotations


from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.parsing import typed_value
from tiffin.model import (DEFAULTS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, SCHEMAS, TEXT_LIMITS, TIME_COLUMNS, Tables,
                          nullable, stored_name)
from tiffin.operators.dealing import dealt_by
from tiffin.operators.ids import cut_lineage

# Columns each null audit looks at; a row with several nulls counts once.
NULL_AUDITS = (
    ("customers_reg_date", "customers", ("reg_date",)),
    ("restaurants_name_city_hours", "restaurants", ("restaurant_name", "city", "opening_hours")),
    ("orders_item_date_time_status_amount", "orders",
     ("order_item", "order_date", "order_time", "order_status", "total_amount")),
    ("deliveries_order_status_time_rider", "deliveries", ("order_id", "delivery_status", "delivery_time", "rider_id")),
)

#: Ids that may be sent to every task.
SHORT_LIST = 1_000_000

# The checks of ``validate_constraints``: declared not-null columns other than keys.
NOT_NULL_CHECKS = (
    ("restaurants", "restaurant_name"), ("customers", "customer_name"), ("riders", "rider_name"),
    ("orders", "order_date"), ("orders", "order_time"), ("orders", "total_amount"),
)


def any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _null_rows(df: DataFrame, columns) -> DataFrame:
    return df.agg(F.count_if(any_null(columns)).alias("null_rows"))


def customer_null_count(t: Tables) -> DataFrame:
    """One row: customers without a registration date."""
    return _null_rows(t.customers, ["reg_date"])


def restaurant_null_count(t: Tables) -> DataFrame:
    """One row: restaurants missing a name, city or opening hours; each row counted once."""
    return _null_rows(t.restaurants, ["restaurant_name", "city", "opening_hours"])


def incomplete_orders(t: Tables) -> DataFrame:
    """Orders missing item, date, time, status or amount (the customer and restaurant are not tested)."""
    return t.orders.where(any_null(["order_item", "order_date", "order_time", "order_status", "total_amount"]))


def incomplete_deliveries(t: Tables) -> DataFrame:
    """Deliveries missing their order, status, time or rider."""
    return t.deliveries.where(any_null(["order_id", "delivery_status", "delivery_time", "rider_id"]))


def null_audit(t: Tables) -> DataFrame:
    """The four null audits, one row each with the number of rows that have a null."""
    parts = [t.get(table).agg(F.lit(name).alias("audit"), F.count_if(any_null(cols)).alias("null_rows"))
             for name, table, cols in NULL_AUDITS]
    return reduce(DataFrame.unionByName, parts)


def fill_amounts(orders: DataFrame, value: int = 0) -> DataFrame:
    """Orders with a missing ``total_amount`` set to ``value``; nothing else changes."""
    return orders.withColumn("total_amount", F.coalesce("total_amount", F.lit(value).cast("decimal(10,2)")))


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add the schema's default for a status column the input omits ('Pending').

    An explicit null stays null, as with a column default in SQL.
    """
    for (name, column), value in DEFAULTS.items():
        if name == table and column not in df.columns:
            df = df.withColumn(column, F.lit(value))
    return df


def primary_key_violations(df: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """Key values held by two or more rows, plus one null row if any key is null, with their row counts.

    ``total`` is the number of rows of ``df``, if it is known.
    """
    keys = dealt_by(df.select(F.col(key).alias("key_value")), ["key_value"], df.count() if total is None else total)
    counts = keys.groupBy("key_value").agg(F.count("*").alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))


def _missing_ids(child: DataFrame, column: str, parent: DataFrame, parent_key: str, total: int | None = None) -> DataFrame:
    """(__missing): distinct references of ``child``, which has ``total`` rows, that no row of ``parent`` has."""
    keys = parent.select(F.col(parent_key).alias("__parent")).where(F.col("__parent").isNotNull())
    referred = child.select(F.col(column).alias("__missing")).where(F.col("__missing").isNotNull())
    referred = dealt_by(referred, ["__missing"], child.count() if total is None else total).distinct()
    return referred.join(keys, F.col("__missing") == F.col("__parent"), "left_anti")


def _listed(ids: DataFrame) -> DataFrame:
    """``ids`` (one column, here named __id), stored.

    A short list goes to every task, so that a large table is filtered where it is read and never shuffled for it.
    """
    ids = cut_lineage(ids.toDF("__id"), "violating-ids")
    return F.broadcast(ids) if ids.count() <= SHORT_LIST else ids


def _rows_with(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among the ids of :func:`_listed`."""
    return rows.join(listed, F.col(column) == F.col("__id"), "left_semi")


def _offending_rows(rows: DataFrame, broken: Column, listed: dict[str, DataFrame]) -> DataFrame:
    """Rows for which ``broken`` holds or a column's value is among its listed, distinct ids; found in one scan and stored."""
    columns = rows.columns
    for column, ids in listed.items():
        rows = rows.join(ids.withColumnRenamed("__id", f"__{column}"), F.col(column) == F.col(f"__{column}"), "left")
        broken = broken | F.col(f"__{column}").isNotNull()
    return cut_lineage(rows.where(broken).select(columns), "offending-rows")


def _missing_parent(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose reference has no parent.

    Only the distinct references meet the parents, so a parent with many children is no hot key. The
    ids that are missing are few, and the child rows then meet that short list.
    """
    return _rows_with(child, column, _listed(_missing_ids(child, column, parent, parent_key)))


def foreign_key_violations(t: Tables) -> DataFrame:
    """Child rows whose non-null reference matches no parent key, for the four references."""
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        child_df = t.get(child)
        missing = _missing_parent(child_df, column, t.get(parent), parent_key)
        parts.append(missing.select(
            F.lit(f"{stored_name(child)}.{column}").alias("reference"),
            F.col(PRIMARY_KEYS[child]).alias("child_key"),
            F.col(column).alias("missing_id")))
    return reduce(DataFrame.unionByName, parts)


def judge_rows(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``column_name`` and ``reason`` of the first column that breaks a length or reference, else nulls.

    ``parents`` holds the accepted rows of the tables that ``table`` refers to.
    """
    references = {column: (parent, key) for child, column, parent, key in FOREIGN_KEYS if child == table}
    faults, given = [], rows
    for column in SCHEMAS[table].names:
        if (table, column) in TEXT_LIMITS:
            fault = F.when(F.length(column) > TEXT_LIMITS[table, column], F.struct(F.lit(column), F.lit("length")))
        elif column in references:
            parent, key = references[column]
            missing = _missing_ids(given, column, parents[parent], key).withColumnRenamed("__missing", f"__{column}")
            rows = rows.join(missing, F.col(column) == F.col(f"__{column}"), "left")
            fault = F.when(F.col(f"__{column}").isNotNull(), F.struct(F.lit(column), F.lit("reference")))
        else:
            continue
        faults.append(fault.cast("struct<column_name: string, reason: string>"))
    return rows.withColumn("__fault", F.coalesce(*faults)).select(*SCHEMAS[table].names, "__fault.*")


def enforce_constraints(t: Tables, out_dir: str) -> DataFrame:
    """Write the five tables split into accepted and rejected rows, and return one row per rejected one.

    Missing order amounts become 0. A row is rejected if a text is longer than
    declared or a reference meets no accepted row, so parents are judged before
    their children. Each table is written once, to ``<out_dir>/<stored name>``,
    in the partitions ``accepted=true`` and ``accepted=false``; a rerun replaces
    both. :func:`accepted_tables` reads the accepted rows.
    """
    spark = t.orders.sparkSession
    t = t.replace(orders=fill_amounts(t.orders))
    accepted: dict[str, DataFrame] = {}
    reports = []
    for table in SCHEMAS:  # parents come before their children
        judged = judge_rows(t.get(table), table, accepted).withColumn("accepted", F.col("reason").isNull())
        judged.write.mode("overwrite").partitionBy("accepted").parquet(f"{out_dir}/{stored_name(table)}")
        written = spark.read.schema(judged.schema).parquet(f"{out_dir}/{stored_name(table)}")
        accepted[table] = written.where("accepted")
        reports.append(written.where("not accepted").select(
            F.lit(stored_name(table)).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_key"), "column_name", "reason"))
    return reduce(DataFrame.unionByName, reports)


def accepted_tables(spark: SparkSession, out_dir: str) -> Tables:
    """The accepted rows that :func:`enforce_constraints` wrote below ``out_dir``."""
    return Tables(**{table: spark.read.schema(nullable(schema).add("accepted", "boolean")).parquet(f"{out_dir}/{stored_name(table)}")
                     .where("accepted").drop("accepted") for table, schema in SCHEMAS.items()})


def not_null_violations(t: Tables) -> DataFrame:
    """Nulls per declared required column (keys included), one row per column even when 0."""
    parts = [t.get(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
             .selectExpr(f"stack({len(cols)}, " + ", ".join(f"'{c}', `{c}`" for c in cols)
                         + ") as (column_name, violations)")
             .select(F.lit(stored_name(table)).alias("table_name"), "column_name",
                     F.col("violations").cast("long"))
             for table, cols in REQUIRED.items()]
    return reduce(DataFrame.unionByName, parts)


def constraint_checks(t: Tables) -> dict[tuple[str, str, str], DataFrame]:
    """Offending rows per check, keyed by (table_name, rule, column_name).

    Each table is read once for the rows that break any of its checks. Those are
    few, and every check then looks only at them.
    """
    sizes = {table: t.get(table).count() for table in PRIMARY_KEYS}
    listed = {table: {key: _listed(primary_key_violations(t.get(table), key, sizes[table])
                                   .where(F.col("key_value").isNotNull()).select("key_value"))}
              for table, key in PRIMARY_KEYS.items()}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        listed[child][column] = _listed(_missing_ids(t.get(child), column, t.get(parent), parent_key, sizes[child]))
    offending = {}
    for table, key in PRIMARY_KEYS.items():
        broken = any_null([key, *[column for name, column in NOT_NULL_CHECKS if name == table]])
        too_long = [F.length(column) > limit for (name, column), limit in TEXT_LIMITS.items() if name == table]
        offending[table] = _offending_rows(t.get(table), reduce(lambda a, b: a | b, too_long, broken), listed[table])

    checks: dict[tuple[str, str, str], DataFrame] = {}
    for table, key in PRIMARY_KEYS.items():
        df = offending[table]
        checks[(stored_name(table), "primary_key", key)] = df.where(F.col(key).isNull()).unionByName(_rows_with(df, key, listed[table][key]))
    for table, column in NOT_NULL_CHECKS:
        checks[(stored_name(table), "not_null", column)] = offending[table].where(F.col(column).isNull())
    for child, column, _, _ in FOREIGN_KEYS:
        checks[(stored_name(child), "foreign_key", column)] = _rows_with(offending[child], column, listed[child][column])
    for (table, column), limit in TEXT_LIMITS.items():
        checks[(stored_name(table), "length", column)] = offending[table].where(F.length(column) > limit)
    return checks


def constraint_counts(t: Tables) -> DataFrame:
    """Violations per (table_name, rule, column_name): 23 rows, 0 for a clean check.

    Null, length and key checks of one table share its scan; references are
    anti joins against the parent keys.
    """
    parts = []
    for table in PRIMARY_KEYS:
        df = t.get(table)
        aggs, labels = [], []
        for nt, column in NOT_NULL_CHECKS:
            if nt == table:
                aggs.append(F.count_if(F.col(column).isNull()))
                labels.append(("not_null", column))
        for (lt, column), limit in TEXT_LIMITS.items():
            if lt == table:
                aggs.append(F.count_if(F.length(column) > limit))
                labels.append(("length", column))
        if aggs:
            row = df.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
            stack = ", ".join(f"'{rule}', '{col}', c{i}" for i, (rule, col) in enumerate(labels))
            parts.append(row.selectExpr(f"stack({len(labels)}, {stack}) as (rule, column_name, violations)")
                         .select(F.lit(stored_name(table)).alias("table_name"), "rule", "column_name",
                                 F.col("violations").cast("long")))
        key = PRIMARY_KEYS[table]
        bad = primary_key_violations(df, key).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("violations"))
        parts.append(bad.select(F.lit(stored_name(table)).alias("table_name"), F.lit("primary_key").alias("rule"),
                                F.lit(key).alias("column_name"), F.col("violations").cast("long")))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        missing = _missing_parent(t.get(child), column, t.get(parent), parent_key)
        parts.append(missing.agg(F.count("*").alias("violations")).select(
            F.lit(stored_name(child)).alias("table_name"), F.lit("foreign_key").alias("rule"),
            F.lit(column).alias("column_name"), F.col("violations").cast("long")))
    return reduce(DataFrame.unionByName, parts)


class ConstraintViolation(Exception):
    """Raised by :func:`validate_constraints` in ``fail`` mode when a check finds violations."""


def validate_constraints(t: Tables, out_dir: str | None = None, on_violation: str = "flag") -> DataFrame:
    """Count violations per check and write the offending rows of every check under ``out_dir``.

    All checks run as one job that writes ``out_dir/rows``, partitioned by
    table, rule and column, each offending row kept whole as JSON. The counts
    are then taken from what was written, so report and counts always agree,
    and stored in ``out_dir/counts``; clean checks count 0.

    ``on_violation='fail'`` raises :class:`ConstraintViolation` when any count
    is non-zero; ``'flag'`` returns the counts for the caller to act on.
    Without ``out_dir`` only the counts are computed.
    """
    if out_dir is None:
        counts = constraint_counts(t)
        if on_violation == "fail" and counts.where(F.col("violations") > 0).limit(1).count():
            raise ConstraintViolation("constraint violations found")
        return counts
    checks = constraint_checks(t)
    spark = t.orders.sparkSession
    labelled = [rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                            F.lit(column).alias("column_name"), F.to_json(F.struct(*rows.columns)).alias("row"))
                for (table, rule, column), rows in checks.items()]
    (reduce(DataFrame.unionByName, labelled)
     .write.mode("overwrite").partitionBy("table_name", "rule", "column_name").parquet(f"{out_dir}/rows"))
    written = spark.read.schema("row string, table_name string, rule string, column_name string") \
        .parquet(f"{out_dir}/rows")
    found = written.groupBy("table_name", "rule", "column_name").agg(F.count("*").alias("violations"))
    every_check = spark.createDataFrame(list(checks), "table_name string, rule string, column_name string")
    counts = every_check.join(found, ["table_name", "rule", "column_name"], "left").select(
        "table_name", "rule", "column_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts")
    stored = spark.read.parquet(f"{out_dir}/counts")
    if on_violation == "fail" and stored.where(F.col("violations") > 0).limit(1).count():
        raise ConstraintViolation(f"constraint violations found; offending rows under {out_dir}/rows")
    return stored




def raw_type_violations(raw: DataFrame, table: str) -> DataFrame:
    """Per declared column of a table received as text: values unreadable as the type or too long.

    A non-empty value that does not convert (see
    :func:`tiffin.sources.tables.typed_from_text`), or text longer than the
    declared length, is a violation; empty values are not. One row per column.
    """
    aggs = []
    for f in SCHEMAS[table].fields:
        text = F.col(f.name)
        present = text.isNotNull() & (F.trim(text) != "")
        bad = present & typed_value(text, f.dataType, (table, f.name) in TIME_COLUMNS).isNull()
        limit = TEXT_LIMITS.get((table, f.name))
        if limit is not None:
            bad = bad | (F.length(text) > limit)
        aggs.append(F.count_if(bad).alias(f.name))
    names = [f.name for f in SCHEMAS[table].fields]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return raw.agg(*aggs).selectExpr(f"stack({len(names)}, {stack}) as (column_name, violations)") \
        .select("column_name", F.col("violations").cast("long"))


def delivery_status_mismatches(t: Tables) -> DataFrame:
    """Orders whose status contradicts their deliveries.

    'completed_not_delivered': status reads completed but no delivery row is
    delivered. 'cancelled_but_delivered': status reads cancelled yet a delivery
    row is delivered. Statuses are compared trimmed and case-blind, since the
    tables carry variants such as 'COMPLETED '.
    """
    delivered = (t.deliveries.where(F.lower(F.trim("delivery_status")) == "delivered")
                 .where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("delivered_rows")))
    status = F.lower(F.trim("order_status"))
    rows = t.orders.select("order_id", "order_status").join(delivered, "order_id", "left") \
        .withColumn("delivered_rows", F.coalesce("delivered_rows", F.lit(0)).cast("long"))
    issue = (F.when((status == "completed") & (F.col("delivered_rows") == 0), "completed_not_delivered")
             .when((status == "cancelled") & (F.col("delivered_rows") > 0), "cancelled_but_delivered"))
    return rows.select("order_id", "order_status", "delivered_rows", issue.alias("issue")).where(F.col("issue").isNotNull())
