"""Customer analyses: favourite dishes, order values, churn, segments and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.numeric import rounded_mean, rounded_ratio
from tiffin.functions.timeofday import in_year, one_year_before, prune_months, year_bounds
from tiffin.model import MONEY, Tables
from tiffin.operators.joins import not_in_anti_join
from tiffin.operators.ranking import top_k_global

DEFAULT_NAME = "Veyla Maranqui"
DEFAULT_AS_OF = "2024-09-02"


def _spend_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer_id (null included): order rows, non-null amounts and their sum."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"),
        F.count("total_amount").alias("n_amounts"),
        F.sum("total_amount").alias("spend"),
    )


def _by_name(t: Tables) -> DataFrame:
    """Per-customer totals joined to the customers table (inner), ready to group by name."""
    return _spend_per_customer(t.orders).join(
        t.customers.select("customer_id", "customer_name"), "customer_id")


def _year(t: Tables, year: int) -> DataFrame:
    lo, hi = year_bounds(year)
    return prune_months(t.orders, lo, hi)


def above_average_order(spend: Column, orders: DataFrame) -> Column:
    """True when ``spend`` exceeds the mean non-null amount of ``orders``, compared exactly.

    ``spend > S / N`` is tested as ``spend * N > S`` on decimals, so no rounded
    mean enters the comparison. Both totals come from one one-row scalar subquery.
    """
    totals = orders.select(F.struct(F.sum("total_amount").alias("s"), F.count("total_amount").alias("n"))).scalar()
    return F.coalesce((spend * totals.getField("n")) > totals.getField("s"), F.lit(False))


def customer_top_dishes(t: Tables, name: str = DEFAULT_NAME, as_of: str | None = DEFAULT_AS_OF,
                        k: int = 5) -> DataFrame:
    """Dishes most ordered by customers called ``name`` since one year before ``as_of``; top k with ties.

    Namesakes share one ranking; orders after ``as_of`` count too.
    """
    named = t.customers.where(F.col("customer_name") == name).select("customer_id", "customer_name")
    cutoff = one_year_before(as_of)
    recent = prune_months(t.orders, lo=cutoff).where(F.col("order_date") >= cutoff).select("customer_id", "order_item")
    counts = (recent.join(named, "customer_id")
              .groupBy("customer_id", "customer_name", "order_item")
              .agg(F.count("*").alias("total_orders")))
    return top_k_global(counts, "total_orders", k)


def frequent_customer_aov(t: Tables, min_orders: int = 750) -> DataFrame:
    """Mean order value per customer name with more than ``min_orders`` orders (namesakes merge)."""
    per_name = _by_name(t).groupBy("customer_name").agg(
        F.sum("n_orders").alias("n_orders"), F.sum("n_amounts").alias("n_amounts"), F.sum("spend").alias("spend"))
    return per_name.where(F.col("n_orders") > min_orders).select(
        "customer_name", rounded_mean("spend", "n_amounts", precision=14).alias("average_order_value"))


def high_value_customers(t: Tables, min_spend: int = 100000) -> DataFrame:
    """Spend per customer name where it is at least ``min_spend``, highest first."""
    per_name = _by_name(t).groupBy("customer_name").agg(F.sum("spend").cast(MONEY).alias("total_order_value"))
    return per_name.where(F.col("total_order_value") >= min_spend).orderBy(F.desc("total_order_value"))


def high_value_customer_ids(t: Tables, min_spend: int = 100000) -> DataFrame:
    """Customers (id and name) whose spend is strictly above ``min_spend``; namesakes stay apart."""
    return _by_name(t).where(F.col("spend") > min_spend).select(
        "customer_id", "customer_name", F.col("spend").alias("total_order_value"))


def churned_customers(t: Tables, previous: int = 2023, current: int = 2024) -> DataFrame:
    """Customers with an order in ``previous`` and none in ``current``, by ``NOT IN`` rules.

    One order in ``current`` without a customer empties the result; no order in
    ``current`` at all returns every customer of ``previous``.
    """
    before = (_year(t, previous).where(in_year("order_date", previous) & F.col("customer_id").isNotNull())
              .select("customer_id").distinct())
    now = _year(t, current).where(in_year("order_date", current)).select("customer_id")
    return not_in_anti_join(before, now, "customer_id", "customer_id")


def churned_customer_ids(t: Tables, previous: int = 2023, current: int = 2024) -> DataFrame:
    """Customers who ordered in ``previous`` but not in ``current``; orders without a customer are ignored."""
    before = (_year(t, previous).where(in_year("order_date", previous) & F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.max("order_date").alias("last_order_date"), F.count("*").alias("previous_orders")))
    now = _year(t, current).where(in_year("order_date", current) & F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    return before.join(now, "customer_id", "left_anti")


def customer_segments(t: Tables) -> DataFrame:
    """'Gold' customers spend more in total than the mean single order, the rest are 'Silver'.

    Orders without a customer form one group. Revenue and orders are summed per segment.
    """
    per_customer = _spend_per_customer(t.orders)
    category = F.when(above_average_order(F.col("spend"), t.orders), "Gold").otherwise("Silver")
    return per_customer.groupBy(category.alias("cust_category")).agg(
        F.sum("spend").cast(MONEY).alias("total_rev"), F.sum("n_orders").cast("long").alias("total_orders"))


def customer_lifetime_value(t: Tables) -> DataFrame:
    """All-time spend per customer name; customers without orders are absent."""
    return _by_name(t).groupBy("customer_name").agg(F.sum("spend").cast(MONEY).alias("clv"))


def customer_profile(t: Tables) -> DataFrame:
    """One row per customer: orders, spend, first and last order, favourite dish and segment.

    Orders are scanned once into one row per (customer, dish); the customer's
    totals and favourite dish (the non-null item with most orders, ties to
    the smallest text, as one ``min`` of (-count, item)) come from those rows,
    so no window runs over a heavy customer's orders.
    """
    dishes = t.orders.groupBy("customer_id", "order_item").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("spend"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    ranked_dish = F.when(F.col("order_item").isNotNull(),
                         F.struct((-F.col("n")).alias("neg"), F.col("order_item").alias("item")))
    per_customer = dishes.groupBy("customer_id").agg(
        F.sum("n").alias("orders"), F.sum("spend").alias("spend"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.min(ranked_dish).alias("best"))
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(20,2)"))
    return (t.customers.select("customer_id", "customer_name")
            .join(per_customer, "customer_id", "left")
            .select(
                "customer_id", "customer_name",
                F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                spend.cast("decimal(20,2)").alias("spend"),
                "first_order", "last_order",
                F.col("best.item").alias("favourite_item"),
                F.when(above_average_order(spend, t.orders), "Gold").otherwise("Silver").alias("segment"),
            ))


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later.

    A customer's cohort is the month of their first order. For each cohort and
    each month offset with activity: active customers, cohort size and the
    percentage, rounded half away from zero. Built from one row per customer
    and one row per (customer, active month), so heavy customers add nothing
    beyond their distinct months.
    """
    month = F.trunc("order_date", "month")
    known = t.orders.where(F.col("customer_id").isNotNull())
    active = known.select("customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    offsets = (active.join(first, "customer_id")
               .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_customers")))
    return offsets.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        rounded_ratio("active_customers", "cohort_size", factor=100).alias("retention_pct"))


def customer_survival(t: Tables) -> DataFrame:
    """Share of customers still ordering so many months after their first order (Kaplan-Meier).

    Customers without an order in the last year of the data have lapsed, in the
    month of their last order. The others are censored a year before the end,
    since nobody knows yet when they will stop.
    """
    orders = t.orders.where("customer_id is not null")
    cutoff = F.add_months(t.orders.select(F.max("order_date")).scalar(), -12)
    month = lambda day: F.year(day) * 12 + F.month(day)
    lives = (orders.groupBy("customer_id").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
             .withColumn("cutoff", cutoff).where("first <= cutoff"))
    lapsed = F.col("last") <= F.col("cutoff")
    ended = lives.groupBy((month(F.least("last", "cutoff")) - month("first")).alias("month")).agg(
        F.count_if(lapsed).alias("lapsed"), F.count_if(~lapsed).alias("censored"))
    # From here on one row a month.
    months = ended.agg(F.max("month").alias("most")).where("most is not null").select(F.explode(F.expr("sequence(0, most)")).alias("month"))
    table = months.join(ended, "month", "left").fillna(0, ["lapsed", "censored"])
    still = F.sum(F.col("lapsed") + F.col("censored")).over(Window.orderBy(F.desc("month")))
    kept = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(Window.orderBy("month"))
    return table.withColumn("at_risk", still).select("month", "at_risk", "lapsed", "censored", kept.alias("survival"))


def name_pieces(name: Column) -> Column:
    """The different runs of three characters in a name; a shorter name is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))


def likely_same_customers(t: Tables, percent: int = 80) -> DataFrame:
    """Pairs of customer names whose pieces overlap by ``percent`` or more: probably one customer.

    Names are compared without regard to case and extra spaces. Two sets that
    overlap so much share one of their rarest pieces, so only those few pieces
    of a name are looked up, together with the sizes that a partner can have.
    Common pieces are never looked up and make no hot key. Candidates are
    compared where they meet, so only pairs that are alike leave the join.
    """
    names = t.customers.groupBy("customer_name").agg(F.count("*").alias("accounts")).withColumn(
        "form", F.regexp_replace(F.btrim(F.lower("customer_name"), F.lit(" ")), " +", " "))
    forms = names.select("form").distinct().withColumn("pieces", name_pieces(F.col("form")))
    size = F.size("pieces")
    listed = forms.select("form", F.explode("pieces").alias("piece"))
    frequency = listed.groupBy("piece").agg(F.count("*").alias("n"))
    rarest = (listed.join(frequency, "piece").groupBy("form").agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("ranked"))
              .withColumn("looked_up", F.expr(f"size(ranked) - ceil({percent} * size(ranked) / 100) + 1"))
              .select("form", F.posexplode(F.expr("slice(ranked, 1, cast(looked_up as int)).piece")).alias("passed", "piece")))
    # A piece and those ranked after it: no more can be shared by names whose first common piece it is.
    keyed = forms.join(rarest, "form").withColumn("size", size).withColumn("left", F.col("size") - F.col("passed"))
    small = keyed.select("piece", "size", F.col("form").alias("a"), F.col("pieces").alias("a_pieces"), F.col("left").alias("a_left"))
    large = keyed.select("piece", F.explode(F.expr(f"sequence(cast(ceil({percent} * size / 100) as int), size)")).alias("size"),
                         F.col("form").alias("b"), F.col("pieces").alias("b_pieces"), F.col("left").alias("b_left"))
    both = F.size("a_pieces") + F.size("b_pieces")
    enough = lambda shared: (100 + percent) * shared >= percent * both
    pairs = small.join(large, ["piece", "size"]).where(
        ((F.size("a_pieces") < F.size("b_pieces")) | (F.col("a") < F.col("b"))) & enough(F.least("a_left", "b_left")))
    shared = F.size(F.array_intersect("a_pieces", "b_pieces"))
    alike = pairs.where(enough(shared)).select("a", "b", (shared / (both - shared)).alias("similarity")).distinct()
    equal = names.select("form").groupBy("form").count().where("count > 1").select(
        F.col("form").alias("a"), F.col("form").alias("b"), F.lit(1.0).alias("similarity"))
    side = lambda s: names.select(F.col("form").alias(s), F.struct("customer_name", "accounts").alias(f"{s}_name"))
    found = (alike.unionByName(equal).join(side("a"), "a").join(side("b"), "b")
             .where((F.col("a") != F.col("b")) | (F.col("a_name.customer_name") < F.col("b_name.customer_name"))))
    low, high = F.least("a_name", "b_name"), F.greatest("a_name", "b_name")
    return found.select(low["customer_name"].alias("name_a"), high["customer_name"].alias("name_b"), "similarity",
                        low["accounts"].alias("accounts_a"), high["accounts"].alias("accounts_b"))
