"""Person-level customer analytics: cohort retention, RFM scoring and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, when

from martwright.functions.measures import exact_revenue, orders_count
from martwright.functions.times import month_label, month_number
from martwright.operators.components import connected_components
from martwright.operators.ranking import add_running_total
from martwright.operators.skew import HotKeys, lookup_join
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.warehouse.sales import order_rows, sales
from martwright.warehouse.summaries import PURCHASED

PERSON_KEY = "customer_unique_id"

_NUM_QUANTILES = 5
_DECIMAL_TYPE = "decimal(38, 6)"
# SQL expression for the metric behind each score, cast to an exact decimal.
_RFM_SCORE_INPUTS = {
    "recency_score": f"cast(last_purchase_at - timestamp_ntz'1970-01-01' AS {_DECIMAL_TYPE})",
    "frequency_score": f"cast(orders_count AS {_DECIMAL_TYPE})",
    "money_score": f"cast(value AS {_DECIMAL_TYPE})",
}


def cohort_retention(sources: Sources) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    active_months = (
        order_rows(sources, {PERSON_KEY})
        .filter(f"{PERSON_KEY} IS NOT NULL AND {PURCHASED} IS NOT NULL")
        .groupBy(PERSON_KEY)
        # The set of calendar months stays small regardless of a customer's order count.
        .agg(collect_set(month_number(PURCHASED)).alias("months"))
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
    )
    active_counts = active_months.groupBy("cohort", "month").agg(
        count("*").alias("active_people")
    )
    # Every customer is active in their first month, so that month's count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort"))
    return active_counts.select(
        month_label("cohort").alias("cohort_month"),
        F.expr("month - cohort AS months_since"),
        "active_people",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention_pct", F.expr("100 * active_people / cohort_size"))


def value_scores(sources: Sources) -> DataFrame:
    """Score each customer by recency, frequency and monetary (RFM) quintile, from 1 to 5.

    Tied values get the same score.
    """
    customers = materialize(
        sales(sources, PERSON_KEY, PURCHASED, "item_total_value")
        .filter(f"{PERSON_KEY} IS NOT NULL AND {PURCHASED} IS NOT NULL")
        .groupBy(PERSON_KEY)
        .agg(
            F.max(PURCHASED).alias("last_purchase_at"),
            orders_count().alias("orders_count"),
            exact_revenue().alias("value"),
        )
    )
    revenue = col("value").cast("double").alias("revenue")
    return customers.select(
        PERSON_KEY, "last_purchase_at", "orders_count", revenue, *_scores(customers)
    )


def _scores(customers: DataFrame) -> list[Column]:
    """Build the RFM score columns from quintile upper bounds, collecting at most 15 rows."""
    stack_args = ", ".join(
        f"'{name}', {expr}" for name, expr in _RFM_SCORE_INPUTS.items()
    )
    unpivoted = customers.selectExpr(
        f"stack({len(_RFM_SCORE_INPUTS)}, {stack_args}) AS (score, level)"
    )
    running_counts = add_running_total(
        unpivoted.groupBy("score", "level").count(), "count", ["score", "level"]
    )
    # Every customer appears once per score, so taking the running count modulo the number of
    # customers removes the rows of earlier scores.
    num_customers = f"(total div {len(_RFM_SCORE_INPUTS)})"
    quantile = F.expr(
        f"1 + {_NUM_QUANTILES} * ((running - count) % {num_customers}) div {num_customers} AS grade"
    )
    upper_bounds = sorted(
        running_counts.groupBy("score", quantile)
        .agg(F.max("level").alias("level"))
        .collect()
    )

    def build_score(name: str) -> Column:
        value = F.expr(_RFM_SCORE_INPUTS[name])
        cases = [
            when(value <= row.level, row.grade)
            for row in upper_bounds
            if row.score == name
        ]
        return coalesce(*cases, lit(_NUM_QUANTILES)).alias(name)

    return [build_score(name) for name in _RFM_SCORE_INPUTS]


def identity_groups(sources: Sources) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by shared person ids.

    Only accounts with multiple person ids can link two people, so connected components runs on
    just those few edges. Every other account inherits the group of its person id.
    """
    customers = (
        sources["customers"]
        .filter("customer_id IS NOT NULL")
        .select("customer_id", PERSON_KEY)
    )
    accounts = materialize(
        customers.groupBy("customer_id").agg(
            F.min(PERSON_KEY).alias("node"),
            (F.min(PERSON_KEY) != F.max(PERSON_KEY)).alias("links_people"),
        )
    )
    hot_keys = sources.hot_keys("customers", "customer_id")
    edges = lookup_join(
        customers, accounts.filter("links_people"), "customer_id", hot_keys, "inner"
    )
    components = connected_components(edges.select("node", PERSON_KEY))

    # The prefixes stop an account with no person id from colliding with a person of the same id.
    group_key = F.expr(
        "coalesce('person ' || coalesce(component, node), 'account ' || customer_id)"
    )
    with_components = lookup_join(
        accounts, components, "node", HotKeys(accounts, "node")
    )
    memberships = materialize(
        with_components.select("customer_id", group_key.alias("group"))
    )
    groups = memberships.groupBy("group").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(
        memberships, groups, "group", HotKeys(memberships, "group")
    ).drop("group")
