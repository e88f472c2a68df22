"""Marketing leads joined to their closed deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, isnull, lit

from martwright.functions.labels import label_or_unknown, or_unknown
from martwright.functions.times import (
    SECONDS_PER_DAY,
    date_key,
    days_between,
    epoch_seconds,
)
from martwright.operators.skew import AggregationSpec, skew_join, aggregate_and_join
from martwright.sources.tables import Sources

LEAD_LABELS = ("origin", "business_segment", "lead_type", "lead_behaviour_profile")
SALES_TEAM_COLUMNS = ("sdr_id", "sr_id")
_MQL_COLUMNS = {"origin", "first_contact_date_key"}
_DELAY = "conversion_delay_days"
_DECLARED = "declared_monthly_revenue"


def leads(sources: Sources, deals: DataFrame | None = None) -> DataFrame:
    """Left join leads to deals on `mql_id`, returning one row per match or unmatched lead.

    Any matching deal marks a lead as converted. Labels are cleaned, and missing labels and staff
    ids default to 'unknown'. Pass `deals` to override the closed deals when extra columns are needed.
    """
    if deals is None:
        deals = sources["closed_deals"]
    joined = skew_join(
        sources["mql"],
        deals.withColumn("is_converted", lit(1)),
        "mql_id",
        sources.hot_keys("mql", "mql_id"),
        sources.hot_keys("closed_deals", "mql_id"),
        how="left",
    )
    return joined.withColumns(
        {
            **{label: label_or_unknown(label) for label in LEAD_LABELS},
            **{role: or_unknown(role) for role in SALES_TEAM_COLUMNS},
            "is_converted": coalesce("is_converted", lit(0)),
            "conversion_delay_days": days_between("first_contact_date", "won_date"),
            "first_contact_date_key": date_key("first_contact_date"),
            "won_date_key": date_key("won_date"),
        }
    )


def lead_totals(
    sources: Sources, *columns: str, origin: str | None = None
) -> DataFrame:
    """Return `units`, `is_converted` and `columns`; each row aggregates `units` rows of `leads`.

    Leads and deals are pre-aggregated so duplicate ids cannot fan out the join. Declared revenue is
    a sum and conversion delay a mean; each is non-null for all of a row's units or for none.
    """
    mqls = sources["mql"].withColumns(
        {
            "origin": label_or_unknown("origin"),
            "first_contact_date_key": date_key("first_contact_date"),
        }
    )
    if origin is not None:
        mqls = mqls.filter(col("origin") == origin)
    deals = sources["closed_deals"].withColumns(
        {
            **{
                label: label_or_unknown(label)
                for label in set(LEAD_LABELS) - _MQL_COLUMNS
            },
            **{role: or_unknown(role) for role in SALES_TEAM_COLUMNS},
        }
    )
    lead_group_by = sorted(_MQL_COLUMNS.intersection(columns))
    deal_group_by = sorted(set(columns) - _MQL_COLUMNS - {_DELAY, _DECLARED})
    if _DELAY in columns:
        lead_group_by.append(isnull("first_contact_date"))
        deal_group_by.append(isnull("won_date"))
    if _DECLARED in columns:
        deal_group_by.append(isnull(_DECLARED))

    lead_aggs = [
        count("*").alias("leads"),
        avg(epoch_seconds("first_contact_date")).alias("contacted"),
    ]
    deal_aggs = [
        count("*").alias("deals"),
        avg(epoch_seconds("won_date")).alias("won"),
        F.sum(_DECLARED).alias(_DECLARED),
    ]
    joined = aggregate_and_join(
        AggregationSpec(
            mqls, sources.hot_keys("mql", "mql_id"), lead_group_by, lead_aggs
        ),
        AggregationSpec(
            deals, sources.hot_keys("closed_deals", "mql_id"), deal_group_by, deal_aggs
        ),
        "mql_id",
        how="left",
    )
    return joined.withColumns(
        {
            "units": expr("leads * coalesce(deals, 1)"),
            "is_converted": expr("int(deals IS NOT NULL)"),
            _DELAY: expr("double(won - contacted)") / SECONDS_PER_DAY,
            _DECLARED: col(_DECLARED) * col("leads"),
        }
    ).select("units", "is_converted", *columns)
