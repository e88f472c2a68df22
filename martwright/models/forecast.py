"""Daily revenue forecasts per customer state.

Most states have too few sales to model separately, so trend, weekday effects and seasonality are
fitted on the whole marketplace, and the curve is scaled to each state's revenue.

All history is used, with exponentially decaying weights. One ridge regression handles any history
length: its fixed penalties shrink trend and seasonality towards zero until there is enough data.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    expr,
    greatest,
    lit,
    posexplode,
)

from martwright.functions.labels import or_unknown
from martwright.functions.measures import revenue
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.warehouse.sales import sales

# Decay half-lives in days, for the shape of the curve and for each state's level.
_SHAPE_HALF_LIFE = 3 * 365
_LEVEL_HALF_LIFE = 91
# Enough annual Fourier terms to capture a peak that lasts a few weeks.
_NUM_HARMONICS = 16
_DAYS_PER_YEAR = 365.25

_WEEKDAY_PENALTY = 1.0
_TREND_PENALTY = 1.0
_SEASON_PENALTY = 20.0


def revenue_forecast(sources: Sources, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual revenue per state for `days` days, fit on sales before `start`."""
    daily = materialize(
        sales(sources, "customer_state", "purchase_day", "item_total_value")
        .groupBy(
            or_unknown("customer_state").alias("customer_state"),
            date_diff("purchase_day", lit(start)).alias("offset"),
        )
        .agg(revenue().alias("revenue"))
    )
    history = daily.filter("offset < 0")
    # Safe to collect: one row per calendar day.
    market_revenue = dict(history.groupBy("offset").agg(F.sum("revenue")).collect())
    decayed_revenue = F.sum(
        col("revenue") * _decay_weight(col("offset"), _LEVEL_HALF_LIFE)
    )
    return (
        history.groupBy("customer_state")
        .agg(greatest(decayed_revenue, lit(0.0)).alias("recent"))
        .select(
            "*",
            posexplode(lit(_forecast_daily_weights(market_revenue, days))).alias(
                "offset", "weight"
            ),
        )
        .join(daily, ["customer_state", "offset"], "left")
        .select(
            "customer_state",
            date_add(lit(start), "offset").alias("forecast_day"),
            expr("coalesce(revenue, 0) AS actual_revenue"),
            expr("recent * weight AS forecast_revenue"),
        )
    )


def _forecast_daily_weights(market_revenue: dict[int, float], days: int) -> list[float]:
    """Forecast daily marketplace revenue as a fraction of its decay-weighted historical total."""
    trading_days = np.array(
        sorted(offset for offset, value in market_revenue.items() if value > 0)
    )
    if not len(trading_days):
        return [0.0] * days
    design, penalties = _build_design_matrix(trading_days)
    weighted = design.T * _decay_weight(
        trading_days - trading_days[-1], _SHAPE_HALF_LIFE
    )
    log_revenue = np.log([market_revenue[offset] for offset in trading_days])
    coefficients = np.linalg.solve(
        weighted @ design + np.diag(penalties), weighted @ log_revenue
    )

    past_days = np.arange(trading_days[0], 0)
    decay = _decay_weight(past_days, _LEVEL_HALF_LIFE)
    total_weight, trading_weight = (
        np.bincount(past_days % 7, w, 7)
        for w in (decay, decay * np.isin(past_days, trading_days))
    )
    # A weekday that has not been observed yet is assumed to be a trading day.
    trading_probability = np.divide(
        trading_weight, total_weight, out=np.ones(7), where=total_weight > 0
    )

    def predict(offsets: np.ndarray) -> np.ndarray:
        return (
            np.exp(_build_design_matrix(offsets)[0] @ coefficients)
            * trading_probability[offsets % 7]
        )

    decayed_total = predict(past_days) @ decay
    return (
        (predict(np.arange(days)) / decayed_total).tolist()
        if decayed_total > 0
        else [0.0] * days
    )


def _build_design_matrix(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept, weekday, trend and Fourier terms per day, and each column's penalty."""
    days = offsets[:, None]
    angles = 2 * np.pi * days / _DAYS_PER_YEAR * np.arange(1, _NUM_HARMONICS + 1)
    groups = [
        (np.ones(days.shape), 0.0),
        (days % 7 == np.arange(7), _WEEKDAY_PENALTY),
        (days / _DAYS_PER_YEAR, _TREND_PENALTY),
        (np.hstack([np.sin(angles), np.cos(angles)]), _SEASON_PENALTY),
    ]
    penalties = [np.full(columns.shape[1], penalty) for columns, penalty in groups]
    return np.hstack([columns for columns, _ in groups]), np.concatenate(penalties)


def _decay_weight(offset: Column | np.ndarray, half_life: int) -> Column | np.ndarray:
    return 2.0 ** (offset / half_life)
