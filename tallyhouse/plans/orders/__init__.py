"""Customer orders aggregated by date."""

from tallyhouse.plans.orders.corrections import orders_corrections_upsert
from tallyhouse.plans.orders.summary import (
    orders_day_refresh,
    orders_stale_days,
    orders_summary_daily,
    orders_summary_replay,
)
from tallyhouse.plans.orders.trend import orders_revenue_trend

__all__ = [
    "orders_corrections_upsert",
    "orders_day_refresh",
    "orders_revenue_trend",
    "orders_stale_days",
    "orders_summary_daily",
    "orders_summary_replay",
]
