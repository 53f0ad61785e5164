"""Sales rep transactions, aggregated by rep, region and country."""

from tallyhouse.plans.sales.audits import (
    reps_missing_from_report,
    sales_join_losses,
    sales_null_totals_audit,
    sales_rep_report_drift,
)
from tallyhouse.plans.sales.history import (
    rep_region_history_update,
    sales_summary_as_of_region,
)
from tallyhouse.plans.sales.reports import (
    country_sales_rollup,
    rep_totals_create_if_absent,
    reps_with_country,
    sale_amount_quantiles_approx,
    sales_rep_report,
    top_reps_per_country,
    transactions_with_country,
)
from tallyhouse.plans.sales.restart import sales_summary_restart
from tallyhouse.plans.sales.summary import (
    sales_summary_catch_up,
    sales_summary_daily,
    sales_summary_replay,
    sales_window_totals,
)

__all__ = [
    "country_sales_rollup",
    "rep_region_history_update",
    "rep_totals_create_if_absent",
    "reps_missing_from_report",
    "reps_with_country",
    "sale_amount_quantiles_approx",
    "sales_join_losses",
    "sales_null_totals_audit",
    "sales_rep_report",
    "sales_rep_report_drift",
    "sales_summary_as_of_region",
    "sales_summary_catch_up",
    "sales_summary_daily",
    "sales_summary_replay",
    "sales_summary_restart",
    "sales_window_totals",
    "top_reps_per_country",
    "transactions_with_country",
]
