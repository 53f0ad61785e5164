"""Product catalogue and product sales jobs."""

from tallyhouse.plans.products.daily_totals import product_days_late_refresh
from tallyhouse.plans.products.inserts import (
    sale_batches_commit,
    sale_inserts_validation,
)
from tallyhouse.plans.products.purge import product_catalogue_purge
from tallyhouse.plans.products.replay import product_sales_summary_replay
from tallyhouse.plans.products.reports import (
    product_demand_trend,
    product_double_count_audit,
    product_revenue_ranking,
    top_products_per_day,
)
from tallyhouse.plans.products.tables import (
    product_sales_landing,
    product_tables_setup,
    products_csv_round_trip,
)
from tallyhouse.plans.products.withdrawal import product_run_withdrawal

__all__ = [
    "product_catalogue_purge",
    "product_days_late_refresh",
    "product_demand_trend",
    "product_double_count_audit",
    "product_revenue_ranking",
    "product_run_withdrawal",
    "product_sales_landing",
    "product_sales_summary_replay",
    "product_tables_setup",
    "products_csv_round_trip",
    "sale_batches_commit",
    "sale_inserts_validation",
    "top_products_per_day",
]
