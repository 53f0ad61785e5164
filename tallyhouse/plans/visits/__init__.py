"""Pipelines for store door counter readings."""

from tallyhouse.plans.visits.lines import (
    resent_visit_files,
    visit_files_load,
    visit_lines_conform,
)
from tallyhouse.plans.visits.models import (
    store_visitors_forecast,
    store_weekday_clusters,
)
from tallyhouse.plans.visits.reports import store_reporting_gaps, store_weekly_visits
from tallyhouse.plans.visits.summary import (
    store_visits_replay,
    store_visits_summary_daily,
    visit_tables_reset,
)

__all__ = [
    "resent_visit_files",
    "store_reporting_gaps",
    "store_visitors_forecast",
    "store_visits_replay",
    "store_visits_summary_daily",
    "store_weekday_clusters",
    "store_weekly_visits",
    "visit_files_load",
    "visit_lines_conform",
    "visit_tables_reset",
]
