"""Jobs that span multiple business domains."""

from tallyhouse.plans.company.audits import (
    foreign_key_violations,
    late_rows_audit,
    primary_key_violations,
)
from tallyhouse.plans.company.handover import nightly_schedule_handover
from tallyhouse.plans.company.nightly import nightly_run
from tallyhouse.plans.company.overview import daily_business_overview

__all__ = [
    "daily_business_overview",
    "foreign_key_violations",
    "late_rows_audit",
    "nightly_run",
    "nightly_schedule_handover",
    "primary_key_violations",
]
