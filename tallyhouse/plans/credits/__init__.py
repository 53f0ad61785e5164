"""CSV ingestion and reports for screen credits."""

from tallyhouse.plans.credits.records import principals_csv_read
from tallyhouse.plans.credits.reports import (
    frequent_people_approx,
    occupation_counts,
    top_people_per_occupation,
)

__all__ = [
    "frequent_people_approx",
    "occupation_counts",
    "principals_csv_read",
    "top_people_per_occupation",
]
