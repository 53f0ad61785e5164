"""Default date ranges for jobs."""

from datetime import date

from tallyhouse.functions.dates import DateRange

# The period that backfills and reports cover.
REPORTING_PERIOD = DateRange(date(2023, 3, 1), date(2023, 6, 30))

# Dates of the first daily runs. Earlier facts are added to a summary in a single initial load.
INITIAL_RUN_DATES = DateRange(date(2023, 4, 28), date(2023, 4, 30))
