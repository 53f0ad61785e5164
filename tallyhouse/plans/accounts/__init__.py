"""Jobs that aggregate ledger postings by account."""

from tallyhouse.plans.accounts.ledger import ledger_period_close
from tallyhouse.plans.accounts.reports import (
    account_monthly_totals,
    active_accounts_approx,
)

__all__ = [
    "account_monthly_totals",
    "active_accounts_approx",
    "ledger_period_close",
]
