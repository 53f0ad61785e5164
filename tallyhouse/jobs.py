"""Registry of jobs that run on a directory of input tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import accounts, company, credits, orders, products, sales, visits

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        orders,
        sales,
        products,
        visits,
        accounts,
        credits,
        company,
        streaming,
    )
    for name in package.__all__
}
