"""Summary tables maintained incrementally with Structured Streaming.

The ``take_*`` functions are handlers that apply one micro-batch to the stored tables; pass one to
``batches.start`` to run it on any stream. The ``stream_*`` functions replay an input table through
a handler, and ``feeds.start_feed`` runs a handler on new files as they land in an input table.

The stored tables are the only state. There are no watermarks, so late data is never dropped.
"""

from tallyhouse.streaming.accounts import stream_account_summary
from tallyhouse.streaming.credits import stream_top_occupations
from tallyhouse.streaming.orders import stream_orders_closed_days, stream_orders_summary
from tallyhouse.streaming.products import stream_product_windows
from tallyhouse.streaming.sales import stream_sales_summary
from tallyhouse.streaming.visits import (
    stream_store_latest_day,
    stream_visit_lines_ingest,
)

__all__ = [
    "stream_account_summary",
    "stream_orders_closed_days",
    "stream_orders_summary",
    "stream_product_windows",
    "stream_sales_summary",
    "stream_store_latest_day",
    "stream_top_occupations",
    "stream_visit_lines_ingest",
]
