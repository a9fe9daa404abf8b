"""Warehouse tables written by the streaming jobs, in addition to the twenty batch-loaded tables."""

from trastienda.streaming import customers, ledger, purchases, sales

# These tables are append-only. Compaction merges their partial rows, which speeds up reads.
STREAM_TABLES = {
    table.name: table
    for table in (
        sales.LIVE_TICKETS,
        sales.LIVE_SALE_LINES,
        sales.REJECTED_SALE_LINES,
        sales.HOURLY_REVENUE,
        customers.EMAIL_OWNERS,
        customers.ACCEPTED_ROWS,
        customers.REJECTED_CUSTOMERS,
        purchases.DISTINCT_PURCHASE_LINES,
        ledger.LIVE_STOCK,
        ledger.LOW_STOCK_ALERTS,
        ledger.SEEN_SALES,
        ledger.MATCHED_POSTINGS,
        ledger.PENDING_POSTINGS,
    )
}
