"""Analytics over the ledger of ingestion runs."""
