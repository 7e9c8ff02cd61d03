"""Structured Streaming jobs that keep the sales fact, store-day totals and ledger balances current."""
