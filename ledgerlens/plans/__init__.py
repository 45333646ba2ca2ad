"""Batch plans: the audit run, backfills, partitioned lake writes, quarantine, history and incremental merges."""
