"""Storage layers: curated table, staging area, quarantine, batch markers and run ledger.

All layers are append-only at the file level. Data is replaced by writing to a new location and pointing readers at it.
"""
