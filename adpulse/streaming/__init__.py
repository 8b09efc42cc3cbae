"""Structured Streaming jobs over delivered log lines.

Bronze: delivered lines arrive as files.  Silver: ``start_ingest`` types, validates and
de-duplicates them into the typed table with ``foreachBatch`` - each batch keeps a line's
earliest delivery and skips identities already stored, so a replayed or re-delivered
batch adds nothing.  Gold: running aggregates read the silver table as a file stream and
keep their totals in Spark's checkpointed state, publishing a snapshot after each batch.
"""
