"""Incremental jobs: Structured Streaming queries whose batches are applied
with ``foreachBatch`` so that every write is idempotent under replay."""
