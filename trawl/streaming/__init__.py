"""Incremental collection with Structured Streaming.

Captures land as Parquet files in a folder; a file stream reads them in
arrival order and ``foreachBatch`` merges each micro-batch into a keyed
store with the same operators the batch jobs use.  The store keeps one
folder per batch id, so a replayed batch rewrites its own folder and a
restart from the checkpoint neither loses nor repeats rows.
"""
