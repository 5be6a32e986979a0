"""Structured Streaming jobs over export files as they arrive.

Each job reads new files with a file stream and merges every micro-batch
into a snapshot store (``thali.sources.snapshots``) from ``foreachBatch``.
The stream checkpoint records which files were read; the store's manifest
records which micro-batches were merged, so a micro-batch replayed after a
stop is recognised and skipped.  Together they give exactly-once results
for any micro-batch split and any number of restarts.
"""
