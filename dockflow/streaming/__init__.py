"""Structured Streaming jobs.

Each job reads landed files with a declared schema and writes through
``foreachBatch`` into a table partitioned by micro-batch id. A replayed
batch (after a failure between writing and committing) overwrites its own
partition, so restarts neither lose nor repeat rows; the checkpoint records
which files each batch took.
"""
