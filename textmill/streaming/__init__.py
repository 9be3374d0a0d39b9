"""Structured Streaming versions of the batch jobs.

Each ``start_*`` function takes streaming DataFrames and a checkpoint location and returns the running
query. With an ``interval`` it keeps running; with None it processes the available data and stops.
Micro-batch writes are idempotent, so restarts and replayed batches do not change the results.
"""
