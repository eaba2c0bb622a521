"""Structured Streaming jobs over topics and appended table files.

Stateless outputs go to file sinks, which with a checkpoint give
exactly-once results across stops and restarts. Outputs that need history
across micro-batches (per-email amounts, per-account times, latest
identities) keep that history in shared tables and are rebuilt for the keys
each micro-batch touches, with idempotent keyed merges, so a replayed
micro-batch changes nothing.

Every job runs with ``trigger(availableNow=True)`` by default, processing
what has arrived and stopping, which suits a scheduler. With
``available_now=False`` the query keeps running in the background and the
job returns its sink table at once.
"""
