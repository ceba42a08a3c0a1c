"""Structured Streaming jobs: facets, text counts, file ingest and keyed loads.

Every stream runs with a checkpoint folder, so a stopped job restarts from its
last committed micro-batch. Sinks write each micro-batch under its batch id,
overwriting on a retry, which makes a replayed batch harmless.
"""
