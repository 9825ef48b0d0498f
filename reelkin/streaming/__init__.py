"""Structured Streaming jobs that keep stored tables up to date.

Each ``follow_*`` function takes streaming DataFrames from any source and a location, and starts a query
that can be stopped and resumed from that location. Each ``stream_*`` job replays the tables in a
data directory through one of these functions to backfill a new deployment.
"""
