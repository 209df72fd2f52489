"""Structured Streaming queries for the lake's layers.

Each function takes a stream and returns a writer, for which the caller sets a checkpoint and a
trigger; ``run_available_now`` does both for scheduled jobs. Every sink either uses Spark's
exactly-once file sink or is idempotent per batch, so a restart neither loses nor duplicates rows.
"""
