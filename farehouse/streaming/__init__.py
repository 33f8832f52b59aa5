"""Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all data that has arrived since its last run in the same namespace, then stops.
None uses a watermark: trips arrive weeks late and some timestamps are years ahead, so a watermark
would drop valid rows. Every sink is keyed by batch ID, which makes batch replays idempotent.
"""
