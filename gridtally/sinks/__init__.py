"""Idempotent sinks: retrying a write neither duplicates nor loses rows."""
