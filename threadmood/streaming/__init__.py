"""Structured Streaming jobs that incrementally update tables and reports.

No watermarks are used: comments can arrive weeks late or be dated years in the future, so none
would be safe. Jobs keep per-record state in Parquet instead of the state store.
"""
