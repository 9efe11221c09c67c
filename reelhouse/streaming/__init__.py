"""Structured Streaming versions of landing, typing and the fact upsert, plus alerts.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off: file sinks and key-merging foreachBatch writers
make each record count exactly once.
"""
