"""Structured Streaming jobs that incrementally update stored tables.

Corrections to reports and prices can arrive arbitrarily late, so no watermark could safely evict
state. The jobs therefore keep their state in stored tables instead of the state store, and each
micro-batch is an idempotent merge. A restart replays at most the last batch.
"""
