"""Streaming jobs that incrementally update tables from raw feeds.

Rows can arrive weeks late and must never be dropped, so no watermark could safely evict state.
The jobs therefore persist their state in tables rather than in Spark's state store.
"""
