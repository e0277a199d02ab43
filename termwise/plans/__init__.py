"""Orchestration of model builds in a warehouse: full, partial and incremental builds, and rebuilds."""
