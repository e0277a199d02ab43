"""Core models: staging, daily subscription state, lifecycle, attribution, KPIs and history."""
