"""Data quality: declarative checks, quarantine, freshness, anomaly alerts and audits."""
