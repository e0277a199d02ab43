"""Read raw feeds, and publish and read stored tables."""
