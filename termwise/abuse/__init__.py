"""Free-trial abuse detection."""
