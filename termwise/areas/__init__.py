"""Sales and support analytics, built from the CRM change log and help desk tickets."""
