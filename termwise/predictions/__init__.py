"""Predictive models trained on historical outcomes: trial abuse, lead quality, churn and expansion."""
