"""Metrics for the dashboard cards."""
