"""Restartable Structured Streaming versions of the clickstream preparation and reports."""
