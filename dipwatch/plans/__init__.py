"""Monitoring jobs that turn pageviews into counts, check results and alerts."""
