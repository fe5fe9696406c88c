"""Tables derived from pageviews and persisted for downstream jobs and users."""
