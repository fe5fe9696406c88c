"""Data sources and sinks: input tables, output tables, outboxes and scratch space."""
