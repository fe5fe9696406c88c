"""Batch jobs that process the request queue, the state log and the stored results of query executions."""
