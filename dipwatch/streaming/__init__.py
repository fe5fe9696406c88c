"""Structured Streaming jobs that incrementally update tables as files arrive.

These jobs accept arbitrarily late data, so none uses a watermark. State that grows with traffic is therefore
stored in date-partitioned tables, and each micro-batch reads only the partitions it affects. Spark's state store
holds only small aggregates. A job restarted with the same output directory resumes from its checkpoint.
"""
