"""Spark jobs that detect when an app feature stops being shown.

A *monitor* defines which pageviews show a given feature on a given platform. Its daily *total* is the number of
distinct pageviews per app version, summed across versions. Each of its *checks* passes only if that
total exceeds a threshold.
"""

from dipwatch.sources.lake import Lake

__all__ = ["Lake"]
