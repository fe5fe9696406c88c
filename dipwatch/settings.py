"""Settings shared across jobs."""

from datetime import date, datetime, timedelta, timezone

# App platforms, in a feature's default run order.
PLATFORMS = ("ios", "android")

# Dimensions used to break down traffic for root cause analysis.
TRAFFIC_DIMENSIONS = ("browser_version", "country_code", "device_type")

# Only this stage alerts the platform teams.
PRODUCTION = "PROD"
DEFAULT_STAGE = "DEV"


def yesterday(today: date | None = None) -> date:
    """Return the last complete day before ``today``, which defaults to the current UTC date."""
    return (today or datetime.now(timezone.utc).date()) - timedelta(days=1)
