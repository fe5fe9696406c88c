"""Alert routing and message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.settings import PRODUCTION

# Alert reasons.
CHECK_FAILED = "check_failed"
RUN_FAILED = "run_failed"

# Fixed alert text and the non-production recipient.
SUBJECT_PREFIX = "Data Lake Monitoring | Check Failed for "
RUN_FAILED_MESSAGE = (
    "The monitor's query did not complete, so its results couldn't be checked."
)
TEST_TARGET = "testing-alerts"


def alert_subject(feature_id: Column | str) -> Column:
    """Build the subject line for a feature's alerts."""
    return F.concat(F.lit(SUBJECT_PREFIX), feature_id)


def alert_target(stage: Column, team: Column | None = None) -> Column:
    """Return the recipient: ``team`` (default: ``platform_id``) in production, otherwise ``TEST_TARGET``."""
    return F.when(
        stage == PRODUCTION, F.col("platform_id") if team is None else team
    ).otherwise(TEST_TARGET)
