"""The monitors that ship with the library, and their impression counts."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from dipwatch.functions.pageviews import AUDIO, EPIC, VIEW
from dipwatch.functions.rules import literal_rule_matches
from dipwatch.operators.catalogue import PAIR
from dipwatch.operators.elements import explode_signals
from dipwatch.operators.isolation import tag_by_conditions
from dipwatch.operators.matching import match_single_rule, prune_for_rules
from dipwatch.operators.totals import count_by_version
from dipwatch.sources import schemas
from dipwatch.sources.lake import Lake
from dipwatch.sources.literals import create_literal_table


@dataclass(frozen=True)
class Monitor:
    """A monitor defined in code. Its fields correspond to the columns of the ``monitors`` table."""

    feature_id: str
    platform_id: str
    thresholds: tuple[int, ...]
    skip_text: str | None = None
    test_text: str | None = None
    test_completed: bool | None = None
    component_type: str | None = None
    component_action: str | None = None

    @property
    def name(self) -> str:
        """The monitor name, formatted as ``feature_id/platform_id``."""
        return f"{self.feature_id}/{self.platform_id}"

    @property
    def device_text(self) -> str:
        """The uppercase platform id, as it appears in ``device_type``."""
        return self.platform_id.upper()


# The built-in monitors in execution order, each with the threshold that daily impressions must exceed.
OLGIL_EPIC_IOS = Monitor(
    "olgil_epic",
    "ios",
    (185000,),
    skip_text=AUDIO,
    test_text="epic",
    test_completed=False,
)
OLGIL_EPIC_ANDROID = Monitor(
    "olgil_epic",
    "android",
    (48305,),
    skip_text=AUDIO,
    test_text="epic",
    test_completed=True,
)
BRAZE_EPIC_IOS = Monitor(
    "braze_epic", "ios", (103000,), component_type=EPIC, component_action=VIEW
)
BRAZE_EPIC_ANDROID = Monitor(
    "braze_epic", "android", (162170,), component_type=EPIC, component_action=VIEW
)
OLGIL_BANNER_IOS = Monitor(
    "olgil_banner",
    "ios",
    (17038,),
    skip_text=AUDIO,
    test_text="banner",
    test_completed=False,
)
BUILTIN_MONITORS = (
    OLGIL_EPIC_IOS,
    OLGIL_EPIC_ANDROID,
    BRAZE_EPIC_IOS,
    BRAZE_EPIC_ANDROID,
    OLGIL_BANNER_IOS,
)


def tag_matches(pageviews: DataFrame, monitors: Sequence[Monitor]) -> DataFrame:
    """Tag pageview rows with the ``monitor_name`` they match, once per matching element, in a single scan."""
    conditions = {monitor.name: literal_rule_matches(monitor) for monitor in monitors}
    # Filter first: most elements match no monitor, and are cheaper to drop than to tag.
    return tag_by_conditions(
        explode_signals(prune_for_rules(pageviews, monitors)).filter(
            reduce(or_, conditions.values())
        ),
        conditions,
    )


def build_monitor_table(spark: SparkSession, monitors: Sequence[Monitor]) -> DataFrame:
    """Build a ``monitors`` table with ids starting at 1 and an additional ``monitor_name`` column."""
    rows = (
        asdict(monitor)
        | {
            "monitor_id": monitor_id,
            "device_text": monitor.device_text,
            "monitor_name": monitor.name,
        }
        for monitor_id, monitor in enumerate(monitors, start=1)
    )
    return create_literal_table(
        spark, rows, f"{schemas.TABLE_SCHEMAS['monitors']}, monitor_name string"
    )


def write_builtin_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Seed the ``features`` and ``monitors`` tables with the built-in monitors, and return the monitors.

    Every catalogue job can then run on them. The write fails rather than overwriting an existing table.
    """
    platforms_by_feature: dict[str, list[str]] = {}
    for monitor in BUILTIN_MONITORS:
        platforms_by_feature.setdefault(monitor.feature_id, []).append(
            monitor.platform_id
        )
    features = (
        {
            "feature_id": feature_id,
            "list_no": list_no,
            "platforms": platforms_by_feature[feature_id],
        }
        for list_no, feature_id in enumerate(platforms_by_feature, start=1)
    )
    create_literal_table(
        spark, features, schemas.TABLE_SCHEMAS["features"]
    ).write.parquet(f"{root}/features.parquet")
    build_monitor_table(spark, BUILTIN_MONITORS).drop("monitor_name").write.parquet(
        f"{root}/monitors.parquet"
    )
    return Lake(spark, root).monitors


def _read_pageviews(spark: SparkSession, root: str, only_day: date | None) -> DataFrame:
    lake = Lake(spark, root)
    return lake.pageviews_on(only_day) if only_day else lake.pageviews


def count_monitor_impressions(pageviews: DataFrame, monitor: Monitor) -> DataFrame:
    """Count one monitor's ``impressions`` per received date and app version."""
    return count_by_version(match_single_rule(pageviews, monitor), "received_date")


def builtin_monitor_counts(
    spark: SparkSession, root: str, *, only_day: date | None = None
) -> DataFrame:
    """Count daily impressions per app version for all built-in monitors, in a single scan."""
    tagged = tag_matches(_read_pageviews(spark, root, only_day), BUILTIN_MONITORS)
    counts = count_by_version(tagged, "monitor_name", "received_date")
    enriched = counts.join(build_monitor_table(spark, BUILTIN_MONITORS), "monitor_name")
    return enriched.select(*PAIR, "received_date", "browser_version", "impressions")


def olgil_epic_ios(
    spark: SparkSession, root: str, *, only_day: date | None = None
) -> DataFrame:
    """Count daily impressions per app version of uncompleted epic experiments on iOS, excluding audio."""
    return count_monitor_impressions(
        _read_pageviews(spark, root, only_day), OLGIL_EPIC_IOS
    )


def olgil_epic_android(
    spark: SparkSession, root: str, *, only_day: date | None = None
) -> DataFrame:
    """Count daily impressions per app version of completed epic experiments on Android, excluding audio."""
    return count_monitor_impressions(
        _read_pageviews(spark, root, only_day), OLGIL_EPIC_ANDROID
    )


def braze_epic_ios(
    spark: SparkSession, root: str, *, only_day: date | None = None
) -> DataFrame:
    """Count daily impressions per app version of the epic component on iOS."""
    return count_monitor_impressions(
        _read_pageviews(spark, root, only_day), BRAZE_EPIC_IOS
    )


def braze_epic_android(
    spark: SparkSession, root: str, *, only_day: date | None = None
) -> DataFrame:
    """Count daily impressions per app version of the epic component on Android."""
    return count_monitor_impressions(
        _read_pageviews(spark, root, only_day), BRAZE_EPIC_ANDROID
    )


def olgil_banner_ios(
    spark: SparkSession, root: str, *, only_day: date | None = None
) -> DataFrame:
    """Count daily impressions per app version of uncompleted banner experiments on iOS, excluding audio."""
    return count_monitor_impressions(
        _read_pageviews(spark, root, only_day), OLGIL_BANNER_IOS
    )
