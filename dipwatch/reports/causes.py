"""Root cause analysis for failed checks.

A shortfall has two parts. The amount by which the threshold exceeds the monitor's baseline total is attributed to
the threshold: either an edit raised it since the check last passed, or it was always too high. The amount by which
the day's total fell below the baseline is split among the causes found in the data: fewer records, with or without
a collection gap; tags that differ only in case or padding; and a recent release with a lower impression rate than
the other versions. Each cause is measured in impressions, so they can be ranked. The baseline is computed from the
days before the check started failing, so a persistent fault never becomes the baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.checks import passes
from dipwatch.functions.numbers import zero_if_null
from dipwatch.functions.times import utc_date
from dipwatch.operators.calendar import (
    DAYS_PER_WEEK,
    all_days,
    explode_rows,
    with_hours_seen,
)
from dipwatch.operators.checks import join_thresholds
from dipwatch.operators.edits import with_effective_edit
from dipwatch.operators.incidents import with_incident_coverage
from dipwatch.operators.matching import drop_null_pageview_ids, match_monitors_loosely
from dipwatch.operators.totals import (
    IMPRESSION_KEYS,
    count_per_monitor,
    count_device_records,
    sum_impressions_where,
)
from dipwatch.sources.lake import Lake

# Number of days for which a new release is considered a candidate cause.
RECENT_RELEASE_WINDOW = 3 * DAYS_PER_WEEK

# Contributions of up to this many impressions are treated as rounding error.
_NEGLIGIBLE_THRESHOLD = 0.01

_CHECK_KEYS = ("monitor_id", "check_date", "check_no")
_VOLUME_COLUMNS = ("total", "near_misses", "records")


def alert_cause_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank the likely causes of each failed check on each day, with supporting evidence.

    ``score`` is the share of the missing impressions that a cause explains; causes that explain none are omitted.
    The unexplained residual is attributed to 'feature_fault'. Check 0 is the edited main threshold that was in
    effect on the day.
    """
    lake = Lake(spark, root)
    daily_volumes = with_incident_coverage(
        with_hours_seen(_compute_daily_volumes(lake), lake.pageviews), lake.incidents
    )
    thresholds = F.concat(F.array(zero_if_null("threshold")), "thresholds").cast(
        "array<bigint>"
    )
    checks = (
        join_thresholds(with_effective_edit(daily_volumes, lake.edits), lake.monitors)
        .select("*", F.posexplode(thresholds).alias("check_no", "expected"))
        .withColumn(
            "failed",
            (F.col("expected") > 0) & ~passes(F.col("total"), F.col("expected")),
        )
    )
    failed_checks = _with_baseline_medians(checks).filter("failed")
    check_window = Window.partitionBy(*_CHECK_KEYS)
    explained = F.col("explained")
    return (
        failed_checks.withColumn("causes", _build_causes())
        .select(
            "*",
            F.inline(
                F.array_append("causes", _build_feature_fault_cause(F.col("causes")))
            ),
        )
        .filter(explained > _NEGLIGIBLE_THRESHOLD)
        .select(
            *_CHECK_KEYS,
            "total",
            "expected",
            F.row_number()
            .over(check_window.orderBy(explained.desc(), "cause"))
            .alias("cause_rank"),
            "cause",
            (explained / F.sum(explained).over(check_window)).alias("score"),
            "evidence",
        )
    )


def _compute_version_volumes(lake: Lake) -> DataFrame:
    """Return partial counts of impressions, near misses and all target-device records per monitor, day and version."""
    pageviews = lake.pageviews
    monitors = lake.monitors
    version_keys = ["monitor_id", "received_date", "browser_version"]
    matched = match_monitors_loosely(drop_null_pageview_ids(pageviews), monitors)
    is_strict_match = F.col("strict")
    impressions = (
        count_per_monitor(
            matched,
            IMPRESSION_KEYS,
            ["received_date", "browser_version"],
            flags=["strict"],
        )
        .groupBy(*version_keys)
        .agg(
            sum_impressions_where(is_strict_match).alias("total"),
            sum_impressions_where(~is_strict_match).alias("near_misses"),
        )
    )
    record_counts = count_device_records(
        pageviews, monitors, "received_date", "browser_version"
    )
    date_spine = explode_rows(
        monitors.select("monitor_id"), all_days(pageviews), "received_date"
    )
    return impressions.unionByName(record_counts, allowMissingColumns=True).unionByName(
        date_spine, allowMissingColumns=True
    )


def _compute_daily_volumes(lake: Lake) -> DataFrame:
    """Sum ``_VOLUME_COLUMNS`` per monitor and day, and add ``suspect``, the recent release with the largest loss."""
    first_releases = lake.releases.groupBy("platform_id", "browser_version").agg(
        F.min("released_at").alias("released")
    )
    releases = lake.monitors.join(first_releases, "platform_id").select(
        "monitor_id", "browser_version", "released"
    )
    is_recent = (
        F.datediff("received_date", utc_date("released")) <= RECENT_RELEASE_WINDOW
    )
    volume_sums = [zero_if_null(F.sum(name)).alias(name) for name in _VOLUME_COLUMNS]
    day_window = Window.partitionBy("monitor_id", "received_date")
    total = F.col("total")
    records = F.col("records")
    expected_at_peer_rate = records * F.try_divide(
        F.sum(total).over(day_window) - total, F.sum(records).over(day_window) - records
    )
    # Treat a loss within two standard deviations of the expected count as noise.
    is_suspect = F.col("release").isNotNull() & (
        F.col("loss") > 2 * F.sqrt(F.col("loss") + total)
    )
    return (
        _compute_version_volumes(lake)
        .join(releases, ["monitor_id", "browser_version"], "left")
        .groupBy(
            "monitor_id",
            "received_date",
            F.when(is_recent, F.col("browser_version")).alias("release"),
        )
        .agg(*volume_sums)
        .withColumn("loss", expected_at_peer_rate - total)
        .groupBy("monitor_id", F.col("received_date").alias("check_date"))
        .agg(
            *volume_sums,
            F.max(F.when(is_suspect, F.struct("loss", "release"))).alias("suspect"),
        )
    )


def _with_baseline_medians(checks: DataFrame) -> DataFrame:
    """Add ``usual_<name>`` baseline columns: the medians over a check's normal days before its failure streak.

    A day is normal if it has records, no incident, and at least half the mean total of the passing days. A check
    that has failed from the start uses its first week as the baseline. ``passed_with`` is the last passing threshold.
    """
    cumulative_window = Window.partitionBy("monitor_id", "check_no").orderBy(
        "check_date"
    )
    passed, total = ~F.col("failed"), F.col("total")
    is_below_half_mean = 2 * total < zero_if_null(
        F.avg(F.when(passed, total)).over(cumulative_window)
    )
    is_normal = F.col("is_normal")
    metric_names = (*_VOLUME_COLUMNS, "hours_seen")
    medians = (
        F.percentile(F.when(is_normal, F.col(name)), 0.5)
        .over(cumulative_window)
        .alias(name)
        for name in metric_names
    )
    is_warmup = ~F.bool_or(passed & is_normal).over(cumulative_window) & (
        F.count_if(is_normal).over(cumulative_window) <= DAYS_PER_WEEK
    )
    return (
        checks.withColumn(
            "is_normal",
            ~F.col("covered") & (F.col("records") > 0) & ~is_below_half_mean,
        )
        .withColumn("usual", F.when(passed | is_warmup, F.struct(*medians)))
        .withColumn("usual", F.last("usual", ignorenulls=True).over(cumulative_window))
        .withColumn(
            "passed_with",
            F.last(F.when(passed, F.col("expected")), ignorenulls=True).over(
                cumulative_window
            ),
        )
        .withColumns(
            {
                f"usual_{name}": zero_if_null(F.col("usual")[name])
                for name in metric_names
            }
        )
    )


def _build_cause(
    name: str, explained: Column, evidence_template: str, *format_args: Column | str
) -> Column:
    return F.struct(
        F.lit(name).alias("cause"),
        F.greatest(explained, F.lit(0.0)).alias("explained"),
        F.format_string(evidence_template, *format_args).alias("evidence"),
    )


def _build_feature_fault_cause(causes: Column) -> Column:
    shortfall = F.greatest("usual_total", F.col("expected") + 1) - F.col("total")
    residual = F.aggregate(
        causes, shortfall, lambda acc, cause: acc - cause["explained"]
    )
    incident_note = F.when(F.col("covered"), "an incident is noted").otherwise(
        "no incident is noted"
    )
    return _build_cause(
        "feature_fault",
        residual,
        "Nothing else in the data explains it; %s",
        incident_note,
    )


def _build_causes() -> Column:
    """Build an array of structs with each ``cause``, the impressions ``explained`` by it and its ``evidence`` text."""
    traffic_ratio = F.try_divide("records", "usual_records")
    traffic_loss = F.col("usual_total") * (1 - traffic_ratio)
    is_stalled = F.col("hours_seen") < F.col("usual_hours_seen")
    threshold_excess = F.col("expected") + 1 - F.col("usual_total")
    was_raised = F.col("expected") > F.coalesce("passed_with", "expected")
    return F.array(
        _build_cause(
            "release",
            F.col("suspect.loss"),
            "Release %s lags behind the other versions",
            "suspect.release",
        ),
        _build_cause(
            "collector_stall",
            F.when(is_stalled, traffic_loss),
            "Records came in %d hours of the day",
            "hours_seen",
        ),
        _build_cause(
            "renamed_tag",
            F.col("near_misses")
            - F.col("usual_near_misses") * zero_if_null(traffic_ratio),
            "%d pageviews miss only by case or padding, usually %.0f",
            "near_misses",
            "usual_near_misses",
        ),
        _build_cause(
            "traffic_shift",
            F.when(~is_stalled, traffic_loss),
            "%d records came from its devices, usually %.0f",
            "records",
            "usual_records",
        ),
        _build_cause(
            "threshold_edit",
            F.when(was_raised, threshold_excess),
            "Edit %d raised the threshold; the usual total is %.0f",
            "edit_id",
            "usual_total",
        ),
        _build_cause(
            "threshold_too_high",
            F.when(~was_raised, threshold_excess),
            "The usual total is only %.0f",
            "usual_total",
        ),
    )
