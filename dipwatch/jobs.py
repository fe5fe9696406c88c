"""Job registry. Each job takes a SparkSession and the root path of the input tables, and returns a DataFrame.

Jobs that write data accept an ``output`` directory, which defaults to session-scoped scratch space.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dipwatch.executions.audits import (
    execution_cost_by_monitor,
    missed_monitor_runs,
    request_polling_audit,
)
from dipwatch.executions.requests import (
    decode_requests,
    requeue_pending_requests,
    worker_error_alarm,
)
from dipwatch.executions.results import (
    alert_outbox,
    recheck_stored_executions,
    stored_result_summaries,
)
from dipwatch.executions.states import execution_state_upsert
from dipwatch.models.baselines import (
    adaptive_baseline,
    clipped_baseline,
    trailing_anomaly_scores,
)
from dipwatch.models.forecast import forecast_daily_totals
from dipwatch.models.incidents import incident_classifier
from dipwatch.models.level_shifts import level_shift_segments
from dipwatch.models.propensity import impression_propensity
from dipwatch.plans.backfill import monitoring_backfill
from dipwatch.plans.builtin import (
    braze_epic_android,
    braze_epic_ios,
    builtin_monitor_counts,
    olgil_banner_ios,
    olgil_epic_android,
    olgil_epic_ios,
    write_builtin_catalogue,
)
from dipwatch.plans.catalogue import (
    catalogue_monitoring_run,
    catalogue_validation,
    check_history,
    check_summary_messages,
)
from dipwatch.plans.custom import custom_monitors_isolated
from dipwatch.plans.cycle import run_cycle
from dipwatch.plans.daily import daily_alert_preview, daily_monitoring_run, run_daily
from dipwatch.plans.scheduler import scheduler_dry_run, scheduler_start_queries
from dipwatch.plans.single import run_monitor, single_monitor_run
from dipwatch.plans.sql_monitors import sql_monitor_run
from dipwatch.reports.causes import alert_cause_ranking
from dipwatch.reports.components import component_action_funnel, rolling_weekly_reach
from dipwatch.reports.cube import impressions_cube
from dipwatch.reports.data_quality import (
    daily_load_health,
    late_arrival_impact,
    repeated_pageview_audit,
    traffic_mix_drift,
)
from dipwatch.reports.drops import drop_attribution_by_version, drop_drilldown
from dipwatch.reports.experiments import (
    experiment_variant_balance,
    frequent_test_combinations,
)
from dipwatch.reports.releases import release_regression_check, version_adoption
from dipwatch.reports.rules import (
    monitor_coverage_gaps,
    monitor_filter_funnel,
    monitor_near_misses,
    monitor_overlap,
)
from dipwatch.reports.sketches import (
    approx_daily_totals,
    approx_delay_quantiles,
    approx_frequent_paths,
    approx_reach_rollup,
)
from dipwatch.reports.thresholds import (
    alert_episodes,
    point_in_time_checks,
    threshold_backtest,
    threshold_suggestions,
)
from dipwatch.reports.totals import (
    heavy_browser_inflation,
    platform_weekly_comparison,
    top_impression_paths,
    version_overcount,
)
from dipwatch.reports.visits import impression_entry_paths
from dipwatch.streaming.completion import stream_request_completion
from dipwatch.streaming.counts import stream_daily_totals, stream_sliding_impressions
from dipwatch.streaming.crossings import stream_threshold_crossing
from dipwatch.streaming.silence import stream_silence_gaps
from dipwatch.streaming.versions import stream_new_versions
from dipwatch.streaming.worker import worker_queue_run
from dipwatch.tables.day_partitions import pageview_day_partitions
from dipwatch.tables.event_counts import incremental_counts_merge
from dipwatch.tables.extracts import (
    counts_result_files,
    monitor_impression_extract,
    sampled_monitor_preview,
)
from dipwatch.tables.flat import flatten_ab_tests, flatten_component_events
from dipwatch.tables.latest_records import pageview_latest_records

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    # Monitoring runs
    monitoring_backfill,
    write_builtin_catalogue,
    builtin_monitor_counts,
    olgil_epic_ios,
    olgil_epic_android,
    braze_epic_ios,
    braze_epic_android,
    olgil_banner_ios,
    catalogue_monitoring_run,
    catalogue_validation,
    check_history,
    check_summary_messages,
    custom_monitors_isolated,
    sql_monitor_run,
    run_daily,
    daily_monitoring_run,
    daily_alert_preview,
    scheduler_dry_run,
    scheduler_start_queries,
    run_cycle,
    run_monitor,
    single_monitor_run,
    # Request queue and executions
    execution_cost_by_monitor,
    missed_monitor_runs,
    request_polling_audit,
    decode_requests,
    worker_error_alarm,
    requeue_pending_requests,
    recheck_stored_executions,
    alert_outbox,
    stored_result_summaries,
    execution_state_upsert,
    # Derived tables
    pageview_day_partitions,
    incremental_counts_merge,
    monitor_impression_extract,
    counts_result_files,
    sampled_monitor_preview,
    flatten_ab_tests,
    flatten_component_events,
    pageview_latest_records,
    # Reports
    alert_cause_ranking,
    component_action_funnel,
    rolling_weekly_reach,
    impressions_cube,
    daily_load_health,
    late_arrival_impact,
    repeated_pageview_audit,
    traffic_mix_drift,
    drop_attribution_by_version,
    drop_drilldown,
    experiment_variant_balance,
    frequent_test_combinations,
    release_regression_check,
    version_adoption,
    monitor_filter_funnel,
    monitor_near_misses,
    monitor_overlap,
    monitor_coverage_gaps,
    approx_daily_totals,
    approx_reach_rollup,
    approx_delay_quantiles,
    approx_frequent_paths,
    threshold_suggestions,
    threshold_backtest,
    point_in_time_checks,
    alert_episodes,
    version_overcount,
    top_impression_paths,
    heavy_browser_inflation,
    platform_weekly_comparison,
    impression_entry_paths,
    # Baselines and models
    trailing_anomaly_scores,
    clipped_baseline,
    adaptive_baseline,
    forecast_daily_totals,
    incident_classifier,
    level_shift_segments,
    impression_propensity,
    # Streaming jobs
    stream_request_completion,
    stream_daily_totals,
    stream_sliding_impressions,
    stream_threshold_crossing,
    stream_silence_gaps,
    stream_new_versions,
    worker_queue_run,
)
