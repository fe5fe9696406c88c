"""Tests for the model jobs: accuracy on held-out days and no leakage from those days into training."""

import math
import random
from fractions import Fraction
from itertools import pairwise
from statistics import mean, median

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from dipwatch import Lake
from dipwatch.models.forecast import forecast_daily_totals
from dipwatch.models.incidents import incident_classifier
from dipwatch.models.level_shifts import level_shift_segments, segment
from dipwatch.models.propensity import build_examples, impression_propensity, score
from dipwatch.sources.literals import create_literal_table
from tests.compare import assert_same_rows, run_sql, values
from tests.lakes import day, pageview
from tests.odd_tables import DAYS, make_edge_case_tables


def area_under_curve(labelled_scores):
    df = pd.DataFrame(labelled_scores, columns=["label", "score"])
    num_positives = df.label.sum()
    return (df.score.rank()[df.label].mean() - (num_positives + 1) / 2) / (
        len(df) - num_positives
    )


@pytest.fixture(scope="module")
def changed_root(make_lake):
    """Write the edge-case tables with extra impressions and an extra incident on the last day."""
    tables = make_edge_case_tables()
    tables["pageview"] += [pageview(f"extra{index}", DAYS[-1]) for index in range(200)]
    tables["incidents"] += [
        {"incident_id": 99, "monitor_id": 2, "first_date": DAYS[-1]}
    ]
    return make_lake(**tables)


@pytest.mark.parametrize(
    "job",
    [
        forecast_daily_totals,
        incident_classifier,
        impression_propensity,
        level_shift_segments,
    ],
)
def test_returns_no_rows_without_traffic(spark, idle_root, job):
    assert values(job(spark, idle_root)) == []


class TestForecast:
    @pytest.mark.parametrize("held_out_days", [7, 14])
    def test_outperforms_weekday_median_with_usable_lower_bound(
        self, spark, large_root, held_out_days
    ):
        history = run_sql(
            large_root,
            "SELECT monitor_id, check_date, total, covered FROM $covered_totals",
        )
        actuals = {(row["monitor_id"], row["check_date"]): row for row in history}
        rows = forecast_daily_totals(
            spark, large_root, held_out_days=held_out_days
        ).collect()
        assert all(row.total == actuals[row[:2]]["total"] for row in rows)
        held_out_start = min(row.check_date for row in rows)

        def compute_weekday_median(row):
            training_keys = (
                key
                for key in actuals
                if key[0] == row.monitor_id and key[1] < held_out_start
            )
            return median(
                actuals[key]["total"]
                for key in training_keys
                if key[1].weekday() == row.check_date.weekday()
            )

        non_incident_rows = [row for row in rows if not actuals[row[:2]]["covered"]]
        absolute_error = sum(abs(row.total - row.forecast) for row in non_incident_rows)
        assert absolute_error < sum(
            abs(row.total - compute_weekday_median(row)) for row in non_incident_rows
        )
        assert mean(row.total < row.lower_bound for row in non_incident_rows) <= 0.2
        assert (
            sum(row.lower_bound for row in non_incident_rows)
            >= sum(row.forecast for row in non_incident_rows) / 2
        )

    def test_is_finite_on_edge_cases_and_independent_of_held_out_days(
        self, spark, odd_root, changed_root
    ):
        forecasts_df = forecast_daily_totals(spark, odd_root).drop("total")
        bounds = values(forecasts_df, "lower_bound", "forecast")
        assert len(bounds) == 7 * Lake(spark, odd_root).monitors.count()
        assert all(0 <= lower <= forecast < math.inf for lower, forecast in bounds)
        assert_same_rows(
            forecast_daily_totals(spark, changed_root).drop("total"), forecasts_df
        )


class TestIncidentClassifier:
    def test_ranks_labelled_incidents_first(self, spark, large_root):
        assert (
            area_under_curve(
                values(incident_classifier(spark, large_root), "covered", "score")
            )
            >= 0.9
        )

    def test_no_leakage_from_future_days_or_held_out_labels(
        self, spark, make_lake, odd_root, changed_root
    ):
        def compute_scores(root):
            return incident_classifier(spark, root).select(
                "monitor_id", "check_date", "score"
            )

        tables = make_edge_case_tables()
        before_last_day = f"check_date < '{DAYS[-1]}'"
        baseline_df = compute_scores(odd_root)
        tables["incidents"] += [
            {"incident_id": 99, "monitor_id": 2, "first_date": day(-5)}
        ]
        assert all(
            0 <= probability <= 1 for (probability,) in values(baseline_df, "score")
        )
        assert_same_rows(compute_scores(make_lake(**tables)), baseline_df)
        assert_same_rows(
            compute_scores(changed_root).where(before_last_day),
            baseline_df.where(before_last_day),
        )

    def test_scores_without_labelled_incidents(self, spark, make_lake):
        scores = values(
            incident_classifier(
                spark, make_lake(**make_edge_case_tables() | {"incidents": []})
            ),
            "score",
        )
        assert 0 <= scores[0][0] < scores[-1][0] <= 1


class TestPropensity:
    def test_auc_and_calibration_on_held_out_week(self, spark, large_root):
        rows = values(impression_propensity(spark, large_root), "viewed", "probability")
        assert area_under_curve(rows) >= 0.68
        assert abs(mean(viewed - probability for viewed, probability in rows)) <= 0.06

    def test_scores_every_held_out_pageview_with_saved_model(
        self, spark, odd_root, changed_root, output
    ):
        scored_df = impression_propensity(spark, odd_root, output=output)
        held_out_sql = """SELECT page_view_id, bool_or($shows_epic) AS viewed FROM pageview WHERE page_view_id IS NOT NULL
            GROUP BY ALL HAVING min(received_date) > (SELECT max(received_date) - 7 FROM pageview)"""
        assert_same_rows(scored_df.drop("probability"), run_sql(odd_root, held_out_sql))

        rescored_df = score(
            PipelineModel.load(f"{output}/propensity_model"),
            build_examples(Lake(spark, odd_root).pageviews),
        )
        assert_same_rows(
            rescored_df.join(scored_df, "page_view_id", "left_semi").select(
                *scored_df.columns
            ),
            scored_df,
        )
        assert_same_rows(
            impression_propensity(spark, changed_root).where(
                "page_view_id NOT LIKE 'extra%'"
            ),
            scored_df,
        )

    def test_probability_defaults_to_half_without_training_data(self, spark, make_lake):
        assert values(
            impression_propensity(spark, make_lake(pageview=[pageview("a")]))
        ) == [("a", True, 0.5)]


def greedy_binary_segmentation(series):
    """Segment a series by repeatedly applying the best split across all segments, using exact arithmetic."""

    def compute_cost(start, end):
        subseries = series[start:end]
        return sum(value**2 for value in subseries) - Fraction(
            sum(subseries) ** 2, len(subseries)
        )

    boundaries = [0, len(series)]
    while True:
        candidate_splits = (
            (
                compute_cost(start, end)
                - compute_cost(start, split_index)
                - compute_cost(split_index, end),
                -split_index,
            )
            for start, end in pairwise(boundaries)
            for split_index in range(start + 2, end - 1)
        )
        gain, negated_split_index = max(candidate_splits, default=(0, 0))
        if gain <= compute_cost(0, len(series)) / 20:
            return list(pairwise(boundaries))
        boundaries = sorted([*boundaries, -negated_split_index])


class TestLevelShifts:
    def test_simultaneous_splits_match_sequential_greedy_segmentation(self, spark):
        rng = random.Random(5)
        all_series = [
            [
                rng.randrange(3) * scale + rng.randrange(2)
                for _ in range(rng.randrange(1, 30))
            ]
            for scale in [0, 1, 5, 10**12] * 50
        ]
        rows = (
            {"number": series_id, "values": series}
            for series_id, series in enumerate(all_series)
        )
        segments_df = segment(
            create_literal_table(spark, rows, "number int, values array<bigint>"), 20
        )
        assert values(segments_df, "number", "start", "end") == [
            (series_id, *bounds)
            for series_id, series in enumerate(all_series)
            for bounds in greedy_binary_segmentation(series)
        ]

    @pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
    def test_segments_each_component_over_days_with_pageviews(
        self, spark, request, tables
    ):
        root = request.getfixturevalue(tables)
        days = sorted(
            row["received_date"]
            for row in run_sql(root, "SELECT DISTINCT received_date FROM pageview")
        )
        daily_counts_sql = "SELECT component_type, received_date, count(DISTINCT page_view_id) AS n FROM $views GROUP BY ALL"
        counts = {
            (row["component_type"], row["received_date"]): row["n"]
            for row in run_sql(root, daily_counts_sql)
        }
        expected = []
        for component_type in sorted({name for name, _ in counts}):
            series = [
                counts.get((component_type, received_date), 0) for received_date in days
            ]
            for start, end in greedy_binary_segmentation(series):
                expected.append(
                    (
                        component_type,
                        days[start],
                        days[end - 1],
                        end - start,
                        mean(series[start:end]),
                    )
                )
        assert values(level_shift_segments(spark, root)) == expected
