import math
from collections import defaultdict
from datetime import date, datetime

import pytest

from tallyhouse.errors import ConstraintViolation
from tallyhouse.plans import visits
from tallyhouse.plans.defaults import REPORTING_PERIOD
from tallyhouse.plans.visits import lines, models, summary
from tests.support import (
    INT_MAX,
    april,
    assert_same_rows,
    make_df,
    rows,
    run_sql,
    write_inputs,
)

NOW = datetime(2023, 7, 1)
TRAINING_END_DATE = date(2023, 6, 16)
DAILY_VISITORS_SQL = """
    SELECT store_id, visit_date, sum(visitor_count) AS visitors
    FROM daily_visits
    WHERE store_id IS NOT NULL AND visitor_count BETWEEN 0 AND 100000
      AND visit_date BETWEEN '2023-03-01' AND '2023-06-30'
    GROUP BY ALL
"""


def make_visit_rows(*values: tuple) -> list[tuple]:
    """Build visit rows from ``(store_id, visit_date, visitor_count)`` tuples."""
    return [(visit_id, *value, NOW) for visit_id, value in enumerate(values)]


def test_each_run_overwrites_summary_even_when_day_has_no_visits(store):
    visit_rows = make_visit_rows(
        (1, april(1), 50), (1, april(1), -1), (2, april(1), None), (1, april(2), 55)
    )
    table = store.ensure(summary.STORE_VISITS_SUMMARY)
    for day, expected in {
        1: [(1, 2, 49), (2, 1, None)],
        2: [(1, 1, 55)],
        3: [],
    }.items():
        summary.replace_store_summary(
            table, make_df("daily_visits", visit_rows), april(day)
        )
        assert rows(table.read()) == expected


@pytest.mark.parametrize(
    "store_id, cause",
    [(None, "null store_id"), (1, "store_visitor_count does not fit int")],
)
def test_rejected_run_preserves_previous_summary(store, store_id, cause):
    visit_rows = make_visit_rows(
        (1, april(1), 5), (1, april(2), INT_MAX), (store_id, april(2), 1)
    )
    table = store.ensure(summary.STORE_VISITS_SUMMARY)
    summary.replace_store_summary(table, make_df("daily_visits", visit_rows), april(1))
    with pytest.raises(ConstraintViolation, match=cause):
        summary.replace_store_summary(
            table, make_df("daily_visits", visit_rows), april(2)
        )
    assert rows(table.read()) == [(1, 1, 5)]


def test_replay_writes_all_days_except_rejected_ones(spark, store, tmp_path):
    visit_rows = make_visit_rows(
        (1, april(1), 5), (1, april(2), 6), (None, april(2), 1), (2, april(3), 7)
    )
    data_dir = write_inputs(tmp_path / "in", daily_visits=visit_rows)
    visits.store_visits_replay(spark, data_dir, store.root.uri)
    history = store.table(summary.STORE_VISITS_HISTORY)
    assert rows(history.read()) == [(april(1), 1, 1, 5), (april(3), 2, 1, 7)]


def test_reset_clears_previous_visits_and_summary(store):
    summary.reset_visit_tables(
        store, make_df("daily_visits", make_visit_rows((1, april(1), 5)))
    )
    store.table(summary.STORE_VISITS_SUMMARY).insert_values([(1, 1, 5)])
    summary.reset_visit_tables(
        store, make_df("daily_visits", make_visit_rows((None, None, None)))
    )
    assert rows(store.table(summary.DAILY_VISITS).read()) == [(0, None, None, None)]
    assert rows(store.table(summary.STORE_VISITS_SUMMARY).read()) == []


# Synthetic CSV lines, some deliberately malformed.
LINES = [
    (1, "good.csv", '"1", +02 ,2023-04-01,'),
    (2, "good.csv", "1,,,7"),
    (3, "mixed.csv", "2,1,2023-04-01,5"),
    (4, "mixed.csv", ",1,2023-04-01,5"),
    (5, "mixed.csv", '3,1,2023-04-01,"1,000"'),
    (6, "mixed.csv", ""),
]


def test_invalid_lines_are_quarantined_with_file_text_and_cause(store):
    lines.load_visit_lines(store, make_df("visit_lines", LINES))
    assert rows(store.table(lines.LOADED_VISITS).read().select("line_no")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows(store.table(lines.BAD_VISIT_LINES).read()) == [
        (*LINES[3], "missing visit_id"),
        (*LINES[4], "malformed visitor_count"),
        (*LINES[5], "not 4 fields"),
    ]


def test_file_with_invalid_line_is_rejected_entirely(store):
    lines.load_visit_files(store, make_df("visit_lines", LINES))
    assert rows(store.table(lines.LOADED_VISITS).read()) == [
        (1, "good.csv", 1, 2, april(1), None),
        (2, "good.csv", 1, None, None, 7),
    ]


def test_files_are_duplicates_only_if_line_frequencies_match(spark, tmp_path):
    files = {
        "z": "aab",
        "reordered": "aba",
        "other counts": "abb",
        "again": "aab",
        "twice": "aa",
    }
    file_lines = [(name, text) for name, contents in files.items() for text in contents]
    data_dir = write_inputs(
        tmp_path, visit_lines=[(n, *line) for n, line in enumerate(file_lines)]
    )
    duplicates_df = visits.resent_visit_files(spark, data_dir)
    assert rows(duplicates_df) == [("again", "z", 3), ("reordered", "z", 3)]


def total_absolute_error(forecasts: list[tuple]) -> float:
    return sum(abs(forecast - actual) for *_, actual, forecast in forecasts)


def test_forecast_beats_weekday_mean_baseline_on_holdout(spark, larger_sample_dir):
    baseline_sql = f"""
        SELECT store_id, visit_date, visitors, coalesce(
            avg(learnt) OVER (PARTITION BY store_id, dayofweek(visit_date)),
            avg(learnt) OVER (PARTITION BY store_id)
        ) AS mean
        FROM (SELECT *, if(visit_date <= '{TRAINING_END_DATE}', visitors, NULL) AS learnt
              FROM ({DAILY_VISITORS_SQL}))
        QUALIFY learnt IS NULL AND mean IS NOT NULL
    """
    baseline_rows = rows(run_sql(larger_sample_dir, baseline_sql).fetchall())
    forecast_rows = rows(visits.store_visitors_forecast(spark, larger_sample_dir))
    assert [row[:3] for row in forecast_rows] == [row[:3] for row in baseline_rows]
    assert total_absolute_error(forecast_rows) < total_absolute_error(baseline_rows)


def test_holdout_data_does_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(holdout_visitors: int) -> list[tuple]:
        declining_visits = [
            (
                1,
                day,
                (
                    3 * (TRAINING_END_DATE - day).days
                    if day <= TRAINING_END_DATE
                    else holdout_visitors
                ),
            )
            for day in REPORTING_PERIOD
        ]
        last_day = REPORTING_PERIOD.last
        sparse_visits = [
            (2, april(1), 9),
            (2, last_day, holdout_visitors),
            (3, last_day, holdout_visitors),
        ]
        data_dir = write_inputs(
            tmp_path / str(holdout_visitors),
            daily_visits=make_visit_rows(*declining_visits, *sparse_visits),
        )
        return rows(visits.store_visitors_forecast(spark, data_dir).drop("actual"))

    forecast_rows = run_forecast(0)
    assert_same_rows(forecast_rows, run_forecast(90_000))
    assert forecast_rows[-1] == (2, REPORTING_PERIOD.last, 9.0)
    assert all(0 <= forecast < 20 for *_, forecast in forecast_rows)


def test_forecast_is_robust_to_single_outlier(spark, tmp_path):
    counts = [
        (1, day, 90_000 if day == TRAINING_END_DATE else 100)
        for day in REPORTING_PERIOD
    ]
    data_dir = write_inputs(tmp_path, daily_visits=make_visit_rows(*counts))
    forecasts = [
        row.forecast
        for row in visits.store_visitors_forecast(spark, data_dir).collect()
    ]
    assert forecasts == pytest.approx([100] * 14, rel=0.1)


# Daily visitor counts per store, starting on Monday. Only stores 1-4 have a valid weekday profile.
EDGE_CASE_WEEKS = {
    1: [1, 1, 1, 1, 1, 1, 1],
    2: [0, 0, 0, 0, 0, 0, 100_000],
    3: [9, 8, 7, 6, 5, 0, 0],
    4: [1, 2, 3, 4, 5, 6, 7, None, -1],
    5: [0, 0, 0, 0, 0, 0, 0],
    6: [1, 1, 1, 1, 1, 1, 100_001],
    7: [1, 1, 1],
    None: [1, 1, 1, 1, 1, 1, 1],
}


@pytest.mark.parametrize("inputs", ["sample", "awkward"])
def test_store_clusters_match_reference_weekday_profiles(
    spark, store, tmp_path, larger_sample_dir, inputs
):
    data_dir = larger_sample_dir
    if inputs == "awkward":
        counts = [
            (n, april(day), count)
            for n, week in EDGE_CASE_WEEKS.items()
            for day, count in enumerate(week, 3)
        ]
        data_dir = write_inputs(
            tmp_path / "in", daily_visits=make_visit_rows(*counts, *counts[:3])
        )
    weekday_means_sql = f"""
        SELECT store_id, list(mean ORDER BY weekday)
        FROM (SELECT store_id, isodow(visit_date) AS weekday, avg(visitors) AS mean
              FROM ({DAILY_VISITORS_SQL}) GROUP BY ALL)
        GROUP BY store_id HAVING count(*) = 7 AND sum(mean) > 0
    """
    profiles = {
        n: [mean / sum(week) for mean in week]
        for n, week in run_sql(data_dir, weekday_means_sql).fetchall()
    }
    assignments = rows(visits.store_weekday_clusters(spark, data_dir, store.root.uri))
    assert profiles and [row[0] for row in assignments] == sorted(profiles)

    clusters = defaultdict(list)
    for store_id, _, cluster_id, _ in assignments:
        clusters[cluster_id].append(profiles[store_id])
    centroids = {
        n: [sum(shares) / len(members) for shares in zip(*members)]
        for n, members in clusters.items()
    }
    assert len(centroids) == min(4, len(profiles))
    assert_same_rows(
        store.table(models.CLUSTER_PROFILES).read(),
        [
            (cluster_id, len(clusters[cluster_id]), *centroid)
            for cluster_id, centroid in centroids.items()
        ],
    )
    for store_id, weekend_share, cluster_id, distance in assignments:
        profile = profiles[store_id]
        assert weekend_share == pytest.approx(sum(profile[5:]))
        assert distance == pytest.approx(
            math.dist(profile, centroids[cluster_id]), abs=1e-12
        )
        assert (
            distance
            <= min(math.dist(profile, centroid) for centroid in centroids.values())
            + 1e-9
        )
