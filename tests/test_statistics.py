"""Check statistics that SQL cannot express against NumPy, and cover edge cases of the SQL-based ones."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import as_dicts, as_tuples, assert_same_rows, connect
from wagelens.models.effects import fit_title_location_effects
from wagelens.models.robust import HUBER_THRESHOLD, fit_huber_lines
from wagelens.operators import cooccurrence, trends
from wagelens.operators.demand import SkillDemand, companies_per_skill
from wagelens.operators.pay import QUARTILES, SalaryBoxPlotStats, approximate_quartiles
from wagelens.queries import cleaning_sql, listings
from wagelens.sources.tables import create_local_dataframe

POINTS_SCHEMA = "experience_years int, skills_count int, salary_avg double"


def make_salaries_with_outliers(count: int) -> list[tuple]:
    """Generate salaries that are linear in experience, with noise and both low and high outliers."""
    rng = np.random.default_rng(4)
    years = rng.integers(0, 12, count)
    skills = rng.integers(0, 6, count)
    salaries = (70_000 + 8_000 * years + rng.normal(0, 30_000, count)).round(-4)
    salaries *= rng.choice([1, 0.001, 4], count, p=[0.9, 0.06, 0.04])
    return list(zip(years.tolist(), skills.tolist(), salaries.tolist()))


def test_whiskers_are_clamped_to_quartiles_and_fences_are_inclusive(spark):
    values = [("a", v) for v in (1, 2, 3, 10)] + [
        ("b", v) for v in (1, 2, 3, 4, 7, None)
    ]
    box_stats = SalaryBoxPlotStats(
        create_local_dataframe(spark, values, "name string, salary_avg double"),
        ["name"],
    )
    assert as_tuples(box_stats.statistics()) == [
        ("a", 4, 1.75, 2.5, 4.75, 1, 4.75, 1),
        ("b", 5, 2, 3, 4, 1, 7, 0),
    ]
    assert as_tuples(box_stats.outliers()) == [("a", 10, "high", 9.25)]


def test_approximate_quartiles_have_small_rank_error(spark):
    salaries = spark.range(200_000).selectExpr("1 AS k", "double(id) AS salary_avg")
    [row] = as_dicts(approximate_quartiles(salaries, ["k"]))
    assert all(
        abs(row[name] / row["postings"] - quantile) < 0.002
        for name, quantile in QUARTILES.items()
    )


def test_approximate_company_counts_are_within_tolerance(spark):
    postings = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, string(id DIV 3)) AS company",
        "if(id < 9, array('a', 'b'), array('a')) AS skills",
    )
    common, rare = as_tuples(companies_per_skill(postings))
    assert common == ("a", 60_000, pytest.approx(30_000, rel=0.04))
    assert rare == ("b", 6, 3)


def test_fit_is_null_for_constant_predictor_and_band_is_null_for_two_points(spark):
    points = create_local_dataframe(
        spark, [(1, 4, 60_000), (3, 4, 80_000), (9, 9, None)], POINTS_SCHEMA
    )
    assert as_tuples(trends.trend_lines(trends.scatter_points(points))) == [
        ("experience_years", 2, 10_000, 50_000),
        ("skills_count", 2, None, None),
    ]
    assert {
        row[-2:] for row in as_tuples(trends.trend_bands(trends.scatter_points(points)))
    } == {(None, None)}
    assert as_tuples(fit_huber_lines(points))[1] == (
        "skills_count",
        2,
        None,
        None,
        None,
    )
    *fitted, constant = as_tuples(trends.bootstrap_bands(trends.scatter_points(points)))
    assert constant == ("skills_count", 4, None, None, None)
    assert [row[2:] for row in fitted] == [
        pytest.approx([60_000] * 3),
        pytest.approx([80_000] * 3),
    ]


def test_bootstrap_band_is_deterministic_and_matches_numpy_resampling(
    spark, monkeypatch
):
    monkeypatch.setattr(trends, "POINTS_PER_BLOCK", 50)
    points = make_salaries_with_outliers(500)
    bands = as_dicts(
        trends.bootstrap_bands(
            trends.scatter_points(create_local_dataframe(spark, points, POINTS_SCHEMA))
        )
    )
    reordered = trends.scatter_points(
        create_local_dataframe(spark, points[::-1], POINTS_SCHEMA).repartition(3)
    )
    assert_same_rows(trends.bootstrap_bands(reordered), bands)

    samples = np.array(points)[np.random.default_rng(5).integers(0, 500, (10_000, 500))]
    for column, predictor in enumerate(trends.PREDICTORS):
        x, y = samples[:, :, column], samples[:, :, 2]
        slopes = ((x * y).mean(1) - x.mean(1) * y.mean(1)) / x.var(1)
        for row in (row for row in bands if row["predictor"] == predictor):
            low, high = np.percentile(
                y.mean(1) + slopes * (row["x"] - x.mean(1)), [2.5, 97.5]
            )
            assert (row["band_low"], row["band_high"]) == pytest.approx(
                (low, high), abs=0.1 * (high - low)
            )


@pytest.mark.parametrize(
    "points",
    [
        make_salaries_with_outliers(300),
        [*make_salaries_with_outliers(40), (2_147_483_647, 3, 90_000.0), (5, 1, 1e15)],
        [(n % 4, n % 3, 1e7 * (n * n % 11)) for n in range(9)],
    ],
    ids=["typical", "extreme values", "nearly all beyond the threshold"],
)
def test_huber_fit_has_zero_gradient_for_intercept_and_slope(spark, points):
    values = np.array(points)
    lines = as_tuples(
        fit_huber_lines(create_local_dataframe(spark, points, POINTS_SCHEMA))
    )
    for column, (_, num_points, slope, intercept, loss) in enumerate(lines):
        x = values[:, column]
        residuals = values[:, 2] - intercept - slope * x
        clipped_residuals = residuals.clip(-HUBER_THRESHOLD, HUBER_THRESHOLD)
        assert num_points == len(points)
        assert (
            clipped_residuals.mean(),
            (clipped_residuals * x).mean() / x.std(),
        ) == pytest.approx((0, 0), abs=1e-4)
        assert loss == pytest.approx(
            (clipped_residuals * (residuals - clipped_residuals / 2)).mean()
        )


def test_title_location_effects_match_least_squares_with_disconnected_components(spark):
    rng = np.random.default_rng(6)
    rows = [
        (f"t{t}", f"l{t + rng.integers(3)}", float(rng.integers(200_000)))
        for t in rng.integers(6, size=200)
    ]
    rows += [
        ("apart", "island", 5.0),
        ("apart", "island", 7.0),
        ("also apart", "island", 1.0),
    ]
    pdf = pd.DataFrame(
        rows, columns=["standardized_title", "standardized_location", "pay"]
    )
    design_matrix = pd.get_dummies(pdf.iloc[:, :2]).to_numpy(float)
    pdf["fit"] = design_matrix @ np.linalg.lstsq(design_matrix, pdf["pay"])[0]
    expected = pdf.groupby(list(pdf.columns[:2]), as_index=False).agg(
        postings=("pay", "size"),
        mean_salary=("pay", "mean"),
        fitted_salary=("fit", "mean"),
    )
    postings = create_local_dataframe(
        spark,
        rows,
        "standardized_title string, standardized_location string, salary_avg double",
    )
    assert_same_rows(
        fit_title_location_effects(postings),
        expected.to_dict("records"),
        tolerance=1e-7,
    )


def test_long_skill_lists_produce_all_pairs(spark):
    names = [f"s{n:03d}" for n in range(2 * cooccurrence.STRIPE_SIZE + 2)]
    postings = create_local_dataframe(
        spark, [(names,), ([*names, "z-rare"],), ([],)], "skills array<string>"
    )
    assert as_tuples(cooccurrence.skill_pairs(postings, 2)) == [
        (*pair, 2, 2, 2, 1.5, 1.0) for pair in combinations(names, 2)
    ]


def test_centrality_weights_edges_by_cooccurrence_count(spark):
    skill_lists = [["a", "b", "c"], ["a", "b"], ["a", "b"], ["c", "d"], ["alone"], []]
    expected = brute_force.pagerank([(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 3, 1)], 0.85)
    actual = cooccurrence.skill_centrality(
        create_local_dataframe(spark, zip(skill_lists), "skills array<string>")
    )
    assert as_tuples(actual) == [
        (s, row["degree"], pytest.approx(row["rank"], rel=1e-7))
        for s, row in zip("abcd", expected)
    ]


def test_repost_clusters_match_connected_components(spark, awkward_data):
    edges = []
    for row in as_dicts(
        connect(awkward_data).sql(cleaning_sql.CONFORM_POSTINGS).to_arrow_table()
    ):
        keys = (
            (row["source"], row["job_id"]),
            (row["url"],),
            (row["job_title"], row["company"], row["description"]),
        )
        edges += [
            (row["posting_id"], row["posting_id"]),
            *((row["posting_id"], k) for k in keys if None not in k),
        ]
    clusters = [
        [node for node in members if isinstance(node, int)]
        for members in brute_force.find_components(edges)
    ]
    expected = sorted(
        (member, min(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    )
    assert as_tuples(listings.repost_clusters(spark, awkward_data)) == expected


def test_field_shares_can_be_filtered_by_field(spark):
    rows = [
        ("Data Analyst", ["sql"]),
        ("Data Scientist", []),
        ("ML Engineer", ["sql"]),
        ("Other", ["tact"]),
    ]
    demand = SkillDemand(
        create_local_dataframe(
            spark, rows, "standardized_title string, skills array<string>"
        )
    )
    assert as_tuples(demand.field_top_skills(field="Data Science")) == [
        ("Data Science", "skill_sql", "Sql", 0.5, 1),
        ("Data Science", "skill_tact", "Tact", 0.0, 2),
    ]
    assert demand.field_shares("Gardening").isEmpty()
    assert demand.field_shares("Software Engineering").isEmpty()
