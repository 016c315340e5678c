"""Tests for model holdout accuracy, invariants and agreement with brute-force reference implementations."""

from datetime import date
from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthstat.jobs import estimates
from hearthstat.models import households, parcel_growth, small_area, tract_clusters
from hearthstat.sources.tables import read_parcel_tables
from tests.support import awkward, by_hand
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    records,
)

OUTCOMES_SQL = """
    WITH stocks AS (
        SELECT parcel_dim_id, estimate_year, if(bool_or(housing_units IS NULL), NULL, sum(housing_units)) AS hu
        FROM (SELECT DISTINCT * FROM parcel_facts WHERE (ofm_vintage, estimate_year) IN ((2020, 2018), (2023, 2023)))
        GROUP BY ALL
    )
    SELECT parcel_dim_id, n.hu - o.hu >= 0.5 AS gained, parcel_dim_id % 5 = 0 AS is_holdout
    FROM stocks o JOIN stocks n USING (parcel_dim_id)
    WHERE o.estimate_year < n.estimate_year AND gained IS NOT NULL
      AND parcel_dim_id IN (SELECT parcel_dim_id FROM parcel_dim WHERE base_year = 2018)
"""
IMPUTED_FACTS_SQL = """
    SELECT DISTINCT fact_id, occupied_housing_units IS NOT NULL AS is_holdout, housing_units
    FROM parcel_facts
    WHERE housing_units >= 0 AND (occupied_housing_units IS NULL OR fact_id % 20 = 0)
"""
TRACT_FEATURES_SQL = """
    WITH sums AS (
        SELECT tract_id, estimate_year, coalesce(sum(total_pop), 0) AS pop, sum(housing_units) AS hu,
               sum(occupied_housing_units) AS hh,
               coalesce(sum(housing_units) FILTER (hct_station_area_vision_2050 = 'in station area'), 0) AS inside
        FROM parcel_facts JOIN parcel_dim USING (parcel_dim_id)
        WHERE base_year = 2018 AND (ofm_vintage, estimate_year) IN ((2020, 2018), (2023, 2023))
        GROUP BY ALL
    )
    SELECT tract_id, n.hu / o.hu AS growth_ratio, n.pop / n.hh AS household_size, n.inside / n.hu AS transit_share
    FROM sums o JOIN sums n USING (tract_id)
    WHERE o.estimate_year < n.estimate_year AND o.hu > 0 AND n.hu > 0 AND n.hh > 0
"""


def test_raking_matches_pandas_reference(spark, data_dir):
    seed_cells = connect_duckdb(data_dir).sql("""
        SELECT county_name AS county, tract_id, land_use, sum(housing_units) AS units
        FROM parcel_facts JOIN parcel_dim USING (parcel_dim_id)
        WHERE estimate_year = 2023 AND ofm_vintage = 2023 AND housing_units > 0 AND base_year = 2018
          AND county_name IS NOT NULL AND tract_id IS NOT NULL AND land_use IN ('sf', 'mf', 'mh')
        GROUP BY ALL
        """)
    published = {}
    for row in sorted(
        records(data_dir, "housing_sheet"), key=lambda row: row["row_id"]
    ):
        for cell in (
            filter(None, row["cells"] or []) if row["filter_code"] == "1" else []
        ):
            published.setdefault(
                (row["county"], by_hand.parse_heading("housing", cell["heading"])),
                cell["cell_text"],
            )

    expected, raked_counties = [], 0
    for county, cells in seed_cells.df().groupby("county"):
        weights = {
            land_use: by_hand.parse_number(published.get((county, (2023, land_use))))
            or 0
            for land_use in cells.land_use
        }
        fitted = cells.units.copy()
        if min(weights.values()) > 0:
            raked_counties += 1
            targets = (
                cells.land_use.map(weights) / sum(weights.values()) * cells.units.sum()
            )
            tract_totals = cells.units.groupby(cells.tract_id).transform("sum")
            for _ in range(20):
                fitted *= targets / fitted.groupby(cells.land_use).transform("sum")
                fitted *= tract_totals / fitted.groupby(cells.tract_id).transform("sum")
        expected += cells.assign(fitted=fitted).itertuples(index=False)
    assert raked_counties
    assert_rows(estimates.tract_housing_type_raking(spark, data_dir), expected)


def test_growth_model_scores_all_parcels_with_known_stock_in_both_years(
    spark, data_dir
):
    scores_df = estimates.parcel_growth_model(spark, data_dir)
    assert_matches_sql(scores_df.drop("score"), OUTCOMES_SQL, data_dir)
    assert scores_df.toPandas().score.between(0, 1).all()


def test_growth_scores_beat_base_rate_without_holdout_leakage(spark, large_sample_dir):
    facts_df, parcels_df = read_parcel_tables(spark, large_sample_dir)
    scores = (
        parcel_growth.predict_growth_scores(facts_df, parcels_df)
        .toPandas()
        .sort_values("parcel_dim_id")
    )
    holdout = scores[scores.is_holdout]
    base_rate = scores[~scores.is_holdout].gained.mean()
    assert ((holdout.score - holdout.gained) ** 2).mean() < 0.92 * (
        (base_rate - holdout.gained) ** 2
    ).mean()

    perturbed_units = F.expr(
        "housing_units + if(parcel_dim_id % 5 = 0 AND estimate_year > 2018, 9, 0)"
    )
    perturbed_scores = parcel_growth.predict_growth_scores(
        facts_df.withColumn("housing_units", perturbed_units), parcels_df
    ).toPandas()
    np.testing.assert_allclose(
        perturbed_scores.sort_values("parcel_dim_id").score, scores.score, atol=1e-6
    )


def test_growth_scores_are_zero_when_no_parcel_gains_units(spark, sample_dir):
    facts_df, parcels_df = read_parcel_tables(spark, sample_dir)
    scores_df = parcel_growth.predict_growth_scores(
        facts_df.withColumn("housing_units", F.lit(0.0)), parcels_df
    )
    assert_rows(scores_df.select("gained", "score").distinct(), [(False, 0)])


def test_imputed_households_are_between_zero_and_housing_units(spark, data_dir):
    imputed_df = estimates.household_imputation(spark, data_dir)
    assert_matches_sql(
        imputed_df.drop("predicted_households"), IMPUTED_FACTS_SQL, data_dir
    )
    predictions = imputed_df.toPandas()
    assert predictions.predicted_households.between(0, predictions.housing_units).all()


def test_imputation_beats_overall_rate_without_holdout_leakage(spark, sample_dir):
    facts_df, parcels_df = read_parcel_tables(spark, sample_dir)
    labeled = (
        facts_df.where("housing_units >= 0 AND occupied_housing_units IS NOT NULL")
        .distinct()
        .toPandas()
    )
    training = labeled[labeled.fact_id % 20 != 0]
    overall_rate = training.occupied_housing_units.sum() / training.housing_units.sum()
    imputed_df = households.impute_households(facts_df, parcels_df)
    holdout = imputed_df.drop("housing_units").toPandas().merge(labeled, on="fact_id")
    mae = (holdout.predicted_households - holdout.occupied_housing_units).abs().mean()
    assert (
        mae
        < 0.5
        * (holdout.housing_units * overall_rate - holdout.occupied_housing_units)
        .abs()
        .mean()
    )

    perturbed_labels = F.expr("occupied_housing_units * if(fact_id % 20 = 0, 0, 1)")
    perturbed_df = facts_df.withColumn("occupied_housing_units", perturbed_labels)
    assert_rows(
        households.impute_households(perturbed_df, parcels_df), imputed_df.collect()
    )


def test_tract_features_match_sql_reference(spark, data_dir):
    clusters_df = estimates.tract_growth_clusters(spark, data_dir)
    assert_matches_sql(clusters_df.drop("cluster_id"), TRACT_FEATURES_SQL, data_dir)
    assert clusters_df.toPandas().cluster_id.between(0, 3).all()


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_tract_clusters_converge_and_are_compact(spark, request, folder):
    tracts = estimates.tract_growth_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = tracts[list(tract_clusters.FEATURES)]
    points = features / features.std()
    centroids = points.groupby(tracts.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.growth_ratio.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == tracts.cluster_id).mean() >= 0.95
    assert (
        distances[tracts.index, tracts.cluster_id].sum()
        <= 0.7 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "growth, expected", [([1.0] * 3, [0] * 3), ([2.0, 1.0, 2.0], [1, 0, 1])]
)
def test_fewer_distinct_tracts_than_clusters(spark, growth, expected):
    rows = [(tract, ratio, 2.5, 0.0) for tract, ratio in enumerate(growth)]
    clusters_df = tract_clusters.cluster_tracts(
        spark.createDataFrame(rows, ["tract_id", *tract_clusters.FEATURES])
    )
    assert_rows(clusters_df.select("tract_id", "cluster_id"), enumerate(expected))


def test_forecasts_reconcile_and_prediction_intervals_widen(spark, data_dir):
    forecasts_df = estimates.small_area_housing_forecast(spark, data_dir)
    rows = forecasts_df.fillna({"county": "(none)", "tract_id": -1}).toPandas()
    assert not rows.duplicated([*small_area.HIERARCHY_KEY, "year"]).any()
    assert sorted(set(rows.year)) == list(range(2025, 2030))
    assert (
        (rows["lower"] >= 0) & rows.forecast.between(rows["lower"], rows["upper"])
    ).all()
    margins = (
        rows.assign(margin=rows["upper"] - rows.forecast)
        .sort_values("year")
        .groupby(small_area.HIERARCHY_KEY)
        .margin
    )
    assert margins.is_monotonic_increasing.all()

    def sum_forecasts(condition, *keys):
        return rows.query(condition).groupby([*keys, "year"]).forecast.sum().to_dict()

    for child, parent, keys in [
        ("tract", "county", ["county", "zone_class"]),
        ("county", "region", ["zone_class"]),
    ]:
        assert sum_forecasts(f"geo_level == '{child}'", *keys) == pytest.approx(
            sum_forecasts(f"geo_level == '{parent}'", *keys)
        )
    geo_keys = ["geo_level", "county", "tract_id"]
    assert sum_forecasts("zone_class != 'all'", *geo_keys) == pytest.approx(
        sum_forecasts("zone_class == 'all'", *geo_keys)
    )


def test_forecast_extrapolates_linear_growth_without_treating_missing_years_as_zero(
    spark, tmp_path
):
    def make_fact_row(key, year, units):
        return (
            key * 10_000 + year,
            key,
            2020 if year < 2020 else max(year, 2022),
            year,
            0.0,
            units,
        )

    growth_facts = [
        make_fact_row(1, year, 10.0 + 2 * (year - 2018)) for year in range(2018, 2024)
    ]
    sparse_facts = [make_fact_row(2, year, 50.0) for year in (2019, 2021)] + [
        make_fact_row(2, 2023, None)
    ]
    parcels = [
        {"parcel_dim_id": key, "base_year": 2018, "county_name": "King", "tract_id": 1}
        for key in (1, 2)
    ]
    folder = awkward.write_tables(
        tmp_path,
        {"parcel_facts": growth_facts * 2 + sparse_facts, "parcel_dim": parcels},
    )
    tract_df = estimates.small_area_housing_forecast(spark, folder, horizon=2).where(
        "tract_id = 1 AND zone_class = 'all'"
    )
    expected = [(2024, 70, 72, 72, 72), (2025, 70, 74, 74, 74)]
    assert_rows(
        tract_df.select("year", "last_units", "forecast", "lower", "upper"), expected
    )


def test_forecast_adds_permitted_units_after_typical_completion_lag(spark, tmp_path):
    completion_years = {1: 2020, 2: 2022, 3: 2025}
    facts = [
        (
            key * 10_000 + year,
            key,
            2020 if year < 2020 else max(year, 2022),
            year,
            0.0,
            8.0 * (year >= year_built),
        )
        for key, year_built in completion_years.items()
        for year in range(2018, 2024)
    ]
    parcels = [(key, key, 2018, "King", None, key) for key in completion_years]
    permits = [
        (key, key, "new", 10, date(year_built - 2, 1, 1))
        for key, year_built in completion_years.items()
    ]
    awkward.write_tables(
        tmp_path,
        {"parcel_facts": facts, "parcel_dim": parcels, "building_permits": permits * 2},
    )
    forecasts_df = estimates.small_area_housing_forecast(
        spark, str(tmp_path), horizon=2
    ).where("zone_class = 'all'")
    expected = [
        (key, year, 8 * (year >= year_built))
        for key, year_built in completion_years.items()
        for year in (2024, 2025)
    ]
    assert_rows(
        forecasts_df.where("geo_level = 'tract'").select(
            "tract_id", "year", "forecast"
        ),
        expected,
    )


@cache
def backtest_scores(spark, folder):
    return estimates.small_area_forecast_backtest(spark, folder).toPandas()


def pooled_metric(scores, level, metric, power=1):
    level_scores = scores[scores.geo_level == level]
    return (
        (level_scores[metric] ** power * level_scores.forecasts).sum()
        / level_scores.forecasts.sum()
    ) ** (1 / power)


def test_forecasts_beat_naive_baseline_on_holdout_years(spark, large_sample_dir):
    scores = backtest_scores(spark, large_sample_dir).query("horizon == 3")
    for level in ("region", "county", "tract"):
        assert pooled_metric(scores, level, "rmse", 2) < 0.9 * pooled_metric(
            scores, level, "no_change_rmse", 2
        )
    for level in ("region", "county"):
        assert pooled_metric(scores, level, "mae") < 0.5 * pooled_metric(
            scores, level, "no_change_mae"
        )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_backtest_scores_all_holdout_years_with_expected_interval_coverage(
    spark, request, folder
):
    scores = backtest_scores(spark, request.getfixturevalue(folder))
    expected_keys = product(
        ["county", "region", "tract"], ["all", "in", "other", "out"], [1, 2, 3]
    )
    assert sorted(zip(scores.geo_level, scores.zone_class, scores.horizon)) == list(
        expected_keys
    )
    assert pooled_metric(scores, "tract", "mae") < pooled_metric(
        scores, "tract", "no_change_mae"
    )
    assert 0.85 <= pooled_metric(scores, "tract", "share_in_range") <= 0.98
    assert 0.80 <= pooled_metric(scores, "county", "share_in_range")
