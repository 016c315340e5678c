"""Hierarchical dwelling forecasts for tracts and zones that sum to county and regional totals.

An *area* is the part of a tract in one county and zone class. Its historical growth is the sum of
like-for-like parcel changes, so missing parcel years and redrawn zones are not mistaken for
construction. The forecast is a random walk with drift:

* the drift blends the area's own history with the pooled growth rate of its county and zone class;
* each county's drift is then adjusted toward the growth rate of its published housing totals;
* if permits are given, their expected completions replace the corresponding part of the drift;
* tracts, counties and the region are aggregated bottom-up from areas, so all levels are consistent;
* prediction intervals use the yearly changes at their own level, which captures the correlation
  between areas, and widen with the horizon and with the uncertainty of the drift.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.versions import ALL_YEARS
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.models.permit_yield import PermitYield, yearly_permit_aggregates
from hearthstat.operators import trends
from hearthstat.operators.joins import null_safe_left_join, salted_join
from hearthstat.operators.rollup import rollup_hierarchy
from hearthstat.plans import panel, sheets
from hearthstat.plans.panel import LISTING_KEY
from hearthstat.sources.workspace import materialize

AREA_KEY = ["county", "tract_id", "zone_class"]
HIERARCHY_KEY = ["geo_level", *AREA_KEY]

# Years of history at which an area's own estimate and that of its county and zone class have equal weight.
PRIOR_YEARS = 8
# Dwelling count at which the variance of a county and zone class and the regional variance have equal weight.
PRIOR_DWELLINGS = 200
# Weight of the published growth rate in a county's drift, and its lookback period in years.
PUBLISHED_WEIGHT = 0.5
PUBLISHED_YEARS = 10


def forecast_dwellings(
    facts: DataFrame,
    parcels: DataFrame,
    housing: DataFrame,
    horizon: int = 5,
    coverage: float = 0.9,
    zone: Zone = PLANNED_STATION_AREAS,
    permits: DataFrame | None = None,
) -> DataFrame:
    """Forecast ``horizon`` years past the last fact year, with prediction intervals at the given ``coverage``.

    Returns one row per year for the region, each county and each tract, per zone class and for
    ``all`` classes combined. Forecasts are additive across levels and classes; intervals are not.
    Only ``permits`` issued before the last estimate are used.
    """
    years = _get_fact_years(facts)
    last_year = max(years, default=0)
    change_cols = [f"change_{year}" for year in _comparable_years(years)]
    areas = _build_area_history(facts, parcels, years, zone, {"stock": last_year})
    if permits is not None:
        areas = _with_permits(
            areas, permits, parcels, [*_comparable_years(years), last_year], zone
        )
    areas = materialize(areas, "area-history")
    permit_model = (
        PermitYield()
        if permits is None
        else PermitYield.fit(areas, _comparable_years(years))
    )
    history_weight = len(change_cols) / (len(change_cols) + PRIOR_YEARS)

    size = F.greatest("stock", F.lit(0.0))
    area_stats = areas.withColumns(
        {"size": size, "drift": _mean(change_cols), "variance": _variance(change_cols)}
    )
    pooled = _with_pooled_rates(area_stats, _published_rates(housing, last_year))
    drift = history_weight * F.col("drift") + size * (
        (1 - history_weight) * F.col("pool_rate") + F.col("county_correction")
    )
    forecast_cols, risk_cols = {}, {}
    for steps in range(1, horizon + 1):
        growth = permit_model.years_unaccounted(steps) * drift + permit_model.due(
            last_year, steps
        )
        forecast_cols[f"ahead_{steps}"] = F.greatest(
            F.col("stock") + growth, F.lit(0.0)
        )
        risk_cols[f"risk_{steps}"] = permit_model.risk(last_year, steps)
    hierarchy = _rollup_all_levels(
        pooled.withColumns(
            {
                **forecast_cols,
                **risk_cols,
                "pooled_variance": size * F.col("pool_variance"),
            }
        ),
        ["stock", "pooled_variance", *change_cols, *forecast_cols, *risk_cols],
    )

    step = F.col("offset") + 1
    yearly_variance = history_weight * _variance(change_cols) + (
        1 - history_weight
    ) * F.col("pooled_variance")
    uncertain_years = F.lit(
        [permit_model.years_uncertain(steps) for steps in range(horizon + 1)]
    )[step]
    variance = (
        F.col("yearly_variance")
        * uncertain_years
        * (1 + step / max(len(change_cols), 1))
        + F.col("risks")[step - 1]
    )
    margin = NormalDist().inv_cdf(0.5 + coverage / 2) * F.sqrt(variance)
    forecasts = hierarchy.withColumns(
        {
            "yearly_variance": yearly_variance,
            "path": F.array(*forecast_cols),
            "risks": F.array(*risk_cols),
        }
    )
    return forecasts.select(
        "*", F.posexplode("path").alias("offset", "forecast")
    ).select(
        *HIERARCHY_KEY,
        (step + last_year).alias("year"),
        F.col("stock").alias("last_units"),
        "forecast",
        F.greatest(F.col("forecast") - margin, F.lit(0.0)).alias("lower"),
        (F.col("forecast") + margin).alias("upper"),
    )


def backtest(
    facts: DataFrame,
    parcels: DataFrame,
    housing: DataFrame,
    held_out_years: int = 3,
    permits: DataFrame | None = None,
) -> DataFrame:
    """Hold out the last ``held_out_years``, forecast them, and score each level, zone class and horizon.

    The ``no_change_`` metrics score a naive baseline that assumes no construction. Additive forecasts
    are expected values, so RMSE is the appropriate metric. Most tracts build nothing within a few
    years, so without permits the baseline is hard to beat on tract-level MAE.
    """
    if held_out_years < 1:
        raise ValueError("held_out_years must be at least 1")
    years = _get_fact_years(facts) or [0]
    test_years = [year for year in years if year > years[-1] - held_out_years]
    cutoff_year = max(set(years) - set(test_years), default=test_years[0] - 1)
    train_facts = facts.filter(F.col("estimate_year") <= cutoff_year)
    forecasts = forecast_dwellings(
        train_facts, parcels, housing, years[-1] - cutoff_year, permits=permits
    )

    stock_years = {str(year): year for year in test_years}
    actuals_wide = _rollup_all_levels(
        _build_area_history(facts, parcels, years, PLANNED_STATION_AREAS, stock_years),
        list(stock_years),
    )
    actuals = actuals_wide.unpivot(
        HIERARCHY_KEY, list(stock_years), "year", "stock"
    ).withColumn("year", F.col("year").cast("int"))
    actual_stock = F.zeroifnull("stock")
    errors = {
        "": F.col("forecast") - actual_stock,
        "no_change_": F.col("last_units") - actual_stock,
    }
    return (
        null_safe_left_join(forecasts, actuals, [*HIERARCHY_KEY, "year"])
        .groupBy(
            "geo_level",
            "zone_class",
            (F.col("year") - cutoff_year).alias("horizon"),
            "year",
        )
        .agg(
            F.count("*").alias("forecasts"),
            *(
                F.sqrt(F.avg(error * error)).alias(f"{prefix}rmse")
                for prefix, error in errors.items()
            ),
            *(
                F.avg(F.abs(error)).alias(f"{prefix}mae")
                for prefix, error in errors.items()
            ),
            F.avg(
                actual_stock.between(F.col("lower"), F.col("upper")).cast("double")
            ).alias("share_in_range"),
        )
    )


def _get_fact_years(facts: DataFrame) -> list[int]:
    return sorted(
        facts.filter(ALL_YEARS.selects_fact())
        .agg(F.collect_set("estimate_year"))
        .first()[0]
    )


def _comparable_years(years: Sequence[int]) -> list[int]:
    """Return the end year of each yearly step within a snapshot. Years without facts count as no change."""
    snapshot_of = ALL_YEARS.snapshots.version_of
    spans = [
        (start, end)
        for start, end in pairwise(years)
        if snapshot_of(start) == snapshot_of(end)
    ]
    return [year for start, end in spans for year in range(start + 1, end + 1)]


def _map_parcels_to_areas(
    parcels: DataFrame, keys: Sequence[str], zone: Zone
) -> DataFrame:
    zone_class = (
        F.when(F.bool_or(zone.is_inside()), "in")
        .when(F.bool_or(zone.is_outside()), "out")
        .otherwise("other")
    )
    return (
        parcels.groupBy(*keys)
        .agg(F.min("county_name"), F.min("tract_id"), zone_class)
        .toDF(*keys, *AREA_KEY)
    )


def _with_permits(
    areas: DataFrame,
    permits: DataFrame,
    parcels: DataFrame,
    years: list[int],
    zone: Zone,
) -> DataFrame:
    """Add permit aggregates per area, mapping parcels to areas with the snapshot for the last of ``years``."""
    per_parcel = (
        permits.distinct().groupBy("parcel_id").agg(*yearly_permit_aggregates(years))
    )
    parcel_areas = _map_parcels_to_areas(
        parcels.filter(ALL_YEARS.only(years[-1:]).selects_listing()),
        ["parcel_id"],
        zone,
    )
    sums = [F.sum(name).alias(name) for name in per_parcel.columns[1:]]
    per_area = per_parcel.join(parcel_areas, "parcel_id").groupBy(*AREA_KEY).agg(*sums)
    return null_safe_left_join(areas, per_area, AREA_KEY).fillna(
        0.0, per_parcel.columns[1:]
    )


def _build_area_history(
    facts: DataFrame,
    parcels: DataFrame,
    years: Sequence[int],
    zone: Zone,
    stock_years: Mapping[str, int],
) -> DataFrame:
    """Return one row per area with its housing stock and a ``change_<year>`` column per comparable year.

    ``stock_years`` maps each stock column name to its year. If a listed parcel has no valid value
    for that year, its last known stock is forward-filled.
    """
    timeline = ALL_YEARS.only(years)
    parcel_areas = _map_parcels_to_areas(
        parcels.filter(timeline.selects_listing()), LISTING_KEY, zone
    )
    parcel_window = trends.year_window(*LISTING_KEY)
    parcel_changes = (
        panel.yearly_sums(facts, timeline, "hu")
        .filter("hu IS NOT NULL")
        .withColumn("change", F.col("hu") - F.lag("hu").over(parcel_window))
        .withColumn("next_year", F.lead("year").over(parcel_window))
        .join(parcel_areas, LISTING_KEY, "left")
    )

    def get_stock(year: int) -> Column:
        is_listed = F.col("zone_class").isNotNull() & (
            F.col("base_year") == timeline.snapshots.version_of(year)
        )
        is_last_known = (F.col("year") < year) & (
            F.isnull("next_year") | (F.col("next_year") > year)
        )
        return F.when(
            (F.col("year") == year) | (is_last_known & is_listed), F.col("hu")
        )

    measures = {name: get_stock(year) for name, year in stock_years.items()}
    measures |= {
        f"change_{year}": F.when(F.col("year") == year, F.col("change"))
        for year in _comparable_years(years)
    }
    return parcel_changes.groupBy(
        "county",
        "tract_id",
        F.coalesce("zone_class", F.lit("other")).alias("zone_class"),
    ).agg(*(F.zeroifnull(F.sum(value)).alias(name) for name, value in measures.items()))


def _mean(columns: Sequence[str]) -> Column:
    return sum(map(F.col, columns), F.lit(0.0)) / max(len(columns), 1)


def _variance(columns: Sequence[str]) -> Column:
    sum_squares = sum((F.pow(name, 2) for name in columns), F.lit(0.0))
    return F.greatest(
        sum_squares - len(columns) * F.pow(_mean(columns), 2), F.lit(0.0)
    ) / max(len(columns) - 1, 1)


def _published_rates(housing: DataFrame, last_year: int) -> DataFrame:
    """Return each county's recent median yearly growth rate. The median is robust to annexations and typos."""
    is_recent = F.col("year").between(last_year - PUBLISHED_YEARS, last_year)
    change = trends.year_over_year_change(["county"], "housing_units")
    return (
        sheets.published_housing(housing)
        .filter(is_recent & (F.col("housing_units") > 0))
        .withColumn("rate", change / F.col("housing_units"))
        .groupBy("county")
        .agg(F.median("rate").alias("published_rate"))
    )


def _with_pooled_rates(areas: DataFrame, published_rates: DataFrame) -> DataFrame:
    """Add per-dwelling drift and variance pooled by county and zone class, and the county drift correction."""
    pool_key = F.struct("county", "zone_class").alias("pool")
    county_window = Window.partitionBy("county")
    county_rate = F.try_divide(
        F.sum("drift").over(county_window), F.sum("size").over(county_window)
    )
    overall_variance = areas.agg(
        F.try_divide(F.sum("variance"), F.sum("size"))
    ).scalar()
    variance = (F.col("variance") + PRIOR_DWELLINGS * overall_variance) / (
        F.col("size") + PRIOR_DWELLINGS
    )
    pooled_rates = (
        areas.groupBy("county", "zone_class")
        .agg(*(F.sum(name).alias(name) for name in ("size", "drift", "variance")))
        .join(published_rates, "county", "left")
        .select(
            pool_key,
            F.try_divide("drift", "size").alias("pool_rate"),
            variance.alias("pool_variance"),
            (PUBLISHED_WEIGHT * (F.col("published_rate") - county_rate)).alias(
                "county_correction"
            ),
        )
        .fillna(0.0)
    )
    return salted_join(
        areas.select("*", pool_key), materialize(pooled_rates, "area-pools"), ["pool"]
    )


def _rollup_all_levels(areas: DataFrame, columns: Sequence[str]) -> DataFrame:
    zone_class_and_all = F.explode(F.array("zone_class", F.lit("all")))
    sums = [F.sum(name).alias(name) for name in columns]
    levels = {"county": "county", "tract": "tract_id"}
    return rollup_hierarchy(
        areas.withColumn("zone_class", zone_class_and_all), ["zone_class"], levels, sums
    )
