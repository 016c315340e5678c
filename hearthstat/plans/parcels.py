"""Parcel-level change analyses. All of them deduplicate redelivered facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.numeric import safe_divide, sum_or_zero
from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS, Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators import summaries, trends
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.joins import HotKeys, salted_join
from hearthstat.plans import panel, sheets
from hearthstat.plans.panel import LISTING_KEY, MEASURES
from hearthstat.sources.workspace import materialize


def sum_by_parcel(
    facts: DataFrame, parcels: DataFrame, timeline: Timeline, *measures: str
) -> DataFrame:
    """Compute strict sums of ``measures`` per ``parcel_id`` and year. A fact counts once per id its key maps to."""
    parcel_ids = (
        parcels.filter(timeline.selects_listing())
        .select(*LISTING_KEY, "parcel_id")
        .dropna()
    )
    partitioning = Dealing.of(
        facts.filter(timeline.selects_fact()), ["fact_id"]
    ) | Dealing.of(parcel_ids, ["parcel_id"])
    sums_by_key = panel.pack_distinct_fact_sums(
        facts, timeline, *measures, dealing=partitioning
    )
    hot_keys = HotKeys(parcel_ids, LISTING_KEY)
    with_parcel_ids = salted_join(
        partitioning.distinct(parcel_ids),
        sums_by_key,
        LISTING_KEY,
        hot_left=hot_keys,
        dealing=partitioning,
    )

    def sum_by_year(df: DataFrame, keys: list[str]) -> DataFrame:
        return panel.explode_years(panel.pack_yearly_sums(df, keys, timeline, measures))

    return partitioning.reduce(
        panel.explode_years(with_parcel_ids), ["parcel_id"], sum_by_year
    )


def annual_change(
    facts: DataFrame, parcels: DataFrame, timeline: Timeline = REPORT_YEARS
) -> DataFrame:
    """Sum persons, dwellings and households per ``parcel_id`` and year, with changes across gaps and snapshots."""
    previous_year = (
        F.lag("year").over(trends.year_window("parcel_id")).alias("previous_year")
    )
    yearly_totals = sum_by_parcel(facts, parcels, timeline, *MEASURES).select(
        "parcel_id", "year", previous_year, *MEASURES
    )
    return trends.with_changes(yearly_totals, ["parcel_id"], MEASURES, None)


def find_top_growth_parcels(
    facts: DataFrame,
    parcels: DataFrame,
    first_year: int = 2018,
    last_year: int = 2023,
    per_county: int = 25,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Return the parcels in each county that gained the most dwellings between two years.

    Spark applies the rank limit within each task before shuffling by county, so even for a large
    county only each task's top rows are shuffled.
    """
    timeline = panel.single_snapshot_timeline(first_year, last_year)
    first_column = f"hu_{first_year}"
    last_column = f"hu_{last_year}"
    gains = (
        panel.parcel_stocks(facts, timeline)
        .withColumn("gain", F.col(last_column) - F.col(first_column))
        .filter("gain > 0")
    )
    rank_window = Window.partitionBy("county").orderBy(F.desc("gain"), "parcel_dim_id")
    return (
        gains.join(panel.build_parcel_profiles(parcels, timeline, zone), LISTING_KEY)
        .withColumn("gain_rank", F.row_number().over(rank_window))
        .filter(F.col("gain_rank") <= per_county)
        .select(
            "county",
            "gain_rank",
            "parcel_dim_id",
            "in_hct",
            first_column,
            last_column,
            "gain",
        )
    )


def gross_flows(
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Sum dwellings gained and lost per year, county and zone membership.

    Parcels are compared within a snapshot, so the first year of a new snapshot has no flows.
    """
    changes = (
        panel.yearly_sums(facts, timeline, "hu")
        .withColumn("change", trends.year_over_year_change(LISTING_KEY, "hu"))
        .filter("change IS NOT NULL")
        .join(panel.build_parcel_profiles(parcels, timeline, zone), LISTING_KEY)
    )
    change = F.col("change")
    flows = changes.groupBy("year", "county", "in_hct").agg(
        F.count("*").alias("parcel_count"),
        sum_or_zero(change, change > 0).alias("units_gained"),
        sum_or_zero(-change, change < 0).alias("units_lost"),
    )
    return flows.withColumn("net_change", F.col("units_gained") - F.col("units_lost"))


def scale_to_controls(
    facts: DataFrame, parcels: DataFrame, postcensal: DataFrame, first_year: int = 2020
) -> DataFrame:
    """Scale parcel populations so that they sum to the published control total for each county and year."""
    recent_facts = panel.select_timeline_facts(facts, ALL_YEARS).filter(
        F.col("year") >= first_year
    )
    recent_listings = parcels.filter(
        F.col("base_year") >= ALL_YEARS.snapshots.version_of(first_year)
    )
    distinct_facts = panel.deduplicate_facts(recent_facts, *LISTING_KEY, "year", "pop")
    populations = materialize(
        summaries.summarize(
            distinct_facts,
            [*LISTING_KEY, "year"],
            {"pop": summaries.total_or_zero("pop")},
            LISTING_KEY,
        )
        .join(
            panel.build_parcel_profiles(recent_listings, ALL_YEARS).filter(
                "county IS NOT NULL"
            ),
            LISTING_KEY,
        )
        .select("parcel_dim_id", "year", "county", "pop"),
        "parcel-populations",
    )
    factors = materialize(
        summaries.summarize(
            populations, ["county", "year"], {"parcel_sum": summaries.total("pop")}
        )
        .join(sheets.published_population(postcensal), ["county", "year"])
        .select(
            "county",
            "year",
            safe_divide("population", "parcel_sum", null_on_zero=True).alias("factor"),
        ),
        "control-factors",
    )
    scaled_pop = (F.col("pop") * F.col("factor")).alias("scaled_pop")
    with_factors = salted_join(populations, factors, ["county", "year"], "left")
    return with_factors.select(*populations.columns, "factor", scaled_pop)
