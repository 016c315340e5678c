"""Data quality, coverage and revision reports for parcel fact loads and releases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.numeric import bround_optional, strict_sum
from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS, Timeline
from hearthstat.operators import exact, summaries
from hearthstat.operators.dealing import Dealing
from hearthstat.plans import panel
from hearthstat.plans.panel import MEASURES, MEASURE_ALIASES, strict_sums
from hearthstat.sources.tables import FACTS_SCHEMA

RELEASE_YEAR = ["ofm_vintage", "estimate_year"]
PARCEL_YEAR = ["parcel_dim_id", "estimate_year"]
_STOCK_KEY = [*PARCEL_YEAR, "ofm_vintage"]


def has_null_key() -> Column:
    """Return a predicate matching facts with a null parcel key."""
    return F.col("parcel_dim_id").isNull()


def has_null_measure() -> Column:
    """Return a predicate matching facts with a null population, housing unit or household measure."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in MEASURE_ALIASES))


def deduplicate_with_counts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, recording each fact's occurrence count in ``deliveries``."""
    return Dealing.of(facts, ["fact_id"]).counted(
        facts.select(*FACTS_SCHEMA.names), ["fact_id"], "deliveries"
    )


def validate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, adding ``deliveries`` and a ``status``: the first failed rule, or ``accepted``.

    Filters on the status are pushed below the shuffle, so writing accepted and rejected facts
    separately still shuffles each row only once.
    """
    status = (
        F.when(has_null_key(), "missing_key")
        .when(has_null_measure(), "missing_measure")
        .when(F.least(*MEASURE_ALIASES) < 0, "negative_measure")
        .when(F.col("occupied_housing_units") > F.col("housing_units"), "over_occupied")
        .otherwise("accepted")
    )
    return deduplicate_with_counts(facts).withColumn("status", status)


def summarize_load(validated_facts: DataFrame) -> DataFrame:
    """Total the facts, dropped duplicates and housing units per release, year and status, covering every input row."""
    aggregates = {
        "fact_count": summaries.count(),
        "repeat_count": summaries.integer_sum(F.col("deliveries") - 1),
        "housing_units": summaries.sum_or_null("housing_units"),
    }
    return summaries.summarize(validated_facts, [*RELEASE_YEAR, "status"], aggregates)


def parcel_estimates(facts: DataFrame, dealing: Dealing | None = None) -> DataFrame:
    """Count distinct facts and sum their measures per parcel, year and release."""
    dealing = dealing or Dealing.of(facts, ["fact_id"])
    partials = panel.partial_sum_distinct_facts(
        facts.filter(~has_null_key()), _STOCK_KEY, list(MEASURE_ALIASES), dealing
    )
    grouped = dealing.by(partials, *PARCEL_YEAR).groupBy(_STOCK_KEY)
    return grouped.agg(
        F.sum("fact_count").alias("fact_count"), *strict_sums(*MEASURE_ALIASES)
    )


def profile_coverage(facts: DataFrame, timeline: Timeline = REPORT_YEARS) -> DataFrame:
    """Profile each release and year, adding an empty profile for any missing pair that the timeline requires."""

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("deliveries")))

    profiles = (
        deduplicate_with_counts(facts)
        .groupBy(*RELEASE_YEAR)
        .agg(
            F.sum("deliveries").alias("row_count"),
            F.sum(F.col("deliveries") - 1).alias("repeat_count"),
            F.count_distinct("parcel_dim_id").alias("parcel_count"),
            count_rows(has_null_key()).alias("null_key_rows"),
            count_rows(has_null_measure()).alias("null_measure_rows"),
            F.to_date(F.min("loaded_at")).alias("first_loaded"),
            F.to_date(F.max("loaded_at")).alias("last_loaded"),
        )
    )
    expected_vintage = timeline.releases.version("estimate_year")
    years = F.explode(F.lit(list(timeline.years or ())).cast("array<int>")).alias(
        "estimate_year"
    )
    expected = (
        facts.sparkSession.range(0, 1, 1, 1)
        .select(years)
        .withColumn("ofm_vintage", expected_vintage)
    )
    is_prescribed = (F.col("ofm_vintage") == expected_vintage).alias("is_prescribed")
    metric_cols = [name for name in profiles.columns if name not in RELEASE_YEAR]
    return (
        profiles.join(expected, RELEASE_YEAR, "full")
        .fillna(0)
        .select(*RELEASE_YEAR, is_prescribed, *metric_cols)
    )


def county_revisions(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute each release's county totals and their difference from the previous release for the same year."""
    totals = control_totals(facts, parcels).withColumns(
        {name: bround_optional(name) for name in ("pop", "hu")}
    )
    window = Window.partitionBy("county", "year").orderBy("ofm_vintage")
    return totals.select(
        "county",
        "year",
        "ofm_vintage",
        F.lag("ofm_vintage").over(window).alias("previous_vintage"),
        "pop",
        "hu",
        *(
            (F.col(name) - F.lag(name).over(window)).alias(f"{name}_revision")
            for name in ("pop", "hu")
        ),
    )


def control_totals(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute fact counts, unmatched fact counts and measure sums per release, year and county.

    Facts are counted the same way as in the reports.
    """
    listings = panel.aggregate_listings(
        parcels.filter(ALL_YEARS.selects_listing()), {"county": F.col("county_name")}
    )
    keys = ["ofm_vintage", "year", "county"]
    sums = panel.sum_facts_by_listing(panel.normalize_facts(facts), listings, keys)
    return exact.finalize_sums(
        sums.groupBy(keys), MEASURES, others=exact.count_sums(panel.ROW_COUNTS)
    )


def diff_releases(
    facts: DataFrame, old: int = 2022, new: int = 2023, tolerance: float = 1e-6
) -> DataFrame:
    """Return the parcel estimates ``added``, ``removed`` or ``changed`` between two releases, for years in both.

    A single conditional aggregation sums both releases, which avoids a full outer join.
    """
    sides = {"old": F.col("ofm_vintage") == old, "new": F.col("ofm_vintage") == new}
    presence_flags = [
        F.bool_or(is_side).alias(f"in_{side}") for side, is_side in sides.items()
    ]
    selected = panel.normalize_facts(facts).filter(F.col("ofm_vintage").isin(old, new))
    shared_years = (
        selected.groupBy("year")
        .agg(*presence_flags)
        .filter("in_old AND in_new")
        .agg(F.collect_list("year"))
    )

    sums = {
        f"{side}_{name}": strict_sum(name, is_side)
        for name in MEASURES
        for side, is_side in sides.items()
    }
    comparable = selected.filter(
        ~has_null_key() & F.array_contains(shared_years.scalar(), F.col("year"))
    )
    pairs = (
        panel.deduplicate_facts(
            comparable, "parcel_dim_id", "year", "ofm_vintage", *MEASURES
        )
        .groupBy("parcel_dim_id", "year")
        .agg(*presence_flags, *(total.alias(name) for name, total in sums.items()))
    )

    def has_changed(name: str) -> Column:
        before = F.col(f"old_{name}")
        after = F.col(f"new_{name}")
        return F.coalesce(
            F.abs(after - before) > tolerance, before.isNull() != after.isNull()
        )

    outcome = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(F.greatest(*map(has_changed, MEASURES)), "changed")
    )
    return pairs.select(
        "parcel_dim_id", "year", outcome.alias("outcome"), *sums
    ).filter("outcome IS NOT NULL")


def select_load_records(facts: DataFrame) -> DataFrame:
    """Project facts to the columns needed by `summarize_daily_loads`."""
    return facts.select(
        "fact_id",
        *RELEASE_YEAR,
        "housing_units",
        F.to_date("loaded_at").alias("load_day"),
        (has_null_key() | has_null_measure()).alias("is_incomplete"),
    )


def summarize_daily_loads(distinct_records: DataFrame) -> DataFrame:
    """Compute the fact count, incomplete fact count, year range and housing units per release and load day."""
    return distinct_records.groupBy("ofm_vintage", "load_day").agg(
        F.count("*").alias("fact_count"),
        F.count_if("is_incomplete").alias("incomplete_count"),
        F.min("estimate_year").alias("first_year"),
        F.max("estimate_year").alias("last_year"),
        F.sum("housing_units").alias("housing_units"),
    )


def release_stocks(distinct_facts: DataFrame) -> DataFrame:
    """Compute partial sums of housing units (``hu``) per parcel, year and release."""
    housing_units = distinct_facts.select(
        *_STOCK_KEY, F.col("housing_units").alias("hu")
    )
    return Dealing.of(housing_units, _STOCK_KEY).partial_sums(
        housing_units, _STOCK_KEY, ["hu"]
    )


def merged_stocks(stocks: DataFrame) -> DataFrame:
    """Merge the `release_stocks` output of multiple batches into as few rows as possible."""
    return Dealing.of(stocks).reduce(stocks, _STOCK_KEY, exact.merge)


def find_latest_revisions(
    stocks: DataFrame, threshold: float = 0.5, dealing: Dealing | None = None
) -> DataFrame:
    """Find the parcels and years whose latest two `release_stocks` differ by at least ``threshold`` housing units."""
    window = Window.partitionBy(*PARCEL_YEAR).orderBy("ofm_vintage")
    partitioned = (dealing or Dealing.of(stocks)).by(stocks, *PARCEL_YEAR)
    lagged = exact.finalize_sums(partitioned.groupBy(_STOCK_KEY), ["hu"]).select(
        *PARCEL_YEAR,
        "ofm_vintage",
        F.lag("ofm_vintage").over(window).alias("previous_vintage"),
        "hu",
        F.lag("hu").over(window).alias("previous_hu"),
        F.lead("ofm_vintage").over(window).isNull().alias("is_newest"),
    )
    latest = lagged.filter("is_newest").drop("is_newest")
    return latest.withColumn("revision", F.col("hu") - F.col("previous_hu")).filter(
        F.abs("revision") >= threshold
    )
