"""K-means clustering of tracts by housing growth, household size and transit proximity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators import exact
from hearthstat.plans import panel
from hearthstat.sources.workspace import materialize

FEATURES = ("growth_ratio", "household_size", "transit_share")


def build_tract_features(
    facts: DataFrame,
    parcels: DataFrame,
    first_year: int = 2018,
    last_year: int = 2023,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Compute the clustering features for tracts with dwellings in both years and households in ``last_year``."""
    attributes = {"tract_id": F.col("tract_id"), "inside": zone.is_inside()}
    timeline = panel.single_snapshot_timeline(first_year, last_year)
    is_last_year = f"year = {last_year}"
    sum_specs = {name: exact.Sum(name, is_last_year) for name in panel.MEASURES} | {
        "hu_before": exact.Sum("hu", f"year = {first_year}"),
        "hu_inside": exact.Sum("hu", f"{is_last_year} AND inside"),
    }
    partials = panel.sum_by_attributes(
        facts, parcels, attributes, timeline, strict=False
    )
    sums = exact.finalize_sums(
        partials.filter("tract_id IS NOT NULL").groupBy("tract_id"), sum_specs
    ).fillna(0)
    return sums.filter("hu_before > 0 AND hu > 0 AND hh > 0").selectExpr(
        "tract_id",
        "hu / hu_before AS growth_ratio",
        "pop / hh AS household_size",
        "hu_inside / hu AS transit_share",
    )


def cluster_tracts(
    features: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id``, numbered from the slowest-growing cluster to the fastest.

    Features are scaled to unit variance first, so that none dominates because of its scale.
    """
    tracts = materialize(features, "tract-features")
    stddevs = tracts.agg(*(F.stddev_pop(name) for name in FEATURES)).first()
    if not any(stddevs):
        return tracts.withColumn("cluster_id", F.lit(0))

    scaled = {
        f"scaled_{name}": F.col(name) / (stddev or 1.0)
        for name, stddev in zip(FEATURES, stddevs)
    }
    vectors = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        tracts.withColumns(scaled)
    )
    model = KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-3).fit(
        vectors
    )
    centroid_growth = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_growth = sorted(
        range(len(centroid_growth)), key=centroid_growth.__getitem__
    )
    cluster_id = (
        F.array_position(F.lit(clusters_by_growth), F.col("prediction")).cast("int") - 1
    )
    return model.transform(vectors).select(
        *tracts.columns, cluster_id.alias("cluster_id")
    )
