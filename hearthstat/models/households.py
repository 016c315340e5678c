"""Impute missing household counts from estimated occupancy rates.

A parcel's occupancy is stable across years and releases, so its other fact rows are the best
predictor. The less data a parcel has, the more its rate is shrunk toward the rate for its land use,
which is in turn shrunk toward the overall rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.joins import salted_join
from hearthstat.plans import panel
from hearthstat.sources.workspace import materialize

HOLDOUT_MODULUS = 20
# Prior weights, expressed as an equivalent number of observed dwellings.
PARCEL_PRIOR_DWELLINGS = 0.1
LAND_USE_PRIOR_DWELLINGS = 10.0


def impute_households(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Predict household counts where they are missing, and for a 5% holdout set used to measure accuracy."""
    valid_facts = panel.normalize_facts(facts).filter("hu >= 0")
    has_households = F.col("hh").isNotNull()
    is_train = has_households & (F.col("fact_id") % HOLDOUT_MODULUS != 0)
    training, to_predict = (
        panel.deduplicate_facts(valid_facts.filter(cond), "parcel_dim_id", "hu", "hh")
        for cond in (is_train, ~is_train)
    )
    rates, overall_rate = _estimate_occupancy_rates(training, parcels)
    rate = F.least(F.coalesce("rate", F.lit(overall_rate)), F.lit(1.0))
    return salted_join(to_predict, rates, ["parcel_dim_id"], "left").select(
        "fact_id",
        has_households.alias("is_holdout"),
        F.col("hu").alias("housing_units"),
        (F.col("hu") * rate).alias("predicted_households"),
    )


def _smoothed_occupancy_rate(prior: Column, weight: float) -> Column:
    return (F.zeroifnull("occupied") + prior * weight) / (
        F.zeroifnull("dwellings") + weight
    )


def _estimate_occupancy_rates(
    training: DataFrame, parcels: DataFrame
) -> tuple[DataFrame, float]:
    """Return a ``rate`` for each parcel key in either input, and the overall rate as a fallback for other keys."""
    clamped_households = F.least(F.greatest("hh", F.lit(0.0)), "hu")
    history = materialize(
        training.groupBy("parcel_dim_id")
        .agg(
            F.sum(clamped_households).alias("occupied"), F.sum("hu").alias("dwellings")
        )
        .join(
            parcels.groupBy("parcel_dim_id").agg(F.max("land_use").alias("land_use")),
            "parcel_dim_id",
            "full",
        ),
        "occupancy-history",
    )
    overall_rate = history.agg(
        F.coalesce(F.try_divide(F.sum("occupied"), F.sum("dwellings")), F.lit(1.0))
    ).first()[0]
    land_use_rates = (
        history.groupBy("land_use")
        .agg(F.sum("occupied").alias("occupied"), F.sum("dwellings").alias("dwellings"))
        .select(
            "land_use",
            _smoothed_occupancy_rate(
                F.lit(overall_rate), LAND_USE_PRIOR_DWELLINGS
            ).alias("land_use_rate"),
        )
    )
    rate = _smoothed_occupancy_rate(
        F.coalesce("land_use_rate", F.lit(overall_rate)), PARCEL_PRIOR_DWELLINGS
    )
    rates = salted_join(history, land_use_rates, ["land_use"], "left").select(
        "parcel_dim_id", rate.alias("rate")
    )
    return rates, overall_rate
