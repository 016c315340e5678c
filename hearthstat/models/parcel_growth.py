"""Predict which parcels gain dwellings, using logistic regression on features known at the start of the period."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.zones import discover_zones
from hearthstat.operators.joins import HotKeys, salted_join
from hearthstat.plans import panel
from hearthstat.sources.workspace import materialize

MIN_DWELLING_GAIN = 0.5
HOLDOUT_MODULUS = 5
# Number of training parcels at which a tract's or land use's own rate has the same weight as the overall rate.
PRIOR_PARCELS = 20


def predict_growth_scores(
    facts: DataFrame, parcels: DataFrame, first_year: int = 2018, last_year: int = 2023
) -> DataFrame:
    """Return each parcel's observed outcome ``gained`` and predicted probability ``score``.

    Every fifth parcel key is held out: it is scored, but its outcome is not used for features or training.
    """
    examples = materialize(
        _build_examples(facts, parcels, first_year, last_year), "growth-examples"
    )
    output_cols = ["parcel_dim_id", "gained", "is_holdout"]
    overall_rate = examples.agg(F.avg("label")).first()[0]
    if overall_rate in (None, 0.0, 1.0):
        return examples.select(
            *output_cols,
            F.lit(0.5 if overall_rate is None else overall_rate).alias("score"),
        )

    features_df = examples
    feature_cols = _feature_columns()
    for key in ("land_use", "tract_id"):
        features_df = _with_peer_rate(features_df, examples, key, overall_rate)
    features_df = features_df.withColumns(feature_cols)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    training = assembler.transform(features_df.filter("NOT is_holdout"))
    model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50).fit(training)
    weights = zip(feature_cols, model.coefficients.toArray().tolist())
    log_odds = sum(F.col(name) * weight for name, weight in weights) + model.intercept
    return features_df.select(*output_cols, (1 / (1 + F.exp(-log_odds))).alias("score"))


def _build_examples(
    facts: DataFrame, parcels: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build one row per parcel whose housing stock is known in both years. ``label`` is null for holdout parcels."""
    timeline = panel.single_snapshot_timeline(first_year, last_year)
    zone_count = sum(
        (zone.is_inside().cast("int") for zone in discover_zones(parcels)), F.lit(0)
    )
    parcel_attributes = (
        parcels.filter(timeline.selects_listing())
        .groupBy(*panel.LISTING_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("land_use", "lot_sqft", "tract_id")),
            F.max(zone_count).alias("zones"),
        )
    )
    start_stock = F.col(f"hu_{first_year}")
    end_stock = F.col(f"hu_{last_year}")
    gained = end_stock - start_stock >= MIN_DWELLING_GAIN
    is_holdout = F.col("parcel_dim_id") % HOLDOUT_MODULUS == 0
    outcomes = (
        panel.parcel_stocks(facts, timeline)
        .filter(gained.isNotNull())
        .select(
            *panel.LISTING_KEY,
            start_stock.alias("stock"),
            gained.alias("gained"),
            is_holdout.alias("is_holdout"),
            F.when(~is_holdout, gained.cast("double")).alias("label"),
        )
    )
    return outcomes.join(parcel_attributes, panel.LISTING_KEY)


def _log_size(col_name: str) -> Column:
    return F.log1p(F.greatest(col_name, F.lit(0.0)))


def _with_peer_rate(
    df: DataFrame, examples: DataFrame, key: str, overall_rate: float
) -> DataFrame:
    """Add ``<key>_rate``, a smoothed target encoding of ``key``, computed leave-one-out to avoid label leakage."""
    totals = examples.groupBy(key).agg(
        F.sum("label").alias("gains"), F.count("label").alias("parcels")
    )
    peer_gains = F.col("gains") - F.zeroifnull("label")
    peer_count = F.col("parcels") - F.col("label").isNotNull().cast("int")
    rate = F.coalesce(
        (peer_gains + PRIOR_PARCELS * overall_rate) / (peer_count + PRIOR_PARCELS),
        F.lit(overall_rate),
    )
    joined = salted_join(
        df,
        materialize(totals, "peer-rates"),
        [key],
        "left",
        hot_left=HotKeys(examples, [key]),
    )
    return joined.select(*df.columns, rate.alias(f"{key}_rate"))


def _feature_columns() -> dict[str, Column]:
    return {
        "log_land_use_rate": F.log("land_use_rate"),
        "log_tract_rate": F.log("tract_id_rate"),
        "log_lot": _log_size("lot_sqft"),
        "lot_unknown": F.col("lot_sqft").isNull().cast("double"),
        "log_stock": _log_size("stock"),
        "undeveloped": (F.col("stock") <= 0).cast("double"),
        "zones_covering": F.col("zones").cast("double"),
    }
