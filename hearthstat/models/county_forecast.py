"""Linear trend forecasts of county population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_FITTED_YEARS = 3


def project_population(
    population: DataFrame, first_year: int = 2010, horizon: int = 5
) -> DataFrame:
    """Fit a least-squares trend per county from ``first_year`` and forecast ``horizon`` years, floored at zero.

    ``population`` has one row per county and year. Counties with too few observations are excluded.
    """
    trends = (
        population.filter(
            (F.col("year") >= first_year) & F.col("population").isNotNull()
        )
        .groupBy("county")
        .agg(
            F.count("*").cast("int").alias("fitted_years"),
            F.max("year").alias("last_year"),
            F.avg("year").alias("mean_year"),
            F.avg("population").alias("mean_population"),
            F.regr_slope("population", "year").alias("slope"),
        )
        .filter(F.col("fitted_years") >= MIN_FITTED_YEARS)
    )
    future = trends.withColumn(
        "year",
        F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)),
    )
    prediction = F.col("mean_population") + F.col("slope") * (
        F.col("year") - F.col("mean_year")
    )
    return future.select(
        "county",
        "year",
        "fitted_years",
        F.greatest(prediction, F.lit(0.0)).alias("forecast"),
    )


def backtest(
    population: DataFrame, fitted_through: int = 2019, horizon: int = 5
) -> DataFrame:
    """Fit on data through ``fitted_through`` and report the forecast error across counties for each later year.

    Errors are relative to the actual population. A negative ``bias`` means the forecasts were too low.
    """
    projected = project_population(
        population.filter(F.col("year") <= fitted_through), horizon=horizon
    )
    actual = population.filter(
        (F.col("year") > fitted_through) & (F.col("population") > 0)
    )
    error = (F.col("forecast") - F.col("population")) / F.col("population")
    return (
        # Force a sort-merge join: Spark underestimates the size of unpivoted sheets and would otherwise broadcast.
        projected.join(actual.hint("merge"), ["county", "year"])
        .groupBy("year")
        .agg(
            F.count("*").alias("counties"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mean_error"),
        )
    )
