"""Distributed lag model of how many permitted dwellings appear in the estimates, and after how many years.

Inputs have one row per area. ``change_<year>`` is the area's change in dwellings, and
``permits_<year>`` is the net dwellings permitted in the twelve months up to that year's estimate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.plans.permits import ESTIMATE_MONTHS

LAGS = range(5)


def yearly_permit_aggregates(years: Sequence[int]) -> list[Column]:
    """Build ``permits_<year>`` aggregates for ``years`` and their lagged years. Expects deduplicated permits."""
    kind = F.lower(F.trim("permit_type"))
    net = (
        F.when(kind == "new", F.col("dwellings"))
        .when(kind == "demolition", -F.abs("dwellings"))
        .cast("double")
    )
    estimate_year = F.year(F.add_months("issued_on", -ESTIMATE_MONTHS)) + 1
    permit_years = sorted({year - lag for year in years for lag in LAGS})
    return [
        F.sum(F.when(estimate_year == year, net)).alias(f"permits_{year}")
        for year in permit_years
    ]


@dataclass(frozen=True)
class PermitYield:
    """Per-lag completion rates of permitted dwellings (``built``) and their shares of total change (``shares``).

    ``explained`` is the fraction of the sum of squared changes explained by permits.
    """

    built: Sequence[float] = (0.0,) * len(LAGS)
    shares: Sequence[float] = (0.0,) * len(LAGS)
    explained: float = 0.0

    @classmethod
    def fit(cls, areas: DataFrame, years: Sequence[int]) -> "PermitYield":
        """Regress dwelling changes in ``years`` on lagged permits across all areas. Only the moments are collected."""
        if not years:
            return cls()
        observations = [
            F.array(
                *(f"permits_{year - lag}" for lag in LAGS), f"change_{year}", F.lit(1.0)
            )
            for year in years
        ]
        terms, row = range(len(LAGS) + 2), F.col("row")
        products = [F.zeroifnull(F.sum(row[i] * row[j])) for i in terms for j in terms]
        sums = (
            areas.select(F.explode(F.array(*observations)).alias("row"))
            .agg(*products)
            .first()
        )
        *permit_moments, change_moments, totals = np.reshape(sums, (len(terms), -1))
        completion_rates = np.linalg.lstsq(
            np.array(permit_moments)[:, :-2], change_moments[:-2], rcond=None
        )[0].clip(0, 1)
        shares = (
            completion_rates * totals[:-2] / totals[-2]
            if totals[-2] > 0
            else 0 * completion_rates
        )
        explained = (
            completion_rates @ change_moments[:-2] / change_moments[-2]
            if change_moments[-2]
            else 0.0
        )
        return cls(
            completion_rates.tolist(), shares.tolist(), float(np.clip(explained, 0, 1))
        )

    def _weighted(
        self, last_year: int, horizon: int, term_fn: Callable[[float, Column], Column]
    ) -> Column:
        probs = {
            last_year - age: sum(self.built[age + 1 : age + 1 + horizon])
            for age in LAGS
        }
        return sum(
            (
                term_fn(prob, F.col(f"permits_{year}"))
                for year, prob in probs.items()
                if prob
            ),
            F.lit(0.0),
        )

    def due(self, last_year: int, horizon: int) -> Column:
        """Return the dwellings expected within ``horizon`` years from permits known as of ``last_year``."""
        return self._weighted(last_year, horizon, lambda prob, units: prob * units)

    def risk(self, last_year: int, horizon: int) -> Column:
        """Return the variance of `due`, treating each year's permits as one Bernoulli trial at its peak variance so far."""
        return self._weighted(
            last_year,
            horizon,
            lambda prob, units: min(prob, 0.5) * max(1 - prob, 0.5) * units**2,
        )

    def years_unaccounted(self, horizon: int) -> float:
        """Return the growth over ``horizon`` years not covered by `due`, in years of typical growth."""
        return sum(
            min(max(1 - sum(self.shares[step:]), 0.0), 1.0)
            for step in range(1, horizon + 1)
        )

    def years_uncertain(self, horizon: int) -> float:
        """Return the variance over ``horizon`` years beyond that of `due`, in years of typical variance."""
        return (1 - self.explained) * horizon + self.explained * self.years_unaccounted(
            horizon
        )
