"""Population and housing trends for counties, regions and transit station areas, on Apache Spark."""

from hearthstat.functions.places import HOME_REGION, Region
from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS, Timeline, YearRule
from hearthstat.functions.zones import Zone
from hearthstat.plans.housing import housing_stock_trend
from hearthstat.plans.population import population_trend
from hearthstat.plans.sheets import sheet_from_wide
from hearthstat.session import build_session
from hearthstat.sources.sheet_source import read_sheet
from hearthstat.sources.stored import StoredTable
from hearthstat.sources.warehouse import ParcelWarehouse

__all__ = [
    "ALL_YEARS",
    "HOME_REGION",
    "REPORT_YEARS",
    "ParcelWarehouse",
    "Region",
    "StoredTable",
    "Timeline",
    "YearRule",
    "Zone",
    "build_session",
    "read_sheet",
    "sheet_from_wide",
]
