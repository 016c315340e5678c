"""Sinks that incrementally update stored tables. Each class implements `hearthstat.streaming.arrivals.Sink`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.versions import ALL_YEARS
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators import exact
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.merge import merge_totals
from hearthstat.plans import panel, releases
from hearthstat.plans.releases import PARCEL_YEAR
from hearthstat.sources import workbooks
from hearthstat.sources.stored import OutputFolder
from hearthstat.sources.workspace import materialize
from hearthstat.streaming.arrivals import ProcessedFactStore, holds

PARCEL_KEYS_PER_RUN = 1 << 12


class ZoneTotals:
    """Maintains unrounded totals per year, county and zone class, using static parcel snapshots.

    The snapshots are aggregated and stored once, and each batch reads only the buckets for its parcels.
    Exact sums are stored with the totals, so results do not depend on batch size or order.
    """

    def __init__(
        self,
        output: OutputFolder,
        parcels: DataFrame,
        zone: Zone = PLANNED_STATION_AREAS,
    ):
        self.output = output
        self.parcels = parcels
        self.zone = zone
        self.listings = output.bucketed_table(
            "parcel_listings", "parcel_dim_id", PARCEL_KEYS_PER_RUN
        )
        self.table = output.table("zone_totals")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of facts to the totals."""
        if holds(self.table, batch_id):
            return
        if self.listings.exists():
            listings = self.listings.read(self.listings.buckets_of(batch))
        else:
            selected_parcels = self.parcels.filter(ALL_YEARS.selects_listing())
            aggregated = panel.aggregate_listings(
                selected_parcels, panel.county_and_zone(selected_parcels, self.zone)
            )
            listings = self.listings.replace_buckets(aggregated).read()
        keys = ["year", "county", "zone_class"]
        batch_sums = panel.sum_facts_by_listing(
            panel.select_timeline_facts(batch, ALL_YEARS), listings, keys
        )
        sums = panel.fill_unmatched_zone_class(batch_sums).drop("unmatched_rows")
        if self.table.exists():
            sums = sums.unionByName(exact.unpack_partials(self.table.read(), keys))
        self.table.replace(
            exact.pack_partials(sums, keys, panel.MEASURES, ["fact_rows"]),
            batch_id=batch_id,
        )


class ReleaseProgress:
    """Maintains daily load statistics per release, counting each fact once on its load date."""

    def __init__(self, output: OutputFolder):
        self.output = output
        self.ledger = ProcessedFactStore(output)
        self.table = output.table("release_progress")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch's new facts into the daily totals."""
        if holds(self.ledger.table, batch_id):
            return
        new_facts = self.ledger.first_deliveries(releases.select_load_records(batch))
        if not holds(self.table, batch_id):
            combiners = {
                "fact_count": F.sum,
                "incomplete_count": F.sum,
                "first_year": F.min,
                "last_year": F.max,
                "housing_units": F.sum,
            }
            daily_totals = merge_totals(
                self.table.read_if_exists(),
                releases.summarize_daily_loads(new_facts),
                combiners,
            )
            self.table.replace(daily_totals, batch_id=batch_id)
        self.ledger.record(new_facts, batch_id)


class ParcelRevisions:
    """Tracks the parcel-years whose housing units changed by at least 0.5 in their latest release.

    Housing stocks are stored as exact partial sums, which each batch only adds to. Revisions are also
    appended, and a bucket is rewritten only when one of its rows must be retracted.
    """

    def __init__(self, output: OutputFolder):
        self.output = output
        self.ledger = ProcessedFactStore(output)
        self.stocks = output.bucketed_table(
            "release_stocks", "parcel_dim_id", PARCEL_KEYS_PER_RUN
        )
        self.table = output.bucketed_table(
            "parcel_revisions", "parcel_dim_id", PARCEL_KEYS_PER_RUN
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's new facts to the housing stocks and recompute revisions for the affected parcel-years."""
        if holds(self.ledger.table, batch_id):
            return
        valid_facts = batch.filter(~releases.has_null_key()).select(
            "fact_id", *PARCEL_YEAR, "ofm_vintage", "housing_units"
        )
        new_facts = self.ledger.first_deliveries(valid_facts)
        if not holds(self.stocks, batch_id):
            tasks = Dealing.of(new_facts).tasks
            self.stocks.add(
                releases.release_stocks(new_facts),
                releases.merged_stocks,
                tasks=tasks,
                batch_id=batch_id,
            )
        self._list_anew(new_facts.select(PARCEL_YEAR))
        self.ledger.record(new_facts, batch_id)

    def _list_anew(self, keys: DataFrame) -> None:
        """Recompute revisions for ``keys``. Only the differences are written, so this is idempotent."""
        if not self.table.exists():
            self.table.add(releases.find_latest_revisions(self.stocks.read()))
            return
        buckets = self.stocks.buckets_of(keys)
        partitioning = Dealing.of(keys, PARCEL_YEAR) | Dealing.of(
            self.stocks.read(buckets)
        )
        keys = partitioning.distinct(keys)
        stocks, existing = (
            table.read(buckets).join(keys, PARCEL_YEAR, "left_semi")
            for table in (self.stocks, self.table)
        )
        recomputed = releases.find_latest_revisions(
            stocks, dealing=partitioning
        ).withColumn("step", F.lit(1))
        deltas = recomputed.unionByName(existing.withColumn("step", F.lit(-1)))
        grouped = partitioning.by(deltas, *PARCEL_YEAR).groupBy(existing.columns)
        changes = materialize(
            grouped.agg(F.sum("step").alias("step")).filter("step != 0"),
            "changed-revisions",
        )
        self.table.remove(changes.filter("step < 0").select(PARCEL_YEAR))
        self.table.add(changes.filter("step > 0").drop("step"))


class WorkbookIngest:
    """Maintains a file inventory, the cells of usable files, a quarantine table, and each series' latest edition."""

    def __init__(self, output: OutputFolder):
        self.output = output
        self.files = output.table("received_files")
        self.cells = output.table("workbook_cells")
        self.quarantine = output.table("unusable_workbooks")
        self.table = output.table("current_editions")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Decode a batch of files once and update all four tables."""
        if holds(self.table, batch_id):
            return
        blocks = materialize(workbooks.open_workbooks(batch), "workbook-blocks")
        if not holds(self.cells, batch_id):
            self.cells.append(
                workbooks.explode_non_empty_cells(blocks), batch_id=batch_id
            )
        if not holds(self.quarantine, batch_id):
            self.quarantine.append(
                workbooks.find_unusable_files(blocks, batch), batch_id=batch_id
            )
        files = materialize(workbooks.get_recognized_files(blocks), "inventory")
        if not holds(self.files, batch_id):
            self.files.append(files, batch_id=batch_id)
        self.table.replace(self._editions_with(files), batch_id=batch_id)

    def _editions_with(self, files: DataFrame) -> DataFrame:
        usable = workbooks.is_usable()
        count_conditions = {"usable_files": usable, "rejected_files": ~usable}
        edition_cols = ("workbook_id", "edition_year", "data_rows", "cell_count")
        editions = files.select(
            "region_id",
            "series",
            *(
                condition.cast("bigint").alias(name)
                for name, condition in count_conditions.items()
            ),
            *(F.when(usable, F.col(name)).alias(name) for name in edition_cols),
        )
        if self.table.exists():
            editions = editions.unionByName(self.table.read())
        return editions.groupBy("region_id", "series").agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            *(_latest_edition_value(name) for name in edition_cols),
        )


def _latest_edition_value(name: str) -> Column:
    return F.max_by(name, F.struct("edition_year", "workbook_id")).alias(name)
