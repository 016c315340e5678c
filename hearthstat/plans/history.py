"""Type 2 slowly changing dimension (SCD) of each parcel's county, tract, land use and transit zone."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.sources.stored import StoredTable

STATE_COLUMNS = ["county", "tract_id", "land_use", "hct"]
# Full snapshots list every parcel, so a parcel missing from one is treated as delisted.
COMPLETE_SNAPSHOTS = (2014, 2018)


def build_parcel_states(
    parcels: DataFrame, zone: Zone = PLANNED_STATION_AREAS
) -> DataFrame:
    """Return the `STATE_COLUMNS` per parcel and snapshot, taking each one's minimum non-null value on conflict."""
    attributes = (
        F.col("county_name"),
        F.col("tract_id"),
        F.col("land_use"),
        zone.label(),
    )
    min_exprs = [
        F.min(value).alias(name) for name, value in zip(STATE_COLUMNS, attributes)
    ]
    return (
        parcels.filter("parcel_id IS NOT NULL")
        .groupBy("parcel_id", "base_year")
        .agg(*min_exprs)
    )


def merge_snapshot(
    history: StoredTable,
    snapshots: StoredTable,
    states: DataFrame,
    base_year: int,
    complete_years: Collection[int] = COMPLETE_SNAPSHOTS,
) -> None:
    """Merge one snapshot from `build_parcel_states` into ``history``, a table partitioned by ``valid_to``.

    Versions closed before the snapshot are neither read nor rewritten.

    The states are also stored in ``snapshots``, a table partitioned by ``base_year``, to support
    late-arriving and redelivered snapshots: the history is rolled back to before that snapshot
    and replayed from there.
    """
    progress = snapshots.progress()
    base_years = sorted({*progress.get("base_years", []), base_year})
    revision = progress.get("revision", 0) + 1
    incoming_states = states.filter(F.col("base_year") == base_year)
    snapshots.replace_partitions(
        incoming_states, [base_year], base_years=base_years, revision=revision
    )
    # A run interrupted here may have stored a snapshot without applying it to the history.
    replay_from = (
        base_year
        if history.progress().get("revision", 0) == revision - 1
        else base_years[0]
    )

    versions = (
        _reopen_versions_before(history.read(), replay_from)
        if history.exists()
        else create_empty_history(states)
    )
    for year in (replay_years := base_years[base_years.index(replay_from) :]):
        versions = _apply_snapshot(
            versions,
            snapshots.read().filter(F.col("base_year") == year),
            year,
            year in complete_years,
        )
    history.replace_partitions(versions, [None, *replay_years], revision=revision)


def create_empty_history(states: DataFrame) -> DataFrame:
    """Return an empty history DataFrame with column types derived from ``states``."""
    version = _version_struct(
        F.col("parcel_id"), F.col("base_year"), F.struct(*STATE_COLUMNS)
    )
    return states.filter("false").select(version.alias("version")).select("version.*")


def _reopen_versions_before(versions: DataFrame, year: int) -> DataFrame:
    null_end_columns = {
        name: F.lit(None).cast(versions.schema[name].dataType)
        for name in ("valid_to", "end_reason")
    }
    was_open = (F.isnull("valid_to") | (F.col("valid_to") >= year)) & (
        F.col("valid_from") < year
    )
    return versions.filter(was_open).withColumns(null_end_columns)


def _version_struct(parcel_id: Column, year: Column, state: Column) -> Column:
    null_end_columns = F.lit(None).cast("int").alias("valid_to"), F.lit(None).cast(
        "string"
    ).alias("end_reason")
    attributes = (state[name].alias(name) for name in STATE_COLUMNS)
    return F.struct(
        parcel_id.alias("parcel_id"),
        year.alias("valid_from"),
        *null_end_columns,
        *attributes,
    )


def _apply_snapshot(
    versions: DataFrame, states: DataFrame, year: int, is_complete: bool
) -> DataFrame:
    """Close the open versions of changed or delisted parcels, and open versions for changed or new ones."""
    snapshot = states.select(
        F.col("parcel_id").alias("listed_id"), F.struct(*STATE_COLUMNS).alias("state")
    )
    in_history = F.col("parcel_id").isNotNull()
    in_snapshot = F.col("listed_id").isNotNull()
    is_open = F.col("valid_to").isNull()
    has_changed = F.col("state") != F.struct(*STATE_COLUMNS)
    end_reason = F.when(has_changed, "changed").when(
        is_open & ~in_snapshot & F.lit(is_complete), "delisted"
    )

    existing_version = F.struct(
        "parcel_id",
        "valid_from",
        F.when(end_reason.isNotNull(), year)
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
        F.coalesce(end_reason, "end_reason").alias("end_reason"),
        *STATE_COLUMNS,
    )
    new_version = _version_struct(F.col("listed_id"), F.lit(year), F.col("state"))
    output_versions = F.array_compact(
        F.array(
            F.when(in_history, existing_version),
            F.when(~in_history | has_changed, new_version),
        )
    )
    joined = versions.join(
        snapshot, (F.col("parcel_id") == F.col("listed_id")) & is_open, "full"
    )
    return joined.select(F.inline(output_versions))
