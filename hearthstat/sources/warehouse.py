"""Facts and listings stored as Spark bucketed tables, so that reports join them without a shuffle.

Both are bucketed and sorted by parcel key and a salt. The salt is 0 except for hot keys, whose
facts are spread across many buckets, with their listings replicated to each. No snapshot or release
rules are applied at load time, so one load can be queried with any rules.

Each load is written to a new directory and is committed by publishing its metadata under ``loads/``.
The metadata also lets a later session, whose catalog may be empty, register the same tables again.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.functions.columns import as_column, find_columns_containing
from hearthstat.operators.joins import HotKeys, salt_hot_keys
from hearthstat.sources.filesystem import Folder

SALT, COPIES = "key_salt", "equal_listings"
BUCKET_KEY = ["parcel_dim_id", SALT]
# Hot key splits are this many times smaller than a bucket, so that hashing distributes them evenly.
SPLITS_PER_BUCKET = 8

_PARTITION_COLUMNS = {
    "parcel_facts": ["ofm_vintage", "estimate_year"],
    "parcel_listings": ["base_year"],
}
_REPORTED_ATTRIBUTES = ("county_name", "city_name", "tract_id", "land_use")


class ParcelWarehouse:
    """The bucketed parcel tables stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any load has completed."""
        return bool(self._loads())

    def load(
        self, facts_df: DataFrame, parcels_df: DataFrame, buckets: int
    ) -> "ParcelWarehouse":
        """Write all facts, and the listings' places and zones deduplicated with row counts. Earlier loads are kept."""
        if buckets < 1:
            raise ValueError("there must be at least one bucket")
        # Equal join keys need matching types to hash to the same bucket.
        join_key = F.col("parcel_dim_id").cast("long")
        facts_df, parcels_df = (
            df.withColumn("parcel_dim_id", join_key) for df in (facts_df, parcels_df)
        )
        attributes = [
            name for name in _REPORTED_ATTRIBUTES if name in parcels_df.columns
        ]
        group_cols = map(
            as_column,
            [
                "parcel_dim_id",
                "base_year",
                *attributes,
                *find_columns_containing(parcels_df, "hct"),
            ],
        )
        listings_df = parcels_df.groupBy(*group_cols).agg(F.count("*").alias(COPIES))
        hot_keys = HotKeys(facts_df, ["parcel_dim_id"], SPLITS_PER_BUCKET * buckets)

        metadata = {"id": uuid.uuid4().hex, "buckets": buckets, "schemas": {}}
        for table, salted_df in zip(
            _PARTITION_COLUMNS,
            salt_hot_keys(facts_df, listings_df, hot_keys, ["parcel_dim_id"], SALT),
        ):
            # Repartition with the bucketing hash so each task writes one bucket: a single file in each partition.
            bucketed_df = salted_df.drop("_pieces").repartition(buckets, *BUCKET_KEY)
            writer = (
                bucketed_df.write.partitionBy(_PARTITION_COLUMNS[table])
                .bucketBy(buckets, BUCKET_KEY)
                .sortBy(BUCKET_KEY)
            )
            writer.saveAsTable(
                f"{table}_{metadata['id']}",
                "parquet",
                path=self._location(table, metadata),
            )
            metadata["schemas"][table] = bucketed_df.schema.toNullable().jsonValue()
        self._folder.publish(
            f"loads/{len(self._loads()):08d}.warehouse.json",
            json.dumps(metadata).encode(),
        )
        return self

    def tables(self) -> list[DataFrame]:
        """Return the facts and listings from the latest load, for reports that sum by parcel attributes."""
        if not self.exists():
            raise ValueError(f"nothing has been loaded into {self._folder}")
        metadata = json.loads(self._folder.read_text(f"loads/{self._loads()[-1]}"))
        return [
            self._declared(table, partition_cols, metadata)
            for table, partition_cols in _PARTITION_COLUMNS.items()
        ]

    def _declared(
        self, table: str, partition_cols: Sequence[str], metadata: dict
    ) -> DataFrame:
        name = f"{table}_{uuid.UUID(metadata['id']).hex}"
        bucket_cols = ", ".join(BUCKET_KEY)
        if not self._spark.catalog.tableExists(name):
            location = (
                self._location(table, metadata)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self._spark.sql(f"""
                CREATE TABLE {name} ({StructType.fromJson(metadata["schemas"][table]).toDDL()}) USING parquet
                PARTITIONED BY ({", ".join(partition_cols)})
                CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {int(metadata["buckets"])} BUCKETS
                LOCATION '{location}'""")
            self._spark.catalog.recoverPartitions(name)
        return self._spark.table(name)

    def _location(self, table: str, metadata: dict) -> str:
        return f"{self._folder}/load-{metadata['id']}/{table}"

    def _loads(self) -> list[str]:
        return [
            name
            for name in self._folder.names("loads")
            if name.endswith(".warehouse.json")
        ]
