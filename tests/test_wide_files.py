"""Tests for directories of wide-format sheet files with differing year columns. All data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hearthstat.sources.wide_files import year_of_column

CENSUS_2020 = "census_count_of_total_population_2020"
ESTIMATE_2019 = "intercensal_estimate_of_total_population_2019"


def write(folder, name, columns, **options):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), folder / name, **options)


def counties(first_id, *names):
    return {
        "row_id": range(first_id, first_id + len(names)),
        "filter_code": ["1"] * len(names),
        "county": names,
    }


def test_parses_year_from_column_name():
    year_columns = [
        "2021",
        "pop_2021",
        "2021.Population.Estimate¹",
        "Census Count of Total Population 2021",
    ]
    other_columns = [
        "county",
        "Land Area 2021",
        "Population 2020-2021",
        "population_20210",
        "٢٠٢١",
    ]
    assert [year_of_column(name) for name in year_columns + other_columns] == [
        2021
    ] * 4 + [None] * 5
