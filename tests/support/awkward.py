"""Generate small input tables with far more data quality issues than real data.

All data is synthetic, including the deliberately malformed cells, headings and files.
Measures are multiples of 0.25, so sums are exact in any order and rounding ties are common.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import xlsx_files

ZONE_COLUMNS = [
    "hct_station_area_vision_2050",
    "hct_station_area_current",
    "hct_frequent_bus_area",
]
YEAR_COLUMNS = [
    f"{'intercensal_estimate' if year % 10 else 'census_count'}_of_total_population_{year}"
    for year in range(1960, 2021)
]


def _schema(**columns):
    return pa.schema(list(columns.items()))


_SHEET = _schema(
    row_id="int64",
    **dict.fromkeys(["line_no", "filter_code", "county", "jurisdiction"], "string"),
    cells=pa.list_(pa.struct([("heading", pa.string()), ("cell_text", pa.string())])),
)
SCHEMAS = {
    "parcel_facts": _schema(
        fact_id="int64",
        parcel_dim_id="int64",
        ofm_vintage="int32",
        estimate_year="int32",
        **dict.fromkeys(
            ["total_pop", "housing_units", "occupied_housing_units"], "double"
        ),
        loaded_at="timestamp[us]",
    ),
    "parcel_dim": _schema(
        parcel_dim_id="int64",
        parcel_id="int64",
        base_year="int32",
        county_name="string",
        city_name="string",
        tract_id="int64",
        land_use="string",
        lot_sqft="double",
        **dict.fromkeys(["legal_text", *ZONE_COLUMNS], "string"),
    ),
    "parcel_links": _schema(
        parent_parcel_id="int64",
        child_parcel_id="int64",
        area_share="double",
        recorded_on="date32",
    ),
    "building_permits": _schema(
        permit_id="int64",
        parcel_id="int64",
        permit_type="string",
        dwellings="int32",
        issued_on="date32",
    ),
    "intercensal_sheet": _schema(
        row_id="int64", **dict.fromkeys(["county", *YEAR_COLUMNS, "remarks"], "string")
    ),
    "postcensal_sheet": _SHEET,
    "housing_sheet": _SHEET,
    "region_counties": _schema(
        region_id="int64", region_name="string", county="string"
    ),
    "workbooks": _schema(
        workbook_id="int64",
        region_id="int64",
        series="string",
        edition_year="int32",
        file_name="string",
        received_at="timestamp[us]",
        xlsx_bytes="binary",
    ),
}

COUNTIES = [
    "King",
    "King",
    "Kitsap",
    "Pierce",
    "Snohomish",
    "Ashby",
    "Ærø",
    "Lone County",
    "KING",
    "King ",
    "",
    None,
]
CITIES = [
    "Elm",
    "Elm (part)",
    "Oak (part)",
    "Oak (part) (part)",
    " (part)Fir",
    "Fir (Part)",
    None,
]
ZONE_LABELS = ["in station area"] * 4 + ["not in station area"] * 4
ZONE_LABELS += ["In Station Area", "in station area ", "unknown", None]
EDGE_CASE_CELLS = [".", " . ", "..", "", "  ", None]
EDGE_CASE_CELLS += [
    "12.5",
    "12.",
    ".5",
    "2.5",
    " 7 ",
    "+3",
    "-4",
    "-0",
    "0",
    "1.25e+02",
    "1E1",
]
EDGE_CASE_CELLS += [
    "1,234",
    "1 5",
    "12*",
    "n/a",
    "NaN",
    "Infinity",
    "12f",
    "0x1A",
    "12\n",
    "\t5",
    "١٢",
    "1e",
    "-",
    "-.5",
]
HOUSING_TYPES = ["One Unit", "Two or More", "Mobile Home and Special", "Total"]
EDGE_CASE_HEADINGS = [
    None,
    "",
    "2021",
    "Land Area",
    "2023 POPULATION ESTIMATE",
    "2021 Population Census¹",
    "populatİon",
]
EDGE_CASE_HEADINGS += [
    "2021 Population Estimate\n",
    " 2021 Population Estimate",
    "٢٠٢١ Population Estimate",
    "houſing",
]
EDGE_CASE_HEADINGS += [
    "+021 Population Estimate",
    "2020 Census Count of Occupied Housing Units",
    "Change in housing units",
]
EDGE_CASE_HEADINGS += [
    "20¹21 Census Count of To¹tal Housing Units",
    "2021 Census Count of Total Housing Units ",
]


def write_tables(output_dir, rows_by_table: dict[str, list]) -> str:
    """Write every input table to ``output_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            f"{output_dir}/{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_table(path, table_name: str, rows: list) -> None:
    """Write tuples or dicts as one Parquet file with the schema of the input table ``table_name``."""
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    # Write to a hidden file first: streaming queries ignore it, so they never read a partial write.
    temp_path = Path(path).with_name("_draft")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def tables(seed: int) -> dict[str, list]:
    """Generate randomly ordered rows for every input table."""
    rng = Random(seed)
    rows_by_table = {
        "parcel_facts": _generate_facts(rng),
        "parcel_dim": _generate_parcels(rng),
        "parcel_links": _generate_lineage_links(rng),
        "intercensal_sheet": [
            (row_id, rng.choice(COUNTIES), *_generate_cell_texts(rng, 61), None)
            for row_id in _generate_row_ids(rng, 18)
        ],
        "postcensal_sheet": _generate_sheet(rng, _generate_population_headings),
        "housing_sheet": _generate_sheet(rng, _generate_housing_headings),
        "region_counties": [
            (rng.randint(1, 4), None, rng.choice([*COUNTIES[:-1], "Nowhere"]))
            for _ in range(24)
        ],
        "workbooks": _generate_workbook_rows(rng),
        "building_permits": _generate_permits(Random(seed)),
    }
    return {
        table_name: rng.sample(rows, len(rows))
        for table_name, rows in rows_by_table.items()
    }


def _maybe_null(rng, value, null_probability=0.08):
    return None if rng.random() < null_probability else value


def _generate_facts(rng):
    years_by_vintage = {
        2020: range(2009, 2021),
        2021: range(2020, 2022),
        2022: range(2019, 2023),
        2023: range(2021, 2024),
        2024: range(2023, 2025),
    }
    vintage_years = [
        (vintage, year)
        for vintage, years in years_by_vintage.items()
        for year in years
        if year != 2013
    ]
    rows = []
    for fact_id in range(-100, 1900):
        dim_id = (
            7 if rng.random() < 0.3 else _maybe_null(rng, rng.randint(-3, 44), 0.02)
        )
        vintage, year = rng.choice(vintage_years)
        measures = [
            _maybe_null(rng, rng.choice([0, rng.randint(-2, 40)]) / 4, 0.006)
            for _ in range(3)
        ]
        loaded_at = datetime(vintage, 12, 31, 23) + timedelta(
            hours=rng.choice([0, 0, 0, 0, 0, 1, 2, 9000])
        )
        rows += [(fact_id, dim_id, vintage, year, *measures, loaded_at)] * rng.choice(
            [1, 1, 1, 1, 2, 3]
        )
    return rows + rows[:1] * 300


def _generate_parcels(rng):
    rows = []
    for dim_id in range(-3, 41):
        for base_year in (2014, 2018, 2023):
            for _ in range(
                30 if dim_id == 11 else rng.choice([0, 1, 1, 1, 1, 1, 2, 3])
            ):
                geography = (
                    rng.choice(COUNTIES),
                    _maybe_null(rng, rng.choice("XY"), 0.3),
                    _maybe_null(rng, rng.randint(1, 6)),
                )
                lot = (
                    _maybe_null(rng, rng.choice(["sf", "sf", "mf", "mh", "vacant"])),
                    _maybe_null(rng, rng.uniform(-5, 9000)),
                )
                labels = rng.choices(ZONE_LABELS, k=3)
                row = (
                    dim_id,
                    _maybe_null(rng, rng.choice([dim_id, dim_id, dim_id + 1])),
                    base_year,
                    *geography,
                    *lot,
                    None,
                    *labels,
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_lineage_links(rng):
    def make_link(parent, child):
        recorded_on = date(2015, 1, 1) + timedelta(days=rng.randint(0, 5))
        return (
            parent,
            child,
            _maybe_null(rng, rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0, 1.0, 2.0])),
            _maybe_null(rng, recorded_on),
        )

    dense_links = [
        make_link(rng.randint(-3, 14), rng.randint(-3, 14)) for _ in range(45)
    ]
    sparse_links = [
        make_link(parent, parent + rng.choice([0, 1, 100]))
        for parent in rng.choices(range(20, 50), k=25)
    ]
    subdivision_links = [(15, 200 + lot, 0.05, date(2015, 1, 3)) for lot in range(25)]
    return [
        *dense_links,
        *dense_links[:6],
        *sparse_links,
        *subdivision_links,
        (16, 15, 1.0, date(2015, 1, 1)),
        make_link(200, 17),
    ]


def _generate_permits(rng):
    rows = []
    for permit_id in range(300):
        parcel_id = 7 if rng.random() < 0.3 else rng.randint(-3, 50)
        issued_on = date(rng.randint(2008, 2025), 3, 31) + timedelta(
            days=rng.choice([0, 1, 2, -89, 275])
        )
        permit_type = rng.choice(["new"] * 6 + ["New", "new ", "demolition"])
        fields = (
            _maybe_null(rng, value)
            for value in (parcel_id, permit_type, rng.randint(-1, 12), issued_on)
        )
        rows += [(permit_id, *fields)] * rng.choice([1, 1, 2])
    return rows


def _generate_row_ids(rng, count):
    return [
        rng.choice([-(2**62), 0, 0, 2**40, 2**62]) + offset for offset in range(count)
    ]


def _generate_cell_texts(rng, count):
    valid_cells = [str(number) for number in (*range(100, 106), 300)]
    return [
        rng.choice(EDGE_CASE_CELLS if rng.random() < 0.2 else valid_cells)
        for _ in range(count)
    ]


def _perturb_headings(rng, headings):
    sampled = [heading for heading in headings if rng.random() < 0.93]
    combined = [
        *sampled,
        *rng.choices(headings, k=2),
        *rng.choices(EDGE_CASE_HEADINGS, k=2),
    ]
    return [
        text and rng.choice([text, text.replace(" ", ".")])
        for text in rng.sample(combined, len(combined))
    ]


def _generate_intercensal_headings(rng):
    return _perturb_headings(
        rng,
        [
            name.replace("_", " ").title().replace("Of", "of")
            for name in YEAR_COLUMNS[-4:]
        ],
    )


def _generate_population_headings(rng):
    methods = ["Census", "Estimate", "Estimate¹"]
    return _perturb_headings(
        rng, [f"{year} Population {rng.choice(methods)}" for year in range(2019, 2025)]
    )


def _generate_housing_headings(rng):
    methods = ["Census Count", "Postcensal Estimate", "Census-Based Estimate"]
    year_type_pairs = [
        (year, housing_type)
        for year in (1980, *range(2005, 2025))
        for housing_type in HOUSING_TYPES
    ]
    headings = [
        f"{year} {rng.choice(methods)} of {housing_type} Housing Units{rng.choice(['', '¹'])}"
        for year, housing_type in year_type_pairs
    ]
    return _perturb_headings(rng, headings)


def _generate_jurisdiction(rng):
    filter_code = rng.choice([*"1111234444", "1 ", "1.0", ".", None])
    county = rng.choice(COUNTIES)
    return (
        filter_code,
        county,
        (
            f"{county} County"
            if filter_code == "1" or rng.random() < 0.1
            else rng.choice(CITIES)
        ),
    )


def _generate_sheet(rng, generate_headings):
    rows = []
    for row_id in _generate_row_ids(rng, 90):
        headings = generate_headings(rng)
        cells = [
            _maybe_null(rng, cell, 0.02)
            for cell in zip(headings, _generate_cell_texts(rng, len(headings)))
        ]
        rows.append(
            (
                row_id,
                str(row_id),
                *_generate_jurisdiction(rng),
                rng.choice([None, [], *[cells] * 20]),
            )
        )
    return rows


def _generate_workbook_bytes(rng, series):
    sheet_name, header_row, generate_headings = {
        "intercensal": ("Population", 4, _generate_intercensal_headings),
        "postcensal": ("Population", 5, _generate_population_headings),
    }.get(series, ("Housing Units", 4, _generate_housing_headings))
    headings = generate_headings(rng)
    rows = [["Line", "Filter", "County", "Jurisdiction", *headings, "County"]]
    for line_no in range(rng.choice([0, 12, 12, 12, 20])):
        texts = _generate_cell_texts(rng, len(headings) + rng.randint(-2, 2))
        values = [int(text) if text in ("100", "101") else text for text in texts]
        rows.append(
            []
            if rng.random() < 0.1
            else [line_no, *_generate_jurisdiction(rng), *values]
        )
    valid_xlsx = xlsx_files.build_workbook(sheet_name, header_row, rows)
    invalid_layouts = [
        xlsx_files.build_workbook(sheet_name.lower(), header_row, rows),
        xlsx_files.build_workbook(sheet_name, 7, rows),
    ]
    return (
        valid_xlsx
        if rng.random() < 0.7
        else rng.choice(
            [None, b"", valid_xlsx[:-30], b"<html></html>", *invalid_layouts]
        )
    )


def _generate_workbook_rows(rng):
    rows = []
    for workbook_id in range(60):
        series = rng.choice(["intercensal", "postcensal", "housing"] * 6 + ["Housing"])
        content = _generate_workbook_bytes(rng, series)
        if rows and rng.random() < 0.2:
            _, _, series, _, _, _, content = rng.choice(rows)
        received_at = datetime(2023, 1, 1) + timedelta(days=rng.randint(0, 20))
        region_id = rng.randint(1, 5)
        edition_year = rng.randint(2022, 2024)
        rows.append(
            (
                workbook_id,
                region_id,
                series,
                edition_year,
                "download.xlsx",
                received_at,
                content,
            )
        )
    return rows
