"""Tests for loading dimensions from CSV files. The carriers and malformed records are synthetic."""

import csv

import pytest

from lanemark import Warehouse
from lanemark.jobs.dimensions import load_dimensions
from lanemark.operators.checks import DataError
from tests.compare import assert_same_rows

NAMES_WITH_WHITESPACE = ["two\nlines", "old\r\nbreak", " padded ", " "]
NAMES = [
    "Müller, Söhne",
    'The "Fast" One',
    "back\\slash\\",
    '\\"',
    *NAMES_WITH_WHITESPACE,
    "#1",
    "null",
]


@pytest.fixture
def load(spark, empty, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "published"))

    def write_csv(table, records, encoding, line_ending):
        with open(
            path := tmp_path / f"{table}.csv", "w", encoding=encoding, newline=""
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [empty.sources[table].columns, *records]
            )
        return str(path)

    def run_load(carriers, line_ending="\n"):
        routes = [
            (
                1,
                "A-B",
                "DE",
                "PL",
                "Aton",
                "Beeton",
                "FR → ES",
                540,
                "",
                "Aton → Beeton",
                "007",
                "B",
            )
        ]
        files = write_csv("dim_route", routes, "utf-8", line_ending), write_csv(
            "carrier_master", carriers, "utf-8-sig", line_ending
        )
        return load_dimensions(warehouse, *files), warehouse

    return run_load


def test_preserves_values_and_converts_empty_strings_to_null(load):
    members, warehouse = load(
        [(key, "EXT", name, "") for key, name in enumerate(NAMES)]
    )
    expected_carriers = [
        ("CARRIER", key, "EXT", name, None, None) for key, name in enumerate(NAMES)
    ]
    assert_same_rows(
        members.collect(),
        [("ROUTE", 1, "A-B", "Aton → Beeton", None, 540), *expected_carriers],
    )
    assert warehouse["dim_route"].read().first().source_location_id == "007"


def test_normalizes_crlf_line_endings_to_lf(load):
    _, warehouse = load(
        [(key, "EXT", name, "LAST") for key, name in enumerate(NAMES)], "\r\n"
    )
    expected_carriers = [
        (key, "EXT", name.replace("\r\n", "\n"), "LAST")
        for key, name in enumerate(NAMES)
    ]
    assert_same_rows(warehouse["dim_carrier"].read().collect(), expected_carriers)


def test_quarantines_malformed_records(load):
    members, warehouse = load(
        [
            (1, "A", "B", "C"),
            ("x", "A", "B", "C"),
            (2, "short"),
            (3, "A", "B", "C", "long"),
        ]
    )
    assert [
        row.dimension_key
        for row in members.filter("dimension_name = 'CARRIER'").collect()
    ] == [1]
    quarantined = warehouse["malformed_dimension_records"].read().collect()
    assert sorted(row.record.strip() for row in quarantined) == [
        "2,short",
        "3,A,B,C,long",
        "x,A,B,C",
    ]


@pytest.mark.parametrize("keys", [(1, 1), (1, "")])
def test_load_fails_on_duplicate_or_null_key(load, tmp_path, keys):
    with pytest.raises(DataError, match="dim_carrier"):
        load([(key, "A", "B", "C") for key in keys])
    assert not (tmp_path / "published" / "dim_route").exists()


def test_loads_files_without_source_system_id_columns(spark, empty, tmp_path):
    route_columns = [
        name
        for name in empty.sources["dim_route"].columns
        if not name.endswith("location_id")
    ]
    routes_path = tmp_path / "routes.csv"
    carriers_path = tmp_path / "carriers.csv"
    routes_path.write_text(
        f"{','.join(route_columns)}\n1,A-B,DE,PL,A,B,DE-PL,540,East,A to B"
    )
    carriers_path.write_text(
        "carrier_key,carrier_name,carrier_type\n2,Haul,Fleet", "utf-8-sig"
    )
    members = load_dimensions(
        Warehouse(spark, str(tmp_path / "published")),
        str(routes_path),
        str(carriers_path),
    ).collect()
    assert_same_rows(
        members,
        [
            ("ROUTE", 1, "A-B", "A to B", "East", 540),
            ("CARRIER", 2, None, "Haul", "Fleet", None),
        ],
    )
