"""Generate a small dataset full of edge cases. All data is synthetic and deliberately corrupted."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedmart.sources.extracts import RAW_COLUMNS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("millesime", "annee", "trimestre", "mois", "nombre_pieces"), pa.int32()
    ),
    **dict.fromkeys(
        ("file_id", "row_id", "event_id", "filter_id", "rule_set_id"), pa.int64()
    ),
    **dict.fromkeys(("loaded_at", "published_at", "received_at"), _TIMESTAMP_TYPE),
    **dict.fromkeys(("date_creation", "date_effet"), pa.date32()),
    **dict.fromkeys(("surface_bati_min", "prix_m2_min", "prix_m2_max"), pa.float64()),
    "withdrawn": pa.bool_(),
}

# Maps each column to (typical values, edge-case values).
_COLUMN_VALUES = {
    "date_mutation": (
        [
            f"{year}-{month}-{day}"
            for year in (2020, 2021, 2022, 2024, 2025)
            for month in (2, 7, 12)
            for day in (1, 28)
        ],
        [
            "2024-02-29",
            "2020-02-29",
            "2023-02-29",
            "2021/3/5",
            "2021-03/05",
            " 2022-01-01T23:59:59 ",
            "2021-03",
            "2022-01-01 24:00:00",
            "0000-01-01",
            "05/03/2021",
            "2021-03-05\t",
            "٢٠٢١-03-05",
            "",
            None,
        ],
    ),
    "nature_mutation": (
        ["Vente"],
        ["vente", " VENTE ", "Echange", "Vente\t", "", None],
    ),
    "valeur_fonciere": (
        [str(price) for price in range(60_000, 500_000, 1_237)],
        [
            "150000,50",
            "+1.5e5",
            " 2E5 ",
            ".5",
            "5.",
            "1e999",
            "NaN",
            "Infinity",
            "12F",
            "0x1p17",
            "185 000",
            "1,2,3",
            "0",
            "-90000",
            "15000",
            "1000000",
            "9e9",
            "1_000",
            "",
            None,
        ],
    ),
    "code_commune": (
        ["01001", "01001", "01002", "31555", "2A004"],
        ["1001", "01003", "99999", "é", "", None],
    ),
    "nom_commune": (
        ["Alpha"],
        ['Saint "A", B', "Œil\nrouge", " Alpha", "\U0001d49c", "Ａ", "", None],
    ),
    "ancien_code_commune": ([None], ["01901", "01902", " ", ""]),
    "id_parcelle": (
        [f"P{number}" for number in range(250)],
        ["HOT", "HOT", " ", "", None],
    ),
    "type_local": (
        ["Maison", "Appartement", "Dépendance", None],
        ["MAISON", "Maison ", "Local commercial", ""],
    ),
    "surface_reelle_bati": (
        ["50", "80"],
        ["9", "9.5", "6", "20", "0", "-5", "72,5", "1e2", "inf", "", None],
    ),
    "nombre_pieces_principales": (
        ["2", "3"],
        ["2.5", "-2.5", "0", "T3", "3000000000", "2147483647.4", None],
    ),
    "surface_terrain": (["300", None], ["-1", "10,5", "1e3"]),
    "nombre_lots": (["1"], ["?", "-2147483648.5", None]),
    "longitude": (["1.44", "1.441", "1.447"], ["180", "-179.9999", "181", "1,4", None]),
    "latitude": (["43.6", "43.603"], ["90", "-91", None]),
    "adresse_nom_voie": (["RUE A"], ['RES "B", C', "a\\", 'x""y', "long " * 900]),
}


def _generate_transfers(rng: random.Random, count: int, ids: int) -> list[list[dict]]:
    def sample_value(column: str) -> str | None:
        typical_values, edge_cases = _COLUMN_VALUES.get(column, ([None], ["x"]))
        return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)

    transfers = []
    for _ in range(count):
        base = {column: sample_value(column) for column in RAW_COLUMNS}
        base["id_mutation"] = rng.choice(
            [None, "", " t1", "T1", *[f"t{rng.randrange(ids)}"] * 100]
        )
        base["code_departement"] = (
            None
            if base["code_commune"] == "99999"
            else (base["code_commune"] or "")[:2]
        )
        base["nom_commune"] = (
            None if base["code_commune"] in ("2A004", "é") else base["nom_commune"]
        )
        base["millesime"] = rng.randrange(2019, 2026)
        lines = [base]
        while rng.random() < 0.4:
            changed_cols = rng.choice(
                [
                    (),
                    ("type_local",),
                    ("type_local", "valeur_fonciere"),
                    ("id_parcelle",),
                ]
            )
            lines.append(
                base | {column: sample_value(column) for column in changed_cols}
            )
        transfers.append(lines)
    return transfers


def _generate_boundary_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp close enough to a month boundary for the time zone to matter."""
    return datetime(2026, rng.choice([1, 5, 9]), 1, tzinfo=UTC) + timedelta(
        microseconds=rng.choice([-1, 0, 1])
    )


def _generate_extracts(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def to_csv_line(fields: list[str | None], quote_all: bool) -> str:
        values = [(field or "").replace("\n", " ") for field in fields]
        return ",".join(
            '"' + v.replace('"', '""') + '"' if quote_all or "," in v else v
            for v in values
        )

    names = [
        f"mutations_{department}_{year}.csv.gz"
        for department in ("31", "034", "2A")
        for year in (2021, 2024)
    ]
    invalid_names = [
        "mutations_2a_2021.csv.gz",
        "mutations_31_21.csv.gz",
        f"{names[0]}.tmp",
        f"{names[0]}\n",
        "_a/b: c",
        "",
    ]
    layouts = [
        RAW_COLUMNS,
        RAW_COLUMNS[::-1],
        RAW_COLUMNS[:-5],
        ("", "ID_MUTATION", 'a,"b', *RAW_COLUMNS, "latitude"),
    ]
    files, rows = [], []
    for file_id in rng.sample(range(-5, 100), 36):
        layout, quote_all = rng.choice(layouts), rng.random() < 0.3
        header = rng.choice([None, "", *[to_csv_line(list(layout), quote_all)] * 6])
        name = rng.choice(names * 3 + invalid_names)
        files.append(
            {
                "file_id": file_id,
                "file_name": name,
                "received_at": _generate_boundary_timestamp(rng),
                "header_line": header,
            }
        )
        for lines in _generate_transfers(rng, rng.choice([0, 3, 40]), ids=120):
            for line in lines:
                text = to_csv_line([line.get(column) for column in layout], quote_all)
                malformed_variants = [
                    text + ",",
                    text[5:],
                    f'"{text}',
                    f'"a"b{text}',
                    "",
                    " ",
                    header or "",
                ]
                text = rng.choice(malformed_variants) if rng.random() < 0.1 else text
                rows.append(
                    {"row_id": len(rows), "file_id": file_id, "line_text": text}
                )
    return files, [
        *rows,
        {"row_id": len(rows), "file_id": 999, "line_text": "of no delivery"},
    ]


def _generate_communes(rng: random.Random) -> tuple[list[dict], list[dict]]:
    codes = [
        "01001",
        "01002",
        "01003",
        "31555",
        *[f"c{number}" for number in range(12)],
    ]
    dates = [
        date(2020, 2, 1),
        date(2021, 7, 1),
        date(2022, 2, 28),
        date(2024, 7, 1),
        date(2025, 2, 1),
    ]
    register = [
        {
            "code_commune": code,
            "nom_commune": "A",
            "code_departement": "01",
            "date_creation": rng.choice(dates[:2]),
        }
        for code in codes
    ]
    events = [
        {
            "event_id": event_id,
            "date_effet": rng.choice(dates),
            "type_evenement": rng.choice(
                ["fusion", "renommage", "renommage", "Fusion"]
            ),
            "code_commune": rng.choice([*codes, "absent"]),
            "code_absorbant": rng.choice([*codes, "absent", None]),
            "nouveau_nom": rng.choice(["A", "B", "", None]),
        }
        for event_id in range(110)
    ]
    return register, events


def write_edge_case_data(folder: Path, seed: int = 1) -> str:
    """Write all nine input tables into `folder`."""
    rng = random.Random(seed)
    revisions = []
    for lines in _generate_transfers(rng, 300, ids=250):
        version = {
            "published_at": _generate_boundary_timestamp(rng),
            "millesime": rng.randrange(2020, 2027),
        }
        revisions += [
            line | version | {"withdrawn": rng.random() < 0.1} for line in lines
        ]
    filter_values = {
        "annee": [2021, 2022, 2023, 2025, 2026, -(2**31)],
        "trimestre": [1, 3],
        "mois": [2, 7, 13],
        "code_departement": ["01", "31", ""],
        "code_commune": ["01001", "99999", ""],
        "libelle": ["Maison", "Appartement", "maison"],
        "nombre_pieces": [0, 3],
    }
    tables = {
        "mutation_lines": [
            line | {"loaded_at": _generate_boundary_timestamp(rng)}
            for lines in _generate_transfers(rng, 2500, ids=8000)
            for line in lines
        ],
        "mutation_revisions": revisions,
        "departments": [
            {
                "code_departement": code,
                "nom_departement": "D",
                "code_region": region,
                "nom_region": "R",
            }
            for code, region in (
                ("01", "1"),
                ("31", "1"),
                ("10", "1"),
                ("2A", "2"),
                ("57", "3"),
            )
        ],
        "report_filters": [
            {"filter_id": filter_id}
            | {
                name: rng.choice([None] * 2 * len(values) + values)
                for name, values in filter_values.items()
            }
            for filter_id in range(60)
        ],
        "rule_sets": [
            dict(
                zip(
                    ("rule_set_id", "surface_bati_min", "prix_m2_min", "prix_m2_max"),
                    values,
                    strict=True,
                )
            )
            for values in [
                (1, None, float("nan"), None),
                (2, 50, 0, float("inf")),
                (3, -10, -1e9, None),
                (-4, None, 9000, 4000),
                (5, 9, 300, 20000),
            ]
        ],
    }
    tables["extract_files"], tables["extract_rows"] = _generate_extracts(rng)
    tables["commune_register"], tables["commune_events"] = _generate_communes(rng)
    for name, rows in tables.items():
        schema = pa.schema(
            [(column, _COLUMN_TYPES.get(column, pa.string())) for column in rows[0]]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
