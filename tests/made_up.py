"""Synthetic input tables for tests. All names and values are fictional, and the corrupt ones are intentional."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadledger.domain import COUNT_COLUMNS, LABEL_COLUMNS
from roadledger.sources import inputs
from roadledger.sources.table import Table

HEADER_ONLY_LINE = {
    "file_name": "blank_2020.csv",
    "line_no": 1,
    "content": b"source_id;km",
}

_TABLES = [table for table in vars(inputs).values() if isinstance(table, Table)]
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "date": pa.date32(),
    "decimal(6,1)": pa.decimal128(6, 1),
}

_TYPICAL_VALUES = {
    "cause": ["Sono", "Pressa", 'Curva, dita "cega"', "d'água\\${x}"],
    "crash_type": ["Batida", "Saída", "Choque 💥", "Ｚona"],
    "severity": ["Leve", "Grave"],
    "day_phase": ["Dia", "Plena Noite", "Anoitecer"],
    "direction": ["Ida", "Volta"],
    "weather": ["Sol", "Chuva", "Névoa"],
    "lane_type": ["Simples", "Dupla"],
    "land_use": ["Campo", "Cidade"],
}
_BLANK_LABELS = [
    None,
    "",
    "Não informado",
    "Não Informado",
    "Ignorado",
    "Ignorada",
    "(null)",
    " Sol",
]
_LAYOUTS = ["Reta", "Curva", "Ponte", "Ignorado", ""]
_CITIES = [
    *(("VL", name) for name in ("Alta", "Baixa", "Ávila", "alta", "Centro")),
    *(("TZ", name) for name in ("Alta", "Porto", "Sul")),
    *(("BX", name) for name in ("Norte", "Vale")),
    ("zz", "Só"),
]

_PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\xa0",
    "\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    "\x85",
]
_MISSING = [None, "", "  ", "(null)", "\xa0(null)\t"]
_EDGE_CASE_VALUES = {
    "source_id": ["1e+05", "007", " 7", "1234567890123456789", "-4", "٣"],
    "accident_date": [
        "29/02/23",
        "29/02/24",
        "2024-2-3",
        "31/04/2020",
        "1999-12-31",
        "01/01/36",
        "2020-01-01T00",
    ],
    "accident_time": ["24:00:00", "7:00:00", "23:59:60", "23:59:59", "12:00"],
    "km": [
        "7",
        "7,0",
        "+7.04",
        "10,25",
        "-0,05",
        "99999.94",
        "99999.95",
        "1.204,5",
        ".5",
        "5.",
        "1e2",
    ],
    "road": ["+007", "-1", "32767", "32768", "7.0"],
    "vehicles": ["2,0", "-32768", "-32769", "٢", "+", "00000000000000000000003"],
    "deaths": ["-1", "x", "1 1", "12"],
    "people": ["99", "NA"],
    "state": ["vl", "VLX"],
    "city": ["ÁVILA", "Avila", "A\N{COMBINING ACUTE ACCENT}vila", "C" * 61],
    "cause": ["sono", "SONO", "Sóno", "longa; " * 900 + '"fim"'],
    "weather": ["Nevoa", "nevoa"],
    "layout": [
        ";",
        "Reta;;Reta",
        " Curva\xa0; reta ;Reta",
        "(null);Ponte",
        "Reta;" + "p" * 31,
    ],
}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to the folder as Parquet. Tables not passed in are written empty."""
    folder.mkdir(exist_ok=True)
    for table in _TABLES:
        pq.write_table(
            to_arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Convert the rows to an Arrow table with the declared schema."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def accident(accident_id: int, day: date = date(2024, 5, 5), **others: object) -> dict:
    """Build an accident row with the required columns. ``others`` adds or overrides columns."""
    required = {"accident_time": "10:00:00", "vehicles": 1, "direction": "Ida"}
    return {"accident_id": accident_id, "accident_date": day, **required, **others}


def make_file_row(
    file_name: str, line_no: int, source_id: str | None, **others: str | None
) -> dict:
    """Build a valid raw file row with the required fields. ``others`` adds or overrides fields."""
    required = {
        "accident_date": "2024-05-05",
        "accident_time": "10:00:00",
        "vehicles": "1",
        "direction": "Ida",
    }
    identifiers = {"file_name": file_name, "line_no": line_no, "source_id": source_id}
    return {**identifiers, **required, **dict.fromkeys(COUNT_COLUMNS, "0"), **others}


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate small tables with hot keys, orphan rows, extreme IDs, duplicate natural keys and malformed text."""
    rng = random.Random(7)
    codes = {**_TYPICAL_VALUES, "layout": _LAYOUTS[:3], "category": COUNT_COLUMNS[1:]}
    catalog = [
        {"catalog_name": name, "code": code}
        for name, values in codes.items()
        for code in values
    ]
    catalog += [
        {"catalog_name": "state", "code": "VL", "description": "Vale"},
        {"catalog_name": "state", "code": "TZ"},
    ]
    fixes = [
        ("cause", "sono", "SONO"),
        ("cause", "SONO", "Sono"),
        ("weather", "Nevoa", "N'évoa\\"),
    ]
    fixes.append(("city", "Alta", "not a label, so never applied"))
    tables = {
        **_generate_geography(rng),
        **_generate_accidents(rng),
        **_generate_data_dictionary(rng),
        "raw_accidents": _generate_file_rows(rng),
        "raw_lines": _generate_lines(rng, _generate_file_rows(rng)),
        "catalog_entries": catalog,
        "label_fixes": [
            dict(zip(inputs.LABEL_FIXES.columns, fix, strict=True)) for fix in fixes
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_geography(rng: random.Random) -> dict[str, list[dict]]:
    cities = [
        {"city_id": i, "state": state, "city": city}
        for i, (state, city) in enumerate(_CITIES)
    ]
    points = [
        {"point_id": i, "road": 7 + i % 14, "km": Decimal(i) / 2} for i in range(30)
    ]
    places = [
        {"place_id": i, "city_id": i % 11, "point_id": rng.randrange(30)}
        for i in range(120)
    ]
    places += [
        {"place_id": 120, "city_id": 500, "point_id": 0},
        {"place_id": 121, "city_id": 0, "point_id": 900},
    ]
    return {"cities": cities, "road_points": points, "places": places}


def _generate_accidents(rng: random.Random) -> dict[str, list[dict]]:
    boundary_dates = [
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2025, 6, 30),
        date(2035, 12, 31),
        date(2036, 1, 1),
    ]
    ids = [*range(-5, 1500), *range(4 * 2**58 - 3, 4 * 2**58 + 400), 5 * 2**58]
    accidents, victims, layouts = [], [], []
    for accident_id in [*ids, 7777]:
        place_id = 0 if rng.random() < 1 / 3 else rng.choice([None, *range(124)])
        shared_index = rng.randrange(4)
        indices = {
            label: rng.choice([shared_index, rng.randrange(4)])
            for label in _TYPICAL_VALUES
        }
        labels = {
            label: values[indices[label] % len(values)]
            for label, values in _TYPICAL_VALUES.items()
        }
        blank_columns = (
            LABEL_COLUMNS if rng.random() < 0.03 else [rng.choice(LABEL_COLUMNS)]
        )
        labels |= {
            label: rng.choice(_BLANK_LABELS[label == "direction" :])
            for label in blank_columns
        }
        day = (
            rng.choice(boundary_dates)
            if rng.random() < 0.04
            else date(2023, 12, 1) + timedelta(rng.randrange(760))
        )
        accidents.append(
            accident(
                accident_id,
                day,
                place_id=place_id,
                vehicles=rng.randint(0, 4),
                **labels,
            )
        )
        has_no_victims = place_id is not None and place_id % 11 == 10
        for category in (
            []
            if has_no_victims
            else rng.sample([*COUNT_COLUMNS, "Deaths"], rng.randrange(4))
        ):
            victims.append(
                {
                    "accident_id": accident_id,
                    "category": category,
                    "quantity": rng.randint(1, 3),
                }
            )
        sampled_layouts = rng.sample(_LAYOUTS, rng.randrange(3))
        layouts += [
            {"accident_id": accident_id, "layout": layout} for layout in sampled_layouts
        ]
    accidents[-2]["accident_date"] = boundary_dates[-1]
    victims += [
        {"accident_id": 8000, "category": category, "quantity": 32767}
        for category in COUNT_COLUMNS
    ]
    return {
        "accidents": [*accidents[:-1], accident(8000)],
        "accident_victims": victims,
        "accident_layouts": layouts,
    }


def _generate_file_rows(rng: random.Random) -> list[dict]:
    rows = []
    for file_name in (
        "b_2019.csv",
        "a_2024.csv",
        "Z_2024.csv",
        "é_12020.csv",
        "undated.csv",
        "x_2021.csv.bak",
    ):
        for line_no in rng.sample(range(-3, 10**10), 200):
            state, city = rng.choice(_CITIES)
            day = date(2019, 12, 20) + timedelta(rng.randrange(30))
            fields = {
                "source_id": "1" if rng.random() < 1 / 3 else str(rng.randrange(900)),
                "accident_date": day.strftime(
                    rng.choice(["%Y-%m-%d", "%d/%m/%Y", "%d/%m/%y"])
                ),
                "weekday_name": rng.choice(["Segunda", "segunda"]),
                "accident_time": "08:30:00",
                "state": state,
                "city": city,
                "road": str(rng.randint(7, 10)),
                "km": str(rng.randrange(24) / 2),
                **{
                    label: rng.choice(values)
                    for label, values in _TYPICAL_VALUES.items()
                },
                "layout": ";".join(rng.sample(_LAYOUTS, rng.randint(1, 3))),
                **{
                    column: str(rng.randrange(3))
                    for column in (*COUNT_COLUMNS, "people", "injured", "vehicles")
                },
            }
            for field, value in fields.items():
                if rng.random() < 0.07:
                    value = rng.choice(_EDGE_CASE_VALUES.get(field, [value]))
                padded = (
                    rng.choice(_PADDING) + value + rng.choice(_PADDING)
                    if field != "source_id"
                    else value
                )
                fields[field] = rng.choice(_MISSING) if rng.random() < 0.02 else padded
            is_duplicate = rows and rng.random() < 0.05
            rows.append(
                {
                    **(rows[-1] if is_duplicate else fields),
                    "file_name": file_name,
                    "line_no": line_no,
                }
            )
    return rows


def _generate_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    def make_line(file_name: str, line_no: int, cells: list[str]) -> dict:
        quote_flags = [
            bool(set(cell) & set(';"')) or rng.random() < 0.1 for cell in cells
        ]
        quoted = (
            '"' + cell.replace('"', '""') + '"' if quote else cell
            for cell, quote in zip(cells, quote_flags)
        )
        return {
            "file_name": file_name,
            "line_no": line_no,
            "content": ";".join(quoted).encode("latin-1", "ignore"),
        }

    headers = {}
    for file_name in sorted({row["file_name"] for row in rows}):
        missing_field = rng.choice(["land_use", "layout", "km", "people"])
        names = [
            "year",
            " city",
            *(field for field in inputs.RAW_FIELDS if field != missing_field),
        ]
        headers[file_name] = rng.sample(names, len(names))
    lines = [
        HEADER_ONLY_LINE,
        *(make_line(file_name, -9, names) for file_name, names in headers.items()),
    ]
    for row in rows:
        cells = [
            *(row.get(name) or "" for name in headers[row["file_name"]]),
            "surplus",
        ]
        lines.append(
            make_line(
                row["file_name"],
                row["line_no"],
                cells[: rng.choice([0, 9, 27, *[26] * 20])],
            )
        )
    return lines


def _generate_data_dictionary(rng: random.Random) -> dict[str, list[dict]]:
    parent_kinds = {
        **dict.fromkeys(["system", "subject", "external", "algorithm", "Algorithm"]),
        **{
            "source_table": "system",
            "dw_table": "subject",
            "external_content": "external",
        },
        **{"source_field": "source_table", "dw_field": "dw_table"},
    }
    entries, ids = [], {}

    def sample_id(kind: str) -> int:
        return rng.choice(ids[kind]) if rng.random() < 0.85 else rng.randrange(200)

    for kind, parent_kind in parent_kinds.items():
        ids[kind] = range(
            len(entries),
            len(entries) + {"dw_field": 80, "source_field": 25}.get(kind, 6),
        )
        for entry_id in ids[kind]:
            attributes = {
                "name": rng.choice([None, "id", "nome", "total", "dia"]),
                "size": rng.choice([None, 9]),
            }
            attributes["role"] = rng.choice([None, "PK", "Fato", "Atributo"])
            entries.append(
                {
                    "entry_id": entry_id,
                    "kind": kind,
                    "parent_id": parent_kind and sample_id(parent_kind),
                    **attributes,
                }
            )
    source_kinds = {
        "source_field_id": "source_field",
        "dw_field_id": "dw_field",
        "external_content_id": "external_content",
    }
    edges = []
    for _ in range(90):
        source_columns = rng.sample(list(source_kinds), rng.choice([0, 1, 1, 1, 1, 2]))
        base_edge = {
            "target_field_id": sample_id("dw_field"),
            "algorithm_id": rng.choice([None, sample_id("algorithm")]),
        }
        edges.append(
            {
                **base_edge,
                **{
                    column: sample_id(source_kinds[column]) for column in source_columns
                },
            }
        )
    cycle = list(ids["dw_field"][:14])
    edges += [
        {"dw_field_id": a, "target_field_id": b}
        for a, b in zip(cycle, [*cycle[1:], cycle[0]], strict=True)
    ]
    edges += [
        {"source_field_id": ids["source_field"][0], "target_field_id": cycle[0]},
        *edges[:9],
        *edges[:2],
    ]
    return {
        "dict_entries": entries,
        "dict_lineage": [{"edge_id": n, **edge} for n, edge in enumerate(edges)],
    }
