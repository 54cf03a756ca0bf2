"""Small synthetic test tables with frequent collisions and edge-case values.

Only the keys are guaranteed to be valid. All other values are sampled from short lists that include nulls,
empty and padded strings, near matches and extreme values.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from tests.support import get_table_schema

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

IDS = [
    *(
        f"{prefix}{number}{suffix}"
        for prefix in ("", "u")
        for number in range(1, 13)
        for suffix in ("", "a", "b")
    ),
    *(
        "",
        " ",
        " u1",
        "u1 ",
        f"u2{NO_BREAK_SPACE}",
        "\tu3",
        "u4\n",
        "U5",
        "uu6",
        "u007",
        "u1.a",
        "nan",
        "None",
        "é1",
    ),
    *(
        "u" + "9" * 19,
        "x" * 21,
        "\N{BIRD}",
        "\N{FULLWIDTH DIGIT ONE}",
        'a"b',
        "a;b",
        "u5000000004",
    ),
]
SCIENTIFIC_NAMES = [
    *(
        f"{genus} {epithet}"
        for genus in ("Aus", "Bus", "Cus")
        for epithet in ("alba", "nigra", "alba minor", "rufa")
    ),
    *(
        "Aus",
        "Aus ",
        " Aus alba",
        "Aus alba ",
        "Aus  alba",
        "Aus\talba",
        "aus alba",
        f"Aus{NO_BREAK_SPACE}alba",
        "Äus alba",
    ),
    *("", " ", "Aus alba\n"),
]
ATLAS_NAMES = [
    *SCIENTIFIC_NAMES,
    *(
        "Aus (Xus) alba",
        "Aus (Xus alba",
        "(x)Aus alba()",
        "Aus ((x) y) alba",
        "\t(x)\tBus rufa (a) (b",
        "()",
        "Aus )(",
    ),
    *(
        "Aus alba major",
        "Dus alba",
        "Dus nigra",
        "Bus albaa",
        "Cus\v\frufa",
        "Aus (\n) alba",
        " ( " * 400,
    ),
]
COMMON_NAMES = [
    *(
        f"{colour} {bird}"
        for colour in ("Red", "Grey", "Pied")
        for bird in ("Wren", "Tern", "Owl", "Rail")
    )
]
COMMON_NAMES += [
    "",
    " ",
    " Red Wren",
    "red wren",
    "Aus alba",
    "Ōwl",
    "\N{BIRD} Owl",
    "\N{FULLWIDTH DIGIT ONE} Owl",
]
FREE_TEXT = ["", " ", " a ", "plain", 'say "hi", twice', "back\\slash\\"]
FREE_TEXT += ["two\nlines\n", "cr\r\nlf\r", "#x", '""', "\\N"]
NUMERIC_STRINGS = ["1", "2", " 2 ", "0", "", " ", "01", "-0"] * 6
NUMERIC_STRINGS += ["3", "-1", "+1", "3.0", "1,204", "n/a", "1\n", "9" * 11]
RANGE_UNITS = [
    *IDS[:30],
    "u1a.b",
    "u1a.u7.c",
    "u1a.a",
    ".u2..b.",
    ".",
    "",
    "ab.c",
    "u3a.B",
    "u4a.b\n",
    "u5a\n.b",
]
CLASSES = ["1a", "2b", "5a/b", "5c", "6a", "5A", "1a ", "", "7"]
SPECIES_NUMBERS = [
    *range(1, 9),
    0,
    -3,
    513,
    5_000_000_000,
    5_000_000_003,
    8_000_000_000,
    9_000_000_001,
]
POSITIONS = [*range(1, 40), *range(97, 104), 0, -2, 10**12]
POPULATIONS = [
    "Endemic",
    "Australian",
    "Vagrant",
    "Introduced",
    "Failed introduction",
    "Failed introduction ",
]
POPULATIONS += ["Extinct, endemic", "extinct", "Non-breeding", " Endemic", ""]
START = datetime(2020, 6, 29)
TIMES = [
    START + timedelta(hours=hours)
    for hours in (0, 1, 23, 24, 48, 720, 721, 744, 9_000, 30_000, 60_000)
]
RELEASE_DATES = [
    date(2020, 6, 30),
    date(2020, 7, 1),
    *(date(year, 1, 1) for year in range(2021, 2025)),
]

REVIEW_FIELDS = [
    "1a",
    "5c",
    "0",
    '"0"',
    "",
    '""',
    "00",
    '"a;b"',
    '"say ""hi"""',
    '""""',
    " x ",
    "a\nb",
] * 2
REVIEW_FIELDS += ['a"b', '"open', '"a" ', "a;b", '"' + 'x""' * 5_000 + '"']
REVIEW_COUNTS = ["1", "12", "0", "00", '"7"', "", '""', "999999999"] * 2 + [
    "1234567890",
    "-1",
    " 1",
    "1\n",
]

VALUES_BY_COLUMN = {
    ("taxon_id", "taxon_id_cov"): IDS,
    ("taxon_scientific_name", "scientific_name"): SCIENTIFIC_NAMES,
    ("species_name",): ATLAS_NAMES,
    ("taxon_name", "english_name", "common_name"): COMMON_NAMES,
    ("vernacular_name",): COMMON_NAMES + ["Blue Wren", None] * 20,
    ("taxon_level",): ["sp", "ssp"] * 4 + ["SP", "sp ", ""],
    ("taxon_rank",): ["species", "subspecies", "genus", " species"],
    ("population", "national_population"): POPULATIONS,
    ("change_class", "change_class_global"): CLASSES,
    ("national_status",): ["Least Concern", "Least Concern ", "Vulnerable", ""],
    ("recognised",): ["R", "NR", "NR ", "nr"],
    ("non_breeding_only", "differs", "change_needed"): ["0", "1", "1 ", ""],
    ("sequence_no", "species_no"): ["1", "-2", "3.50", ""],
    ("unnamed_18",): [""],
    ("ds_category",): [
        *"123456789",
        "05",
        "2b",
        "3B",
        "b",
        "4/2b",
        "2.5",
        "",
        " 3",
        "3\n",
        "1" * 10,
        "1" * 10 + "b",
    ],
    ("taxon_id_r",): RANGE_UNITS,
}
VALUES_BY_NUMERIC_COLUMN = {
    "taxon_sort": POSITIONS,
    "sp_id": SPECIES_NUMBERS,
    "is_ultrataxon": [1, 1, 1, 1, None, None, 0, 2],
    "global_change": [Decimal(text) for text in ("0.0", "0.5", "1.0", "2.0", "-0.5")],
    "sensitivity_id": range(10),
    "breeding_sensitivity_id": range(10),
}

LOOKUPS = {
    "rli": {
        "0": "Least Concern",
        "1": "Vulnerable",
        "2": "Vulnerable",
        "3": None,
        "04": "Padded",
        "5": "",
    },
    "change_class": {
        "1a": "Raised",
        "2b": "Missing",
        "5a/b": "Renamed ",
        "5c": None,
        "6a": "New",
        "6b": "Unused",
    },
}
SCALES = {
    "details_sensitivity": ["0.1", "1", "2", "10", "3b", "restricted", None, "1."],
    "portal_sensitivity": [
        "0.10",
        "02",
        "9",
        "",
        "3b",
        "withheld",
        "restricted",
        "000",
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(table: str, row_overrides: list[dict]) -> list[dict]:
        schema = get_table_schema(table)
        return [
            {
                **{field.name: _generate_value(rng, field) for field in schema},
                **overrides,
            }
            for overrides in row_overrides
        ]

    def sample_ids(fraction: float) -> list[str]:
        return rng.sample(IDS, int(fraction * len(IDS)))

    versions = {(rng.randrange(150), rng.choice(TIMES)) for _ in range(300)}
    records = generate_rows(
        "atlas_records",
        [{"record_id": n, "loaded_at": time} for n, time in sorted(versions)],
    )
    reviews = [
        {
            "review_id": n,
            "reviewed_at": rng.choice(TIMES),
            "raw_line": _generate_review_line(rng),
        }
        for n in range(250)
    ]
    archive_keys = [
        {"archived_on": day, "taxon_id": taxon_id}
        for day in RELEASE_DATES
        for taxon_id in sample_ids(0.6)
    ]
    return {
        "checklist": generate_rows(
            "checklist", [{"taxon_id": taxon_id} for taxon_id in sample_ids(0.75)]
        ),
        "checklist_archive": _with_repeated_states(
            rng, generate_rows("checklist_archive", archive_keys)
        ),
        "edited_sheet": generate_rows(
            "edited_sheet",
            [_generate_sheet_values(rng, n) for n in rng.sample(range(999), 200)],
        ),
        "edit_requests": generate_rows(
            "edit_requests", [_generate_request_values(rng, n) for n in range(200)]
        ),
        "atlas_records": records + rng.choices(records, k=40),
        "global_list": _with_duplicate_lines(
            generate_rows("global_list", [{"line_no": n} for n in range(40)])
        ),
        "class_reviews": reviews + rng.choices(reviews, k=30),
        "portal_taxa": generate_rows(
            "portal_taxa", [_generate_portal_values(rng, n) for n in range(120)]
        ),
        "sensitive_details": generate_rows(
            "sensitive_details",
            [{"taxon_id": taxon_id} for taxon_id in sample_ids(0.7)],
        ),
        "covariates": generate_rows(
            "covariates", [{"taxon_id_cov": taxon_id} for taxon_id in sample_ids(0.5)]
        ),
        "range_map": generate_rows("range_map", [{"range_id": n} for n in range(90)]),
        "lookup_codes": _lookup_codes(),
    }


def _generate_value(rng: random.Random, field: pa.Field) -> object:
    if rng.random() < 0.12 or pa.types.is_date(field.type):
        return None
    if pa.types.is_timestamp(field.type):
        return rng.choice(TIMES)
    if pa.types.is_list(field.type):
        return rng.sample(FREE_TEXT, 2)
    if pa.types.is_integer(field.type) or pa.types.is_decimal(field.type):
        return rng.choice(
            VALUES_BY_NUMERIC_COLUMN.get(field.name, [*range(6), 1, 2, -1, 9])
        )
    return rng.choice(
        next(
            (
                values
                for names, values in VALUES_BY_COLUMN.items()
                if field.name in names
            ),
            FREE_TEXT,
        )
    )


def _generate_sheet_values(rng: random.Random, sheet_row: int) -> dict:
    integer_columns = [
        field.name
        for field in get_table_schema("checklist")
        if pa.types.is_integer(field.type)
    ]
    change = rng.choice(
        ["0", "0.5", "1", " 1.00 ", "00.50", "", None] * 3
        + ["0.54", "250", ".5", "1.", "-1"]
    )
    return {
        "sheet_row": sheet_row,
        "global_change": change,
        **{name: rng.choice(NUMERIC_STRINGS) for name in integer_columns},
    }


def _generate_request_values(rng: random.Random, index: int) -> dict:
    def sample_value(typical_values: list, edge_cases: list) -> object:
        return rng.choice(edge_cases if rng.random() < 0.06 else typical_values)

    edit_kind = sample_value(["add", "add", "delete"], ["ADD", "add "])
    sp_ids = [None] * 8 + [
        str(rng.randrange(10**6)),
        "007",
        " 5000000040",
        "5000000002",
        "8000000005",
    ]
    return {
        "request_id": 3 * index,
        "batch_id": (index + rng.randrange(4)) // 3,
        "submitted_at": rng.choice(TIMES),
        "edit_kind": edit_kind,
        "taxon_sort_target": sample_value(
            [str(position) for position in range(1, 14)],
            [None, "x", " 3 ", "-2", "9" * 19],
        ),
        "is_ultrataxon": sample_value(
            ["1"] * 5 + ["0"], [None, "2", "01", " 1", "yes"]
        ),
        "sp_id": sample_value(sp_ids, ["0", "-4", "10000000000", "n/a", " "]),
        "rli_2020": sample_value([None, "1"], ["3.0", "9" * 12]),
        "taxon_id": (
            rng.choice([*IDS, None])
            if edit_kind == "delete"
            else sample_value([None, f"new{index % 90}"], IDS)
        ),
    }


def _generate_portal_values(rng: random.Random, portal_id: int) -> dict:
    return {
        "portal_id": portal_id,
        "source_table": rng.choice(["species", "species", "subspecies", "Species"]),
        "sp_id": rng.choice(SPECIES_NUMBERS),
        "taxon_id": rng.choice(IDS),
        "common_name": rng.choice(COMMON_NAMES),
    }


def _generate_review_line(rng: random.Random) -> str | None:
    taxon_id = rng.choice(IDS)
    quoted_id = '"' + taxon_id.replace('"', '""') + '"'
    fields = [
        rng.choice([taxon_id, quoted_id]),
        *rng.choices(REVIEW_FIELDS, k=2),
        rng.choice(REVIEW_COUNTS),
    ]
    return rng.choice([";".join(fields)] * 10 + [";".join(fields[:3]), None])


def _with_repeated_states(rng: random.Random, archive: list[dict]) -> list[dict]:
    rows_by_taxon: dict[str, list[dict]] = {}
    for row in archive:
        rows_by_taxon.setdefault(row["taxon_id"], []).append(row)
    return [
        {
            **rng.choice(rows_by_taxon[row["taxon_id"]][:2]),
            "archived_on": row["archived_on"],
        }
        for row in archive
    ]


def _with_duplicate_lines(lines: list[dict]) -> list[dict]:
    return lines + [{**line, "line_no": line["line_no"] + 1000} for line in lines[:10]]


def _lookup_codes() -> list[dict]:
    description_rows = [
        {"lookup_name": name, "code_id": code_id, "description": description}
        for name, entries in LOOKUPS.items()
        for code_id, description in entries.items()
    ]
    code_rows = [
        {"lookup_name": name, "code_id": str(code_id), "code": code}
        for name, codes in SCALES.items()
        for code_id, code in enumerate(codes, start=1)
    ]
    return description_rows + code_rows
