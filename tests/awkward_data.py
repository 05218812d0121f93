"""Generate a small synthetic dataset in which every edge case is common.

Values are sampled from a short list, so ties, zero baselines and duplicate keys are frequent. Malformed JSON is intentional.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from panelwright.plans.settings import DATABASE_ID, HEADCOUNT_ID, JOBLESS_ID, OUTPUT_ID
from panelwright.sources.tables import SCHEMAS
from tests.support import START_TIME, make_raw_record, record, response, write_parquet

LISTED_AREAS = [f"A{i:02d}" for i in range(20)] + ["", "a00", "Ünï", "😀", "￮"]
AREA_CODES = [*LISTED_AREAS, None, " A01 ", "a02", "ünï", "UNLISTED"]
SAMPLE_INDICATOR_IDS = [HEADCOUNT_ID, OUTPUT_ID, JOBLESS_ID, "DB_A_B"] * 4 + [
    "A.B",
    "WRK.JOBLESS.ALL",
    "DB_FLAT",
    "",
    None,
]
PERIODS = [str(year) for year in range(2008, 2025)] * 3 + [
    "0999",
    "2020-Q1",
    "2020\n",
    "+202",
    "２０２０",
    "",
    None,
]
VALUES = [
    0.0,
    0.0,
    -0.0,
    1.0,
    1.0,
    2.0,
    2.5,
    4.0,
    7.25,
    64.0,
    -1.0,
    -2.5,
    4096.0,
    math.inf,
    -math.inf,
    math.nan,
    None,
]
AREA_NAMES = ["Usual"] * 12 + ["Other"]
AREA_NAMES += [
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
    " padded ",
    "e\u0301",
    "#",
    "A00",
    "",
    None,
]
RAW_VALUES = ["1", "2.5", 4, 0, -1.5, " 7.5 ", "1.5E+03", "+.5", "5.", "0"] * 6
RAW_VALUES += [..., None, "", "n/a", "NaN", "1,204.5", "1e999", "0x1", "1d", True]
MALFORMED_JSON_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '[{"OBS_VALUE":',
    "[{}] trailing",
    "[{}]]",
    "[{'a':1}]",
    "[],[]",
]
MALFORMED_JSON_BODIES += ['{"value":[{}]', '{"value":[]}{}']
WRONG_SCHEMA_BODIES = ["null", "3", '"text"', "[1]", "[{},null]", "[[]]"]
WRONG_SCHEMA_BODIES += [
    "{}",
    '{"Value":[]}',
    '{"value":{}}',
    '{"value":[{},2]}',
    '{"value":"[]"}',
    '{"value":""}',
]


def _generate_record(rng: random.Random) -> dict:
    indicator = rng.choice(SAMPLE_INDICATOR_IDS)
    return record(
        rng.choice(PERIODS),
        0.1 if indicator == "DB_FLAT" else rng.choice(VALUES),
        rng.choice(AREA_CODES),
        indicator,
        ref_area_name=rng.choice(AREA_NAMES),
        indicator_name=rng.choice(AREA_NAMES),
        database_id=rng.choice([DATABASE_ID, DATABASE_ID, "DB", None]),
        freq=rng.choice(["A", "A", "A", "Q", "", None]),
    )


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = [{"obs_id": 2**60 + i} | _generate_record(rng) for i in range(3500)]
    return rows + rng.choices(rows, k=300)


def _generate_revisions(rng: random.Random) -> list[dict]:
    rows = []
    for revision_id in range(1500):
        day = rng.choice([0, 45, 89, 90, 95, 270, 273])
        published_at = START_TIME + timedelta(days=day, minutes=30 * rng.randrange(30))
        delay = rng.choice(
            [
                timedelta(minutes=-1),
                timedelta(0),
                timedelta(hours=1),
                timedelta(days=40),
            ]
        )
        row = {
            "revision_id": revision_id,
            "published_at": published_at,
            "received_at": published_at + delay,
        }
        hot_key = {
            "ref_area": rng.choice(["A00", "A01"]),
            "time_period": rng.choice(["2019", "2020", "2023"]),
        }
        rows.append(
            row | _generate_record(rng) | (hot_key if revision_id % 3 == 0 else {})
        )
    return rows + rng.choices(rows, k=200)


def _generate_response_body(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_JSON_BODIES + WRONG_SCHEMA_BODIES)
    records = [
        make_raw_record(
            INDICATOR=rng.choice([*SAMPLE_INDICATOR_IDS, ..., 7]),
            COMMENT_TS=rng.choice([*AREA_NAMES, ...]),
            REF_AREA=rng.choice([*AREA_CODES, ..., 7]),
            TIME_PERIOD=rng.choice([*PERIODS, ..., 2020, 2021.0, 2021.5]),
            OBS_VALUE=rng.choice(RAW_VALUES),
            obs_value=rng.choice([..., ..., "9"]),
            EXTRA=rng.choice([..., None, False, 1e30, [1], {"OBS_VALUE": "n/a"}]),
        )
        for _ in range(rng.randrange(8))
    ] + [{}] * (rng.random() < 0.1)
    count = rng.choice(
        [len(records), len(records), len(records) + 2, -1, "9", 9.5, None]
    )
    payload = rng.choice(
        [records, {"count": count, "value": records}, {"value": records}]
    )
    return rng.choice(["", "\n "]) + json.dumps(
        payload, ensure_ascii=rng.random() < 0.5
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    request_ids = [rng.randrange(200) for _ in range(600)]
    return [
        response(
            response_id,
            _generate_response_body(rng),
            rng.choice([200] * 6 + [399, 400, 503, None]),
            request_id=request_id,
            run_id=request_id // 2,
            indicator_id=rng.choice(
                [OUTPUT_ID, JOBLESS_ID, "", f"RARE_{request_id % 50}"]
            ),
            ref_areas=rng.choices(AREA_CODES, k=rng.randrange(4)),
            elapsed_ms=rng.choice([None, 5, 2**31 - 1]),
            error_kind=rng.choice([None, "timeout", "connection"]),
        )
        for response_id, request_id in enumerate(request_ids)
    ]


def _generate_file_content(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(
            [*MALFORMED_JSON_BODIES, *WRONG_SCHEMA_BODIES, '{"value":[{}]}']
        )
    records = []
    for _ in range(rng.randrange(12)):
        value = rng.choice([0, 1, 2.5, -4, 1e3] * 5 + ["..", "3", None, True])
        fields = _generate_record(rng) | {"obs_value": value, "note": [1]}
        fields |= {"time_period": 2020} if rng.random() < 0.1 else {}
        records.append(
            {name: value for name, value in fields.items() if rng.random() > 0.02}
        )
    return json.dumps(records, indent=rng.choice([None, 2]))


def _generate_areas(rng: random.Random) -> list[tuple]:
    """Generate an area hierarchy with a deep chain ending in a cycle, self-references and a missing parent."""
    parents = {f"A{i:02d}": f"A{i + 1:02d}" for i in range(11)}
    parents |= {"A11": "A09", "A12": "A12", "A13": "A12", "A14": "A14"}
    parents |= {"A15": "NOWHERE", "A16": "A15", "": "A05", "Ünï": "A10"}
    return [
        (
            code,
            rng.choice(["A name", None]),
            parents.get(code),
            rng.choice(["North", "South", "unknown", None]),
            rng.choice(["low", "low", "high", None]),
            rng.random() < 0.7,
        )
        for code in LISTED_AREAS
    ]


INDICATORS = [
    (
        HEADCOUNT_ID,
        DATABASE_ID,
        "Residents",
        "people",
        "persons",
        False,
        True,
        0.0,
        None,
        True,
    ),
    (
        OUTPUT_ID,
        DATABASE_ID,
        None,
        "economy",
        "crowns",
        None,
        False,
        math.nan,
        math.nan,
        True,
    ),
    (
        JOBLESS_ID,
        DATABASE_ID,
        "Jobless",
        "work",
        "percent",
        True,
        False,
        0.0,
        64.0,
        True,
    ),
    ("DB_A_B", "DB", "Second by code", None, None, True, True, None, 4.0, False),
    ("A_B", "DB", "First by code", None, None, True, False, None, None, True),
    (
        "PLAIN",
        "DB",
        "Its own dotted spelling",
        None,
        None,
        True,
        False,
        None,
        None,
        False,
    ),
    ("DB_FLAT", "DB", "Never changes", None, None, False, False, None, None, False),
]

SCENARIOS = [
    (1, "usual", [2018, 2019], 2020, 2023),
    (2, "repeats and a null", [2019, 2012, 2019, None, 2010], 2019, 2030),
    (3, None, [], 2020, 2021),
    (4, "outlandish years", [999, -202], 12345, 999),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    tables = {
        "observations": _generate_observations(rng),
        "revisions": _generate_revisions(rng),
        "api_responses": _generate_responses(rng),
        "record_files": [
            (file_id, f"drop/{file_id % 90}.json", _generate_file_content(rng))
            for file_id in range(150)
        ],
        "areas": _generate_areas(rng),
        "indicators": INDICATORS,
        "shock_scenarios": SCENARIOS,
    }
    for name, rows in tables.items():
        write_parquet(
            folder / f"{name}.parquet", rng.sample(rows, len(rows)), SCHEMAS[name]
        )
