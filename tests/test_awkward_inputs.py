"""Test every job against edge-case values that the sample tables do not cover.

All rows are synthetic, and most are deliberately malformed.
"""

import json
import math
import random
from datetime import datetime

import pytest

from countywise.sources.code_reports import COUNTY_MARKER, STATE_MARKER
from tests import brute_force
from tests.support import Inputs, assert_matches_statement, timestamp_at
from tests.test_bare_inputs import MAIN_JOBS
from tests.test_statements import JOBS_WITH_SQL

# Each column has a pair of (typical values, edge cases that are occasionally sampled instead).
TIMES = (
    [
        timestamp_at(days=days, seconds=seconds)
        for days in (0, 1, 9, 150)
        for seconds in (0, 60, 121, 3600)
    ],
    [
        timestamp_at(microseconds=-1),
        datetime(1969, 12, 31, 23, 59, 30),
        datetime(2024, 3, 10, 2, 30),
    ],
)
NAMES = (
    ["Oak County", "OAK  COUNTY", "Oak Conty", "Ash Parish", "São Tomé"],
    [
        None,
        "",
        " ",
        "\tOak\x0bCounty\n",
        "Oak\xa0County",
        "𝒳",
        "A",
        '"a\\b"',
        "x" * 3000,
    ],
)
CASES = ([0, 1, 3, 10, 15, 50, 64, 250], [None, -1, 10**12, 9999])
POPS = ([1000, 1000, 999_901, 4000, 640], [None, 0, 1, -5, 10**12])
RECORD_VALUES = {
    "area_id": (range(60), [None, -1, 2**63 - 1, -(2**63)]),
    "report_year": (range(2016, 2024), [None, 0, 1999, 2024]),
    "fips_county": (
        ["05001", "05001", "05003", "34003", "49011"],
        [
            None,
            "",
            "5",
            "5001",
            " 5001.0 ",
            "05001\n",
            "０５００１",
            "+5001",
            "00000",
            "𝒳𝒳𝒳",
            "050011",
        ],
    ),
    "county_name": NAMES,
    "cases_asd": CASES,
    "pop": POPS,
    "prevalence_asd": (
        [0.01, 0.015, 0.05],
        [None, math.nan, math.inf, -0.0, 0.0, 1e-300],
    ),
    "prevalence_asd_ci": (
        ["0.0 (-)", "0.023 (0.017-0.029)", "3 (4–2)"],
        [None, "", "0.0 (–)", "0.0 (-)\n", ".5 (-)", "1 0(-)", "-1 (-2-3)"],
    ),
    "map_category": (["<1%", "1-5%", ">5%"], [None, "", "1–5%", ">5% "]),
}
COUNT_VALUES = {
    "fips_county": ([5001, 34003, 49011], [None, -5001, 0, 999, 100_000, 2**63 - 1]),
    "county_name": NAMES,
    "cases_asd": CASES,
    "pop": POPS,
}
LINES = [
    STATE_MARKER,
    COUNTY_MARKER,
    f"{COUNTY_MARKER} {STATE_MARKER}",
    "",
    "05",
    "05000 All",
] + [
    f"{indent}{code}{space}{name}"
    for code in ("05", "34", "05001", "34003")
    for indent, space, name in [
        ("", " ", "Oak"),
        ("\t", "\xa0\x1f", "oak"),
        (" ", "　", "A  b "),
    ]
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(8)
    inputs = Inputs(tmp_path_factory.mktemp("awkward"))

    def make_row(**columns):
        return {
            name: rng.choice(values[rng.random() < 0.15])
            for name, values in columns.items()
        }

    def make_document(columns):
        values = make_row(**{**columns, "prevalence_asd": ([0.01, 1], [None, "0.5"])})
        sampled_fields = {
            name: value for name, value in values.items() if rng.random() < 0.95
        }
        return {
            name: str(v) if rng.random() < 0.05 else v
            for name, v in sampled_fields.items()
        }

    def maybe_corrupt(text):
        return rng.choice([text] * 12 + [text[:-1], f"{text} x", "", "null"])

    def make_report():
        separators = ["\n", "\r\n", "\r", "\f", "\x1c", "\x85", " "]
        lines = [STATE_MARKER, *rng.choices(LINES, k=20)]
        return "".join(line + rng.choice(separators) for line in lines)

    def make_page(country):
        headers = (
            brute_force.BRASIL_HEADERS
            if country == "brasil"
            else brute_force.USA_HEADERS
        )
        names = ["Arkansas", "UTAH", "Ceará", ""]
        populations = ["1,000", "2 000", "0", "9" * 18, "–", ""]
        cells = "".join(
            f"<tr><td>{rng.choice(names)}<td>{rng.choice(populations)}"
            for _ in range(5)
        )
        header_suffix = rng.choice(["", "<th>", "<th>Rank", "[9]"])
        markup = f"<table class=wikitable><tr><th>{'<th>'.join(headers)}{header_suffix}{cells}"
        return {
            "country": country,
            "html": maybe_corrupt(markup),
            **make_row(fetched_at=TIMES),
        }

    records = [make_row(**RECORD_VALUES, loaded_at=TIMES) for _ in range(1500)]
    inputs.add("county_records", records + records[::9])
    inputs.add(
        "county_counts",
        [make_row(**COUNT_VALUES, produced_at=TIMES) for _ in range(400)],
    )
    extra_fields = [{}, {"Pop": 1}, {"Pop": "x", "note": None}, {"note": {"a": [2.5]}}]
    payloads = [
        [make_document(RECORD_VALUES) | extra_fields[n % 4] for _ in range(n % 9)]
        for n in range(60)
    ]
    bodies = list(map(json.dumps, payloads))
    responses = [
        make_row(status_code=([200], [None, 500]), fetched_at=TIMES) for _ in bodies
    ]
    inputs.add(
        "feed_payloads",
        [{**r, "body": maybe_corrupt(b)} for r, b in zip(responses, bodies)],
    )
    inputs.add(
        "code_reports",
        [{"text": make_report(), **make_row(fetched_at=TIMES)} for _ in range(40)],
    )
    inputs.add(
        "population_pages",
        map(make_page, ["usa", "brasil", "usa", "brasil", "chile"] * 8),
    )
    messages = [
        {
            "msg_offset": offset,
            "value": maybe_corrupt(json.dumps(make_document(COUNT_VALUES))).encode(),
            **make_row(partition_id=([0, 1], [-1, 2**40]), sent_at=TIMES),
        }
        for offset in [-9, 2**62, *rng.sample(range(500), 400)]
    ]
    inputs.add("topic_messages", messages + messages[::7])
    states = zip(
        ["05", "05", "34", "49", "5"], ["Old", "Arkansas", "new jersey", "Utah", "Utah"]
    )
    inputs.add(
        "state_codes",
        [{"fips_code": code, "state_name": name} for code, name in states],
    )
    usa = [
        ("Arkansas", 3),
        ("ARKANSAS", None),
        ("New\xa0Jersey[a] ", 9),
        (None, 1),
        ("Utah", 0),
    ]
    inputs.add(
        "usa_populations", [{"state_name": k, "usa_state_pop": v} for k, v in usa]
    )
    brasil = [
        ("Alagoas", "3\xa0200[1]"),
        ("alagoas", "–"),
        ("Ceara", "9.2"),
        ("Ceará", None),
    ]
    inputs.add(
        "brasil_populations", [{"br_state": k, "br_state_pop": v} for k, v in brasil]
    )
    return inputs.path


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_handles_edge_case_rows(job_rows, awkward_dir, name):
    result = job_rows(name, awkward_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_statement(result, awkward_dir, name)
    else:
        assert result.num_rows
