"""Tests for parsing feed responses, topic messages and schemaless documents."""

import json
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from countywise.operators.literals import create_literal_df
from countywise.plans import scraping, stages
from countywise.plans.messages import replay_corrupt_messages
from countywise.sources import documents, feed
from countywise.sources.inputs import read_table
from countywise.sources.messages import decode_leniently, decode_messages
from countywise.storage.tables import Table
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, read_rows, to_tuples

# Synthetic message payloads, most of them intentionally malformed.
EDGE_CASE_PAYLOADS = [
    b"{}",
    b' \n{"pop": 5, "extra": {"a": [1], "a": 2}} ',
    b'{"pop": null, "POP": "other field", "nested": {"pop": "x"}}',
    b'{"pop": "five", "pop": 5}',
    b'{"pop": 5, "pop": "5"}',
    b'{"pop": 5, "pop": null}',
    b'{"pop": -0, "cases_asd": 9223372036854775807, "fips_county": -9223372036854775808}',
    b'{"pop": 9223372036854775808}',
    b'{"pop": 5.0}',
    b'{"pop": 5e0}',
    b'{"pop": 05}',
    b'{"pop": true}',
    b'{"pop": "-007", "county_name": "7"}',
    b'{"pop": " 7"}',
    b'{"pop": "1234567890123456789"}',
    b'{"pop": ""}',
    b'{"prevalence_asd": 1}',
    b'{"prevalence_asd": 1.2E-5}',
    b'{"prevalence_asd": 0.1234567890123456789}',
    b'{"prevalence_asd": 123456789012345678901234567890123456789012}',
    b'{"prevalence_asd": NaN}',
    b'{"prevalence_asd": "0.5"}',
    b'{"county_name": 5}',
    b'{"county_name": ["a"]}',
    b'{"county_name": "", "map_category": "a\\"\\n\\ud83d\\ude00"}',
    b'{"county_name": "raw\ttab"}',
    '{"county_name": "São"}'.encode(),
    '{"county_name": "São", "pop": "3"}'.encode("latin-1"),
    "{}".encode("utf-8-sig"),
    "{}".encode("utf-16"),
    b"{'pop': 5}",
    b'{"pop": 5,}',
    b'{"pop": 5',
    b'{"pop": 5} x',
    b'{"pop": 5}{"pop": 6}',
    b'{"pop": 5},{"pop": 6}',
    b'{"pop": 5}]',
    b'[{"pop": 5}]',
    b'"{}"',
    b"null",
    b"42",
    b"\xff\x00",
    b"",
    None,
]


@pytest.mark.parametrize(
    "decode, lenient", [(decode_messages, False), (decode_leniently, True)]
)
def test_decoding_matches_strict_json_parser(spark, decode, lenient):
    expected = []
    for value in EDGE_CASE_PAYLOADS:
        record = brute_force.parse_message(value, lenient)
        expected.append(
            (value, *(record.values() if record else [None] * 7), record is None)
        )
    assert (
        to_tuples(
            decode(create_literal_df(spark, zip(EDGE_CASE_PAYLOADS), "value binary"))
        )
        == expected
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    valid_df = stages.decoded_messages(spark, sample_dir).filter(
        "not is_corrupt and pop > 0"
    )
    assert get_physical_plan(valid_df).count("parseJson") == 1


def test_replay_recovers_leniently_parseable_messages(spark, data_dir, out_dir):
    expected = set()
    for message in read_rows(data_dir, "topic_messages"):
        if not brute_force.parse_message(message["value"]):
            record = brute_force.parse_message(message["value"], lenient=True)
            fields = list(record.values())[:4] if record else [None] * 4
            expected.add(
                (message["partition_id"], message["msg_offset"], bool(record), *fields)
            )
    for _ in range(2):
        assert_same_rows(replay_corrupt_messages(spark, data_dir, out_dir), expected)
    recovered_table = Table(spark, out_dir, "recovered_messages")
    assert 0 < recovered_table.read().count() == sum(row[2] for row in expected)
    assert (
        recovered_table.quarantine().read().filter(F.col("value") == b"ping").count()
        > 0
    )


@pytest.mark.parametrize(
    "field, values",
    [
        (
            "report_year",
            {
                "2023": 2023,
                '"2023"': 2023,
                '"-007"': -7,
                "2147483648": None,
                '"2147483648"': None,
                "2023.0": None,
                "2e3": None,
                '"+5"': None,
                '" 5"': None,
                '"5\\n"': None,
                '"1,234"': None,
                '"<5"': None,
                "true": None,
                "[5]": None,
                '"x", "report_year": 1': 1,
            },
        ),
        (
            "fips_county",
            {
                '" 05001"': " 05001",
                "5001": "5001",
                "5001.0": "5001.0",
                "5000.0": "5000.0",
                "0.25": "0.25",
                "123456789012345678901": "123456789012345678901",
                "false": "false",
                '{"z": [1.0, "é"], "a": null}': '{"z":[1.0,"é"],"a":null}',
                '""': "",
                "null": None,
            },
        ),
        (
            "prevalence_asd",
            {
                "1": 1.0,
                "0.023": 0.023,
                '"2.5e-3"': 0.0025,
                '"NaN"': None,
                '".5"': None,
                '"01"': None,
                '"1d"': None,
                "true": None,
            },
        ),
    ],
)
def test_feed_values_are_typed_or_null(spark, inputs, field, values):
    body = "[" + ", ".join(f'{{"{field}": {value}}}' for value in values) + "]"
    inputs.add("feed_payloads", [{"status_code": 200, "body": body}])
    parsed_df = feed.parse_payloads(read_table(spark, inputs.path, "feed_payloads"))
    assert to_tuples(feed.extract_feed_records(parsed_df).select(field)) == list(
        zip(values.values())
    )


@pytest.mark.parametrize("parse", [feed.parse_payloads, feed.parse_keeping_kinds])
def test_invalid_responses_have_rejection_reason(spark, inputs, parse):
    # Synthetic responses, most of them intentionally invalid.
    responses = [
        (200, " [{}] \n", None),
        (500, "[{}]", "bad_status"),
        (None, "[{}]", "bad_status"),
        (200, None, "no_body"),
        (200, "", "not_an_array_of_objects"),
        (200, '{"pop": 1}', "not_an_array_of_objects"),
        (200, '[{"pop": 1}, {"pop"', "not_an_array_of_objects"),
        (200, "[{}", "not_an_array_of_objects"),
        (200, "[{}][{}]", "not_an_array_of_objects"),
        (200, "[]", "empty_array"),
        (200, "[{}, null]", "not_an_array_of_objects"),
        (200, '[{}, "{}"]', "not_an_array_of_objects"),
        (200, "[[{}]]", "not_an_array_of_objects"),
    ]
    payloads = [{"status_code": code, "body": body} for code, body, _ in responses]
    inputs.add("feed_payloads", payloads)
    parsed_df = parse(read_table(spark, inputs.path, "feed_payloads"))
    assert to_tuples(parsed_df.select("status_code", "body", "reason")) == responses
    assert feed.explode_feed_objects(parsed_df).count() == 1


def generate_corrupted_json(text: str) -> list[str]:
    """Fuzz a JSON string with random insertions, deletions and replacements."""
    rng = random.Random(6)
    tokens = [
        *"[]{}\",:\\ \n\t\f'0-+.e/",
        "",
        "",
        "null",
        "NaN",
        '""',
        "[]",
        "{}",
        "/**/",
    ]
    variants = []
    for _ in range(6000):
        variant = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(tokens)
                + variant[pos + rng.choice([0, 0, 1, 2, 9]) :]
            )
        variants.append(variant)
    return variants


@pytest.mark.parametrize("parse", [feed.parse_payloads, feed.parse_keeping_kinds])
def test_fuzzed_body_validation_matches_strict_parser(spark, parse):
    bodies = generate_corrupted_json(
        '[{"pop": 10, "a": [1.5, {"b": null}]}, {}, {"pop": "x"}]'
    )
    payloads = [{"status_code": 200, "body": body} for body in bodies]
    parsed_df = parse(
        create_literal_df(
            spark, map(dict.values, payloads), "status_code int, body string"
        )
    )
    assert to_tuples(parsed_df.select("body", F.isnull("reason"))) == [
        (payload["body"], bool(brute_force.parse_feed_objects(payload)))
        for payload in payloads
    ]


COMPLETE_RECORD = dict(
    zip(brute_force.MESSAGE_TYPES, [1001, "São, a: b", 0, -20, 1.5e-05, "", "<1%"])
)


@pytest.mark.parametrize(
    "message",
    [
        '{"pop": 10, "county_name": "a", "prevalence_asd": 0.5, "x": [{}]}',
        json.dumps(COMPLETE_RECORD, ensure_ascii=False),
        json.dumps(
            {**COMPLETE_RECORD, "pop": 10**18 - 1}, ensure_ascii=False, separators=",:"
        ),
    ],
    ids=["some fields", "all fields", "compact"],
)
def test_fuzzed_message_decoding_matches_strict_parser(spark, message):
    values = [text.encode() for text in generate_corrupted_json(message)]
    decoded_df = decode_messages(create_literal_df(spark, zip(values), "value binary"))
    for value, *fields, is_corrupt in to_tuples(decoded_df):
        record = brute_force.parse_message(value)
        assert (is_corrupt, fields) == (
            not record,
            list(record.values()) if record else [None] * 7,
        )


def test_schemaless_scan_lists_every_field_of_every_object(spark, data_dir):
    def to_typed_columns(value):
        if value is None:
            return "missing", None, None, None
        if isinstance(value, bool):
            return "boolean", json.dumps(value), None, None
        if isinstance(value, str):
            return "string", value, None, None
        if isinstance(value, (int, float)):
            return "number", None, float(value), None
        json_type = "array" if isinstance(value, list) else "object"
        return json_type, None, None, json.dumps(value, sort_keys=True)

    expected = []
    for payload in read_rows(data_dir, "feed_payloads"):
        objects = brute_force.parse_feed_objects(payload)
        for field in set().union(*objects):
            for position, item in enumerate(objects):
                value = to_typed_columns(item.get(field))
                expected.append((payload["payload_id"], position, field, *value))
    actual = [
        (*row, nested and json.dumps(json.loads(nested), sort_keys=True))
        for *row, nested in to_tuples(scraping.json_records_scan(spark, data_dir))
    ]
    assert_same_rows(actual, expected)


def test_documents_are_stored_with_inferred_schema(spark, inputs, out_dir):
    values = [
        b'{"_id": 1, "n": 1, "x": 1, "big": 1, "mixed": 1, "a.b": true, "list": [1], "none": null}',
        b'{"n": "a", "n": 2, "x": 2.0, "big": 9223372036854775808, "mixed": "b", "N": {"k": 1}}',
        b"{}",
        b"[1]",
    ]
    inputs.add("topic_messages", [{"value": value} for value in values])
    assert_same_rows(
        scraping.infer_document_schema(spark, inputs.path, out_dir),
        [
            ("n", "long", 2, 1),
            ("x", "double", 2, 1),
            ("big", "double", 2, 1),
            ("mixed", "string", 2, 1),
            ("a.b", "boolean", 1, 2),
            ("list", "array", 1, 2),
            ("N", "struct", 1, 2),
            ("none", "string", 0, 3),
        ],
    )
    stored_df = Table(spark, out_dir, "documents").read()
    (renamed_col,) = [
        name for name in stored_df.columns if documents.field_of(name) == "N"
    ]
    assert "_id" not in stored_df.columns and len(stored_df.columns) == 8
    assert_same_rows(
        stored_df.select(
            "n",
            "x",
            "mixed",
            "`a.b`",
            F.to_json("list"),
            F.to_json(stored_df[renamed_col]),
        ),
        [
            (1, 1.0, "1", True, "[1]", None),
            (2, 2.0, "b", None, None, '{"k":1}'),
            (None,) * 6,
        ],
    )


def test_wide_document_stores_every_key_as_column(spark, inputs, out_dir):
    document = {f"key {n}": n for n in range(1005)}
    inputs.add("topic_messages", [{"value": json.dumps(document).encode()}])
    scraping.infer_document_schema(spark, inputs.path, out_dir)
    assert Table(spark, out_dir, "documents").read().toArrow().to_pylist() == [document]


def test_column_names_are_case_insensitively_unique_and_reversible():
    keys = [
        "n",
        "N",
        "Ab",
        "aB",
        "Alone",
        "",
        "POP",
        "ß",
        "SS",
        *documents.column_names(["N"], ["n"]),
    ]
    names = documents.column_names(keys, ["pop"])
    assert list(map(documents.field_of, names)) == keys and {"n", "Alone"} < set(names)
    assert len({name.upper() for name in [*names, "pop"]}) == len(keys) + 1


def test_end_marker_from_another_process_is_rejected(spark):
    code = "from countywise.sources.strict_json import _END_MARK; print(_END_MARK)"
    root = Path(documents.__file__).parents[2]
    marker = subprocess.check_output(
        [sys.executable, "-c", code], cwd=root, text=True
    ).strip()
    # Synthetic payloads that try to spoof the end marker.
    message_df = create_literal_df(
        spark, [(f'{{"pop":5}},"{marker}"] junk'.encode(),)], "value binary"
    )
    assert decode_messages(message_df).first().is_corrupt
    bodies = [
        (200, f'[{{}}],"{marker}"] junk'),
        (200, f'[{{}}],[{{"{marker}":null}}]] junk'),
    ]
    payloads_df = create_literal_df(spark, bodies, "status_code int, body string")
    for parse in (feed.parse_payloads, feed.parse_keeping_kinds):
        assert parse(payloads_df).filter("reason is null").count() == 0
