import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countywise.functions import codes, text
from tests.support import to_tuples

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def apply_column_function(spark, function, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [result for (result,) in to_tuples(df.select(function(F.col("value"))))]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text([*WHITESPACE_CHARS, *"\r\n\r\nab", "\N{ZERO WIDTH SPACE}"]), min_size=30
    )
)
def test_line_splitting_and_tokenization_match_python(spark, texts):
    texts = [*texts, "", "a\r\n", "a\n\r", "x".join(WHITESPACE_CHARS)]
    assert apply_column_function(spark, text.split_lines, texts) == [
        value.splitlines() for value in texts
    ]
    assert apply_column_function(spark, text.whitespace_tokens, texts) == [
        value.split() for value in texts
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.tolerant_name,
            {
                "Ceará": "CEARA",
                "Ceara\N{COMBINING ACUTE ACCENT}": "CEARA",
                f" Espírito{NO_BREAK_SPACE} Santo [b][12]": "ESPIRITO SANTO",
                None: None,
            },
        ),
        (
            text.spaced_number,
            {
                "3 220 104": 3_220_104,
                f"5{NO_BREAK_SPACE}748{NO_BREAK_SPACE}206": 5_748_206,
                "3.630.273[4]": 3_630_273,
                "1,234": None,
                "—": None,
                "9" * 19: None,
                "": None,
            },
        ),
        (
            codes.is_county_code,
            {
                "05001": True,
                "5001": False,
                "05001\n": False,
                "０５００１": False,
                None: False,
            },
        ),
        (
            codes.repaired_code,
            {
                " 5001.0 ": "05001",
                "27031": "27031",
                "5001 .0": None,
                "5001.0.0": None,
                "\t5001": None,
                "501": None,
                "270310": None,
                None: None,
            },
        ),
        (
            codes.state_prefix,
            {"05001": "05", "5001": "50", " 5001": " 5", "": "", None: None},
        ),
        (
            lambda code: codes.state_prefix(code, pad_to=5),
            {"5001": "05", "270310": "27"},
        ),
        (
            lambda key: codes.map_lookup(key, {"A": "x"}),
            {"A": "x", "a": None, None: None},
        ),
        (lambda key: codes.map_lookup(key, {}), {"A": None}),
    ],
)
def test_text_function(spark, function, cases):
    assert apply_column_function(spark, function, list(cases)) == list(cases.values())


def test_integer_codes_are_padded_only_within_range(spark):
    numbers = [-1, 0, 5001, 99_999, 100_000, None]
    padded = apply_column_function(spark, codes.code_from_number, numbers, pa.int64())
    assert padded == [None, "00000", "05001", "99999", None, None]
