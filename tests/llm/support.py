"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from contextlib import contextmanager
from functools import cache

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countywise.llm.encoding import DEFAULT_TOKENIZER
from countywise.operators.literals import create_literal_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size score quality label plan doc part row count rank fingerprint component_id text_hash"
    " id_key spans start shard ids host wrapper n_chars findings tree edits distances query_id a.b"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "Ünï 𝒳\xa0code here\x00 x", "y" * 5000]
edge_case_text = st.text(" \t\n\r\x0b\x0c\x1c\x85\xa0 　aAsb'.,1é𝒳中\x00", max_size=120)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo un er".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(create_literal_df(spark, rows, schema).coalesce(2))


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
