"""Results must not depend on join strategy, as lookups on a large corpus are too big to broadcast."""

import pytest

from countywise.llm import (
    curriculum,
    decontamination,
    main_text,
    simhash,
    substring_dedup,
)
from countywise.llm.frames import read_corpus
from countywise.operators import sizing
from tests.llm.support import configured
from tests.support import assert_same_rows, get_physical_plan, to_tuples


def without_copies(spark, data_dir: str):
    return simhash.drop_near_duplicates(read_corpus(spark, data_dir, "documents"))


def without_leaks(spark, data_dir: str):
    tables = (read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.drop_contaminated(*tables)


@pytest.mark.parametrize(
    "job",
    [
        curriculum.source_mix,
        decontamination.benchmark_overlap,
        main_text.page_texts,
        simhash.near_duplicates,
        substring_dedup.repeated_substrings,
        without_copies,
        without_leaks,
    ],
)
def test_shuffle_joins_match_broadcast_joins(spark, corpus_dir, monkeypatch, job):
    expected = to_tuples(job(spark, corpus_dir))
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = job(spark, corpus_dir)
        assert_same_rows(shuffled_df, expected)
        assert "Broadcast" not in get_physical_plan(shuffled_df)
