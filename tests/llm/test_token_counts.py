import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countywise.llm.encoding import DEFAULT_TOKENIZER, Encoder
from countywise.llm.token_counts import (
    EDITS_SCHEMA,
    apply_edit,
    build_trees,
    count_tokens,
)
from countywise.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text,
    create_documents_df,
    generate_text,
    tokenizer,
)
from tests.support import assert_same_rows

long_text = st.tuples(edge_case_text, st.integers(0, 8)).map(
    lambda pair: pair[0] * pair[1]
)
edits = st.tuples(
    st.integers(-5, 400), st.integers(-1, 3) | st.integers(0, 300), long_text
)


def reference_token_count(
    text: str | None, tokenizer_name: str = DEFAULT_TOKENIZER
) -> int:
    return len(tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def named_encoder(request):
    return request.param, Encoder(tokenizer(request.param).to_str())


@settings(database=None, deadline=None)
@given(long_text, st.lists(edits, max_size=8))
def test_incremental_count_matches_full_recount_after_each_edit(
    named_encoder, text, changes
):
    name, encoder = named_encoder
    (tree,) = build_trees(pa.array([text]), encoder)
    for start, length, replacement in changes:
        expected = (
            text[: max(start, 0)] + replacement + text[max(start + max(length, 0), 0) :]
        )
        text, _ = apply_edit(text, tree, start, length, replacement, encoder)
        assert (text, tree.n_chars, tree.n_tokens) == (
            expected,
            len(text),
            reference_token_count(text, name),
        )


@pytest.mark.parametrize(
    "length, replacement", [(1, ""), (0, " "), (1, "\n\n"), (0, "'s")]
)
def test_token_count_is_exact_after_edit_at_any_offset(
    named_encoder, length, replacement
):
    (name, encoder), text = named_encoder, generate_text(1, 40)
    for start, tree in enumerate(
        build_trees(pa.array([text] * (len(text) + 1)), encoder)
    ):
        edited_text, _ = apply_edit(text, tree, start, length, replacement, encoder)
        assert tree.n_tokens == reference_token_count(edited_text, name)


def test_stored_tree_avoids_reencoding_full_text(spark):
    text = generate_text(2, 50_000)
    stored_df = materialize(count_tokens(create_documents_df(spark, [(1, text)])))
    edits_col = F.array(F.struct(F.lit(123_456), F.lit(5), F.lit(" new words ")))
    row = count_tokens(stored_df, edits_col, "tree").first()
    assert row.text == f"{text[:123_456]} new words {text[123_461:]}"
    assert (row.n_tokens_before, row.n_tokens) == (
        reference_token_count(text),
        reference_token_count(row.text),
    )
    assert 0 < row.n_chars_reencoded < 400


def test_handles_edge_case_rows_and_edits(spark):
    edge_case_edits = [None, (None, 1, "skipped"), (0, None, "A "), (10**9, 5, None)]
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, edge_case_edits)
    ] * 2
    docs_df = create_documents_df(
        spark, rows, f"doc_id long, text string, changes {EDITS_SCHEMA}"
    )
    unedited_rows = [
        (n, text or "", reference_token_count(text), 0)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        count_tokens(docs_df, "changes").select(
            "doc_id", "text", "n_tokens", "n_edits"
        ),
        unedited_rows + [(None, "A ", 2, 2)] * 2,
    )
    assert count_tokens(docs_df.limit(0), "changes").count() == 0
