import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from countywise.llm import encoding, token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text,
    configured,
    create_documents_df,
    generate_text,
    tokenizer,
)
from tests.support import assert_same_rows, to_tuples

ROWS = [
    (None, "no id"),
    *[(n - 9, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    *[(0, "twice")] * 2,
    *[(n, generate_text(n, 25)) for n in range(1, 400)],
    (2**40, generate_text(0, 30_000)),
]


def reference_token_ids(
    text: str | None, tokenizer_name: str = encoding.DEFAULT_TOKENIZER
) -> list[int]:
    return tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[encoding.DEFAULT_TOKENIZER, "word_bpe_49k.json"]
)
def named_encoder(request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_REMEMBERED_BYTES", 2000)
        patch.setattr(encoding, "_PIECES_PER_CALL", 7)
        yield request.param, encoding.Encoder(tokenizer(request.param).to_str())


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.none() | edge_case_text | st.just("a <|endoftext|> b"),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_full_text_tokenization(named_encoder, texts):
    name, encoder = named_encoder
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(t, name) for t in texts
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a store's path and checksummed rows. Each task's first attempt fails after writing."""
    write_shard = token_store._write_shard

    def write_then_fail_once(*args):
        yield from write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    output_dir = tmp_path_factory.mktemp("token store")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_store, "_write_shard", write_then_fail_once)
        rows = token_store.write_and_checksum_tokens(
            create_documents_df(spark, ROWS[::-1]), str(output_dir)
        ).collect()
    return output_dir / "token_ids", sorted(rows, key=lambda row: row.start)


def test_documents_are_read_back_in_doc_id_order(store):
    expected, start = [], 0
    for doc_id, text in ROWS:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert [row[:4] for row in store[1]] == expected
    assert store[1] == sorted(store[1], key=lambda row: (row.shard, row.offset))


def test_frame_decompresses_with_plain_zstd_and_dictionary_reduces_size(store):
    store_dir, rows = store
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zstd").read_bytes()
    )
    row = rows[50]
    ids = np.array([*reference_token_ids(ROWS[50][1]), 0], "<u2").tobytes()
    frame = (store_dir / "shards" / row.shard).read_bytes()[
        row.offset : row.offset + row.n_bytes
    ]
    assert zstandard.ZstdDecompressor(dictionary).decompress(frame) == ids
    assert len(frame) < len(zstandard.ZstdCompressor(write_checksum=True).compress(ids))


def test_reading_selected_documents_requires_matching_dictionary(spark, store):
    path = str(store[0])
    index_df = token_store.read_index(spark, path).filter("doc_id in (3, 5)")
    digest = hashlib.sha256(Path(path, "dictionary.zstd").read_bytes()).hexdigest()
    assert_same_rows(
        token_store.read_token_ids(index_df, path).select("dictionary_sha256", "ids"),
        [
            (
                digest,
                np.array(
                    [*reference_token_ids(generate_text(n, 25)), 0], "<u4"
                ).tobytes(),
            )
            for n in (3, 5)
        ],
    )
    mismatched_index_df = index_df.withColumn("dictionary_sha256", index_df.shard)
    with pytest.raises(PythonException, match="dictionary is not the one"):
        token_store.read_token_ids(mismatched_index_df, path).collect()
    with pytest.raises(FileExistsError):
        token_store.write_token_store(create_documents_df(spark, []), path)


def test_ranks_preserve_row_order_across_file_splits(spark, tmp_path):
    # Spark reads the largest splits first, and the first file is smaller than a full split.
    rows = [(n, n * 7 % 50 or None, generate_text(n, n)) for n in range(300)]
    source_df = create_documents_df(spark, rows, "place long, doc_id long, text string")
    head_df = source_df.filter("place < 10").coalesce(1)
    tail_df = source_df.filter("place >= 10")
    source_df = head_df.union(
        tail_df.repartitionByRange(2, "place")
    ).sortWithinPartitions("place")
    source_df.write.option("parquet.block.size", 1024).parquet(str(tmp_path / "mix"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        docs_df = spark.read.parquet(str(tmp_path / "mix"))
        assert to_tuples(docs_df.select("place")) != [(n,) for n in range(300)]
        stored_df = token_store.write_and_checksum_tokens(docs_df, keep_order=True)
    assert_same_rows(
        stored_df.select("rank", "doc_id", "n_tokens"),
        [(n, doc_id, len(reference_token_ids(text)) + 1) for n, doc_id, text in rows],
    )


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    docs_df = spark.range(600, numPartitions=6).selectExpr(
        "1L as doc_id", "'again' as text"
    )
    stored_rows = token_store.write_and_checksum_tokens(docs_df).collect()
    assert max(Counter(row.shard for row in stored_rows).values()) <= 200
    assert sorted(row.start for row in stored_rows) == list(range(0, 1200, 2))


@pytest.mark.parametrize("rows, expected", [([], []), ([(7, None)], [(7, 0, 1)])])
def test_handles_too_few_documents_to_train_dictionary(spark, rows, expected):
    stored_df = token_store.write_and_checksum_tokens(create_documents_df(spark, rows))
    assert to_tuples(stored_df.select("doc_id", "start", "n_tokens")) == expected
