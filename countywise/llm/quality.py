"""A document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, and labels exist only at the document level. Attention pooling
learns which passages determine the label, so a low-quality section is not averaged out by a long,
otherwise clean document.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.llm.arrays import (
    CHUNK_BYTES,
    segment_ids,
    chunk_slices,
    concat_ranges,
    text_bytes,
    text_chunks,
    text_sizes,
    to_offsets,
)
from countywise.llm.attention import AttentionModel, fit_attention
from countywise.llm.frames import hash_sample, read_corpus
from countywise.llm.words import Words, mix64, split_words
from countywise.storage.scratch import materialize

THRESHOLD = 0.3
FOLDS = 5
PASSAGE_BYTES = 256
SAMPLE_DOCUMENTS = 10_000
SAMPLE_PASSAGES = 200_000
TRAINING_STEPS = 1200

# Classes for the byte histogram features. Class 0 holds control characters.
_BYTE_CLASSES = [
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *[char.encode() for char in string.punctuation],
]
_CLASS_OF_BYTE = np.array(
    [
        sum(n * (byte in members) for n, members in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 4


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    scored = docs.select("doc_id", score_quality("text", model).alias("quality"))
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "quality.score",
        (F.col("quality.score") >= THRESHOLD).cast("int").alias("predicted"),
        "quality.n_passages",
        "quality.key_passage",
    )


def is_held_out(id_col: str) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return labels.select("doc_id", F.col("quality").alias("label"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
    steps: int = TRAINING_STEPS,
) -> AttentionModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Training uses a deterministic sample of at most ``sample_documents`` whole documents, with at
    most ``sample_passages`` passages in total. Other label values, null ids and extra columns are
    ignored. An id with multiple labels counts once, with its mean label. If there are no labels or
    either table is empty, the model scores every text 0.5.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        hash_sample(valid_labels, F.col("doc_id"), sample_documents)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        sampled_labels, "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    bags = materialize(
        texts.mapInArrow(
            _build_feature_bags, "doc_id long, label double, size long, bag binary"
        )
    )

    sizes = bags.select("doc_id", "size").orderBy(F.xxhash64("doc_id")).toArrow()
    sizes = sizes.filter(sizes["size"].to_numpy() <= sample_passages)
    within_budget = sizes.filter(np.cumsum(sizes["size"].to_numpy()) <= sample_passages)
    within_budget = F.broadcast(
        docs.sparkSession.createDataFrame(within_budget.select(["doc_id"]))
    )
    sample = bags.join(within_budget, "doc_id").toArrow().sort_by("doc_id")
    instances = (
        text_bytes(sample["bag"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, NUM_FEATURES)
    )
    targets = sample["label"].to_numpy().astype(np.float32)
    return fit_attention(instances, sample["size"].to_numpy(), targets, steps)


def score_quality(text: Column | str, model: AttentionModel) -> Column:
    """Return a struct of ``score`` (0 to 1), ``n_passages`` and ``key_passage``.

    ``key_passage`` is the index of the passage with the highest attention weight. Texts are never
    truncated, and a null or empty text counts as one empty passage. The score depends only on the
    text, so identical texts get the same score regardless of other columns.
    """

    @F.arrow_udf("score double, n_passages long, key_passage long")
    def quality(texts: pa.Array) -> pa.Array:
        chunks = [
            _score_texts(texts[rows], model)
            for rows in chunk_slices(text_sizes(texts), CHUNK_BYTES)
        ]
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter and projection
    # that uses its result.
    return quality.asNondeterministic()(text)


def filter_quality_documents(
    docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows whose ``text`` scores at least ``threshold``, unchanged, including duplicates."""
    return docs.filter(score_quality("text", model)["score"] >= threshold)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of up to ``PASSAGE_BYTES``. The features are the
    relative frequencies of byte classes, word lengths and word hash buckets, the rates of
    consecutive duplicate words and of trigrams that recur in the text, and the passage and text
    lengths.
    """
    words = split_words(texts)
    lengths = text_sizes(texts).astype(np.int64)
    n_passages = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    text_idx = segment_ids(n_passages)
    passage_idx = concat_ranges(np.zeros_like(n_passages), n_passages)
    starts = (
        to_offsets(lengths)[text_idx]
        + passage_idx * lengths[text_idx] // n_passages[text_idx]
    )
    bounds = np.append(starts, len(words.data))
    n_bytes = np.diff(bounds)
    n_words = np.diff(np.searchsorted(words.starts, bounds))
    hashes = words.hashes()
    columns = [
        _sqrt_frequencies(_CLASS_OF_BYTE[words.data], n_bytes, len(_BYTE_CLASSES) + 1),
        _sqrt_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            n_words,
            _WORD_LENGTHS,
        ),
        _sqrt_frequencies(
            hashes.view(np.int64) & (_WORD_BUCKETS - 1), n_words, _WORD_BUCKETS
        )
        / 4,
        _sqrt_frequencies(_starts_recurring_trigram(words, hashes), n_words, 2)[:, 1:],
        _sqrt_frequencies(_repeats_previous_word(words, hashes), n_words, 2)[:, 1:] ** 2
        / 2,
        np.log1p(n_bytes)[:, None] / 4,
        np.log(n_passages)[text_idx, None] / 8,
    ]
    return np.hstack(columns, dtype=np.float32), n_passages


def _sqrt_frequencies(
    bin_ids: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return scaled square roots of per-passage bin frequencies, which upweights rare symbols."""
    flat_idx = np.repeat(np.arange(len(counts)) * n_bins, counts) + bin_ids
    histogram = np.bincount(flat_idx, minlength=len(counts) * n_bins).reshape(
        -1, n_bins
    )
    return 4 * np.sqrt(histogram / np.maximum(counts, 1)[:, None], dtype=np.float32)


def _starts_recurring_trigram(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.gram_starts(3)
    keys = segment_ids(words.counts)[starts].view(np.uint64)
    for offset in range(3):
        keys = mix64(keys + hashes[starts + offset])
    _, trigram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_recurring = np.zeros(len(hashes), np.int64)
    is_recurring[starts] = counts[trigram_ids] > 1
    return is_recurring


def _repeats_previous_word(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.gram_starts(2)
    is_repeat = np.zeros(len(hashes), np.int64)
    is_repeat[starts + 1] = hashes[starts] == hashes[starts + 1]
    return is_repeat


def _build_feature_bags(batches):
    for batch in text_chunks(batches):
        features, sizes = passage_features(batch["text"])
        bags = [
            bag.tobytes()
            for bag in np.split(features.astype(np.float16), np.cumsum(sizes)[:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "size": sizes,
                "bag": bags,
            }
        )


def _score_texts(texts: pa.Array, model: AttentionModel) -> pa.StructArray:
    features, sizes = passage_features(texts)
    result = model.forward(features, sizes)
    bag_starts = to_offsets(sizes)[:-1]
    key_passages = (
        np.lexsort((-result.attention, segment_ids(sizes)))[bag_starts] - bag_starts
    )
    fields = {
        "score": result.scores.astype(float),
        "n_passages": sizes,
        "key_passage": key_passages,
    }
    return pa.record_batch(fields).to_struct_array()
