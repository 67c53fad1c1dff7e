"""Detect license notices using dictionary compression against known templates.

A text block compresses much better with a zstandard dictionary containing the same wording than
with any other, which ranks all templates in time linear in the block size. However, a single word
can change the license while barely affecting compression, so the top candidates are verified with
a word-level diff.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from countywise.llm.arrays import interval_mask, concat_ranges, run_starts, text_chunks
from countywise.llm.frames import get_worker_cached, read_corpus, broadcast_value
from countywise.llm.license_notices import NEGATIONS, NOTICES, QUALIFIERS
from countywise.llm.words import HashIndex, RollingHash, split_normalized_words

MIN_SIMILARITY = 0.8
# Treat savings within this margin as tied, since a match split by the compressor costs a few bytes.
_TIE_BYTES = 8
_CUE_WORD_BYTES = 5
_CONTEXT_WORDS = 5
_MAX_INSERTION_WORDS = 6
_FINDINGS_SCHEMA = (
    "array<struct<license: string, first_word: long, n_words: long, saved_bytes: long,"
    " similarity: double, missing: array<string>, added: array<string>>>"
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with supporting evidence."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses`` and ``findings`` in text order.

    ``notices`` contains ``(license, template)`` pairs. Matching ignores case, punctuation and line
    breaks. Each finding includes the ``license``, its word span, the compression ``saved_bytes``,
    the ``similarity`` score, and the words ``missing`` from or ``added`` to the template. A match
    is rejected if those words change a number, name or condition, or if it directly follows a
    negation.

    Null and empty texts have no findings. Null ids are preserved, duplicate rows are scanned
    independently, and other columns are ignored. If templates match and compress equally well, the
    first listed is used. Texts are never truncated, and empty input produces an empty result.
    """
    notices_broadcast = broadcast_value(docs.sparkSession, list(notices))
    scan = partial(
        _scan_batches,
        notices_broadcast,
        min_similarity,
        to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA)),
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    findings_df = texts.mapInArrow(scan, f"doc_id long, findings {_FINDINGS_SCHEMA}")
    licenses = F.array_sort(F.array_distinct("findings.license")).alias("licenses")
    return findings_df.select("doc_id", licenses, "findings")


@dataclass(frozen=True)
class Finding:
    license: str
    first_word: int
    n_words: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


class Catalogue:
    """License templates, each with a compressor that uses its text as a raw dictionary."""

    def __init__(self, min_similarity: float, notices: Sequence[tuple[str, str]]):
        self.min_similarity = min_similarity
        self.licenses = [license_id for license_id, _ in notices]
        words = split_normalized_words(
            pa.array([text for _, text in notices], pa.string())
        )
        normalized_texts = words.joined(
            np.arange(len(words.starts)), words.counts
        ).to_pylist()
        self.templates = [text.split(" ") for text in normalized_texts]
        self._cue_words = {
            word
            for word in " ".join(normalized_texts).split()
            if len(word) >= _CUE_WORD_BYTES
        }
        self._plain, *self._primed = map(_build_compressor, ["", *normalized_texts])

        # Cues are template bigrams with at least one long word, which excludes very common bigrams.
        bigrams = words.gram_starts(2)
        is_long = words.ends - words.starts >= _CUE_WORD_BYTES
        bigrams = bigrams[is_long[bigrams] | is_long[bigrams + 1]]
        self.cues = HashIndex(RollingHash(words.hashes()).of(bigrams, 2))
        license_id_words = " ".join(self.licenses).lower().replace("-", " ").split()
        self._decisive = NEGATIONS | QUALIFIERS | set(license_id_words)

    def savings(self, block: list[str]) -> np.ndarray:
        """Return the bytes saved by compressing the block with each template's dictionary."""
        data = _pad_words(" ".join(block))
        sizes = np.array(
            [len(compressor.compress(data)) for compressor in self._primed]
        )
        return len(self._plain.compress(data)) - sizes

    def findings(self, block: list[str], word_offset: int) -> list[Finding]:
        """Find the best matching notice in a block, then search the remaining text on each side."""
        max_span = max(map(len, self.templates), default=0) + _MAX_INSERTION_WORDS
        matches, pending_ranges = [], [(0, len(block))]
        while pending_ranges:
            start, end = pending_ranges.pop()
            # Scan long blocks in overlapping windows large enough to contain any notice.
            window_end = min(end, start + 2 * max_span)
            if best := self._best(block[start:window_end], word_offset + start):
                matches.append(best)
                match_start = best.first_word - word_offset
                pending_ranges += [
                    (start, match_start),
                    (match_start + best.n_words, end),
                ]
            elif window_end < end:
                pending_ranges.append((start + max_span, end))
        return sorted(matches, key=lambda finding: finding.first_word)

    def _best(self, block: list[str], word_offset: int) -> Finding | None:
        """Return the valid match that saves the most bytes, breaking near-ties by similarity."""
        if self._cue_words.isdisjoint(block):
            return None
        savings, matches = self.savings(block), []
        for template_idx in np.argsort(-savings, kind="stable").tolist():
            saved_bytes = int(savings[template_idx])
            if (
                saved_bytes <= 0
                or matches
                and saved_bytes < matches[0].saved_bytes - _TIE_BYTES
            ):
                break
            template = self.templates[template_idx]
            start, end, missing, added = wording_differences(template, block)
            similarity = (
                2 * (len(template) - len(missing)) / (len(template) + end - start)
            )
            alters_terms = any(
                word in self._decisive or word.isdigit() for word in missing + added
            )
            is_negated = not NEGATIONS.isdisjoint(block[:start][-1 - len(missing) :])
            if (
                similarity >= self.min_similarity
                and not alters_terms
                and not is_negated
            ):
                evidence = (
                    word_offset + start,
                    end - start,
                    saved_bytes,
                    similarity,
                    missing,
                    added,
                )
                matches.append(Finding(self.licenses[template_idx], *evidence))
        return max(
            matches,
            key=lambda finding: (finding.similarity, finding.n_words),
            default=None,
        )


def wording_differences(
    template: list[str], block: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Align a template with a block and return ``(start, end, missing_words, added_words)``."""
    matcher = SequenceMatcher(None, template, block, autojunk=False)
    anchor = matcher.find_longest_match()
    if not anchor.size:
        return 0, 0, template, []
    matches = [
        match
        for match in matcher.get_matching_blocks()[:-1]
        if abs((match.b - match.a) - (anchor.b - anchor.a)) <= _MAX_INSERTION_WORDS
    ]
    start = matches[0].b
    end = matches[-1].b + matches[-1].size
    matched_in_template = {
        match.a + offset for match in matches for offset in range(match.size)
    }
    matched_in_block = {
        match.b + offset for match in matches for offset in range(match.size)
    }
    missing = [
        word for idx, word in enumerate(template) if idx not in matched_in_template
    ]
    return (
        start,
        end,
        missing,
        [block[idx] for idx in range(start, end) if idx not in matched_in_block],
    )


def _pad_words(text: str) -> bytes:
    """Encode and pad text, since zstandard skips matches near the end of a dictionary or block."""
    return f" {text} ".encode() + bytes(range(1, 9))


def _build_compressor(wording: str) -> zstandard.ZstdCompressor:
    """Build a compressor that leaves literals uncompressed, so savings come only from matches."""
    dictionary = zstandard.ZstdCompressionDict(
        _pad_words(wording), zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        window_log=12,
        hash_log=11,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _scan_batches(
    shared: Broadcast,
    min_similarity: float,
    kind: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan the context windows around cues for notices, merging adjacent or overlapping windows."""
    catalogue = get_worker_cached(shared, partial(Catalogue, min_similarity))
    for batch in text_chunks(batches):
        words = split_normalized_words(batch["text"])
        bigrams = words.gram_starts(2)
        cues = bigrams[
            catalogue.cues.find(RollingHash(words.hashes()).of(bigrams, 2))[0]
        ]
        rows = words.text_of(cues)
        starts = np.maximum(cues - _CONTEXT_WORDS, words.offsets[rows])
        ends = np.minimum(cues + 2 + _CONTEXT_WORDS, words.offsets[rows + 1])
        positions = np.flatnonzero(interval_mask(starts, ends, len(words.starts)))
        block_offsets = run_starts(
            words.text_of(positions), positions - np.arange(len(positions))
        )
        starts = positions[block_offsets]
        sizes = np.diff(block_offsets, append=len(positions))
        blocks = words.joined(concat_ranges(starts, sizes), sizes).to_pylist()
        rows = words.text_of(starts)
        findings = [[] for _ in range(len(batch))]
        for block, row, word_offset in zip(
            blocks, rows.tolist(), (starts - words.offsets[rows]).tolist()
        ):
            findings[row] += map(
                vars, catalogue.findings(block.split(" "), word_offset)
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "findings": pa.array(findings, kind)}
        )
