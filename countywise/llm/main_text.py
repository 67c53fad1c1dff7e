"""Extract the main text of web pages using a wrapper (page template) inferred per host."""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from countywise.llm.arrays import text_chunks
from countywise.llm.frames import read_corpus
from countywise.llm.html_tokens import (
    ARTICLE,
    CHROME,
    HEADER,
    HEADINGS,
    MAIN,
    TEXT,
    Element,
    PageParser,
)
from countywise.llm.wrappers import (
    FLOW_TAGS,
    Term,
    generalise,
    match_terms,
    prune,
    build_wrapper,
)
from countywise.operators.sizing import broadcast_if_small
from countywise.storage.scratch import materialize

# Minimum number of pages, all sharing a text block, before it is removed as template text.
TEMPLATE_PAGES = 8
_MERGE_GROUPS = 1024
_TERMS_IN_MEMORY = 100_000
_PRUNE_INTERVAL_PAGES = 16
_LINK_DENSITY_THRESHOLD = 0.7
_TEASER_CHARS = 500
_PARTIAL_WRAPPER_SCHEMA = "host string, first_page long, wrapper string"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page in the corpus, with boilerplate removed."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    host_pattern = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
    return F.coalesce(F.lower(F.regexp_extract(url, host_pattern, 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with ``n_pages``, the shared page ``pattern`` and ``wrapper``.

    Each task aligns its own pages, so only partial wrappers are shuffled. They are merged in two
    stages to avoid sending all the partial wrappers of a large host to a single task.
    """
    host_pages = pages.select(
        F.col("page_id").cast("long"), extract_host("url").alias("host"), "html"
    )
    partial = host_pages.mapInArrow(_build_page_wrappers, _PARTIAL_WRAPPER_SCHEMA)
    for keys in [
        ["host", F.pmod(F.xxhash64("first_page"), F.lit(_MERGE_GROUPS))],
        ["host"],
    ]:
        sorted_wrappers = partial.repartition(*keys).sortWithinPartitions(
            "host", "first_page"
        )
        partial = sorted_wrappers.mapInArrow(_merge_wrappers, _PARTIAL_WRAPPER_SCHEMA)

    @F.arrow_udf("string")
    def to_pattern(wrappers: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_wrapper(wrapper.as_py()).pattern() for wrapper in wrappers],
            pa.string(),
        )

    n_pages = F.get_json_object("wrapper", "$[3]").cast("long").alias("n_pages")
    return materialize(partial).select(
        "host", n_pages, to_pattern("wrapper").alias("pattern"), "wrapper"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Each page is matched against its host's wrapper. The article is the region whose slots hold the
    most non-link text on that host. Template text, link lists and elements marked up as menus, ads,
    forms or comments are removed. Text blocks are joined with a single space.

    Null or empty HTML yields empty text, and a page without a wrapper gets one built from that page
    alone. Pages without a host share one wrapper. Null ids and duplicate rows are preserved, and
    extra columns are ignored. Ties between regions go to the first. Pages are never truncated, and
    empty input returns no rows.
    """
    host_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    joined = host_pages.join(
        broadcast_if_small(wrappers.select("host", "wrapper")), "host", "left"
    )
    schema = host_pages.select("page_id", "url", F.col("html").alias("text")).schema
    texts = joined.drop("host").mapInArrow(_extract_batches, schema)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


class Profile(NamedTuple):
    """Content statistics for a term's subtree, averaged over the pages containing the term."""

    chars: float
    link_chars: float
    slot_chars: float
    has_headline: bool
    has_landmark: bool


class Part(NamedTuple):
    element: Element
    term: Term
    profile: Profile


class Extractor:
    """Extracts the main text from pages that share a wrapper."""

    def __init__(self, wrapper: Term):
        self._wrapper = wrapper
        self._profiles = {}
        self._has_constants = True
        root_profile = self._profile(wrapper)
        # If almost no text varies, the pages are duplicates, so treat constant text as content.
        if root_profile.slot_chars < 0.1 * (
            root_profile.chars - root_profile.link_chars
        ):
            self._profiles, self._has_constants = {}, False
            self._profile(wrapper)

    def main_text(self, page: Element) -> str:
        cache_size = len(self._profiles)
        root = Part(page, self._wrapper, self._profile(self._wrapper))
        article = self._article(root)
        blocks = list(self._blocks(article))
        # Evict the profiles of page-specific terms, which cannot be reused.
        while len(self._profiles) > cache_size:
            self._profiles.popitem()
        # A mostly constant article indicates near-duplicate pages, so keep all of its text.
        profiles = {part.term: part.profile for part in article}.values()
        if sum(2 * p.slot_chars - p.chars + p.link_chars for p in profiles) > 0:
            blocks = [block for block in blocks if not self._is_template(block)]
        return " ".join(block.element.text for block in blocks)

    def _article(self, part: Part) -> list[Part]:
        """Descend into the highest-scoring region while it still contains the whole article."""
        parts = self._parts(part)
        if part.element.role == ARTICLE:
            return parts
        if part.term is self._wrapper:
            parts = [p for p in parts if p.element.role != HEADER]
        best = max(filter(_is_region, parts), key=_content_score, default=None)
        if best is None:
            return parts
        best_indices = [i for i, p in enumerate(parts) if p.term is best.term]
        headlines = [
            i for i, p in enumerate(parts[: best_indices[0]]) if p.profile.has_headline
        ]
        if (
            best.profile.has_landmark
            or best.profile.has_headline
            and _holds_most_prose(best, parts)
        ):
            title = (
                [] if best.profile.has_headline else [parts[i] for i in headlines[-1:]]
            )
            return title + [p for i in best_indices for p in self._article(parts[i])]
        if not _holds_most_prose(best, parts):
            return parts[min(headlines, default=0) :]
        if headlines:
            trailing = [p for p in parts[best_indices[-1] + 1 :] if not _is_region(p)]
            return parts[headlines[0] : best_indices[-1] + 1] + trailing
        content_parts = [
            p
            for p in parts
            if p.term is best.term or not _is_region(p) and _content_score(p)
        ]
        return self._article(best) if len(content_parts) == 1 else content_parts

    def _blocks(self, parts: list[Part], in_header: bool = False) -> Iterator[Part]:
        """Yield the text blocks under ``parts``, keeping only headings from an article header."""
        for part in parts:
            tag, role = part.element.tag, part.element.role
            if tag == TEXT and not in_header:
                yield part
            elif tag != TEXT and not _is_link_list(part):
                is_header = in_header or role == HEADER and tag not in FLOW_TAGS
                yield from self._blocks(
                    self._parts(part), is_header and tag not in HEADINGS
                )

    def _parts(self, part: Part) -> list[Part]:
        """Return an element's children with their matching terms, excluding page chrome."""
        children, parts = part.element.children, []
        for element, term in zip(children, match_terms(part.term.children, children)):
            term = term or build_wrapper(element)
            if not self._is_chrome(term):
                parts.append(Part(element, term, self._profile(term)))
        return parts

    def _is_chrome(self, term: Term) -> bool:
        """Check for page chrome, exempting a form or sidebar-named div that wraps the article."""
        if term.role != CHROME:
            return False
        profile = self._profile(term)
        has_body = profile.has_landmark or profile.slot_chars > _TEASER_CHARS
        return not (term.tag in ("div", "form") and profile.has_headline and has_body)

    def _is_template(self, block: Part) -> bool:
        """Return whether a block is template text.

        The term must occur on at least half of the pages, because a rare term's constants may
        come from duplicate pages.
        """
        element, term, _ = block
        if not (term.constants and self._has_constants):
            return False
        is_common = term.pages >= max(TEMPLATE_PAGES, self._wrapper.pages / 2)
        return is_common and xxh64_hexdigest(element.text.encode()) in term.constants

    def _profile(self, term: Term) -> Profile:
        if term in self._profiles:
            return self._profiles[term]
        chars = term.chars / term.pages
        link_chars = term.link_chars / term.pages
        const_chars = (
            sum(term.constants.values())
            if self._has_constants and term.pages > 1
            else 0
        )
        slot_chars = max(chars - link_chars - const_chars, 0)
        headline = False
        landmark = False
        for child in term.children:
            if not self._is_chrome(child):
                stats = self._profile(child)
                weight = min(child.pages / term.pages, 1)
                # Repeated multi-field records, such as teasers and comments, are rarely content.
                is_record = (
                    child.repeated
                    and len(child.children) > 1
                    and child.tag in ("div", "li")
                )
                chars = chars + weight * stats.chars
                link_chars = link_chars + weight * stats.link_chars
                slot_chars += weight * stats.slot_chars / (4 if is_record else 1)
                headline = headline or stats.has_headline
                landmark = landmark or stats.has_landmark
        if term.tag == "h1":
            is_variable = any(
                t.pages == 1 or not t.constants for t in term.walk() if t.tag == TEXT
            )
            headline = is_variable or not self._has_constants
        landmark = landmark or term.role in (ARTICLE, MAIN)
        self._profiles[term] = Profile(
            chars, link_chars, slot_chars, headline, landmark
        )
        return self._profiles[term]


def _is_region(part: Part) -> bool:
    """Return whether a part can contain an article, rather than being a fragment of one."""
    if part.element.role == HEADER or part.element.tag == "h1":
        return False
    return (
        part.element.tag not in FLOW_TAGS
        or part.profile.has_headline
        or part.profile.has_landmark
    )


def _content_score(part: Part) -> float:
    """Score a part by its variable text, weighted 4x each for a headline and article/main tag."""
    profile = part.profile
    n_signals = profile.has_landmark + profile.has_headline
    return (profile.slot_chars + 100 * profile.has_landmark) * 4**n_signals


def _holds_most_prose(region: Part, parts: list[Part]) -> bool:
    """Return whether a region has at least as much variable text as its non-region siblings."""
    sibling_chars = {p.term: p.profile.slot_chars for p in parts if not _is_region(p)}
    return region.profile.slot_chars >= sum(sibling_chars.values())


def _is_link_list(part: Part) -> bool:
    element, _, profile = part
    can_be_list = (
        element.tag in ("ul", "ol")
        or element.tag not in FLOW_TAGS
        and not profile.has_headline
    )
    return can_be_list and profile.link_chars > _LINK_DENSITY_THRESHOLD * profile.chars


def _parse_wrapper(wrapper: str) -> Term:
    return Term.from_lists(json.loads(wrapper))


def _rows(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[tuple]:
    for batch in text_chunks(batches, text_column):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _build_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    pages = _rows(batches, "html")
    return _combine_by_host(
        (host, page_id, build_wrapper(parser.read(html)))
        for page_id, host, html in pages
    )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _combine_by_host(
        (host, page_id, _parse_wrapper(wrapper))
        for host, page_id, wrapper in _rows(batches, "wrapper")
    )


def _combine_by_host(
    samples: Iterable[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge samples into per-host wrappers, flushing whenever the buffer exceeds its limit.

    Flushes happen only at host boundaries, so input sorted by host yields one wrapper per host.
    """
    wrappers = {}
    first_pages = {}
    sizes = defaultdict(int)
    buffer_size = 0
    for host, host_samples in groupby(samples, key=itemgetter(0)):
        for _, page_id, sample in host_samples:
            if (wrapper := wrappers.setdefault(host, sample)) is not sample:
                generalise(wrapper, sample)
            first_pages.setdefault(host, page_id)
            if (
                wrapper is sample
                or sample.pages > 1
                or not wrapper.pages % _PRUNE_INTERVAL_PAGES
            ):
                size = prune(wrapper) + sum(
                    len(term.constants) for term in wrapper.walk()
                )
                buffer_size, sizes[host] = buffer_size + size - sizes[host], size
        if buffer_size > _TERMS_IN_MEMORY:
            yield _wrapper_batch(wrappers, first_pages)
            wrappers = {}
            first_pages = {}
            sizes = defaultdict(int)
            buffer_size = 0
    if wrappers:
        yield _wrapper_batch(wrappers, first_pages)


def _wrapper_batch(
    wrappers: dict[str, Term], first_pages: dict[str, int]
) -> pa.RecordBatch:
    for wrapper in wrappers.values():
        prune(wrapper)
    return pa.record_batch(
        {
            "host": list(wrappers),
            "first_page": pa.array(first_pages.values(), pa.int64()),
            "wrapper": [
                json.dumps(term.to_lists(), separators=(",", ":"))
                for term in wrappers.values()
            ],
        }
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    for batch in batches:
        extractors = {}
        for chunk in text_chunks([batch], "html"):
            texts = []
            for html, wrapper in zip(
                chunk["html"].to_pylist(), chunk["wrapper"].to_pylist()
            ):
                page = parser.read(html)
                if wrapper and wrapper not in extractors:
                    extractors[wrapper] = Extractor(_parse_wrapper(wrapper))
                extractor = (
                    extractors[wrapper] if wrapper else Extractor(build_wrapper(page))
                )
                texts.append(extractor.main_text(page))
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )
