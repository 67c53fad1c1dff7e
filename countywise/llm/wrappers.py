"""Wrapper induction using union-free regular expressions (Crescenzi et al., 2001).

A wrapper describes the pages of a host. It is built from one page and aligned with each further
page. A tag mismatch adds a repeated group if earlier terms match, and an optional one otherwise.
A text mismatch adds a slot. Wrappers merge the same way, so a host's pages can be partitioned
across tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, fields

from xxhash import xxh64_hexdigest

from countywise.llm.html_tokens import TEXT, Element

MAX_TERMS = 1000
# Tags that make up body text and can appear in any order.
FLOW_TAGS = frozenset(
    [
        TEXT,
        *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure table tr td th".split(),
    ]
)


@dataclass(slots=True, eq=False)
class Term:
    """An element or text node of a wrapper, with totals over the pages that contain it."""

    tag: str
    label: str
    role: str | None
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    # Digest -> length of the texts common to all pages at this node. Other text makes it a slot.
    constants: dict[str, int] = field(default_factory=dict)
    optional: bool = False
    repeated: bool = False
    # Whether this term is in the same repeated group as its previous sibling.
    grouped: bool = False
    children: list["Term"] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def to_lists(self) -> list:
        values = [getattr(self, term_field.name) for term_field in fields(self)[:-1]]
        return [*values, [child.to_lists() for child in self.children]]

    @classmethod
    def from_lists(cls, serialized: list) -> "Term":
        return cls(*serialized[:-1], list(map(cls.from_lists, serialized[-1])))

    def pattern(self) -> str:
        """Render the expression as a string, such as ``<ul>(<li>#slot</li>)+</ul>``."""
        if self.tag == TEXT:
            body = (
                "#constant"
                if self.chars == self.pages * sum(self.constants.values())
                else "#slot"
            )
        else:
            groups = []
            for child in self.children:
                groups += [] if child.grouped else [[]]
                groups[-1].append(child.pattern())
            inner = "".join(
                group[0] if len(group) == 1 else f"({''.join(group)})+"
                for group in groups
            )
            body = f"<{self.label}>{inner}</{self.tag}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def build_wrapper(element: Element) -> Term:
    """Build a single page's wrapper by aligning its elements with earlier ones on the page."""
    term = Term(element.tag, element.label, element.role)
    _add_occurrence(term, element, is_first=True)
    return term


def generalise(wrapper: Term, other: Term) -> None:
    """Merge ``other`` into ``wrapper`` in place, reusing terms of ``other`` without copying."""
    wrapper.pages += other.pages
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if wrapper.constants:
        wrapper.constants = dict(wrapper.constants.items() & other.constants.items())
    terms, previous = wrapper.children, None
    for term, node, is_new in _align_terms(terms, other.children, lambda node: node):
        if is_new:
            term.optional = True
        else:
            term.optional |= node.optional
            term.repeated |= node.repeated
            generalise(term, node)
        if node.grouped and previous:
            _repeat(terms, *sorted([terms.index(previous), terms.index(term)]))
        previous = term


def prune(wrapper: Term) -> int:
    """Drop the least frequent terms of an oversized wrapper and return the remaining term count.

    Pruning loses no text: page content with no matching term is classified independently.
    """
    terms = sorted(wrapper.walk(), key=lambda term: -term.pages)
    if len(terms) > MAX_TERMS:
        terms = terms[: MAX_TERMS * 3 // 4]
        retained_terms = set(terms)
        for term in retained_terms | {wrapper}:
            term.children = [
                child for child in term.children if child in retained_terms
            ]
            for first_child in term.children[:1]:
                first_child.grouped = False
    return len(terms)


def match_terms(
    terms: Sequence[Term], elements: Sequence[Element]
) -> Iterator[Term | None]:
    """Yield the matching term for each sibling element, or None if there is no match."""
    cursor = 0
    for element, next_element in zip(elements, [*elements[1:], None]):
        index = _find_term_index(terms, cursor, element, next_element)
        cursor = cursor if index is None else index + 1
        yield None if index is None else terms[index]


def _add_occurrence(term: Term, element: Element, is_first: bool) -> None:
    if element.tag == TEXT:
        term.chars += len(element.text)
        term.link_chars += element.link_chars
        term.constants[xxh64_hexdigest(element.text.encode())] = len(element.text)
        return
    aligned = _align_terms(
        term.children,
        element.children,
        lambda node: Term(node.tag, node.label, node.role),
    )
    for child_term, child_element, is_new in aligned:
        child_term.optional |= is_new and not is_first
        _add_occurrence(child_term, child_element, is_new)


def _align_terms(
    terms: list[Term], nodes: Sequence, make_term
) -> Iterator[tuple[Term, object, bool]]:
    """Update ``terms`` in place to match ``nodes``, yielding ``(term, node, is_new)`` per node."""
    cursor = 0
    for node, next_node in zip(nodes, [*nodes[1:], None]):
        index = _find_term_index(terms, cursor, node, next_node)
        if is_new := index is None:
            index = cursor
            terms.insert(index, make_term(node))
            if terms[index + 1 :]:
                terms[index].optional = True
                terms[index].grouped |= terms[index + 1].grouped
        elif index < cursor:
            _repeat(terms, index, cursor - 1)
        for skipped in terms[cursor:index]:
            skipped.optional = True
        cursor = index + 1
        yield terms[index], node, is_new
    for skipped in terms[cursor:]:
        skipped.optional = True


def _find_term_index(terms: Sequence[Term], cursor: int, node, next_node) -> int | None:
    """Return the index of the term matching ``node``, or None.

    Try ``cursor`` first, then search backward for a repetition, then forward past optional terms.
    """
    if cursor < len(terms) and _term_matches(terms[cursor], node):
        return cursor
    is_flow = node.tag in FLOW_TAGS
    for index in range(cursor - 1, -1, -1):
        if _term_matches(terms[index], node):
            if (
                is_flow
                or index == cursor - 1
                or _term_matches(terms[index + 1], next_node)
            ):
                return index
    for index in range(cursor + 1, len(terms)):
        if not is_flow and _term_matches(terms[index - 1], next_node):
            break
        if _term_matches(terms[index], node):
            return index
    return None


def _term_matches(term: Term, node) -> bool:
    """Match on label and role. For divs without a class, also compare the leading children."""
    if node is None or term.label != node.label or term.role != node.role:
        return False
    if term.label != "div" or not (term.children and node.children):
        return True
    return any(child.label == node.children[0].label for child in term.children[:2])


def _repeat(terms: list[Term], first: int, last: int) -> None:
    if first == last:
        terms[first].repeated = True
        return
    start, end = first, last + 1
    while terms[start].grouped:
        start -= 1
    while end < len(terms) and terms[end].grouped:
        end += 1
    # Merge overlapping groups, making their terms optional so either group still matches alone.
    overlaps = (start, end) != (first, last + 1) or len(
        {t.grouped for t in terms[start + 1 : end]}
    ) > 1
    for term in terms[start:end]:
        term.grouped = term is not terms[start]
        term.optional |= overlaps
