"""Parse HTML into properly nested block elements and text nodes."""

import re
from html import unescape

TEXT = "#text"
CHROME = "chrome"
HEADER = "header"
ARTICLE = "article"
MAIN = "main"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTES}.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAKS = {"br", "hr", "html", "head", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Maps tag names and ARIA roles to element roles.
_ROLES = {
    **dict.fromkeys(
        "nav aside footer form menu dialog button select template svg audio video canvas object"
        " navigation banner contentinfo complementary search alert alertdialog".split(),
        CHROME,
    ),
    "header": HEADER,
    "article": ARTICLE,
    "main": MAIN,
}
# Class and id keywords that indicate boilerplate around an article.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo".split()
)
_CHROME_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup related replies share sidebar"
    " signup social subscribe toolbar widget".split()
)
# Classes that encode a state, topic or item id rather than the element's purpose.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?:has|with|no|is|tag|category)[-_]|.*[-_]\d{3,}$|(?:odd|even|active)$"
)
_TAG_CACHE_SIZE = 10_000


class Element:
    """A block element, or a text node between block tags when ``tag`` is ``TEXT``."""

    __slots__ = ("tag", "label", "role", "children", "text", "link_chars")

    def __init__(
        self,
        tag: str,
        label: str,
        role: str | None,
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.label = label
        self.role = role
        self.children = []
        self.text, self.link_chars = text, link_chars


class PageParser:
    """A lenient single-pass HTML parser. Elements deeper than ``max_depth`` add only their text."""

    def __init__(self, max_depth: int = 100):
        self._max_depth, self._tags = max_depth, {}

    def read(self, html: str | None) -> Element:
        parts = _TOKEN.split(html or "")
        stack = [Element("page", "page", None)]
        texts = [parts[0]]
        link_chars = 0
        in_link = False
        for markup, text in zip(parts[2::3], parts[3::3]):
            if markup:
                is_end, tag, label, role = self._tags.get(markup) or self._described(
                    markup
                )
                if tag == "a":
                    in_link = not is_end and "href" in markup.lower()
                if tag in _BREAKS:
                    texts.append(" ")
                elif label or is_end and tag == stack[-1].tag:
                    if texts:
                        _add_text(stack[-1], texts, link_chars)
                        texts, link_chars = [], 0
                    if is_end:
                        in_link = False
                        _close_tag(stack, tag)
                    else:
                        self._start(stack, Element(tag, label, role))
            if text:
                texts.append(text)
                link_chars += len(text) if in_link else 0
        _add_text(stack[-1], texts, link_chars)
        return stack[0]

    def _start(self, stack: list[Element], element: Element) -> None:
        if element.tag not in _INLINE and element.tag not in (
            "button",
            "select",
            "svg",
        ):
            tags_to_close = _IMPLIED_END_TAGS.get(element.tag, ())
            while stack[-1].tag == "p" or stack[-1].tag in tags_to_close:
                stack.pop()
        if len(stack) <= self._max_depth:
            stack[-1].children.append(element)
            stack.append(element)

    def _described(self, markup: str) -> tuple[bool, str, str | None, str | None]:
        """Parse a tag into ``(is_end, tag, label, role)``. The label is None for inline tags."""
        is_end, tag, attr_text = re.match(
            r"(/?)([^\s/]*)(.*)", markup.lower(), re.DOTALL
        ).groups()
        attrs = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attr_text)}
        classes = [
            name
            for name in attrs.get("class", "").split()
            if not _IGNORED_CLASS_PATTERN.match(name)
        ]
        ids = (
            re.sub(r"[-_]\d+$", "", attrs.get("id", "")).split()
            if tag not in HEADINGS
            else []
        )
        keywords = set(re.findall("[a-z0-9]+", " ".join(classes + ids)))
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        role = _ROLES.get(attrs.get("role")) or _ROLES.get(tag)
        if not role and "header" in keywords:
            role = HEADER
        if is_hidden or keywords & (_ADVERT_WORDS if tag in _INLINE else _CHROME_WORDS):
            role = CHROME
        is_empty = tag in _VOID_TAGS or tag == "svg" and attr_text.endswith("/")
        is_inline = is_empty or tag in _INLINE and role != CHROME
        label = None if is_inline else ".".join([tag, *(classes or ids)])
        if len(self._tags) > _TAG_CACHE_SIZE:
            self._tags.clear()
        tag_info = bool(is_end), tag, label, role
        if len(markup) < 200:
            self._tags[markup] = tag_info
        return tag_info


def _close_tag(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return


def _add_text(parent: Element, texts: list[str], link_chars: int) -> None:
    text = "".join(map(unescape, texts)).strip()
    # isprintable() is False for all whitespace except the ASCII space.
    if "  " in text or not text.isprintable():
        text = " ".join(text.split())
    if text:
        parent.children.append(
            Element(TEXT, TEXT, None, text, min(link_chars, len(text)))
        )
