"""Slow, pure-Python reference parsers for the input formats that share no code with the library."""

import json
import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support import read_rows

USA_HEADERS = (
    "State or territory State or territory",
    "Census population[8][a] July 1, 2023 (est.)",
)
BRASIL_HEADERS = ("Unidade federativa", "População (Estimativa 2024)[2]")
MESSAGE_TYPES = {
    "fips_county": [int],
    "county_name": [str],
    "cases_asd": [int],
    "pop": [int],
    "prevalence_asd": [int, float],
    "prevalence_asd_ci": [str],
    "map_category": [str],
}


def strict_json(text: str | None):
    """Parse ``text`` as strict JSON, returning None if it is missing or invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def parse_message(value: bytes | None, lenient: bool = False) -> dict | None:
    """Return the seven fields of a message, or None if it is corrupt."""
    try:
        document = strict_json(value and value.decode())
    except UnicodeDecodeError:
        document = strict_json(value.decode("latin-1")) if lenient else None
    if not isinstance(document, dict):
        return None
    record = {}
    for name, types in MESSAGE_TYPES.items():
        field = document.get(name)
        if lenient and types == [int] and re.fullmatch("-?[0-9]{1,18}", str(field)):
            field = int(field)
        if field is not None and type(field) not in types:
            return None
        if field is not None and types == [int] and not -(2**63) <= field < 2**63:
            return None
        record[name] = None if field is None else types[-1](field)
    return record


def parse_feed_objects(payload: dict) -> list[dict]:
    objects = strict_json(payload["body"]) if payload["status_code"] == 200 else None
    is_array = isinstance(objects, list)
    return (
        objects if is_array and all(isinstance(item, dict) for item in objects) else []
    )


class _TreeBuilder(HTMLParser):
    PARENTS = {
        **dict.fromkeys(["td", "th"], {"tr"}),
        "tr": {"table", "thead", "tbody", "tfoot"},
        **dict.fromkeys(["thead", "tbody", "tfoot"], {"table"}),
    }

    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        while tag in self.PARENTS and self.open[-1].tag not in self.PARENTS[tag]:
            self.open.pop()
        element = Element(tag, {name: value or "" for name, value in attrs})
        if tag != "style" and "display:none" not in element.get("style", "").replace(
            " ", ""
        ):
            self.open[-1].append(element)
        if tag not in ("br", "meta", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data


def _extract_text(element: Element) -> str:
    return (
        " "
        if element.tag == "br"
        else (element.text or "") + "".join(map(_extract_text, element))
    )


def parse_table_grid(page: str | None) -> list[tuple[str, list]]:
    """Parse a page into a full element tree and return each table row's section and cell texts."""
    builder = _TreeBuilder()
    builder.feed(page or "")
    builder.close()
    tables = [
        t
        for t in builder.open[0].iter("table")
        if "wikitable" in t.get("class", "").split()
    ]
    if not tables:
        return []

    def find_rows(*tags):
        children = [child for child in tables[0] if child.tag in tags]
        rows = [
            tr
            for child in children
            for tr in ([child] if child.tag == "tr" else child.findall("tr"))
        ]
        return [[cell for cell in row if cell.tag in ("td", "th")] for row in rows]

    sections = {"header": find_rows("thead"), "body": find_rows("tbody", "tr")}
    if tables[0].find("thead") is None:
        while sections["body"] and all(
            cell.tag == "th" for cell in sections["body"][0]
        ):
            sections["header"].append(sections["body"].pop(0))
    sections["footer"] = find_rows("tfoot")

    cell_texts = {}
    for section, rows in sections.items():
        for start_row, cells in enumerate(rows):
            for cell in cells:
                start_col = next(
                    x for x in range(10**6) if (section, start_row, x) not in cell_texts
                )
                for y in range(start_row, start_row + int(cell.get("rowspan", 1))):
                    for x in range(start_col, start_col + int(cell.get("colspan", 1))):
                        assert (section, y, x) not in cell_texts
                        cell_texts[section, y, x] = (
                            " ".join(_extract_text(cell).split()) or None
                        )
    width = max((x + 1 for _, _, x in cell_texts), default=0)
    return [
        (section, [cell_texts.get((section, y, x)) for x in range(width)])
        for section, rows in sections.items()
        for y in range(len(rows))
    ]


def parsed_pages(data_dir: str) -> list[dict]:
    """Return pages in fetch order, each with its ``grid``, column ``names`` and data ``rows``."""
    pages = read_rows(data_dir, "population_pages")
    for page in pages:
        page["grid"] = grid = parse_table_grid(page["html"])
        header = [texts for section, texts in grid if section == "header"]
        width = len(grid[0][1]) if grid else 0
        page["levels"] = len(header)
        page["names"] = [
            " ".join(row[x] for row in header if row[x]) or None for x in range(width)
        ]
        page["rows"] = [texts for section, texts in grid if section != "header"]
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))


def extract_population_rows(page: dict, country: str) -> list[tuple]:
    """Return (row number, name, population) tuples if the page is valid for ``country``."""
    headers = USA_HEADERS if country == "usa" else BRASIL_HEADERS
    if page["country"] != country or not set(headers) <= set(page["names"]):
        return []
    name_idx, pop_idx = map(page["names"].index, headers)
    return [
        (
            row_no,
            row[name_idx],
            parse_whole_number(row[pop_idx], ",") if country == "usa" else row[pop_idx],
        )
        for row_no, row in enumerate(page["rows"], start=1)
    ]


def parse_whole_number(text: str | None, ignore_pattern: str) -> int | None:
    digits = re.sub(ignore_pattern, "", text or "")
    return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None
