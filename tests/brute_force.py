"""Slow reference implementations, using Python's standard library, of logic that SQL cannot express."""

import csv
import io
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np

from tests.support import read_input_rows
from wagelens.functions.skills import INDICATORS
from wagelens.functions.text import MISSING_TOKENS


@dataclass
class Element:
    tag: str
    attributes: dict
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    def descendants(self, tag: str, test_id: str | None = None) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and test_id in (
                    None,
                    child.attributes.get("data-testid"),
                ):
                    yield child
                yield from child.descendants(tag, test_id)

    def in_title(self) -> bool:
        is_title = (self.tag, self.attributes.get("data-testid")) == (
            "h2",
            "searchSerpJobTitle",
        )
        return is_title or (self.parent is not None and self.parent.in_title())

    def text(self) -> str:
        return "".join(c.text() if isinstance(c, Element) else c for c in self.children)


class TreeBuilder(HTMLParser):
    def __init__(self, page: str) -> None:
        super().__init__()
        self.root = self.current = Element("", {})
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        self.current.children.append(element)
        if tag not in ("br", "img", "input", "meta", "hr", "link"):
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse_page_cards(page: str | None) -> list[dict]:
    """Extract the fields present in each job card of an HTML page."""
    root = TreeBuilder(page or "").root
    jobs = list(root.descendants("div", "searchSerpJob"))
    items = [
        li
        for li in root.descendants("li")
        if "css-0" in li.attributes.get("class", "").split()
    ]
    cards = []
    for card in (items or jobs) if jobs else []:
        candidates = {
            "title": (a for a in card.descendants("a") if a.in_title()),
            "company": card.descendants("span", "companyName"),
            "location": card.descendants("span", "searchSerpJobLocation"),
            "salary": card.descendants("p", "searchSerpJobSalaryConfirmed"),
            "posted_date": card.descendants("p", "searchSerpJobDateStamp"),
            "summary": card.descendants("p", "searchSerpJobSnippet"),
        }
        matches = {
            name: element
            for name, elements in candidates.items()
            if (element := next(elements, None))
        }
        fields = {name: element.text().strip() for name, element in matches.items()}
        if "title" in matches:
            fields["url"] = matches["title"].attributes.get("href", "")
        if job_key_divs := [
            div for div in card.descendants("div") if "data-jobkey" in div.attributes
        ]:
            fields["job_id"] = job_key_divs[0].attributes["data-jobkey"]
        cards.append(fields)
    return cards


def parse_page_postings(page: str | None) -> tuple[str, list[dict]]:
    """Return a page's parse outcome and postings, each with the ``text`` used for skill tagging."""
    postings = []
    for card in parse_page_cards(page):
        field_names = (
            "title",
            "company",
            "location",
            "salary",
            "url",
            "posted_date",
            "job_id",
            "summary",
        )
        posting = {name: card.get(name, "N/A") for name in field_names}
        posting["url"] = re.sub("^/", "https://board.example/", posting["url"]) or "N/A"
        postings.append({**posting, "text": f"{posting['title']} {posting['summary']}"})
    return "ok" if postings else "no_cards", postings


def parse_response_postings(
    status: int | None, body: str | None
) -> tuple[str, list[dict]]:
    """Return an API response's parse outcome and postings, each with the ``text`` used for skill tagging."""
    if status != 200:
        return "bad_status", []
    try:
        result = _get_nested(json.loads(body or ""), "SearchResult")
    except ValueError:
        return "bad_json", []
    if not isinstance(result, dict):
        return "no_result", []
    items = [
        (n, item)
        for n, item in enumerate(result.get("SearchResultItems") or [], 1)
        if item is not None
    ]
    return "ok", [
        _parse_item(_get_nested(item, "MatchedObjectDescriptor")) | {"item_no": n}
        for n, item in items
    ]


def load_payloads(data_dir: str) -> list[dict]:
    """Load deduplicated payloads with their ``outcome`` and ``postings``: pages, then API responses, by id."""
    pages = {row["page_id"]: row for row in read_input_rows(data_dir, "html_pages")}
    responses = {
        row["response_id"]: row for row in read_input_rows(data_dir, "api_responses")
    }
    parsed = [
        ("board", key, row, parse_page_postings(row["html"]))
        for key, row in sorted(pages.items())
    ]
    parsed += [
        ("api", key, row, parse_response_postings(row["status_code"], row["body"]))
        for key, row in sorted(responses.items())
    ]
    return [
        {
            "source": source,
            "payload_id": key,
            **row,
            "outcome": outcome,
            "postings": postings,
        }
        for source, key, row, (outcome, postings) in parsed
    ]


def ingest_postings(data_dir: str) -> list[dict]:
    """Return all postings, tagged with skills and assigned ids in payload order."""
    terms = {row["term"] for row in read_input_rows(data_dir, "skill_terms")}
    postings = []
    for payload in load_payloads(data_dir):
        offset = postings[-1]["posting_id"] if postings else 0
        for item_no, parsed in enumerate(payload["postings"], 1):
            skills = extract_dictionary_skills(
                parsed["text"], terms
            ) | extract_context_skills(parsed["text"])
            posting = {
                **payload,
                "item_no": item_no,
                **parsed,
                "skills": sorted(skills),
            }
            postings.append(posting | {"posting_id": offset + posting["item_no"]})
    return postings


def extract_dictionary_skills(text: str, terms: Iterable[str]) -> set[str]:
    text = text.lower()
    return {
        t
        for t in map(str.lower, terms)
        if t and t in text and re.search(rf"\b{re.escape(t)}\b", text)
    }


def extract_context_skills(text: str) -> set[str]:
    tokens = re.findall(r"[\w+]+(?:[./-][\w+]+)*|\S", text.lower())
    return {token for prev_token, token in pairwise(tokens) if prev_token in INDICATORS}


def read_exported_postings(data_dir: str) -> list[dict]:
    """Read the valid records from the exported CSV files."""
    columns = "source job_title company location skills salary url posted_date job_id description".split()
    rows = []
    for file in read_input_rows(data_dir, "export_files"):
        buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        if file["file_name"].endswith(".csv") and (
            records := list(filter(None, csv.reader(buffer)))
        ):
            header = [
                {"title": "job_title", "summary": "description"}.get(n, n)
                for n in records[0]
            ]
            for record_no, record in enumerate(records[1:], 1):
                if len(record) <= len(header):
                    cells = {
                        n: cell
                        for n, cell in zip(header, record)
                        if cell not in MISSING_TOKENS
                    }
                    rows.append(
                        {
                            "file_id": file["file_id"],
                            "record_no": record_no,
                            **{n: cells.get(n) for n in columns},
                        }
                    )
    return rows


def find_components(edges: Iterable[tuple]) -> list[set]:
    """Find the connected components of a graph using breadth-first search."""
    neighbours: dict = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    components = []
    while neighbours:
        members, frontier = set(), {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - members
            )
        components.append(members)
    return components


def pagerank(edges: list[tuple], damping: float) -> list[dict]:
    """Compute exact PageRank by solving the linear system. Nodes must be numbered from 0."""
    num_nodes = max(max(a, b) for a, b, _ in edges) + 1
    weights = np.zeros((num_nodes, num_nodes))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    ranks = np.linalg.solve(
        np.eye(num_nodes) - damping * weights / weights.sum(0),
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return [
        {"node": n, "degree": int((weights[n] > 0).sum()), "rank": float(ranks[n])}
        for n in range(num_nodes)
    ]


def _get_nested(value, *path, default=None):
    for key in path:
        try:
            value = value[key]
        except (LookupError, TypeError):
            return default
    return default if value is None else value


def _parse_item(item: dict | None) -> dict:
    location_parts = [
        _get_nested(item, "PositionLocation", 0, key)
        for key in ("LocationCity", "LocationState")
    ]
    salary_range = [
        _get_nested(item, "PositionRemuneration", 0, key)
        for key in ("MinimumRange", "MaximumRange")
    ]
    rate_interval = _get_nested(item, "PositionRemuneration", 0, "RateIntervalCode")
    title = _get_nested(item, "PositionTitle")
    qualifications = _get_nested(item, "QualificationSummary", default="")
    return {
        "title": title,
        "company": f"{_get_nested(item, 'OrganizationName')} (U.S. Federal Government)",
        "location": ", ".join(location_parts) if all(location_parts) else None,
        "salary": (
            "${} - ${} {}".format(*salary_range, rate_interval)
            if all(salary_range)
            else None
        ),
        "url": _get_nested(item, "ApplyURI", 0),
        "posted_date": _get_nested(item, "PublicationStartDate", default="N/A"),
        "job_id": _get_nested(item, "PositionID", default="N/A"),
        "summary": f"{qualifications:.200}..." if qualifications else "N/A",
        "text": " ".join(
            [
                title or "",
                qualifications,
                _get_nested(item, "UserArea", "Details", "JobSummary", default=""),
            ]
        ),
    }
