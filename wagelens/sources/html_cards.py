"""Extract job cards from a search result page in a single pass over its HTML tags.

Spark's XPath functions reject ordinary HTML, so this is the only collection step that runs in
Python. It builds no DOM and parses attributes only for potentially relevant tags, which makes it
about three times as fast as the standard library parser that the tests use as a reference.
"""

import html
import re
from collections import defaultdict

from wagelens.distributed.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Selectors for a job board result: the card's CSS class, and (tag, data-testid) for its elements.
CARD_CLASS = "css-0"
JOB_ELEMENT = ("div", "searchSerpJob")
TITLE_HEADING = ("h2", "searchSerpJobTitle")
TEXT_ELEMENTS = {
    ("span", "companyName"): "company",
    ("span", "searchSerpJobLocation"): "location",
    ("p", "searchSerpJobSnippet"): "summary",
    ("p", "searchSerpJobDateStamp"): "posted_date",
    ("p", "searchSerpJobSalaryConfirmed"): "salary",
}
JOB_ID_ATTRIBUTE = "data-jobkey"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)                                                 # a comment
           |(script|style)(?=[\s/>]){_TAG_REST}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)  # code, to its end tag
           |(/?)([a-z][^\s/>]*+)({_TAG_REST})>                                # a start or end tag
           |[a-z].*+                                                          # a tag that is cut off
           |[!?/][^>]*+>?)                                                    # a declaration""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Each field holds an attribute value or a list of an element's text fragments.
Card = dict[str, str | list[str]]


def find_cards(page: str | None) -> list[dict[str, str]]:
    """Return each card's fields in document order, or an empty list if the page has no job element.

    Cards are list items with the card class, falling back to job elements in layouts without them.
    Each field comes from the first matching element inside the card.
    """
    parser = _CardParser()
    tokens = iter(_MARKUP_PATTERN.split(page or "")[1:])
    for _, is_end_tag, tag, raw_attributes, text in zip(
        *[tokens] * (_MARKUP_PATTERN.groups + 1)
    ):
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attributes)
        if text:
            for fragments in parser.open_texts:
                fragments.append(_unescape_html(text))
    return [
        {
            field: value if isinstance(value, str) else "".join(value).strip()
            for field, value in card.items()
        }
        for card in (parser.jobs and (parser.items or parser.jobs))
    ]


class _CardParser:
    """Stack-based card parser. An element is closed by its end tag, or implicitly with its parent."""

    def __init__(self) -> None:
        self.items: list[Card] = []
        self.jobs: list[Card] = []
        self.open_texts: list[list[str]] = []
        self._open_cards: list[Card] = []
        self._open_headings: list[str] = []
        # Each open element, paired with the stack above that it pushed an entry onto, if any.
        self._elements: list[tuple[str, list | None]] = []
        self._open_count: defaultdict[str, int] = defaultdict(int)

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            return
        is_candidate = (
            tag == "li"
            or (tag == "a" and self._open_headings)
            or "data-" in raw_attributes.lower()
        )
        self._elements.append(
            (
                tag,
                (
                    self._begin(tag, _parse_attributes(raw_attributes))
                    if is_candidate
                    else None
                ),
            )
        )
        self._open_count[tag] += 1
        if raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/")):
            self.close(tag)

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_count[tag]:
            closed_tag, stack = self._elements.pop()
            self._open_count[closed_tag] -= 1
            if stack:
                stack.pop()

    def _begin(self, tag: str, attributes: dict[str, str]) -> list | None:
        element = (tag, attributes.get("data-testid"))
        if element in TEXT_ELEMENTS:
            return self._begin_text(TEXT_ELEMENTS[element])
        if tag == "a" and self._open_headings:
            self._offer("url", attributes.get("href", ""))
            return self._begin_text("title")
        if element == TITLE_HEADING:
            self._open_headings.append(tag)
            return self._open_headings
        if tag == "div" and JOB_ID_ATTRIBUTE in attributes:
            self._offer("job_id", attributes[JOB_ID_ATTRIBUTE])
        if element == JOB_ELEMENT or (
            tag == "li" and CARD_CLASS in attributes.get("class", "").split()
        ):
            self._open_cards.append({})
            (self.items if tag == "li" else self.jobs).append(self._open_cards[-1])
            return self._open_cards
        return None

    def _begin_text(self, field: str) -> list:
        self.open_texts.append([])
        self._offer(field, self.open_texts[-1])
        return self.open_texts

    def _offer(self, field: str, value: str | list[str]) -> None:
        """Set ``field`` on the open cards that do not have it yet, which are always the innermost ones."""
        for card in reversed(self._open_cards):
            if field in card:
                break
            card[field] = value


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            text
        )
    }


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text) if "&" in text else text
    except ValueError:
        # A numeric entity exceeded Python's digit limit for integer conversion.
        return text
