"""Match a large dictionary against each text in a single pass (Aho and Corasick, 1975).

Spark first wraps every word in boundary markers, in both the texts and the terms. A term's words
can then match only whole words, so the automaton produces very few false positives.
"""

from collections import defaultdict
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.workers import broadcast_with_code, register_pickle_by_value
from wagelens.functions.text import WORD_CHARS

register_pickle_by_value(__name__)

# An uppercase marker cannot collide with lowercased text.
_BOUNDARY_MARKER = "B"
# Longer terms are indexed by prefix and then verified in full, which keeps the trie shallow.
_KEY_CHARS = 256
_MATCH_RESULT_TYPE = pa.struct(
    {"found": pa.list_(pa.string()), "missed": pa.list_(pa.string())}
)


class TermAutomaton:
    """Aho-Corasick matcher for the lowercase ``skill`` values of a table small enough to broadcast."""

    def __init__(self, terms: DataFrame) -> None:
        valid_terms = terms.filter("is_valid_utf8(skill)").select(
            "skill", _mark_word_boundaries(F.col("skill")).alias("marked")
        )
        self._search = broadcast_with_code(
            terms.sparkSession, _TermMatcher(valid_terms.toArrow())
        )

    def hits(self, lower_text: Column) -> Column:
        """Return terms matched on word boundaries (``found``) and standalone terms that lack them (``missed``)."""
        broadcast_matcher = self._search

        def match_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    broadcast_matcher.value.hits(text or "")
                    for text in texts.to_pylist()
                ],
                _MATCH_RESULT_TYPE,
            )

        udf = F.arrow_udf(
            match_batch, "struct<found: array<string>, missed: array<string>>"
        )
        return udf(_mark_word_boundaries(F.make_valid_utf8(lower_text)))


def has_term(lower_text: Column, term: Column) -> Column:
    """Check whether a term of any length occurs with a word boundary at both ends."""
    marker = F.lit(_BOUNDARY_MARKER)
    return _mark_word_boundaries(lower_text).contains(
        F.concat(marker, F.btrim(_mark_word_boundaries(term), marker), marker)
    )


def _mark_word_boundaries(lower_text: Column) -> Column:
    return F.regexp_replace(
        lower_text, f"[{WORD_CHARS}]++", f"{_BOUNDARY_MARKER}$0{_BOUNDARY_MARKER}"
    )


class _TermMatcher:
    """Holds the terms as a compact Arrow table for broadcast and builds the automaton once per worker."""

    def __init__(self, terms: pa.Table) -> None:
        self._terms = terms

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        terms_by_prefix = defaultdict(list)
        automaton = ahocorasick.Automaton()
        for term, marked_term in zip(*self._terms.to_pydict().values()):
            terms_by_prefix[marked_term[:_KEY_CHARS]].append((term, marked_term))
        for prefix, terms in terms_by_prefix.items():
            automaton.add_word(prefix, (len(prefix), terms))
        automaton.make_automaton()
        return automaton

    def hits(self, text: str) -> tuple[list[str], list[str]]:
        found, standalone = set(), set()
        for end_index, (prefix_length, terms) in (
            self._automaton.iter(text) if len(self._terms) else ()
        ):
            start = end_index + 1 - prefix_length
            for term, marked_term in terms:
                if text.startswith(marked_term, start):
                    # Leading or trailing punctuation has a word boundary only when adjacent to a word.
                    edges = (
                        (marked_term[0], start - 1),
                        (marked_term[-1], start + len(marked_term)),
                    )
                    adjacent_to_word = [
                        text[pos : pos + 1] == _BOUNDARY_MARKER
                        for char, pos in edges
                        if char != _BOUNDARY_MARKER
                    ]
                    if all(adjacent_to_word):
                        found.add(term)
                    elif not any(adjacent_to_word):
                        standalone.add(term)
        return sorted(found), sorted(standalone - found)
