"""Extract skills from advert text using dictionary matching and context rules."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.distributed.ordered import with_row_number
from wagelens.functions.expressions import nested_literal
from wagelens.functions.skills import (
    extract_context_skills,
    decode_skills,
    union_skills,
)
from wagelens.functions.text import (
    WORD_CHARS,
    extract_first_group,
    escape_regex,
    whole_word,
)
from wagelens.operators.term_automaton import TermAutomaton, has_term

MAX_INLINE_TERMS = 2_000
# Roughly 500,000 terms. Each worker needs about 40 bytes of memory per byte of term text.
AUTOMATON_BYTES = 8 << 20
CANDIDATE_RARITY = 2_000
ORIGINS = ("dictionary", "stored", "context")

_WORD = f"[{WORD_CHARS}]++"
_GAP = f"[^{WORD_CHARS}]++"
_RUN = f"(?:{_WORD}|{_GAP})"
_STEM_RUNS = 5
_BOUNDARY = (
    f"(?:(?<=[{WORD_CHARS}])(?![{WORD_CHARS}])|(?<![{WORD_CHARS}])(?=[{WORD_CHARS}]))"
)
_PHRASES_SCHEMA = "array<struct<term: string, first_word: string, pattern: string>>"


def with_advert_text(conformed: DataFrame) -> DataFrame:
    """Add ``advert_text`` by concatenating the job title and description, skipping nulls."""
    return conformed.withColumn(
        "advert_text", F.concat_ws(" ", "job_title", "description")
    )


def with_context_skills(postings: DataFrame, output_col: str) -> DataFrame:
    """Add an array of the distinct tokens that follow an indicator word in ``advert_text``."""
    return _with_lowercase_text(postings).withColumn(
        output_col, extract_context_skills(F.col("advert_text"))
    )


def expand_dictionary(dictionary: DataFrame, conformed: DataFrame) -> DataFrame:
    """Extend the dictionary with the postings' stored tags and context skills.

    ``origin`` is the first entry in ``ORIGINS`` that supplies the ``term``. Each term keeps its minimum
    ``term_group``, falling back to its origin if it has no group.
    """
    stored_and_context = F.posexplode(
        F.array(decode_skills(F.col("skills")), "_context")
    ).alias("rank", "terms")
    tags = with_context_skills(with_advert_text(conformed), "_context").select(
        stored_and_context
    )
    dictionary_terms = dictionary.selectExpr(
        "0 AS rank", "term", "nullif(term_group, '') AS term_group"
    )
    candidates = dictionary_terms.union(
        tags.selectExpr("rank + 1", "explode(terms)", "NULL")
    ).filter("term != ''")
    origin = F.lit(list(ORIGINS))[F.min("rank")]
    return candidates.groupBy(F.lower("term").alias("term")).agg(
        F.coalesce(F.min("term_group"), origin).alias("term_group"),
        origin.alias("origin"),
    )


class SkillTagger:
    """Tags postings by matching ``advert_text`` against a dictionary table.

    A match requires a word boundary at both ends. Terms are matched independently, so overlapping
    matches are all returned. Dictionaries of up to ``inline_terms`` terms are inlined as literals,
    and larger ones of up to ``automaton_bytes`` are broadcast as an Aho-Corasick automaton. Both
    strategies take one scan and no shuffle. Anything larger is joined to the text's n-grams.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        inline_terms: int = MAX_INLINE_TERMS,
        automaton_bytes: int = AUTOMATON_BYTES,
    ) -> None:
        self._terms = (
            dictionary.selectExpr("lower(term) AS skill")
            .filter("skill != ''")
            .distinct()
        )
        self._inline_terms = inline_terms
        self._automaton_bytes = automaton_bytes
        self._first_words = self._automaton = None
        if (
            len(head := _with_first_word(self._terms).take(inline_terms + 1))
            <= inline_terms
        ):
            self._first_words = dict(head)
        else:
            self._automaton = self._automaton_if_small()

    def with_dictionary_skills(
        self, postings: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add an array of the distinct matched terms. ``keys`` must uniquely identify a posting."""
        if self._automaton:
            return _with_lowercase_text(postings).withColumn(
                output_col, self._automaton.hits(F.col("advert_text"))["found"]
            )
        if self._first_words is None:
            return self._with_joined_terms(
                _with_lowercase_text(postings), keys, output_col
            )
        return _with_inline_terms(
            _with_lowercase_text(postings),
            self._first_words,
            output_col,
            _word_boundary_pattern,
        )

    def tag(
        self,
        postings: DataFrame,
        keys: Sequence[str],
        output_col: str = "skills",
        context: bool = True,
    ) -> DataFrame:
        """Replace ``advert_text`` with a sorted set of dictionary skills and, optionally, context skills."""
        skill_cols = [
            F.col(output_col),
            *([extract_context_skills(F.col("advert_text"))] if context else []),
        ]
        matched = self.with_dictionary_skills(postings, keys, output_col)
        return matched.withColumn(output_col, union_skills(*skill_cols)).drop(
            "advert_text"
        )

    def retag(self, conformed: DataFrame) -> DataFrame:
        """Add ``tagged`` and ``added`` to stored postings, and merge the new tags into ``skills``."""
        postings = with_advert_text(conformed).withColumn(
            "skills", decode_skills(F.col("skills"))
        )
        return self.tag(postings, ["posting_id"], "tagged").withColumns(
            {
                "added": F.array_except("tagged", "skills"),
                "skills": union_skills(F.col("skills"), F.col("tagged")),
            }
        )

    def missing_terms(
        self, mentions: DataFrame, max_rarity: int = CANDIDATE_RARITY
    ) -> DataFrame:
        """Return out-of-dictionary skills that account for at least 1/``max_rarity`` of all such mentions.

        Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
        """
        counts = mentions.groupBy("skill").agg(F.count("*").alias("postings"))
        unknown_skills = materialize(counts.join(self._terms, "skill", "left_anti"))
        [(total,)] = unknown_skills.agg(F.sum("postings")).collect()
        return unknown_skills.filter(F.col("postings") * max_rarity >= F.lit(total))

    def coverage(self, postings: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count the matched ``postings`` and the ``missed`` postings for each dictionary ``skill``.

        A term is missed when it has no adjacent word character but fails the word-boundary check, such as
        'c++' followed by a space. This only affects terms that start or end with punctuation.
        The automaton finds matches and misses in one pass, so it is used for small dictionaries too.
        """
        automaton = self._automaton or self._automaton_if_small()
        counts = (
            self._hits_in_one_scan(postings, automaton)
            if automaton
            else self._hits_by_block(postings, keys)
        )
        all_term_counts = counts.union(self._terms.selectExpr("skill", "0L", "0L"))
        return all_term_counts.groupBy("skill").agg(
            F.sum("postings").alias("postings"), F.sum("missed").alias("missed")
        )

    def _automaton_if_small(self) -> TermAutomaton | None:
        [total_bytes] = self._terms.agg(F.sum(F.octet_length("skill"))).first()
        return (
            TermAutomaton(self._terms)
            if total_bytes and total_bytes <= self._automaton_bytes
            else None
        )

    def _hits_in_one_scan(
        self, postings: DataFrame, automaton: TermAutomaton
    ) -> DataFrame:
        matches = postings.select(automaton.hits(F.lower("advert_text")).alias("hits"))
        exploded = matches.selectExpr(
            "size(hits.found) AS n",
            "posexplode(hits.found || hits.missed) AS (at, skill)",
        )
        return exploded.selectExpr(
            "skill", "bigint(at < n) AS postings", "bigint(at >= n) AS missed"
        )

    def _hits_by_block(self, postings: DataFrame, keys: Sequence[str]) -> DataFrame:
        tagged = self.with_dictionary_skills(postings, keys, "_found")
        counts = tagged.selectExpr(
            "explode(_found) AS skill", "1L AS postings", "0L AS missed"
        )
        punctuated = self._terms.filter(
            F.col("skill").rlike(rf"\A{_GAP}|[^{WORD_CHARS}]\z")
        )
        numbered = materialize(with_row_number(punctuated, [], ["skill"], "n"))
        block_size = max(self._inline_terms, 1)
        for block in range(math.ceil(numbered.count() / block_size)):
            first_words = dict(
                _with_first_word(
                    numbered.filter(f"(n - 1) DIV {block_size} = {block}")
                ).collect()
            )
            boundary_matches = _with_inline_terms(
                _with_lowercase_text(postings),
                first_words,
                "_found",
                _word_boundary_pattern,
            )
            all_matches = _with_inline_terms(
                boundary_matches, first_words, "_seen", whole_word
            )
            missed = all_matches.withColumn(
                "skill", F.explode_outer(F.array_except("_seen", "_found"))
            )
            counts = counts.union(
                missed.filter("skill IS NOT NULL").selectExpr("skill", "0L", "1L")
            )
        return counts

    def _with_joined_terms(
        self, postings: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Match terms by joining them to n-grams of the text's word and separator tokens.

        The join key is a term's first few tokens (``stem``). Longer terms are then verified against the full text.
        """
        prefixes = self._terms.groupBy(
            F.regexp_extract("skill", rf"\A{_RUN}{{1,{_STEM_RUNS}}}+", 0).alias("stem")
        )
        prefixes = materialize(prefixes.agg(F.collect_list("skill").alias("terms")))
        prefix_lengths = (
            prefixes.select(F.regexp_count("stem", F.lit(_RUN))).distinct().collect()
        )
        trim_pattern = rf"\A{_GAP}|(?<=[{WORD_CHARS}]){_GAP}\z"
        text = F.regexp_replace("advert_text", trim_pattern, "")
        ngram_arrays = (
            F.regexp_extract_all(text, F.lit(f"(?=({_RUN}{{{length}}}+)){_RUN}"), 1)
            for (length,) in prefix_lengths
        )
        ngrams = postings.select(
            *keys, F.explode(F.array_distinct(F.concat(*ngram_arrays))).alias("stem")
        )
        candidates = lookup_join(ngrams, prefixes, ["stem"], "inner").withColumn(
            "term", F.explode("terms")
        )
        candidates_by_posting = candidates.groupBy(*keys).agg(
            F.collect_list(F.struct("stem", "term")).alias(output_col)
        )

        def is_match(candidate: Column) -> Column:
            return (candidate["term"] == candidate["stem"]) | has_term(
                F.col("advert_text"), candidate["term"]
            )

        matched_terms = F.coalesce(F.filter(output_col, is_match)["term"], F.array())
        return postings.join(candidates_by_posting, list(keys), "left").withColumn(
            output_col, matched_terms
        )


def _with_lowercase_text(postings: DataFrame) -> DataFrame:
    """Lowercase the text in a separate projection so that all searches reuse the result."""
    return postings.withColumn("advert_text", F.lower("advert_text"))


def _with_first_word(terms: DataFrame) -> DataFrame:
    return terms.select("skill", extract_first_group(F.col("skill"), f"({_WORD})"))


def _with_inline_terms(
    postings: DataFrame,
    first_words: Mapping[str, str | None],
    output_col: str,
    build_pattern: Callable[[str], str],
) -> DataFrame:
    """Match single words by set lookup, and search for a phrase only if its first word is in the text."""
    phrases = [
        {"term": term, "first_word": word, "pattern": build_pattern(term)}
        for term, word in first_words.items()
        if term != word
    ]
    words = set(first_words.values()) - {None}
    in_list_sql = ", ".join(f"'{word}'" for word in sorted(words)) or "NULL"
    known_words = F.expr(
        f"filter(split(advert_text, r'[^{WORD_CHARS}]'), word -> word IN ({in_list_sql}))"
    )
    text = F.col("advert_text")
    matched_words = F.col("_words")

    def is_match(phrase: Column) -> Column:
        is_candidate = phrase["first_word"].isNull() | F.array_contains(
            matched_words, phrase["first_word"]
        )
        return (
            is_candidate
            & text.contains(phrase["term"])
            & F.rlike(text, phrase["pattern"])
        )

    matched_terms = F.concat(
        F.array_except(
            matched_words,
            nested_literal(sorted(words - first_words.keys()), "array<string>"),
        ),
        F.filter(nested_literal(phrases, _PHRASES_SCHEMA), is_match)["term"],
    )
    return (
        postings.withColumn("_words", known_words)
        .withColumn(output_col, matched_terms)
        .drop("_words")
    )


def _word_boundary_pattern(term: str) -> str:
    escaped = escape_regex(term)
    return f"{escaped}(?<={_BOUNDARY}{escaped}){_BOUNDARY}"
