"""Detect license notices in documents using FASTA-style diagonal voting (Pearson and Lipman, 1988).

Every word k-gram of every document is joined to the k-grams of the templates. A hit at word i of
the document and word j of a template votes for the diagonal i - j, the offset where the template
would start. An inserted or deleted word shifts later votes to an adjacent diagonal, so nearby
diagonals are merged into bands. Bands with enough votes are verified by word-level edit distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.distributed.joins import fits_broadcast, join_by_id
from wagelens.distributed.lineage import materialize_and_release_shuffles
from wagelens.llm import arrays
from wagelens.llm.edit_distance import find_matches
from wagelens.llm.frames import get_document_texts
from wagelens.llm.license_templates import TEMPLATES, Template
from wagelens.llm.words import PUNCTUATION_TRANSLATION, Words, rolling_hashes
from wagelens.sources.tables import create_local_dataframe

NGRAM_SIZE = 3

_NOTICE_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template with its hashed k-grams and maximum edit distance."""

    label: str
    words: list[bytes]
    required: list[bytes]
    gram_words: int
    grams: list[int]
    budget: int

    @classmethod
    def of(cls, template: Template, max_edit_percent: int) -> "_Pattern":
        texts = [template.text, *filter(None, template.required.split(","))]
        tokenized = Words(pa.array(texts), PUNCTUATION_TRANSLATION)
        words, *required = (tokenized.of_text(index) for index in range(len(texts)))
        if not words:
            raise ValueError(f"the template of {template.label} has no words")
        ngram_size = min(NGRAM_SIZE, len(words))
        ngrams = dict(rolling_hashes(tokenized.hashes()[: len(words)], ngram_size))[
            ngram_size
        ].tolist()
        # Each edit invalidates at most k k-grams, and at least one must remain to produce a vote.
        max_edits = min(
            len(words) * max_edit_percent // 100, (len(ngrams) - 1) // ngram_size
        )
        return cls(
            template.label,
            words,
            [_to_padded_phrase(phrase) for phrase in required],
            ngram_size,
            ngrams,
            max_edits,
        )

    @property
    def min_votes(self) -> int:
        return len(self.grams) - self.gram_words * self.budget


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_edit_percent: int = 20,
) -> DataFrame:
    """Return ``n_words`` and the detected ``notices``, sorted by position, for each ``doc_id``.

    Each notice has a word range from ``first_word`` to ``end_word`` (exclusive), the ``template`` index,
    its ``label``, and a ``similarity`` of 1 - word edits / template word count. Up to ``max_edit_percent``
    of the template's words may be edited. Notices from different templates may overlap. Text is split
    on ASCII punctuation and whitespace, with A-Z lowercased. Null texts have no words, and long texts
    are not truncated. Rows with a null id are dropped, duplicate ids count once, other columns are
    ignored, and empty input produces an empty result.
    """
    texts = get_document_texts(documents)
    patterns = [_Pattern.of(template, max_edit_percent) for template in templates]
    bands = _merge_diagonals(_count_diagonal_votes(texts, patterns))
    bands_by_document = bands.groupBy("doc_id").agg(
        F.collect_list(F.struct("template", "low", "high")).alias("bands")
    )
    candidates = join_by_id(
        texts, materialize_and_release_shuffles(bands_by_document), "doc_id"
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, patterns), from_arrow_schema(_RESULT_SCHEMA)
    )


def _count_diagonal_votes(texts: DataFrame, patterns: list[_Pattern]) -> DataFrame:
    """Count k-gram hits as ``votes`` per document, template and diagonal."""
    rows = (
        (ngram, template_index, position, pattern.budget, pattern.min_votes)
        for template_index, pattern in enumerate(patterns)
        for position, ngram in enumerate(pattern.grams)
    )
    template_ngrams = create_local_dataframe(
        texts.sparkSession,
        rows,
        "gram bigint, template int, place int, budget int, min_votes int",
    )
    sizes = {pattern.gram_words for pattern in patterns}
    hashed = texts.mapInArrow(
        partial(_hash_ngrams, sizes), "doc_id bigint, grams array<bigint>"
    )
    document_ngrams = hashed.select(
        "doc_id", F.posexplode("grams").alias("position", "gram")
    )
    hits = document_ngrams.join(
        (
            F.broadcast(template_ngrams)
            if fits_broadcast(template_ngrams)
            else template_ngrams
        ),
        "gram",
    )
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    return hits.groupBy("doc_id", "template", "budget", "min_votes", diagonal).agg(
        F.count("*").alias("votes")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands from ``low`` to ``high``, keeping those with enough votes for a match."""
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    banded = votes.withColumn("apart", gap > F.col("budget")).withColumn(
        "band", F.count_if("apart").over(window)
    )
    bands = banded.groupBy("doc_id", "template", "min_votes", "band").agg(
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
        F.sum("votes").alias("votes"),
    )
    return bands.where("votes >= min_votes")


def _hash_ngrams(
    sizes: set[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        words = Words(batch["text"], PUNCTUATION_TRANSLATION)
        for size, ngrams in rolling_hashes(words.hashes(), NGRAM_SIZE):
            if size in sizes:
                counts = np.maximum(words.counts - size + 1, 0)
                ngram_lists = arrays.to_list_array(
                    ngrams[arrays.concat_ranges(words.offsets[:-1], counts)],
                    arrays.sizes_to_offsets(counts),
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "grams": ngram_lists})


def _verify_candidates(
    patterns: list[_Pattern], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        words = Words(batch["text"], PUNCTUATION_TRANSLATION)
        notices = [
            sorted(
                {
                    notice
                    for band in bands or ()
                    for notice in _verify_band(patterns, words, row, **band)
                }
            )
            for row, bands in enumerate(batch["bands"].to_pylist())
        ]
        yield pa.record_batch(
            [batch["doc_id"], words.counts, notices], schema=_RESULT_SCHEMA
        )


def _verify_band(
    patterns: list[_Pattern], words: Words, row: int, template: int, low: int, high: int
) -> Iterator[tuple]:
    pattern = patterns[template]
    start = max(low - pattern.budget, 0)
    end = min(high + len(pattern.words) + pattern.budget, words.counts[row])
    span = words.between(words.offsets[row] + start, words.offsets[row] + end)
    for match in find_matches(pattern.words, span, pattern.budget):
        matched_text = _to_padded_phrase(span[match.start : match.end])
        if all(phrase in matched_text for phrase in pattern.required):
            similarity = 1 - match.distance / len(pattern.words)
            yield start + match.start, start + match.end, template, pattern.label, similarity


def _to_padded_phrase(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])
