"""Detect documents that contain exact or approximate copies of benchmark items.

An item that allows k word edits is split into k + 1 pieces. By the pigeonhole principle, every
match contains at least one piece unchanged (Wu and Manber, 1992). Tasks look up each document's
word n-grams in an index of the pieces and compute the edit distance only around hits.

This guarantee holds for any split points, so they are chosen to make the pieces equally rare. A
prefix shared by thousands of items then never forms a piece on its own.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import join_by_id
from wagelens.distributed.lineage import materialize_as_table
from wagelens.distributed.ordered import Running, with_running_aggregates
from wagelens.distributed.workers import broadcast_with_code
from wagelens.llm import arrays
from wagelens.llm.edit_distance import Match, find_matches
from wagelens.llm.frames import get_document_ids, get_document_texts, deduplicate_by_id
from wagelens.llm.words import PUNCTUATION_TRANSLATION, Words, rolling_hashes

log = logging.getLogger(__name__)

MAX_LOGGED_ITEMS = 5
# An item matching more than this fraction of documents is more likely a common phrase than a leak.
SUSPICIOUS_MATCH_RATIO = 0.01

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "first_word", "end_word")
_FILTER_MASK = (1 << 22) - 1
_ITEM_OVERHEAD_BYTES = 16
# Applied in order: strip invisible characters, treat non-ASCII punctuation and whitespace as word
# separators, and treat each character as a word in scripts written without spaces.
_NORMALIZATION_RULES = (
    (r"\p{Cf}", ""),
    (r"[^\x00-\x7F\pL\pM\pN\pS]", " "),
    (r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]", r" \0 "),
)


@dataclass(frozen=True)
class MatchSettings:
    """Limits on the percentage of an item's words that may be edited and on the item bytes per corpus scan."""

    max_edit_percent: int = 20
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_percent < 100:
            raise ValueError("max_edit_percent must be from 0 to 99")


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the best match for each matching (``doc_id``, ``item_id``) pair.

    Each row has the word-level edit ``distance`` (insertions, deletions and substitutions) and the
    span ``[first_word, end_word)``. Ties go to the earliest match. Case, whitespace, punctuation and
    invisible characters are ignored. In scripts without spaces, such as Chinese, each character is
    a word. Items and documents without words never match, and an item too short to allow one edit
    must match exactly. Items with the same id, including null, count as one item.

    Long documents are never truncated. Documents are deduplicated by id, and those with a null id
    are dropped. Other columns are ignored, and either input may be empty. The documents are scanned
    once per block of items.
    """
    texts = get_document_texts(documents)
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    block_matches = []
    for items in _item_blocks(benchmark, settings.block_bytes):
        index = broadcast_with_code(
            texts.sparkSession, _PieceIndex(items, settings.max_edit_percent)
        )
        block_matches.append(
            materialize_as_table(texts.mapInArrow(partial(_search, index), schema))
        )
        index.destroy()
    grouped_matches = reduce(DataFrame.union, block_matches).groupBy(
        "doc_id", "item_id"
    )
    return grouped_matches.agg(
        F.min(F.struct(*_MATCH_COLUMNS[2:])).alias("best")
    ).select("doc_id", "item_id", "best.*")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Aggregate ``find_benchmark_items`` into ``contaminated``, ``n_items`` and ``matches`` for every ``doc_id``."""
    match = F.struct(*_MATCH_COLUMNS[1:])
    grouped_matches = find_benchmark_items(documents, benchmark, settings).groupBy(
        "doc_id"
    )
    matches_by_doc = grouped_matches.agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return join_by_id(get_document_ids(documents), matches_by_doc, "doc_id").selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(matches), 0)) AS n_items",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, preserving all columns.

    Documents are deduplicated by id first, so only rows that were searched are returned. Logs a
    warning for items that remove a suspiciously large fraction of the documents.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    matches = find_benchmark_items(documents, benchmark, settings)
    suspicious_items = count_by_item(matches).filter(
        F.col("n_documents") > max(SUSPICIOUS_MATCH_RATIO * documents.count(), 1)
    )
    for item in suspicious_items.orderBy(F.desc("n_documents")).take(MAX_LOGGED_ITEMS):
        log.warning(
            "benchmark item %s alone removes %d documents",
            item.item_id,
            item.n_documents,
        )
    return join_by_id(
        documents, matches.select("doc_id").distinct(), "doc_id", "left_anti"
    )


def count_by_item(matches: DataFrame) -> DataFrame:
    """Count ``find_benchmark_items`` matches per ``item_id``: total (``n_documents``) and exact (``n_exact``)."""
    exact_count = F.count_if(F.col("distance") == 0)
    return matches.groupBy("item_id").agg(
        F.count("*").alias("n_documents"), exact_count.alias("n_exact")
    )


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items as one or more Arrow tables, each at most ``block_bytes`` excluding its last item."""
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = items.filter("text IS NOT NULL").distinct()
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    [(total_bytes,)] = items.agg(F.coalesce(F.sum(item_bytes), F.lit(0))).collect()
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize_as_table(
        with_running_aggregates(
            items, [], ["item_id", "text"], before=Running("sum", item_bytes, "before")
        )
    )
    for block in range(math.ceil(total_bytes / block_bytes)):
        yield with_offsets.filter(f"before DIV {block_bytes} = {block}").toArrow()


def _split_words(texts: pa.Array) -> Words:
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)


def _compute_rarity_scores(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Score each word by inverse bigram frequency. The score is near zero if one of its bigrams is in every item."""
    bigrams = words[:-1] * arrays.GOLDEN_RATIO_64 + words[1:]
    _, inverse, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
    bigram_counts = np.ones(len(words) + 1)
    bigram_counts[1:-1] = counts[inverse]
    bigram_counts[offsets] = 1
    return np.log(
        np.maximum(
            len(offsets) / np.maximum(bigram_counts[:-1], bigram_counts[1:]), 1.01
        )
    )


def _split_by_rarity(
    rarities: np.ndarray, offsets: np.ndarray, piece_counts: np.ndarray
) -> np.ndarray:
    """Split each item into non-empty pieces of roughly equal rarity and return their starting word offsets."""
    item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    cumulative_rarity = np.append(0, np.cumsum(rarities))
    targets = (
        cumulative_rarity[offsets[item_idx]]
        + np.diff(cumulative_rarity[offsets])[item_idx]
        * piece_idx
        / piece_counts[item_idx]
    )
    max_starts = offsets[item_idx + 1] - piece_counts[item_idx] + piece_idx
    starts = np.clip(
        np.searchsorted(cumulative_rarity[:-1] + rarities / 2, targets),
        offsets[item_idx],
        max_starts,
    )
    global_idx = np.arange(len(starts))
    return np.maximum.accumulate(starts - global_idx) + global_idx


class _PieceIndex:
    """Index of benchmark item pieces, sorted by hash, mapping each piece to its item and word offset within it."""

    def __init__(self, items: pa.Table, max_edit_percent: int) -> None:
        words = _split_words(items["text"])
        self.item_ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._budgets = words.counts * max_edit_percent // 100

        piece_counts = np.where(words.counts > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = _split_by_rarity(
            _compute_rarity_scores(self._words, self._offsets),
            self._offsets,
            piece_counts,
        )
        piece_offsets = starts - self._offsets[item_idx]
        piece_lengths = np.diff(starts, append=len(self._words))
        self._sizes = set(piece_lengths.tolist())
        hashes = np.empty(len(item_idx), np.int64)
        for length, ngrams in self._grams(self._words):
            hashes[piece_lengths == length] = ngrams[starts[piece_lengths == length]]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._places = piece_offsets[order]
        self._filter = np.zeros(_FILTER_MASK + 1, bool)
        self._filter[hashes & _FILTER_MASK] = True

    def _grams(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        ngrams_by_length = rolling_hashes(words, max(self._sizes, default=1))
        return (
            (length, ngrams)
            for length, ngrams in ngrams_by_length
            if length in self._sizes
        )

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the position and hash of every word n-gram that matches an indexed piece."""
        for _, ngrams in self._grams(words):
            candidates = np.flatnonzero(self._filter[ngrams & _FILTER_MASK])
            positions = candidates[
                arrays.find_sorted(self._hashes, ngrams[candidates])[0]
            ]
            yield from zip(positions.tolist(), ngrams[positions].tolist())

    def verify(
        self, words: np.ndarray, hits: list[tuple[int, int]]
    ) -> Iterator[tuple[int, Match]]:
        """Verify one document's hits by edit distance and yield each matching item's index and best match."""
        expected_starts = defaultdict(set)
        for position, piece_hash in hits:
            rows = slice(
                self._hashes.searchsorted(piece_hash),
                self._hashes.searchsorted(piece_hash, "right"),
            )
            for item_idx, piece_offset in zip(
                self._items[rows].tolist(), self._places[rows].tolist()
            ):
                expected_starts[item_idx].add(position - piece_offset)
        for item_idx, starts in expected_starts.items():
            if best_match := min(
                self._matches(item_idx, words, sorted(starts)), default=None
            ):
                yield item_idx, best_match

    def _matches(
        self, item_idx: int, words: np.ndarray, starts: list[int]
    ) -> Iterator[Match]:
        pattern = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        max_edits = int(self._budgets[item_idx])
        windows: list[list[int]] = []
        for start in starts:
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + len(pattern) + max_edits
        in_pattern = set(pattern).__contains__
        for window_start, window_end in windows:
            window = words[window_start:window_end].tolist()
            has_min_overlap = sum(map(in_pattern, window)) >= len(pattern) - max_edits
            if has_min_overlap and (
                match := next(find_matches(pattern, window, max_edits), None)
            ):
                yield Match(
                    match.distance, window_start + match.start, window_start + match.end
                )


def _search(
    shared_index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared_index.value
    for batch in arrays.slice_batches(batches):
        words = _split_words(batch["text"])
        hashes, offsets = words.hashes(), words.offsets
        hits_by_row = defaultdict(list)
        for position, piece_hash in index.hits(hashes):
            row = offsets.searchsorted(position, "right") - 1
            hits_by_row[row].append((position - offsets[row], piece_hash))
        matches = [
            (batch["doc_id"][row].as_py(), index.item_ids[item_idx], *match)
            for row in hits_by_row
            for item_idx, match in index.verify(
                hashes[offsets[row] : offsets[row + 1]], hits_by_row[row]
            )
        ]
        if matches:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*matches)],
                _MATCH_COLUMNS,
            )
