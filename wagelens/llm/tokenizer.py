"""Distributed SentencePiece encoding and decoding, with token ids that match the SentencePiece library.

Each distinct word in the corpus is segmented once by ``piece_lattice``. The most frequent words
make up nearly all of the text, so their ids are broadcast. The remaining words are joined back to
the documents that contain them; none of them is frequent enough to be a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize_and_release_shuffles
from wagelens.distributed.workers import broadcast_with_code
from wagelens.llm import arrays
from wagelens.llm.frames import get_document_texts
from wagelens.llm.piece_lattice import Lattice
from wagelens.llm.piece_model import PieceModel

MAX_COMMON_WORDS = 250_000
# Longer words count as multiple slots towards the common word limit, which bounds the broadcast size.
_SLOT_BYTES = 128
_SAMPLE_ONE_IN = 10_000
_SLICE_BYTES = 4 << 20


def encode(
    documents: DataFrame,
    model: PieceModel,
    verify: bool = False,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return the ``token_ids`` for each ``doc_id``, without BOS or EOS tokens.

    If ``verify`` is set, a ``round_trip`` column reports whether decoding the ids reproduces the text.
    Ties between unigram paths are broken in favour of the longer last piece. ``common_words`` limits
    the broadcast size and does not affect the result.

    Null text is treated as empty and has no tokens, and long text is not truncated. Rows with a null
    id are dropped, rows are deduplicated by id, other columns are ignored, and empty input returns
    an empty result.
    """
    texts = get_document_texts(documents)
    spark = texts.sparkSession
    model_broadcast = broadcast_with_code(spark, model)
    lattice = Lattice(spark, model, model_broadcast)
    partial_counts = texts.mapInArrow(
        partial(_count_words, model_broadcast), "word string, n bigint"
    )
    word_counts = materialize_and_release_shuffles(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    common_lookup = materialize_and_release_shuffles(
        lattice.segment(_select_frequent_words(word_counts, common_words))
    )
    common_broadcast = spark.sparkContext.broadcast(
        common_lookup.toArrow().combine_chunks()
    )

    list_rare_words = partial(_list_rare_words, model_broadcast, common_broadcast)
    rare_words = materialize_and_release_shuffles(
        texts.mapInArrow(list_rare_words, "doc_id bigint, word string")
    )
    segmented_by_doc = rare_words.join(
        lattice.segment(rare_words).hint("merge"), "word"
    ).groupBy("doc_id")
    sorted_by_word = F.sort_array(F.collect_list(F.struct("word", "numbers")))
    rare_pieces = materialize_and_release_shuffles(
        segmented_by_doc.agg(sorted_by_word["numbers"].alias("rare_numbers"))
    )
    output_schema = (
        "doc_id bigint, token_ids array<int>" + ", round_trip boolean" * verify
    )
    assemble_tokens = partial(
        _assemble_tokens, model_broadcast, common_broadcast, verify
    )
    compressed = texts.mapInArrow(_compress, "doc_id bigint, size int, packed binary")
    return compressed.join(rare_pieces.hint("merge"), "doc_id", "left").mapInArrow(
        assemble_tokens, output_schema
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control ids are skipped, null or out-of-vocabulary ids are treated as the unknown piece,
    and invalid UTF-8 bytes become U+FFFD. Encoding then decoding restores the text up to the
    model's normalisation, which always converts U+2581 to a space.
    """

    def decode_ids(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return F.arrow_udf(decode_ids, "string")(token_ids)


def _select_frequent_words(word_counts: DataFrame, slot_budget: int) -> DataFrame:
    """Select the most frequent words that fit in ``slot_budget``, using a frequency cutoff to avoid sorting them."""
    total_slots = F.sum(F.ceil(F.octet_length("word") / _SLOT_BYTES))
    histogram = (
        word_counts.groupBy("n")
        .agg(total_slots)
        .orderBy(F.desc("n"))
        .limit(slot_budget + 1)
        .collect()
    )
    for frequency, num_slots in histogram:
        slot_budget -= num_slots
        if slot_budget < 0:
            return word_counts.filter(F.col("n") > frequency)
    return word_counts


def _count_words(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Estimate word counts for each batch slice.

    Repeated words are counted exactly. The rest are sampled and weighted, to detect frequent words
    that occur only once per slice.
    """
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        words, counts = pc.value_counts(
            model.value.split_words(batch["text"]).values
        ).flatten()
        sample_keys = (
            arrays.mix64(np.arange(len(words))).view(np.int64)
            ^ batch["doc_id"][0].as_py()
        )
        is_sampled = (arrays.assign_shards(sample_keys, _SAMPLE_ONE_IN) == 0) & (
            counts.to_numpy() == 1
        )
        estimates = np.where(is_sampled, _SAMPLE_ONE_IN, counts.to_numpy())
        yield pa.record_batch({"word": words, "n": estimates}).filter(estimates > 1)


class _WordLookup:
    """Map each word in ``texts`` to an index (``entries``) into the common words followed by the rare words.

    Rare words are grouped by text, then sorted and deduplicated within each text.
    """

    def __init__(self, texts: pa.Array, model: PieceModel, common: pa.Table) -> None:
        words = model.split_words(texts)
        self.offsets = words.offsets.to_numpy()
        self.entries = (
            pc.index_in(words.values, common["word"]).fill_null(-1).to_numpy().copy()
        )
        rare_idx = np.flatnonzero(self.entries < 0)
        rare_words = words.values.take(rare_idx)
        rows = np.searchsorted(self.offsets, rare_idx, "right") - 1
        ranks = pc.rank(rare_words, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_idx, inverse_idx = np.unique(
            rows << 32 | ranks, return_index=True, return_inverse=True
        )
        self.entries[rare_idx] = len(common) + inverse_idx
        self.rare_rows = rows[first_idx]
        self.rare_words = rare_words.take(first_idx)


def _list_rare_words(
    model: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        lookup = _WordLookup(batch["text"], model.value, common.value)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(lookup.rare_rows),
                "word": lookup.rare_words,
            }
        )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text with Zstandard before the shuffle.

    This one shuffle accounts for most of the job's disk usage, and Spark's default codec compresses prose poorly.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in arrays.slice_batches(batches):
        texts = batch["text"].cast(pa.binary())
        compressed = [compress(text) for text in texts.to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pc.binary_length(texts),
                "packed": compressed,
            }
        )


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in arrays.slice_batches(batches, _SLICE_BYTES, size_column="size"):
        texts = pa.array(
            [decompress(compressed) for compressed in batch["packed"].to_pylist()],
            pa.string(),
        )
        yield batch.append_column("text", texts)


def _assemble_tokens(
    model: Broadcast, common: Broadcast, verify: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces_type = pa.list_(pa.int32())
    common_pieces = common.value["numbers"].cast(pieces_type).combine_chunks()
    for batch in _decompress(batches):
        lookup = _WordLookup(batch["text"], model.value, common.value)
        rare_pieces = batch["rare_numbers"].flatten().cast(pieces_type)
        pieces_by_word = pa.concat_arrays([common_pieces, rare_pieces]).take(
            lookup.entries
        )
        ids = model.value.numbered_ids[pieces_by_word.values.to_numpy()]
        offsets = pieces_by_word.offsets.to_numpy()[lookup.offsets]
        # Collapse each run of unknown characters within a document into one unknown piece.
        unknown_idx = np.flatnonzero(ids == model.value.unknown_id)
        redundant_idx = np.setdiff1d(
            unknown_idx[1:][np.diff(unknown_idx) == 1], offsets
        )
        token_ids = arrays.to_list_array(
            np.delete(ids, redundant_idx),
            offsets - np.searchsorted(redundant_idx, offsets),
        )
        verification_cols = (
            {"round_trip": pc.equal(model.value.decode(token_ids), batch["text"])}
            if verify
            else {}
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": token_ids, **verification_cols}
        )
