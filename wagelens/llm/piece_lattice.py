"""Segment words into pieces by building a lattice with a join and searching it with ``aggregate``.

A word's substrings are joined to the piece table; each match is an edge between two character
positions. The Viterbi algorithm then runs as a single ``aggregate``: it stores the last edge of the
best path to each position, then backtracks from the end of the word.

The two model types differ only in how that last edge is chosen. Unigram models use the highest
cumulative score (Kudo, ACL 2018). BPE scores are merge ranks and cannot be meaningfully summed, so BPE
models use the longest edge that is a valid merge: its head (left part) must still be the last symbol
of the path before its tail (right part) when its rank is reached.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize_as_table
from wagelens.llm.frames import shard_count
from wagelens.llm.piece_model import (
    BPE_PIECES_SCHEMA,
    UNIGRAM_PIECES_SCHEMA,
    PieceModel,
)
from wagelens.sources.tables import create_local_dataframe

MAX_LATTICE_CHARS = 512
_TASK_CHARS = 600_000
_PACKED_BITS = 63

# ``best`` is a stack holding the last edge of the best path to each position, above a sentinel for the
# start of the word. Edges are sorted by end position, longest first, and every character has an edge.
_VITERBI_SQL = """
aggregate(
    edges,
    array({start}),
    (best, edge) -> {step},
    best -> aggregate(
        best,
        slice(best, 1, 1),
        (path, edge) -> if({leads_to_path}, array_prepend(path, edge), path),
        path -> flatten(transform(path, edge -> if({number} = {unknown}, {spelled}, array(int({number})))))))
"""


class _UnigramEdges:
    """SQL expression builder for unigram edges. On the stack, ``score`` is the cumulative path score.

    For both model types, ``stop`` is the edge's end offset and ``shortfall`` is the maximum piece length
    minus the edge's length.
    """

    schema = UNIGRAM_PIECES_SCHEMA
    start = "named_struct('stop', -1, 'shortfall', 0, 'number', 0, 'score', 0D)"

    def __init__(self, model: PieceModel, max_piece_length: int) -> None:
        self._longest = max_piece_length
        self.unknown = {
            "number": model.unknown_number,
            "score": f"{model.unknown_score}D",
        }

    def make(self) -> str:
        return "struct(stop, shortfall, number, score)"

    def read(self, edge: str, field: str) -> str:
        return f"{edge}.{field}"

    def step(self) -> str:
        score = f"best[size(best) - 1 - edge.stop + {self._longest} - edge.shortfall].score + edge.score"
        entry = f"struct(edge.stop AS stop, edge.shortfall AS shortfall, edge.number AS number, {score} AS score)"
        return f"""CASE
            WHEN edge.stop = size(best) THEN array_prepend(best, {entry})
            WHEN {score} > best[0].score THEN array_prepend(slice(best, 2, edge.stop), {entry})
            ELSE best
        END"""


class _MergeEdges:
    """SQL expression builder for BPE edges.

    Integers group and sort much faster than structs, so edges are bit-packed into a bigint when they fit.
    """

    schema = BPE_PIECES_SCHEMA
    start = "edges[0]"

    def __init__(self, model: PieceModel, max_piece_length: int) -> None:
        max_number = len(model.numbered_ids) - 1
        self.unknown = {
            "reach": 0,
            "span": max_number,
            "head": 0,
            "number": model.unknown_number,
        }
        max_values = {
            "stop": MAX_LATTICE_CHARS,
            "shortfall": max_piece_length - 1,
            "reach": max_piece_length - 1,
        }
        max_values |= dict.fromkeys(("span", "head", "number"), max_number)
        self._bits = {field: value.bit_length() for field, value in max_values.items()}
        widths = list(self._bits.values())
        self._shifts = {
            field: sum(widths[i + 1 :]) for i, field in enumerate(self._bits)
        }
        self._packed = sum(widths) <= _PACKED_BITS

    def make(self) -> str:
        if not self._packed:
            return f"struct({', '.join(self._bits)})"
        return " | ".join(
            f"shiftleft(bigint({field}), {shift})"
            for field, shift in self._shifts.items()
        )

    def read(self, edge: str, field: str) -> str:
        if not self._packed:
            return f"{edge}.{field}"
        shifted = (
            f"shiftright({edge}, {shift})" if (shift := self._shifts[field]) else edge
        )
        return (
            shifted
            if field == "stop"
            else f"({shifted} & {(1 << self._bits[field]) - 1})"
        )

    def step(self) -> str:
        stop, reach, span, head = (
            self.read("edge", field) for field in ("stop", "reach", "span", "head")
        )
        preceding_number = self.read(f"best[int({reach})]", "number")
        # Masking wraps a negative difference to a large positive value, so one comparison checks both bounds.
        is_valid_merge = f"(({preceding_number} - {head}) & {2**31 - 1}) <= {span}"
        return f"if({stop} = size(best) AND {is_valid_merge}, array_prepend(best, edge), best)"


class Lattice:
    """Word segmenter backed by a model's piece table. Tasks access the model through ``broadcast_model``."""

    def __init__(
        self, spark: SparkSession, model: PieceModel, broadcast_model: Broadcast
    ) -> None:
        self._model = model
        self._shared_model = broadcast_model
        rows = self._model.piece_rows()
        self._longest = max(len(row[0]) for row in rows)
        self._kind = (_MergeEdges if self._model.is_bpe else _UnigramEdges)(
            self._model, self._longest
        )
        pieces = create_local_dataframe(spark, rows, self._kind.schema).withColumn(
            "key", F.xxhash64("piece")
        )
        self._pieces = materialize_as_table(pieces.coalesce(1))
        if self._pieces.select("key").distinct().count() < len(rows):
            raise ValueError("two pieces of the model have the same 64-bit hash")

    def segment(self, words: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its piece ``numbers``. Expects a materialised table of non-empty words.

        The aggregate copies its stack at each position, which takes quadratic time. Rare words longer than
        ``MAX_LATTICE_CHARS``, such as a line of dashes, fall back to SentencePiece, which gives the same pieces.
        """
        broadcast_model = self._shared_model

        def encode_long_words(long_words: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.number_words(long_words.to_pylist()),
                pa.list_(pa.int32()),
            )

        words = words.select("word")
        is_long = F.length("word") > MAX_LATTICE_CHARS
        long_words = (
            words.filter(is_long)
            .distinct()
            .select("word", F.arrow_udf(encode_long_words, "array<int>")("word"))
        )
        return (
            self._edges(words.filter(~is_long))
            .selectExpr("word", f"{self._viterbi()} AS numbers")
            .union(long_words)
        )

    def _edges(self, words: DataFrame) -> DataFrame:
        """Build each word's sorted ``edges`` from matching pieces and out-of-vocabulary characters.

        Repartitioning by word before the explode avoids a shuffle when grouping the edges. The join key
        is a hash, as Spark looks up integers much faster than strings; comparing the text rules out collisions.
        """
        [(total_chars,)] = words.selectExpr("coalesce(sum(length(word)), 0)").collect()
        substrings = (
            words.repartition(
                shard_count(words.sparkSession, total_chars, _TASK_CHARS), "word"
            )
            .distinct()
            .selectExpr("word", "explode(sequence(1, length(word))) AS stop")
            .selectExpr(
                "*", f"explode(sequence(1, least(stop, {self._longest}))) AS size"
            )
            .selectExpr("*", "substring(word, stop + 1 - size, size) AS part")
            .withColumn("key", F.xxhash64("part"))
        )
        matches = lookup_join(substrings, self._pieces, ["key"]).filter(
            "size = 1 OR piece = part"
        )
        field_exprs = [
            f"if(piece = part, {name}, {default}) AS {name}"
            for name, default in self._kind.unknown.items()
        ]
        edges = matches.selectExpr(
            "word", "stop", f"{self._longest} - size AS shortfall", *field_exprs
        )
        edges_by_word = edges.selectExpr(
            "word", f"{self._kind.make()} AS edge"
        ).groupBy("word")
        return edges_by_word.agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    def _viterbi(self) -> str:
        read_field = self._kind.read
        path_start = f"{read_field('path[0]', 'stop')} + {read_field('path[0]', 'shortfall')} - {self._longest}"
        return _VITERBI_SQL.format(
            start=self._kind.start,
            step=self._kind.step(),
            leads_to_path=f"{read_field('edge', 'stop')} = {path_start}",
            number=read_field("edge", "number"),
            unknown=self._model.unknown_number,
            spelled=self._spelled(
                f"substring(word, int({read_field('edge', 'stop')}), 1)"
            ),
        )

    def _spelled(self, char_sql: str) -> str:
        """Return SQL that encodes an out-of-vocabulary character as byte-fallback pieces or the unknown piece."""
        if not (byte_numbers := self._model.byte_numbers):
            return f"array({self._model.unknown_number})"
        hex_bytes = f"regexp_extract_all(hex({char_sql}), '..', 0)"
        return f"transform({hex_bytes}, byte -> array{tuple(byte_numbers)}[int(conv(byte, 16, 10))])"
