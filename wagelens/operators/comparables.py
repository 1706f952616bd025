"""Find comparable salaried postings to indicate what postings without a salary may pay.

This is an exact nearest-neighbour search on skill sets. Postings with the same title, location and skills
share a profile. A few hundred skills appear in most postings, so joining on skill would grow quadratically
with market size. Instead, each market is partitioned into tiles of bounded size. Each task computes the
skill overlap between a profile and a whole tile with vectorized operations and returns only the top matches.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.distributed.joins import TILE_COLUMNS, lookup_join, with_tiles
from wagelens.distributed.lineage import materialize_as_table
from wagelens.distributed.ordered import top_n_per_group
from wagelens.distributed.workers import register_pickle_by_value
from wagelens.functions.hashing import fingerprint

register_pickle_by_value(__name__)

MARKET = ("standardized_title", "standardized_location")
COMPARED_COLUMNS = ("posting_id", *MARKET, "salary_avg", "skills")
MATCHES = 5
MIN_PERCENT = 50
TILE_POSTINGS = 50_000

_BATCH_ROWS = 10_000
_MATCH_SCHEMA = pa.schema(
    {
        "profile": pa.binary(),
        "similarity": pa.float64(),
        "comparable_id": pa.int64(),
        "comparable_salary": pa.float64(),
    }
)


def find_comparables(
    cleaned: DataFrame, matches: int = MATCHES, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Match each unsalaried posting to the most similar salaried ones with the same standardized title and location.

    ``similarity`` is the Jaccard index of the skill sets and must be at least ``min_percent`` percent.
    ``match_rank`` starts at 1, with ties broken by lowest id. Postings without skills are excluded.
    """
    profile = fingerprint(*map(F.col, MARKET), F.to_json("skills")).alias("profile")
    postings = materialize_as_table(cleaned.select(*COMPARED_COLUMNS, profile)).where(
        "size(skills) > 0"
    )
    eligible = postings.dropna(subset=list(MARKET))
    queries = materialize_as_table(
        eligible.where("salary_avg IS NULL")
        .select("profile", *MARKET, "skills")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("profile").orderBy("posting_id")
    )
    salaried = eligible.where("salary_avg IS NOT NULL").withColumn("n", row_number)
    corpus = materialize_as_table(
        salaried.where(F.col("n") <= matches).drop("profile", "n")
    )
    tiled_queries, tiled_corpus = with_tiles(
        queries, corpus, MARKET, "profile", "posting_id", TILE_POSTINGS
    )
    tile_key = F.to_json(F.struct(*MARKET, *TILE_COLUMNS)).alias("tile")
    num_partitions = max(
        4 * cleaned.sparkSession.sparkContext.defaultParallelism,
        corpus.count() // TILE_POSTINGS,
    )
    candidates = (
        tiled_queries.unionByName(tiled_corpus, allowMissingColumns=True)
        .repartition(num_partitions, *MARKET, *TILE_COLUMNS)
        .sortWithinPartitions(
            *MARKET, *TILE_COLUMNS, F.isnotnull("profile"), F.size("skills")
        )
        .select(tile_key, "profile", "posting_id", "salary_avg", "skills")
        .mapInArrow(
            partial(_search_tiles, matches, min_percent),
            from_arrow_schema(_MATCH_SCHEMA),
        )
    )
    top_matches = top_n_per_group(
        candidates, ["profile"], "similarity", "comparable_id", "match_rank", matches
    )
    match = F.struct("match_rank", "comparable_id", "similarity", "comparable_salary")
    matches_by_profile = top_matches.groupBy("profile").agg(
        F.collect_list(match).alias("matches")
    )
    unsalaried = postings.where("salary_avg IS NULL").select("posting_id", "profile")
    return lookup_join(unsalaried, matches_by_profile, ["profile"], "inner").select(
        "posting_id", F.inline("matches")
    )


def _search_tiles(
    matches: int, min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches for each profile in each tile.

    Rows must be grouped by tile, with salaried postings first, then profiles sorted by skill count.
    """

    def iter_matches() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile_rows in groupby(rows, itemgetter(0)):
            salaried, index = [], None
            for _, profile, posting_id, salary, skills in tile_rows:
                if profile is None:
                    salaried.append((posting_id, salary, skills))
                elif salaried:
                    index = index or _TileIndex(salaried, min_percent)
                    yield from (
                        (profile, *match) for match in index.closest(skills, matches)
                    )

    match_rows = iter_matches()
    while batch_rows := list(islice(match_rows, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_MATCH_SCHEMA)


class _TileIndex:
    """Inverted index from skill to posting positions in a tile, with common skills cached as dense 0/1 vectors."""

    _COMMON_ONE_IN = 128

    def __init__(
        self, postings: list[tuple[int, float, list[str]]], min_percent: int
    ) -> None:
        self._postings = sorted(postings, key=itemgetter(0))
        self._percent = min_percent
        self._sizes = np.array([len(skills) for *_, skills in self._postings])
        self._count_type = np.min_scalar_type(self._sizes.max() + 1)
        self._places = defaultdict(list)
        self._vectors = {}
        self._needed = {}
        for position, (*_, skills) in enumerate(self._postings):
            for skill in skills:
                self._places[skill].append(position)

    def closest(
        self, skills: list[str], matches: int
    ) -> list[tuple[float, int, float]]:
        """Return (similarity, id, salary) for the most similar postings that meet the similarity threshold."""
        overlap = np.zeros(len(self._sizes), self._count_type)
        for skill in set(skills):
            if skill in self._vectors:
                overlap += self._vectors[skill]
            elif positions := self._places.get(skill):
                overlap[positions] += 1
                if len(positions) * self._COMMON_ONE_IN >= len(overlap):
                    self._vectors[skill] = np.zeros_like(overlap)
                    self._vectors[skill][positions] = 1
        [candidates] = (overlap >= self._least_shared(len(skills))).nonzero()
        scores = overlap[candidates] / (
            self._sizes[candidates] + len(skills) - overlap[candidates]
        )
        top_k = (-scores).argsort(kind="stable")[:matches]
        return [
            (score, *self._postings[i][:2])
            for score, i in zip(scores[top_k].tolist(), candidates[top_k].tolist())
        ]

    def _least_shared(self, size: int) -> np.ndarray:
        if size not in self._needed:
            min_overlap = -(
                -self._percent * (size + self._sizes) // (100 + self._percent)
            )
            self._needed = {
                size: min_overlap.clip(1, self._sizes + 1).astype(self._count_type)
            }
        return self._needed[size]
