"""Quality rules whose thresholds adapt to each language and source, in built-in functions only.

What is normal differs between corpora: German words are longer than English ones, and a forum
repeats more lines than a newspaper. So each measure is summarised per language and source in a
quantile sketch, and a document is rejected where it lies far outside what its own group shows.

No threshold and no spread is set by hand. A fence starts where Tukey puts it, some interquartile
ranges beyond a quartile. Most measures have a long tail of harmless documents, so the fence then
follows the tail: each further percentile that lies inside it takes the place of that quartile.
Junk that a gap separates from the rest stays outside, even if it is a fifth of the group.

The sketch is DDSketch (Masson, Rim and Lee, PVLDB 12(12), 2019): counts in buckets of equal
relative width. Sketches merge by adding counts, so thresholds do not depend on partitioning, and
the sketches of several crawls can be stored and combined with a union.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.distributed.joins import join_by_id, lookup_join
from wagelens.distributed.lineage import materialize_as_table
from wagelens.llm.frames import get_document_texts, deduplicate_by_id

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SKETCH_ERROR = 0.005

_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)
_BUCKET_RATIO = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)


@dataclass(frozen=True)
class QualityMetric:
    """A ratio of two counts."""

    name: str
    count: str
    per: str
    can_be_too_low: bool = False

    def value(self, added: Column | int) -> Column:
        return F.try_divide(F.col(self.count) + added, self.per)


QUALITY_METRICS = (
    QualityMetric("word_length", "word_chars", "n_words", can_be_too_low=True),
    QualityMetric("symbols", "n_symbols", "n_words"),
    QualityMetric("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityMetric("repeated_words", "n_repeat_words", "n_words"),
    QualityMetric("capitals", "n_capitals", "word_chars"),
    QualityMetric("non_letters", "n_non_letters", "word_chars"),
)


@dataclass(frozen=True)
class QualitySettings:
    """A fence lies ``spreads`` times as far beyond a percentile as that lies from the opposite quartile.

    A source with fewer than ``min_documents`` is judged by its language, and such a language by
    the whole corpus.
    """

    spreads: float = 3.0
    min_documents: int = 100


def count_text_features(documents: DataFrame) -> DataFrame:
    """Per ``doc_id``, with ``lang`` and ``source``: the counts that the measures are made of.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words in any three-word window that occurs twice or more.
    """
    split = get_document_texts(documents, "lang", "source").withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    windows = "transform(slice(words, 3, size(words)), (third, i) -> concat(words[i], ' ', words[i + 1], ' ', third))"
    # Sorting brings equal windows together. Most texts have none, which a hash set shows faster.
    ordered = """if(size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (text, start) -> struct(text, start))))"""
    repeated = "filter(ordered, (w, i) -> w.text = get(ordered, i - 1).text OR w.text = get(ordered, i + 1).text)"
    covered = f"array_distinct(flatten(transform({repeated}, w -> array(w.start, w.start + 1, w.start + 2))))"
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.expr(covered)),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
    }
    windowed = split.withColumn("windows", F.expr(windows)).withColumn(
        "ordered", F.expr(ordered)
    )
    return windowed.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )


def build_metric_sketches(counts: DataFrame) -> DataFrame:
    """The number ``n`` of documents per ``lang``, ``source``, ``measure`` and ``bucket``.

    Documents that fail the base rules are left out. Every count is raised by one, so that a group
    without any symbol still has a spread: that which a single symbol makes in its documents.
    """
    pairs = F.array(
        *(
            F.struct(F.lit(m.name).alias("measure"), m.value(added=1).alias("value"))
            for m in QUALITY_METRICS
        )
    )
    values = counts.filter(f"NOT ({_FAILS_BASE_RULES})").select(
        "lang", "source", F.inline(pairs)
    )
    bucket = F.ceil(F.log(_BUCKET_RATIO, "value"))
    return values.groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def compute_thresholds(
    sketches: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """The ``limits`` of each measure for every ``scope`` that is large enough, and for the corpus.

    A scope is the JSON array of a language and a source, of a language alone, or of nothing.
    """
    scoped = sketches.select(
        F.explode(F.array(*_scope_columns())).alias("scope"), "measure", "bucket", "n"
    )
    merged = scoped.groupBy("scope", "measure", "bucket").agg(F.sum("n").alias("n"))
    sketch = Window.partitionBy("scope", "measure")
    placed = merged.withColumns(
        {
            "value": 2 * F.pow(F.lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1),
            "reached": F.sum("n").over(sketch.orderBy("bucket")),
            "size": F.sum("n").over(sketch),
        }
    ).filter(f"size >= {settings.min_documents} OR scope = '[]'")
    held = "array_repeat(value, int(100 * reached DIV size - 100 * (reached - n) DIV size))"
    percentiles = placed.groupBy("scope", "measure").agg(
        F.expr(f"sort_array(flatten(collect_list({held}))) AS p")
    )
    rising = F.slice("p", 1, 99)
    limits = F.struct(
        _outlier_threshold(F.reverse(rising), settings).alias("low"),
        _outlier_threshold(rising, settings).alias("high"),
    )
    by_measure = F.map_from_entries(F.collect_list(F.struct("measure", limits)))
    return percentiles.groupBy("scope").agg(by_measure.alias("limits"))


def evaluate_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """``count_text_features`` with ``base_failed``, ``kept`` and the measures that are ``outliers``.

    Whatever its group, a document fails with fewer than 50 words or with more than half of them
    in repeated windows. It is kept if it neither fails so nor is an outlier. As the ratios of a short
    text are noisy, a count must lie beyond a threshold by more than its standard error to make one.
    A null text has no words, a very long one is counted whole, and a null language or source is a
    group like any other. Rows without an id are left out, rows that share one count once, other
    columns are ignored, and an empty table gives an empty result.
    """
    counts = materialize_as_table(count_text_features(documents))
    limits = materialize_as_table(
        compute_thresholds(build_metric_sketches(counts), settings)
    )
    choices = (
        counts.select("lang", "source")
        .distinct()
        .select(
            _scope_columns()[0].alias("group"),
            F.posexplode(F.array(*_scope_columns())).alias("breadth", "scope"),
        )
    )
    offered = lookup_join(choices, limits, ["scope"], "inner")
    narrowest = offered.groupBy("group").agg(
        F.min_by("limits", "breadth").alias("limits")
    )

    def if_outside(measure: QualityMetric) -> Column:
        limit = F.col("limits")[measure.name]
        error = F.sqrt(measure.count)
        too_low = (measure.value(error) < limit["low"]) & measure.can_be_too_low
        return F.when(too_low | (measure.value(-error) > limit["high"]), measure.name)

    outliers = F.array_compact(F.array(*map(if_outside, QUALITY_METRICS)))
    base_failed = F.expr(_FAILS_BASE_RULES)
    return lookup_join(
        counts.withColumn("group", _scope_columns()[0]), narrowest, ["group"]
    ).select(
        *counts.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
    )


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns; of repeated ids, the row it judged."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    rejected = evaluate_quality(documents, settings).filter("NOT kept").select("doc_id")
    return join_by_id(documents, rejected, "doc_id", "left_anti")


def _outlier_threshold(percentiles: Column, settings: QualitySettings) -> Column:
    """The threshold beyond the last of 99 percentiles, which may rise or fall."""
    quartile = percentiles[24]

    def follow(edge: Column, further: Column) -> Column:
        return F.when(
            F.abs(further - edge) <= settings.spreads * F.abs(edge - quartile), further
        ).otherwise(edge)

    tail = F.slice(percentiles, 76, 24)
    return F.aggregate(
        tail,
        percentiles[74],
        follow,
        lambda edge: edge + settings.spreads * (edge - quartile),
    )


def _scope_columns() -> list[Column]:
    """The scopes that a row belongs to, narrowest first."""
    return [
        F.to_json(F.array("lang", "source")),
        F.to_json(F.array("lang")),
        F.lit("[]"),
    ]
