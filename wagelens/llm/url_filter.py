"""Judges URLs by allow and block rules on hosts and paths, in built-in functions only.

As in the Safe Browsing protocol, a URL is expanded into the combinations of host suffix and path
prefix that a rule could name, which turns matching into equi-joins. The first join needs only four
bytes of each rule's digest, so it can be broadcast for lists whose rules cannot. The few
expressions that pass it are confirmed against the full digests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import join_by_id, lookup_join
from wagelens.distributed.lineage import materialize_as_table
from wagelens.functions.expressions import nested_literal
from wagelens.functions.hashing import fingerprint
from wagelens.llm.frames import deduplicate_by_id

RULES_SCHEMA = "host string, path string, verdict string"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Per ``page_id``: the ``host`` and ``path`` of its ``url``, the ``rule`` that fits and the ``verdict``.

    A rule (``RULES``) fits its host and all subdomains if the path starts with its path. The
    longest rule wins, then the one with the longer host, then 'block' over 'allow'. A rule's null
    path is empty; a rule without a host, or with any other verdict, is ignored.

    If no rule fits, ``rule`` is null. The verdict is then that of the host without user, port and
    final dot, so that these evade nothing; failing that it is ``default``. A URL that is null or
    lacks a host is blocked, and a very long one is judged like any other. Rows without an id are left
    out, rows that share one count once, other columns are ignored, and either table may be empty.
    """
    url = F.coalesce("url", F.lit(""))
    urls = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url").select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = materialize_as_table(_hash_rules(rules))
    prefix = F.substring("digest", 1, PREFIX_BYTES).alias("prefix")
    expressions = _expand_url_keys(urls, rules).select("*", prefix)
    suspects = lookup_join(
        expressions, rules.select(prefix).distinct(), ["prefix"], "left_semi"
    )
    confirmed = lookup_join(suspects, rules, ["digest"], "inner").withColumn(
        "rule", F.concat("host", "path")
    )
    precedence = F.struct("as_written", F.length("rule"), F.length("host"))
    outcome = F.struct(
        F.when(F.col("as_written"), F.col("rule")).alias("rule"), "verdict"
    )
    winners = confirmed.groupBy("page_id").agg(
        F.max_by(outcome, precedence).alias("winner")
    )
    otherwise = F.when(F.col("host") == "", "block").otherwise(default)
    return urls.join(winners, "page_id", "left").select(
        *urls.columns,
        "winner.rule",
        F.coalesce("winner.verdict", otherwise).alias("verdict")
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """One row, with all its columns, for each page that ``judge_urls`` allows."""
    blocked = (
        apply_url_rules(pages, rules, default)
        .filter("verdict = 'block'")
        .select("page_id")
    )
    return join_by_id(
        deduplicate_by_id(pages, "page_id", "url"), blocked, "page_id", "left_anti"
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    usable = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    strictest = usable.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    return strictest.withColumn("digest", fingerprint(F.col("host"), F.col("path")))


def _expand_url_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``digest`` of each expression of each page, for the host ``as_written`` and bare.

    Only the numbers of labels and the path lengths that some rule has are tried, so a very long
    URL has no more expressions than the rules have shapes.
    """
    shapes = rules.selectExpr(
        r"collect_set(size(split(host, '\\.')))", "collect_set(length(path))"
    )
    depths, lengths = (
        nested_literal(sorted(values), "array<int>") for values in shapes.first()
    )
    forms = F.array_distinct(
        F.array("host", F.regexp_replace("host", _HOST_STRIP_PATTERN, ""))
    )
    hosts = urls.select("page_id", "path", F.posexplode(forms).alias("form", "name"))
    cuts = (
        hosts.withColumn("labels", F.split("name", r"\."))
        .withColumn(
            "depth",
            F.explode(F.filter(depths, lambda depth: depth <= F.size("labels"))),
        )
        .withColumn(
            "length",
            F.explode(F.filter(lengths, lambda length: length <= F.length("path"))),
        )
    )
    suffix = F.array_join(F.slice("labels", -F.col("depth"), F.col("depth")), ".")
    digest = fingerprint(suffix, F.left("path", "length"))
    return cuts.select(
        "page_id", (F.col("form") == 0).alias("as_written"), digest.alias("digest")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
