"""Detect and redact credentials, including multi-part credentials.

Some patterns identify a secret on their own. Others, such as forty random characters, a username or
a database address, are common and harmless in isolation. These weak matches are reported only when
an interval join finds a complementary match nearby in the same paragraph: a secret requires an
identifier or an endpoint, and either of those requires a secret.
"""

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.distributed.joins import join_by_id
from wagelens.distributed.lineage import materialize_as_table
from wagelens.llm import arrays
from wagelens.llm.frames import (
    get_document_ids,
    get_document_texts,
    deduplicate_by_id,
    unique_column_name,
)

MAX_LINK_DISTANCE = 300
PLACEHOLDER = "[REDACTED]"

_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_FINDING_FIELDS = ("start", "detector", "value_start", "end", "kind", "role", "linked")
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "scope": pa.int32(),
        "start": pa.int32(),
        "value_start": pa.int32(),
        "end": pa.int32(),
        "detector": pa.int32(),
        "kind": pa.string(),
        "role": pa.string(),
        "weak": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Detector:
    """Regex detector for one credential component. The pattern must be valid in both Python and RE2.

    Matching uses ASCII mode. The value is the last capture group, or the whole match if there is none.
    Values shorter than ``min_value`` are dropped.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    pattern: str
    min_value: int = 0
    weak: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, value_start, value_end)`` for each non-overlapping match, from left to right."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value_group = match.lastindex or 0
            if len(match[value_group]) >= self.min_value:
                yield match.start(), match.start(value_group), match.end(value_group)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# Private key lines may be indented, JSON-escaped or joined by spaces, and may be preceded by headers.
_KEY_BODY = (
    r"(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*|[A-Za-z0-9+/=]+"
    r"|[\r\n][\x20\t]*|\\[rn/]|\x20[A-Za-z0-9+/]{40}|\x20[A-Za-z0-9+/]+=)+"
)

CORE_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    Detector("access", "identifier", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", "secret", r"[0-9a-f]{32,}"),
)
DETECTORS = (
    *CORE_DETECTORS,
    Detector(
        "private_key",
        "secret",
        rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----({_KEY_BODY})",
    ),
    Detector("url_password", "secret", r"://[^\s:/@]{1,64}:([^\s/@]{1,128})@"),
    Detector(
        "authorization",
        "secret",
        rf"(?i)authorization{_ASSIGNMENT_PATTERN}(?:bearer|basic)\x20+([A-Za-z0-9+/_.=~-]+)",
        16,
    ),
    Detector(
        "service_token",
        "secret",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{20,}",
    ),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?:\buser(?:_?name)?|\blogin|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]+)",
        min_value=3,
        weak=True,
    ),
    Detector(
        "short_password",
        "secret",
        rf"""(?i)(?:password|passwd|\bpass|\bpwd){_ASSIGNMENT_PATTERN}([^\s"']+)""",
        4,
        weak=True,
    ),
    Detector("random_key", "secret", r"[A-Za-z0-9+/]{40,}={0,2}", weak=True),
    Detector(
        "endpoint",
        "endpoint",
        r"(?i)\b(?:(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh|ldaps?|s3)://"
        rf"|https?://api\.|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})[A-Za-z0-9._:/@-]+",
        weak=True,
    ),
)


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return one row per finding: ``doc_id``, offsets, ``detector`` index, ``kind``, ``role`` and ``linked``.

    ``start``, ``value_start`` and the exclusive ``end`` are zero-based code point offsets.
    ``linked`` is true if the same paragraph has a non-overlapping complementary match at most
    ``max_distance`` characters away. Findings of different kinds may overlap.

    Null text has no findings, and long text is not truncated. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input returns an empty result.
    """
    raw_matches = get_document_texts(documents).mapInArrow(
        partial(_detect, detectors), from_arrow_schema(_MATCH_SCHEMA)
    )
    matches = materialize_as_table(raw_matches)
    links = _link_nearby_matches(matches, max_distance).withColumn(
        "linked", F.lit(True)
    )
    flagged_matches = matches.join(
        links, ["doc_id", "detector", "start"], "left"
    ).fillna({"linked": False})
    return flagged_matches.where("linked OR NOT weak").select(
        "doc_id", *_FINDING_FIELDS
    )


def scan_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return every ``doc_id`` with its ``find_secrets`` results in a ``findings`` array, sorted by start and detector."""
    findings_by_doc = _group_by_document(
        find_secrets(documents, detectors, max_distance), "findings"
    )
    scanned = join_by_id(get_document_ids(documents), findings_by_doc, "doc_id")
    return scanned.withColumn("findings", F.coalesce("findings", F.array()))


def redact_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each detected value in ``text`` with ``PLACEHOLDER``.

    Returns one row per ``doc_id`` with all input columns. Overlapping values share one placeholder.
    Text without findings, including null text, is unchanged.
    """
    findings_col = unique_column_name(documents, "findings")
    findings_by_doc = _group_by_document(
        find_secrets(documents, detectors, max_distance), findings_col
    )
    joined = join_by_id(
        deduplicate_by_id(documents, "doc_id", "text"), findings_by_doc, "doc_id"
    )
    text_to_redact = F.when(F.col(findings_col).isNotNull(), F.make_valid_utf8("text"))
    redacted = F.arrow_udf(_redact, "string")(text_to_redact, findings_col)
    return joined.withColumn("text", F.coalesce(redacted, "text")).drop(findings_col)


def _link_nearby_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the keys of matches that have a complementary match within ``max_distance``.

    The interval join runs as an equi-join on bins of ``max_distance`` characters, so each match is
    compared only with its neighbours, regardless of how many matches the paragraph contains.
    """
    bin_size = max(max_distance, 1)

    def explode_bins(margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(start - {margin}, 0) DIV {bin_size}, (bigint(end) + {margin}) DIV {bin_size})"
        return matches.selectExpr(
            "*", f"explode({bins_expr}) AS cell", "role = 'secret' AS is_secret"
        )

    join_condition = F.expr(
        f"""part.doc_id = other.doc_id AND part.scope = other.scope AND part.cell = other.cell
        AND part.is_secret = (NOT other.is_secret)
        AND greatest(other.start - part.end, part.start - other.end) BETWEEN 0 AND {max_distance}"""
    )
    linked = (
        explode_bins(max_distance)
        .alias("part")
        .join(explode_bins(0).alias("other"), join_condition, "left_semi")
    )
    return linked.select("doc_id", "detector", "start").distinct()


def _group_by_document(findings: DataFrame, output_col: str) -> DataFrame:
    return findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*_FINDING_FIELDS))).alias(output_col)
    )


def _detect(
    detectors: Sequence[Detector], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prefilter with RE2 in linear time, then extract offsets from the few matching texts with Python's ``re``."""
    combined_pattern = "|".join(f"(?:{detector.pattern})" for detector in detectors)
    for batch in arrays.slice_batches(batches):
        batch = batch.filter(pc.match_substring_regex(batch["text"], combined_pattern))
        doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        paragraph_breaks = [
            [match.start() for match in _PARAGRAPH_BREAK.finditer(text)]
            for text in texts
        ]
        matches = [
            (
                doc_ids[row],
                bisect(paragraph_breaks[row], span[0]),
                *span,
                detector_idx,
                detector.kind,
                detector.role,
                detector.weak,
            )
            for detector_idx, detector in enumerate(detectors)
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], detector.pattern)
            )
            for span in detector.spans(texts[row])
        ]
        if matches:
            yield pa.record_batch(
                [list(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
            )


def _redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
    def redact_spans(text: str, spans: list[dict]) -> str:
        chunks, cursor = [], 0
        for start, end in sorted((span["value_start"], span["end"]) for span in spans):
            if start >= cursor:
                chunks += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return "".join([*chunks, text[cursor:]])

    rows = zip(texts.to_pylist(), findings.to_pylist())
    return pa.array(
        [text and redact_spans(text, spans) for text, spans in rows], pa.string()
    )
