"""Feature importance rankings for the salary models, and the skill importance report by job field."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.ordered import top_n_per_group, with_rank
from wagelens.functions.skills import FEATURE_PREFIX, feature_label
from wagelens.functions.titles import FIELDS
from wagelens.models.trees import MODEL_NAMES

CHART_FEATURES = 15
REPORT_LINES = 10

# Text templates for the skill report.
REPORT_TITLE = "# Skill Importance Analysis by Job Field"
REPORT_SECTIONS: Mapping[str, str] = {
    "common_line": "### Most Common Skills",
    "important_line": "### Most Important Skills for Salary",
}
COMMON_LINE = "%d. %s - Present in %s%% of job postings"
IMPORTANT_LINE = "%d. %s - Importance score: %s"


def rank_features(importances: DataFrame) -> DataFrame:
    """Rank features within each model, adding ``label`` and ``importance_rank``."""
    return with_rank(
        _with_feature_labels(importances),
        ["model"],
        "importance",
        "feature",
        "importance_rank",
    )


def top_features(importances: DataFrame, count: int = CHART_FEATURES) -> DataFrame:
    """Return the top ``count`` rows per model of ``rank_features``, without computing the full ranking."""
    return top_n_per_group(
        _with_feature_labels(importances),
        ["model"],
        "importance",
        "feature",
        "importance_rank",
        count,
    )


def skill_importances(importances: DataFrame) -> DataFrame:
    """Return skill feature importances from the random forest, falling back to the other model."""
    skills = importances.filter(F.col("feature").startswith(FEATURE_PREFIX))
    for model_name in MODEL_NAMES:
        model_skills = skills.filter(F.col("model") == model_name)
        if not model_skills.isEmpty():
            break
    return model_skills.select("feature", "importance")


def rank_by_importance(top_skills: DataFrame, importances: DataFrame) -> DataFrame:
    """Rank each field's top skills by importance (0 if missing), breaking ties by frequency rank.

    ``importances`` has one row per feature, or per field and feature.
    """
    join_keys = [name for name in ("field", "feature") if name in importances.columns]
    scored = lookup_join(
        top_skills, importances.select(*join_keys, "importance"), join_keys
    ).select(
        *top_skills.columns, F.coalesce("importance", F.lit(0.0)).alias("importance")
    )
    importance_window = Window.partitionBy("field").orderBy(
        F.desc("importance"), "freq_rank"
    )
    return scored.withColumn("importance_rank", F.row_number().over(importance_window))


def build_report_lines(ranking: DataFrame, count: int = REPORT_LINES) -> DataFrame:
    """Format the report's frequency and importance lines, with one row per field and ``line_no``."""
    # format_number rounds exact ties to even, which format_string does not.
    frequency_expr = f"format_string('{COMMON_LINE}', freq_rank, label, format_number(frequency * 100, 1))"
    importance_expr = f"format_string('{IMPORTANT_LINE}', importance_rank, label, format_number(importance, 4))"
    lines = ranking.selectExpr(
        "field",
        f"stack(2, freq_rank, {frequency_expr}, NULL, importance_rank, NULL, {importance_expr})"
        " AS (line_no, common_line, important_line)",
    )
    grouped = lines.filter(F.col("line_no") <= count).groupBy("field", "line_no")
    return grouped.agg(*(F.max(name).alias(name) for name in REPORT_SECTIONS))


def render_report_markdown(lines: list[Row]) -> str:
    """Render the Markdown report from the collected output of ``build_report_lines`` (a few rows per job field)."""
    blocks = [REPORT_TITLE]
    for field in FIELDS:
        rows = sorted(
            (row for row in lines if row.field == field), key=lambda row: row.line_no
        )
        if rows:
            blocks.append(f"## {field}")
            for column, heading in REPORT_SECTIONS.items():
                blocks.append("\n".join([heading, *(row[column] for row in rows)]))
    return "\n\n".join(blocks) + "\n"


def _with_feature_labels(importances: DataFrame) -> DataFrame:
    return importances.select(
        "model", "feature", feature_label(F.col("feature")).alias("label"), "importance"
    )
