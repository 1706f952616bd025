"""Skill demand metrics: overall, per job field and per month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.distributed.ordered import top_n_per_group, with_rank
from wagelens.functions.dates import utc_month
from wagelens.functions.skills import SKILL_FEATURES, feature_label
from wagelens.functions.titles import FIELDS, field_slug, job_field

TOP_SKILLS = 20
MATRIX_SKILLS = 10
# 2**13 registers give a standard error of about 1.2%.
SKETCH_BITS = 13


def explode_with_total(array_col: Column) -> Column:
    """Explode an array with a null appended, so the null group gives the total row count in the same pass."""
    return F.explode(F.array_append(array_col, F.lit(None).cast("string")))


def skill_mentions(postings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per posting and ``skill``, with the given columns."""
    # A plain explode would make Spark evaluate the array twice, as it filters out empty arrays first.
    return postings.select(*columns, F.explode_outer("skills").alias("skill")).filter(
        "skill IS NOT NULL"
    )


def skill_counts(postings: DataFrame) -> DataFrame:
    """Count the postings that mention each skill."""
    return skill_mentions(postings).groupBy("skill").agg(F.count("*").alias("postings"))


def top_skills(postings: DataFrame, top_n: int = TOP_SKILLS) -> DataFrame:
    """Return the top skills by posting count, breaking ties by name."""
    return top_n_per_group(
        skill_counts(postings), [], "postings", "skill", "skill_rank", top_n
    )


def top_skills_by(postings: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return a ``top_skills`` array per ``key``, most frequent first. Groups without skills are omitted."""
    counts = skill_mentions(postings, key).groupBy(key, "skill").count()
    grouped = top_n_per_group(counts, [key], "count", "skill", "rank", top_n).groupBy(
        key
    )
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct("rank", "skill")))["skill"].alias(
            "top_skills"
        )
    )


def skill_flags(cleaned: DataFrame) -> DataFrame:
    """Return the binary posting-by-skill matrix in sparse form, one row per nonzero entry."""
    return cleaned.select(
        "posting_id", F.explode(F.expr(SKILL_FEATURES)).alias("feature")
    )


def companies_per_skill(postings: DataFrame) -> DataFrame:
    """Count postings with a company per skill, and estimate distinct companies with HyperLogLog."""
    return (
        skill_mentions(postings.filter("company IS NOT NULL"), "company")
        .groupBy("skill")
        .agg(
            F.count("*").alias("postings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("company", SKETCH_BITS)).alias(
                "companies"
            ),
        )
    )


class SkillDemand:
    """Skill share tables computed from a single pass over the cleaned postings.

    Counts are pivoted to one column per job field, so zero shares need no field-by-skill cross join.
    """

    def __init__(self, cleaned: DataFrame) -> None:
        exploded = cleaned.select(
            job_field(F.col("standardized_title")).alias("field"), "skills"
        ).select("field", explode_with_total(F.expr(SKILL_FEATURES)).alias("feature"))
        counts = materialize(
            exploded.groupBy("feature").agg(
                F.count("*").alias("postings"),
                *(
                    F.count_if(F.col("field") == field).alias(field_slug(field))
                    for field in FIELDS
                ),
            )
        )
        totals = counts.filter("feature IS NULL").collect()
        self._totals = (
            totals[0].asDict() if totals else dict.fromkeys(counts.columns, 0)
        )
        self._counts = counts.filter("feature IS NOT NULL").withColumn(
            "label", feature_label(F.col("feature"))
        )

    def shares(self) -> DataFrame:
        """Return each skill feature with its label and its share of all postings."""
        share = F.try_divide("postings", F.lit(self._totals["postings"]))
        return self._counts.select("feature", "label", "postings", share.alias("share"))

    def vocabulary(self) -> DataFrame:
        """Return all skill features ranked by share."""
        return with_rank(self.shares(), [], "postings", "feature", "share_rank")

    def top_shares(self, top_n: int = TOP_SKILLS) -> DataFrame:
        """Return the top rows of ``vocabulary`` without ranking every feature."""
        return top_n_per_group(
            self.shares(), [], "postings", "feature", "share_rank", top_n
        )

    def field_shares(self, field: str | None = None) -> DataFrame:
        """Return each feature's frequency in every job field with postings, optionally filtered to ``field``."""
        stack_args = ", ".join(
            f"'{name}', {self._totals[field_slug(name)]}L, {field_slug(name)}"
            for name in FIELDS
        )
        unpivoted = self._counts.selectExpr(
            "feature",
            "label",
            f"stack({len(FIELDS)}, {stack_args}) AS (field, field_postings, postings)",
        ).filter("field_postings > 0")
        if field is not None:
            unpivoted = unpivoted.filter(F.col("field") == field)
        frequency = F.try_divide("postings", "field_postings").alias("frequency")
        return unpivoted.select(
            "field", "feature", "label", "field_postings", "postings", frequency
        )

    def field_top_skills(
        self, top_n: int = TOP_SKILLS, field: str | None = None
    ) -> DataFrame:
        """Return the most frequent skills per job field, breaking ties by feature name."""
        shares = self.field_shares(field).select(
            "field", "feature", "label", "frequency"
        )
        return top_n_per_group(
            shares, ["field"], "frequency", "feature", "freq_rank", top_n
        )

    def field_matrix(self, top_n: int = MATRIX_SKILLS) -> DataFrame:
        """Pivot skill frequencies by job field, with nulls for skills outside a field's ``top_n``."""
        pivot_cols = (
            F.max(F.when(F.col("field") == field, F.col("frequency"))).alias(
                field_slug(field)
            )
            for field in FIELDS
        )
        return self.field_top_skills(top_n).groupBy("feature", "label").agg(*pivot_cols)


def monthly_demand(cleaned: DataFrame) -> DataFrame:
    """Compute each skill's share, rank and previous-month share per UTC month.

    ``previous_share`` is 0 if the previous month had postings but none with the skill, and null if
    it had no postings.
    """
    monthly_postings = cleaned.filter("collected_at IS NOT NULL").select(
        utc_month(F.col("collected_at")).alias("month_start"), "skills"
    )
    exploded = monthly_postings.select(
        "month_start", explode_with_total(F.col("skills")).alias("skill")
    )
    counts = materialize(
        exploded.groupBy("month_start", "skill").agg(F.count("*").alias("postings"))
    )
    skill_window = Window.partitionBy("skill").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(skill_window) == F.add_months(
        "month_start", -1
    )
    series = counts.withColumn(
        "previous", F.when(is_consecutive, F.lag("postings").over(skill_window))
    )
    monthly_totals = series.filter("skill IS NULL").selectExpr(
        "month_start", "postings AS total", "previous AS previous_total"
    )
    shares = lookup_join(
        series.filter("skill IS NOT NULL"), monthly_totals, ["month_start"]
    ).selectExpr(
        "month_start",
        "skill",
        "postings",
        "postings / total AS share",
        "coalesce(previous, 0) / previous_total AS previous_share",
    )
    return with_rank(shares, ["month_start"], "postings", "skill", "month_rank")
