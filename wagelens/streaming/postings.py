"""Streaming jobs that process collected postings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.dates import utc_date
from wagelens.models.evaluation import predict_per_model
from wagelens.models.features import INPUT_COLUMNS
from wagelens.models.store import ModelStore
from wagelens.models.trees import BOOSTING
from wagelens.operators import cleaning, listings
from wagelens.operators.demand import skill_mentions
from wagelens.sources.merged_table import sum_by
from wagelens.sources.tables import column_names
from wagelens.streaming.job import StreamingJob

PERIOD_DAYS = 7


class PostingDeduplication(StreamingJob):
    """Deduplicates postings, keeping the first occurrence even if it arrives out of order."""

    SCHEMA = """
        posting_id bigint, job_title string, company string, description string, salary string,
        sightings bigint, last_seen timestamp
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        aggregations = {
            "sightings": F.sum("sightings"),
            "last_seen": F.max("last_seen"),
        }
        combine = partial(cleaning.first_copies, totals=aggregations)
        self._postings = self.table(
            "postings", self.SCHEMA, combine, cleaning.ADVERT_KEY
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        complete_df = cleaning.conform_schema(raw_df).filter(cleaning.IS_COMPLETE)
        observations_df = complete_df.selectExpr(
            "*", "1L AS sightings", "collected_at AS last_seen"
        )
        return observations_df.select(*column_names(self.SCHEMA))

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self._postings.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._postings.read()


class DailyCoverage(StreamingJob):
    """Counts postings, incomplete rows and parseable salaries per UTC day and source."""

    SCHEMA = "collected_on date, source string, postings bigint, incomplete bigint, salaried bigint, pay double"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._days = self.table("days", self.SCHEMA, sum_by("collected_on", "source"))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        conformed_df = cleaning.conform_schema(
            raw_df.filter("collected_at IS NOT NULL"), as_stored=["source"]
        )
        postings_df = cleaning.with_row_features(conformed_df).withColumn(
            "collected_on", utc_date(F.col("collected_at"))
        )
        return postings_df.selectExpr(
            "collected_on",
            "source",
            "1L AS postings",
            f"bigint(NOT ({cleaning.IS_COMPLETE})) AS incomplete",
            "bigint(salary_avg IS NOT NULL) AS salaried",
            "salary_avg AS pay",
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self._days.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return (
            self._days.read()
            .withColumn("mean_salary", F.try_divide("pay", "salaried"))
            .drop("pay")
        )


class WeeklySkillDemand(StreamingJob):
    """Counts postings per skill over sliding seven-day windows starting at each UTC midnight."""

    SCHEMA = "period_start date, skill string, postings bigint"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._periods = self.table(
            "periods", self.SCHEMA, sum_by("period_start", "skill")
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        postings_df = cleaning.with_row_features(
            cleaning.conform_schema(raw_df.filter("collected_at IS NOT NULL"))
        )
        return skill_mentions(postings_df, utc_date(F.col("collected_at")).alias("day"))

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        # Pre-aggregate by day before exploding; a sliding window would replicate every input row seven times.
        period_start_expr = (
            f"explode(sequence(date_sub(day, {PERIOD_DAYS - 1}), day)) AS period_start"
        )
        daily_counts_df = batch_df.groupBy("day", "skill").agg(
            F.count("*").alias("postings")
        )
        self._periods.merge(
            batch_id, daily_counts_df.selectExpr(period_start_expr, "skill", "postings")
        )

    def read(self) -> DataFrame:
        return self._periods.read()


class ListingSessionization(StreamingJob):
    """Tracks how long listings stay open; a late-arriving observation can merge two sessions into one."""

    SCHEMA = """
        source string, job_id string, first_seen timestamp, last_seen timestamp, sightings bigint,
        open_seconds bigint
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._spells = self.table(
            "spells", self.SCHEMA, listings.merge_spells, listings.LISTING_KEY
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            listings.extract_observations(raw_df)
            .selectExpr("*", "0L AS open_seconds")
            .select(*column_names(self.SCHEMA))
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self._spells.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._spells.read()


class SalaryScoring(StreamingJob):
    """Predicts the salary of each complete posting with a saved model, without retraining."""

    SCHEMA = """
        posting_id bigint, standardized_title string, standardized_location string,
        experience_years int, skills_count int, prediction double
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        models_dir: str,
        model_name: str = BOOSTING,
    ) -> None:
        super().__init__(spark, location)
        model_store = ModelStore(spark, models_dir)
        self._models = model_store.models([model_name])
        self._with_location = cleaning.make_location_labeller(
            model_store.frequent_locations()
        )
        self._estimates = self.table("estimates", self.SCHEMA)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        postings_df = cleaning.with_row_features(
            cleaning.conform_schema(raw_df).filter(cleaning.IS_COMPLETE)
        )
        return postings_df.select(
            "posting_id",
            "location",
            *(name for name in INPUT_COLUMNS if name in postings_df.columns),
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self._estimates.merge(
            batch_id, predict_per_model(self._models, self._with_location(batch_df))
        )

    def read(self) -> DataFrame:
        return self._estimates.read()
