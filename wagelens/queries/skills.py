"""Queries for skill extraction, demand and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.operators import cooccurrence, demand
from wagelens.operators.cleaning import conform_schema
from wagelens.operators.tagging import (
    SkillTagger,
    with_advert_text,
    with_context_skills,
)
from wagelens.plans.collect import grow_dictionary, import_dictionary, retag
from wagelens.queries.inputs import (
    load_cleaned_postings,
    load_postings_with_features,
    load_raw_postings,
)
from wagelens.sources.dictionaries import read_dictionary_file, write_dictionary_files
from wagelens.sources.tables import input_path, read_input, repartition_small_scan


def dictionary_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract whole-word dictionary matches from each raw posting's text."""
    tagged = _tagger(spark, data_dir).with_dictionary_skills(
        _load_advert_texts(spark, data_dir), ["posting_id"], "skills"
    )
    return demand.skill_mentions(tagged, "posting_id")


def context_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tokens that follow an indicator word in each raw posting's text."""
    tagged = with_context_skills(_load_advert_texts(spark, data_dir), "skills")
    return demand.skill_mentions(tagged, "posting_id")


def retag_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag each stored posting and return its extracted, newly added and merged skills."""
    raw_path = input_path(data_dir, "raw_postings")
    terms_path = input_path(data_dir, "skill_terms")
    retagged = retag(spark, raw_path, terms_path, new_scratch_dir(spark, "retagged"))
    return retagged.select("posting_id", "tagged", "added", "skills")


def import_skill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dictionary from its CSV and list files, with tagged and missed posting counts per term."""
    csv_path, list_path = write_dictionary_files(
        read_input(spark, data_dir, "skill_terms"), new_scratch_dir(spark, "terms")
    )
    counts = import_dictionary(
        spark,
        list_path,
        input_path(data_dir, "raw_postings"),
        new_scratch_dir(spark, "imported"),
    )
    term_groups = F.sort_array(F.collect_set(F.nullif("term_group", F.lit(""))))
    return (
        read_dictionary_file(spark, csv_path)
        .groupBy("term")
        .agg(term_groups.alias("term_groups"))
        .join(counts, "term")
    )


def grow_skill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all stored and context tags to the dictionary, counting tagged and newly tagged postings per term."""
    raw_path = input_path(data_dir, "raw_postings")
    terms_path = input_path(data_dir, "skill_terms")
    return grow_dictionary(spark, raw_path, terms_path, new_scratch_dir(spark, "grown"))


def approx_new_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent context skills missing from the dictionary, as candidates to add or block."""
    return _tagger(spark, data_dir).missing_terms(context_skills(spark, data_dir))


def decode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw posting's stored skills string into an array and a skill count."""
    return load_postings_with_features(spark, data_dir).select(
        "posting_id", "skills", "skills_count"
    )


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw postings per skill, including duplicate postings."""
    return demand.skill_counts(decode_skills(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 skills by raw posting count, including duplicate postings."""
    return demand.top_skills(decode_skills(spark, data_dir))


def approx_companies_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of companies per skill."""
    return demand.companies_per_skill(load_postings_with_features(spark, data_dir))


def skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the binary matrix of cleaned postings by skill features."""
    return demand.skill_flags(
        load_cleaned_postings(spark, data_dir, "posting_id", "skills")
    )


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every skill in the cleaned postings with its label, share and rank."""
    return _load_skill_demand(spark, data_dir).vocabulary()


def top_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 skills by share of cleaned postings."""
    return _load_skill_demand(spark, data_dir).top_shares()


def field_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each job field's postings that mention each skill, including zeros."""
    return _load_skill_demand(spark, data_dir).field_shares()


def field_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent skills in each job field."""
    return _load_skill_demand(spark, data_dir).field_top_skills()


def field_skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap matrix of each job field's ten most frequent skills."""
    return _load_skill_demand(spark, data_dir).field_matrix()


def monthly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's monthly share and rank, with its share in the previous month."""
    return demand.monthly_demand(
        load_cleaned_postings(spark, data_dir, "collected_at", "skills")
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift."""
    return cooccurrence.skill_pairs(load_cleaned_postings(spark, data_dir, "skills"))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skill itemsets with at least 1% support, along with their mean salary."""
    return cooccurrence.skill_bundles(
        load_cleaned_postings(spark, data_dir, "skills", "salary_avg")
    )


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph."""
    return cooccurrence.skill_centrality(
        load_cleaned_postings(spark, data_dir, "skills")
    )


def _load_advert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_advert_text(
        conform_schema(repartition_small_scan(load_raw_postings(spark, data_dir)))
    ).select("posting_id", "advert_text")


def _tagger(spark: SparkSession, data_dir: str) -> SkillTagger:
    return SkillTagger(read_input(spark, data_dir, "skill_terms"))


def _load_skill_demand(spark: SparkSession, data_dir: str) -> demand.SkillDemand:
    return demand.SkillDemand(
        load_cleaned_postings(spark, data_dir, "standardized_title", "skills")
    )
