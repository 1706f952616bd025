"""Tests for physical plan properties that job performance depends on at scale."""

import re

from wagelens.distributed.ordered import with_row_number
from wagelens.operators.cleaning import clean, conform_schema
from wagelens.operators.tagging import SkillTagger
from wagelens.queries import collection, skills
from wagelens.queries.inputs import load_raw_postings
from wagelens.sources import payloads
from wagelens.sources.tables import read_input, repartition_small_scan


def plan_nodes(df, capsys) -> list[tuple[str, str]]:
    """Return the name and details of each physical plan operator, from the scan upwards."""
    df.explain("formatted")
    return re.findall(
        r"^\(\d+\) (\w+)(.*?)\n\n", capsys.readouterr().out, re.MULTILINE | re.DOTALL
    )


def get_operator_details(nodes: list[tuple[str, str]], name: str) -> list[str]:
    return [details for operator, details in nodes if operator == name]


def test_cleaning_prunes_columns_and_does_not_shuffle_summary_text(
    spark, small_data, capsys
):
    nodes = plan_nodes(
        clean(
            load_raw_postings(spark, small_data), ["standardized_title", "salary_avg"]
        ),
        capsys,
    )
    [scan], [shuffle] = get_operator_details(nodes, "Scan"), get_operator_details(
        nodes, "Exchange"
    )
    assert (
        "struct<posting_id:bigint,title:string,company:string,salary:string,summary:string>"
        in scan
    )
    assert "hashpartitioning" in shuffle
    assert re.findall(
        r"partial_min_by\((\w+)", get_operator_details(nodes, "SortAggregate")[0]
    ) == ["job_title", "salary"]


def test_tagging_requires_no_shuffle_or_python_udf(spark, small_data, capsys):
    tagger = SkillTagger(read_input(spark, small_data, "skill_terms"))
    nodes = plan_nodes(
        tagger.retag(conform_schema(load_raw_postings(spark, small_data))), capsys
    )
    assert {operator for operator, _ in nodes} == {"Scan", "ColumnarToRow", "Project"}


def test_pages_are_parsed_once_before_shuffle(spark, small_data, capsys):
    postings_df = payloads.extract_postings(
        payloads.parse_pages(read_input(spark, small_data, "html_pages"))
    )
    expensive_operators = [
        name
        for name, _ in plan_nodes(postings_df, capsys)
        if "Python" in name or "Exchange" in name
    ]
    assert expensive_operators == ["ArrowEvalPython", "Exchange"]


def test_top_n_limit_is_applied_before_shuffle(spark, small_data, capsys):
    operators = [
        name
        for name, _ in plan_nodes(skills.field_top_skills(spark, small_data), capsys)
    ]
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    nodes = plan_nodes(collection.salary_sample(spark, small_data), capsys)
    assert "IsNotNull(salary)" in get_operator_details(nodes, "Scan")[0]
    assert not get_operator_details(nodes, "Exchange")


def test_windows_reuse_existing_partitioning(spark_at_scale, capsys):
    numbered_df = with_row_number(
        spark_at_scale.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
        "n",
    )
    operators = [name for name, _ in plan_nodes(numbered_df, capsys)]
    assert operators[:4] == ["Scan", "Exchange", "Sort", "Window"]


def test_only_scans_with_few_files_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(1_000, numPartitions=2 * parallelism).write.parquet(
        str(tmp_path / "many")
    )
    many_files_df = spark.read.parquet(str(tmp_path / "many"))
    assert repartition_small_scan(many_files_df) is many_files_df
    assert (
        repartition_small_scan(
            spark.read.parquet(many_files_df.inputFiles()[0])
        ).rdd.getNumPartitions()
        == parallelism
    )
