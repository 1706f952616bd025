"""Tests for streaming jobs: late data, duplicate input and crash recovery."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    as_tuples,
    assert_rows_match,
    assert_same_rows,
    raw_postings,
    read_input_rows,
    table,
    utc,
)
from wagelens import schemas
from wagelens.models.store import ModelStore
from wagelens.models.trees import BOOSTING
from wagelens.operators.cleaning import IS_COMPLETE, conform_schema
from wagelens.plans.preprocess import read_processed
from wagelens.sources.tables import read_input
from wagelens.streaming import commands, postings
from wagelens.streaming.feeds import read_parquet_stream, replay_as_stream
from wagelens.streaming.payloads import PayloadIngestion, SearchCompletion

START = utc("2024-01-01T23:00")


def day(offset: float):
    return START + timedelta(days=offset)


def crash_and_restart_job(job_factory, *streams):
    """Crash the job after its second micro-batch is written but before Spark commits it, then restart it."""
    job = job_factory()
    original_store = job.store

    def store_and_crash(batch_df, batch_name):
        original_store(batch_df, batch_name)
        if batch_name == "1":
            raise InterruptedError("stopped for the test")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(*streams)
    return job_factory().catch_up(*streams)


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (
            postings.PostingDeduplication,
            [(1, "Developer", "Acme", None, "$1", 3, START)],
        ),
        (postings.DailyCoverage, [(START.date(), "board", 3, 0, 3, 2.0)]),
        (postings.WeeklySkillDemand, [(day(n).date(), "sql", 3) for n in range(-6, 1)]),
        (postings.ListingSessionization, [("board", "j", START, START, 3, 0)]),
    ],
)
def test_rows_are_counted_exactly_once_after_restart(
    spark, tmp_path, job_type, expected
):
    inbox = str(tmp_path / "inbox")
    common_fields = {
        "collected_at": START,
        "job_id": "j",
        "skills": "sql",
        "summary": None,
    }
    for posting_id in (3, 2, 1):
        row = {"posting_id": posting_id, "salary": f"${posting_id}", **common_fields}
        raw_postings(spark, [row]).coalesce(1).write.parquet(f"{inbox}/{posting_id}")
    stream = read_parquet_stream(spark, inbox, schemas.RAW_POSTINGS, files_per_batch=1)
    assert (
        as_tuples(
            crash_and_restart_job(
                lambda: job_type(spark, str(tmp_path / "job")), stream
            )
        )
        == expected
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "job")

    def append_and_sessionize(*days: float) -> list[tuple]:
        raw_postings(
            spark, [{"job_id": "j", "collected_at": day(n)} for n in days]
        ).write.parquet(inbox, "append")
        commands.listing_spells(spark, inbox, output)
        return as_tuples(
            postings.ListingSessionization(spark, output)
            .read()
            .select("first_seen", "last_seen", "sightings")
        )

    assert append_and_sessionize(0, 28, 28, 42.001) == [
        (day(0), day(0), 1),
        (day(28), day(28), 2),
        (day(42.001), day(42.001), 1),
    ]
    assert append_and_sessionize(14) == [
        (day(0), day(28), 4),
        (day(42.001), day(42.001), 1),
    ]


def test_each_payload_is_ingested_once(spark, awkward_data, tmp_path):
    def create_job():
        return PayloadIngestion(
            spark, str(tmp_path), read_input(spark, awkward_data, "skill_terms")
        )

    payload_dfs = (
        read_input(spark, awkward_data, name)
        for name in ("html_pages", "api_responses")
    )
    ingested = crash_and_restart_job(
        create_job, *(replay_as_stream(df.union(df)) for df in payload_dfs)
    )
    assert_rows_match(ingested, brute_force.ingest_postings(awkward_data))
    rejected = [
        payload
        for payload in brute_force.load_payloads(awkward_data)
        if payload["outcome"] != "ok"
    ]
    assert_rows_match(create_job().quarantine.read().drop("rejected_content"), rejected)


def test_searches_are_matched_with_out_of_order_payloads(spark, awkward_data, tmp_path):
    valid_payloads = [
        payload
        for payload in brute_force.load_payloads(awkward_data)
        if payload["outcome"] == "ok"
    ]
    expected = []
    for search in read_input_rows(awkward_data, "searches"):
        planned_pages = (
            3 if search["page_count"] is None else max(search["page_count"], 0)
        )
        on_time_pages = {
            (p["source"], p["page_no"])
            for p in valid_payloads
            if p["search_id"] == search["search_id"]
            and 1 <= p["page_no"] <= planned_pages
            and timedelta(0)
            <= p["fetched_at"] - search["requested_at"]
            <= timedelta(hours=1)
        }
        board_pages, api_pages = (
            sum(source == name for source, _ in on_time_pages)
            for name in ("board", "api")
        )
        expected.append(
            (
                search["search_id"],
                planned_pages,
                board_pages,
                api_pages,
                board_pages == api_pages == planned_pages,
            )
        )
    streams = (
        replay_as_stream(read_input(spark, awkward_data, name))
        for name in ("searches", "html_pages", "api_responses")
    )
    assert as_tuples(
        crash_and_restart_job(lambda: SearchCompletion(spark, str(tmp_path)), *streams)
    ) == sorted(expected)


def test_late_payload_updates_only_its_own_search(spark, tmp_path):
    input_schemas = {
        "searches": schemas.SEARCHES,
        "pages": schemas.HTML_PAGES,
        "responses": schemas.API_RESPONSES,
    }

    def append_and_run(**rows_by_input):
        for name, schema in input_schemas.items():
            table(spark, schema, rows_by_input.get(name, [])).write.parquet(
                str(tmp_path / name), "append"
            )
        job = SearchCompletion(spark, str(tmp_path / "job"))
        query = job.start(
            *(
                read_parquet_stream(spark, str(tmp_path / name), schema)
                for name, schema in input_schemas.items()
            )
        )
        query.awaitTermination()
        return job, query.lastProgress.stateOperators[0].numRowsUpdated

    job, _ = append_and_run(
        searches=[
            {"search_id": n, "requested_at": START + timedelta(minutes=30)}
            for n in range(50)
        ]
    )
    job.compact()
    response = {"search_id": 7, "status_code": 200, "body": '{"SearchResult": {}}'}
    fetches = [(1, 29), (1, 31), (2, 29), (2, 91), (3, 90), (3, 91)]
    job, updated_state_rows = append_and_run(
        responses=[
            {
                **response,
                "page_no": page,
                "fetched_at": START + timedelta(minutes=offset),
            }
            for page, offset in fetches
        ]
    )
    assert updated_state_rows == 4
    assert as_tuples(job.read()) == [(n, 3, 0, 2 * (n == 7), False) for n in range(50)]


def test_streaming_predictions_match_batch_predictions(
    spark, small_data, processed, saved_models, tmp_path
):
    raw = read_input(spark, small_data, "raw_postings")
    stream_predictions = crash_and_restart_job(
        lambda: postings.SalaryScoring(spark, str(tmp_path), saved_models),
        replay_as_stream(raw),
    )
    assert stream_predictions.count() == conform_schema(raw).filter(IS_COMPLETE).count()
    [model] = ModelStore(spark, saved_models).models([BOOSTING])
    batch_predictions = model.predict(read_processed(spark, processed)).select(
        *stream_predictions.columns
    )
    assert_same_rows(
        stream_predictions.join(batch_predictions, "posting_id", "left_semi"),
        batch_predictions,
        tolerance=0,
    )
