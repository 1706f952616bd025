"""Tests for the monthly refresh of the served salary model."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import as_tuples, table, utc
from wagelens import schemas
from wagelens.models.store import ModelStore
from wagelens.models.trees import TreeSettings
from wagelens.plans import refresh

ONE_TREE = TreeSettings(trees=1)
# With one salary per month and identical features, a model predicts the mean of the earlier months.
SALARY_BY_DATE = {
    "2024-01-31T23:59": 100.0,
    "2024-02-01": 200.0,
    "2024-03-15": 120.0,
    "2024-05-15": 150.0,
}
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
MAY = date(2024, 5, 1)


def test_model_is_promoted_only_if_better_and_fully_saved(spark, tmp_path, monkeypatch):
    models_path = str(tmp_path / "models")

    def write_processed(num_months: int) -> str:
        rows = [
            {"collected_at": utc(timestamp), "salary_avg": salary}
            for timestamp, salary in list(SALARY_BY_DATE.items())[:num_months]
        ]
        rows += [{"salary_avg": 9e9}, {"collected_at": utc("2024-04-01")}]
        rows_with_ids = (
            {"posting_id": posting_id, **row} for posting_id, row in enumerate(rows)
        )
        table(spark, schemas.PROCESSED_POSTINGS, rows_with_ids).write.parquet(
            str(tmp_path / str(num_months)), "ignore"
        )
        return str(tmp_path / str(num_months))

    def interrupt(*_):
        raise InterruptedError

    assert refresh.get_serving_model_path(spark, models_path) is None
    refresh.refresh(spark, write_processed(3), models_path, ONE_TREE)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelStore, "save_frequent_locations", interrupt)
        refresh.refresh(spark, write_processed(4), models_path, ONE_TREE)
    assert Path(refresh.get_serving_model_path(spark, models_path)).name == "2024-02-01"

    assert as_tuples(
        refresh.refresh(spark, write_processed(4), models_path, ONE_TREE)
    ) == [
        (FEBRUARY, 1, 1, 100, 100, None, True, FEBRUARY),
        (MARCH, 2, 1, 30, 30, 20, False, FEBRUARY),
        (MAY, 3, 1, 10, 10, 50, True, MAY),
    ]
    assert (
        len(
            ModelStore(
                spark, refresh.get_serving_model_path(spark, models_path)
            ).models()
        )
        == 1
    )
    assert len(list(Path(models_path, "versions", "2024-02-01").glob("0*"))) == 1


def test_backfill_counts_locations_once_and_loads_serving_model_once(
    spark, tmp_path, monkeypatch
):
    rows = (
        {"posting_id": posting_id, "collected_at": utc(timestamp), "salary_avg": salary}
        for posting_id, (timestamp, salary) in enumerate(SALARY_BY_DATE.items())
    )
    table(spark, schemas.PROCESSED_POSTINGS, rows).write.parquet(
        str(tmp_path / "processed")
    )
    locations_spy = Mock(wraps=refresh.frequent_locations)
    load_spy = Mock(wraps=ModelStore.models)
    monkeypatch.setattr(refresh, "frequent_locations", locations_spy)
    monkeypatch.setattr(ModelStore, "models", lambda store: load_spy(store))
    assert (
        refresh.refresh(
            spark, str(tmp_path / "processed"), str(tmp_path / "models"), ONE_TREE
        ).count()
        == 3
    )
    assert (locations_spy.call_count, load_spy.call_count) == (1, 1)
