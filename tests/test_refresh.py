"""The nightly refresh stores the documents that one run over all rows gives."""

import datetime as dt
import os

import pytest

from staysight.jobs import batch_jobs as B
from staysight.jobs import refresh_jobs as R
from staysight.sources.tables import load_tables
from tests.compare import spark_rows

MONTHS = dict(first="2023-11", last="2024-06")


def test_stopped_and_repeated_runs_end_in_the_documents_of_the_whole(spark, data_dir, tmp_path, monkeypatch):
    source, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    tables = load_tables(spark, source)
    nights = [{name: R.split_batches(tables[name], 2)[i] for name in R.MAINTAINED} for i in range(2)]
    assert R.refresh_documents(tables, nights[0], state, **MONTHS).count() == 8

    with monkeypatch.context() as stop:
        stop.setattr(R, "documents", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.refresh_documents(tables, nights[1], state, **MONTHS)
    assert R.refresh_documents(tables, nights[1], state, **MONTHS).count() == 8
    expected = spark_rows(B.dashboard_documents_monthly(spark, source, **MONTHS))
    assert spark_rows(R.stored_documents(spark, state)) == expected
    assert R.refresh_documents(tables, nights[0], state, **MONTHS).count() == 0

    late = tables.receipt.limit(1).selectExpr(
        "receipt_id + 1000000000 AS receipt_id", "timestamp_ntz'2024-02-03 10:00:00' AS receipt_date",
        *tables.receipt.columns[2:])
    written = R.refresh_documents(tables, {"receipt": late}, state, **MONTHS).collect()
    assert {r.month for r in written} == {dt.date(2024, m, 1) for m in (2, 3, 4)}
