"""Tests that every job with a DuckDB reference query returns exactly the same rows and types."""

import importlib
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import nullcontext
from threading import Lock

import pytest
from pyspark import inheritable_thread_target

from ledgerstar.catalog import find_jobs
from tests.events import EventLog
from tests.support import assert_tables_equal, run_sql

JOBS = find_jobs()
STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for package in ("jobs", "audits", "reports", "streaming")
    for name, statement in vars(
        importlib.import_module(f"ledgerstar.{package}.sql")
    ).items()
    if name.endswith("_SQL")
}
DISALLOWED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir):
    return {"sample": str(data_dir / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    with EventLog(spark, tmp_path_factory.mktemp("events")) as event_log:
        yield event_log


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, events):
    """Run the selected jobs in a thread pool, since they are mostly idle on small datasets."""
    catalog_lock = Lock()

    def run_job(name, bank):
        lock = catalog_lock if name == "publish_star_by_name" else nullcontext()
        with lock, events.labelled(f"{name} {bank}"):
            return JOBS[name](spark, folders[bank]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["bank"])
        for item in request.session.items
        if "outcomes" in item.fixturenames and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_job), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("bank", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(name, bank, folders, outcomes):
    actual = outcomes[name, bank].result()
    assert actual.num_rows > 0
    assert_tables_equal(actual, run_sql(folders[bank], STATEMENTS[name]))


def test_jobs_use_no_disallowed_operators(outcomes, events):
    wait(outcomes.values())
    metrics_by_label = events.read()
    for name, bank in outcomes:
        operators = "".join(metrics_by_label[f"{name} {bank}"].operators)
        assert "Scan" in operators
        assert not [
            operator for operator in DISALLOWED_OPERATORS if operator in operators
        ], name
