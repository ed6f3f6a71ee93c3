"""Check that every job with an exact result returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from metatrail.cli import discover_jobs
from tests.support import LARGE_DATA_CONF, assert_matches_sql

# Source fixtures to test, mapped to the Spark session config used to read them.
SOURCE_CONFS = {
    "sample_source": {},
    "awkward_source": LARGE_DATA_CONF
    | {"spark.sql.session.timeZone": "America/St_Johns"},
    "empty_source": {},
}


def _get_reference_sql(job):
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)


CASES = [
    (name, source)
    for source in SOURCE_CONFS
    for name, job in discover_jobs().items()
    # Only the sample source has the warehouse tables whose Parquet footers this job reads.
    if _get_reference_sql(job)
    and (name != "ddl_from_file_schemas" or source == "sample_source")
]


def _check(spark, name, source, folder):
    session = spark.newSession()
    job = discover_jobs()[name]
    for key, value in SOURCE_CONFS[source].items():
        session.conf.set(key, value)
    if source == "empty_source":
        assert job(session, folder).collect() == []
    else:
        assert_matches_sql(job(session, folder), folder, _get_reference_sql(job))


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since small jobs leave most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    # Run streaming jobs serially because PySpark sets up their callbacks without a lock.
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        futures = {}
        for item in items:
            name, source = item.callspec.params["name"], item.callspec.params["source"]
            pool = streaming_pool if name.startswith("stream_") else batch_pool
            folder = request.getfixturevalue(source)
            futures[name, source] = pool.submit(_check, spark, name, source, folder)
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.mark.parametrize(("name", "source"), CASES)
def test_job_matches_reference_sql(checks, name, source):
    checks[name, source].result()
