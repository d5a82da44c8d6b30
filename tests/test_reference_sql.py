"""Every query with reference SQL returns what the SQL states, on clean and dirty tables."""

import pytest

from depthflow.plans import batch, stores, streams
from depthflow.plans.reference_sql import REFERENCE_SQL

from tests.compare import diff, duck_connection


def query(name):
    for module in (stores, streams, batch):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    n_spark, n_sql, bad = diff(query(name)(spark, folder), con, REFERENCE_SQL[name])
    assert n_spark == n_sql
    assert not bad, bad


@pytest.mark.parametrize("name", ["verdict_counts", "capture_archive", "depth_backfill",
                                  "windowed_depth", "capture_latency"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    folder = f"{data_root}/odd"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        n_spark, n_sql, bad = diff(query(name)(spark, folder), duck_connection(folder),
                                   REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert n_spark == n_sql and not bad, bad
