"""Compare each query's results with its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from oddsmill.queries import catalogue
from tests.comparison import assert_matches_sql
from tests.helpers import paths_for_large_data

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(scope="module", params=["example", "awkward", "empty"])
def comparisons(request, spark, data_root, awkward_dir, empty_dir) -> dict[str, Future]:
    """Run the selected comparisons on one dataset and return their futures by query name.

    Query planning dominates the runtime on small tables, so queries run concurrently.
    """
    data_dirs = {
        "example": data_root / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected = {item.name for item in request.session.items}
    names = [
        name
        for name in QUERIES_WITH_SQL
        if f"test_query[{request.param}-{name}]" in selected
    ]

    def compare(name: str) -> None:
        query = QUERIES[name]
        path = data_dirs[request.param]
        assert_matches_sql(query.run(spark, str(path)), query.sql, path)

    overrides = (
        paths_for_large_data(spark) if request.param == "awkward" else nullcontext()
    )
    with overrides, ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query(comparisons, name):
    comparisons[name].result()


def test_only_heavy_hitters_query_lacks_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {"approx_most_refetched"}


@pytest.mark.parametrize(
    "name", ["category_stats", "stream_error_bursts", "topic_land_stream"]
)
def test_missing_table_raises_file_not_found(name, spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table at"):
        QUERIES[name].run(spark, str(tmp_path))
