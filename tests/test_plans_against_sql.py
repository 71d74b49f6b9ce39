"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

import importlib

import pytest

from orbitsift.plans import AREAS, get_area_queries
from tests.support import assert_frames_equal, run_sql


def _queries_with_sql():
    for area in AREAS:
        statements = vars(importlib.import_module(f"orbitsift.plans.{area}_sql"))
        for name, query in get_area_queries(area).items():
            if name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, on_every_folder, query, sql):
    on_every_folder(
        lambda data_dir: assert_frames_equal(
            query(spark, data_dir), run_sql(data_dir, sql)
        )
    )
