"""Physical plan properties that determine query cost on large tables."""

import re

import pytest

from tagtide import schemas
from tagtide.operators import search
from tagtide.operators.cursors import with_cursor
from tagtide.plans import messages
from tagtide.sources.datasets import read_table
from tests.rows import make_df, get_plan_text


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def test_search_pushes_down_range_filters(spark, sample_dir):
    areas_df = make_df(spark, [(1, "48", "32", 10, 2)], schemas.AREAS)
    areas_df = with_cursor(areas_df, make_df(spark, [], schemas.AREA_CURSORS))
    matched_df = search.find_matching_photos(
        read_table(spark, sample_dir, "photo_catalog"), areas_df
    )
    plan = get_plan_text(matched_df, "formatted")
    (pushed_filters,) = re.findall(r"photo_catalog.*\nPushedFilters: .*", plan)
    for bound in ("latitude,47.9", "longitude,31.8", "date_taken,2011-01-01 00:00:00"):
        assert f"GreaterThanOrEqual({bound}" in pushed_filters
    assert not re.search(r"title|NestedLoop|\bExchange", plan)
