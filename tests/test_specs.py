"""Compare each query with its SQL spec on sample, edge-case, sparse and empty tables."""

from __future__ import annotations

from random import Random

import pytest

from opsmetrics.catalog import QUERIES
from opsmetrics.specs import SPEC_FILES, load_spec_sql
from tests.odd_tables import calendar_records, generate_edge_case_records
from tests.support import assert_matches_sql, sample_folder, write_sources

QUERIES_WITH_SPEC = [name for name in QUERIES if name in SPEC_FILES]
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if name not in SPEC_FILES]


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_records(seed=1)
    )


@pytest.fixture(scope="module")
def sparse_folder(tmp_path_factory) -> str:
    """Write downsampled edge-case tables to produce single-row groups, date gaps and orphaned foreign keys."""
    rng = Random(0)
    tables = {
        name: rng.sample(records, min(len(records) // 2, 40))
        for name, records in generate_edge_case_records(seed=9).items()
    }
    tables["calendar_days"] = [
        day for day in calendar_records() if day["calendar_date"].day not in (10, 11)
    ]
    return write_sources(tmp_path_factory.mktemp("sparse"), **tables)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_matches_sql_on_sample_tables(spark, name):
    folder = sample_folder("sf0.01")
    assert (
        assert_matches_sql(QUERIES[name](spark, folder), load_spec_sql(name), folder)
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_matches_sql_on_edge_case_tables(spark, odd_folder, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, odd_folder), load_spec_sql(name), odd_folder
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_matches_sql_on_sparse_tables(spark, sparse_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, sparse_folder), load_spec_sql(name), sparse_folder
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_folder), load_spec_sql(name), empty_folder
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_schema_is_consistent_on_edge_case_and_empty_tables(
    spark, odd_folder, empty_folder, name
):
    edge_case_result = QUERIES[name](spark, odd_folder)
    empty_input_result = QUERIES[name](spark, empty_folder)
    assert edge_case_result.dtypes == empty_input_result.dtypes
    assert len(edge_case_result.collect()) >= max(len(empty_input_result.collect()), 1)
