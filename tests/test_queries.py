"""Compare queries with their reference SQL on sample data, edge-case data and empty tables."""

from functools import partial

import pytest

from tests.comparison import assert_matches_sql, get_reference_sql
from tests.odd_data import EdgeCaseDataGenerator
from tests.rows import write_tables
from tests.sweeps import large_plans, run_cases_concurrently
from tidewatch.queries.catalog import all_queries
from tidewatch.schemas import INPUT_TABLES

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def run_and_compare(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), data_dir)
    else:
        assert result_df.toArrow().column_names == result_df.columns


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, data_root):
        yield from run_cases_concurrently(
            request, partial(run_and_compare, spark, str(data_root / "sf0.01"))
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, outcomes, name):
        outcomes[name].result()


class TestOnOddDataWithLargePlans:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        data_dir = write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseDataGenerator(seed=1).tables()
        )
        with large_plans(spark):
            yield from run_cases_concurrently(
                request, partial(run_and_compare, spark, data_dir)
            )

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, outcomes, name):
        outcomes[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        data_dir = write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
        )
        yield from run_cases_concurrently(
            request, partial(run_and_compare, spark, data_dir)
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, outcomes, name):
        outcomes[name].result()
