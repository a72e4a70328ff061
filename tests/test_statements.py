"""Test that every query with a reference SQL statement exactly matches DuckDB's result."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from silverpay import audits, quality, rehearsals, reports
from silverpay.operators import joins, ordering
from silverpay.statements import statement
from tests.support import (
    AT_SCALE_CONF,
    BronzeFixture,
    assert_tables_equal,
    run_sql,
    settings,
)

QUERIES_WITH_SQL = {
    f"{package.__name__.rpartition('.')[2]}/{name}": getattr(package, name)
    for package in (quality, reports, audits, rehearsals)
    for name in package.__all__
    if files(package).joinpath(f"{name}.sql").is_file()
}


class Comparison:
    """Compare Spark and DuckDB results on the directory from a subclass's ``tables`` fixture."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tables):
        """Run the selected queries concurrently, since small jobs spend most of their time waiting."""

        def run_query(name):
            return QUERIES_WITH_SQL[name](spark, tables).toArrow()

        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        pool = ThreadPoolExecutor(max_workers=4)
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, name, results, tables):
        assert_tables_equal(results[name].result(), run_sql(tables, statement(name)))


class TestOnSampleTables(Comparison):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, data_dir):
        return str(data_dir / "sf0.01")


class TestOnAwkwardTablesPlannedAsLargeOnes(Comparison):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, spark, awkward_dir):
        """Avoid broadcasting unbounded tables, treat four rows per key as skew, and use two versions per band."""
        with settings(spark, AT_SCALE_CONF), pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "ROWS_PER_SLICE", 3)
            patch.setattr(ordering, "BAND_BITS", 1)
            yield awkward_dir


class TestOnEmptyTables(Comparison):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, spark, tmp_path_factory):
        return BronzeFixture(spark, tmp_path_factory.mktemp("empty")).path


def test_every_sql_file_has_matching_query():
    statement_names = {
        f"{package_dir.name}/{entry.name.removesuffix('.sql')}"
        for package_dir in files("silverpay").iterdir()
        if package_dir.is_dir()
        for entry in package_dir.iterdir()
        if entry.name.endswith(".sql")
    }
    assert statement_names == set(QUERIES_WITH_SQL)
