"""Check that reports with a SQL equivalent return the same rows as DuckDB."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, generate_text, table
from tests.support.comparing import assert_tables_equal, run_sql
from trastienda.llm.queries import REPORTS
from trastienda.plans.statements import load_sql, statement_files


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    rows = [
        (i, f" Menu\r\n\n{generate_text(i, i % 7)}\nMENU") for i in range(20, 30)
    ] + [(30, "menu")]
    docs = table(spark, EDGE_CASE_ROWS + rows, doc_id="int64", text="string")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return data_dir


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize("name", sorted(REPORTS.keys() & statement_files().keys()))
def test_report_matches_duckdb(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_tables_equal(
        REPORTS[name](spark, data_dir).toArrow(), run_sql(data_dir, load_sql(name))
    )
