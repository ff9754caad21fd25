from __future__ import annotations

from collections.abc import Callable

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(data_dir: str) -> Callable[[str], list[dict]]:
    """Return a function that runs a DuckDB query against the corpus tables in ``data_dir``."""

    def run_query(query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in ("documents", "benchmark", "labels", "pages"):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
            result = connection.execute(query)
            column_names = [column[0] for column in result.description]
            return [dict(zip(column_names, row)) for row in result.fetchall()]

    return run_query
