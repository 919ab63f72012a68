"""Run the jobs' SQL queries in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa

from tests.support.odd_tables import ALL_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ALL_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()
