"""Compare Spark results with DuckDB's."""

import inspect
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.queries.catalog import Query
from gaugeline.sources.archive import SCHEMAS


def result_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the archive tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def has_top_level_order_by(statement: str) -> bool:
    """Return True if the statement ends with a top-level ``ORDER BY``."""
    return re.search(r"^ORDER BY [^()]*\Z", statement, re.MULTILINE) is not None


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to ignore rounding noise."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pc.cast(table[name], pa.float32(), safe=False) for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    ordered: bool = False,
    within: float = 1e-11,
    allow_nan: bool = False,
) -> None:
    """Assert equal columns, types and rows. Float tolerance is 1e-9 (relative) plus ``within`` (absolute)."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=within,
                equal_nan=allow_nan,
                err_msg=name,
            )
        else:
            mismatch_mask = pc.not_equal(actual_col, expected_col)
            assert (
                actual.filter(mismatch_mask)[:3].to_pylist()
                == expected.filter(mismatch_mask)[:3].to_pylist()
            )
