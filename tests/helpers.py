"""Test helpers for building small inputs, comparing results and inspecting query plans."""

import contextlib
import math
import tracemalloc
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from moodmill.models import Weights
from moodmill.operators import features
from moodmill.storage.tables import create_small_table


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sorted_rows(table):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match within float tolerance, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types or any(
        pa.types.is_nested(dtype) for dtype in actual.schema.types
    ), (actual.schema, expected.schema)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, row, expected_row)), (
            actual.column_names,
            row,
            expected_row,
        )


def collect_sorted_tuples(df, *columns):
    """Collect the rows as plain tuples, sorted by all selected columns."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def session_settings(spark, settings):
    """Override session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def make_posts(spark, records, batch_no=1, first_id=0):
    """Build a DataFrame of posts from (label, text) pairs."""
    rows = [
        (row_id, batch_no, *record) for row_id, record in enumerate(records, first_id)
    ]
    return create_small_table(
        spark, rows, "row_id long, batch_no long, label int, text string"
    )


def make_vectors(spark, texts, bits=18):
    """Build unlabelled feature vectors for `texts`, with IDs starting at 0."""
    return features.vectorize(
        make_posts(spark, [(None, text) for text in texts]), (), bits
    )


def weights_to_dict(weights, slot=0):
    slot_weights = weights.slots(slot)
    return dict(zip(slot_weights.features.tolist(), slot_weights.values[:, 0].tolist()))


def make_weights(*slots):
    """Build `Weights` from one {bucket: value} dict per slot."""
    return Weights.side_by_side(
        [
            Weights.summed(
                np.array(list(slot), np.int64), np.array([*slot.values()])[:, None]
            )
            for slot in slots
        ]
    )


def measure_peak_bytes(func):
    """Return the peak memory, in bytes, allocated by Python and NumPy while running `func()`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
