"""Tests for the assert_same_rows helper used by the other tests."""

from math import nan

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

ROWS = {
    "id": [2**62 + 1, 2],
    "value": [0.5, None],
    "window": [[[1.0, None]], [[2.0], [3.0]]],
}


def test_ignores_row_order_and_rounding_error():
    assert_same_rows(
        pa.table(ROWS), pa.table(ROWS | {"value": [0.5 + 1e-12, None]}).take([1, 0])
    )


@pytest.mark.parametrize(
    "change",
    [
        {"id": [2**62, 2]},
        {"value": [0.5, nan]},
        {"value": [0.5001, None]},
        {"value": [None, 0.5]},
        {"window": [[[1.0, 0.0]], [[2.0], [3.0]]]},
        {"window": [[[1.0, None]], [[2.0, 3.0], []]]},
    ],
)
def test_detects_mismatched_values(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table(ROWS | change))
