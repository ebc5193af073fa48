"""Test that cell packing is lossless and the fast argsort and unique helpers match NumPy."""

import numpy as np
import pytest

from adtally.llm.arrays import RaggedArray, stable_argsort, unique_with_inverse
from adtally.llm.cells import COUNT, HASH, REAL, pack, unpack

COLUMNS = {
    HASH: [[0, 1, 2**40, 2**64 - 1], [2**63], [9, 9, 3]],
    COUNT: [[0], [127, 128, 2**14 - 1, 2**14, 2**63 - 1, -1], [1, 200]],
    REAL: [[0.1, -1e300], [5e-324], [float("inf")]],
}


@pytest.mark.parametrize("chosen", [slice(0, 3), slice(0, 1), slice(1, 3), slice(2, 3)])
def test_cell_slices_unpack_independently(chosen):
    columns = [
        RaggedArray.of([np.array(values, dtype) for values in COLUMNS[dtype]])
        for dtype in COLUMNS
    ]
    result = unpack(pack(*columns)[chosen], *COLUMNS)
    assert [[values.tolist() for values in column] for column in result] == [
        sequences[chosen] for sequences in COLUMNS.values()
    ]


@pytest.mark.parametrize(
    "values", [[], [3, 1, 3, 0], [2**64 - 1, 2**64 - 2, 1, 0, 1, 2**64 - 2]]
)
def test_argsort_and_unique_distinguish_least_significant_bit(values):
    values = np.array(values, np.uint64)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )
