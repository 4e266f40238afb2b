"""Test local state, data exchange and on-disk output of training shards."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from aislewise.functions.parcels import pack_by_key, unpack
from tests.support import collect_sorted_tuples


def test_pack_by_key_preserves_row_order_within_each_key():
    packed = pack_by_key(
        {"to": np.array([2, 0, 2])}, {"numbers": np.arange(6.0).reshape(3, 2)}
    )
    assert packed["to"].to_pylist() == [0, 2]
    assert unpack(packed["numbers"], np.float64).tolist() == [2, 3, 0, 1, 4, 5]
    assert (
        pack_by_key({"to": np.empty(0, int)}, {"numbers": np.empty((0, 2))}).num_rows
        == 0
    )
