import numpy as np
import pytest

from aislewise.functions.vectors import sum_by_key


@pytest.mark.parametrize("n_keys", [1, 40, 10**9])
def test_sum_by_key_is_bitwise_identical_to_reduceat(n_keys):
    rng = np.random.default_rng(0)
    keys = rng.integers(n_keys, size=60)
    vectors = rng.standard_normal((60, 5), np.float32)
    sort_indices = np.argsort(keys, kind="stable")
    expected_keys, group_starts = np.unique(keys[sort_indices], return_index=True)
    actual_keys, sums = sum_by_key(keys, vectors)
    assert actual_keys.tolist() == expected_keys.tolist()
    assert (
        sums.tobytes() == np.add.reduceat(vectors[sort_indices], group_starts).tobytes()
    )
