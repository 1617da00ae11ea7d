"""Numeric values are downcast for storage and shuffles, and must round-trip bit for bit."""

import numpy as np
import pyarrow as pa
import pytest

from tabforge.models import blocks
from tabforge.models.records import pack_records, narrowed, unpack_records


@pytest.mark.parametrize(
    ("value", "n_bytes"),
    [
        (255.0, 1),
        (-1, 2),
        (2**15, 4),
        (0.5, 4),
        (-0.0, 4),
        (np.inf, 4),
        (0.1, 8),
        (2**40, 8),
    ],
)
def test_downcasting_is_lossless(value, n_bytes):
    values = np.array([1, value])
    downcast = narrowed(values)
    assert (
        downcast.itemsize == n_bytes
        and downcast.astype(values.dtype).tobytes() == values.tobytes()
    )


def test_unpacks_batches_with_mixed_dtypes():
    arrays = [
        np.array(values)
        for values in ([1.0, 200], [-3.0, 2**24 + 1], [0.5, 0.25], [0.1, 1e300])
    ]
    packed = pa.Table.from_batches(
        [pack_records(np.arange(2), narrowed(values)) for values in arrays]
    )
    np.testing.assert_array_equal(*unpack_records(packed), np.concatenate(arrays))


def test_serialized_block_is_compact_and_round_trips():
    ids = np.arange(1_000)
    x = np.column_stack([ids % 7, ids % 31, ids, ids / 10])
    block = {
        "by_columns": np.asfortranarray(x),
        "by_rows": x[:, :2].copy(),
        "counts": ids % 3,
    }
    serialized = blocks._serialize_block(block)
    assert len(serialized) < sum(values.nbytes for values in block.values()) / 3
    restored = blocks._deserialize_block(serialized)
    for name, values in block.items():
        np.testing.assert_array_equal(restored[name], values, strict=True)
        assert restored[name].strides == values.strides
