"""NumPy structured array helpers, and serialisation of many records into one row for shuffling."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

# ``types`` holds the NumPy dtype character code of each field in the bundled records.
BUNDLE_SCHEMA = "key bigint, types string, bundle binary"


def records(**fields: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into a structured array. Matrices become subarray fields."""
    dtype = [(name, values.dtype, values.shape[1:]) for name, values in fields.items()]
    table = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        table[name] = values
    return table


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to a narrower dtype if all values round-trip bit for bit."""
    int_dtypes = np.uint8, np.int16, np.int32
    for dtype in {"i": int_dtypes, "f": (*int_dtypes, np.float32)}.get(
        values.dtype.kind, ()
    ):
        if np.dtype(dtype).itemsize < values.itemsize:
            with np.errstate(invalid="ignore", over="ignore"):
                downcast = values.astype(dtype)
            if downcast.astype(values.dtype).tobytes() == values.tobytes():
                return downcast
    return values


def pack_records(keys: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Serialise the fields into one ``BUNDLE_SCHEMA`` row per key, preserving their dtypes."""
    order = np.argsort(keys, kind="stable")
    type_codes = "".join(field.dtype.char for field in fields)
    table = np.empty(len(keys), _record_dtype(type_codes))
    for name, values in zip(table.dtype.names, fields):
        table[name] = values.take(order)
    keys = keys.take(order).astype(np.int64)
    starts = run_starts(keys)
    offsets = np.append(starts, len(keys)) * table.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(table.view(np.uint8))]
    bundles = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    columns = {
        "key": keys[starts],
        "types": pa.repeat(type_codes, len(starts)),
        "bundle": bundles,
    }
    return pa.record_batch(columns)


def unpack_records(bundles: pa.Table) -> list[np.ndarray]:
    """Deserialise one or more bundles into one array per field, promoting dtypes as needed."""
    by_type_codes = defaultdict(list)
    for type_codes, bundle in zip(
        bundles["types"].to_pylist(), bundles["bundle"].to_pylist()
    ):
        by_type_codes[type_codes].append(bundle)
    tables = [
        np.frombuffer(b"".join(chunks), _record_dtype(codes))
        for codes, chunks in by_type_codes.items()
    ]
    return [
        np.concatenate([table[name] for table in tables])
        for name in tables[0].dtype.names
    ]


def _record_dtype(type_codes: str) -> np.dtype:
    return np.dtype([("", code) for code in type_codes])
