"""Compressed messages for shuffling arrays, for jobs that would otherwise shuffle one Spark row per token.

A message is a row with a destination group (`to`), a `sender`, and a `payload` of named arrays.
"""

import pickle
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

MESSAGE_SCHEMA = "to bigint, sender bigint, payload binary"

Arrays = dict[str, np.ndarray]


def pack_messages(sender: int, messages: Iterable[tuple[int, Arrays]]) -> pa.Table:
    """Serialise each (destination, arrays) pair into one message row. Integer values must be non-negative."""
    compressor = zstandard.ZstdCompressor()
    rows = [
        {
            "to": destination,
            "sender": sender,
            "payload": pickle.dumps(
                {k: _compress_array(v, compressor) for k, v in arrays.items()}
            ),
        }
        for destination, arrays in messages
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({"to": pa.int64(), "sender": pa.int64(), "payload": pa.binary()}),
    )


def unpack_messages(messages: pa.Table) -> tuple[list[int], list[Arrays]]:
    """Return the senders and their deserialised arrays, sorted by sender so that arrival order does not matter."""
    sorted_messages = messages.sort_by("sender")
    decompressor = zstandard.ZstdDecompressor()
    payloads = [
        {
            name: _decompress_array(*compressed, decompressor)
            for name, compressed in pickle.loads(payload.as_py()).items()
        }
        for payload in sorted_messages["payload"]
    ]
    return sorted_messages["sender"].to_pylist(), payloads


def concat_field(payloads: Iterable[Arrays], name: str) -> np.ndarray:
    return np.concatenate([arrays[name] for arrays in payloads])


def _compress_array(
    values: np.ndarray, compressor: zstandard.ZstdCompressor
) -> tuple[str, str, list[bytes]]:
    """Downcast integers to the smallest dtype and compress each byte plane separately, for a much better ratio."""
    downcast = (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        if values.dtype.kind == "i"
        else values
    )
    planes = (
        np.ascontiguousarray(downcast).view(np.uint8).reshape(-1, downcast.itemsize).T
    )
    return (
        values.dtype.str,
        downcast.dtype.str,
        [compressor.compress(plane.tobytes()) for plane in planes],
    )


def _decompress_array(
    dtype: str,
    stored_dtype: str,
    planes: list[bytes],
    decompressor: zstandard.ZstdDecompressor,
) -> np.ndarray:
    byte_matrix = np.column_stack(
        [np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes]
    )
    return byte_matrix.ravel().view(stored_dtype).astype(dtype, copy=False)
