"""Batching of small records into shuffle messages, and multi-hop routing between shards.

Shuffling a record of a few bytes as its own row would cost several times its size, so records for
the same shard are batched into one compressed message. To keep messages large at any shard count,
each shard has a bounded fan-out, and a record may take several hops to reach its destination.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsift.llm.kernels.arrays import change_mask, run_offsets

MESSAGE_COLUMNS = "shard int, kind string, payload binary"
_SCHEMA = pa.schema({"shard": pa.int32(), "kind": pa.string(), "payload": pa.binary()})
_HEADER = "<qq"

Message = tuple[int, str, bytes]


@dataclass(frozen=True)
class RoutingGrid:
    """Routing topology where shard IDs have ``hops`` digits in ``base``. Each hop sets one digit."""

    base: int
    hops: int

    @classmethod
    def holding(cls, shards: int, max_fan_out: int) -> RoutingGrid:
        """Build a grid with at least ``shards`` shards and a fan-out of at most ``max_fan_out``."""
        hops = 1
        while max_fan_out**hops < shards:
            hops += 1
        return cls(min(max_fan_out, math.ceil(shards ** (1 / hops))), hops)

    @property
    def shards(self) -> int:
        return self.base**self.hops

    def next_stop(
        self, current_shard: int, targets: np.ndarray, hop: int
    ) -> np.ndarray:
        """Return the next shard on the route to each of ``targets`` at the given hop."""
        stride = self.base**hop
        digits = (targets // stride % self.base).astype(np.int64)
        return current_shard + (digits - current_shard // stride % self.base) * stride


def group_by_next_hop(
    next_shards: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the stable sort order of records by next-hop shard, and each shard's slice of it."""
    order = np.argsort(next_shards, kind="stable")
    offsets = run_offsets(change_mask(next_shards[order])).tolist()
    partitions = map(slice, offsets[:-1], offsets[1:])
    return order, [
        (int(next_shards[order[partition.start]]), partition)
        for partition in partitions
    ]


def serialize_records(records: np.ndarray, tail: bytes = b"") -> bytes:
    """Serialize and compress fixed-size records followed by optional trailing bytes.

    Records are transposed into byte planes, so bytes at the same offset are stored contiguously.
    """
    content = records.view(np.uint8).reshape(len(records), -1).T.tobytes() + tail
    header = struct.pack(_HEADER, len(records), len(content))
    return header + pa.compress(content, "zstd", asbytes=True)


def deserialize_records(
    payload: bytes, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a :func:`serialize_records` payload into its records and trailing bytes."""
    count, size = struct.unpack_from(_HEADER, payload)
    body = payload[struct.calcsize(_HEADER) :]
    content = np.frombuffer(pa.decompress(body, size, "zstd"), np.uint8)
    planes, tail = np.split(content, [count * dtype.itemsize])
    return np.ascontiguousarray(planes.reshape(-1, count).T).ravel().view(dtype), tail


def build_messages(
    kind: str, records: np.ndarray, next_shards: np.ndarray
) -> Iterator[Message]:
    """Batch records into one message per next-hop shard."""
    order, partitions = group_by_next_hop(next_shards)
    records = records.take(order)
    return (
        (shard, kind, serialize_records(records[partition]))
        for shard, partition in partitions
    )


def get_payloads(messages: pa.Table, kind: str) -> list[bytes]:
    """Return the payloads of the given kind, sorted to be independent of arrival order."""
    return sorted(
        messages["payload"].filter(pc.equal(messages["kind"], kind)).to_pylist()
    )


def read_records(messages: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Deserialize and concatenate the records from all messages of the given kind."""
    batches = [
        deserialize_records(payload, dtype)[0]
        for payload in get_payloads(messages, kind)
    ]
    return np.concatenate([np.zeros(0, dtype), *batches])


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array or scalar per field."""
    records = np.empty(np.broadcast(*columns).size, dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    """Build an Arrow table with one row per message."""
    rows = [dict(zip(_SCHEMA.names, message, strict=True)) for message in messages]
    return pa.Table.from_pylist(rows, _SCHEMA)
