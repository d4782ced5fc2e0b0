"""Serialization of name rows into compressed blocks (packs), for shuffles that replicate each name many times.

Spark shuffles rows individually, with each field padded to eight bytes. Sorted and compressed in columnar form, the
same rows take about a third of the space, and the receiving task can defer decompression until it needs them.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.functions.memory import release_unused_memory

PACK = "pack"

# Approximate number of bytes of rows that a task buffers before packing them.
_BYTES_AT_ONCE = 24 << 20
# Pack header: the compressed size of the first section, then the uncompressed sizes of both sections.
_HEADER = "<3q"


def packed(
    batches: Iterable[pa.RecordBatch], group: str, name: str, order: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compress rows into batches with the columns ``group`` and ``PACK``.

    Each pack holds rows from a single group, sorted by ``order``. The ``name`` column must not contain nulls.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BYTES_AT_ONCE:
            yield _packs(buffer, group, name, order)
            release_unused_memory()
            buffered_bytes = 0
    if any(map(len, buffer)):
        yield _packs(buffer, group, name, order)
        release_unused_memory()


def unpack_batch(pack: bytes, name: str) -> pa.RecordBatch:
    """Deserialize a pack into its rows, without the group column."""
    text_start, *sizes = struct.unpack_from(_HEADER, pack)
    body = memoryview(pack)[struct.calcsize(_HEADER) :]
    ipc, text = (
        pa.decompress(part, size, "zstd")
        for part, size in zip((body[:text_start], body[text_start:]), sizes)
    )
    rows = pa.ipc.open_stream(ipc).read_next_batch()
    lengths = rows[name].to_numpy()
    offsets = pa.py_buffer(np.cumsum(np.insert(lengths, 0, 0), dtype=lengths.dtype))
    string_type = pa.large_string() if lengths.dtype == np.int64 else pa.string()
    names = pa.Array.from_buffers(string_type, len(rows), [None, offsets, text])
    return rows.set_column(rows.schema.get_field_index(name), name, names)


class PackedBatches:
    """The rows in ``batches`` of packs, kept compressed in memory and decompressed on each pass."""

    def __init__(self, batches: Iterable[pa.RecordBatch], name: str):
        self._packs = [pack for batch in batches for pack in batch[PACK].to_pylist()]
        self._name = name

    def to_batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over the decompressed batches, like ``pyarrow.Table.to_batches``."""
        return (unpack_batch(pack, self._name) for pack in self._packs)


def _packs(
    buffer: list[pa.RecordBatch], group: str, name: str, order: Sequence[str]
) -> pa.RecordBatch:
    """Build one pack per group. Clears ``buffer`` to avoid holding two copies of its rows."""
    rows = pa.concat_batches(buffer)
    buffer.clear()
    sort_indices = pc.sort_indices(
        rows, [(column, "ascending") for column in (group, *order)]
    ).to_numpy()
    groups, group_starts = np.unique(
        rows[group].to_numpy()[sort_indices], return_index=True
    )
    rows = rows.drop_columns(group)
    packs = [
        _pack(rows.take(indices), name)
        for indices in np.split(sort_indices, group_starts[1:])
    ]
    return pa.record_batch({group: groups, PACK: pa.array(packs, pa.binary())})


def _pack(rows: pa.RecordBatch, name: str) -> bytes:
    """Serialize rows into a pack, with the names concatenated in a separate section.

    Name lengths are stored because they compress far better than Arrow's offsets.
    """
    names, sink = rows[name], pa.BufferOutputStream()
    rows = rows.set_column(
        rows.schema.get_field_index(name), name, pc.binary_length(names)
    )
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(names)], names), pa.scalar("", names.type)
    )[0]
    uncompressed = sink.getvalue(), text.as_buffer()
    compressed_ipc, compressed_text = (
        pa.compress(part, "zstd", asbytes=True) for part in uncompressed
    )
    return (
        struct.pack(_HEADER, len(compressed_ipc), *map(len, uncompressed))
        + compressed_ipc
        + compressed_text
    )
