"""Helpers for functions that map Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20


def slabs(batch: pa.RecordBatch, column: str = "text", size: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``size`` bytes of ``column`` each, and one row at least.

    Working memory then depends on the slab, not on how many long documents
    happen to share a batch; a single text is never cut.
    """
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    slab = np.cumsum(lengths) // size
    starts = np.flatnonzero(np.diff(slab, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null is an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return pc.fill_null(column.cast(kind) if not pa.types.is_binary(column.type) else column, b"").to_pylist()
