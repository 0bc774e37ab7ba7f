"""Arrow helpers shared by the operators that work on batches of texts.

A batch is cut into slices of bounded text size, so that a run of very long
documents needs no more memory than a run of short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climalake.llm.worker_memory import make_room

SLICE_BYTES = 1 << 20


def text_offsets(column: pa.Array) -> np.ndarray:
    """Offsets of a string or list column's values, one more than there are rows."""
    if len(column) == 0:
        return np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    raw = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return raw[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a column without nulls, and the offsets into them."""
    offsets = text_offsets(column)
    data = column.buffers()[2] if len(column) else None
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes (or items) of ``text`` each, a row at least."""
    ends = text_offsets(batch.column(batch.schema.get_field_index(text)))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str, text: str = "text") -> DataFrame:
    """Apply ``function`` to slices of ``docs``; null texts reach it as empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(function.__module__)
        for batch in batches:
            for part in slices(batch, text):
                at = part.schema.get_field_index(text)
                filled = part.column(at).fill_null("")
                yield function(part.set_column(at, text, filled))
    return docs.mapInArrow(run, schema)
