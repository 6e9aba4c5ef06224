"""A count-min sketch that tells which 64-bit values occur at least twice in a corpus.

Each partition counts its own values in two rows of cells. The partition
sketches are merged by ranges of cells, and the merged sketch keeps one bit per
cell: "two or more". A value is reported when both of its cells have the bit,
so counts can only be overestimated and no repeated value is ever missed.

The merged sketch has a fixed size, whatever the corpus (64 MiB by default). It
is what the driver collects and broadcasts. A corpus too large for it only makes
more values look repeated; callers group the reported values exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

CELL_BITS = 28        # cells in each of the two rows, as a power of two
_SHARD_BITS = 22      # cells merged at a time
_BLOCK_BITS = 16      # cells whose low halves are stored as 16-bit numbers
_BLOCKS = 1 << (_SHARD_BITS - _BLOCK_BITS)
_BUFFERED = 1 << 22


def _cells(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << bits) - 1)
    return ((values & mask).astype(np.int64),
            ((values >> np.uint64(32)) & mask).astype(np.int64) + (1 << bits))


def _partition_sketch(values: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """Occupied cells of some values by range of cells; a cell hit more than once comes twice."""
    cells = np.sort(np.concatenate([c for v in values for c in _cells(v, bits)]))
    third = np.zeros(len(cells), bool)
    third[2:] = (cells[2:] == cells[1:-1]) & (cells[1:-1] == cells[:-2])
    cells = cells[~third]
    shards = np.arange((1 << (bits + 1 - min(bits, _SHARD_BITS))) + 1)
    cut = np.searchsorted(cells, shards << _SHARD_BITS)
    rows = []
    for shard in np.flatnonzero(np.diff(cut)):
        own = cells[cut[shard]:cut[shard + 1]] & ((1 << _SHARD_BITS) - 1)
        sizes = np.bincount(own >> _BLOCK_BITS, minlength=_BLOCKS).astype("<u4")
        rows.append((int(shard), sizes.tobytes() + own.astype("<u2").tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
        ["shard", "cells"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up partition sketches that arrive in order of their range of cells."""
    current, seen, twice = None, None, None

    def result():
        packed = zlib.compress(np.packbits(twice, bitorder="little").tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()),
                                           pa.array([packed], pa.binary())], ["shard", "cells"])

    for batch in batches:
        for shard, blob in zip(batch["shard"].to_pylist(), batch["cells"]):
            if shard != current:
                if current is not None:
                    yield result()
                current = shard
                seen, twice = np.zeros(1 << _SHARD_BITS, bool), np.zeros(1 << _SHARD_BITS, bool)
            data = blob.as_buffer()
            high = np.repeat(np.arange(_BLOCKS) << _BLOCK_BITS, np.frombuffer(data, "<u4", _BLOCKS))
            cells = high + np.frombuffer(data, "<u2", offset=4 * _BLOCKS)
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            twice[cells] |= seen[cells]
            seen[cells] = True
    if current is not None:
        yield result()


class RepeatSketch:
    """The merged sketch as tasks see it."""

    def __init__(self, bits: Broadcast, cell_bits: int):
        self._bits, self._cell_bits = bits, cell_bits

    def maybe_repeated(self, values: np.ndarray) -> np.ndarray:
        """False only for values that occur once in the corpus."""
        bits = self._bits.value
        first, second = _cells(values, self._cell_bits)
        found = (bits[first >> 3] >> (first & 7).astype(np.uint8)) & 1
        return (found & (bits[second >> 3] >> (second & 7).astype(np.uint8))).astype(bool)


def sketch_repeats(df: DataFrame, values_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                   cell_bits: int = CELL_BITS) -> RepeatSketch:
    """Sketch the 64-bit values that ``values_of`` finds in each Arrow batch of ``df``."""
    spark = df.sparkSession

    def count(batches):
        buffer, held = [], 0
        for batch in batches:
            for values in values_of(batch):
                buffer.append(values)
                held += len(values)
                if held >= _BUFFERED:
                    yield _partition_sketch(buffer, cell_bits)
                    buffer, held = [], 0
        if held:
            yield _partition_sketch(buffer, cell_bits)

    schema = "shard int, cells binary"
    merged = (df.mapInArrow(count, schema).repartition("shard").sortWithinPartitions("shard")
              .mapInArrow(_merged, schema))
    bits = np.zeros((2 << cell_bits) // 8, np.uint8)
    for row in merged.collect():
        at = row.shard << (_SHARD_BITS - 3)
        part = np.frombuffer(zlib.decompress(row.cells), np.uint8)[:len(bits) - at]
        bits[at:at + len(part)] = part
    return RepeatSketch(spark.sparkContext.broadcast(bits), cell_bits)
