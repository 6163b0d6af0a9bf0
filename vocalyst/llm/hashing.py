"""Vectorised hashes of byte strings, and counts of hashes in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalyst.llm.common import map_batches

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BLOCK_BITS = 16


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class RollingHash:
    """64-bit hashes of any substrings of a text from one running sum over its bytes."""

    def __init__(self):
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        factors = np.full(size, BASE, np.uint64)
        factors[0] = 1
        self.powers = np.cumprod(factors)
        factors[1:] = pow(BASE, -1, 2**64)
        self.inverse = np.cumprod(factors)

    def between(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for each pair."""
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.powers[:len(data)])])
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def spans(self, data: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        starts = np.arange(max(0, len(data) - size + 1))
        return self.between(data, starts, starts + size)


class BucketCounter:
    """Counts of 64-bit hashes by their leading bits, in ``blocks`` x 65,536 buckets, over a whole table.

    Tasks send their hashes as compact blocks; each block is counted in one place. What comes
    back has the same size for any input. Collisions make a bucket look fuller, never emptier.
    """

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.shift = np.uint64(64 - BLOCK_BITS - (blocks - 1).bit_length())

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> self.shift

    def summary(self, rows: DataFrame, open_hasher: Callable[[], Callable[[bytes], np.ndarray]],
                reduce: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``reduce(counts of a block)`` for all blocks in a row; ``rows`` has a ``text`` column."""
        blocks, bucket = self.blocks, self.bucket

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, held, size = open_hasher(), [], 0

            def flush() -> pa.RecordBatch:
                found = np.sort(bucket(np.concatenate(held)))
                cuts = np.searchsorted(found, np.arange(blocks + 1, dtype=np.uint64) << np.uint64(BLOCK_BITS))
                low = (found & np.uint64(0xFFFF)).astype("<u2")
                return pa.RecordBatch.from_arrays([pa.array(np.arange(blocks, dtype=np.int32)), pa.array(
                    [low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                    ["block", "hashes"])

            for batch in batches:
                for text in batch.column("text").cast(pa.binary()).to_pylist():
                    held.append(hasher(text))
                    size += len(held[-1])
                    if size > 2_000_000:
                        yield flush()
                        held, size = [], 0
            if size:
                yield flush()

        def count(key: tuple, table: pa.Table) -> pa.Table:
            counts = np.zeros(1 << BLOCK_BITS, np.int64)
            for data in table.column("hashes").to_pylist():
                counts += np.bincount(np.frombuffer(data, "<u2"), minlength=len(counts))
            return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "part": [reduce(counts).tobytes()]})

        width = len(reduce(np.zeros(1 << BLOCK_BITS, np.int64)))
        out = np.zeros(blocks * width, np.uint8)
        found = map_batches(rows, spread, "block int, hashes binary").groupBy("block").applyInArrow(
            count, "block int, part binary")
        for row in found.toLocalIterator():
            out[row["block"] * width:(row["block"] + 1) * width] = np.frombuffer(row["part"], np.uint8)
        return out

    def repeated(self, rows: DataFrame, open_hasher: Callable[[], Callable[[bytes], np.ndarray]]) -> np.ndarray:
        """A bit per bucket: whether it counted more than one hash."""
        return self.summary(rows, open_hasher, lambda counts: np.packbits(counts > 1, bitorder="little"))

    def present(self, keys: DataFrame) -> np.ndarray:
        """A bit per bucket: whether any of the 64-bit ``keys`` (one column) falls into it."""
        rows = keys.select(F.col(keys.columns[0]).alias("key"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                hashes = mixed(b.column("key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array([hashes.tobytes()], pa.binary())], ["text"])

        return self.summary(map_batches(rows, pack, "text binary"), lambda: lambda data: np.frombuffer(data, np.uint64),
                            lambda counts: np.packbits(counts > 0, bitorder="little"))

    def contains(self, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = self.bucket(hashes)
        return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


KEYS = BucketCounter(blocks=2048)


def rows_with(rows: DataFrame, bits: Broadcast, id_col: str = "id") -> DataFrame:
    """The rows whose integer id is in ``bits`` (see :func:`sent_keys`), and a few others: a cheap filter before a join."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(id_col).to_numpy(zero_copy_only=False).astype(np.int64)
            yield b.filter(pa.array(KEYS.contains(bits.value, mixed(ids.view(np.uint64)))))

    return map_batches(rows, keep, rows.schema)


def sent_keys(keys: DataFrame) -> Broadcast:
    """The keys as a table of bits of fixed size on all tasks, so that the rows they select are not shuffled whole."""
    return keys.sparkSession.sparkContext.broadcast(KEYS.present(keys))
