"""Which 64-bit hashes occur in several texts, as a bitmap of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.arrow import slices

SLICE = 1 << 18


def repeated_hashes(
    texts: DataFrame, hashes: Callable[[np.ndarray, np.ndarray], list[np.ndarray]], least: int, bits: int = 25
) -> np.ndarray:
    """A bitmap over the first ``bits`` bits of a hash: set where one occurs in at least ``least`` rows.

    ``hashes`` gives each text's distinct hashes; ``texts`` has one string
    column. Every occurrence counts, up to ``least`` from a batch of rows.
    Hashes travel sorted and packed, 4 bytes each, in cells of the hash range,
    which grow in number with the table. Bits may be set for other hashes,
    never the reverse, and the bitmap has ``2 ** bits`` of them at any size.
    """
    cell_bits = min(max(6, (texts.count() // 1000).bit_length()), bits - 3)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1 << cell_bits, dtype=np.uint64) << np.uint64(64 - cell_bits)
        for batch in batches:
            sets = [s for _, data, at in slices(batch.column(0), SLICE) for s in hashes(data, at)]
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            found = np.repeat(found, np.minimum(times, least))
            cut = np.append(np.searchsorted(found, edges), len(found)) * 4
            rest = ((found << np.uint64(cell_bits)) >> np.uint64(32)).astype("<u4").tobytes()
            full = np.flatnonzero(np.diff(cut))
            packed = pa.array([rest[cut[c] : cut[c + 1]] for c in full], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), packed], ["cell", "hashes"])

    def count(table: pa.Table) -> pa.Table:
        rest = np.sort(np.frombuffer(b"".join(table.column("hashes").to_pylist()), "<u4"))
        often = rest[least - 1 :][rest[least - 1 :] == rest[: len(rest) - least + 1]]
        held = np.zeros(1 << (bits - cell_bits), bool)
        held[often >> np.uint32(32 - bits + cell_bits)] = True
        return pa.table({"cell": table.column("cell")[:1], "held": pa.array([np.packbits(held).tobytes()], pa.binary())})

    cells = texts.mapInArrow(pack, "cell long, hashes binary").groupBy("cell").applyInArrow(count, "cell long, held binary")
    bitmap = np.zeros((1 << cell_bits, 1 << (bits - cell_bits - 3)), np.uint8)
    for cell, held in cells.collect():
        bitmap[cell] = np.frombuffer(held, np.uint8)
    return bitmap.ravel()


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    at = hashes >> np.uint64(64 - len(bitmap).bit_length() - 2)
    return (bitmap[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
