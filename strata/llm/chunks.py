"""Document fingerprints from content-defined chunks.

A rolling gear hash over the bytes decides where a text is cut, so an insertion
moves the cuts after it along with the text and leaves their chunks alone. The
cuts are normalised: a strict condition up to the usual size and a loose one
beyond keep chunk lengths close together. The fingerprint lists each distinct
chunk's digest and length; the length two fingerprints share, relative to the
shorter text, says how far one text is contained in the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shingles import mixed, prefix_hashes

#: The gear hash sees 8 bytes, so no chunk is shorter than that. Chunks are short enough for half a short text to hold some.
LEAST, USUAL, MOST = 8, 32, 256
STRICT, LOOSE = 6, 3
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)


def chunk(data: np.ndarray) -> dict[int, int]:
    """Digest and length of each distinct chunk, in the order of their first places."""
    if not len(data):
        return {}
    gear = _GEAR[data]
    for step in (1, 2, 4):
        gear[step:] += gear[:-step] << np.uint32(step)
    loose = np.flatnonzero(gear >> np.uint32(32 - LOOSE) == 0) + 1
    strict = loose[gear[loose - 1] >> np.uint32(32 - STRICT) == 0].tolist()
    loose, cuts, at = loose.tolist(), [0], 0
    while at < len(data):
        usual, most = min(at + USUAL, len(data)), min(at + MOST, len(data))
        i = bisect_left(strict, at + LEAST)
        if i < len(strict) and strict[i] < usual:
            at = strict[i]
        else:
            i = bisect_left(loose, usual)
            at = loose[i] if i < len(loose) and loose[i] < most else most
        cuts.append(at)
    cuts = np.array(cuts)
    sums, down = prefix_hashes(data)
    digests = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) * down[cuts[:-1]]) >> np.uint64(32)
    return dict(zip(digests.tolist(), np.diff(cuts).tolist(), strict=True))


def fingerprint(chunks: dict[int, int]) -> str:
    return " ".join(f"{digest:08x}:{length}" for digest, length in chunks.items())


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """Length of the chunks both have, relative to the shorter of the two; two empty texts are alike."""
    if not a or not b:
        return float(not a and not b)
    return sum(a[d] for d in a.keys() & b.keys()) / min(sum(a.values()), sum(b.values()))


def _chunked(text: str) -> dict[int, int]:
    return chunk(np.frombuffer(text.encode(), np.uint8))


FOUND = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(doc_id: int, text: str, chunks: dict, after: str, after_chunks: dict) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    new = _chunked(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, fingerprint(chunks), fingerprint(new), likeness(chunks, new), likeness(chunks, after_chunks)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well a fingerprint recognises a half-replaced text, and how little the next document's.

    Each text's second half is replaced by the start of the next document (by
    id; after the last comes the first). Returns the id, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next``.
    A null text is empty. Ids are integers; rows that repeat one follow each
    other in the order of their texts. The ids alone are split into ranges
    first. Then texts are shuffled once, and each range also gets the first
    document of the next one, so no text or fingerprint is stored on the way.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = F.coalesce("id", F.lit(-(2**63)))
    starts = _range_starts(texts.select(key.alias("key")))
    own = F.struct("range", F.lit(False).alias("follows"))
    before = F.struct((F.col("range") - 1).alias("range"), F.lit(True).alias("follows"))
    places = F.when(key.isin(starts), F.array(own, before)).otherwise(F.array(own))
    ranged = texts.withColumn("range", F.size(F.filter(F.lit(starts), lambda start: start <= key)) - 1)
    ranged = ranged.select("id", "text", F.inline(places)).repartitionById(len(starts), "range")  # -1 is the last one

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, follows in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if follows and last is None:  # another row with the id that the next range starts with
                    continue
                text = text.as_py()
                chunks = _chunked(text)
                if last is not None:
                    rows.append(_compared(*last, text, chunks))
                last = None if follows else (doc_id, text, chunks)
            yield _batch(rows, FOUND)

    ordered = ranged.sortWithinPartitions("follows", "id", "text").drop("range")
    return ordered.mapInArrow(walk, FOUND).withColumnRenamed("id", id_col)


def _range_starts(keys: DataFrame) -> list[int]:
    """The smallest key of each of at most ``spark.sql.shuffle.partitions`` ranges with about as many rows each."""
    ranges = keys.repartitionByRange(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    starts = ranges.groupBy(F.spark_partition_id()).agg(F.min("key").alias("start"))
    return sorted(r.start for r in starts.collect()) or [0]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])
