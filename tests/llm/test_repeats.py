from collections import Counter

import numpy as np
import pytest

from strata.llm.repeats import in_bitmap, repeated_hashes
from strata.llm.shingles import shingle_sets


@pytest.mark.parametrize("least", [2, 5])
def test_bitmap_holds_what_repeats_and_little_else(spark, least):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 6, 40)) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    bitmap = repeated_hashes(df, shingle_sets, least, bits=22)
    times = Counter()
    for t in texts:
        raw = np.frombuffer(t.encode(), np.uint8)
        times.update(shingle_sets(raw, np.array([0, len(raw)]))[0].tolist())
    held = dict(zip(times, in_bitmap(bitmap, np.array(list(times), np.uint64)), strict=True))
    assert all(held[h] for h, n in times.items() if n >= least)
    assert sum(held[h] for h, n in times.items() if n < least) < 0.01 * len(times)
    assert len(bitmap) == 1 << 19
