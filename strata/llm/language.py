"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of its subwords' embeddings; a linear layer and a softmax
turn the mean into language probabilities. Both are trained together by
stochastic gradient descent on a bounded sample of labelled texts, then the
probabilities are calibrated on texts held back from training. These also set
the score and the share of known subwords below which a text is rejected. Because the mean is linear, the
trained model reduces to one small table: subword bucket by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from strata.llm.arrow import slices

UNKNOWN = "und"
#: Subword lengths in bytes, and the number of hash buckets.
LENGTHS, BUCKETS = (2, 3, 4), 1 << 15
#: Characters of a training text that are sent to the driver.
STRETCH = 2000


def subwords(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the ``length`` bytes from each position on; ASCII capitals count as small letters."""
    low = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    code = np.full(max(0, len(low) - length + 1), length, np.uint32)
    for k in range(length):
        code *= np.uint32(0x01000193)
        code ^= low[k : k + len(code)]
    code *= np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class LanguageModel:
    """A trained model: languages, scores of each subword bucket, bias, and what a text needs to be accepted.

    ``known`` marks the buckets that training texts reach; a text of a language
    that was not learned has few of them, however sure its score is.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float = 0.0
    known: np.ndarray | None = None
    least_known: float = 0.0

    def probabilities(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities (row by language) and share of known subwords of the texts ``data[at[i]:at[i + 1]]``."""
        total = np.zeros((len(at) - 1, len(self.languages)))
        known = np.zeros(len(at) - 1)
        count = np.zeros(len(at) - 1)
        for length in LENGTHS:
            codes = subwords(data, length)
            # Subwords that would reach into the next text are left out.
            first = np.minimum(at[:-1], len(codes))
            last = np.maximum(first, np.minimum(at[1:] - length + 1, len(codes)))
            count += last - first
            if self.known is not None:
                sums = np.append(0, np.cumsum(self.known[codes]))
                known += sums[last] - sums[first]
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.table[k][codes], dtype=np.float64)])
                total[:, k] += sums[last] - sums[first]
        return softmax(total / np.maximum(count, 1)[:, None] + self.bias), known / np.maximum(count, 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _snippets(texts: list[str], size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """From each text, a stretch of ``size`` bytes at a random place (all of a shorter one)."""
    out = []
    for text in texts:
        raw = np.frombuffer(text.encode(), np.uint8)
        start = int(rng.integers(0, max(1, len(raw) - size + 1)))
        out.append(raw[start : start + size])
    return out


def fit(
    texts: list[str],
    labels: list[str],
    dim: int = 16,
    epochs: int = 6,
    rate: float = 2.0,
    batch: int = 16,
    snippet: int = 240,
    rejected_share: float = 0.001,
    seed: int = 7,
) -> LanguageModel:
    """Train on ``snippet`` bytes of each labelled text; every fifth text is held back for calibration.

    ``reject_below`` becomes half the score that all but ``rejected_share`` of
    the rightly named held-back texts reach. ``least_known`` lies halfway between
    the share of known subwords that all but these have and what chance gives:
    unusual texts in a known language stay, texts that resemble none are rejected.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels], int)
    bags = [np.concatenate([subwords(s, n) for n in LENGTHS]) for s in _snippets(texts, snippet, rng)]
    usable = np.array([i for i, bag in enumerate(bags) if len(bag)], int)
    held = usable[::5] if len(usable) >= 50 else usable
    train = np.setdiff1d(usable, held) if len(usable) >= 50 else usable
    distinct = [np.unique(bag) for bag in bags]
    vectors = rng.normal(0, 1 / dim, (BUCKETS, dim))
    weights, bias = np.zeros((dim, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(train)
        for rows in np.split(order, range(batch, len(order), batch)):
            hidden = np.stack([vectors[bags[i]].mean(axis=0) for i in rows])
            error = (softmax(hidden @ weights + bias) - np.eye(len(languages))[target[rows]]) / len(rows)
            back = error @ weights.T
            weights -= step * hidden.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
            # Each distinct subword moves once, so a text that repeats itself can't make the steps explode.
            for i, gradient in zip(rows, back, strict=True):
                vectors[distinct[i]] -= step * gradient
    scores = np.stack([(vectors[bags[i]] @ weights).mean(axis=0) + bias for i in held])
    heat = _temperature(scores, target[held])
    sure = softmax(scores / heat)
    right = sure.max(axis=1)[sure.argmax(axis=1) == target[held]]
    floor = np.quantile(right, rejected_share) / 2 if len(right) else 0.0
    table = np.ascontiguousarray((vectors @ weights / heat).T, np.float32)
    known = np.zeros(BUCKETS, bool)
    known[np.concatenate([distinct[i] for i in train])] = True
    shares = [known[bags[i]].mean() for i in held]
    least_known = (np.quantile(shares, rejected_share) + known.mean()) / 2
    return LanguageModel(languages, table, bias / heat, float(floor), known, float(least_known))


def _temperature(scores: np.ndarray, target: np.ndarray) -> float:
    """The divisor of the scores under which held-back labels are most likely."""
    heats = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(target)), target] + 1e-12).mean() for t in heats]
    return float(heats[int(np.argmin(loss))])


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", per_language: int = 600
) -> LanguageModel:
    """Fit a model on about ``per_language`` rows of each language, picked by a hash of the id.

    Rows without text or language are left out. The sample is the one thing
    that reaches Spark's driver, and its size doesn't grow with the table.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    # Of long texts a stretch in the middle is enough; whole ones would fill the driver.
    half = F.greatest(F.expr(f"length(`{text_col}`) div 2 - {STRETCH // 2}"), F.lit(0)) + 1
    stretch = F.substring(F.col(text_col), half, F.lit(STRETCH))
    rows = labelled.where(draw < share[F.col(lang_col)]).select(id_col, stretch, lang_col).collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1]))
    return fit([r[1] for r in rows], [r[2] for r in rows])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    A text that is null or has no letter is ``und`` with score 0 and is not
    accepted, as is every text of a model without languages. Nothing but the
    text influences its row. Columns of these three names are replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.probabilities(data, at) for _, data, at in slices(batch.column(text_col))]
            found = np.concatenate([np.zeros((0, len(model.languages))), *(p for p, _ in parts)])
            usual = pa.array(np.concatenate([np.zeros(0), *(known for _, known in parts)]) >= model.least_known)
            names = pa.array(np.array(model.languages, object)[found.argmax(axis=1)], pa.string())
            best = pa.array(found.max(axis=1), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, best, usual], [*batch.schema.names, "_lang", "_score", "_usual"])

    if not model.languages:
        scored = docs.withColumn("_lang", F.lit(UNKNOWN)).withColumn("_score", F.lit(0.0)).withColumn("_usual", F.lit(False))
    else:
        schema = StructType([*docs.schema, StructField("_lang", StringType()), StructField("_score", DoubleType()), StructField("_usual", BooleanType())])
        scored = docs.mapInArrow(score, schema)
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & (F.col("_lang") != UNKNOWN)
    return (
        scored.withColumn("lang_pred", F.when(known, F.col("_lang")).otherwise(UNKNOWN))
        .withColumn("lang_score", F.when(known, F.col("_score")).otherwise(0.0))
        .withColumn("lang_accepted", known & F.col("_usual") & (F.col("_score") >= model.reject_below))
        .drop("_lang", "_score", "_usual")
    )
