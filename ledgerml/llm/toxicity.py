"""Toxicity by two class-conditional Kneser-Ney language models over letters.

One model is fitted on toxic texts, one on ordinary ones. Each estimates the next byte
from the few before it, less a discount for every pair of context and byte; what the
discount frees goes to a shared estimate from shorter contexts: in how many different
places of the whole corpus a byte follows them, not how often. So an expression that neither class has seen often speaks for neither, while a
typical word stem tells in all of its forms. A text's score is the difference of its two
log-likelihoods per byte, turned into a probability on texts the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.llm import textbytes as tb
from ledgerml.llm.samples import per_class_sample, texts_of

# Bytes of context and next byte together, in the class models and in the shared one.
ORDER = 4
SHARED_ORDER = 3

# Runs of bytes are hashed into tables of fixed size, which bounds the models.
BUCKETS = 1 << 20
SHARED_BUCKETS = 1 << 17

# The 256 bytes that may precede a run, as bits.
MASKS = ["m0", "m1", "m2", "m3"]

# Text that a task hashes at a time; its hashes take some 60 times as much memory.
CHUNK_BYTES = 1 << 17

DISCOUNT = 0.75

# Added to a text's length when its log-likelihoods are normalised: a few words prove little.
PRIOR_BYTES = 400

# Labelled texts of each class that the models are fitted on, at most.
SAMPLE_PER_CLASS = 4_000

# Letters in lower case; everything that isn't a letter or digit becomes a space.
_PLAIN = np.full(256, 0x20, dtype=np.uint8)
_PLAIN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = [
    *range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


class _Bytes:
    """Hashes of the runs of bytes in a chunk of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, order: int):
        lengths = np.diff(offsets)
        self.text = np.repeat(np.arange(len(lengths)), np.maximum(lengths - (order - 1), 0))
        skipped = np.cumsum(np.minimum(lengths, order - 1))
        # Position just after each run that lies inside one text.
        self.end = np.arange(len(self.text)) + skipped[self.text] + 1
        self._prefix = tb.prefix_hashes(_PLAIN[data])

    def runs(self, length: int, before_end: int = 0) -> np.ndarray:
        end = self.end - before_end
        return tb.mix(tb.span_hashes(self._prefix, end - length, end))


def _bucket(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes & np.uint64(size - 1)).astype(np.int64)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that precede each short run in the texts of one task, as 256 bits in four numbers."""
    before = np.zeros((SHARED_BUCKETS, 256), dtype=bool)
    for batch in batches:
        for _, _, data, offsets in tb.chunks(batch.column(0), CHUNK_BYTES):
            b = _Bytes(data, offsets, SHARED_ORDER + 1)
            before[_bucket(b.runs(SHARED_ORDER), SHARED_BUCKETS), _PLAIN[data[b.end - SHARED_ORDER - 1]]] = True
    bits = np.packbits(before, axis=1).view(np.int64)
    seen = np.flatnonzero(bits.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, np.ascontiguousarray(bits[seen].T))], names=["bucket", *MASKS])


def shared_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """In how many contexts each short run of bytes stands over all texts: its different preceding bytes.

    Every task marks what its own texts hold, one bit for each preceding byte, so copies of a
    text add nothing, here or later.
    """
    table = (docs.select(text_col).mapInArrow(_mark, "bucket long, " + ", ".join(f"{m} long" for m in MASKS))
             .groupBy("bucket").agg(*[F.bit_or(m).alias(m) for m in MASKS]))
    found = table.select("bucket", sum(F.bit_count(m) for m in MASKS).alias("n")).toPandas()
    counts = np.zeros(SHARED_BUCKETS)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class _Sample:
    """The different runs in the sampled texts, and in how many texts of either class each stands."""

    run: np.ndarray  # bucket of the run
    context: np.ndarray  # number of its context among the different contexts
    context_bucket: np.ndarray  # of each different context
    counts: np.ndarray  # (2, runs)
    shared: np.ndarray  # shared estimate of the run's last byte

    @classmethod
    def of(cls, texts: pa.Array, y: np.ndarray, corpus: np.ndarray) -> _Sample:
        parts = []
        for begin, end, data, offsets in tb.chunks(texts):
            b = _Bytes(data, offsets, ORDER)
            # A text counts each of its runs once, or one very long text would speak for its whole class.
            _, own = np.unique(b.runs(ORDER) + tb.mix(b.text.astype(np.uint64) + np.uint64(1)), return_index=True)
            run, first, which = np.unique(b.runs(ORDER)[own], return_index=True, return_inverse=True)
            first = own[first]
            toxic = np.bincount(which, weights=y[begin:end][b.text[own]], minlength=len(run))
            parts.append((run, b.runs(ORDER - 1, 1)[first], b.runs(SHARED_ORDER)[first], b.runs(SHARED_ORDER - 1, 1)[first],
                          np.bincount(which, minlength=len(run)) - toxic, toxic))
        run, context, short, short_context, *by_class = (np.concatenate(p) for p in zip(*parts))
        _, first, which = np.unique(run, return_index=True, return_inverse=True)
        counts = np.stack([np.bincount(which, weights=n, minlength=len(first)) for n in by_class])
        contexts, number = np.unique(context[first], return_inverse=True)
        _, short_number = np.unique(short_context[first], return_inverse=True)
        kinds, at = np.unique(short[first], return_index=True)
        n = corpus[_bucket(kinds, SHARED_BUCKETS)] + 1
        total = np.bincount(short_number[at], weights=n)
        shared = (corpus[_bucket(short[first], SHARED_BUCKETS)] + 1) / total[short_number]
        return cls(_bucket(run[first], BUCKETS), number, _bucket(contexts, BUCKETS), counts, shared)

    def gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood ratio of each run, and of any unseen run by its context, as tables over buckets."""
        logs, freed_logs = [], []
        for counts in self.counts:
            seen = np.bincount(self.context, weights=counts)
            freed = np.bincount(self.context, weights=np.minimum(counts, DISCOUNT))
            left = np.where(seen > 0, freed / np.maximum(seen, 1), 1.0)
            own = np.maximum(counts - DISCOUNT, 0) / np.maximum(seen, 1)[self.context]
            logs.append(np.log(own + left[self.context] * self.shared))
            freed_logs.append(np.log(left))
        by_run, by_context = np.full(BUCKETS, np.nan, np.float32), np.zeros(BUCKETS, np.float32)
        by_run[self.run] = logs[1] - logs[0]
        by_context[self.context_bucket] = freed_logs[1] - freed_logs[0]
        return by_run, by_context


@dataclass(frozen=True)
class ToxicityModel:
    by_run: np.ndarray  # log-likelihood of a run's last byte in toxic texts less that in ordinary ones
    by_context: np.ndarray  # the same for runs that neither class has seen
    slope: float
    offset: float

    def margins(self, column: pa.Array) -> np.ndarray:
        """Difference of the log-likelihoods per byte of each text; 0 for texts shorter than a run."""
        out = np.zeros(len(column))
        for first, end, data, offsets in tb.chunks(column, CHUNK_BYTES):
            b = _Bytes(data, offsets, ORDER)
            gain = self.by_run[_bucket(b.runs(ORDER), BUCKETS)]
            new = np.flatnonzero(np.isnan(gain))
            gain[new] = self.by_context[_bucket(b.runs(ORDER - 1, 1)[new], BUCKETS)]
            n = end - first
            out[first:end] = (np.bincount(b.text, weights=gain, minlength=n)
                              / (np.bincount(b.text, minlength=n) + PRIOR_BYTES))
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(column) + self.offset, -500, 500)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by damped Newton steps: slope and offset."""
    scale = float(np.std(x)) or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(float(beta[0]), 0.0) / scale, float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit both models on labelled texts (label 1 toxic, 0 ordinary; other labels are left out).

    A bounded sample of each class is used; the shared counts cover all of ``docs``.
    A fifth of the sample is kept from the models and sets the scores' scale, weighted so
    that scores follow the share of toxic rows among ``labels``. Without labelled texts of
    both classes every text scores the same.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("__y"))
    share = {r["__y"]: r["count"] for r in labelled.groupBy("__y").count().collect()}
    rows = (texts_of(per_class_sample(labelled, "__y", sample_per_class, id_col), docs, id_col, text_col)
            .orderBy(F.xxhash64(F.lit(11), id_col), id_col).select(text_col, "__y").toArrow())
    texts, y = rows.column(0).combine_chunks(), rows.column(1).to_numpy()
    kept = np.arange(len(y)) % 5 == 0
    if len(np.unique(y[kept])) < 2 or len(np.unique(y[~kept])) < 2:
        return ToxicityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 20.0 if set(share) == {1} else -20.0)
    sample = _Sample.of(texts.filter(pa.array(~kept)), y[~kept], shared_counts(docs, text_col))
    unseen, truth = texts.filter(pa.array(kept)), y[kept]
    sampled = np.bincount(truth, minlength=2)
    weight = np.array([share[0] / sampled[0], share[1] / sampled[1]])[truth]
    tables = sample.gains()
    slope, offset = _fit_logistic(ToxicityModel(*tables, 1.0, 0.0).margins(unseen), truth, weight / weight.mean())
    return ToxicityModel(*tables, slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; null and empty texts get the base rate's score."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shipped.value.scores(texts))

    return docs.withColumn(name, score(F.col(text_col)))
