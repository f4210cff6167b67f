"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.llm import textbytes as tb
from ledgerml.llm.samples import per_class_sample, texts_of

# Subwords are runs of this many bytes, white space included, hashed into BUCKETS embeddings.
SUBWORD_BYTES = (3, 4)
BUCKETS = 1 << 14
DIMENSIONS = 16

# Texts of each language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 1_500

UNDETERMINED = "und"
_LETTER = r"\p{L}"


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords that stay inside a text, and the text of each; all white space is alike."""
    data = np.where(tb._IS_SPACE[data], np.uint8(0x20), data)
    prefix = tb.prefix_hashes(data)
    lengths = np.diff(offsets)
    buckets, texts = [], []
    for n in SUBWORD_BYTES:
        starts = np.arange(max(0, len(data) - n + 1))
        text = np.repeat(np.arange(len(lengths)), lengths)[: len(starts)]
        inside = starts + n <= offsets[text + 1]
        starts, text = starts[inside], text[inside]
        h = tb.mix(tb.span_hashes(prefix, starts, starts + n))
        buckets.append((h & np.uint64(BUCKETS - 1)).astype(np.int64))
        texts.append(text)
    return np.concatenate(buckets), np.concatenate(texts)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    votes: np.ndarray  # each bucket's embedding times the softmax weights: (BUCKETS, languages)
    bias: np.ndarray
    temperature: float  # of the softmax, so that scores match the share of right answers
    least_score: float  # below it an answer is marked as uncertain

    def probabilities(self, column: pa.Array) -> np.ndarray:
        out = np.zeros((len(column), len(self.bias)))
        for first, end, data, offsets in tb.chunks(column):
            bucket, text = _subwords(data, offsets)
            n = np.maximum(np.bincount(text, minlength=end - first), 1)
            for k in range(len(self.bias)):
                out[first:end, k] = np.bincount(text, weights=self.votes[bucket, k], minlength=end - first) / n
        return _softmax((out + self.bias) / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def _features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and their shares of its subwords."""
    out = []
    for first, end, data, offsets in tb.chunks(column):
        bucket, text = _subwords(data, offsets)
        keys, n = np.unique(text * BUCKETS + bucket, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(end - first + 1) * BUCKETS)
        shares = (n / np.repeat(np.maximum(np.add.reduceat(np.r_[n, 0], cuts[:-1]), 1), np.diff(cuts))).astype(np.float32)
        out += [((keys[a:b] % BUCKETS).astype(np.int32), shares[a:b].copy()) for a, b in zip(cuts, cuts[1:])]
    return out


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample_per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 12, batch: int = 32,
                       rate: float = 0.5, accuracy: float = 0.95, seed: int = 5) -> LanguageModel:
    """Fit on a bounded sample of the texts with a language, by stochastic gradient descent.

    Embeddings and softmax weights are learned together on four fifths of the sample. The
    rest sets the softmax temperature and the lowest score at which answers are right
    ``accuracy`` of the time. Without any labelled text, as in an empty table, the model
    knows no language and calls every text undetermined.
    """
    rows = docs.where(F.col(text_col).rlike(_LETTER))
    ids = per_class_sample(rows.select(id_col, lang_col), lang_col, sample_per_language, id_col)
    found = (texts_of(ids.withColumnRenamed(lang_col, "__lang"), docs, id_col, text_col)
             .orderBy(F.xxhash64(F.lit(11), id_col), id_col).select(text_col, "__lang").toArrow())
    if not found.num_rows:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 1.0)
    languages = sorted(set(found.column(1).to_pylist()))
    y = np.array([languages.index(v) for v in found.column(1).to_pylist()])
    features = _features(found.column(0).combine_chunks())

    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    kept = np.arange(len(y)) % 5 == 4
    train = np.flatnonzero(~kept)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows_at in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            x = np.zeros((len(rows_at), BUCKETS))
            for i, r in enumerate(rows_at):
                x[i, features[r][0]] = features[r][1]
            used = np.flatnonzero(x.any(axis=0))
            x = x[:, used]
            mean = x @ embed[used]
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(rows_at)), y[rows_at]] -= 1
            error /= len(rows_at)
            # Averages over thousands of subwords give each embedding a small gradient; it gets a longer step.
            embed[used] -= step * 100 * (x.T @ (error @ weights.T))
            weights -= step * 10 * (mean.T @ error)
            bias -= step * error.sum(axis=0)

    votes = embed @ weights
    check = np.flatnonzero(kept) if kept.any() else train
    raw = np.array([features[r][1] @ votes[features[r][0]] for r in check]) + bias
    loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(check)), y[check]] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    scores = _softmax(raw / temperature)
    order = np.argsort(-scores.max(axis=1))
    right = (scores.argmax(axis=1) == y[check])[order]
    share = np.cumsum(right) / np.arange(1, len(right) + 1)
    good = np.flatnonzero(share >= accuracy)
    least = float(scores.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, votes, bias, temperature, least)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``certain`` for every whole text.

    Texts that are null or have no letter are ``und`` with score 0. ``certain`` is false
    below the score at which the model was right often enough on texts it had not seen.
    Existing columns named like the added ones are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, certain boolean")
    def identify(texts: pa.Array) -> pa.Array:
        m = shipped.value
        p = m.probabilities(texts)
        lettered = pc.match_substring_regex(texts, _LETTER).fill_null(False).to_numpy(zero_copy_only=False)
        lettered = lettered & bool(m.languages)
        score = np.where(lettered, p.max(axis=1), 0.0)
        names = np.where(lettered, np.array(m.languages or [UNDETERMINED], dtype=object)[p.argmax(axis=1)], UNDETERMINED)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(lettered & (score >= m.least_score))],
            names=["lang_pred", "score", "certain"])

    data = docs.drop("lang_pred", "score", "certain")
    return data.withColumn("__found", identify(F.col(text_col))).select(*data.columns, "__found.*")
