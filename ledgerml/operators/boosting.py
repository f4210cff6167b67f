"""Boosted trees by Newton steps, for classes 0 and 1 or for numbers.

Every round adds a small tree. A split is chosen, and a leaf's step computed, from the sums
of the loss's first and second derivatives over the rows on either side. One pass over the
table per tree level gathers these sums for every feature value, and several models, such as
those of a cross-validation, share the passes. Only sums and the trees reach the driver; both
are bounded by the settings, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.session import materialize, work_root
from ledgerml.sources.tables import sized_for_iteration

# Different values of a feature that are all tried as thresholds; of features with more, as many quantiles are.
MAX_VALUES = 256
# Rounds after which the rows' predictions are stored anew; the trees since then are applied in every pass.
STORE_EVERY = 25
# Sums of up to so many tasks are added up where the splits are chosen; those of more meet in a shuffle first.
COLLECTED_TASKS = 32


def _derivatives(loss: str, y: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if loss == "squared":
        return margin - y, np.ones_like(margin)
    p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
    return p - y, p * (1 - p)


def _leaves(columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, levels: int) -> np.ndarray:
    """Place of each row among the 2**levels nodes of that depth; ``columns`` holds one row per feature."""
    at, turns = np.zeros(columns.shape[1], dtype=np.int64), []
    for level in range(levels):
        # Whole columns are compared for every node, which is faster than looking up each row's own node.
        nodes = range((1 << level) - 1, (2 << level) - 1)
        right = [columns[feature[node]] > threshold[node].item() for node in nodes]
        for turn in reversed(turns):
            right = [np.where(turn, high, low) for low, high in zip(right[::2], right[1::2])]
        turns.append(right[0])
        at = 2 * at + right[0]
    return at


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees as arrays: (rounds, inner nodes) and (rounds, leaves); the root comes first.

    A node that isn't split sends all rows left, over an infinite threshold, and has gain 0.
    """

    loss: str
    start: float
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @property
    def depth(self) -> int:
        return int(self.value.shape[1]).bit_length() - 1

    def steps(self, columns: np.ndarray, trees: Sequence[int] | None = None) -> Iterator[np.ndarray]:
        """What each tree (or each of ``trees``) adds to every row."""
        for t in range(len(self.value)) if trees is None else trees:
            yield self.value[t][_leaves(columns, self.feature[t], self.threshold[t], self.depth)]

    def predict(self, df: DataFrame, features: Sequence[str], name: str = "prediction") -> DataFrame:
        """Add the predicted number, or the probability of class 1; null features count as smallest."""
        shipped = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            model = shipped.value
            total = sum(model.steps(_columns(columns)), np.full(len(columns[0]), model.start))
            return pd.Series(total if model.loss == "squared" else 1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return df.withColumn(name, score(*[F.col(f).cast("double") for f in features]))

    def importances(self, n_features: int) -> np.ndarray:
        """Each feature's share of all gains."""
        total = np.bincount(self.feature.ravel(), weights=self.gain.ravel(), minlength=n_features)
        return total / (total.sum() or 1.0)

    def staged_loss(self, df: DataFrame, features: Sequence[str], label: str) -> np.ndarray:
        """Mean squared error over ``df`` after each round."""
        shipped = df.sparkSession.sparkContext.broadcast(self)

        def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model, total, n = shipped.value, np.zeros(len(self.value)), 0
            for batch in batches:
                left = batch["y"].to_numpy() - model.start
                for t, step in enumerate(model.steps(_columns([batch[f"x{i}"] for i in range(len(features))]))):
                    left = left - step
                    total[t] += (left ** 2).sum()
                n += len(batch)
            yield pd.DataFrame({"round": range(len(total)), "s": total, "n": n})

        rows = df.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)], F.col(label).cast("double").alias("y"))
        found = rows.mapInPandas(squares, "round int, s double, n long").groupBy("round").agg(F.sum("s") / F.sum("n")).orderBy("round")
        return np.array([r[1] for r in found.collect()])

    def permuted_squares(self, df: DataFrame, features: Sequence[str], label: str, donors: str, repeats: int) -> DataFrame:
        """Mean squared error with one feature's values taken from other rows, per ``feature`` and ``repeat``.

        ``donors`` holds, for each repeat in turn, the features of the row that the values come
        from. Only trees that split by the feature are applied again.
        """
        shipped, n_features = df.sparkSession.sparkContext.broadcast(self), len(features)

        def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model, total, n = shipped.value, np.zeros((n_features, repeats)), 0
            using = [np.flatnonzero(((model.feature == f) & (model.gain > 0)).any(axis=1)) for f in range(n_features)]
            for batch in batches:
                if not len(batch):
                    continue
                own = np.stack(batch["own"]).T
                given = np.stack(batch["given"]).reshape(len(batch), repeats, n_features)
                whole = sum(model.steps(own), np.full(len(batch), model.start)) - batch["y"].to_numpy()
                for f, trees in enumerate(using):
                    rest = whole - sum(model.steps(own, trees), np.zeros(len(batch)))
                    for r in range(repeats):
                        swapped = own.copy()
                        swapped[f] = given[:, r, f]
                        total[f, r] += ((rest + sum(model.steps(swapped, trees), np.zeros(len(batch)))) ** 2).sum()
                n += len(batch)
            f, r = np.indices(total.shape)
            yield pd.DataFrame({"f": f.ravel(), "repeat": r.ravel(), "s": total.ravel(), "n": n})

        rows = df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("own"), F.col(donors).alias("given"),
                         F.col(label).cast("double").alias("y"))
        names = F.array(*map(F.lit, features))
        return rows.mapInPandas(squares, "f int, repeat int, s double, n long").groupBy(F.get(names, "f").alias("feature"), "repeat").agg(
            (F.sum("s") / F.sum("n")).alias("mse"))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(t, self.loss, self.start, *[a[t].tolist() for a in (self.feature, self.threshold, self.gain, self.value)])
                for t in range(len(self.value))]
        spark.createDataFrame(rows, "round int, loss string, start double, feature array<int>, threshold array<double>, "
                                    "gain array<double>, value array<double>").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.parquet(path).orderBy("round").collect()
        return cls(rows[0]["loss"], rows[0]["start"], *[np.array([r[c] for r in rows]) for c in ("feature", "threshold", "gain", "value")])


def _columns(columns: Sequence[pd.Series]) -> np.ndarray:
    return np.stack([c.to_numpy(np.float64) for c in columns])


def thresholds(rows: DataFrame, names: Sequence[str]) -> list[np.ndarray]:
    """Where each feature may be split: halfway between its values, or at quantiles if it has too many."""
    counts = rows.agg(*[F.approx_count_distinct(c, 0.02).alias(c) for c in names]).first()
    few = [c for c in names if counts[c] <= MAX_VALUES * 1.1]
    values = rows.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in few]).first() if few else {}
    many = [c for c in names if c not in few or len(values[c]) > MAX_VALUES]
    shares = F.array(*[F.lit(i / MAX_VALUES) for i in range(1, MAX_VALUES)])
    quantiles = rows.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in many]).first() if many else {}
    halfway = lambda v: (v[1:] + v[:-1]) / 2
    return [np.unique(np.array(quantiles[c] or [], dtype=float)) if c in many else halfway(np.array(values[c], dtype=float)) for c in names]


def _best_cut(sums: np.ndarray, cuts: int, penalty: float, least: float) -> np.ndarray:
    """Best split of each node by one feature: gain (-inf if there is none), cut, sums on the left, sums of the node.

    ``sums`` has the axes model, node, value and derivative (first, second).
    """
    run = np.cumsum(sums, axis=2)
    total, left = run[:, :, -1:], run[:, :, :cuts]
    right = total - left
    good = lambda s: s[..., 0] ** 2 / np.maximum(s[..., 1] + penalty, 1e-300)
    gain = good(left) + good(right) - good(total)
    gain = np.where((left[..., 1] >= least) & (right[..., 1] >= least) & (gain > 1e-9 * good(total)), gain, -np.inf)
    gain = np.concatenate([gain, np.full((*gain.shape[:2], 1), -np.inf)], axis=2)
    cut = gain.argmax(axis=2)[..., None]
    return np.concatenate([np.take_along_axis(gain, cut, axis=2), cut, np.take_along_axis(run, cut[..., None], axis=2)[:, :, 0], total[:, :, 0]],
                          axis=2)


def fit_boosted(train: DataFrame, features: Sequence[str], label: str, loss: str = "logistic", rounds: int = 100, depth: int = 3,
                rate: float = 0.1, penalty: float = 1.0, least: float = 1.0, fold_col: str | None = None, folds: int = 0) -> list[BoostedTrees]:
    """Fit one model on all rows, or with ``fold_col`` one for each of the folds 0, 1 ... on the rows outside it.

    ``loss`` is ``logistic`` (labels 0 and 1) or ``squared``. Leaves step by ``rate`` times the
    first derivatives' sum over that of the second ones plus ``penalty``; either side of a split
    must hold ``least`` of the latter. Models start from the mean label, or its log-odds.
    """
    spark, names = train.sparkSession, [f"x{i}" for i in range(len(features))]
    rows = train.select(*[F.col(f).cast("double").alias(n) for f, n in zip(features, names)], F.col(label).cast("double").alias("y"),
                        (F.col(fold_col) if fold_col else F.lit(-1)).cast("int").alias("fold"))
    rows = materialize(sized_for_iteration(rows))
    tasks = spark.sparkContext.defaultParallelism
    models, cuts = max(1, folds), thresholds(rows, names)
    n_cuts = np.array([len(c) for c in cuts])
    width, n_features = int(n_cuts.max(initial=0)) + 1, len(names)
    means = rows.agg(*[F.avg(F.when(F.col("fold") != m, F.col("y"))).alias(f"m{m}") for m in range(models)]).first()
    start = np.array([m or 0.0 for m in means])
    if loss == "logistic":
        start = np.log(np.clip(start, 1e-6, 1 - 1e-6) / (1 - np.clip(start, 1e-6, 1 - 1e-6)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.stack([np.where(np.isnan(batch[n]), 0, np.searchsorted(c, batch[n])) for n, c in zip(names, cuts)])
            yield pd.DataFrame({"codes": [codes.astype(np.uint8).tobytes()], "y": [batch["y"].to_numpy(np.float64).tobytes()],
                                "fold": [batch["fold"].to_numpy(np.int32).tobytes()]})

    def unpack(r) -> tuple[np.ndarray, ...]:
        y, fold = np.frombuffer(r["y"]), np.frombuffer(r["fold"], np.int32)
        return (np.frombuffer(r["codes"], np.uint8).reshape(n_features, -1), y, fold[None] != np.arange(models)[:, None],
                np.repeat(start[:, None], len(y), axis=1))

    def moved(block: tuple[np.ndarray, ...], trees: list[tuple]) -> np.ndarray:
        codes, margins = block[0], block[3].copy()
        for feature, cut, value in trees:
            for m in range(models):
                margins[m] += value[m][_leaves(codes, feature[m], cut[m], depth)]
        return margins

    # Blocks of encoded rows with their predictions so far, which every pass reads and few passes replace.
    work_root(spark)
    # More of them than can run at once would only add to what a pass costs whatever the rows.
    blocks = materialize(rows.mapInPandas(encode, "codes binary, y binary, fold binary").coalesce(tasks)).rdd.map(unpack).persist()
    shape, recent, grown = (n_features, width, 2), [], []

    def gather(trees: list[tuple], feature: np.ndarray, cut: np.ndarray, level: int):
        def sums(part: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[int, np.ndarray]]:
            out = np.zeros((models, 1 << level, *shape))
            for block in part:
                codes, y, used, _ = block
                margins = moved(block, trees)
                for m in range(models):
                    everything = used[m].all()
                    own, real, margin = (codes, y, margins[m]) if everything else (codes[:, used[m]], y[used[m]], margins[m][used[m]])
                    first = _leaves(own, feature[m], cut[m], level) * width
                    for i, d in enumerate(_derivatives(loss, real, margin)):
                        for f in range(n_features):
                            out[m, :, f, :, i] += np.bincount(first + own[f], d, width << level).reshape(-1, width)
            yield from ((f, out[:, :, f]) for f in range(n_features))
        return sums

    def best_splits(sums: RDD) -> list[np.ndarray]:
        """Best split of each node by every feature."""
        best = lambda s: (s[0], _best_cut(s[1], n_cuts[s[0]], penalty, least))
        parts = sums.getNumPartitions()
        if parts > COLLECTED_TASKS:
            found = sums.reduceByKey(np.add, n_features).map(best).collect()
        else:
            total: dict[int, np.ndarray] = {}
            for f, part in sums.collect():
                total[f] = total[f] + part if f in total else part
            found = map(best, total.items())
        return [split for _, split in sorted(found, key=lambda s: s[0])]

    for done in range(1, rounds + 1):
        feature, cut = np.zeros((models, (1 << depth) - 1), np.int64), np.zeros((models, (1 << depth) - 1), np.int64)
        gain, value = np.zeros(feature.shape), np.zeros((models, 1 << depth))
        for level in range(depth):
            splits = np.stack(best_splits(blocks.mapPartitions(gather(recent, feature, cut, level))))
            first = splits[..., 0].argmax(axis=0)
            chosen = np.take_along_axis(splits, first[None, ..., None], axis=0)[0]
            split, here = chosen[..., 0] > 0, slice((1 << level) - 1, (2 << level) - 1)
            feature[:, here], cut[:, here] = np.where(split, first, 0), np.where(split, chosen[..., 1], width)
            gain[:, here] = np.where(split, chosen[..., 0], 0.0)
            left = np.where(split[..., None], chosen[..., 2:4], chosen[..., 4:])
        for side, total in ((0, left), (1, chosen[..., 4:] - left)):
            weight = total[..., 1] + penalty
            value[:, side::2] = np.where(total[..., 1] > 0, -rate * total[..., 0] / np.where(weight > 0, weight, 1), 0.0)
        recent = [*recent, (feature, cut, value)]
        grown.append((feature, cut, gain, value))
        if len(recent) == STORE_EVERY and done < rounds:
            trees, before = recent, blocks
            blocks = blocks.map(lambda b, trees=trees: (*b[:3], moved(b, trees))).persist()
            blocks.checkpoint()
            blocks.count()
            before.unpersist()
            recent = []
    blocks.unpersist()
    feature, cut, gain, value = (np.stack(a, axis=1) for a in zip(*grown))
    limit = np.full((n_features, width), np.inf)
    for f, c in enumerate(cuts):
        limit[f, : len(c)] = c
    real = np.where(cut < width, limit[feature, np.minimum(cut, width - 1)], np.inf)
    return [BoostedTrees(loss, float(start[m]), feature[m], real[m], gain[m], value[m]) for m in range(models)]
