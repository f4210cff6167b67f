"""Bag of words and multinomial naive Bayes, as joins and aggregates over a long term table.

The term table ``(doc, term, n)`` is the sparse document-term matrix. Naive
Bayes training is two aggregates over it; scoring is a join of each
document's terms with the per-term class weights and a sum per document. No
vocabulary size cap, no driver-side matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.functions.strings import tokenize
from ledgerml.operators.joins import join_lookup
from ledgerml.operators.ranking import rank_rows
from ledgerml.session import materialize


def term_counts(df: DataFrame, doc: str, text: str) -> DataFrame:
    """``(doc, term, n)``: occurrences of each lower-cased term in each document."""
    terms = df.select(doc, F.explode(tokenize(text)).alias("term"))
    return terms.groupBy(doc, "term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(counts: DataFrame, doc: str) -> DataFrame:
    """``(term, term_index, doc_count)``; index is the 0-based code-point rank of the term.

    ``counts`` has one row per (doc, term), so a term's row count is its document count.
    """
    docs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))
    ranked = rank_rows(docs, ["term"], name="term_index")
    return ranked.select("term", F.col("term_index").cast("int"), F.col("doc_count").cast("long"))


def fit_naive_bayes(counts: DataFrame, labels: DataFrame, doc: str, label: str, alpha: float = 1.0,
                    vocab: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Multinomial naive Bayes with additive smoothing ``alpha``.

    ``counts`` are term counts of the training documents, ``labels`` has
    ``(doc, label)`` for them. ``vocab`` (column ``term``) fixes V; by default
    it is the training terms. Returns ``(priors, weights, vocabulary)``: priors
    ``(label, log_prior)``, weights ``(term, label, log_prob)`` with the
    weight of a vocabulary term never seen in a class under term null, and
    the vocabulary terms.
    """
    train = counts.join(labels, doc, "inner")
    n_c = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    total = labels.select(F.count(F.lit(1))).scalar()
    priors = n_c.select(label, F.log(F.col("n_c") / total).alias("log_prior"))
    n_ct = train.groupBy(label, "term").agg(F.sum("n").alias("n_ct"))
    n_c_terms = n_ct.groupBy(label).agg(F.sum("n_ct").alias("N_c"))
    vocab_terms = vocab.select("term").distinct() if vocab is not None else n_ct.select("term").distinct()
    v = vocab_terms.select(F.count(F.lit(1))).scalar()
    denom = n_c_terms.select(label, (F.col("N_c") + F.lit(alpha) * v).alias("denom"))
    weights = (n_ct.join(denom, label).select(
        "term", label, F.log((F.col("n_ct") + F.lit(alpha)) / F.col("denom")).alias("log_prob")))
    unseen = denom.select(F.lit(None).cast("string").alias("term"), label,
                          F.log(F.lit(alpha) / F.col("denom")).alias("log_prob"))
    return materialize(priors), materialize(weights.unionByName(unseen)), materialize(vocab_terms)


def naive_bayes_scores(docs: DataFrame, counts: DataFrame, priors: DataFrame, weights: DataFrame,
                       vocab: DataFrame, doc: str, label: str, classes=(0, 1)) -> DataFrame:
    """Per document and class: log prior + sum of n * log P(term | class) over vocabulary terms.

    ``docs`` lists the documents to score (those without terms get the prior).
    Returns ``(doc, score_<class>...)``.
    """
    known = weights.where(F.col("term").isNotNull())
    fallback = weights.where(F.col("term").isNull()).select(label, F.col("log_prob").alias("__fallback"))
    in_vocab = join_lookup(counts, vocab, on="term", how="inner")
    per_class = []
    for c in classes:
        w = known.where(F.col(label) == c).select("term", F.col("log_prob").alias(f"__w{c}"))
        per_class.append(w)
    table = per_class[0]
    for w in per_class[1:]:
        table = table.join(w, "term", "full")
    fb = {r[label]: r["__fallback"] for r in fallback.collect()}
    joined = join_lookup(in_vocab, table, on="term", how="left")
    sums = joined.groupBy(doc).agg(*[
        F.sum(F.col("n") * F.coalesce(F.col(f"__w{c}"), F.lit(fb.get(c)))).alias(f"__s{c}") for c in classes])
    pri = {r[label]: r["log_prior"] for r in priors.collect()}
    out = docs.select(doc).join(sums, doc, "left")
    return out.select(doc, *[(F.lit(pri.get(c)) + F.coalesce(F.col(f"__s{c}"), F.lit(0.0))).alias(f"score_{c}")
                             for c in classes])
