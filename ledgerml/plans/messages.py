"""Message jobs: label recoding, tokens, vocabulary and naive Bayes spam scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.functions.strings import map_labels
from ledgerml.operators import metrics, selection, text
from ledgerml.session import fresh_dir, materialize
from ledgerml.sources.files import write_table
from ledgerml.sources.tables import read_table

# Label text to number; anything else (other case, padding, 'unknown', null) is missing.
LABEL_CODES = {"ham": 0, "spam": 1}


def with_label_number(messages: DataFrame) -> DataFrame:
    return messages.withColumn("label_num", map_labels("label", LABEL_CODES).cast("int"))


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with exact repeated rows counted once, plus ``label_num``.

    Rows sharing a ``msg_id`` are copies, so de-duplicating on the key alone
    avoids hashing the message texts.
    """
    return with_label_number(read_table(spark, data_dir, "messages").dropDuplicates(["msg_id"]))


def message_label_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """label_num = 0 for exactly 'ham', 1 for exactly 'spam', else null."""
    return load_messages(spark, data_dir).select("msg_id", "label", "label_num")


MESSAGE_LABEL_RECODE_SQL = """
SELECT msg_id, label, CAST(CASE label WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS INTEGER) AS label_num
FROM (SELECT DISTINCT * FROM messages) m
"""

_TOKENS_SQL = r"""
WITH m AS (SELECT DISTINCT * FROM messages)
, tok AS (SELECT msg_id, term, count(*) AS n
          FROM (SELECT msg_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS term FROM m) t
          GROUP BY msg_id, term)
"""


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, term, n): lower-cased word terms of two or more characters and their counts."""
    return text.term_counts(load_messages(spark, data_dir), "msg_id", "message")


MESSAGE_TOKENS_SQL = _TOKENS_SQL + "SELECT msg_id, term, n FROM tok"


def message_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term with its code-point rank and the number of messages containing it."""
    return text.vocabulary(text.term_counts(load_messages(spark, data_dir), "msg_id", "message"), "msg_id")


MESSAGE_VOCABULARY_SQL = _TOKENS_SQL + """
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, count(DISTINCT msg_id) AS doc_count
FROM tok GROUP BY term
"""


def spam_naive_bayes(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Naive Bayes fitted on all labelled messages; every message with text scored per class."""
    m = materialize(load_messages(spark, data_dir))
    counts = materialize(text.term_counts(m, "msg_id", "message"))
    labels = m.where(F.col("label_num").isNotNull()).select("msg_id", "label_num")
    train_counts = counts.join(labels.select("msg_id"), "msg_id", "left_semi")
    priors, weights, vocab = text.fit_naive_bayes(train_counts, labels, "msg_id", "label_num", alpha)
    docs = m.where(F.col("message").isNotNull()).select("msg_id")
    return _verdicts(text.naive_bayes_scores(docs, counts, priors, weights, vocab, "msg_id", "label_num"))


def _verdicts(scores: DataFrame) -> DataFrame:
    return scores.select("msg_id", F.col("score_0").alias("score_ham"), F.col("score_1").alias("score_spam"),
                         F.when(F.col("score_1") > F.col("score_0"), "spam").otherwise("ham").alias("predicted"))


def fit_spam_model(messages: DataFrame, path: str, alpha: float = 1.0) -> None:
    """Fit naive Bayes on the labelled messages and save it to ``path``."""
    labelled = materialize(messages.where(F.col("label_num").isNotNull()))
    _save_spam_model(path, *text.fit_naive_bayes(materialize(text.term_counts(labelled, "msg_id", "message")),
                                                 labelled.select("msg_id", "label_num"), "msg_id", "label_num", alpha))


def _save_spam_model(path: str, priors: DataFrame, weights: DataFrame, vocab: DataFrame) -> None:
    write_table(priors, f"{path}/priors")
    write_table(weights, f"{path}/weights")
    write_table(vocab, f"{path}/vocabulary")


def score_messages(messages: DataFrame, path: str) -> DataFrame:
    """Score any messages (``msg_id``, ``message``) with the spam model saved at ``path``; copies count once."""
    docs = materialize(messages.select("msg_id", "message").dropDuplicates(["msg_id"]))
    priors, weights, vocab = [messages.sparkSession.read.parquet(f"{path}/{t}")
                              for t in ("priors", "weights", "vocabulary")]
    return _verdicts(text.naive_bayes_scores(docs, text.term_counts(docs, "msg_id", "message"), priors, weights, vocab,
                                             "msg_id", "label_num"))


SPAM_NAIVE_BAYES_SQL = _TOKENS_SQL + """
, lab AS (SELECT msg_id, CASE label WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS c FROM m)
, tr AS (SELECT msg_id, c FROM lab WHERE c IS NOT NULL)
, nc AS (SELECT c, count(*) AS n_c FROM tr GROUP BY c)
, nct AS (SELECT tr.c, tok.term, sum(tok.n) AS n_ct FROM tok JOIN tr ON tok.msg_id = tr.msg_id GROUP BY tr.c, tok.term)
, ncs AS (SELECT c, sum(n_ct) AS total_c FROM nct GROUP BY c)
, v AS (SELECT count(DISTINCT term) AS V FROM nct)
, voc AS (SELECT DISTINCT term FROM nct)
, cls AS (SELECT nc.c, ln(n_c / (SELECT sum(n_c) FROM nc)) AS prior, total_c FROM nc JOIN ncs ON nc.c = ncs.c)
, docs AS (SELECT msg_id FROM m WHERE message IS NOT NULL)
, contrib AS (SELECT tok.msg_id, cls.c, sum(tok.n * ln((coalesce(nct.n_ct, 0) + 1.0) / (cls.total_c + v.V))) AS s
              FROM tok JOIN voc ON tok.term = voc.term CROSS JOIN cls CROSS JOIN v
              LEFT JOIN nct ON nct.term = tok.term AND nct.c = cls.c
              GROUP BY tok.msg_id, cls.c)
, sc AS (SELECT docs.msg_id, cls.c, cls.prior + coalesce(contrib.s, 0.0) AS score
         FROM docs CROSS JOIN cls LEFT JOIN contrib ON contrib.msg_id = docs.msg_id AND contrib.c = cls.c)
SELECT msg_id, max(score) FILTER (WHERE c = 0) AS score_ham, max(score) FILTER (WHERE c = 1) AS score_spam,
       CASE WHEN max(score) FILTER (WHERE c = 1) > max(score) FILTER (WHERE c = 0) THEN 'spam' ELSE 'ham' END AS predicted
FROM sc GROUP BY msg_id
"""


def spam_classification(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        test_size: float = 0.3, seed: int = 42, alpha: float = 1.0) -> DataFrame:
    """Bag-of-words naive Bayes trained on ~70% of labelled messages, predictions for the other ~30%.

    The vocabulary comes from all kept messages, so V includes terms seen only
    in test messages, as when a vectoriser is fitted before the split.
    """
    output_dir = output_dir or fresh_dir(spark, "spam-classification")
    return classify_spam(load_messages(spark, data_dir), output_dir, test_size, seed, alpha)


def classify_spam(messages: DataFrame, output_dir: str, test_size: float = 0.3, seed: int = 42,
                  alpha: float = 1.0) -> DataFrame:
    """``spam_classification`` of any messages with ``msg_id``, ``message`` and ``label_num``."""
    m = messages.where(F.col("label_num").isNotNull() & F.col("message").isNotNull())
    m = materialize(selection.train_test_split(m, "msg_id", test_size, seed))
    counts = materialize(text.term_counts(m, "msg_id", "message"))
    vocab = counts.select("term").distinct()
    train_ids = m.where(F.col("split") == "train").select("msg_id", "label_num")
    train_counts = counts.join(train_ids.select("msg_id"), "msg_id", "left_semi")
    priors, weights, vocab = text.fit_naive_bayes(train_counts, train_ids, "msg_id", "label_num", alpha, vocab=vocab)
    test = m.where(F.col("split") == "test")
    scores = text.naive_bayes_scores(test.select("msg_id"), counts, priors, weights, vocab, "msg_id", "label_num")
    out = test.select("msg_id", "label_num").join(scores, "msg_id").select(
        "msg_id", "label_num", (F.col("score_1") > F.col("score_0")).cast("int").alias("predicted"))
    base = output_dir.rstrip("/")
    cm = metrics.confusion_matrix(out, "label_num", "predicted")
    write_table(cm, f"{base}/confusion_matrix")
    write_table(metrics.classification_report(cm), f"{base}/classification_report")
    _save_spam_model(f"{base}/spam_model", priors, weights, vocab)
    return out
