"""Document quality from line labels: a linear-chain conditional random field over lines.

Each line is content or boilerplate. Its features vote for either, and neighbouring lines
pull each other along, so one odd line inside good prose stays content. The most likely
labelling is found by Viterbi decoding; a document is kept if enough of its words stand in
content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.llm import textbytes as tb
from ledgerml.llm.samples import per_class_sample, texts_of

SAMPLE_PER_CLASS = 1_500

# Share of words in content lines from which a document is kept.
CONTENT_SHARE = 0.5

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

FEATURES = ("always", "symbols", "capitals", "digits", "separators", "marks", "repeated line", "repeated words",
            "one to three words", "four to nine words", "ends a sentence", "long words")


def _byte_class(members) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    return out


_SYMBOL = _byte_class(b"#*$%&|<>")
_CAPITAL = _byte_class(range(0x41, 0x5B))
_LETTER = _byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_DIGIT = _byte_class(range(0x30, 0x3A))
_SEPARATOR = _byte_class(b"|=_~\\/{}[]")
_MARK = _byte_class(b"!?@^")
_STOP = _byte_class(b".!?:;\"')")
_LATER_BYTE = (np.arange(256) & 0xC0) == 0x80


def _repeats(values: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values within groups (sorted by position): which occur again, and which occurred before."""
    order = np.lexsort((values, group))
    same = (values[order][1:] == values[order][:-1]) & (group[order][1:] == group[order][:-1])
    twice, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    twice[order[1:]] = same
    later[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


@dataclass(frozen=True)
class LineTable:
    """Counts of each text in a chunk, and features of its lines that hold a word."""

    counts: np.ndarray  # (texts, 5): words, code points in words, symbols, repeated lines, words in repeated triples
    text: np.ndarray  # text of each line
    words: np.ndarray  # words in each line
    features: np.ndarray  # (lines, FEATURES)

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> LineTable:
        n = len(offsets) - 1
        per = lambda positions: np.bincount(tb.per_text(positions, offsets), minlength=n)
        starts, ends = tb.words(data, offsets)
        prefix = tb.prefix_hashes(data)
        word = tb.mix(tb.span_hashes(prefix, starts, ends))
        text = tb.per_text(starts, offsets)
        sums = lambda mask: np.concatenate([[0], np.cumsum(mask)])
        later_bytes = sums(_LATER_BYTE[data])
        chars = (ends - starts) - (later_bytes[ends] - later_bytes[starts])

        repeated = np.zeros(len(word), dtype=bool)
        if len(word) > 2:
            triple = tb.mix(tb.mix(word[:-2] * np.uint64(3) + word[1:-1]) * np.uint64(3) + word[2:])
            inside = np.flatnonzero(text[:-2] == text[2:])
            twice, _ = _repeats(triple[inside], text[inside])
            at = inside[twice]
            for i in range(3):
                repeated[at + i] = True

        first, last = tb.runs(data != 0x0A, offsets)
        inside = np.searchsorted(starts, first), np.searchsorted(starts, last)
        has_word = inside[1] > inside[0]
        first, last, a, b = (x[has_word] for x in (first, last, *inside))
        owner = tb.per_text(first, offsets)
        _, old_line = _repeats(tb.mix(tb.span_hashes(prefix, first, last)), owner)

        counts = np.stack([np.bincount(text, minlength=n), np.bincount(text, weights=chars, minlength=n),
                           per(np.flatnonzero(_SYMBOL[data])), np.bincount(owner[old_line], minlength=n),
                           np.bincount(text[repeated], minlength=n)], axis=1).astype(np.int64)

        size, n_words = np.maximum(last - first, 1), b - a
        share = lambda mask, of=None: (lambda s: (s[last] - s[first]) / (size if of is None else np.maximum(of, 1)))(sums(mask))
        letters = share(_LETTER[data]) * size
        line_of_word = np.repeat(np.arange(len(a)), n_words)
        _, old_word = _repeats(word, line_of_word) if len(word) == len(line_of_word) else (None, np.zeros(len(word), bool))
        old = sums(old_word)
        features = np.stack([
            np.ones(len(a)), np.minimum(share(_SYMBOL[data], n_words), 2), share(_CAPITAL[data], letters),
            share(_DIGIT[data]), np.minimum(share(_SEPARATOR[data], n_words), 2), np.minimum(share(_MARK[data], n_words), 2),
            old_line, (old[b] - old[a]) / n_words, n_words <= 3, (n_words > 3) & (n_words < 10),
            _STOP[data[ends[b - 1] - 1]] if len(a) else np.zeros(0), np.minimum(size / n_words / 10, 3),
        ], axis=1).astype(np.float64)
        return cls(counts, owner, n_words, features)


# Lines that are fitted as one chain; longer texts count as several, which loses one pair of neighbours each.
CHAIN_LINES = 400


@dataclass(frozen=True)
class LineModel:
    """Votes of the features for content, and how much a line's label pulls at the next one's."""

    votes: np.ndarray
    stay: float

    def content_words(self, lines: LineTable, n: int) -> np.ndarray:
        """Words in content lines of each text, under the most likely labelling."""
        out = np.zeros(n, dtype=np.int64)
        gain = (lines.features @ self.votes).tolist()
        cuts = np.searchsorted(lines.text, np.arange(n + 1))
        stay = self.stay
        for t in range(n):
            a, b = int(cuts[t]), int(cuts[t + 1])
            if a == b:
                continue
            # Only the lead of content over boilerplate matters. If it is beyond the pull either
            # way, both labels of the next line have the same best predecessor.
            lead = gain[a]
            leads = [lead]
            for i in range(a + 1, b):
                lead = gain[i] + min(max(lead, -stay), stay)
                leads.append(lead)
            content = leads[-1] > 0
            words = int(lines.words[b - 1]) if content else 0
            for i in range(b - a - 2, -1, -1):
                content = leads[i] + (stay if content else -stay) > 0
                if content:
                    words += int(lines.words[a + i])
            out[t] = words
        return out


def _fit(features: np.ndarray, text: np.ndarray, content: np.ndarray, steps: int = 300, rate: float = 0.3) -> LineModel:
    """Maximise the likelihood of the lines' labels by gradient steps, all texts side by side."""
    order = np.argsort(text, kind="stable")
    features, text, content = features[order], text[order], content[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    text = text * (place.max(initial=0) // CHAIN_LINES + 1) + place // CHAIN_LINES
    _, start, length = np.unique(text, return_index=True, return_counts=True)
    by_length = np.argsort(-length, kind="stable")
    start, length = start[by_length], length[by_length]
    # Lines at place t of all texts that have so many.
    at = [start[: np.searchsorted(-length, -t, side="left")] + t for t in range(int(length.max()))]
    votes, stay = np.zeros(features.shape[1]), 0.5
    speed_v, speed_s = np.zeros_like(votes), 0.0
    pairs = max(1, len(features) - len(start))
    same = sum((content[at[t]] == content[at[t] - 1]).sum() for t in range(1, len(at))) / pairs
    for _ in range(steps):
        gain = features @ votes
        # Potentials are exp(gain) for content and exp(+-stay/2...) for like and unlike neighbours, in log odds.
        ahead, back = np.zeros(len(gain)), np.zeros(len(gain))
        passed = lambda odds: np.logaddexp(odds + stay, -stay) - np.logaddexp(odds - stay, stay)
        for t in range(1, len(at)):
            ahead[at[t]] = passed(ahead[at[t] - 1] + gain[at[t] - 1])
        for t in range(len(at) - 2, -1, -1):
            here = at[t][: len(at[t + 1])]
            back[here] = passed(back[here + 1] + gain[here + 1])
        p = 1 / (1 + np.exp(-np.clip(gain + ahead + back, -50, 50)))
        grad = features.T @ (content - p) / len(gain) - 1e-4 * votes
        expected = 0.0
        for t in range(1, len(at)):
            x, y = at[t] - 1, at[t]
            left, right = ahead[x] + gain[x], back[y] + gain[y]
            like = np.logaddexp(left + right, 0) + stay
            unlike = np.logaddexp(left, right) - stay
            expected += (1 / (1 + np.exp(np.clip(unlike - like, -50, 50)))).sum()
        speed_v = 0.9 * speed_v + grad
        speed_s = 0.9 * speed_s + (same - expected / pairs) - 1e-3 * stay
        votes, stay = votes + rate * speed_v, max(0.0, stay + 0.1 * rate * speed_s)
    # The odds above weigh like against unlike neighbours by exp(2 * stay).
    return LineModel(votes, 2 * stay)


def fit_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", sample_per_class: int = SAMPLE_PER_CLASS) -> LineModel:
    """Fit the field on a bounded sample of labelled texts (1 good, 0 bad; others are left out).

    The lines of good texts serve as content and those of bad ones as boilerplate, but for
    repeated lines, which are boilerplate anywhere. Without labelled texts of both kinds
    every line counts as content.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("__y"))
    rows = (texts_of(per_class_sample(labelled, "__y", sample_per_class, id_col), docs, id_col, text_col)
            .orderBy(id_col).select(text_col, "__y").toArrow())
    y = rows.column(1).to_numpy()
    always = LineModel(np.eye(len(FEATURES))[0], 0.0)
    if len(np.unique(y)) < 2:
        return always
    features, text, content = [], [], []
    for first, end, data, offsets in tb.chunks(rows.column(0).combine_chunks()):
        lines = LineTable.of(data, offsets)
        features.append(lines.features)
        text.append(lines.text + first)
        content.append((y[first:end][lines.text] == 1) & (lines.features[:, FEATURES.index("repeated line")] == 0))
    features = np.concatenate(features)
    return _fit(features, np.concatenate(text), np.concatenate(content)) if len(features) else always


def judge_quality(docs: DataFrame, model: LineModel, text_col: str = "text",
                  content_share: float = CONTENT_SHARE) -> DataFrame:
    r"""Add word and line counts of every whole text, and whether to keep it.

    ``n_words`` (parted by ASCII white space), ``word_chars`` (code points in words),
    ``n_symbols`` (characters ``#*$%&|<>``), ``n_dup_lines`` (\n-separated lines with a word
    that equal an earlier one), ``n_repeat_words`` (words in runs of three that the text has
    twice or more), ``base_failed`` (under 50 words, or over half of them in such runs),
    ``content_share`` (of the words, in lines labelled as content) and ``kept``. Null and
    empty texts have zero counts and aren't kept. Existing columns named like these are
    replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*counts, "base_failed", "content_share", "kept"]

    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in counts)
                 + ", base_failed: boolean, content_share: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        all_counts, all_content = [np.zeros((0, 5), np.int64)], [np.zeros(0, np.int64)]
        for first, end, data, offsets in tb.chunks(texts):
            lines = LineTable.of(data, offsets)
            all_counts.append(lines.counts)
            all_content.append(shipped.value.content_words(lines, end - first))
        table, content = np.concatenate(all_counts), np.concatenate(all_content)
        n_words, repeated = table[:, 0], table[:, 4]
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        share = content / np.maximum(n_words, 1)
        return pa.StructArray.from_arrays(
            [*(pa.array(table[:, i]) for i in range(5)), pa.array(failed), pa.array(share),
             pa.array(~failed & (share >= content_share))], names=added)

    data = docs.drop(*added)
    return data.withColumn("__judged", judge(F.col(text_col))).select(*data.columns, "__judged.*")
