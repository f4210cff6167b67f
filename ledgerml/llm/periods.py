"""Find stretches of a text in which the same words come round again and again.

A suffix automaton of the words has one state for each set of strings that end at the same
places, and its links form a tree. Reading the text once more, each word colours the path
from its prefix's state to the root with its own place, so a state's colour is where its
strings ended last. Where a path changes colour, a string that ends here also ended before:
if the two overlap or touch, they lie in a repetition with their distance as its period.

The coloured paths are those that the access operation of link-cut trees makes. The tree
is complete before colouring begins, so its heavy paths hold them as plain stacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.llm import textbytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Texts whose results are held in memory together before they go back to Spark.
TEXTS_AT_ONCE = 500


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Links and longest string lengths of all states (0 is the root), and the state of each prefix."""
    follow, link, length, prefixes, last = [{}], [-1], [0], [], 0
    for n, word in enumerate(words, 1):
        new, at = len(link), last
        follow.append({})
        link.append(0)
        length.append(n)
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if length[target] != length[at] + 1:
                copy = len(link)
                follow.append(follow[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> tuple[list[int], list[int]]:
    """The path that each state lies on, and the state above each path; few paths lead to the root."""
    n = len(link)
    order = sorted(range(1, n), key=length.__getitem__)
    size = [1] * n
    for state in reversed(order):
        size[link[state]] += size[state]
    heavy = [0] * n
    for state in order:
        if not heavy[link[state]] or size[state] > size[heavy[link[state]]]:
            heavy[link[state]] = state
    path, above = [0] * n, [-1]
    for state in order:
        up = link[state]
        if heavy[up] == state:
            path[state] = path[up]
        else:
            path[state] = len(above)
            above.append(up)
    return path, above


def find_runs(words: list[int], least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run that is long enough and can't be extended."""
    link, length, prefixes = _automaton(words)
    path, above = _heavy_paths(link, length)
    # Segments of one colour: (length of the deepest state, last end), the one nearest to the root on top.
    segments: list[list[tuple[int, int]]] = [[] for _ in above]
    runs, n = [], len(words)
    for end, state in enumerate(prefixes):
        below = -1
        while state > 0:
            size, stack, deepest = length[state], segments[path[state]], 0
            # A colour that goes on from the path below was met there with its longest string.
            met, below = below, stack[-1][1] if stack else -1
            while stack and deepest < size:
                deepest, before = stack[-1]
                if deepest <= size:
                    stack.pop()
                shared = min(deepest, size)
                period = end - before
                if (before != met and shared + period >= least_length and shared >= (least_periods - 1) * period
                        and (end + 1 == n or words[end + 1] != words[end + 1 - period])):
                    runs.append((end + 1 - shared - period, shared + period, period))
            stack.append((size, end))
            state = above[path[state]]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeated_stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[int, list[tuple[int, int]]]:
    """For each text that has them, the stretches (of word numbers) covered by windows of words that it holds twice."""
    starts, ends = textbytes.words(data, offsets)
    if len(starts) < window:
        return {}
    text = textbytes.per_text(starts, offsets)
    hashes = textbytes.mix(textbytes.span_hashes(textbytes.prefix_hashes(data), starts, ends) + (ends - starts).astype(np.uint64))
    up, down = textbytes.powers(len(hashes))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    first = np.flatnonzero(text[: len(text) - window + 1] == text[window - 1:])
    keys = textbytes.mix((prefix[first + window] - prefix[first]) * down[first]) + textbytes.mix(text[first].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(first), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, first[twice], 1)
    np.add.at(edges, first[twice] + window, -1)
    firsts = np.searchsorted(text, np.arange(len(offsets)))
    out: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(*textbytes.runs(np.cumsum(edges[:-1]) > 0, firsts[firsts < len(text)])):
        out.setdefault(int(text[a]), []).append((int(a - firsts[text[a]]), int(b - firsts[text[a]])))
    return out


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats, joined by single spaces."""
    if runs:
        drop = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            drop[start + period] += 1
            drop[start + length] -= 1
        words = [w for w, d in zip(words, np.cumsum(drop).tolist()) if not d]
    return " ".join(words)


def periodic_runs(docs: DataFrame, least_length: int = 24, least_periods: int = 3, text_col: str = "text") -> DataFrame:
    """Find every periodic run of words in each whole text.

    A run is a stretch of at least ``least_length`` words and ``least_periods`` (two or more)
    of its smallest period that holds the same word one period later throughout, and that no
    neighbouring word extends. Words are parted by ASCII white space and compared as they
    stand. Adds ``runs`` (start, length and period, counted in words, by start, then period),
    ``strongest`` (the run with the most periods; of equal ones the first, then the one with
    the smaller period; null without runs) and ``collapsed`` (the text with only the first
    period of each run, joined by single spaces). Null and empty texts have no runs and
    collapse to an empty text. Rows are independent, so repeated rows, null ids and empty
    tables are no special case. Columns named like the added ones are replaced.

    Every word of a run lies in a window of words that the text holds twice, since all but
    one period of it recurs. So the automaton is built for the stretches that such windows
    cover, and texts without any need none.
    """
    window = least_length - least_length // least_periods
    run = "struct<start: bigint, length: bigint, period: bigint>"
    as_run = lambda r: dict(zip(("start", "length", "period"), r)) if r else None
    arrow_run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def look(text: str, stretches: list[tuple[int, int]]) -> tuple[list[tuple[int, int, int]], str]:
        words, runs = WORD.findall(text), []
        for a, b in stretches:
            codes: dict[str, int] = {}
            coded = [codes.setdefault(w, len(codes)) for w in words[a:b]]
            runs += [(a + start, length, period) for start, length, period in find_runs(coded, least_length, least_periods)]
        return runs, collapse(words, runs)

    @F.arrow_udf(f"struct<runs: array<{run}>, strongest: {run}, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            found = []
            for first, end, data, offsets in textbytes.chunks(texts):
                stretches = _repeated_stretches(data, offsets, window)
                found += [look(texts[first + i].as_py() or "", stretches.get(i, [])) for i in range(end - first)]
            best = [min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None) for runs, _ in found]
            yield pa.StructArray.from_arrays([
                pa.array([[as_run(r) for r in runs] for runs, _ in found], pa.list_(arrow_run)),
                pa.array([as_run(r) for r in best], arrow_run), pa.array([text for _, text in found], pa.string())],
                ["runs", "strongest", "collapsed"])

    data = docs.drop("runs", "strongest", "collapsed")
    return data.withColumn("__found", find(F.col(text_col))).select(
        *data.columns, *[F.col(f"__found.{c}").alias(c) for c in ("runs", "strongest", "collapsed")])
