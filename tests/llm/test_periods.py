"""Periodic runs against brute force, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerml.llm.periods import WORD, find_runs, periodic_runs


def brute_force(words, least_length, least_periods):
    n, found = len(words), {}
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_length, least_periods * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, l, p) for (s, l), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_match_brute_force(letters):
    rnd = random.Random(letters)
    for _ in range(300):
        words = [rnd.randrange(letters) for _ in range(rnd.randint(0, 40))]
        for least in ((2, 2), (6, 2), (5, 3)):
            assert find_runs(words, *least) == brute_force(words, *least)


def texts(rnd):
    word = lambda: "".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 2)))
    for _ in range(150):
        parts = []
        for _ in range(rnd.randint(0, 6)):
            unit = [word() for _ in range(rnd.randint(1, 9))]
            parts += unit * rnd.randint(1, 6) + unit[: rnd.randint(0, len(unit))]
        yield rnd.choice([" ", "\n", " \t"]).join(parts)


def test_runs_in_texts(spark):
    rows = [None, "", " \n", "a", "x " * 24, "x " * 23, "x " * 24, "x  " * 30, "word " * 40_000, "a b c " * 9 + "a b d", *texts(random.Random(4))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("runs", F.lit("old"))
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows) and sum(len(r.runs) > 1 for r in found) > 10
    for r in found:
        words = WORD.findall(r.text or "")
        want = [(0, 40_000, 1)] if len(words) == 40_000 else brute_force(words, 24, 3)
        assert [tuple(x) for x in r.runs] == want
        top = max((l / p for _, l, p in want), default=None)
        assert r.strongest == (next((x for x in r.runs if x.length / x.period == top), None))
        gone = {i for s, l, p in want for i in range(s + p, s + l)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(docs.limit(0)).count() == 0
