"""Repetitions in texts against a search over all periods. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from mercato.llm.periodic_runs import PRIME, repetition_summary, transformed, with_repetitions

SCHEMA = "doc_id long, text string"


def all_runs(words: list[str], shortest: int = 12) -> dict[tuple[int, int], int]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(shortest, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return found


def made_text(random_: random.Random) -> str:
    n, kinds = random_.randint(0, 150), random_.choice([1, 2, 3, 5, 40])
    words = [str(random_.randrange(kinds)) for _ in range(n)]
    if n and random_.random() < 0.7:
        a = random_.randrange(n)
        period = 1 + random_.randrange((n - a) // 2 + 1)
        for i in range(a, n):
            words[i] = words[a + (i - a) % period]
    return " ".join(words)


def test_transform_round_trip():
    x = np.random.default_rng(0).integers(0, PRIME, (3, 32)).astype(np.uint64)
    back = transformed(transformed(x), inverse=True).astype(object)
    assert (back * pow(32, -1, PRIME) % PRIME == x.astype(object)).all()


@pytest.mark.parametrize("shortest", [12, 4])
def test_runs_equal_a_search_over_all_periods(spark, shortest):
    random_ = random.Random(shortest)
    texts = [made_text(random_) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    rows = with_repetitions(docs, shortest).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id].split()
        runs = all_runs(words, shortest)
        assert [(r.start, r.start + r.length, r.period) for r in row.runs] == [(a, b, q) for (a, b), q in sorted(runs.items())]
        dropped = {i for (a, b), q in runs.items() for i in range(a + q, b)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows_and_clashing_columns(spark):
    long = "one two three " * 100_000
    rows = [(1, None, 7), (2, "", 7), (3, "\t\n ", 7), (4, long, 7), (4, long, 7), (None, "a b c " * 6, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(with_repetitions(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [[tuple(x) for x in r.runs] for r in found] == [[(0, 12, 2)], [], [], [], [(0, 300_000, 3)], [(0, 300_000, 3)]]
    assert [r.collapsed for r in found] == ["a b c", "", "", "", "one two three", "one two three"]
    assert with_repetitions(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run_and_digests_all(spark):
    text = "x " * 14 + " ".join(map(str, range(50))) + " " + "y z " * 7 + "end"
    row = repetition_summary(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert tuple(row)[:6] == (1, 2, 0, 14, 1, 14_000)
    assert row.runs_sha256 == hashlib.sha256(b"0,14,1\n64,14,2\n").hexdigest()
    kept = " ".join(["x", *map(str, range(50)), "y", "z", "end"])
    assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    empty = repetition_summary(spark.createDataFrame([(1, None)], SCHEMA)).first()
    assert tuple(empty)[1:6] == (0, None, None, None, None)
