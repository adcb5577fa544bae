"""Runs of repeated words against a search of every period, on small made-up texts."""

import hashlib
import random

import pytest

from trackwash.llm import periodic_runs as runs


def _plain_lyndon_lengths(s):
    return [next(j for j in range(i + 1, len(s) + 1) if j == len(s) or s[j:] < s[i:]) - i for i in range(len(s))]


def _plain_runs(s, min_words=6, min_repeats=4):
    found = {}
    for p in range(1, len(s) // min_repeats + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            if j + p - i >= max(min_words, min_repeats * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def _texts():
    rng = random.Random(1)
    for _ in range(1500):
        s = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 45))]
        if s and rng.random() < 0.5:
            a, p = rng.randrange(len(s)), rng.randint(1, 6)
            s = s[:a] + [s[a + (i - a) % p] if a + (i - a) % p < len(s) else 0 for i in range(a, len(s))]
        yield s


def test_groups_hold_the_longest_lyndon_word_of_each_suffix():
    for s in _texts():
        rank = {x: i for i, x in enumerate(sorted(set(s)))}
        group, length = runs.lyndon_groups([rank[x] for x in s])
        assert length == _plain_lyndon_lengths(s)
        words = {}
        for i, g in enumerate(group):
            assert words.setdefault(g, s[i : i + length[i]]) == s[i : i + length[i]]


@pytest.mark.parametrize("cuts", [0, 10])
def test_runs_equal_a_search_of_every_period(monkeypatch, cuts):
    monkeypatch.setattr(runs, "MAX_CUTS", cuts)
    for s in _texts():
        assert sorted(runs.find_runs(s)) == _plain_runs(s)


def test_collapsed_texts_keep_one_period():
    words = "x a b a b a b a b y z z z z z z".split()
    found = runs.find_runs(words)
    assert found == [(1, 8, 2), (10, 6, 1)]
    assert runs.collapse(words, found) == "x a b y z".split()


def test_rows_of_every_kind(spark):
    texts = [None, "", " \n\t ", "one", "no blank here", "é " * 50_000, "a b c " * 4, "a b c " * 4, "u v w x " * 3]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "q " * 6, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    found = {r.doc_id: r for r in runs.run_summary(runs.periodic_runs(table)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert [found[i].n_runs for i in range(9)] == [0, 0, 0, 0, 0, 1, 1, 1, 0]
    assert found[0][2:] == (None, None, None, None, empty, empty) == found[2][2:]
    assert found[5][1:6] == (1, 0, 50_000, 1, 50_000_000)
    assert found[6][1:] == found[7][1:] == (
        1, 0, 12, 3, 4000, hashlib.sha256(b"0,12,3\n").hexdigest(), hashlib.sha256(b"a b c").hexdigest())
    assert found[None].length == 6
    assert runs.run_summary(runs.periodic_runs(table.limit(0))).count() == 0
