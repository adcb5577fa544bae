"""Collocations against plain counting, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from trackwash.llm import phrases
from trackwash.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, words int, times long"


def _rows():
    rng = random.Random(5)
    words = "New york city hall, of the\tand at. é日 YORK x; a a a is\x1cone\n big apple!".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n,", "to be or not to be " * 300, "no", "no"]
    return [(i, t, [None, "en", "und", "fr"][i % 4], 1, 2) for i, t in enumerate(texts)]


def _plain(rows, min_count, top=2000):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = Counter()
        for p in candidates:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], f[p])
        rows = []
        for p in candidates:
            if inner[p] < f[p]:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def _found(spark, rows, min_count, top=2000):
    return sorted(map(tuple, phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count, top).collect()))


def test_phrases_equal_plain_counting(spark):
    rows = _rows()
    expected = _plain(rows, 5)
    assert len(expected) > 100 and _found(spark, rows, 5) == expected
    assert _found(spark, rows, 20, 3) == _plain(rows, 20, 3)


def test_chunks_of_any_size_change_nothing(spark):
    rows = _rows()

    def counts(chunk_bytes):
        table = spark.createDataFrame(rows, SCHEMA)
        return set(map(tuple, phrases.frequent_phrases(table, new_work_dir(spark, "test"), 5, chunk_bytes).collect()))

    expected = counts(1 << 20)
    assert counts(200) == expected


def test_groups_with_one_fingerprint_are_counted_apart(monkeypatch):
    plain = phrases.Chunk.fingerprints
    monkeypatch.setattr(phrases.Chunk, "fingerprints", lambda self, *group: plain(self, *group) % 3)
    chunk = phrases.Chunk("en", b"a b a c b a b a . c b a b")
    counts = Counter()
    for r in chunk.counted(0, chunk.places(2), 2).to_pylist():
        counts[b" ".join(chunk.words[r["place"] : r["place"] + 2])] += r["times"]
    assert counts == {b"a b": 3, b"b a": 4, b"a c": 1, b"c b": 2}


def test_scores_are_exact_beyond_64_bits(spark):
    n, a = 10**14 + 7, 10**10 + 3
    rows = [("en", "x", 1, 3 * 10**12 + 1, n), ("en", "y", 1, 7 * 10**11 + 9, n), ("en", "x y", 2, a, n)]
    found = phrases.score_cuts(spark.createDataFrame(rows, "lang string, phrase string, words int, times long, n long")).collect()
    assert [r.score for r in found] == [1000 * a * n // ((3 * 10**12 + 1) * (7 * 10**11 + 9))]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_tables_without_words(spark, rows):
    assert _found(spark, rows, 1) == []
