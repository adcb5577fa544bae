"""Stretches of a text that repeat one group of words over and over.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
equal) that no neighbouring word continues.  The first phase of Baier's suffix
sorter groups the suffixes of a text by the longest Lyndon word that each starts
with.  Done under an order of the words and under its reverse, it gives the root
of every run: equal roots follow each other in one group, and comparing the words
before the first and after the last of them finds where the run starts and ends.

Only runs of at least ``min_words`` words and ``min_repeats`` periods are kept.
Every three words in a row of such a run occur in it three times or more, so
a text is cut at rarer triples, and stretches without any run are not grouped.

Words are separated by ASCII blanks.  A null or empty text has no words and no
runs; repeated rows and null ids are separate documents; other columns are not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
MAX_CUTS = 10
FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def lyndon_groups(ranks: Sequence[int]) -> tuple[list[int], list[int]]:
    """For each suffix, its group and the length of the longest Lyndon word it starts with.

    ``ranks`` are the symbols' places in their order, from 0 without gaps.
    Suffixes of one group start with the same word.  Groups are taken from the
    greatest down.  The nearest suffix before a member that is in a lower group
    goes on with the member's word, once for every member it is nearest to.
    """
    members = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group, nearest = list(ranks), [None] * len(ranks)
    size, length = [len(m) for m in members], [1] * len(members)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    current = len(members) - 1
    while current >= 0:
        followers = {}
        for i in members[current]:
            if group[i] == current:
                j = i - 1
                while j >= 0 and nearest[j] is not None:
                    j = nearest[j]
                nearest[i] = j
                if j >= 0:
                    followers[j] = followers.get(j, 0) + 1
        continued = defaultdict(list)
        for j, times in followers.items():
            continued[times, group[j]].append(j)
        for times, old in sorted(continued, reverse=True):
            starts, longer = continued[times, old], length[old] + times * length[current]
            if len(starts) == size[old]:
                length[old] = longer
                continue
            new, above = len(members), higher[old]
            members.append(starts)
            size.append(len(starts))
            length.append(longer)
            lower.append(old)
            higher.append(above)
            lower[above] = higher[old] = new
            size[old] -= len(starts)
            for j in starts:
                group[j] = new
        current = lower[current]
    return group, [length[g] for g in group]


def common_length(symbols: Sequence[int], a: int, b: int, limit: int, step: int = 1) -> int:
    """How many symbols from ``a`` and from ``b`` on are equal, going right or (``step`` -1) left."""
    n = 0
    while n < limit and symbols[a + step * n] == symbols[b + step * n]:
        n += 1
    return n


def runs_of(ranks: Sequence[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> set[tuple[int, int, int]]:
    """``start, length, period`` of the runs with ``min_repeats`` periods, which is 3 at least."""
    found, last = set(), max(ranks, default=0)
    for order in (ranks, [last - rank for rank in ranks]):
        group, root = lyndon_groups(order)
        for i, period in enumerate(root):
            after = i + period
            if after >= len(ranks) or group[after] != group[i] or (i >= period and group[i - period] == group[i]):
                continue
            while after + period < len(ranks) and group[after + period] == group[i]:
                after += period
            end = after + period
            end += common_length(ranks, after, end, len(ranks) - end)
            start = i - common_length(ranks, i - 1, after - 1, i, step=-1)
            if end - start >= max(min_words, min_repeats * period):
                found.add((start, end - start, period))
    return found


def _stretches(words: Sequence) -> Iterator[tuple[int, int]]:
    """First and end word of the stretches that can hold a run, cut at triples that occur less than three times in them."""
    pending = [(0, len(words), 0)]
    while pending:
        start, end, cuts = pending.pop()
        triples = list(zip(words[start:end], words[start + 1 : end], words[start + 2 : end]))
        times = Counter(triples)
        rare = [k for k, triple in enumerate(triples) if times[triple] < 3] if max(times.values(), default=0) >= 3 else None
        if rare is None:
            continue
        # Cutting only saves time, so a stretch that has been cut often is taken as it is.
        if not rare or cuts == MAX_CUTS:
            yield start, end
            continue
        for a, b in zip([-1, *rare], [*rare, len(triples)]):
            if b - a > 3:
                pending.append((start + a + 1, start + b + 2, cuts + 1))


def find_runs(words: Sequence, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs among ``words``, by start and period."""
    found = []
    for start, end in _stretches(words):
        ranks = {word: rank for rank, word in enumerate(sorted(set(words[start:end])))}
        runs = runs_of([ranks[word] for word in words[start:end]], min_words, min_repeats)
        found += [(start + first, length, period) for first, length, period in runs]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id, runs, collapsed`` for ``doc_id, text``: the runs of each text, and its words with one period of each run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = find_runs(words, min_words, min_repeats)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(collapse(words, found) if found else words))
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), texts], ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document: its longest run (the first of equal ones) and digests of all runs and of what is kept."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start, r.period)))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period"),
        F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
