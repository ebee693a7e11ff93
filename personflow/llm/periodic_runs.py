"""Finding passages of a text that repeat the same words over and over.

A run is a stretch of words that repeats with some period and that no
neighbouring word continues. Every run holds a Lyndon word of the length of its
period, the smallest of its rotations, in the usual order of the words or in
the reverse one. So the longest Lyndon word at every place, under both orders,
gives all candidates; comparing the text with itself one period further on
extends each of them to its run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import packed, whole_text

MIN_PERIODS = 4
MIN_WORDS = 6


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word at every place, by the grouping
    phase of Baier's suffix sorter.

    Places start in one group per symbol. From the highest group down, each
    place of a group is joined to the nearest place before it that lies in a
    lower group; that one's word grows by the group's word, as often as it was
    joined, and it moves to a new group right above its old one."""
    n = len(symbols)
    length = [1] * n
    left = list(range(-1, n - 1))
    done = [False] * n
    ranks = {symbol: rank for rank, symbol in enumerate(sorted(set(symbols)))}
    group = [ranks[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in ranks]
    for place, rank in enumerate(group):
        members[rank].append(place)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    top = len(members) - 1
    while top >= 0:
        places = [place for place in members[top] if group[place] == top]
        members[top] = []
        for place in places:
            done[place] = True
        joined: dict[int, int] = {}
        for place in places:
            before = left[place]
            while before >= 0 and done[before]:
                before = left[before]
            left[place] = before
            if before >= 0:
                joined[before] = joined.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in joined.items():
            length[place] += times * length[places[0]]
            moved.setdefault((times, group[place]), []).append(place)
        # The most often joined ones end up highest.
        for times, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[times, old])
            for place in members[new]:
                group[place] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        top = below[top]
    return length


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many symbols two arrays have in common from their start on."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        end = min(at + step, n)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 4 * step
    return n


def _runs_of(symbols: np.ndarray, min_periods: int, min_words: int) -> set[tuple[int, int, int]]:
    """Start, length and period of every run."""
    found = set()
    plain = symbols.tolist()
    backwards = symbols[::-1]
    n = len(plain)
    for ordered in (plain, [-symbol for symbol in plain]):
        known_to: dict[int, int] = {}  # end of the last run with a period
        for i, p in enumerate(lyndon_lengths(ordered)):
            j = i + p
            if j <= known_to.get(p, 0) or not (
                (j < n and plain[i] == plain[j]) or (i and plain[i - 1] == plain[j - 1])
            ):
                continue
            before = _agreement(backwards[n - i :], backwards[n - j :])
            after = _agreement(symbols[i:], symbols[j:])
            length = before + p + after
            if length >= 2 * p:
                known_to[p] = j + after
                if length >= max(min_words, min_periods * p):
                    found.add((i - before, length, p))
    return found


def _stretches(symbols: np.ndarray, min_periods: int, min_words: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that can hold a run. Every three words in
    a row inside a run come back with each period, so a run never leaves a
    stretch of threes that are frequent enough in the whole text."""
    least = min(min_periods - 1, max(min_words, min_periods) - 2)
    n = len(symbols)
    if least < 2 or n < 3:
        yield 0, n
        return
    threes, base = symbols, n + 1
    for k in (1, 2):
        _, threes, counts = np.unique(threes[:-1] * base + symbols[k:], return_inverse=True, return_counts=True)
        if counts.max() < least:
            return
    edges = np.flatnonzero(np.diff(np.concatenate([[False], counts[threes] >= least, [False]])))
    for start, end in edges.reshape(-1, 2).tolist():
        if end + 2 - start >= min_words:
            yield start, end + 2


def word_runs(words: list, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least
    ``min_words`` words and ``min_periods`` (two or more) periods, by start,
    then period."""
    if len(words) < max(min_words, min_periods):
        return []
    numbers: dict = {}
    symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    found = []
    for start, end in _stretches(symbols, min_periods, min_words):
        found += [(start + at, n, p) for at, n, p in _runs_of(symbols[start:end], min_periods, min_words)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(
    docs: DataFrame, text_col: str = "text", min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with its number of words in n_words,
    its ``runs`` (start, length, period; word numbers from 0; by start, then
    period) and ``collapsed``: its words joined by single spaces, without
    those that only repeat the first period of a run.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Runs
    may overlap; none is preferred. Repeated rows give equal results, texts of
    any length are taken whole, and an empty table gives an empty result."""

    @F.udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def of_text(text):
        words = text.encode().split()
        runs = word_runs(words, min_periods, min_words)
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
        return len(words), runs, b" ".join(left).decode()

    return docs.select(packed(docs).alias("doc"), of_text(whole_text(F.col(f"`{text_col}`"))).alias("found")).select(
        "doc", "found.*"
    )


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One short row per document: how many runs it has, the longest one (of
    equally long ones the first, then that with the shorter period) with its
    number of periods in thousandths, and digests of all runs and of the text
    without repetitions. The longest run is null where there is none."""
    found = find_runs(docs.select(f"`{id_col}`", f"`{text_col}`"), text_col)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    ranked = F.transform("runs", lambda run: F.struct((-run.length).alias("shorter"), run.start, run.period))
    return (
        found.withColumn("longest", F.array_min(ranked))
        .withColumn("length", -F.col("longest.shorter"))
        .select(
            F.col("doc")[id_col].alias(id_col),
            F.size("runs").cast("long").alias("n_runs"),
            F.col("longest.start").alias("start"),
            "length",
            F.col("longest.period").alias("period"),
            F.expr("1000 * length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
