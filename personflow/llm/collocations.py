"""Finding the phrases of a corpus whose words belong together.

A first pass finds the phrases that may be frequent with Misra-Gries summaries:
every task counts the phrases of its texts by hash, and the counts of each hash
partition are merged into one summary. Its capacity exceeds the partition's
count of phrases divided by the least frequency, so every frequent phrase
survives, while rare ones wear off and memory stays bounded. A second pass counts
the survivors exactly. Longer phrases are only looked at where the shorter
ones that they consist of have survived.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from personflow.llm.support import saved, whole_text
from personflow.sources.workspace import sql_conf

MIN_COUNT = 30
MAX_WORDS = 4
# A phrase goes when a longer one has this percentage of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
SCORE_SCALE = 2_000_000

# Counters that one summary should hold, and most hash partitions.
SUMMARY_SIZE = 250_000
MOST_PARTS = 100_000
# Words that a task looks at together, phrases that it counts before it passes
# them on, and different words that it remembers.
CHUNK_WORDS = 1_000_000
COUNTED_AT_ONCE = 2_000_000
KNOWN_WORDS = 500_000
# Survivors are passed on as a bitmap of their hashes: 16 bits for each, within
# these bounds. A fuller one lets more rare phrases through to the exact count.
FILTER_BITS = (1 << 20, 1 << 28)

# Signs and line ends between pieces of text become full stops, tabs spaces,
# capital letters small ones.
_LETTERS = bytes(ord(".") if chr(c) in ".,;:!?\n\v\f\r" else ord(" ") if c == 9 else c for c in range(256)).lower()
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class _Words(dict):
    """The words of a language, numbered as they come; the full stop between
    pieces of text is 0."""

    def __init__(self, lang: str):
        super().__init__({b".": 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode())
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        number = self[word] = len(self.hashes) - 1
        return number


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, _Words, np.ndarray]]:
    """The texts of a task, about a million words at a time: each language
    with its words and the numbers of those in the texts."""
    known: dict[str, _Words] = {}
    texts: dict[str, list[np.ndarray]] = {}
    size = 0

    def chunk():
        for lang, numbers in texts.items():
            yield lang, known[lang], np.concatenate(numbers)
        texts.clear()
        if sum(map(len, known.values())) > KNOWN_WORDS:
            known.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if lang not in known:
                known[lang] = _Words(lang)
            words = (text.translate(_LETTERS).replace(b".", b" . ") + b" .").split()
            texts.setdefault(lang, []).append(np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield from chunk()
                size = 0
    yield from chunk()


def _phrases(
    words: _Words, ids: np.ndarray, sizes: Iterable[int], known: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size, the places where a phrase of so many words begins, and
    their hashes. With a bitmap ``known``, every two words in a row must be in it."""
    hashes = np.array(words.hashes, np.uint64)[ids]
    inside = ids != 0
    whole, phrase, pairs = inside, hashes, inside
    for size in range(1, max(sizes) + 1):
        if size > 1:
            phrase = (phrase[:-1] ^ (phrase[:-1] >> np.uint64(29))) * _MIX[0] + hashes[size - 1 :] * _MIX[1]
            if size == 2:
                pairs = inside[:-1] & inside[1:]
                if known is not None:
                    pairs &= _contains(known, phrase)
            whole = whole[:-1] & pairs[size - 2 :]
        if size in sizes:
            at = np.flatnonzero(whole)
            yield size, at, phrase[at]


def _contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) != 0


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class Summary:
    """A Misra-Gries summary of counted keys. A key that occurs more than
    total / (capacity + 1) times is among its ``survivors``."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(some) for some, _ in self.waiting) > self.capacity:
            self._merge()

    def _merge(self) -> None:
        parts = [(self.keys, self.counts), *self.waiting]
        self.waiting = []
        self.keys, self.counts = _summed(*(np.concatenate(column) for column in zip(*parts)))
        if len(self.keys) > self.capacity:
            # Take the largest count beyond the capacity off every counter.
            beyond = len(self.keys) - self.capacity - 1
            off = int(np.partition(self.counts, beyond)[beyond])
            self.lost += off
            left = self.counts > off
            self.keys, self.counts = self.keys[left], self.counts[left] - off

    def survivors(self, min_count: int) -> np.ndarray:
        """Every key that may occur ``min_count`` times."""
        self._merge()
        return self.keys[self.counts + self.lost >= min_count]


def _frequent_hashes(texts: DataFrame, sizes: tuple[int, ...], known: np.ndarray | None, min_count: int) -> DataFrame:
    """A column ``key`` with the hashes of all phrases of these sizes that
    occur ``min_count`` times, and of a few others."""
    spark = texts.sparkSession
    sent = spark.sparkContext.broadcast(known)

    def count(batches):
        waiting, size = [], 0

        def batch():
            keys, counts = _summed(np.concatenate(waiting).view(np.int64), np.ones(size, np.int64))
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int32))], ["key", "n"])

        for _, words, ids in _chunks(batches):
            for _, _, keys in _phrases(words, ids, sizes, sent.value):
                waiting.append(keys)
                size += len(keys)
                if size >= COUNTED_AT_ONCE:
                    yield batch()
                    waiting, size = [], 0
        if size:
            yield batch()

    counted = saved(texts.mapInArrow(count, "key long, n int"), "phrase-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    parts = min(max(math.ceil(total / min_count / SUMMARY_SIZE), 1), MOST_PARTS)
    part = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")
    mass = {row[0]: row[1] for row in counted.groupBy(part.alias("part")).agg(F.sum("n")).collect()}

    def merge(batches):
        summaries: dict[int, Summary] = {}
        for batch in batches:
            part, key, n = (column.to_numpy() for column in batch.columns)
            for which in np.unique(part).tolist():
                summary = summaries.setdefault(which, Summary(mass[which] // min_count + 1))
                summary.add(key[part == which], n[part == which].astype(np.int64))
        for summary in summaries.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.survivors(min_count))], ["key"])

    by_part = counted.select(part.alias("part"), "key", "n").repartition(parts, "part")
    with sql_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200000"}):
        return saved(by_part.mapInArrow(merge, "key long"), "frequent-phrases")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of hashes whose size is bounded whatever their number."""
    bits = min(max(1 << (16 * keys.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    word = F.shiftright(F.col("key").bitwiseAND(bits - 1), 6).alias("word")
    bit = F.expr("shiftleft(1L, CAST(key & 63 AS INT))")
    filled = keys.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _exact_counts(texts: DataFrame, known: np.ndarray, max_words: int) -> DataFrame:
    """How often every phrase in the bitmap occurs, by language, in several
    rows each; and the number of all words, as the phrase null."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        for lang, words, ids in _chunks(batches):
            names = list(words)
            often = np.bincount(ids, minlength=len(names))
            often[0] = 0
            likely = np.flatnonzero((often > 0) & _contains(sent.value, np.array(words.hashes, np.uint64)))
            phrases = [None, *[names[i].decode() for i in likely.tolist()]]
            counts = [int(often.sum()), *often[likely].tolist()]
            for size, at, keys in _phrases(words, ids, range(2, max_words + 1), sent.value):
                likely = _contains(sent.value, keys)
                at, keys = at[likely], keys[likely]
                _, first, which, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                # Phrases with the same hash but other words are counted apart.
                example = at[first][which]
                differ = np.zeros(len(at), bool)
                for k in range(size):
                    differ |= ids[at + k] != ids[example + k]
                n -= np.bincount(which[differ], minlength=len(n))
                for i in np.concatenate([at[first], at[differ]]).tolist():
                    phrases.append(b" ".join([names[word] for word in ids[i : i + size]]).decode())
                counts += [*n.tolist(), *[1] * int(differ.sum())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())],
                ["lang", "phrase", "f"],
            )

    return texts.mapInArrow(count, "lang string, phrase string, f long")


def frequent_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs at least
    ``min_count`` times in a language, with its exact count ``f``; and, as the
    phrase null, the number of all words of every language that has any.

    Texts are compared with A-Z in lower case. Phrases do not reach over
    ``.,;:!?`` or line ends, and their words are parted by spaces or tabs; so
    null and empty texts have none. The language null is ``und``. Repeated rows
    count as often as they come. An empty table gives an empty result."""
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"),
        whole_text(F.col(f"`{text_col}`")).cast("binary").alias("text"),
    )
    # Few texts at a time, since some are long.
    with sql_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        pairs = _frequent_hashes(texts, (1, 2), None, min_count)
        found = pairs
        if max_words > 2:
            found = pairs.union(_frequent_hashes(texts, tuple(range(3, max_words + 1)), _bitmap(pairs), min_count))
        counts = _exact_counts(texts, _bitmap(found), max_words).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
        return saved(counts.where((F.col("f") >= min_count) | F.col("phrase").isNull() & (F.col("f") > 0)), "phrase-frequencies")


def mine_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The phrases of two to ``max_words`` words that hold together best, by
    language: lang, rank, phrase, how often it occurs (a), how often the two parts
    do into which it falls apart most easily (l and r), the number of all words
    (n), and the score, two millions times a / (l + r), rounded down.

    A phrase inside a longer one that has at least ``absorbed_percent`` of its
    occurrences is left out. Equal scores are ranked by a, then by phrase. Odd
    rows are treated as ``frequent_phrases`` says."""
    frequent = frequent_phrases(docs, text_col, lang_col, min_count, max_words)
    totals = frequent.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    parts = frequent.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    phrases = parts.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).where(F.size("words") > 1)

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("rest"),
    )
    # Decimals, as the product may need more than 64 bits.
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )

    # All shorter phrases inside each, and the most frequent phrase around them.
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " ")),
        )
    )
    around = (
        phrases.where(size > 2)
        .select("lang", F.explode(inner).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    absorbed = F.col("longer") * F.lit(100) >= F.col("a") * F.lit(absorbed_percent)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(around, ["lang", "phrase"], "left")
        .where(~F.coalesce(absorbed, F.lit(False)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
