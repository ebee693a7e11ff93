"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts of up to three bytes with the
bytes seen after them. The trees are frozen after learning. A byte costs the
negative logarithm of its share in the longest known context; one that was
never seen there costs the escape from that context, and then its price in
the next shorter one. A text belongs to the language under which its whole
code is shortest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import join_small, packed, saved, whole_text

# Bytes of a context and the byte after it.
LONGEST = 4
# Text to learn a language from, on average, and all languages together:
# documents beyond it are thinned evenly by a hash of their text.
LEARN_BYTES = 3 << 20
LEARN_BYTES_IN_ALL = 48 << 20
UNKNOWN = "und"


def byte_grams(text: str, length: int = LONGEST) -> np.ndarray:
    """Every byte of a lower-cased text with those before it, as one number."""
    data = np.frombuffer(b"\n" * (length - 1) + text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    n = len(data) - length + 1
    grams = data[:n].astype(np.uint32)
    for i in range(1, length):
        grams = grams << np.uint32(8) | data[i : i + n]
    return grams


@dataclass
class ContextTree:
    """What one language expects, in bits. ``grams[k]`` are its known sequences
    of k+1 bytes in order, ``costs[k]`` the price of their last byte after the
    others; ``contexts[k]`` are its known contexts of k bytes, and
    ``escapes[k]`` the price of leaving them for a shorter one."""

    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_length(self, left: np.ndarray, times: np.ndarray) -> float:
        """Bits of a text with these different sequences, each so many times."""
        total = 0.0
        for k in reversed(range(LONGEST)):
            at, known = _found(self.grams[k], left)
            total += float(self.costs[k][at[known]] @ times[known])
            left, times = left[~known], times[~known]
            if not len(left):
                return total
            at, seen = _found(self.contexts[k], left >> np.uint32(8))
            total += float(self.escapes[k][at[seen]] @ times[seen])
            left = left & np.uint32((1 << 8 * k) - 1)
        return total + 8.0 * float(times.sum())  # a byte that was never seen at all


@dataclass
class ContextTrees:
    """The tree of every language."""

    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the whole text takes under each language."""
        grams, times = np.unique(byte_grams(text), return_counts=True)
        return np.array([tree.code_length(grams, times.astype(np.float64)) for tree in self.trees.values()])

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its probability, all being equally likely before.
        Of languages with equal codes, the first in the alphabet is taken."""
        if not self.trees or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum())


def _found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the known ones, and whether it does."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _grow_tree(longest: np.ndarray, counts: np.ndarray) -> ContextTree:
    tree = ContextTree([], [], [], [])
    for k in range(LONGEST):
        grams, place = np.unique(longest & np.uint32((1 << 8 * (k + 1)) - 1), return_inverse=True)
        seen = np.bincount(place, weights=counts)
        contexts, context = np.unique(grams >> np.uint32(8), return_inverse=True)
        total, kinds = np.bincount(context, weights=seen), np.bincount(context)
        tree.grams.append(grams)
        tree.costs.append(np.log2((total + kinds)[context] / seen).astype(np.float32))
        tree.contexts.append(contexts)
        tree.escapes.append(np.log2((total + kinds) / kinds).astype(np.float32))
    return tree


def grow_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Freeze the trees from each language's longest sequences and counts."""
    return ContextTrees({language: _grow_tree(*counts[language]) for language in sorted(counts)})


def learn_languages(
    labelled: DataFrame,
    text_col: str,
    lang_col: str,
    learn_bytes: int = LEARN_BYTES,
    learn_bytes_in_all: int = LEARN_BYTES_IN_ALL,
) -> ContextTrees:
    """Learn from the texts with a language, about ``learn_bytes`` of each, or
    less where the languages are so many that they would pass
    ``learn_bytes_in_all`` together. That bounds the trees, however many
    languages there are.

    Sequences are counted on the executors; the driver gets the different
    ones of the bounded sample. Null texts and languages are left out, and
    repeated rows are all learned from or all left out."""
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    sizes = saved(rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")), "language-sizes")
    learn_bytes = min(learn_bytes, learn_bytes_in_all / max(sizes.count(), 1))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sizes = sizes.withColumnRenamed("lang", "of_lang")
    sample = join_small(rows, sizes, F.col("lang") == F.col("of_lang")).where(share * F.col("bytes") < learn_bytes)

    @F.udf("array<struct<gram:long,n:long>>")
    def count(text):
        return list(zip(*(x.tolist() for x in np.unique(byte_grams(text), return_counts=True)), strict=True))

    grams = sample.select("lang", F.inline(count("text"))).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = grams.groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("counts"))
    return grow_trees(
        {r.lang: (np.array(r.grams, dtype=np.uint32), np.array(r.counts, dtype=np.float64)) for r in found.collect() if r.grams}
    )


def identify_languages(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, the language of every whole text, and score,
    its probability. They replace columns of these names. A text that is null
    or has no letter is ``und`` with score 0, as are all if nothing was
    learned. Repeated rows get equal results, texts of any length are read
    whole, and an empty table gives an empty result."""
    model = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the learning sample

    @F.udf("struct<lang:string,score:double>")
    def predict(text):
        return model.value.predict(text)

    rows = docs.select(packed(docs).alias("doc"), predict(whole_text(F.col(f"`{text_col}`"))).alias("found"))
    own = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in ("lang_pred", "score")]
    return rows.select(*own, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
