"""Quality rules from text statistics: two plain thresholds, then robust
multivariate outlier detection.

Each language and source gets its own centre and spread by the minimum
covariance determinant method: start from medians, then repeatedly keep the
three quarters of the documents closest to the current estimate and estimate
again from those, so that junk does not widen the picture of normal text.
Documents whose Mahalanobis distance from their group's centre is improbable
for normal text are rejected. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personflow.llm.support import join_small, let, packed, saved, whole_text, word_list

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Share of a group that an estimate rests on, and rounds of re-estimation.
CORE_SHARE = 0.75
ROUNDS = 3
# Smaller groups are judged by their language, a rare language by the corpus.
MIN_GROUP = 50
# The core of a normal group scatters less than the group. Its covariances
# times this estimate those of the whole: CORE_SHARE over the chi-square
# probability, with two more degrees of freedom, of the core's edge.
CORE_WIDENING = 1.486
# Squared distance that one normal document in 100,000 exceeds (chi-square
# distribution, four degrees of freedom).
MAX_DISTANCE = 28.5
# Every statistic has at least the spread that is usual in the corpus. That is
# zero where most texts hold no symbol or repetition at all, so these bounds let
# a few stay: a stray symbol, or a heading that comes twice.
LEAST_SPREAD = {"word_length": 0.01, "symbols": 0.03, "repeated_lines": 0.07, "repeated_words": 0.06}
# Standard deviation of normal values over their median distance from the middle.
DEVIATION = 1.4826


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``window`` words found twice
    or more in the text, the first one included."""

    def covered(hashes: Column) -> Column:
        def from_sorted(pairs: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(pairs, i)["h"] == F.get(pairs, j)["h"], F.lit(False))

            starts = F.transform(
                pairs, lambda p, k: F.when(same(k, k - 1) | same(k, k + 1), p["at"])
            )
            return let(F.array_sort(F.array_compact(starts)), union_length)

        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(pairs), from_sorted)
        )

    def union_length(starts: Column) -> Column:
        # Each window counts up to the start of the next one.
        gaps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))

    return let(words, lambda w: F.when(F.size(w) <= window, F.lit(0)).otherwise(let(windows(w), covered)))


def text_statistics(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The id, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words
    of every whole text; null counts as empty."""
    text = whole_text(F.col(f"`{text_col}`"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, r"^[\x20\x09-\x0D]+", "")) > 0)

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        let(word_list(text), counts).alias("of_words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        *more,
    ).select(
        "id",
        "of_words.n_words",
        "of_words.word_chars",
        "n_symbols",
        "n_dup_lines",
        "of_words.n_repeat_words",
        *[c for c in ("lang", "source", "doc") if c in _names(docs, more)],
    )


def _names(docs: DataFrame, more: tuple[Column, ...]) -> list[str]:
    return docs.select(*more).columns if more else []


def _vector() -> dict[str, Column]:
    """The statistics, put on scales on which normal texts scatter evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "repeated_lines": F.log1p(F.col("n_dup_lines").cast("double")) / F.log(words + F.lit(20.0)),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words) / 2,
    }


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row's vector from centre ``m_<name>``
    with covariances ``c_<name>_<name>``: forward substitution through the
    Cholesky factor ``l_<i>_<j>``."""
    solved: list[Column] = []

    def step(done: list[Column]) -> Column:
        i = len(done)
        if i == len(names):
            return sum((z * z for z in done[1:]), done[0] * done[0])
        rest = F.col(names[i]) - F.col(f"m_{names[i]}")
        for j, z in enumerate(done):
            rest = rest - F.col(f"l_{i}_{j}") * z
        return let(rest / F.col(f"l_{i}_{i}"), lambda z: step([*done, z]))

    return step(solved)


def _with_factor(estimates: DataFrame, names: list[str], least: dict[str, float]) -> DataFrame:
    """Add the Cholesky factor of each group's covariance matrix."""
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            value = F.coalesce(F.col(f"c_{b}_{a}"), F.lit(0.0))
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            # The least spread keeps every pivot above zero.
            value = F.sqrt(F.greatest(value, F.lit(least[a] ** 2 / 4))) if i == j else value / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    keep = [f"m_{a}" for a in names] + [f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)]
    return estimates.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *keep)


def _own_group() -> Column:
    return F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))


def least_spreads(vectors: DataFrame, centres: DataFrame, names: list[str]) -> dict[str, float]:
    """The spread of every statistic around the medians ``m_<name>`` of each
    group, over all groups: the median distance, so that junk hardly counts."""
    own = centres.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    off = [F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{a}")), 0.5, 1000).alias(a) for a in names]
    usual = join_small(vectors, own, _own_group()).agg(*off).first()
    return {a: max(DEVIATION * (usual[a] or 0.0), LEAST_SPREAD[a]) for a in names}


def normal_text(vectors: DataFrame, names: list[str], rounds: int = ROUNDS) -> DataFrame:
    """Centre and spread per language and source by the minimum covariance
    determinant method, from rows with ``lang``, ``source`` and the vector."""
    middle = [F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in names]
    start = saved(vectors.groupBy("lang", "source").agg(*middle), "text-medians")
    least = least_spreads(vectors, start, names)
    for i, a in enumerate(names):
        for b in names[: i + 1]:
            start = start.withColumn(f"c_{b}_{a}", F.lit(least[a] ** 2 if a == b else 0.0))
    estimate = saved(_with_factor(start, names, least), "text-centres")
    for _ in range(rounds):
        far = join_small(vectors, estimate, _own_group()).select("lang", "source", *names, _distance(names).alias("far"))
        reach = far.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
            F.percentile_approx("far", CORE_SHARE, 1000).alias("reach")
        )
        core = join_small(far, saved(reach, "text-reach"), _own_group()).where("far <= reach")
        spread = []
        for i, a in enumerate(names):
            for b in names[: i + 1]:
                floor = F.lit(least[a] ** 2 if a == b else 0.0)
                spread.append((CORE_WIDENING * F.covar_pop(b, a) + floor).alias(f"c_{b}_{a}"))
        centre = [F.avg(a).alias(f"m_{a}") for a in names]
        estimate = saved(_with_factor(core.groupBy("lang", "source").agg(*centre, *spread), names, least), "text-spread")
    return estimate


def normal_text_of_groups(vectors: DataFrame, names: list[str]) -> DataFrame:
    """``normal_text`` for every language and source, where groups of fewer
    than ``MIN_GROUP`` documents have the estimate of their whole language, or
    of the whole corpus if that is as rare: junk alone in its group would
    otherwise be normal."""
    of_language = Window.partitionBy("of_lang")
    groups = vectors.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(F.count("*").alias("n"))
    groups = saved(groups.withColumn("n_lang", F.sum("n").over(of_language)), "text-groups")
    own = normal_text(vectors, names)
    if groups.where(F.col("n") < MIN_GROUP).isEmpty():
        return own
    no_source = vectors.withColumn("source", F.lit(None).cast("string"))
    no_lang = no_source.withColumn("lang", F.lit(None).cast("string"))
    level = F.when(F.col("n") >= MIN_GROUP, 0).when(F.col("n_lang") >= MIN_GROUP, 1).otherwise(2)
    estimates = None
    for i, wider in enumerate((own, normal_text(no_source, names), normal_text(no_lang, names))):
        wider = wider.withColumnsRenamed({"of_lang": "w_lang", "of_source": "w_source"})
        same = F.lit(True) if i == 2 else F.col("of_lang").eqNullSafe(F.col("w_lang"))
        if i == 0:
            same = same & F.col("of_source").eqNullSafe(F.col("w_source"))
        taken = join_small(groups.where(level == i), wider, same).drop("n", "n_lang", "w_lang", "w_source")
        estimates = taken if estimates is None else estimates.unionByName(taken)
    return saved(estimates, "text-estimates")


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    max_distance: float = MAX_DISTANCE,
    carry: bool = False,
) -> DataFrame:
    """The statistics of every document, base_failed, its squared distance
    from normal text of its language and source, and kept.

    A text of fewer than 20 words, or with over 30 % of its words in repeated
    eight-word windows, fails the base rules; null and empty texts do. Null
    languages and sources form groups of their own. Groups of fewer than
    ``MIN_GROUP`` documents are judged by the normal text of their language. With ``carry`` the row itself
    comes along as ``doc``. An empty table gives an empty result."""
    more = [F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{source_col}`").alias("source")]
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    vector = _vector()
    rows = saved(
        text_statistics(docs, id_col, text_col, *more, *([packed(docs).alias("doc")] if carry else []))
        .withColumn("base_failed", failed)
        .withColumns(vector),
        "text-statistics",
    )
    names = list(vector)
    normal = normal_text_of_groups(rows.where("NOT base_failed").select("lang", "source", *names), names)
    distance = F.when(~F.col("base_failed"), _distance(names))
    return join_small(rows, normal, _own_group(), "left").select(
        *(["doc"] if carry else []),
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= max_distance, F.lit(True))).alias("kept"),
        distance.alias("distance"),
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged."""
    return judge_quality(docs, carry=True, **options).where("kept").select("doc.*")
