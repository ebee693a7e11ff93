"""A quality classifier trained by co-training.

Two classifiers see different sides of a document: one its words and signs,
the other its metadata and layout. Both start from the labelled documents. In
each round either one judges a part of all unlabelled documents and labels those
of each language and source that it is surest of, and the other learns from them. At the end both are calibrated on labelled
documents that they have not learned from, and their views are combined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import join_small, packed, saved, whole_text

# Most labelled documents to learn from.
MAX_LABELLED = 6000
ROUNDS = 3
# The share of each language and source that a classifier passes on per round
# for either class, and how sure it must be.
PASSED_ON = 0.02
SURE = 0.95
# A document stays unless it is probably poor: below this chance of good quality.
LEAST_SCORE = 0.2

VIEWS = ("words", "layout")
LAYOUT = ("language", "origin", "length", "line_length", "capitals", "signs", "variety")


def _share(text: Column, removed: str) -> Column:
    """Tenths of the characters that are left without those of a pattern, on
    a scale that is finer for small shares."""
    share = F.length(F.regexp_replace(text, removed, "")) / F.greatest(F.length(text), F.lit(1))
    return F.round(10 * F.sqrt(share)).cast("int").cast("string")


def document_views(docs: DataFrame, text_col: str, lang_col: str, source_col: str, *more: Column) -> DataFrame:
    """The features of both views: ``words`` and ``layout``."""
    text = whole_text(F.col(f"`{text_col}`"))
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}\s]+)"), F.lit(1))
    rows = docs.select(
        *more,
        tokens.alias("tokens"),
        F.coalesce(F.col(f"`{lang_col}`"), F.lit("none")).alias("language"),
        F.coalesce(F.col(f"`{source_col}`"), F.lit("none")).alias("origin"),
        F.round(F.log2(F.length(text) + 1)).cast("int").cast("string").alias("length"),
        F.round(F.log2(F.length(text) / F.size(F.split(text, "\n")) + 1)).cast("int").cast("string").alias("line_length"),
        _share(text, r"[^\p{Lu}]+").alias("capitals"),
        _share(text, r"[\p{L}\p{N}\s]+").alias("signs"),
    )
    variety = F.round(10 * F.size(F.array_distinct("tokens")) / F.greatest(F.size("tokens"), F.lit(1)))
    rows = rows.withColumn("variety", variety.cast("int").cast("string"))
    counted = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=1 << 16).transform(rows)
    worded = Normalizer(inputCol="counts", outputCol="words").transform(counted)
    layout = FeatureHasher(inputCols=list(LAYOUT), outputCol="layout", numFeatures=1 << 12).transform(worded)
    return layout.drop("tokens", "counts", *LAYOUT)


@dataclass
class QualityModel:
    """Both classifiers with the slope and intercept that calibrate them."""

    classifiers: dict[str, LogisticRegressionModel]
    scales: dict[str, tuple[float, float]]

    def log_odds(self, views: DataFrame) -> DataFrame:
        """``views`` with the calibrated log-odds of good quality per view."""
        for view, model in self.classifiers.items():
            slope, intercept = self.scales[view]
            views = _raw_odds(views, view, model, f"{view}_odds")
            views = views.withColumn(f"{view}_odds", F.col(f"{view}_odds") * slope + intercept)
        return views


def _raw_odds(views: DataFrame, view: str, model: LogisticRegressionModel, name: str) -> DataFrame:
    model = model.copy().setFeaturesCol(view).setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(views).withColumn(name, vector_to_array("raw")[1]).drop("raw")


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    learner = LogisticRegression(featuresCol=view, labelCol="label", regParam=1e-4, maxIter=30, standardization=False)
    return learner.fit(rows)


def _calibrate(rows: DataFrame, view: str, model: LogisticRegressionModel) -> tuple[float, float]:
    """Logistic regression of the label on the classifier's own log-odds."""
    odds = _raw_odds(rows, view, model, "odds").select("label", array_to_vector(F.array("odds")).alias("odds"))
    fitted = LogisticRegression(featuresCol="odds", labelCol="label", regParam=1e-3).fit(odds)
    return float(fitted.coefficients[0]), float(fitted.intercept)


# What either view learns from the other.
LABELS = ("words_label", "layout_label")


def _surest(
    docs: DataFrame, models: dict[str, LogisticRegressionModel], text_col: str, lang_col: str, source_col: str, id_col: str
) -> DataFrame:
    """Ids of the documents that either classifier is surest of within their
    language and source, with the labels that the other one learns."""
    group = [F.col(f"`{lang_col}`").alias("of_lang"), F.col(f"`{source_col}`").alias("of_source")]
    views = document_views(docs, text_col, lang_col, source_col, F.col(f"`{id_col}`").alias("of_id"), *group)
    for view in VIEWS:
        views = _raw_odds(views, view, models[view], f"{view}_odds")
    odds = saved(views.select("of_id", "of_lang", "of_source", *[f"{view}_odds" for view in VIEWS]), "unlabelled-odds")
    limits = [F.percentile_approx(f"{view}_odds", [PASSED_ON, 1 - PASSED_ON], 1000).alias(f"{view}_limits") for view in VIEWS]
    groups = saved(odds.groupBy(F.col("of_lang").alias("lang"), F.col("of_source").alias("source")).agg(*limits), "sure-limits")
    same = F.col("of_lang").eqNullSafe(F.col("lang")) & F.col("of_source").eqNullSafe(F.col("source"))
    sure = math.log(SURE / (1 - SURE))

    def label(view: str) -> Column:
        own, limits = F.col(f"{view}_odds"), F.col(f"{view}_limits")
        return F.when((own > sure) & (own >= limits[1]), 1.0).when((own < -sure) & (own <= limits[0]), 0.0)

    # The words learn from the layout, and the layout from the words.
    labels = [label(view).alias(name) for view, name in zip(VIEWS[::-1], LABELS)]
    return saved(join_small(odds, groups, same).select("of_id", *labels).where(" OR ".join(f"{n} IS NOT NULL" for n in LABELS)), "surest")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    label_col: str = "quality",
    rounds: int = ROUNDS,
    max_labelled: int = MAX_LABELLED,
) -> QualityModel | None:
    """Learn from ``labels`` (id, 1 for good or 0) and unlabelled documents.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id, and all others, each in one of the rounds. Without labelled documents
    of both classes there is nothing to learn, and the result is None."""
    known = labels.select(F.col(f"`{id_col}`").alias("of_id"), F.col(f"`{label_col}`").cast("double").alias("label")).dropna()
    chosen = saved(known.orderBy(F.xxhash64("of_id"), "label").limit(max_labelled), "chosen-labels")
    own = F.col(f"`{id_col}`") == F.col("of_id")
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(f"`{id_col}`")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    more = [part.alias("part"), F.col(f"`{id_col}`").alias("id")]
    columns = [text_col, lang_col, source_col, id_col]
    labelled = join_small(docs.select(*columns), chosen, own)
    labelled = saved(document_views(labelled, text_col, lang_col, source_col, *more, F.col("label")), "labelled-views").coalesce(4)
    learn, check = labelled.where("part < 0.75"), labelled.where("part >= 0.75")
    if min(rows.select("label").distinct().count() for rows in (learn, check)) < 2:
        return None
    others = join_small(
        docs.select(*columns), saved(known.select("of_id").distinct(), "known-ids"), own, "left_anti"
    )
    lessons = {view: learn.select(view, "label") for view in VIEWS}
    models = {view: _fit(lessons[view], view) for view in VIEWS}
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    for turn in range(rounds):
        fresh = others.where(F.floor(part * 997) % rounds == turn)
        chosen = _surest(fresh, models, text_col, lang_col, source_col, id_col)
        found = document_views(join_small(fresh, chosen, own), text_col, lang_col, source_col, *map(F.col, LABELS))
        found = saved(found, "new-lessons")
        for view, label in zip(VIEWS, LABELS):
            taught = found.where(F.col(label).isNotNull()).select(view, F.col(label).alias("label"))
            lessons[view] = lessons[view].unionByName(taught)
            models[view] = _fit(lessons[view].coalesce(tasks), view)
    return QualityModel(models, {view: _calibrate(check, view, models[view]) for view in VIEWS})


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least: float = LEAST_SCORE,
) -> DataFrame:
    """``docs`` with words_score, layout_score and score, the probabilities
    of good quality by each view and both, and kept, whether score reaches
    ``least``. They replace columns of these names.

    Null texts count as empty, null languages and sources as values of their
    own. Without a model the scores are null and all rows are kept. An empty
    table gives an empty result."""
    new = ("words_score", "layout_score", "score", "kept")
    own = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in new]
    if model is None:
        unknown = [F.lit(None).cast("double").alias(name) for name in new[:3]]
        return docs.select(packed(docs).alias("doc")).select(*own, *unknown, F.lit(True).alias("kept"))
    odds = model.log_odds(document_views(docs, text_col, lang_col, source_col, packed(docs).alias("doc")))

    def probability(of: Column) -> Column:
        return 1 / (1 + F.exp(-of))

    both = probability((F.col("words_odds") + F.col("layout_odds")) / 2)
    return odds.select(
        *own,
        probability(F.col("words_odds")).alias("words_score"),
        probability(F.col("layout_odds")).alias("layout_score"),
        both.alias("score"),
        (both >= least).alias("kept"),
    )
