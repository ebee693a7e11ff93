"""The corpus operators over a folder of tables, each with production
settings and its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personflow.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    html_text,
    language_id,
    line_dedup,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    surrogates,
    url_filter,
)
from personflow.llm.support import read


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal documents, and which one of each stays."""
    return exact_dedup.exact_groups(read(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked."""
    return simhash.near_duplicate_groups(read(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules."""
    return quality_rules.judge_quality(read(spark, tables, "documents"))


def mixed_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document."""
    plan = mixing.plan_mix(read(spark, tables, "documents").select("doc_id", "text", "source"))
    return plan.selectExpr("doc.doc_id", "size", "source_size", "target", "size * copies AS taken")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every encoded and decoded document."""
    return byte_bpe.encoded_digests(spark, read(spark, tables, "documents"))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    pages = read(spark, tables, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them;
    the quarter that is held out shows how well it works."""
    docs = read(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language_id.learn_languages(docs.where(~held_out), "text", "lang")
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify_languages(rows, trees).select("doc_id", "held_out", "lang_pred", "score")


def depersonalised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets. The key
    comes from the session's setting ``spark.personflow.surrogateKey`` or the
    environment variable ``PERSONFLOW_SURROGATE_KEY``, and there is no other
    one: whoever has it can tell whether a known value stands behind a surrogate."""
    key = spark.conf.get("spark.personflow.surrogateKey", None) or os.environ.get("PERSONFLOW_SURROGATE_KEY")
    if not key:
        raise ValueError("no key for surrogates: set spark.personflow.surrogateKey or PERSONFLOW_SURROGATE_KEY")
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key.encode())


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return line_dedup.drop_repeated_lines(read(spark, tables, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    model = quality_model.train_quality_model(docs, read(spark, tables, "labels"))
    return quality_model.score_quality(docs, model).drop("text", "lang", "source")


def judged_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address of every web page lets it into the corpus."""
    judged = url_filter.judge_urls(read(spark, tables, "pages").select("page_id", "url"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def collocations_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.mine_collocations(read(spark, tables, "documents").select("text", "lang"))
