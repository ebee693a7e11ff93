"""Preparing text corpora for language-model training: quality rules,
deduplication, extraction, language identification, personal data,
mixing and tokenisation, each as functions over Spark DataFrames."""
