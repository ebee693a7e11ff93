"""Command-line entry points for the continuous and bounded jobs.

A topic argument is either a file topic (a folder or Parquet file path) or
``kafka:<topic name>``; Kafka topics take their connection from the
environment (see :mod:`personflow.sources.kafka`).

    python -m personflow importer --cms kafka:cms_person --analytics kafka:analytics_person \\
        --person kafka:person --quarantine kafka:person_quarantine --checkpoint ckpt_dir
    python -m personflow importer --cms cms_dir --analytics analytics_dir --out routed_dir \\
        --checkpoint ckpt_dir [--as-of 2026-07-01]
    python -m personflow datagen --cms kafka:cms_person --analytics kafka:analytics_person \\
        --words name_words.parquet --checkpoint ckpt_dir [--rows-per-second 1] [--seed 42]
    python -m personflow import-batch --cms cms_dir --analytics analytics_dir --out out_dir
    python -m personflow generate-batch --words name_words.parquet --cms cms_dir \\
        --analytics analytics_dir --n-cms 1000000 --n-analytics 1000000
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from personflow.schemas import TOPIC_ANALYTICS_PERSON, TOPIC_CMS_PERSON, TOPIC_PERSON
from personflow.sources.topics import EARLIEST, LATEST, FileTopic, KafkaTopic, Topic

KAFKA_PREFIX = "kafka:"


def parse_topic(text: str) -> Topic:
    if text.startswith(KAFKA_PREFIX):
        return KafkaTopic(text[len(KAFKA_PREFIX) :])
    return FileTopic(text)


def _date(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="personflow", description="Person feed import and generation jobs")
    sub = parser.add_subparsers(dest="command", required=True)

    imp = sub.add_parser("importer", help="continuous import of both topics into the person topic")
    imp.add_argument("--cms", default=KAFKA_PREFIX + TOPIC_CMS_PERSON)
    imp.add_argument("--analytics", default=KAFKA_PREFIX + TOPIC_ANALYTICS_PERSON)
    imp.add_argument("--person", default=KAFKA_PREFIX + TOPIC_PERSON, help="person Kafka topic")
    imp.add_argument("--quarantine", default=KAFKA_PREFIX + TOPIC_PERSON + "_quarantine", help="dead-letter Kafka topic")
    imp.add_argument("--out", help="routed folder with 'person' and 'quarantine' parts, instead of Kafka outputs")
    imp.add_argument("--checkpoint", required=True)
    imp.add_argument("--as-of", help="date standing for today (default: the current date per micro-batch)")
    imp.add_argument("--min-age", type=int, default=18)
    imp.add_argument("--strict-names", action="store_true")
    imp.add_argument("--fail-fast", action="store_true", help="stop on the first bad message instead of quarantining it")
    imp.add_argument("--starting", choices=(EARLIEST, LATEST), default=LATEST)
    imp.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    imp.add_argument("--trigger-seconds", type=int, help="micro-batch interval (default: as fast as possible)")
    imp.add_argument("--min-partitions", type=int, help="spread messages that come in fewer splits; shuffles those of files")
    imp.add_argument("--max-offsets-per-trigger", type=int, help="bound a Kafka micro-batch")
    imp.add_argument("--max-files-per-trigger", type=int, help="bound a file-topic micro-batch")

    gen = sub.add_parser("datagen", help="publish synthetic people to both input topics at a limited rate")
    gen.add_argument("--cms", default=KAFKA_PREFIX + TOPIC_CMS_PERSON)
    gen.add_argument("--analytics", default=KAFKA_PREFIX + TOPIC_ANALYTICS_PERSON)
    gen.add_argument("--words", required=True, help="name dictionary table (word_id, kind, word)")
    gen.add_argument("--checkpoint", required=True)
    gen.add_argument("--rows-per-second", type=float, default=1.0)
    gen.add_argument("--seed", type=int, default=42)
    gen.add_argument("--as-of")
    gen.add_argument("--n", type=int, help="stop after n messages per topic (default: run until stopped)")

    batch = sub.add_parser("import-batch", help="one bounded import of both topics")
    batch.add_argument("--cms", required=True)
    batch.add_argument("--analytics", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--as-of")
    batch.add_argument("--min-age", type=int, default=18)
    batch.add_argument("--strict-names", action="store_true")

    bulk = sub.add_parser("generate-batch", help="bulk generation of both feeds as topic folders")
    bulk.add_argument("--words", required=True)
    bulk.add_argument("--cms", required=True)
    bulk.add_argument("--analytics", required=True)
    bulk.add_argument("--n-cms", type=int, required=True)
    bulk.add_argument("--n-analytics", type=int, required=True)
    bulk.add_argument("--seed", type=int, default=42)
    bulk.add_argument("--as-of")
    return parser


def _trigger(args: argparse.Namespace) -> dict | None:
    from personflow.streaming.runner import AVAILABLE_NOW

    if args.available_now:
        return AVAILABLE_NOW
    if args.trigger_seconds:
        return {"processingTime": f"{args.trigger_seconds} seconds"}
    return None


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    from personflow.streaming.runner import await_all

    if args.command == "importer":
        from personflow.plans.messages import OUTPUT_PERSON, OUTPUT_QUARANTINE
        from personflow.sources.topics import routed_file_topics
        from personflow.streaming.importer import start_importer

        if args.out:
            person, quarantine = routed_file_topics(args.out, OUTPUT_PERSON, OUTPUT_QUARANTINE)
            if args.fail_fast:
                person, quarantine = FileTopic(args.out), None
        else:
            person, quarantine = parse_topic(args.person), parse_topic(args.quarantine)
        query = start_importer(
            spark,
            parse_topic(args.cms),
            parse_topic(args.analytics),
            person,
            checkpoint=args.checkpoint,
            quarantine_topic=quarantine,
            as_of=_date(args.as_of),
            min_age=args.min_age,
            strict_names=args.strict_names,
            fail_fast=args.fail_fast,
            starting=args.starting,
            trigger=_trigger(args),
            max_files_per_trigger=args.max_files_per_trigger,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
            min_partitions=args.min_partitions,
        )
        await_all([query])
    elif args.command == "datagen":
        from personflow.streaming.datagen import run_until_produced, start_datagen

        queries = start_datagen(
            spark,
            parse_topic(args.cms),
            parse_topic(args.analytics),
            spark.read.parquet(args.words),
            checkpoint=args.checkpoint,
            seed=args.seed,
            as_of=_date(args.as_of),
            rows_per_second=args.rows_per_second,
            n=args.n,
        )
        if args.n is None:
            await_all(queries)
        else:
            run_until_produced(queries, args.n)
    elif args.command == "import-batch":
        from personflow.plans.messages import import_topics_batch

        import_topics_batch(
            spark,
            parse_topic(args.cms),
            parse_topic(args.analytics),
            args.out,
            as_of=_date(args.as_of),
            min_age=args.min_age,
            strict_names=args.strict_names,
            min_partitions=spark.sparkContext.defaultParallelism,
        )
    elif args.command == "generate-batch":
        from personflow.plans.feeds import generate_feeds_batch

        generate_feeds_batch(
            spark,
            spark.read.parquet(args.words),
            FileTopic(args.cms),
            FileTopic(args.analytics),
            n_cms=args.n_cms,
            n_analytics=args.n_analytics,
            seed=args.seed,
            as_of=_date(args.as_of),
        )


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"personflow-{args.command}").getOrCreate()
    try:
        run(args, spark)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
