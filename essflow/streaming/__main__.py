"""Run a streaming job over a live topic, or over topic records stored as Parquet.

    python -m essflow.streaming reading OUT CHECKPOINT --brokers HOST:PORT --topic telemetry.kv
    python -m essflow.streaming message OUT CHECKPOINT --brokers HOST:PORT --topic telemetry.raw --rules RULES.parquet
    python -m essflow.streaming message-tables OUT CHECKPOINT --topic-files FOLDER --rules RULES.parquet --once
    python -m essflow.streaming routed OUT CHECKPOINT --topic-files FOLDER --once

A job runs until stopped, and goes on from its checkpoint when started again. With ``--once``
it ends when it has read what the topic holds. A live topic needs the ``spark-sql-kafka`` package.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from essflow.operators.joins import fix_small
from essflow.session import DEFAULT_CONF, ensure_checkpoint_dir
from essflow.sources.topic import read_kafka, read_topic_files
from essflow.streaming import jobs


def main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="python -m essflow.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["reading", "message", "message-tables", "routed", "episodes"])
    parser.add_argument("out")
    parser.add_argument("checkpoint")
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--topic")
    parser.add_argument("--topic-files", help="a folder of topic records to read instead of a live topic")
    parser.add_argument("--rules", help="layout rules, for the message jobs")
    parser.add_argument("--interval", default="10 seconds", help="time between batches")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    if not args.topic_files and not (args.brokers and args.topic):
        parser.error("name --brokers and --topic, or --topic-files")
    if args.job.startswith("message") and not args.rules:
        parser.error("the message jobs need --rules")

    spark = SparkSession.builder.appName(f"essflow-{args.job}").config(map=DEFAULT_CONF).getOrCreate()
    ensure_checkpoint_dir(spark)
    records = read_topic_files(spark, args.topic_files) if args.topic_files else read_kafka(spark, args.brokers, args.topic)
    trigger = jobs.AVAILABLE_NOW if args.once else {"processingTime": args.interval}
    if args.job == "reading":
        query = jobs.start_reading_job(records, args.out, args.checkpoint, trigger)
    elif args.job == "routed":
        query = jobs.start_routed_job(spark, records, args.out, args.checkpoint, trigger)
    elif args.job == "episodes":
        query = jobs.start_alarm_episodes_job(spark, records, args.out, args.checkpoint, trigger)
    else:
        rules, small = fix_small(spark.read.parquet(args.rules))
        if args.job == "message":
            query = jobs.start_message_job(records, rules, small, args.out, args.checkpoint, trigger)
        else:
            query = jobs.start_message_tables_job(spark, records, rules, small, args.out, args.checkpoint, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
