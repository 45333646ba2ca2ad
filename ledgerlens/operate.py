"""Run the audit on your own topic, lake and database.

    python -m ledgerlens.operate score --servers broker:9092 --lake <folder> --checkpoint <folder> [--every "30 seconds"]
    python -m ledgerlens.operate audit --lake <folder> --url jdbc:postgresql://db/billing [--property user=...]
    python -m ledgerlens.operate refresh --topic <folder> --lake <folder> --checkpoint <folder> --url jdbc:...

``score`` runs until it is stopped, or takes in what is there and ends with ``--once``.
``audit`` replaces both serving tables. ``refresh`` is ``score --once`` and then ``audit``.
The topic is a Kafka topic (``--servers``) or a folder of stored records (``--topic``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.batch import refresh_audit, run_audit
from ledgerlens.session import build_session
from ledgerlens.sources.topic import kafka_source, topic_table_stream
from ledgerlens.streaming.scoring import run_scoring


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens.operate", description="Run the audit on your own topic, lake and database.")
    parser.add_argument("--master")
    steps = parser.add_subparsers(dest="step", required=True)
    for step in ("score", "audit", "refresh"):
        options = steps.add_parser(step)
        options.add_argument("--lake", required=True)
        if step != "audit":
            source = options.add_mutually_exclusive_group(required=True)
            source.add_argument("--servers", help="Kafka bootstrap servers")
            source.add_argument("--topic", help="folder of stored topic records")
            options.add_argument("--topic-name", default="invoices")
            options.add_argument("--starting", default="earliest", help="where a new Kafka stream starts")
            options.add_argument("--checkpoint", required=True)
        if step == "score":
            pace = options.add_mutually_exclusive_group()
            pace.add_argument("--every", default="30 seconds")
            pace.add_argument("--once", action="store_true")
        else:
            options.add_argument("--url", required=True)
            options.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="JDBC property")
    return parser


def _records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.topic:
        return topic_table_stream(spark, args.topic)
    return kafka_source(spark, args.servers, args.topic_name, args.starting)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, f"ledgerlens-{args.step}")
    if args.step == "score":
        trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
        run_scoring(spark, _records(spark, args), args.lake, args.checkpoint, trigger).awaitTermination()
    else:
        properties = dict(x.split("=", 1) for x in args.property)
        if args.step == "audit":
            summary = run_audit(spark, args.lake, args.url, properties=properties)
        else:
            summary = refresh_audit(spark, _records(spark, args), args.lake, args.checkpoint, args.url, properties=properties)
        print(summary.first().asDict())
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
