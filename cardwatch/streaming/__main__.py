"""Run the risk-alert stream on the payment topic.

    python -m cardwatch.streaming /data/topic /data/tables /data/out
    python -m cardwatch.streaming card-payments /data/tables /data/out --kafka broker:9092

The topic is a folder that messages are landed in, or with ``--kafka`` a topic
of that broker. The second folder holds ``schema_registry.parquet``. Alert
thresholds come from the settings ``spark.cardwatch.amountThreshold``,
``countThreshold`` and ``deviceThreshold``.
"""

from __future__ import annotations

import argparse
import sys

from cardwatch.session import build_session, use_utc
from cardwatch.streaming import service
from cardwatch.streaming.sources import kafka_frames, landed_frames


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardwatch.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("topic", help="folder of landed messages, or a Kafka topic")
    parser.add_argument("tables", help="folder holding schema_registry.parquet")
    parser.add_argument("out", help="folder of alerts, rejected messages and checkpoints")
    parser.add_argument("--kafka", metavar="SERVERS", help="read the topic from this broker")
    parser.add_argument("--every", type=float, default=60, help="seconds from one pass to the next")
    parser.add_argument("--once", action="store_true", help="stop after one pass")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session("cardwatch-stream", args.master, args.shuffle_partitions)
    use_utc(spark)

    def frames():
        if args.kafka:
            return kafka_frames(spark, args.kafka, args.topic, "earliest")
        return landed_frames(spark, args.topic, None)

    if args.once:
        print("rows too late for a window:", service.run_pass(spark, frames, args.tables, args.out))
    else:
        service.run(spark, frames, args.tables, args.out, args.every)
    return 0


if __name__ == "__main__":
    sys.exit(main())
