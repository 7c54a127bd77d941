"""Command line for the batch jobs, for ``spark-submit`` or ``python -m clickpath``.

Examples::

    python -m clickpath projection --clickstream in/clicks --purchases in/purchases --projection out/projection
    python -m clickpath top-campaigns --projection out/projection --output out/top_campaigns --limit 10
    python -m clickpath top-channels --projection out/projection --output out/top_channels
    python -m clickpath run --clickstream in/clicks --purchases in/purchases --output-dir out

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster's own settings apply; it must use the UTC session time zone.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickpath import config
from clickpath.functions.attributes import ATTRIBUTE_FORMATS
from clickpath.plans import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickpath", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    projection = sub.add_parser("projection", help="raw clickstream and billing to the projection")
    projection.add_argument("--clickstream", required=True)
    projection.add_argument("--purchases", required=True)
    projection.add_argument("--projection", required=True)
    projection.add_argument("--rule", choices=jobs.RULES, default="session")
    projection.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    campaigns = sub.add_parser("top-campaigns", help="stored projection to the top campaigns")
    campaigns.add_argument("--projection", required=True)
    campaigns.add_argument("--output", required=True)
    campaigns.add_argument("--limit", type=int, default=config.TOP_CAMPAIGNS_LIMIT)

    channels = sub.add_parser("top-channels", help="stored projection to the leading channels")
    channels.add_argument("--projection", required=True)
    channels.add_argument("--output", required=True)
    channels.add_argument("--rule", choices=jobs.CHANNEL_RULES, default="ties")

    run = sub.add_parser("run", help="projection, top campaigns and leading channels in one run")
    run.add_argument("--clickstream", required=True)
    run.add_argument("--purchases", required=True)
    run.add_argument("--output-dir", required=True)
    run.add_argument("--limit", type=int, default=config.TOP_CAMPAIGNS_LIMIT)
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for command in (projection, run):
        command.add_argument("--attributes", choices=tuple(ATTRIBUTE_FORMATS), default="dict")
        command.add_argument("--strict", action="store_true", help="stop on malformed attributes")
        command.add_argument("--enforce-header", action="store_true", help="stop on other CSV columns")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clickpath-{args.command}").getOrCreate()
    if args.command in ("projection", "run"):
        options = {
            "input_format": args.format,
            "attributes": args.attributes,
            "strict": args.strict,
            "enforce_header": args.enforce_header,
        }
    if args.command == "projection":
        result = jobs.projection_job(
            spark, args.clickstream, args.purchases, args.projection, rule=args.rule, **options
        )
    elif args.command == "top-campaigns":
        result = jobs.top_campaigns_job(spark, args.projection, args.output, args.limit)
    elif args.command == "top-channels":
        result = jobs.top_channels_job(spark, args.projection, args.output, rule=args.rule)
    else:
        out = args.output_dir.rstrip("/")
        result = jobs.attribution_reports_run(
            spark,
            args.clickstream,
            args.purchases,
            f"{out}/projection",
            f"{out}/top_campaigns",
            f"{out}/top_channels",
            n=args.limit,
            **options,
        )
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
