"""Command-line entry point. See ``python -m samewise --help``."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from samewise.operators.similarity import MinHash
from samewise.plans.file_linkage import FileLinkage


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="samewise",
        description=FileLinkage.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for field in fields(FileLinkage):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, required=True
        )
    parser.add_argument(
        "--minhash",
        type=int,
        nargs=2,
        metavar=("TABLES", "HASHES_PER_TABLE"),
        help="search by MinHash, not exactly",
    )
    parser.add_argument(
        "--single-file", action="store_true", help="write graph matches as one file"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a linkage job and print its report as JSON."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    minhash_args = args.pop("minhash")
    single_file = args.pop("single_file")
    try:
        job = FileLinkage(**args)
        minhash = MinHash(*minhash_args) if minhash_args else None
    except ValueError as error:
        parser.error(str(error))
    spark = (
        SparkSession.builder.appName("samewise")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    print(
        json.dumps(
            job.run(spark, minhash=minhash, single_file=single_file).report, indent=2
        )
    )


if __name__ == "__main__":
    main()
