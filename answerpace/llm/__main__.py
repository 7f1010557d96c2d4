"""Run a corpus job and write its result: ``python -m answerpace.llm JOB DATA OUT``."""

import argparse

from answerpace.llm.jobs import JOBS
from answerpace.session import open_session
from answerpace.sources.scratch import own_scratch


def main(argv: list[str] | None = None) -> None:
    """Run the requested job and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        prog="answerpace.llm", description="Corpus preparation."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and so on"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(argv)
    spark = open_session("answerpace-corpus")
    with own_scratch(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
