"""Run a built-in text preprocessing job on a directory of Parquet tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from spendmap.llm import jobs
from spendmap.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.quality_verdicts,
        jobs.license_report,
        jobs.duplicate_classes,
        jobs.passage_removal_report,
        jobs.repeated_passage_report,
        jobs.token_round_trip,
        jobs.packing_manifest,
        jobs.shard_manifest,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = ArgumentParser(prog="spendmap.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
