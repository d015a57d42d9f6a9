"""Run a corpus job on a data directory: ``python -m factorloom.llm JOB DATA RESULT``."""

import argparse
from collections.abc import Sequence

from factorloom.llm.hash_forest import embedding_neighbours
from factorloom.llm.html_extraction import page_texts
from factorloom.llm.jaccard_join import jaccard_components
from factorloom.llm.license_scan import license_findings
from factorloom.llm.mixing import source_mix
from factorloom.llm.quality_classifier import quality_scores
from factorloom.llm.quality_rules import quality_verdicts
from factorloom.llm.sanitising import personal_data_findings
from factorloom.llm.secret_scan import secret_findings
from factorloom.llm.sentence_pieces import document_tokens
from factorloom.registry import get_job_summary
from factorloom.session import get_or_create_session

JOBS = (
    document_tokens,
    embedding_neighbours,
    jaccard_components,
    license_findings,
    page_texts,
    personal_data_findings,
    quality_scores,
    quality_verdicts,
    secret_findings,
    source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="factorloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=get_job_summary(job).replace("%", "%%")
        )
        subparser.add_argument("data", help="folder of the input tables")
        subparser.add_argument("result", help="new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_or_create_session(args.job.__name__), args.data).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
