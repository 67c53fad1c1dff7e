"""Run one of the corpus operators on a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from countywise.jobs import accepts_parameter
from countywise.llm.curriculum import source_mix
from countywise.llm.decontamination import benchmark_overlap
from countywise.llm.licenses import document_licenses
from countywise.llm.main_text import page_texts
from countywise.llm.pivot_search import nearest_embeddings
from countywise.llm.quality import document_quality
from countywise.llm.simhash import near_duplicates
from countywise.llm.substring_dedup import repeated_substrings
from countywise.llm.token_counts import counted_documents
from countywise.llm.token_store import stored_token_ids
from countywise.session import build_session

JOBS = {
    job.__name__: job
    for job in [
        page_texts,
        document_quality,
        document_licenses,
        near_duplicates,
        repeated_substrings,
        benchmark_overlap,
        nearest_embeddings,
        source_mix,
        counted_documents,
        stored_token_ids,
    ]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="countywise.llm",
        description=__doc__,
        epilog="\n".join(f"{name:20} {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="gets a new folder named after the job"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {"out_dir": args.output} if accepts_parameter(job, "out_dir") else {}
    result = job(build_session(args.master), args.input, **options)
    result.write.parquet(f"{args.output}/{args.job}")


if __name__ == "__main__":
    main()
