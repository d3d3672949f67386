"""Apply one corpus operator to a folder of tables and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from deedworks.llm import reports
from deedworks.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        reports.page_texts,
        reports.document_languages,
        reports.rule_verdicts,
        reports.quality_scores,
        reports.deduplicated_texts,
        reports.simhash_groups,
        reports.benchmark_contamination,
        reports.source_mix,
        reports.document_shards,
        reports.chat_examples,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m deedworks.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument("inputs", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    REPORTS[args.report](build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
