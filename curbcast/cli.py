"""Command-line interface: publish the extracts, run the analysis, view its results, or run a job by name."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbcast.catalog import JOB_MODULES, get_all_jobs, get_module_jobs
from curbcast.plans.ingest.extracts import CENTRE_WEATHER
from curbcast.plans.ingest.imports import import_extract
from curbcast.plans.ingest.run import INGEST_EXTRACTS, STUDY_EXTRACTS, run_ingest
from curbcast.plans.report.analysis import run_analysis
from curbcast.plans.report.document import get_results_table
from curbcast.plans.report.from_raw import run_from_raw
from curbcast.session import build_session
from curbcast.settings import SEED, TEST_YEAR
from curbcast.sources.published import (
    CorruptTableError,
    EmptyResultError,
    PublishedTable,
    publish,
)

IMPORTABLE_EXTRACTS = {extract.name: extract for extract in STUDY_EXTRACTS}


def _handle_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _show(
        run_ingest(
            spark,
            arguments.data,
            arguments.extracts,
            [*INGEST_EXTRACTS, CENTRE_WEATHER],
        )
    )


def _handle_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _show(
        import_extract(
            spark,
            arguments.csv,
            IMPORTABLE_EXTRACTS[arguments.extract],
            arguments.extracts,
        )
    )


def _handle_analyse(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _show(
        run_analysis(
            spark,
            arguments.extracts,
            arguments.output,
            arguments.seed,
            arguments.test_year,
        ).metrics
    )


def _handle_analyse_raw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _show(
        run_from_raw(
            spark,
            arguments.data,
            arguments.output,
            arguments.site,
            arguments.seed,
            arguments.test_year,
        )
    )


def _handle_results(spark: SparkSession, arguments: argparse.Namespace) -> None:
    document = get_results_table(spark, arguments.output).read().first()
    print(json.dumps(document.asDict(recursive=True), indent=2, ensure_ascii=False))


def _handle_inspect(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = PublishedTable.at(spark, arguments.table)
    _show(table.read())
    print(*table.locations(), sep="\n")


def _handle_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = get_all_jobs()[arguments.job]
    if "output_dir" in inspect.signature(job).parameters:
        _show(job(spark, arguments.data, arguments.output))
    elif arguments.output:
        _show(
            publish(
                job(spark, arguments.data),
                f"{arguments.output}/{arguments.job}",
                "parquet",
            )
        )
    else:
        _show(job(spark, arguments.data))


def _show(df: DataFrame) -> None:
    df.show(truncate=32)


def _list_jobs() -> None:
    for package in JOB_MODULES:
        print(package.removeprefix("plans."))
        for name, job in get_module_jobs(package).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit has set"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` knows")

    ingest_parser = subparsers.add_parser(
        "ingest", help="publish the extracts, keeping those that are already finished"
    )
    ingest_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    ingest_parser.add_argument(
        "--extracts", required=True, help="folder to publish the extracts in"
    )
    ingest_parser.set_defaults(action=_handle_ingest)

    import_parser = subparsers.add_parser(
        "import", help="publish an extract from CSV files that are already aggregated"
    )
    import_parser.add_argument("extract", choices=IMPORTABLE_EXTRACTS)
    import_parser.add_argument(
        "--csv", required=True, help="file or folder of CSV files with a header"
    )
    import_parser.add_argument(
        "--extracts", required=True, help="folder to publish the extract in"
    )
    import_parser.set_defaults(action=_handle_import)

    analyse_parser = subparsers.add_parser(
        "analyse", help="run the four studies from the extracts"
    )
    analyse_parser.add_argument(
        "--extracts", required=True, help="folder that `ingest` wrote"
    )
    analyse_parser.add_argument(
        "--output", required=True, help="folder to publish the results in"
    )
    analyse_parser.set_defaults(action=_handle_analyse)

    raw_parser = subparsers.add_parser(
        "analyse-raw", help="run the four studies from raw requests and weather answers"
    )
    raw_parser.add_argument("--data", required=True, help="folder of the input tables")
    raw_parser.add_argument(
        "--output", required=True, help="folder to publish the extracts and results in"
    )
    raw_parser.add_argument(
        "--site",
        type=int,
        help="the site whose weather stands for the city's; by default the lowest",
    )
    raw_parser.set_defaults(action=_handle_analyse_raw)

    for subparser in (analyse_parser, raw_parser):
        subparser.add_argument(
            "--seed", type=int, default=SEED, help="drives every random choice"
        )
        subparser.add_argument(
            "--test-year",
            type=int,
            default=TEST_YEAR,
            help="the year that models are judged on",
        )

    results_parser = subparsers.add_parser(
        "results", help="print the results document of the last analysis"
    )
    results_parser.add_argument(
        "--output", required=True, help="folder that `analyse` wrote"
    )
    results_parser.set_defaults(action=_handle_results)

    show_parser = subparsers.add_parser(
        "show", help="show the first rows of a published table and where its files are"
    )
    show_parser.add_argument("table", help="the table's folder")
    show_parser.set_defaults(action=_handle_inspect)

    run_parser = subparsers.add_parser(
        "run", help="run one job and show its first rows"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the job's files; a streaming job resumes from it"
    )
    run_parser.set_defaults(action=_handle_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        _list_jobs()
        return
    spark = build_session(
        arguments.master, dict(setting.split("=", 1) for setting in arguments.conf)
    )
    try:
        arguments.action(spark, arguments)
    except (FileNotFoundError, CorruptTableError, EmptyResultError) as error:
        raise SystemExit(f"curbcast: {error}") from error
