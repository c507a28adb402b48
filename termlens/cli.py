"""Run the file jobs and the named queries from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from termlens import jobs, model_jobs
from termlens.features.selection import NUM_FEATURES
from termlens.learning.classifier import Classifier
from termlens.operators.term_scores import TOP_TERMS
from termlens.plans.catalog import named_queries
from termlens.session import get_or_create_session
from termlens.sources.lines import read_lines_with_file_name, read_numbered_lines
from termlens.sources.stopwords import load_stopwords

_PATH_ARG_HELP = {
    "reviews": "JSON Lines reviews: a file, folder or pattern, as a path or URI",
    "records": "CSV files with a header: a file, folder or pattern, as a path or URI",
    "stopwords": "a text file with one stopword per line",
    "model": "the folder of a stored model's three tables",
    "output": "the folder to write into",
    "data_dir": "the folder that holds the Parquet tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command is _list_queries:
        return _list_queries()
    if command is _run_query:
        query = named_queries().get(arguments["name"])
        if query is None:
            parser.error(
                f"there is no query {arguments['name']!r}; see the command 'list'"
            )
        if arguments["folder"] and len(inspect.signature(query).parameters) < 3:
            parser.error(
                f"the query {arguments['name']!r} keeps no files and takes no --folder"
            )
    command(get_or_create_session(), **arguments)


def _list_queries() -> None:
    """Show the name and purpose of every query."""
    for name, query in named_queries().items():
        print(f"{name}: {_docstring_summary(query)}")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, folder: str | None, save: str | None
) -> None:
    """Run a named query over a folder of tables, and show or save its result."""
    result = named_queries()[name](spark, data_dir, *([folder] if folder else []))
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=80)


def _evaluate(
    spark: SparkSession, reviews: str, stopwords: str, model: str, output: str
) -> None:
    """Evaluate a saved model on reviews, and write its four metrics per file and overall."""
    lines = read_lines_with_file_name(spark, reviews)
    stop_words = load_stopwords(spark, stopwords)
    metrics = model_jobs.run_model_evaluation(
        lines, stop_words, Classifier.load(spark, model), output
    )
    metrics.filter("file_name IS NULL").drop("file_name").show()


def _import_csv(spark: SparkSession, records: str, output: str) -> None:
    """Import CSV files into one table using each file's header, and quarantine invalid records."""
    imported = jobs.run_csv_import(read_numbered_lines(spark, records), output)
    imported.groupBy("outcome").count().orderBy("outcome").show()


def _audit(spark: SparkSession, reviews: str, output: str) -> None:
    """Count an export's lines by outcome and quarantine the rejected ones."""
    outcomes = jobs.run_export_audit(read_numbered_lines(spark, reviews), output)
    outcomes.write.parquet(f"{output}/outcomes")
    outcomes.groupBy("outcome").sum("n_lines").toDF("outcome", "n_lines").orderBy(
        "outcome"
    ).show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional, help=_PATH_ARG_HELP.get(positional))
        return subparser

    review_args = ("reviews", "stopwords", "output")
    add_command("all-reports", jobs.run_all_reports, *review_args)
    report_parser = add_command("term-report", jobs.run_term_report, *review_args)
    report_parser.add_argument(
        "-k", type=_positive_int, default=TOP_TERMS, help="terms per category"
    )
    selection_parser = add_command(
        "select-terms", jobs.run_term_selection, *review_args
    )
    selection_parser.add_argument(
        "-k", type=_positive_int, default=NUM_FEATURES, help="terms to select"
    )
    add_command("classify", jobs.run_classifier, *review_args)
    add_command("evaluate", _evaluate, "reviews", "stopwords", "model", "output")
    csv_parser = add_command("csv-features", jobs.run_csv_features, "records", "output")
    csv_parser.add_argument(
        "-k", type=_positive_int, default=NUM_FEATURES, help="terms to select"
    )
    csv_parser.add_argument(
        "--header",
        type=lambda line: line.split(","),
        help="a first line that all files share, which saves looking it up in each",
    )
    add_command("csv-import", _import_csv, "records", "output")
    add_command("audit", _audit, "reviews", "output")
    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query, "name", "data_dir")
    query_parser.add_argument(
        "--folder", help="where a job keeps its files; reuse it to resume"
    )
    query_parser.add_argument(
        "--save", help="write the result to this new folder as Parquet"
    )
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
