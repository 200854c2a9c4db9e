"""Command-line interface for listing and running the built-in jobs."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from mendwood.plans.catalog import jobs

Jobs = Mapping[str, Callable[..., DataFrame]]

PATH_OPTION_HELP = {
    "output_dir": "where the job stores its tables (default: a new folder in spark.checkpoint.dir)",
    "text_dir": "read the export from the text files in this folder instead of the table export_lines",
    "rank_file": "the vocabulary of the tokenizer (default: the multilingual one in TOKENIZER_DIR)",
}


def build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mendwood", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet table"
        )
        for option, help_text in PATH_OPTION_HELP.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", metavar="PATH", help=help_text
                )
        if "layout" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--layout",
                type=lambda names: names.split(","),
                default=argparse.SUPPRESS,
                metavar="NAMES",
                help="the fields of a record, separated by commas (default: the 26 standard ones)",
            )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run a job in the session configured by `spark-submit`, then save or show its result."""
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    spark = SparkSession.builder.appName(f"mendwood {job_name}").getOrCreate()
    result_df = offered[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
