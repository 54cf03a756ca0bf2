"""Command-line interface: `taxaloom <job> --source FOLDER [--store FOLDER] [options]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from taxaloom import plans, streaming
from taxaloom.errors import CurationError, MissingInput, Refused
from taxaloom.plans.intake.sheet import replacement_validate
from taxaloom.session import build_session
from taxaloom.sources.scratch import scratch_scope
from taxaloom.sources.workspace import Workspace

log = logging.getLogger("taxaloom")

Job = Callable[..., DataFrame]

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_REFUSED = 3
EXIT_INVALID = 4

# argparse settings for each keyword-only job parameter.
OPTIONS = {
    "backup": {"help": "store that takes the dated archive (default: the main store)"},
    "checklist_file": {"help": "CSV file to use instead of the table checklist"},
    "date_suffix": {
        "help": "release date as YYYYMMDD (default: today)",
        "default": f"{date.today():%Y%m%d}",
    },
    "dry_run": {"help": "only validate the batches", "action": "store_true"},
    "dump": {"help": "CSV file or folder with the whole list"},
    "edited_table": {"help": "table to hold against the live list"},
    "edits_file": {
        "help": "CSV or JSON batch to use instead of the table edit_requests"
    },
    "files_per_batch": {"help": "most files to take in one micro-batch", "type": int},
    "global_file": {"help": "CSV file to use instead of the table global_list"},
    "harvest_file": {"help": "CSV download to use instead of the table atlas_records"},
    "held_species": {
        "help": "species numbers that stay in place",
        "type": int,
        "nargs": "*",
    },
    "id_column": {"help": "column that holds the id on both sides"},
    "linked_only": {
        "help": "flag only taxa that something still links to the live list",
        "action": "store_true",
    },
    "more_to_come": {
        "help": "keep the latest batch waiting for its rest",
        "action": "store_true",
    },
    "out": {
        "help": "new folder for the exported files (default: a new folder in the store)"
    },
    "package": {"help": "folder of a published package"},
    "poll_seconds": {
        "help": "keep running, and look for new files this often",
        "type": int,
    },
    "review_files": {
        "help": "semicolon files to use instead of the table class_reviews"
    },
    "sheet_file": {"help": "CSV file to use instead of the table edited_sheet"},
    "start": {"help": "first position that moves", "type": int},
    "step": {"help": "how far rows move", "type": int},
    "strict": {
        "help": "change nothing if anything is refused or breaks a rule",
        "action": "store_true",
    },
    "table": {"help": "table whose rows to return"},
    "top": {"help": "how many to list", "type": int},
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the public functions in `plans` and `streaming` that take (spark, source, store)."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:3] == [
                    "spark",
                    "source",
                    "store",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def show(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    table: str = "checklist",
) -> DataFrame:
    """List the contents of a store and return the current version of one table."""
    workspace = Workspace(spark, source, store)
    log.info("stored tables: %s", ", ".join(workspace.stored_tables) or "none")
    for name, value in (workspace.exports | workspace.reports).items():
        log.info("%s: %s", name, value)
    return workspace.table(table)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="taxaloom", description="Curate a versioned taxonomic checklist on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in {"show": show, **discover_jobs()}.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--source",
            required=True,
            help="folder of <table>.parquet, which is only read",
        )
        command.add_argument(
            "--store", help="folder that keeps what jobs write (default: a trial run)"
        )
        command.add_argument(
            "--result",
            help="new folder for the returned rows as Parquet (default: show some)",
        )
        for option in inspect.signature(job).parameters.values():
            if option.kind is option.KEYWORD_ONLY:
                base_kwargs = (
                    {"required": True}
                    if option.default is option.empty
                    else {"default": option.default}
                )
                command.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    **(base_kwargs | OPTIONS[option.name]),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Returns 0 on success, 1 on failure, 3 on a rejected write, and 4 if a table fails validation."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    is_validation_job = job is replacement_validate
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with scratch_scope(spark):
            result = job(spark, **args)
            if result_dir:
                result.write.parquet(result_dir)
            else:
                result.show(40, truncate=40)
            return (
                EXIT_INVALID
                if is_validation_job and not result.first().columns_ok
                else EXIT_OK
            )
    except Refused as error:
        log.error("%s refused: %s", job.__name__, error)
        return EXIT_REFUSED
    except (CurationError, PySparkException, Py4JJavaError) as error:
        log.error("%s failed: %s", job.__name__, error)
        return (
            EXIT_INVALID
            if is_validation_job and isinstance(error, MissingInput)
            else EXIT_FAILED
        )
