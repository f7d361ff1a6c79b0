"""Command-line interface to list the built-in jobs or run one on a landing folder."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from twinframe import plans
from twinframe.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find public functions that take `data_dir` in `modules` (default: `twinframe.plans.*`)."""
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules or map(import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None, known: Jobs | None = None) -> None:
    """Run the CLI with the `known` jobs, defaulting to all discovered jobs."""
    known = known or discover_jobs()
    parser = argparse.ArgumentParser(prog="twinframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job and its parameters")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=known, metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    run_parser.add_argument(
        "parameters", nargs="*", type=_parameter, metavar="NAME=VALUE"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in known.items():
            parameters = list(inspect.signature(job).parameters)[2:]
            print(name, *(f"[{parameter}=...]" for parameter in parameters))
            print(f"    {inspect.getdoc(job).splitlines()[0]}")
        return

    job, parameters = known[args.job], dict(args.parameters)
    try:
        inspect.signature(job).bind(None, args.data_dir, **parameters)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result = job(build_session(), args.data_dir, **parameters)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=48)


def _parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
