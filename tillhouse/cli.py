"""Command-line interface: `python -m tillhouse JOB --help`.

Each job's options are generated from its function signature. A parameter annotated with a source,
such as `orders: Orders`, takes the input paths, and its name prefixes the source's read options:
`--orders /data/orders --orders-file-format parquet`. Specify a user-defined function or writer as
`module:name`; on a cluster, submit that module with `--py-files`.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillhouse.commands import COMMANDS
from tillhouse.session import build_session
from tillhouse.sinks.files import save
from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.keyed_state import StateRule


class _KeyValueAction(argparse.Action):
    """Argparse action that collects KEY=VALUE arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE")
        existing = getattr(namespace, self.dest) or {}
        setattr(
            namespace,
            self.dest,
            existing | dict(value.split("=", 1) for value in values),
        )


def _get_user_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the Spark session."""
    parameters = inspect.signature(func).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _get_input_source(parameter: inspect.Parameter):
    return getattr(parameter.annotation, "__metadata__", [None])[0]


def _import_object(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name}: {error}") from error


def _get_cli_type(annotation: type) -> type:
    """Return the type to parse a CLI argument as. For a union, use the last non-None member."""
    if isinstance(annotation, UnionType):
        return [member for member in get_args(annotation) if member is not NoneType][-1]
    return annotation


def _add_option(
    parser: argparse.ArgumentParser, name: str, parameter: inspect.Parameter
) -> None:
    cli_type = _get_cli_type(parameter.annotation)
    import_kwargs = {"type": _import_object, "metavar": "MODULE:NAME"}
    option_kwargs = {
        bool: {"action": argparse.BooleanOptionalAction},
        Callable: import_kwargs,
        StateRule: import_kwargs,
        Sequence: {
            "nargs": "+",
            "type": _get_cli_type((get_args(cli_type) or [str])[0]),
        },
        Mapping: {"nargs": "+", "action": _KeyValueAction, "metavar": "KEY=VALUE"},
    }.get(get_origin(cli_type) or cli_type, {"type": cli_type})
    if parameter.default is parameter.empty:
        option_kwargs["required"] = True
    else:
        option_kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument("--" + name.replace("_", "-"), dest=name, **option_kwargs)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_user_parameters(job):
        if source := _get_input_source(parameter):
            paths_param, *read_params = _get_user_parameters(source.read)
            _add_option(parser, parameter.name, paths_param)
            for read_param in read_params:
                _add_option(parser, f"{parameter.name}_{read_param.name}", read_param)
        else:
            _add_option(parser, parameter.name, parameter)

    runtime_group = parser.add_argument_group("running")
    return_type = inspect.signature(job).return_annotation
    if return_type is StreamJob:
        runtime_group.add_argument(
            "--every", help="keep running with a batch every, say, '2 seconds'"
        )
        runtime_group.add_argument("--stop-after", type=float, metavar="SECONDS")
    if return_type in (DataFrame, StreamJob):
        runtime_group.add_argument(
            "--save", metavar="PATH", help="save the result instead of showing it"
        )
        runtime_group.add_argument("--save-format", default="parquet")
    runtime_group.add_argument(
        "--conf", nargs="+", action=_KeyValueAction, metavar="KEY=VALUE"
    )


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tillhouse", description=__doc__, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in commands.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=summary, description=docstring, formatter_class=raw_formatter
        )
        job_parser.set_defaults(job_function=job)
        _add_job_options(job_parser, job)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the job's inputs, run the job, and save or show the result."""
    job, arg_values = args.job_function, vars(args)
    job_kwargs = (
        {"spark": spark} if "spark" in inspect.signature(job).parameters else {}
    )
    for parameter in _get_user_parameters(job):
        name = parameter.name
        job_kwargs[name] = arg_values[name]
        if source := _get_input_source(parameter):
            _, *read_params = _get_user_parameters(source.read)
            read_kwargs = {
                read_param.name: arg_values[f"{name}_{read_param.name}"]
                for read_param in read_params
            }
            job_kwargs[name] = source.read(spark, arg_values[name], **read_kwargs)

    result = job(**job_kwargs)
    if isinstance(result, StreamJob):
        result = result.run(args.every, args.stop_after)
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif args.save:
        save(result, args.save, args.save_format, header=True)
    else:
        result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run_job(build_session(f"tillhouse {args.job}", args.conf), args)
