"""CLI commands for listing and running queries."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from leadflow.cli.options import add_model_options, add_table_options, resolve_model
from leadflow.queries import queries


def list_queries() -> None:
    """List the queries."""
    for name, query in queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _add_query_args(command: ArgumentParser) -> None:
    command.add_argument(
        "name", choices=queries(), metavar="NAME", help="see the command 'list'"
    )
    add_table_options(command)
    command.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing some of it",
    )
    command.add_argument(
        "--output",
        help="folder for what the job itself writes, such as a quarantine or a cache",
    )
    add_model_options(command)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run one query over the tables."""
    query = queries()[options.name]
    parameters = inspect.signature(query).parameters
    kwargs = {
        "output_dir": options.output,
        "model": resolve_model(options, options.name),
    }
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    if unsupported_args := sorted(kwargs.keys() - parameters.keys()):
        raise SystemExit(f"{options.name} takes no {' and no '.join(unsupported_args)}")
    if "model" in kwargs and not kwargs["model"].system:
        kwargs["model"] = replace(
            kwargs["model"], system=parameters["model"].default.system
        )

    result_df = query(spark, options.tables, **kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


COMMANDS = {"query": (_add_query_args, _run_query)}
