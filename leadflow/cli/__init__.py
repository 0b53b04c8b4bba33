"""Start the agents and jobs from the command line: ``python -m leadflow --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from leadflow.cli import agents, jobs, reports
from leadflow.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="leadflow", description="Model-driven lead and guest enrichment on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (add_arguments, handler) in (
        agents.COMMANDS | jobs.COMMANDS | reports.COMMANDS
    ).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_arguments(subparser)
    subparsers.add_parser("list", help=reports.list_queries.__doc__)

    options = parser.parse_args(arguments)
    if options.command == "list":
        reports.list_queries()
    else:
        options.run(build_session(f"leadflow {options.command}"), options)
