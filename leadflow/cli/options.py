"""Shared CLI options and helpers that resolve them to triggers, models and topics."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from leadflow.models.base import Model
from leadflow.models.hosted import API_KEY_ENV_VAR, hosted_model
from leadflow.sources.broker import BrokerTopic, read_properties
from leadflow.sources.topics import Topic
from leadflow.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
)


def add_table_options(command: ArgumentParser) -> None:
    command.add_argument("--tables", required=True, help="folder of the input tables")


def add_trigger_options(command: ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group()
    group.add_argument(
        "--once", action="store_true", help="work off what is waiting and stop"
    )
    group.add_argument(
        "--every",
        default=PROCESSING_TIME_TRIGGER["processingTime"],
        help="time between batches; default: %(default)s",
    )


def resolve_trigger(options: Namespace) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if options.once else {"processingTime": options.every}


def add_model_options(command: ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group()
    group.add_argument(
        "--hosted",
        nargs=2,
        metavar=("URL", "MODEL_ID"),
        help="a chat-completions service",
    )
    group.add_argument(
        "--model",
        metavar="MODULE:NAME",
        help="a Model, or a function from a job's name to a Model",
    )
    group.add_argument(
        "--stand-in", action="store_true", help="dry run with deterministic replies"
    )
    command.add_argument(
        "--key-variable",
        default=API_KEY_ENV_VAR,
        help="where the executors find the service's key",
    )
    command.add_argument(
        "--max-tasks",
        type=int,
        help="the most tasks that may call the service in one step",
    )


def resolve_model(options: Namespace, job_name: str) -> Model | None:
    """Return the job's model from ``--hosted`` or ``--model``, or None if neither is set."""
    if options.hosted:
        url, model_id = options.hosted
        return hosted_model(
            model_id, url, options.key_variable, max_tasks=options.max_tasks
        )
    if options.model:
        model_or_factory = pkgutil.resolve_name(options.model)
        return (
            model_or_factory
            if isinstance(model_or_factory, Model)
            else model_or_factory(job_name)
        )
    return None


def build_broker_topic(
    spark: SparkSession, options: Namespace, name: str, start: str
) -> Topic:
    producer_properties = (
        read_properties(options.producer_properties)
        if options.producer_properties
        else None
    )
    return BrokerTopic(
        spark,
        name,
        read_properties(options.broker),
        start,
        producer_properties=producer_properties,
    )
