"""Run agents as streaming queries between their input and output topics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.agents.spec import Agent
from leadflow.operators.inference import CALLS_TYPE
from leadflow.sources.call_log import CallLog
from leadflow.sources.outputs import AppendTable
from leadflow.sources.tables import MESSAGE_SCHEMA
from leadflow.sources.topics import HEADER_SCHEMA, Topic
from leadflow.statuses import ERROR
from leadflow.storage import Location, OwnedFolder
from leadflow.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
    await_queries,
)


class AgentRunner:
    """Runs one streaming query per agent, storing its offsets and tool tables under ``checkpoints``.

    Agent definitions are validated before any query starts. If ``echo`` is set, the executors print every
    message an agent receives. If ``call_log`` is given, every model call is appended to it.
    """

    def __init__(
        self,
        agents: Sequence[Agent],
        topics: Mapping[str, Topic],
        checkpoints: Location,
        echo: bool = False,
        call_log: CallLog | None = None,
    ):
        duplicate_names = sorted(
            name
            for name, count in Counter(agent.name for agent in agents).items()
            if count > 1
        )
        if duplicate_names:
            raise ValueError(
                f"agents declared more than once: {', '.join(duplicate_names)}"
            )
        missing_topics = sorted(get_topic_names(agents) - topics.keys())
        if missing_topics:
            raise ValueError(f"topics not declared: {', '.join(missing_topics)}")
        self._agents = list(agents)
        self._topics = topics
        self._checkpoints = checkpoints
        self._echo = echo
        self._call_log = call_log
        self._in_outbox: dict[Agent, OwnedFolder] = {}
        for agent in agents:
            if agent.tools:
                agent.tools.keep_in(checkpoints / agent.name / "tools")

    def start(self, trigger: Trigger = PROCESSING_TIME_TRIGGER) -> list[StreamingQuery]:
        """Start all agents concurrently."""
        return self._start_all(self._agents, trigger)

    def catch_up(self) -> None:
        """Process the message backlog and stop. Each agent runs after its upstream agents."""
        sorter = TopologicalSorter(
            {
                agent: [
                    upstream
                    for upstream in self._agents
                    if agent.source in upstream.outputs
                ]
                for agent in self._agents
            }
        )
        sorter.prepare()
        while sorter.is_active():
            ready_agents = sorter.get_ready()
            await_queries(self._start_all(ready_agents, AVAILABLE_NOW_TRIGGER))
            for agent in ready_agents:
                self._empty_outbox(agent)
            sorter.done(*ready_agents)

    def _start_all(
        self, agents: Iterable[Agent], trigger: Trigger
    ) -> list[StreamingQuery]:
        queries = []
        try:
            queries.extend(self._start(agent, trigger) for agent in agents)
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def _start(self, agent: Agent, trigger: Trigger) -> StreamingQuery:
        checkpoint = self._checkpoints / agent.name
        messages = self._topics[agent.source].stream(checkpoint, agent.batch_size)
        return start_stream(
            messages, partial(self._hand_off, agent), checkpoint, trigger
        )

    def _hand_off(self, agent: Agent, batch_df: DataFrame, batch_name: str) -> None:
        if self._echo:
            batch_df.select("raw_data").foreach(
                lambda message: print(message.raw_data, flush=True)
            )
        delivery_id = f"{agent.name}-{batch_name}"
        if len(agent.outputs) == 1 and not self._call_log:
            results = agent.process(batch_df)
        else:
            results = self._through_outbox(agent, batch_df, delivery_id)
        if self._call_log:
            self._call_log.append(results, agent.model.model_id, delivery_id)
        results = results.drop("calls")
        if agent.dead_letters:
            is_error = F.col("status") == ERROR
            self._topics[agent.dead_letters].publish(
                results.where(is_error), delivery_id
            )
            results = results.where(~is_error)
        for topic_name in agent.handoffs:
            self._topics[topic_name].publish(results, delivery_id)

    def _through_outbox(
        self, agent: Agent, batch_df: DataFrame, delivery_id: str
    ) -> DataFrame:
        """Persist the results to an outbox before fanning out to multiple sinks.

        This ensures one inference per message, even if the job stops between writes to two topics. A
        repeated model call could return a different response and leave the topics inconsistent.
        """
        schema = f"{MESSAGE_SCHEMA}, {HEADER_SCHEMA}, calls {CALLS_TYPE}"
        outbox = AppendTable(self._checkpoints / agent.name / "outbox", schema)
        if not outbox.folder_of(delivery_id).exists():
            self._empty_outbox(agent)
            self._in_outbox[agent] = outbox.add_new(
                agent.process(batch_df, logged=bool(self._call_log)), delivery_id
            )
        return outbox.read(delivery_id).drop("delivery")

    def _empty_outbox(self, agent: Agent) -> None:
        """Delete the results this runner last stored, once their batch is committed and cannot be retried."""
        if agent in self._in_outbox:
            self._in_outbox.pop(agent).discard()


def get_topic_names(agents: Iterable[Agent]) -> set[str]:
    return {name for agent in agents for name in (agent.source, *agent.outputs)}
