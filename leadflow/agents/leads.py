"""The four agents that process a lead from form submission to email campaign.

    incoming_leads -> research -> lead_ingestion_output -> scoring -> lead_scoring_output
    lead_scoring_output -> outreach or nurture -> email_campaigns

By default, a message that cannot be processed is forwarded unchanged.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.agents import prompts
from leadflow.agents.prompts import DEFAULT_PRODUCT, PromptTemplate
from leadflow.agents.spec import Agent, OnError
from leadflow.agents.tools import DECLARED_TOOLS
from leadflow.functions.documents import (
    get_variant,
    is_string,
    build_json_object,
    to_json_string,
    set_string_field,
)
from leadflow.functions.leads import (
    ENGAGE,
    NURTURE,
    campaign_skip_reason,
    lead_email,
    next_step,
    research_skip_reason,
    scoring_skip_reason,
)
from leadflow.functions.text import fill_template
from leadflow.models.base import SCORING_TIMEOUT_SECONDS, LeadModels, Model
from leadflow.operators.tools import Toolbox

INCOMING_TOPIC = "incoming_leads"
RESEARCHED_TOPIC = "lead_ingestion_output"
SCORED_TOPIC = "lead_scoring_output"
CAMPAIGNS_TOPIC = "email_campaigns"

# The next_step value that routes a lead to each campaign agent.
ROUTES = {"outreach": ENGAGE, "nurture": NURTURE}


def _get_field_json(key: str) -> Column:
    return to_json_string(get_variant("doc", key))


def build_research_agent(
    model: Model,
    tools: Toolbox,
    product: str = DEFAULT_PRODUCT,
    wording: PromptTemplate = prompts.RESEARCH_PROMPT,
) -> Agent:
    """Build an agent that adds the model's research to each lead as ``context``, preserving all other fields."""
    return Agent(
        name="research",
        system=wording.system,
        model=model,
        source=INCOMING_TOPIC,
        handoffs=[RESEARCHED_TOPIC],
        reads_json=True,
        obstacle=research_skip_reason(),
        prompt=fill_template(
            wording.template, F.lit(product), _get_field_json("lead_data")
        ),
        tools=tools,
        repeat_prompt=True,
        payload=set_string_field("doc", "context", F.col("reply")),
        on_error=OnError.ORIGINAL,
    )


def build_scoring_agent(
    model: Model,
    product: str = DEFAULT_PRODUCT,
    wording: PromptTemplate = prompts.SCORING_PROMPT,
    timeout: float = SCORING_TIMEOUT_SECONDS,
) -> Agent:
    """Build an agent that publishes each researched lead with the model's evaluation, dropping the research.

    Each call times out after ``timeout`` seconds or the model's own timeout, whichever is shorter.
    """
    return Agent(
        name="scoring",
        system=wording.system,
        model=replace(model, timeout=min(model.timeout, timeout)),
        source=RESEARCHED_TOPIC,
        handoffs=[SCORED_TOPIC],
        reads_json=True,
        obstacle=scoring_skip_reason(),
        prompt=fill_template(
            wording.template,
            F.lit(product),
            _get_field_json("lead_data"),
            F.when(is_string("doc", "context"), _get_field_json("context")),
        ),
        replies_json=True,
        payload=build_scored_record(),
        on_error=OnError.ORIGINAL,
    )


def build_outreach_agent(
    model: Model,
    tools: Toolbox,
    product: str = DEFAULT_PRODUCT,
    wording: PromptTemplate = prompts.OUTREACH_PROMPT,
) -> Agent:
    """Build an agent that writes one personalized email for each lead marked for active engagement."""
    return _build_campaign_agent("outreach", model, tools, product, wording)


def build_nurture_agent(
    model: Model,
    tools: Toolbox,
    product: str = DEFAULT_PRODUCT,
    wording: PromptTemplate = prompts.NURTURE_PROMPT,
) -> Agent:
    """Build an agent that writes a three-email sequence for each lead marked for nurturing."""
    return _build_campaign_agent("nurture", model, tools, product, wording)


def _build_campaign_agent(
    name: str, model: Model, tools: Toolbox, product: str, wording: PromptTemplate
) -> Agent:
    return Agent(
        name=name,
        system=wording.system,
        model=model,
        source=SCORED_TOPIC,
        handoffs=[CAMPAIGNS_TOPIC],
        reads_json=True,
        takes=next_step() == ROUTES[name],
        obstacle=campaign_skip_reason(),
        prompt=fill_template(
            wording.template,
            F.lit(product),
            _get_field_json("lead_data"),
            _get_field_json("lead_evaluation"),
        ),
        tools=tools,
        repeat_prompt=True,
        replies_json=True,
        payload=build_campaign_record(name),
        on_error=OnError.ORIGINAL,
    )


def honouring_opt_outs(agent: Agent) -> Agent:
    """Return a copy of a campaign agent that filters out unsubscribed leads before calling the model.

    The filter uses the agent's own CRM tool, so a new opt-out takes effect only after that tool's next refresh.
    """

    def drop_unsubscribed(leads_df: DataFrame) -> DataFrame:
        has_opted_out = F.get_json_object("value", "$.unsubscribed").eqNullSafe("true")
        return (
            agent.tools.with_value(leads_df, "get_crm.history", lead_email())
            .where(~has_opted_out)
            .drop("value")
        )

    if agent.tools is None or "get_crm" not in agent.tools.tools:
        raise ValueError(f"agent {agent.name!r} has no CRM tool to find opt-outs in")
    return replace(agent, gate=drop_unsubscribed)


def build_scored_record() -> Column:
    """Build the scored lead JSON from the lead in ``doc`` and the model's ``answer``."""
    return build_json_object(
        lead_data=get_variant("doc", "lead_data"), lead_evaluation=F.col("answer")
    )


def build_campaign_record(agent: str) -> Column:
    """Build the campaign JSON with a flat email list. Outreach returns a single email; nurture returns a list."""
    emails = (
        F.array("answer") if agent == "outreach" else get_variant("answer", "emails")
    )
    return build_json_object(campaign_type=F.lit(ROUTES[agent]), emails=emails)


class LeadChain(NamedTuple):
    research: Agent
    scoring: Agent
    outreach: Agent
    nurture: Agent


def lead_chain(
    models: LeadModels, tools: Toolbox, product: str = DEFAULT_PRODUCT
) -> LeadChain:
    """Build all four agents, sharing the campaign tools' lookup tables."""
    return LeadChain(
        build_research_agent(
            models.research, tools.only(*DECLARED_TOOLS["research"]), product
        ),
        build_scoring_agent(models.scoring, product),
        build_outreach_agent(models.outreach, tools, product),
        build_nurture_agent(models.nurture, tools, product),
    )
