"""Agent that reports how well a hotel matches the guest who viewed it."""

from __future__ import annotations

from leadflow.agents.prompts import HOTEL_INSIGHTS_PROMPT, PromptTemplate
from leadflow.agents.spec import Agent, OnError
from leadflow.functions.text import clean, fill_template
from leadflow.models.base import Model
from leadflow.operators.tools import Toolbox

REQUESTS_TOPIC = "hotel_insights_input"
REPORTS_TOPIC = "hotel_insights_output"


def build_hotel_agent(
    model: Model,
    tools: Toolbox,
    prompt_template: PromptTemplate = HOTEL_INSIGHTS_PROMPT,
) -> Agent:
    """Build an agent that sends each request to the model as cleaned, unparsed text and publishes the raw reply."""
    return Agent(
        name="hotel",
        system=prompt_template.system,
        model=model,
        source=REQUESTS_TOPIC,
        handoffs=[REPORTS_TOPIC],
        prompt=fill_template(prompt_template.template, clean("raw_data")),
        tools=tools,
        on_error=OnError.CAUSE,
    )
