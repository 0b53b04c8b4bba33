"""Default system prompts and prompt templates. Every agent accepts overrides as arguments.

Templates use positional ``%s`` placeholders. Values from a lead message are inserted as JSON on
their own line, so user input cannot pose as an instruction line (prompt injection).
"""

from __future__ import annotations

from dataclasses import dataclass

FORM_LABEL = "Form: "
RESEARCH_LABEL = "Research: "
EVALUATION_LABEL = "Evaluation: "

DEFAULT_PRODUCT = "a managed data platform for analytics teams"


@dataclass(frozen=True)
class PromptTemplate:
    """An agent's system prompt and per-message prompt template."""

    system: str
    template: str


# Placeholders: product, form.
RESEARCH_PROMPT = PromptTemplate(
    "You prepare short, factual briefings on inbound leads for a sales team.",
    "We sell %s.\n"
    "Brief us on this lead: their industry, their company, where the product could help, and how\n"
    "promising they look. Check the CRM and the profiles first. Say so if the form tells too little.\n"
    f"{FORM_LABEL}%s",
)

# Placeholders: product, form, research.
SCORING_PROMPT = PromptTemplate(
    "You judge soberly how likely a lead is to buy, and you answer in JSON only.",
    "We sell %s.\n"
    'Answer with one object: "score" (0 to 100, as text), "next_step" ("Actively Engage", "Nurture"\n'
    'or "Disqualify") and "talking_points" (a list of three or more, specific to this lead).\n'
    f"{FORM_LABEL}%s\n"
    f"{RESEARCH_LABEL}%s",
)

# Placeholders: product, form, evaluation.
OUTREACH_PROMPT = PromptTemplate(
    "You write brief, personal first emails to promising leads, and you answer in JSON only.",
    "We sell %s.\n"
    "Look this lead up, then write one email that speaks to their situation and proposes a call.\n"
    'Answer with one object of "to", "subject" and "body".\n'
    f"{FORM_LABEL}%s\n"
    f"{EVALUATION_LABEL}%s",
)

# Placeholders: product, form, evaluation.
NURTURE_PROMPT = PromptTemplate(
    "You write email sequences for leads who are not ready to buy, and you answer in JSON only.",
    "We sell %s.\n"
    "Look this lead up, then write three emails, each of use by itself and a step closer to a call.\n"
    'Answer with one object whose "emails" lists three objects of "to", "subject" and "body".\n'
    f"{FORM_LABEL}%s\n"
    f"{EVALUATION_LABEL}%s",
)

# Placeholder: request.
HOTEL_INSIGHTS_PROMPT = PromptTemplate(
    "You tell a hotel's staff how well their hotel suits a guest, and you answer in JSON only.",
    "Look up the reviews and amenities of the hotel that this guest viewed. Answer with one object of\n"
    "guest_id, hotel_id, hotel_name, location and hotel_and_guest_research_report, which holds:\n"
    "- guest_preference_alignment: room_match_score, amenities_match_score (0 to 100, as text), overall_alignment\n"
    "- room_and_view_recommendation: recommended_room_type, reason_for_recommendation,\n"
    "  available_views, bed_configuration\n"
    "- amenities_and_services_match: lists matching_amenities, unavailable_amenities, recommended_alternatives\n"
    "- guest_experience_insights: potential_gaps (list of issue, suggestion) and guest_sentiment_analysis\n"
    "  (recent_reviews_match_guest_preferences, notable_review_highlights, areas_for_improvement)\n"
    "- personalized_stay_enhancements: list of enhancement, details, justification\n"
    "Request: %s",
)
