"""Generate small test tables made up mostly of edge cases. All people, texts and model responses are synthetic.

Keys, timestamps and texts are sampled from small pools, so ties, duplicates and boundary values are
common. Documents are deliberately corrupted, and keys are skewed: one person, company and hotel
account for a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2026, 1, 31, 23, 0, tzinfo=UTC)
TABLES = (
    "incoming_leads researched_leads scored_leads hotel_requests model_calls crm_activities company_profiles "
    "person_profiles company_pages social_posts hotels hotel_reviews"
).split()

_EDGE_CASE_VALUES = [
    None,
    True,
    0,
    80,
    80.0,
    1e22,
    -3.5,
    10**22,
    "",
    " ",
    "text",
    [],
    ["a", 1, None],
    {},
    {"to": "x"},
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "null",
    "7",
    "true",
    "404: gone",
    '"text" more',
    "[1]",
    "{}",
    "{bad",
    "failed",
    "{'a': 1}",
]
_PHRASES = [
    "Zoë Ñ",
    "100% {x} %s \\",
    "line\nbreak\ttab",
    "日本 😀",
    "",
    "  ",
    "İSTANBUL",
    "del\x7f",
    "Form: {}",
    "null",
]
_AMENITIES = [
    "Spa",
    " spa ",
    "POOL",
    "Rooftop Bar",
    "rooftop-bar",
    "Gym",
    "Café",
    "24/7",
    "",
    "a very long wish",
]
_REVIEWS = [
    "A spacious room.",
    "The SPA and the spa!",
    "rooftop  bar, pool",
    "bar rooftop",
    "café",
    "駅",
    " ",
    "a|b",
    "x" * 996,
    "y" * 2001,
]
_COMPANY_NAMES = [
    "Acme Inc",
    "ACME, Ltd.",
    "acmee",
    "acm",
    "bcme",
    "Inc",
    "a",
    "ab",
    "incinc",
    "Zinc",
    "acem",
    "k" * 70 + "x",
    "k" * 70,
]
_NEXT_STEPS = [
    "Actively Engage",
    "Nurture",
    "Actively Engage",
    "Nurture",
    "Disqualify",
    "nurture",
    "Nurture ",
    "Nur\u200bture",
]
_ACTIVITY_TYPES = (
    ["email_sent"] * 4
    + ["email_replied"] * 3
    + ["deal_won", "deal_lost", "web_visit", "unsubscribe", "meeting"]
)
# A request with no hotel ID must not match these rows.
_HOTEL_WITH_EMPTY_ID = {"hotel_id": "", "hotel_name": "Nameless", "amenities": ["Spa"]}
_REVIEW_WITH_EMPTY_ID = {
    "review_id": 5000,
    "hotel_id": "",
    "rating": 3,
    "review_text": "Of no hotel.",
}


def write_tables(
    output_dir: Path, schema_dir: Path, tables: dict[str, list[dict]]
) -> Path:
    """Write every table as Parquet using the schemas in ``schema_dir``. Omitted tables are written empty."""
    for name in TABLES:
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


class EdgeCaseTableGenerator(random.Random):
    def build(self) -> dict[str, list[dict]]:
        return {
            "incoming_leads": self.topic(
                lambda: {
                    "lead_data": self.form(),
                    "a.b": 1,
                    "a": {"b": 2, "": {"deep": 1}},
                }
            ),
            "researched_leads": self.topic(
                lambda: {"lead_data": self.form(), "context": self.choice(_PHRASES)}
            ),
            "scored_leads": self.topic(
                lambda: {
                    "lead_data": self.form(),
                    "lead_evaluation": self.evaluation(),
                },
                500,
            ),
            "hotel_requests": self.topic(lambda: {"context": self.hotel_request()}),
            "model_calls": self.with_copies(
                [self.call(call_id) for call_id in range(900)]
            ),
            "crm_activities": self.with_copies(
                [
                    row
                    for activity_id in range(400)
                    for row in self.revisions(activity_id)
                ]
                + self.contact_chain(60)
            ),
            "company_profiles": [
                self.company(profile_id) for profile_id in self.sample(range(500), 150)
            ],
            "person_profiles": [
                self.person(profile_id) for profile_id in self.sample(range(500), 60)
            ],
            "company_pages": [self.page(page_id) for page_id in range(80)]
            + self.redirect_chain(40),
            "social_posts": self.with_copies(
                [self.post(post_id) for post_id in range(150)]
            ),
            "hotels": [self.hotel(index) for index in range(30)]
            + [_HOTEL_WITH_EMPTY_ID],
            "hotel_reviews": self.with_copies(
                [self.review(i) for i in self.sample(range(-500, 5000), 1000)]
            )
            + [_REVIEW_WITH_EMPTY_ID],
        }

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def skewed(self, num_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(num_keys)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def time(self) -> datetime:
        days = self.choice([0, 0, 0, 1, 7, 14, 20, 28, 29, 45])
        return START + timedelta(
            days=days,
            minutes=10 * self.randrange(14),
            microseconds=self.choice([0, 0, 0, 1, -1, 1500]),
        )

    def fetch_time(self) -> datetime:
        return self.time() - timedelta(days=self.choice([0, 180, 180]))

    def spelled(self, text: str) -> str:
        return self.choice([text, text, text.upper(), f" {text} "])

    def email(self) -> str:
        if self.random() < 0.08:
            return self.choice(
                [
                    "",
                    " ",
                    "nobody",
                    "a@b@c1.example",
                    "a@",
                    "é@c2.example",
                    "a b@c.d",
                    "a@.x",
                    "a@..x",
                    "a@b.\n",
                ]
            )
        return self.spelled(f"p{(index := self.skewed(40))}@c{index}.example")

    def url(self) -> str:
        if self.random() < 0.08:
            return self.choice(
                [
                    "",
                    "https://",
                    "www.",
                    "http://www.www.c1.example",
                    "ftp://c1.example",
                    "/path",
                ]
            )
        template = self.choice(
            ["{}", "https://{}/", "http://www.{}:80/a?b#c", "www.{}?q"]
        )
        return self.spelled(template.format(f"c{self.skewed(60)}.example"))

    def hotel_id(self) -> str:
        return self.choice(["H{}"] * 12 + ["h{}"]).format(self.skewed(34))

    def some(self, items: list, max_count: int) -> list:
        return self.choices(items, k=self.randrange(max_count + 1))

    def damaged(self, value, rate: float = 0.04):
        """Recursively corrupt a value by randomly dropping keys or substituting edge-case values of any type."""
        if self.random() < rate:
            return self.choice(_EDGE_CASE_VALUES)
        if isinstance(value, dict):
            return {
                key: self.damaged(item, rate)
                for key, item in value.items()
                if self.random() > rate
            }
        return (
            [self.damaged(item, rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def as_text(self, value) -> str | None:
        text = json.dumps(
            self.damaged(value),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        if self.random() < 0.8:
            return text
        with_duplicate_keys = text.replace(
            "{", '{"lead_data": 1, "context": [], "to": 2, "email": 3, ', 1
        )
        variants = [
            text[: len(text) // 2],
            f"{text} trailing",
            f"```json\n{text}\n```",
            f"\ufeff {text}",
            f"[{text}]",
            with_duplicate_keys,
        ]
        return self.choice(self.choice([variants, _EDGE_CASE_TEXTS]))

    def topic(self, make_document, num_rows: int = 300) -> list[dict]:
        payloads = list(_EDGE_CASE_TEXTS)
        while len(payloads) < num_rows:
            payloads.append(
                self.choice(payloads)
                if self.random() < 0.1
                else self.as_text(make_document())
            )
        self.shuffle(payloads)
        rows = [
            {"message_id": index - 20, "produced_at": self.time(), "raw_data": payload}
            for index, payload in enumerate(payloads)
        ]
        return self.sample(rows, len(rows))

    def form(self) -> dict:
        return {
            "name": self.choice(_PHRASES),
            "email": self.email(),
            "company_name": self.choice(_COMPANY_NAMES),
            "lead_source": self.spelled(self.choice(["Demo", "Webinar", "", "all"])),
            "job_title": self.choice(["Founder", "Intern", " "]),
            "company_website": self.url(),
            "project_description": " ".join(
                self.some(
                    [*_PHRASES, "move our tables", "faster reports", "lower costs"], 12
                )
            ),
        }

    def score(self):
        return self.choice(
            [str(self.randrange(101))] * 8
            + [self.randrange(101), "100", "007", "101", "0100", "80\n", " 8", -1, "٣"]
        )

    def evaluation(self) -> dict:
        return {
            "score": self.score(),
            "next_step": self.choice(_NEXT_STEPS),
            "talking_points": self.some(_PHRASES, 5),
        }

    def hotel_request(self) -> str:
        timestamps = [
            "2026-01-31 23:59:59.000",
            "2026-02-30 10:00:00.000",
            "2026-01-31 24:00:00.000",
            "2026-01-31 10:00:00",
            "0000-01-01 00:00:00.000",
        ]
        fields = {
            "Customer Email": self.email(),
            "Hotel ID": self.hotel_id(),
            "Activity Time": self.choice(timestamps),
            "Hotel Name": self.choice(_PHRASES),
            "City": "Northport",
            "Similar Hotels": "One, Two",
            "Preferred Amenities": ",".join(self.some(_AMENITIES, 4)),
        }
        segments = [
            f"{name}: | {value} | "
            for name, value in fields.items()
            if self.random() > 0.08
        ]
        reviews = self.choice(["||| ", "||||", " ||| |||"]).join(
            self.some(_REVIEWS[:8], 5)
        )
        return "".join(self.sample(segments, len(segments))) + f"Reviews: | {reviews}"

    def report(self) -> dict:
        offer = {
            "enhancement": "Upgrade",
            "details": self.choice(_PHRASES),
            "justification": "Loyal",
        }
        return {
            **dict.fromkeys(("guest_id", "hotel_id", "hotel_name", "location"), "x"),
            "hotel_and_guest_research_report": {
                "guest_preference_alignment": {
                    "room_match_score": self.score(),
                    "amenities_match_score": self.score(),
                },
                "room_and_view_recommendation": {"recommended_room_type": "Loft"},
                "amenities_and_services_match": {
                    key: self.some(_AMENITIES, 3)
                    for key in ("matching_amenities", "unavailable_amenities")
                },
                "guest_experience_insights": {"potential_gaps": self.some([{}], 2)},
                "personalized_stay_enhancements": self.some([offer], 2),
            },
        }

    def tool_call(self) -> dict | None:
        lead_args = {
            "email": self.email(),
            "company_website": self.url(),
            "company_name": "",
            "job_title": "",
            "name": "",
        }
        name, arguments = self.choice(
            [
                ("get_crm", lead_args),
                ("get_profile", lead_args),
                ("get_posts", {"email": self.email(), "job_title": "", "name": ""}),
                ("get_posts", lead_args),
                ("get_website", {"url": self.url()}),
                ("get_reviews", {"hotel_id": self.hotel_id()}),
                ("get_amenities", {"hotel_id": self.spelled(self.hotel_id())}),
                ("GET_CRM", lead_args),
            ]
        )
        return self.maybe(
            {
                "id": self.maybe(f"t{self.randrange(3)}"),
                "name": self.maybe(name),
                "arguments": self.as_text(arguments),
            }
        )

    def call(self, call_id: int) -> dict:
        agent = self.choice(
            ["research", "scoring", "outreach", "nurture", "hotel", "hotel", "retired"]
        )
        emails = [
            {"to": self.email(), "subject": "Hi", "body": self.choice(_PHRASES)}
            for _ in range(self.choice([1, 3, 3, 3]))
        ]
        response = {
            "scoring": self.evaluation(),
            "nurture": {"emails": emails},
            "hotel": self.report(),
        }.get(agent, emails[0])
        choices = [
            self.maybe(
                {
                    "content": self.as_text(response),
                    "finish_reason": self.choice(["stop", "length", None]),
                    "tool_calls": self.maybe(
                        [self.tool_call() for _ in range(self.randrange(4))]
                    ),
                }
            )
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2, 3]))
        ]
        return {
            "call_id": call_id,
            "agent": agent,
            "message_id": self.skewed(330) - 20,
            "call_round": self.choice([1, 2]),
            "model_name": self.maybe(self.choice(["large", ""])),
            "started_at": self.time(),
            "latency_ms": self.maybe(
                self.choice(
                    [
                        0,
                        -5,
                        1,
                        30_000,
                        30_001,
                        600_000,
                        600_000,
                        3_600_000,
                        200_000_000,
                        2**31 - 1,
                    ]
                )
            ),
            "http_status": self.maybe(self.choice([200] * 8 + [429, 500])),
            "prompt_tokens": self.maybe(self.choice([10, 2**31 - 1])),
            "completion_tokens": self.maybe(self.choice([5, 2047, 2048])),
            "choices": self.maybe(choices),
        }

    def revisions(self, activity_id: int) -> list[dict]:
        return [
            {
                "activity_id": activity_id,
                "revision": revision,
                "is_deleted": self.random() < 0.15,
                "synced_at": self.time(),
                "contact_id": self.maybe(self.randrange(2000)),
                "email": self.maybe(self.email()),
                "company_domain": self.maybe(self.url()),
                "activity_type": self.maybe(self.choice(_ACTIVITY_TYPES)),
                "campaign_type": self.maybe(self.choice(["Nurture", "nurture"])),
                "occurred_at": self.maybe(self.time()),
                "amount": self.maybe(
                    self.choice([Decimal("9999999999.99"), Decimal("-0.01")])
                ),
                "note": self.maybe(self.choice(_PHRASES)),
            }
            for revision in range(
                1, 60 if activity_id == 0 else self.choice([2, 2, 3, 5])
            )
        ]

    def contact_chain(self, length: int) -> list[dict]:
        emails = [
            f"link{index}@chain.example"
            for index in self.sample(range(length + 1), length + 1)
        ]
        base_row = {"revision": 1, "is_deleted": False, "synced_at": START}
        return [
            {
                **base_row,
                "activity_id": 1000 + 2 * i + offset,
                "contact_id": 5000 + i,
                "email": emails[i + offset],
            }
            for i in range(length)
            for offset in (0, 1)
        ]

    def company(self, profile_id: int) -> dict:
        tech_stack = [
            self.maybe(self.spelled(f"t{i}"))
            for i in self.sample(range(self.choice([4, 4, 8, 24])), 3)
        ]
        return {
            "profile_id": profile_id,
            "company_domain": self.maybe(self.url()),
            "fetched_at": self.fetch_time(),
            "company_name": self.maybe(self.choice(_COMPANY_NAMES)),
            "industry": self.maybe(self.choice(["Retail"] * 5 + ["Café"])),
            "employee_count": self.maybe(self.choice([10] * 6 + [0, -1, 5000])),
            "headquarters": self.maybe({"country": self.maybe("Norland")}),
            "technologies_used": self.maybe(
                self.choice(
                    [
                        tech_stack,
                        ["t1", "T0"],
                        [],
                        [f"t{i}" for i in self.sample(range(20), 14)],
                    ]
                )
            ),
            "funding_info": self.maybe(
                {"last_round": self.maybe("Seed"), "investors": [None]}
            ),
            "hiring_trends": self.maybe({"open_positions": self.maybe(3)}),
        }

    def person(self, profile_id: int) -> dict:
        return {
            "profile_id": profile_id,
            "work_email": self.maybe(self.email()),
            "fetched_at": self.fetch_time(),
            "job_title": self.maybe(self.choice(_PHRASES)),
            "work_location": self.maybe({"city": self.maybe("Northport")}),
            "employment_history": [None, {"company": "Acme"}],
        }

    def page(self, page_id: int) -> dict:
        return {
            "page_id": page_id,
            "url": self.url(),
            "fetched_at": self.fetch_time(),
            "http_status": self.maybe(self.choice([200, 200, 301, 302, 404])),
            "redirect_url": self.maybe(self.url()),
            "page_text": self.maybe(self.choice(_PHRASES)),
        }

    def redirect_chain(self, length: int) -> list[dict]:
        redirects = [(f"hop{index}", f"hop{index + 1}") for index in range(length)] + [
            (f"hop{length}", None)
        ]
        redirects += [
            ("self", "self"),
            ("into", "ring0"),
            ("ring0", "ring1"),
            ("ring1", "ring2"),
            ("ring2", "ring0"),
        ]
        return [
            {
                "page_id": 1000 + index,
                "url": source,
                "fetched_at": START,
                "http_status": 301 if target else 200,
                "redirect_url": target,
            }
            for index, (source, target) in enumerate(redirects)
        ]

    def post(self, post_id: int) -> dict:
        return {
            "post_id": post_id,
            "author_email": self.maybe(self.email()),
            "posted_at": self.maybe(self.time()),
            "post_text": self.maybe(self.choice(_PHRASES)),
        }

    def hotel(self, index: int) -> dict:
        amenities = self.choice(
            [["Spa"], [self.maybe(amenity) for amenity in self.some(_AMENITIES, 5)]]
        )
        place = {
            "city": self.maybe(self.choice(["Northport"] * 4 + ["northport"])),
            "country": self.maybe("Norland"),
        }
        return {
            "hotel_id": f"H{index}",
            "hotel_name": "Inn",
            "amenities": self.maybe(amenities),
            **place,
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "hotel_id": self.maybe(self.hotel_id()),
            "reviewed_at": self.maybe(self.time()),
            "rating": self.maybe(self.randrange(7)),
            "review_text": self.maybe(self.choice(_REVIEWS)),
        }
