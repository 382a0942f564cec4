"""Small tables of edge cases that still conform to their schemas.

All data is synthetic, including the deliberately malformed JSON and numbers. It covers boundary values,
strings that need escaping, negative and very large IDs, orphaned foreign keys, misspelled stages and
tiers, and key skew (in each table, one key accounts for about a third of the rows).
"""

import json
import random
from datetime import timedelta

from dealflow.domain import STAGES, TIERS
from tests.support import parse_utc

NAMES = [
    "Alder",
    " alder ",
    "ALDER",
    "Birch  Ltd",
    "birch ltd",
    "Émile SA",
    "éMILE sa",
    "",
    " ",
    "n/a",
    " N/A",
    "O'Neil",
    'Say "hi", go',
    "two\nlines",
    "cr\r\nlf",
    "{industry} $1 \\1 %s",
    "\\N",
    "#1",
    "🙂" * 120,
    "a\tb",
]
INDUSTRIES = ["Freight", "Freight", "freight", "Freight ", "", "Énergie", "Gaming"]
HEADCOUNTS = [-3, 0, 1, 50, 51, 200, 201, 1000, 1001, 2**31 - 1]
SCORES = [
    "-5",
    "0",
    "49.99",
    "50",
    "60",
    "74.99",
    "75",
    "80",
    "80.01",
    "90",
    "100",
    "120.5",
]
PRICES = [
    "-100",
    "0",
    "6000",
    "9000.50",
    "18000",
    "24999.99",
    "25000",
    "33000",
    "38999.99",
    "39000",
    "75000",
    "105000",
    "149999.99",
    "150000",
    "9999999999.99",
]
WIN_PROBABILITIES = ["-0.1", "0", "0.05", "0.2", "0.4", "0.65", "0.851", "1", "1.5"]
TIMESTAMPS = [
    "2024-12-31T23:59:59.999999",
    "2025-01-01",
    "2025-03-31T23:30",
    "2025-04-01T00:30",
    "2025-10-26T01:30",
    "2026-03-24T12:00",
    "2026-03-31T23:59:59",
    "2026-04-01",
    "2026-06-29T18:00",
    "2026-07-01",
    "2026-07-02T03:00",
]
EMPLOYEE_RANGES = [
    None,
    "",
    " ",
    "+",
    "-20",
    "1-5",
    " 25 - 50",
    "100-500",
    "100-500",
    "1000+",
    "1000+",
    "007",
    "0-5",
    "2147483647",
    "2147483648",
    "1,000+",
    "５０",
    "12\n",
    "1+0",
]
EMAILS = [
    None,
    "",
    "a@x.example",
    " B@X.example ",
    "c@y.example",
    "d@freemail.example",
    "a@b@c",
    "e@",
    "plain",
]
MODEL_RESPONSES = [
    None,
    "",
    " \n",
    "```json\n```",
    "{}",
    "null",
    "87",
    '[{"icp_score": 80}]',
    '{"icp_score": 80} thanks',
    'Sure: {"icp_score": 80}',
    '{"icp_score": 80,}',
    "{'icp_score': 80}",
    '{"icp_score": NaN}',
    '{"icp_score": 80}{"icp_score": 10}',
    '{"ICP_SCORE": 80}',
    '{"icp_score": true}',
    '{"icp_score": [80]}',
    '{"icp_score": "+80"}',
    '{"icp_score": "8e1"}',
    '{"icp_score": " 80"}',
    '{"icp_score": 100.005}',
    '{"icp_score": -1}',
    '{"icp_score": 123456789012}',
    '{"a": {"icp_score": 80}}',
    '{"icp_score": 80, "bdr_snippet": "cut off\n}',
    '{"icp_score": 8e1, "bdr_snippet": 5}',
    '{"icp_score": "74.995", "bdr_snippet": "a ``` b \\"c\\" \\u20ac"}',
    '{"icp_score": -0.004}',
]
RAW_VALUES = {
    "employee_count": ["0", "-3", " +7 ", "12.5", "2147483648", "", "1e3", "٣", "5\n"],
    "icp_score": [
        "100.004",
        "100.005",
        "999.995",
        "1000",
        "-0.004",
        ".5",
        "5.",
        "NaN",
        " 74.995",
    ],
    "arr_value": [
        "-0.005",
        "-0.004",
        "9999999999.994",
        "9999999999.995",
        "12,500",
        "+1",
    ],
    "win_probability": ["1.0004", "1.0005", "10", "40%"],
    "expansion_signal_score": ["-1", "101", ""],
    "close_date": [
        "2026-02-30",
        "2024-02-29",
        "2026-03",
        " 2026-03-01 ",
        "",
        "2026-03-01T00:00:00Z",
    ],
    "created_at": [
        "2025-01-01T00:00:00",
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:00.1234567Z",
        "2025-01-01T00:00:00.5-05:30",
        " 2025-01-01T00:30:00+02:00 ",
        "2025-01-01 00:00:00Z",
    ],
    "company_name": ["x" * 121, "x" * 120 + " ", *NAMES],
    "industry": ["y" * 60, "y" * 61],
    "deal_stage": ["closed won", "Proposal ", "", "z" * 31],
    "contract_tier": ["Gold", "z" * 21],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every declared table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return [-7, *rng.sample(range(1, 10 * count), count - 3), 2**40, 2**40 + 1]

    def choose_skewed(values: list):
        return values[1] if rng.random() < 1 / 3 else choice(values)

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        with_duplicates = rows + rng.choices(rows, k=len(rows) // 5) + [rows[3]] * 20
        return rng.sample(with_duplicates, len(with_duplicates))

    lead_ids = generate_ids(60)
    deal_ids = generate_ids(500)
    contact_ids = generate_ids(60)
    event_ids = generate_ids(200)

    def make_account(lead_id: int) -> dict:
        return {
            "lead_id": lead_id,
            "company_name": choose_skewed(NAMES),
            "industry": choice(INDUSTRIES),
            "employee_count": choice(HEADCOUNTS),
            "icp_score": choice(SCORES),
            "bdr_ai_snippet": choice([None, *NAMES]),
            "created_at": parse_utc(choice(TIMESTAMPS)),
        }

    def make_deal(deal_id: int) -> dict:
        created_at = parse_utc(choice(TIMESTAMPS))
        cycle_days = choice([None, None, None, -3, 0, 1, 7, 90, 180, 365, 366])
        return {
            "deal_id": deal_id,
            "account_id": choose_skewed([*lead_ids[:45], 0, 0]),
            "deal_stage": choice([*STAGES, *["Closed Won"] * 4, "closed won", ""]),
            "contract_tier": choice([*TIERS, *TIERS, "Gold", ""]),
            "arr_value": choice(PRICES),
            "win_probability": choice(WIN_PROBABILITIES),
            "expansion_signal_score": choice(SCORES),
            "close_date": (
                None
                if cycle_days is None
                else created_at.date() + timedelta(cycle_days)
            ),
            "created_at": created_at,
        }

    def make_update(update_id: int) -> dict:
        updated_at = parse_utc("2026-07-03") + timedelta(hours=7 * rng.randrange(12))
        return {
            "update_id": update_id,
            **make_deal(choose_skewed([*deal_ids[:70], 0, -1, -2])),
            "updated_at": updated_at,
        }

    def make_event(event_id: int) -> dict:
        polled_at = parse_utc("2026-07-05T22:00") + timedelta(
            hours=2 * rng.randrange(4)
        )
        delay = choice([None, -1.5, 0, 7200, 7200.000001, 30 * 86400])
        properties = {
            "email": choice(EMAILS),
            "company": choose_skewed([*NAMES, None, "Unheard Of", "x" * 121]),
            "industry": choice([*INDUSTRIES, *INDUSTRIES, None, "y" * 61]),
            "numemployees": choice(EMPLOYEE_RANGES),
            "hs_object_source": choice(["FORM", "form", "", None]),
        }
        return {
            "event_id": event_id,
            "contact_id": choose_skewed([*contact_ids[:50], 0, -1]),
            "properties": properties if rng.random() < 0.9 else None,
            "occurred_at": (
                None if delay is None else polled_at - timedelta(seconds=delay)
            ),
            "polled_at": polled_at,
        }

    def make_response(response_id: int) -> dict:
        fenced_json = f'```json\n{{"icp_score": {choice(SCORES)}, "bdr_snippet": {json.dumps(choice([None, *NAMES]))}}}```'
        block = {
            "type": "text",
            "text": fenced_json if rng.random() < 0.7 else choice(MODEL_RESPONSES),
        }
        return {
            "response_id": response_id,
            "event_id": choose_skewed([*event_ids, 0]),
            "model_name": choice(["rater-a", ""]),
            "content": choice([None, [], [None, block], *[[block]] * 20]),
            "responded_at": parse_utc("2026-07-06")
            + timedelta(seconds=choice([-1, 59.999999, 60, 7200])),
        }

    def make_payload(payload_id: int) -> dict:
        body = json.dumps(
            {
                "id": choice([7, "007", "7 ", -7, 7.5, None, True, 2**63 - 1, 2**63]),
                "properties": choice(
                    [
                        None,
                        [],
                        "text",
                        *[
                            {
                                "company": choice(NAMES),
                                "numemployees": 25,
                                "email": False,
                            }
                        ]
                        * 5,
                    ]
                ),
                "occurredAt": choice(
                    [
                        None,
                        1783044959,
                        "2026-07-03T03:55:32.25+02:00",
                        *RAW_VALUES["created_at"],
                    ]
                ),
            }
        )
        malformed = [
            None,
            "",
            "null",
            f"[{body}]",
            body[:-1],
            f"{body} x",
            f"{body},{body}",
            f"{body[:-1]},}}",
        ]
        return {
            "payload_id": payload_id,
            "received_at": parse_utc("2026-07-03"),
            "body": choice([*malformed, *[body] * 20]),
        }

    def make_import_row(row_id: int, row: dict) -> dict:
        if rng.random() < 0.5:
            for column in rng.sample(sorted(row), 2):
                row[column] = choice([None, *RAW_VALUES.get(column, [row[column]])])
        return {"row_id": row_id, **row}

    source_ids = generate_ids(200)
    common_fields = {"created_at": "2025-01-01T00:00:00Z"}
    valid_account = {
        "company_name": "Alder",
        "industry": "",
        "employee_count": "5",
        "icp_score": "50",
        **common_fields,
    }
    valid_deal = {
        "deal_stage": "Proposal",
        "contract_tier": "Scale",
        "arr_value": "1.005",
        "win_probability": "0.5",
        "expansion_signal_score": "0",
        "close_date": None,
        **common_fields,
    }
    return {
        "accounts": [make_account(lead_id) for lead_id in lead_ids],
        "deals": [make_deal(deal_id) for deal_id in deal_ids],
        "deal_updates": duplicate_and_shuffle(
            [make_update(update_id) for update_id in generate_ids(300)]
        ),
        "account_deletions": [
            {"lead_id": lead_id, "requested_at": parse_utc("2026-07-03")}
            for lead_id in [None, 0, -1, *lead_ids[2:9] * 2]
        ],
        "account_imports": [
            make_import_row(
                row_id,
                {
                    "lead_id": choose_skewed(source_ids),
                    "bdr_ai_snippet": choice([None, *NAMES]),
                    **valid_account,
                },
            )
            for row_id in generate_ids(200)
        ],
        "deal_imports": [
            make_import_row(
                row_id,
                {
                    "deal_id": choose_skewed(deal_ids),
                    "account_id": choose_skewed(source_ids),
                    **valid_deal,
                },
            )
            for row_id in generate_ids(400)
        ],
        "crm_contacts": [
            {
                "contact_id": contact_id,
                "email": choice(EMAILS),
                "company": choice([None, *NAMES]),
                "icp_score": choice([None, "high"]),
                "bdr_outreach_hook": choice([None, "Old hook"]),
                "lead_routing": choice([None, "NURTURE", "BDR_PRIORITY", "nurture"]),
            }
            for contact_id in contact_ids
        ],
        "lead_events": duplicate_and_shuffle(
            [make_event(event_id) for event_id in event_ids]
        ),
        "lead_payloads": [make_payload(payload_id) for payload_id in generate_ids(150)],
        "score_responses": [
            make_response(response_id) for response_id in generate_ids(600)
        ],
        "hook_templates": [
            {
                "template_id": 9,
                "template_text": "{company}{company} in {industry}: 100% of {emp} {{emp}} {Company}",
            },
            {"template_id": -1, "template_text": "No placeholder, $1 \\ %s"},
            {"template_id": 2**40, "template_text": ""},
        ],
    }
