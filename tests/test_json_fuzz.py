"""Fuzz Spark's parsing of untrusted JSON against Python's parser, using randomly mutated synthetic inputs."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from dealflow.leads.responses import parse_response_text
from dealflow.sources.payloads import parse_lead_payloads
from tests.support import rows_of

NUMBERS = [
    "87",
    "0",
    "-0",
    "100.0",
    "100.005",
    "49.995",
    "0.00000001",
    "7.5e1",
    "1E400",
    "9" * 30,
    "2.50",
    '"87"',
]


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def damaged(templates, count=3000):
    rng = random.Random(5)
    texts = set()
    for _ in range(count):
        text = re.sub("#", lambda _: rng.choice(NUMBERS), rng.choice(templates))
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *"{}[],:\"\\ \n\t.-+e0'/"])
                + text[offset + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def parse_strict_json_object(text):
    try:
        value = json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_model_response(text):
    response = parse_strict_json_object(re.sub("```(json)?", "", text).strip())
    if response is None:
        return "bad_json", None, None
    score = response.get("icp_score")
    snippet = response.get("bdr_snippet")
    if not isinstance(score, RawJsonNumber) and not (
        isinstance(score, str) and re.fullmatch(r"-?\d+(\.\d+)?", score)
    ):
        return "no_score", None, None
    if abs(float(score)) > 1000 or not Decimal("-0.005") < Decimal(score) < Decimal(
        "100.005"
    ):
        return "score_range", None, None
    return (
        "ok",
        Decimal(score).quantize(Decimal("0.01"), ROUND_HALF_UP),
        snippet if type(snippet) is str else None,
    )


def parse_payload(text):
    contact = parse_strict_json_object(text)
    if contact is None:
        return "malformed", None, None
    raw_id = str(contact.get("id"))
    properties = contact.get("properties")
    contact_id = int(raw_id) if raw_id.isdigit() and int(raw_id) < 2**63 else None
    employees = properties.get("numemployees") if isinstance(properties, dict) else None
    return "no_id" if contact_id is None else "ok", contact_id, employees


def test_response_parsing_matches_python_reference(spark):
    texts = damaged(
        [
            '{"icp_score":#}',
            '```json\n{"bdr_snippet": "a\\"b", "x": [#, {}], "icp_score": #}\n```',
        ]
    )
    parsed_df = parse_response_text(
        spark.createDataFrame(zip(texts), "response_text string")
    )
    assert rows_of(parsed_df.drop("lead_routing")) == [
        (text, *parse_model_response(text)) for text in texts
    ]


def test_payload_parsing_matches_python_reference(spark):
    texts = damaged(
        ['{"id":#}', ' {"properties": {"numemployees": #, "x": [#]}, "id": #} ']
    )
    parsed_df = parse_lead_payloads(
        spark.createDataFrame(
            zip(texts, texts, strict=True), "text string, body string"
        )
    )
    columns = ("text", "status", "contact_id", "numemployees")
    assert rows_of(parsed_df, *columns) == [
        (text, *parse_payload(text)) for text in texts
    ]


def test_handles_duplicate_keys_and_scores_beyond_double_limits(spark):
    cases = {
        '{"icp_score":80,"why":{"a":1,"a":2}}': (Decimal(80), "BDR_PRIORITY"),
        '{"icp_score":74.994' + "9" * 40 + "}": (Decimal("74.99"), "NURTURE"),
        '{"icp_score":1e-999999999}': (Decimal(0), "DISQUALIFY"),
        '{"icp_score":1e999999999}': (None, None),
    }
    parsed_df = parse_response_text(
        spark.createDataFrame(zip(cases), "response_text string")
    )
    assert {
        text: (score, route) for text, _, score, _, route in rows_of(parsed_df)
    } == cases
