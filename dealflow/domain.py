"""Sales process constants and thresholds. Monetary values are annual recurring revenue (ARR) in euros."""

from datetime import UTC, datetime
from decimal import Decimal

# Deal stages, in funnel order.
OPEN_STAGES = ("Discovery", "Qualification", "Proposal", "Negotiation")
WON = "Closed Won"
LOST = "Closed Lost"
STAGES = (*OPEN_STAGES, WON, LOST)

# Contract tiers, cheapest first.
TIERS = ("Starter", "Growth", "Scale", "Enterprise")
ENTRY_TIERS = TIERS[:2]
TOP_TIER = TIERS[-1]

# List price range for each tier (inclusive).
PRICE_BANDS = {
    "Starter": (6_000, 18_000),
    "Growth": (18_000, 60_000),
    "Scale": (60_000, 150_000),
    "Enterprise": (150_000, 480_000),
}

# Target ARR after an upgrade: the midpoint of the next tier's price range.
UPGRADE_TARGETS = {"Starter": 39_000, "Growth": 105_000, "Scale": 315_000}

# Win probability range that sales reps are expected to use in each stage (inclusive).
PROBABILITY_BANDS = {
    "Discovery": (Decimal("0.05"), Decimal("0.20")),
    "Qualification": (Decimal("0.20"), Decimal("0.40")),
    "Proposal": (Decimal("0.40"), Decimal("0.65")),
    "Negotiation": (Decimal("0.60"), Decimal("0.85")),
    WON: (Decimal(1), Decimal(1)),
    LOST: (Decimal(0), Decimal(0)),
}

# Minimum ideal customer profile (ICP) scores for routing a lead to nurture or to a sales rep.
NURTURE_SCORE = 50
PRIORITY_SCORE = 75

# A health signal strictly above this threshold indicates expansion intent.
HIGH_SIGNAL_THRESHOLD = 80

# A portfolio has good upsell potential when its mean health signal is strictly above this target.
READINESS_TARGET = 60

# Length of the account managers' upsell queue.
QUEUE_LENGTH = 25

# Default reporting snapshot time. Ages use this instead of the current time so results are reproducible.
SNAPSHOT_TIME = datetime(2026, 7, 1, tzinfo=UTC)
