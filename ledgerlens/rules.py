"""Business constants and policy defaults shared by all jobs."""

from datetime import datetime, timezone

PURCHASE_EVENT = "purchase"
REFUND_EVENT = "refund"

# Order statuses for which the shop retains no revenue.
REVERSED_STATUSES = ("voided", "refunded", "cancelled")

# Tracker sentinels for unknown values and for traffic with no known source.
NOT_SET = "(not set)"
DIRECT_TRAFFIC = "(direct)"

# Placeholders for a missing ID, which cannot identify a buyer.
PLACEHOLDER_IDS = ("", NOT_SET)

# Fallback channel values used in reports when a campaign tag is null.
DEFAULT_CHANNEL = {"source": "direct", "medium": "none", "campaign": "not set"}
CHANNEL = tuple(DEFAULT_CHANNEL)
CAMPAIGN_TAGS = ("utm_source", "utm_medium", "utm_campaign")

# Reconciliation outcomes: short mode codes and the status labels shown to analysts.
SUPPRESSED = "FM-01"
PHANTOM = "FM-03"
GHOST = "FM-05"
VERIFIED = "verified"
INTEGRITY_STATUS = {
    SUPPRESSED: "FM-01: Tracker Suppressed — Shopify Only",
    PHANTOM: "FM-03: Phantom Purchase — Voided/Refunded",
    GHOST: "FM-05: Sensor Ghost — GA4 Only",
    VERIFIED: "Verified Match",
}

# Risk register entries: (failure mode, severity, probability). Here FM-05 means a duplicate
# purchase event, whereas the FM-05 outcome above means a purchase with no matching order.
RISK_REGISTER = (
    ("FM-01", 9, 7),
    ("FM-02", 8, 6),
    ("FM-03", 8, 3),
    ("FM-04", 7, 6),
    ("FM-05", 6, 4),
)

# Maximum time difference between a purchase and its order, in whole seconds.
MATCH_WINDOW_SECONDS = 300

# Maximum divergence between purchase and order counts before metrics are withheld.
DIVERGENCE_THRESHOLD_PCT = 2

# The reporting month as shard dates, and the time of the cutover to server-side collection.
PERIOD_START = "20210101"
PERIOD_END = "20210131"
CUTOVER = datetime(2021, 1, 16, tzinfo=timezone.utc)

# Fault injection settings for the control ledger.
SUPPRESSION_RATE = 0.15
REVERSAL_RATE = 0.05
SEED = 42

# Collection feed names, and the only value that counts as consent.
BROWSER_FEED = "browser"
SERVER_FEED = "server"
CONSENT_GRANTED = "granted"
