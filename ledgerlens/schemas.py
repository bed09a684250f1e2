"""Input table schemas as Spark DDL strings.

Explicit schemas avoid a footer scan on every read and prevent a ``yyyyMMdd`` partition column from
being inferred as numeric.
"""

_EVENT_CORE = """
    event_date string, event_timestamp bigint, event_name string,
    event_params array<struct<key: string,
        value: struct<string_value: string, int_value: bigint, double_value: double>>>,
    traffic_source struct<source: string, medium: string>, user_pseudo_id string"""

WEB_EVENTS = f"""{_EVENT_CORE}, stream_id bigint,
    device struct<category: string, operating_system: string, browser: string>"""

INTRADAY_EVENTS = f"{WEB_EVENTS}, exported_at timestamp"

TAG_HITS = f"""hit_id bigint, {_EVENT_CORE}, transaction_id string, feed string,
    received_at timestamp, server_cookie_id string, ip_address string,
    user_properties array<struct<key: string, value: string>>,
    ad_storage string, analytics_storage string"""

LEDGER = """order_id string, total_price decimal(18,2), financial_status string,
    created_at_utc timestamp, has_ga4_match boolean"""

LEDGER_COLUMNS = (
    "order_id",
    "total_price",
    "financial_status",
    "created_at_utc",
    "has_ga4_match",
)

LEDGER_ORDERS = f"""{LEDGER},
    customer_id bigint, browser string, operating_system string, gateway string"""

# Ledger rows loaded from CSV, with their source file name and line number.
LOADED_LEDGER = f"file_name string, line_no bigint, {LEDGER}"

ORDER_UPDATES = """update_id bigint, order_id string, total_price string, financial_status string,
    created_at string, updated_at string, received_at timestamp"""

PURCHASE_EXPORTS = """transaction_id string, ga4_revenue string, event_date string,
    event_timestamp_utc string"""

EXPORT_COLUMNS = ("transaction_id", "ga4_revenue", "event_date", "event_timestamp_utc")

TABLES = {
    "web_events": WEB_EVENTS,
    "intraday_events": INTRADAY_EVENTS,
    "tag_hits": TAG_HITS,
    "ledger_orders": LEDGER_ORDERS,
    "order_updates": ORDER_UPDATES,
    "purchase_exports": PURCHASE_EXPORTS,
    "ledger_csv_lines": "file_name string, line_no bigint, line_text string",
    "url_redirects": "from_path string, to_path string, keeps_query boolean",
    "ad_spend": """ad_id bigint, spend_date date, utm_source string, utm_medium string,
        utm_campaign string, spend decimal(18,2)""",
    "paid_referrers": "referrer_host string, paid_source string",
}
