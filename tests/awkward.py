"""Generate small random tables with ties, nulls, duplicates, hot keys and boundary values.

All data is synthetic, including the deliberately malformed strings.
"""

import random
from datetime import date
from decimal import Decimal

from tests.rows import timestamp_at, make_event_param, event, hit, message, order

DAY = 86_400

_IDS = [
    "",
    "(not set)",
    "a1",
    " A1\t",
    "#A1",
    "##A1",
    "é1",
    "É1",
    "GHOST_0001",
    'x,"y"',
    "007",
]
_SOURCES = [
    None,
    None,
    "(not set)",
    "",
    "direct",
    "Ads",
    "ads",
    "ads ",
    "é",
    "\U0001f600",
    "￮",
]
_STATUSES = [
    "paid",
    "paid",
    "paid",
    "voided",
    "refunded",
    "cancelled",
    "Refunded",
    " voided",
    None,
]
_PRICES = ["10.00", "10.99", "11.00", "9.00", "0.00", "-0.50", "-1.00", "20.50", None]
_NUMBERS = [
    "10",
    "10.5",
    "-3.25",
    "0",
    " 7\t",
    "1.234",
    "1e3",
    "+4",
    ".5",
    "NaN",
    "5\n",
    "",
    None,
]
_CONSENTS = ["granted", "granted", "granted", "denied", "GRANTED", None]
_URLS = [
    "https://shop.example/a?utm_source=ads&utm_medium=cpc&utm_campaign=new+year",
    "https://shop.example?utm_source=&utm_source=%C3%A9t%C3%A9&xutm_medium=no",
    "https://pay.example/#?utm_source=hidden",
    "https://pay.example/b?utm_source=a+b%E&utm_campaign=50%25#utm_medium=x",
    "https://shop.example/?q=1?utm_source=no&utm_source=k=v&utm_medium=%+1",
    "https://shop.example/?utm_source=%28not+set%29",
    "shop.example/?utm_source=%2541",
    "app://",
    None,
]
_REFERRERS = [
    "https://ads.find.example/x",
    "find.example",
    "FIND.example",
    "a.b b.a",
    "axb",
    "",
    None,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def seconds(self) -> float:
        base = self.pick([-5, 0, 0, 0, 1, 2, 8, 11, 26, 27, 30]) * DAY + self.pick(
            [0, 0, -36_000]
        )
        return base + self.pick(
            [
                0,
                0,
                1,
                30,
                31,
                300,
                300.9,
                301,
                -301,
                -1e-6,
                1800,
                1800.000001,
                3600,
                18_000,
            ]
        )

    def id(self) -> str | None:
        return self.pick(
            [
                None,
                "HOT",
                "HOT",
                "HOT",
                self.pick(_IDS),
                *[f"T{self.pick(range(90))}"] * 5,
            ]
        )

    def visitor(self) -> str | None:
        return self.pick(
            [None, "", "shared", "shared", *[f"v{self.pick(range(40))}"] * 4]
        )

    def params(self) -> list | None:
        generators = {
            "transaction_id": lambda: self.pick([self.id()] * 9 + [7]),
            "value": lambda: self.pick(
                [10, 10, 11, 20, 0, -1, 10.505, float("nan"), 1e300, "9", None]
            ),
            "utm_source": lambda: self.pick(_SOURCES),
            "utm_medium": lambda: self.pick([None, "cpc", "none"]),
            "utm_campaign": lambda: self.pick([None, "sale"]),
            "session_id": lambda: self.pick([None, 1, 1, 2]),
            "page_location": lambda: self.pick(_URLS),
            "page_referrer": lambda: self.pick(_REFERRERS),
            "item_count": lambda: self.pick([None, 0, 1, 3]),
        }
        keys = [
            *generators,
            *self.random.choices(list(generators), k=self.pick([0, 0, 0, 1, 4])),
        ]
        entries = [make_event_param(key, generators[key]()) for key in keys]
        entries += self.random.choices(
            [None, make_event_param(None, "x")], k=self.pick([0, 0, 0, 3])
        )
        self.random.shuffle(entries)
        return self.pick([entries] * 15 + [[], None])

    def event(self) -> dict:
        seconds = self.seconds()
        source = {
            "source": self.pick(["(direct)", "ads", None]),
            "medium": self.pick(["cpc", None]),
        }
        return event(
            self.pick(
                ["purchase", "purchase", "purchase", "Purchase", "page_view", "refund"]
            ),
            seconds,
            self.visitor(),
            self.params(),
            event_date=f"{timestamp_at(seconds + self.pick([0, 0, 0, DAY])):%Y%m%d}",
            traffic_source=self.pick([source, source, None]),
            stream_id=self.pick([1, 2]),
            device=self.pick(
                [None, {"browser": "One"}, {"browser": "Two"}, {"browser": None}]
            ),
            exported_at=timestamp_at(seconds + self.pick([0, 300, 300.000001, DAY])),
        )

    def order(self) -> dict:
        return order(
            self.pick(
                [self.id(), self.id(), f"L{self.pick(range(30))}", "A1", "\n#a1"]
            ),
            self.pick(_PRICES),
            self.pick(_STATUSES),
            self.pick([self.seconds()] * 9 + [None]),
            has_ga4_match=self.pick([True, True, False, None]),
            customer_id=self.pick([None, None, self.pick(range(60))]),
            browser=self.pick(["One", "Two", None]),
            operating_system=self.pick(["Sys", None]),
            gateway=self.pick(["card", "cash", None]),
        )

    def message(self, update_id: int) -> dict:
        invalid_timestamps = [
            "2021-02-30T10:00:00Z",
            "2021-01-05T24:00:00Z",
            "2021-01-05T10:00:60Z",
            None,
        ]
        invalid_timestamps += [
            "2021-01-05T10:00:00Z\n",
            "2021-01-05T10:00:00.5Z",
            "2021-1-05T10:00:00Z",
        ]
        row = message(update_id, self.id(), self.pick(_STATUSES), int(self.seconds()))
        row["total_price"] = self.pick(_NUMBERS)
        if self.random.random() < 0.2:
            row[self.pick(["created_at", "updated_at"])] = self.pick(invalid_timestamps)
        return row

    def hit(self, hit_id: int) -> dict:
        seconds = self.seconds()
        properties = [
            {"key": "tier", "value": "gold"},
            None,
            {"key": None},
            {"key": ""},
            {"key": "tier"},
        ]
        return hit(
            hit_id,
            self.id(),
            self.pick(["browser", "browser", "server", "server", "Server"]),
            self.pick([seconds] * 9 + [None]),
            seconds + self.pick([0, 0, 2, 900, 3600, 3600.000001, -DAY]),
            event_name=self.pick(["purchase", "purchase", "purchase", "add_to_cart"]),
            event_params=self.params(),
            user_pseudo_id=self.visitor(),
            server_cookie_id=self.pick([None, None, f"v{self.pick(range(150))}"]),
            user_properties=self.pick([None, [], properties]),
            ad_storage=self.pick(_CONSENTS),
            analytics_storage=self.pick(_CONSENTS),
        )

    def export_row(self) -> tuple:
        date_part = self.pick(["2020-12-05", "2020-12-05", "2020-02-29", "2021-02-29"])
        time_part = self.pick(
            [" 10:00:00", "T23:59:59.123456", " 10:00:00.1234567", " 10:00"]
        )
        tz_suffix = self.pick([" UTC", "Z", "", "-05:00", "+05:30", " EST", " "])
        transaction_id = self.pick([self.id(), self.id(), "  ", "a\r\nb"])
        timestamp = self.pick([date_part + time_part + tz_suffix, None])
        return (
            transaction_id,
            self.pick(_NUMBERS),
            self.pick(["20201205", "", None]),
            timestamp,
        )

    def csv_line(self) -> str:
        timestamps = [
            "2020-12-05 10:00:00+00:00",
            '"2020-12-05 10:00:00.25-05:00"',
            "",
        ] * 3
        fields = [
            self.pick(
                ["A1", " A1 ", '"a,""b"""', '""', "", '""""'] * 3
                + ['a"b', '"open', '"a" ']
            ),
            self.pick(["10.50", '"-3"', ""] * 4 + ["1.234", " 5"]),
            self.pick(["paid", ""]),
            self.pick(
                [*timestamps, "2020-02-30 10:00:00+00:00", "2020-12-05 10:00:00Z"]
            ),
            self.pick(["True", "FALSE", '"true"', "", "yes", "true "]),
            "extra",
        ]
        return ",".join(fields[: self.pick([5] * 12 + [0, 4, 6])])

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.random.choices(rows, k=len(rows) // 8) + [self.pick(rows)] * 12
        )
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    events = [generator.event() for _ in range(420)]
    future_dated_events = [dict(row, event_date="20210301") for row in events[:30]]
    paths = [f"/{n}" for n in range(60)]
    return {
        "web_events": generator.with_copies(events[40:]),
        "intraday_events": generator.with_copies(events[:140] + future_dated_events),
        "ledger_orders": generator.with_copies([generator.order() for _ in range(200)]),
        "order_updates": generator.with_copies(
            [generator.message(n) for n in range(200)]
        ),
        "tag_hits": generator.with_copies([generator.hit(n) for n in range(260)]),
        "purchase_exports": generator.with_copies(
            [generator.export_row() for _ in range(150)]
        ),
        "ledger_csv_lines": [
            (f"f{n % 3}.csv", n // 3 + 1, generator.csv_line()) for n in range(180)
        ],
        "url_redirects": [
            (
                path,
                generator.pick([*paths, "/", "/", "/end", "/0/"]),
                generator.pick([True, True, False, None]),
            )
            for path in paths
        ],
        "ad_spend": [
            (
                n,
                date(2021, 1, 5),
                generator.pick(_SOURCES),
                "cpc",
                None,
                generator.pick([Decimal(n - 9), None]),
            )
            for n in range(30)
        ],
        "paid_referrers": [
            ("find.example", "find"),
            ("ads.find.example", "display"),
            ("b.a", "second"),
            ("a.b", "first"),
        ],
    }
