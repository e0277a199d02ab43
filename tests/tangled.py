"""Synthetic, deliberately dirty feeds for tests.

Values are sampled from very small pools so that every tie-breaker is exercised and many rows fall
exactly on window boundaries. To simulate skew, one customer, one device and one IP address each
account for about a third of the rows in their feeds.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

_START = datetime(2024, 10, 21, tzinfo=UTC)
_EXPORT_TIMES = [
    datetime(2024, 11, 30, 23, tzinfo=UTC) + timedelta(days=days)
    for days in (0, 31, 100, 121)
]
_STATUSES = [
    "active",
    "Active",
    "trialing",
    "TRIALING",
    "non_renewing",
    "cancelled",
    "Cancelled",
    "paused",
    "",
]
_AMOUNTS = [
    Decimal(text)
    for text in ("0", "10", "10", "10.000000001", "15.583333333", "99", "-5")
]
_CAMPAIGNS = ["brand_q1", "Brand_Q1", "paid_only", "spring", "ÉTÉ", "", " "]


def generate_edge_case_feeds(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every feed. The output is deterministic for a given seed."""
    gen = _RecordGenerator(seed)
    return {
        "raw_events": gen.rows(500, gen.event),
        "raw_subscriptions": gen.rows(300, gen.version),
        "raw_transactions": gen.rows(250, gen.payment),
        "raw_marketing_spend": gen.rows(200, gen.spend),
        "subscription_exports": gen.rows(
            200, lambda index: (gen.choice(_EXPORT_TIMES), *gen.version(index))
        ),
        "raw_customers": gen.rows(80, gen.listed_customer),
        "raw_subscription_events": gen.rows(150, gen.ledger_event),
        "raw_channel_spend": gen.rows(
            20, lambda _: (gen.day(), gen.channel(), gen.one_of(0, 100, 250))
        ),
        "raw_trial_signups": gen.rows(150, gen.signup),
        "trial_abuse_reviews": [
            (signup_id, gen.instant(), gen.random() < 0.2)
            for signup_id in range(0, 170, 2)
        ],
        "raw_support_tickets": gen.rows(500, gen.ticket),
        "raw_sales_opportunities": gen.rows(400, gen.opportunity),
    }


class _RecordGenerator(Random):
    def rows(self, count, make_record):
        records = [make_record(index) for index in range(count)]
        records += self.choices(records, k=count // 8)
        self.shuffle(records)
        return records

    def one_of(self, *values):
        return None if self.random() < 0.06 else self.choice(values)

    def often(self, hot_value, *other_values):
        return hot_value if self.random() < 0.33 else self.one_of(*other_values)

    def instant(self):
        micros = self.choice([-1, 0, 0, 0, 1])
        return _START + timedelta(
            days=self.randrange(0, 170, 3),
            hours=self.choice([0, 3, 24]),
            microseconds=micros,
        )

    def day(self):
        return self.one_of(self.instant().date())

    def customer(self):
        return self.often(
            "reseller", "", "É", "c1 ", *(f"c{index}" for index in range(25))
        )

    def channel(self):
        return self.one_of("Search", "search", "unknown", 'a, "b"', "")

    def event(self, _):
        name = self.one_of(
            "signup",
            "Signup",
            "start_trial",
            "start_trial",
            "purchase",
            "page_view",
            "signup ",
            "",
        )
        source = self.one_of(
            "Google_Ads", "climbing", "direct", "forum", "start", "buy", "", " "
        )
        medium = self.one_of("cpc", "email", "Email", "referral", "")
        return (
            self.instant(),
            self.customer(),
            name,
            source,
            medium,
            self.one_of(*_CAMPAIGNS),
        )

    def version(self, _):
        start = self.instant()
        end = start + timedelta(days=self.choice([-2, 0, 3, 3, 6, 6, 30, 70]))
        updated_at = start + timedelta(days=self.choice([0, 0, 0, -3, 3, 60, 75]))
        subscription_id = self.one_of(f"s{self.randrange(50)}")
        terms = (
            self.one_of("basic", "Basic", "team", ""),
            self.one_of(*_STATUSES),
            self.one_of(start),
            self.one_of(end),
        )
        return (
            subscription_id,
            self.customer(),
            *terms,
            self.one_of(*_AMOUNTS),
            self.one_of(updated_at),
        )

    def payment(self, _):
        transaction_type = self.one_of(
            "purchase",
            "purchase",
            "Purchase",
            "purchase ",
            "refund",
            "failed",
            "Chargeback",
        )
        transaction_id = self.one_of(f"t{self.randrange(200)}")
        return (
            transaction_id,
            self.customer(),
            self.one_of(self.instant()),
            self.one_of(*_AMOUNTS),
            transaction_type,
        )

    def spend(self, _):
        return (
            self.day(),
            self.one_of(*_CAMPAIGNS),
            self.one_of(*_AMOUNTS),
            self.one_of(1, 2),
            self.one_of(10, 20),
        )

    def listed_customer(self, _):
        return (
            self.customer(),
            self.day(),
            self.channel(),
            self.one_of("NA", "de", "DE", ""),
        )

    def ledger_event(self, index):
        event_type = self.one_of("activation", "Activation", "upgrade")
        amounts = self.one_of(-10, 0, 10), self.one_of(0, 10, 20)
        return (
            f"e{index}",
            self.customer(),
            self.instant(),
            event_type,
            "basic",
            *amounts,
        )

    def signup(self, signup_id):
        device = self.often(
            "default", "", "unknown", *(f"x{index}" for index in range(150))
        )
        card = self.one_of(
            "", "unknown", f"x{self.randrange(80)}", f"x{self.randrange(80)}"
        )
        ip_address = self.often(
            "192.0.2.1",
            "192.0.2.2",
            "192.0.2.02",
            "192.0.2.256",
            "192.0.2.3\n",
            "::1",
            "unknown",
        )
        return (
            signup_id,
            f"c{self.randrange(120)}",
            self.instant(),
            device,
            card,
            ip_address,
        )

    def ticket(self, _):
        opened_at = self.instant()
        replied_at, resolved_at = (
            self.one_of(
                None,
                *(
                    opened_at + timedelta(hours=hours)
                    for hours in (-30, 0, 1, 4, 8, 24, 72, 73.5, 900)
                ),
            )
            for _ in range(2)
        )
        labels = self.one_of("urgent", "HIGH", "low", "high ", ""), self.one_of(
            "Billing", "billing", "ÉTÉ", ""
        )
        updated_at = self.one_of(opened_at, *_EXPORT_TIMES[:2])
        ticket_id = self.choice([0, self.randrange(200), self.randrange(200)])
        return (
            ticket_id,
            self.customer(),
            self.one_of(opened_at),
            replied_at,
            resolved_at,
            *labels,
            updated_at,
        )

    def opportunity(self, _):
        stage = self.one_of(
            "prospect",
            "Prospect",
            "qualified",
            "proposal",
            "negotiation",
            "WON",
            "lost",
            "won ",
        )
        opportunity_id = self.choice([0, self.randrange(70), self.randrange(70)])
        owner = self.often("queue", "Queue", "unassigned")
        return (
            opportunity_id,
            self.customer(),
            owner,
            stage,
            self.one_of(*_AMOUNTS),
            self.one_of(self.instant()),
        )
