import pytest

from termwise.marts import accounts, payments
from tests.builders import at, day, make_models, payment, rows, version


def test_censored_customers_leave_risk_set_without_reducing_survival(spark):
    active_versions = [
        version(0, end_day, customer=str(end_day)) for end_day in (1, 3, 5, 9)
    ]
    cancellations = [
        version(end_day + 1, end_day + 1, "cancelled", customer=str(end_day))
        for end_day in (1, 5)
    ]
    models = make_models(spark, raw_subscriptions=active_versions + cancellations)
    curve = rows(
        accounts.compute_survival_curves(models.changes, models.acquisitions),
        "tenure_days",
        "at_risk",
        "survival",
    )
    assert curve == [(2, 4, 0.75), (3, 3, 0.75), (6, 2, 0.375), (9, 1, 0.375)]


@pytest.mark.parametrize(
    ("paid_on", "as_of", "outcome"),
    [(15, 20, (1, 0, 0)), (16, 20, (0, 0, 1)), (16, 14, (0, 1, 0))],
)
def test_failed_payment_recovery_window_is_14_days(spark, paid_on, as_of, outcome):
    payments_df = make_models(
        spark, raw_transactions=[payment(at(1), kind="failed"), payment(at(paid_on))]
    ).payments
    assert rows(
        payments.compute_payment_recovery(payments_df, day(as_of)),
        "recovered",
        "pending",
        "lost",
    ) == [outcome]


def test_refunds_and_chargebacks_reduce_net_revenue_regardless_of_sign(spark):
    amounts = {"purchase": 100, "refund": -30, "chargeback": 20, "failed": 9}
    transactions = [payment(at(1), amount, kind) for kind, amount in amounts.items()]
    assert rows(
        payments.net_revenue(
            make_models(spark, raw_transactions=transactions).payments, day(9)
        ),
        "net_revenue",
    ) == [(50,)]
