"""The revenue forecast against means worked out by hand."""

import datetime as dt

from clickpath.operators.models import daily_revenue_forecast


def test_forecast_is_the_weekday_mean_of_all_history(spark):
    day = dt.datetime(2023, 10, 2, 12)  # a Monday
    rows = [
        ("c", day, 10.0, True),
        ("c", day + dt.timedelta(days=7), 20.0, True),
        ("c", day + dt.timedelta(days=63), 30.0, True),
        ("c", day + dt.timedelta(days=63), 99.0, False),
        # A wrong date.
        ("c", dt.datetime(2099, 1, 1), 50.0, True),
    ]
    sales = spark.createDataFrame(
        rows, "campaignId string, purchaseTime timestamp, billingCost double, isConfirmed boolean"
    )
    found = {r["day"]: r["forecast_revenue"] for r in daily_revenue_forecast(sales).collect()}
    assert len(found) == 14
    # Ten Mondays of history took 60 in all; no other weekday took anything.
    assert {d: v for d, v in found.items() if v} == {
        dt.date(2023, 12, 11): 6.0,
        dt.date(2023, 12, 18): 6.0,
    }
