"""Delivery measures shared by every operator, each defined once.

Several near-identical definitions of "late" exist and give different numbers, so each has its
own name here:

* ``late_flag``: 1 when arrival is after the estimate, 0 otherwise, including a missing arrival.
* ``on_time``: arrival at or before the estimate; a missing arrival or estimate is not on time.

Arrival strictly before the estimate (the "early" cohort) and the one-day grace of
``delivery_class`` are written where they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipscope.functions.time import elapsed_seconds

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
ARRIVAL = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"
LIMIT = "shipping_limit_date"

EARTH_RADIUS_KM = 6371.0


def late_flag(arrival: str = ARRIVAL, estimate: str = ESTIMATE) -> Column:
    """1 if arrival > estimate, else 0 (also 0 when either is NULL)."""
    return F.when(F.col(arrival) > F.col(estimate), 1).otherwise(0)


def on_time(arrival: str = ARRIVAL, estimate: str = ESTIMATE) -> Column:
    """True if arrival <= estimate; NULL inputs give false."""
    return F.coalesce(F.col(arrival) <= F.col(estimate), F.lit(False))


def delivered() -> Column:
    return F.col("order_status") == "delivered"


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371; NULL if any input is NULL.

    The argument of ``asin`` is clamped to 1 with ``when`` so a rounding excess cannot raise,
    and a NULL input stays NULL (``least(1, NULL)`` would give 1).
    """
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(clamped)


def bucket_by_days(seconds: Column, upper_days: list[float], labels: list[str], null_label: str | None = "last") -> Column:
    """Left-closed day buckets with a catch-all last label.

    ``upper_days`` are exclusive upper bounds; values at or beyond the last bound, and NULLs,
    take the final label (``null_label='last'``), as SQL ``CASE ... ELSE`` does.
    """
    assert len(labels) == len(upper_days) + 1
    expr = None
    for bound, label in zip(upper_days, labels):
        cond = seconds < F.lit(bound * 86400)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if null_label == "last":
        return expr.otherwise(labels[-1])
    return expr.when(seconds.isNotNull(), labels[-1]).otherwise(F.lit(null_label))


def bucket_ordinal(label: Column, labels: list[str]) -> Column:
    """1-based position of ``label`` in ``labels``."""
    expr = None
    for i, lab in enumerate(labels, start=1):
        expr = F.when(label == lab, i) if expr is None else expr.when(label == lab, i)
    return expr


# Bucket sets of elapsed time: exclusive upper bounds in days, then labels.
DELIVERY_FIVE = ([1, 3, 7, 14], ["1 days", "1-3 days", "3-7 days", "7-14 days", "14+ days"])
DELIVERY_SIX = ([1, 3, 7, 14, 30], ["0-1 days", "1-3 days", "3-7 days", "7-14 days", "14-30 days", "30+ days"])
DELIVERY_HIST = ([3, 7, 14, 30], ["1-3 days", "3-7 days", "7-14 days", "14-30 days", "30+ days"])
PERFORMANCE = ([0, 3, 7, 14], ["On Time", "1-3 days Late", "3-7 days Late", "7-14 days Late", "14+ days Late"])
LATENESS = ([1, 3, 7, 14], ["0-1 days", "1-3 days", "3-7 days", "7-14 days", "14+ days"])


def delivery_class(arrival: str = ARRIVAL, estimate: str = ESTIMATE) -> Column:
    """Arrival against the estimate: below -5 days 'Very Early', below 1 day 'ontime', below 10
    days 'Late', else 'Very Late'; a missing arrival is 'Not Delivered'."""
    s = elapsed_seconds(arrival, estimate)
    return (
        F.when(F.col(arrival).isNull(), "Not Delivered")
        .when(s < -5 * 86400, "Very Early")
        .when(s < 1 * 86400, "ontime")
        .when(s < 10 * 86400, "Late")
        .otherwise("Very Late")
    )


def route(seller_state: str = "seller_state", customer_state: str = "customer_state") -> Column:
    """Seller state followed by customer state, a NULL part as empty text."""
    return F.concat_ws("", F.col(seller_state), F.col(customer_state))


def equal_as_flag(a: str, b: str) -> Column:
    """1 when both values are equal and non-NULL, else 0."""
    return F.when(F.col(a) == F.col(b), 1).otherwise(0)


# The six regions of the 27 state codes; anything else, NULL included, is 'Unknown'.
STATE_REGIONS = {
    "Sao-Paulo": ["SP"],
    "Southeast": ["ES", "MG", "RJ"],
    "South": ["PR", "RS", "SC"],
    "Central-West": ["DF", "GO", "MT", "MS"],
    "Northeast": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "North": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
}


def region_of(state: str | Column) -> Column:
    """Region of a state code via a map literal; unknown codes and NULL give 'Unknown'."""
    pairs = []
    for region, states in STATE_REGIONS.items():
        for code in states:
            pairs += [F.lit(code), F.lit(region)]
    lookup = F.create_map(*pairs)
    col = F.col(state) if isinstance(state, str) else state
    return F.when(col.isNull(), F.lit("Unknown")).otherwise(F.coalesce(F.try_element_at(lookup, col), F.lit("Unknown")))


def money_mean(col: str | Column) -> Column:
    """Mean of a DECIMAL money column as a double: the exact decimal sum divided by the count
    (an ``avg`` of decimals would round to six places first)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c))
