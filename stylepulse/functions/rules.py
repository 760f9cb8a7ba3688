"""Business rules of the seller reports, as column expressions.

Every rule is a ``when`` chain of native expressions; first match wins.
Rounding that must agree with Python's correctly rounded float formatting
goes through ``format_number``, which rounds half-to-even on the exact binary
value; ``bround`` on doubles rounds the shortest decimal text instead and can
differ in the last place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stylepulse.params import STATUS_NEW_AGE_DAYS

# Newness bucket labels with their inclusive upper age bounds, youngest first.
NEWNESS_BUCKETS = [("0-7d", 7), ("8-30d", 30), ("31-60d", 60), ("61-90d", 90)]
OLDEST_BUCKET = "91d+"
UNKNOWN = "Unknown"

# Style status labels.
STATUS_CATALOG_ONLY = "Catalog-Only"
STATUS_ZERO_SALE = "Zero-Sale"
STATUS_NEW = "New"
STATUS_ACTIVE = "Active"

HIGH_RETURNS = "High Returns"

# Watchlist tags.
TAG_NEW, TAG_STARTED, TAG_RISING, TAG_FALLING, TAG_FLAT = "NEW", "STARTED", "RISING", "FALLING", "FLAT"
MOMENTUM_BAND = 0.15

# Advertising actions.
AD_SCALE = "SCALE"
AD_STOP = "STOP (High Returns)"
AD_PUSH_NEW = "PUSH (New Discovery)"
AD_PUSH_ZERO = "PUSH (Zero-Sale)"
AD_WATCH = "WATCH"


def fixed_decimals(x: Column, places: int) -> Column:
    """``x`` as text with ``places`` decimals, rounded half-even on its exact binary value."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def round_half_even(x: Column, places: int) -> Column:
    """Round a double like Python's ``round``: half-even on the exact binary value."""
    if places == 0:
        # At zero places the shortest decimal text and the exact value agree on ties.
        return F.bround(x, 0)
    return fixed_decimals(x, places).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def age_days(first_seen: Column, as_of: Column) -> Column:
    """Whole days from the date of ``first_seen`` to ``as_of``; negative when later."""
    return F.datediff(as_of, F.to_date(first_seen)).cast("bigint")


def newness_bucket(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(UNKNOWN))
    for label, upper in NEWNESS_BUCKETS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BUCKET))


def style_status(first_updated: Column, age: Column, orders: Column, zero_sale_age: int) -> Column:
    """Lifecycle status of a style.

    No first date: ``Catalog-Only`` when unsold, ``Unknown`` when its orders
    carry no usable date. Then unsold and live at least ``zero_sale_age`` days:
    ``Zero-Sale``; up to 60 days old: ``New``; sold: ``Active``; else ``Unknown``.
    """
    return (
        F.when(first_updated.isNull() & (orders == 0), F.lit(STATUS_CATALOG_ONLY))
        .when(first_updated.isNull(), F.lit(UNKNOWN))
        .when((orders == 0) & (age >= zero_sale_age), F.lit(STATUS_ZERO_SALE))
        .when(age <= STATUS_NEW_AGE_DAYS, F.lit(STATUS_NEW))
        .when(orders > 0, F.lit(STATUS_ACTIVE))
        .otherwise(F.lit(UNKNOWN))
    )


def risk_flag(return_pct: Column, threshold: float) -> Column:
    return F.when(~F.isnan(return_pct) & (return_pct >= threshold), F.lit(HIGH_RETURNS)).otherwise(F.lit(""))


def momentum(recent: Column, prev: Column) -> Column:
    """Relative change of demand; from zero it is 1.0 if anything sold, else 0.0."""
    return (
        F.when(prev != 0, (recent - prev).cast("double") / prev.cast("double"))
        .when(recent > 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def watchlist_tag(age: Column, recent: Column, prev: Column, mom: Column, new_age: int, min_orders: int) -> Column:
    return (
        F.when(age.isNotNull() & (age <= new_age), F.lit(TAG_NEW))
        .when((recent >= min_orders) & (prev == 0), F.lit(TAG_STARTED))
        .when(mom > MOMENTUM_BAND, F.lit(TAG_RISING))
        .when(mom < -MOMENTUM_BAND, F.lit(TAG_FALLING))
        .otherwise(F.lit(TAG_FLAT))
    )


def watchlist_note(tag: Column, return_pct: Column, new_age: int, threshold: float) -> Column:
    pct_text = fixed_decimals(F.lit(100.0) * return_pct, 1)
    return (
        F.when(tag == TAG_NEW, F.lit(f"New (≤ {new_age}d)"))
        .when(tag == TAG_STARTED, F.lit("Started performing recently"))
        .when(return_pct >= threshold, F.concat(F.lit("High returns ("), pct_text, F.lit("%)")))
        .when(tag.isin(TAG_RISING, TAG_FALLING), tag)
        .otherwise(F.lit(""))
    )


def ad_recommendation(orders: Column, return_pct: Column, age: Column, min_orders: int, threshold: float, new_age: int) -> Column:
    """Advertising action; a null age satisfies no age test."""
    return (
        F.when((orders >= min_orders) & (return_pct < threshold), F.lit(AD_SCALE))
        .when((orders >= min_orders) & (return_pct >= threshold), F.lit(AD_STOP))
        .when(age.isNotNull() & (age <= new_age) & (orders < min_orders), F.lit(AD_PUSH_NEW))
        .when(age.isNotNull() & (age > new_age) & (orders == 0), F.lit(AD_PUSH_ZERO))
        .otherwise(F.lit(AD_WATCH))
    )


# Rupee label units: crore (10^7), lakh (10^5) and thousand.
CRORE, LAKH, THOUSAND = 10_000_000, 100_000, 1_000


def gmv_label(gmv: Column) -> Column:
    """Short rupee label: ``₹1.23 Cr``, ``₹1.23 L``, ``₹1.2K`` or ``₹999``; null gives ``0``."""
    rupee = F.lit("₹")
    return (
        F.when(gmv.isNull(), F.lit("0"))
        .when(gmv >= CRORE, F.concat(rupee, fixed_decimals(gmv / CRORE, 2), F.lit(" Cr")))
        .when(gmv >= LAKH, F.concat(rupee, fixed_decimals(gmv / LAKH, 2), F.lit(" L")))
        .when(gmv >= THOUSAND, F.concat(rupee, fixed_decimals(gmv / THOUSAND, 1), F.lit("K")))
        .otherwise(F.concat(rupee, F.format_number(gmv, 0)))
    )
