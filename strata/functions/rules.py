"""Column rules of the warehouse: key matching, cleaning, ages, segments, tiers.

Every function returns a Spark `Column` built from built-in expressions, so
the rules stay inside whole-stage code generation wherever they are used.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands on the year difference: (upper bound exclusive, label); above the last bound is '55+'.
AGE_BANDS: tuple[tuple[int, str], ...] = ((25, "Under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"))
AGE_TOP_LABEL = "55+"
AGE_UNKNOWN = "Unknown"

# Tenure segments on the calendar-year difference: (inclusive upper bound, label); above is 'Loyal'.
SEGMENT_BANDS: tuple[tuple[int, str], ...] = ((1, "New"), (3, "Regular"))
SEGMENT_TOP_LABEL = "Loyal"

# Price tiers on the list price: (strict lower bound, label), highest first; otherwise 'Budget'.
PRICE_TIERS: tuple[tuple[Decimal, str], ...] = (
    (Decimal("2000"), "Luxury"),
    (Decimal("1500"), "Premium"),
    (Decimal("1000"), "Mid-Range"),
)
PRICE_TIER_FLOOR = "Budget"

# Gender spellings, compared without trailing spaces and in upper case.
GENDER_CODES: dict[str, tuple[str, ...]] = {"Male": ("M", "MALE"), "Female": ("F", "FEMALE")}
GENDER_UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Business keys match with trailing spaces removed and case ignored."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only spaces; tabs and case stay)."""
    return F.trim(_col(c))


def standardize_gender(c: Column | str) -> Column:
    code = F.upper(F.rtrim(_col(c)))
    out = None
    for label, codes in GENDER_CODES.items():
        cond = code.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(GENDER_UNKNOWN))


def display_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULL parts empty, outer spaces removed."""
    return F.trim(F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))))


def as_of_lit(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def year_boundaries(start: Column | str, as_of: dt.date) -> Column:
    """Calendar-year difference: the number of 1 January boundaries crossed."""
    return F.year(as_of_lit(as_of)) - F.year(_col(start))


def customer_age(birthdate: Column | str, as_of: dt.date) -> Column:
    """Completed years of age on `as_of`; NULL without a birthdate."""
    b = _col(birthdate)
    y = year_boundaries(b, as_of)
    birthday_ahead = F.add_months(b, y * 12) > as_of_lit(as_of)
    return (y - birthday_ahead.cast("int")).cast("int")


def age_group(birthdate: Column | str, as_of: dt.date) -> Column:
    """Age band on the calendar-year difference (not on the completed age)."""
    b = _col(birthdate)
    y = year_boundaries(b, as_of)
    out = F.when(b.isNull(), F.lit(AGE_UNKNOWN))
    for bound, label in AGE_BANDS:
        out = out.when(y < bound, F.lit(label))
    return out.otherwise(F.lit(AGE_TOP_LABEL))


def tenure_days(created: Column | str, as_of: dt.date) -> Column:
    return F.datediff(as_of_lit(as_of), F.to_date(_col(created))).cast("int")


def tenure_years(created: Column | str, as_of: dt.date) -> Column:
    """Tenure in years of 365.25 days, rounded half up to two places."""
    days = tenure_days(created, as_of).cast("decimal(10,0)")
    return F.round(days / F.lit(Decimal("365.25")), 2).cast("decimal(10,2)")


def customer_segment(created: Column | str, as_of: dt.date) -> Column:
    c = year_boundaries(created, as_of)
    out = None
    for bound, label in SEGMENT_BANDS:
        out = F.when(c <= bound, F.lit(label)) if out is None else out.when(c <= bound, F.lit(label))
    return out.otherwise(F.lit(SEGMENT_TOP_LABEL))


def price_tier(list_price: Column | str) -> Column:
    p = _col(list_price)
    out = None
    for bound, label in PRICE_TIERS:
        cond = p > F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(PRICE_TIER_FLOOR))


def is_active(discontinued: Column | str) -> Column:
    """Active only while no discontinued date is set, even a future one."""
    return _col(discontinued).isNull()


# Calendar labels.
def month_short(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMM")


def month_long(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMMM")


def year_month(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def quarter_label(d: Column | str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def quarter_long(d: Column | str) -> Column:
    return F.concat(F.lit("Qtr "), F.quarter(_col(d)).cast("string"))
