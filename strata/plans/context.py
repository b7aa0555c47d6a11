"""Report filter context: saved year filters, slicers and a cross-filter selection.

Filters are kept in two kinds, because the prior-year measure replaces the
calendar filters and keeps the others:

* calendar predicates: the excluded years, the selected year and any
  selected calendar label (month, quarter, year-month), all on `order_date`;
* fact predicates: slicers and selected attribute values on sales columns.

The selected year becomes a date range on `order_date`, which Spark pushes
into the Parquet scan (and, on the snapshot, prunes partitions).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions import rules

CALENDAR_LABELS = {
    "month": rules.month_short,
    "year_month": rules.year_month,
    "quarter": rules.quarter_label,
    "month_number": F.month,
    "year": F.year,
}


def _true() -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class ReportContext:
    """Filters that apply to one report query.

    `year`: the single selected order year, or None for all years.
    `excluded_years`: years hidden by the report filter (undated lines survive it).
    `slicers`: column -> allowed values; None in the values selects NULL.
    `selection`: column -> one value, compared exactly (a clicked data point);
    calendar labels such as 'month' are allowed as columns.
    """

    year: int | None = None
    excluded_years: tuple[int, ...] = ()
    slicers: Mapping[str, tuple[Any, ...]] = field(default_factory=dict)
    selection: Mapping[str, Any] = field(default_factory=dict)

    def calendar_predicate(self, date_col: str = "order_date") -> Column:
        d = F.col(date_col)
        pred = _true()
        if self.year is not None:
            lo = dt.date(self.year, 1, 1)
            hi = dt.date(self.year + 1, 1, 1)
            pred = pred & (d >= F.lit(lo)) & (d < F.lit(hi))
        if self.excluded_years:
            pred = pred & (d.isNull() | ~F.year(d).isin(*self.excluded_years))
        for name, value in self.selection.items():
            if name in CALENDAR_LABELS:
                pred = pred & CALENDAR_LABELS[name](d).eqNullSafe(F.lit(value))
        return pred

    def fact_predicate(self) -> Column:
        pred = _true()
        for name, values in self.slicers.items():
            if not values:
                continue
            present = [v for v in values if v is not None]
            cond = F.col(name).isin(*present) if present else F.lit(False)
            if len(present) != len(values):
                cond = cond | F.col(name).isNull()
            pred = pred & cond
        for name, value in self.selection.items():
            if name not in CALENDAR_LABELS:
                pred = pred & F.col(name).eqNullSafe(F.lit(value))
        return pred

    def predicate(self, date_col: str = "order_date") -> Column:
        return self.calendar_predicate(date_col) & self.fact_predicate()

    def with_slicers(self, **slicers: tuple[Any, ...]) -> ReportContext:
        return ReportContext(self.year, self.excluded_years, {**self.slicers, **slicers}, self.selection)

    def with_selection(self, **selection: Any) -> ReportContext:
        return ReportContext(self.year, self.excluded_years, self.slicers, {**self.selection, **selection})


# The report's saved filters: 2020 hidden, 2021 selected, no attribute selection.
SAVED_CONTEXT = ReportContext(year=2021, excluded_years=(2020,))

# Reporting date used by the published views and reports.
DEFAULT_AS_OF = dt.date(2025, 7, 1)
