import datetime as dt
import os

import pytest

from builders import D, M, TS, raw
from conftest import data_root

AS_OF = dt.date(2025, 7, 1)
STAMP = dt.datetime(2025, 7, 1)


def small_raw(spark, extra_locations=()):
    return raw(
        spark,
        customers=[dict(cust_id=1, cust_key="C1", cust_create_date=TS("2020-01-01 00:00:00"))],
        products=[dict(prd_id=1, prd_key="P1", prd_cost=M("1.00"), prd_list_price=M("3.00"))],
        sales=[dict(ord_id=1, cust_id=1, prd_key="P1", qty=1, unit_price=M("2.00"), order_date=TS("2021-01-01 00:00:00"))],
        births=[dict(cust_key="C1", birthdate=D("1990-01-01"))],
        locations=[dict(cust_key="C1", province="ON")] + list(extra_locations),
    )


def test_run_log_of_a_refresh_that_stops(spark):
    from strata.plans import jobs

    rows = jobs.etl_run_log_job(spark, str(data_root() / "odd")).collect()
    assert [(r["layer"], r["procedure_name"], r["status"], r["row_count"]) for r in rows] == [("silver", "dim_customer", "Failed", None)]
    assert rows[0]["error_message"] and rows[0]["started_at"] <= rows[0]["ended_at"]
