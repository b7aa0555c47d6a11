import contextlib
import io

from conftest import data_root
from strata import cli
from strata.plans import jobs


def test_list_names_every_job():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cli.main(["list"])
    names = buf.getvalue().split()
    assert "sales_by_province" in names and "medallion_refresh" in names
    assert all(hasattr(jobs, f"{n}_job") for n in names)


def test_job_prints_its_rows(spark):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cli.main(["job", "bronze_row_counts", "--source", str(data_root() / "sf0.001")])
    out = buf.getvalue()
    assert "crm_sales_details" in out and "row_count" in out


def test_sizing_grows_with_input_and_is_capped():
    from strata.session import sizing_conf

    assert sizing_conf(10 * 1024**2)["spark.sql.shuffle.partitions"] == "8"
    assert sizing_conf(1024**4)["spark.sql.shuffle.partitions"] == "4096"
    assert sizing_conf(100 * 1024**5)["spark.sql.shuffle.partitions"] == "200000"
