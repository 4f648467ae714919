"""The command line runs each whole job and writes its CSV folders."""

from __future__ import annotations

import os
import uuid

import pytest

from tillroll.__main__ import main


@pytest.mark.parametrize("job,args,folders", [
    ("daytype", [], ["overall_analysis", "month_analysis"]),
    ("decline", ["--top", "3"], ["sales_2021_by_product", "sales_2022_by_product",
                                 "sales_difference_2021_2022", "top_3_products_largest_decrease"]),
    ("forecast", ["--year", "2022"], ["monthly_sales_2022", "sales_forecast_q2"]),
])
def test_job_writes_its_files(spark, sf0001, scratch, capsys, job, args, folders):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    main([job, "--tables", sf0001, "--out", out, *args])
    printed = capsys.readouterr().out
    for name in folders:
        files = os.listdir(os.path.join(out, name))
        assert any(f.endswith(".csv") for f in files) and "_SUCCESS" in files
        assert f"{out}/{name}" in printed
