"""The command line runs the whole jobs on a small invented landing folder."""

import os

from chartlake.__main__ import main
from fixtures import EDGE_CSV, write


def test_clean_report_export_ingest(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    write(landing, "edge.csv", EDGE_CSV)
    main(["clean", landing, "chartlake_cli.clean_vg_sales", "--database-location", f"{scratch_dir}/db"])
    assert spark.table("chartlake_cli.clean_vg_sales").count() == 7
    main(["report", landing, f"{scratch_dir}/report"])
    best = spark.read.parquet(f"{scratch_dir}/report/best_seller").collect()[0]
    assert (best.title, best.total_sales) == ("Amber Road", 10.0)
    main(["report", "chartlake_cli.clean_vg_sales", f"{scratch_dir}/report2", "--table"])
    assert spark.read.parquet(f"{scratch_dir}/report2/sales_by_year").count() == 4
    main(["export", landing, f"{scratch_dir}/out.csv"])
    assert any(n.endswith(".csv") for n in os.listdir(f"{scratch_dir}/out.csv"))
    main(["ingest", landing, f"{scratch_dir}/t", f"{scratch_dir}/c"])
    main(["ingest", landing, f"{scratch_dir}/t", f"{scratch_dir}/c"])
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 12
