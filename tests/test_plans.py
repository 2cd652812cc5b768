"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from daybook import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_push_file_names_and_prune_columns(spark, data_dir):
    plan = _plan(jobs.items_without_order(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [In(file_name," in plan
    items_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "total_price" in line]
    assert items_schema and all("item_name" not in line for line in items_schema)


def test_top_k_trims_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_spenders_per_day(spark, str(data_dir / "sf0.001")))
    assert re.search(r"WindowGroupLimit.*Partial", plan, re.S)


def test_positions_sort_buckets_not_whole_days(spark, data_dir):
    plan = _plan(jobs.ordered_output(spark, str(data_dir / "sf0.001")))
    numbering = re.findall(r"row_number\(\) windowspecdefinition\(([^)]*)\)", plan)
    assert numbering
    assert all("_bucket" in spec for spec in numbering)


def test_summary_reads_the_checkpointed_aggregate(spark, data_dir):
    plan = _plan(jobs.summary_all_orders(spark, str(data_dir / "sf0.001")))
    assert "Scan ExistingRDD" in plan
    assert "Window" not in plan
