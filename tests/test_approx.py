"""Approximate dashboard figures stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

from daybook import jobs
from daybook.functions.prices import strict_price
from daybook.sources.tables import read_daily_tables


def test_distinct_customer_estimates_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    got = {r.batch_date: (r.estimate, r.rows) for r in jobs.approx_distinct_customers_per_day(spark, root).collect()}
    orders = read_daily_tables(spark, root).valid().orders.select("batch_date", "customer_reference").collect()
    refs, rows = defaultdict(set), Counter()
    for r in orders:
        rows[r.batch_date] += 1
        if r.customer_reference is not None:
            refs[r.batch_date].add(r.customer_reference)
    exact = {d: (len(refs[d]), rows[d]) for d in rows}
    assert set(got) == set(exact)
    for day, (estimate, rows) in got.items():
        n, exact_rows = exact[day]
        assert rows == exact_rows
        assert abs(estimate - n) <= 0.05 * n


def test_price_quantiles_rank_bound(spark, data_dir):
    root = str(data_dir / "sf0.01")
    items = read_daily_tables(spark, root).valid().items
    values = defaultdict(list)
    for r in items.select("batch_date", strict_price("total_price").alias("p")).where("p IS NOT NULL").collect():
        values[r.batch_date].append(r.p)
    for r in jobs.approx_item_price_quantiles(spark, root).collect():
        vs = sorted(values[r.batch_date])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_item_names(spark, data_dir):
    root = str(data_dir / "sf0.01")
    items = read_daily_tables(spark, root).valid().items.select("batch_date", "item_name").collect()
    per_day = Counter(r.batch_date for r in items)
    per_name = Counter((r.batch_date, r.item_name) for r in items if r.item_name is not None)
    got = {(r.batch_date, r.item_name): r.estimate for r in jobs.approx_top_item_names(spark, root).collect()}
    must = {k for k, c in per_name.items() if c >= 0.01 * per_day[k[0]]}
    assert must <= set(got)
    for key, estimate in got.items():
        assert per_name[key] >= 0.009 * per_day[key[0]]
        assert abs(estimate - per_name[key]) <= 0.001 * per_day[key[0]]
