"""Laws and tolerances that hold whatever the exact values, at sf0.01."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoppulse.operators import logs
from shoppulse.plans import catalog
from shoppulse.sources.tables import read_table


def test_hours_sum_to_days(spark, sf001):
    days = {r.log_date: r.devices for r in catalog.dau_by_date(spark, sf001).collect()}
    hours = Counter()
    for r in catalog.dau_by_hour(spark, sf001).collect():
        hours[r.log_date] += r.devices
    assert dict(hours) == days


def test_new_devices_cover_all_devices(spark, sf001):
    total = sum(r.new_devices for r in catalog.new_devices_by_date(spark, sf001).collect())
    assert total == catalog.daily_active_devices(spark, sf001).select("mid").distinct().count()


def test_report_maps_agree_with_totals(spark, sf001):
    total = {r.id: r.value for r in catalog.realtime_total_report(spark, sf001).collect()}
    dau = catalog.realtime_hours_dau_report(spark, sf001).first()
    gmv = catalog.realtime_hours_gmv_report(spark, sf001).first()
    assert sum(dau.today.values()) == total["dau"]
    assert sum(gmv.today.values()) == total["order_amount"]
    assert dau.yesterday != dau.today


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.log_date: r.devices for r in catalog.dau_by_date(spark, sf001).collect()}
    est = {r.log_date: r.devices_est for r in catalog.approx_daily_active_devices(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_delay_quantiles_within_rank_error(spark, sf001):
    delays = defaultdict(list)
    for r in logs.log_delays(read_table(spark, sf001, "app_logs")).collect():
        delays[r.log_date].append(r.delay_us / 1e6)
    for r in catalog.log_delay_quantiles(spark, sf001).collect():
        values = sorted(delays[r.log_date])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert lo <= (q + 0.01) * r.n and hi >= (q - 0.01) * r.n


def test_sale_rows_and_lost_lines_cover_usable_lines(spark, sf001):
    sold = {r.order_detail_id for r in catalog.sale_detail(spark, sf001).collect()}
    lost = {r.order_detail_id for r in catalog.unmatched_order_lines(spark, sf001).collect()}
    lines = catalog.order_lines_parsed(spark, sf001).where(
        (F.col("id") != "") & (F.col("order_id") != "")).select("id").distinct()
    assert not sold & lost and sold | lost == {r.id for r in lines.collect()}


def test_search_pages_are_ranked_and_disjoint(spark, sf001):
    ranked = catalog.sku_search_ranked(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:]))
    hits = catalog.emp_doc_search_hits(spark, sf001).collect()
    assert [r["rank"] for r in hits] == list(range(1, len(hits) + 1))
    second = catalog.emp_doc_search_hits(spark, sf001, page=2).collect()
    assert not {r.doc_id for r in hits} & {r.doc_id for r in second}


def test_clusters_agree_within_cluster(spark, sf001):
    rows = catalog.device_user_clusters(spark, sf001).collect()
    by_cluster = defaultdict(set)
    for r in rows:
        by_cluster[r.cluster].add((r.cluster_devices, r.cluster_users))
        assert r.cluster <= r.mid
    assert all(len(v) == 1 for v in by_cluster.values())
    assert all(next(iter(v))[0] == sum(1 for r in rows if r.cluster == c) for c, v in by_cluster.items())
