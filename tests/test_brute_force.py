"""Queries checked against straightforward Python re-computations at sf0.01."""

import json
import math
from collections import Counter, defaultdict

import regex

from shoppulse.operators import graph
from shoppulse.plans import catalog
from shoppulse.sources.tables import read_table

TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", regex.V1)


def tokens(text):
    return TOKEN.findall(text.lower()) if text is not None else []


def bm25(texts, query, k1=1.2, b=0.75):
    """Scores of every text for the query, or None for texts without a query token."""
    q = list(dict.fromkeys(tokens(query)))
    toks = [tokens(t) for t in texts]
    n_docs = len(toks)
    avgdl = sum(len(t) for t in toks) / n_docs
    df = {t: sum(1 for d in toks if t in d) for t in q}
    out = []
    for d in toks:
        score, hit = 0.0, False
        for t in q:
            tf = d.count(t)
            if tf:
                hit = True
                idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                score += idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(d) / avgdl))
        out.append(score if hit else None)
    return out


def test_emp_doc_search_matches_bm25(spark, sf001):
    docs = read_table(spark, sf001, "emp_docs").collect()
    scores = bm25([d.hobby for d in docs], "shopping hiking")
    hits = sorted(((-s, d.doc_id) for d, s in zip(docs, scores) if s is not None))
    got = catalog.emp_doc_search_hits(spark, sf001).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [h[1] for h in hits[:10]]
    assert all(abs(r.score + h[0]) < 1e-9 for r, h in zip(got, hits))
    summary = catalog.emp_doc_search_summary(spark, sf001).first()
    assert summary.total == len(hits) and abs(summary.max_score + hits[0][0]) < 1e-9
    genders = Counter(d.gender for d, s in zip(docs, scores) if s is not None and d.gender is not None)
    top2 = sorted(genders.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    assert [(b.term, b.doc_count) for b in summary.gender_buckets] == top2


def test_sale_search_page_and_shares(spark, sf001):
    sales = [r for r in catalog.sale_detail(spark, sf001).collect() if r.dt == "2024-03-06"]
    scores = bm25([r.sku_name for r in sales], "red widget")
    hits = sorted(((-s, r.order_detail_id, r) for r, s in zip(sales, scores) if s is not None),
                  key=lambda h: (h[0], h[1]))
    page = catalog.sku_search_page(spark, sf001).orderBy("rank").collect()
    assert [r.order_detail_id for r in page] == [h[1] for h in hits[5:10]]
    assert [r["rank"] for r in page] == list(range(6, 6 + len(page)))
    summary = catalog.sale_detail_search(spark, sf001).first()
    rows = [h[2] for h in hits]
    assert summary.total == len(rows)
    genders = Counter(r.user_gender for r in rows if r.user_gender is not None)
    top2 = sorted(genders.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    assert summary.male_count == sum(n for g, n in top2 if g == "M")
    assert summary.female_count == sum(n for g, n in top2 if g != "M")
    ages = [r.user_age for r in rows if r.user_age is not None]
    assert summary.age_30_up_count == sum(1 for a in ages if a >= 30)
    assert summary.age_under_20_count == sum(1 for a in ages if a < 20)
    facet = [(r.term, r.doc_count) for r in catalog.sale_gender_facet(spark, sf001).orderBy("rank").collect()]
    assert facet == top2


def test_employee_requests_replayed_in_order(spark, sf001):
    table = {r.id: (r.last_name, r.gender, r.email) for r in read_table(spark, sf001, "employees").collect()}
    next_id = max(table)
    answers = []
    for op in sorted(read_table(spark, sf001, "employee_ops").collect(), key=lambda r: r.op_seq):
        vals = (op.last_name, op.gender, op.email)
        if op.op == "insert":
            next_id += 1
            table[next_id] = vals
        elif op.op in ("select", "update", "delete") and op.id is not None:
            if op.op == "select":
                row = table.get(op.id)
                answers.append((op.op_seq, op.id, row is not None, *(row or (None, None, None))))
            elif op.op == "update" and op.id in table:
                table[op.id] = vals
            elif op.op == "delete":
                table.pop(op.id, None)
    got = sorted(tuple(r) for r in catalog.employee_requests(spark, sf001).collect())
    assert got == sorted((k, *v) for k, v in table.items())
    looked = sorted(tuple(r) for r in catalog.employee_lookup(spark, sf001).collect())
    assert looked == sorted(answers)


def test_clusters_are_connected_components(spark, sf001):
    links = {(r.mid, r.uid) for r in graph.device_user_links(read_table(spark, sf001, "app_logs")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for mid, uid in links:
        a, b = find(("m", mid)), find(("u", uid))
        if a != b:
            parent[a] = b
    members = defaultdict(lambda: (set(), set()))
    for mid, uid in links:
        root = find(("m", mid))
        members[root][0].add(mid)
        members[root][1].add(uid)
    want = {}
    for mids, uids in members.values():
        for m in mids:
            want[m] = (min(mids), len(mids), len(uids))
    got = {r.mid: (r.cluster, r.cluster_devices, r.cluster_users)
           for r in catalog.device_user_clusters(spark, sf001).collect()}
    assert got == want


def test_top_favored_items_within_tolerance(spark, sf001):
    exact = Counter(r.item for r in catalog.action_logs_parsed(spark, sf001).collect()
                    if r.action_id == "favor_add" and r.item is not None)
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = {r.item: r.favors_est for r in catalog.approx_top_favored_items(spark, sf001).collect()}
    assert len(got) == 20
    assert all(abs(v - exact[k]) <= 0.001 * total for k, v in got.items())
    assert all(k in got for k, v in exact.items() if v > twentieth + 0.002 * total)
    assert all(exact[k] >= twentieth - 0.002 * total for k in got)


def test_change_capture_round_trip(spark, sf001):
    topics = {("order_info", "INSERT"): "ORDER_INFO", ("order_detail", "INSERT"): "ORDER_DETAIL",
              ("user_info", "INSERT"): "USER_INFO", ("user_info", "UPDATE"): "USER_INFO"}
    want = {}
    for e in read_table(spark, sf001, "binlog_entries").collect():
        topic = topics.get((e.table_name, e.op))
        if e.entry_type != "ROWDATA" or e.database_name != "shopdb" or topic is None:
            continue
        for i, row in enumerate(e.rows):
            obj = {}
            for pair in row:
                if pair.name is not None:
                    obj.pop(pair.name, None)
                    obj[pair.name] = pair.value
            want[(e.entry_id, i)] = (topic, obj)
    got = {(r.entry_id, r.row_index): (r.topic, json.loads(r.value))
           for r in catalog.capture_db_changes(spark, sf001).collect()}
    assert got == want
    inserts = {k for k, v in want.items() if v[0] == "ORDER_INFO"}
    assert {(r.entry_id, r.row_index) for r in catalog.capture_order_inserts(spark, sf001).collect()} == inserts


def test_amount_percentiles_within_one_percent(spark, sf001):
    amounts = defaultdict(list)
    for r in catalog.orders_parsed(spark, sf001).collect():
        if r.verdict == "ok":
            amounts[r.create_date].append(float(r.total_amount))
    for r in catalog.order_amount_quantiles(spark, sf001).collect():
        values = sorted(amounts[r.create_date])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = values[max(math.ceil(q * len(values)) - 1, 0)]
            assert abs(got - exact) <= 0.01 * abs(exact)


def test_age_facet_counts(spark, sf001):
    sales = [r for r in catalog.sale_detail(spark, sf001).collect() if r.dt == "2024-03-06"]
    scores = bm25([r.sku_name for r in sales], "red widget")
    ages = Counter(r.user_age for r, s in zip(sales, scores) if s is not None and r.user_age is not None)
    want = sorted(ages.items(), key=lambda kv: (-kv[1], kv[0]))[:150]
    got = [(r.age, r.doc_count) for r in catalog.sale_age_facet(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_employee_lookup_is_the_same_in_small_chunks(spark, sf001):
    from shoppulse.operators import employees
    emp, ops = read_table(spark, sf001, "employees"), read_table(spark, sf001, "employee_ops")
    whole = sorted(tuple(r) for r in employees.lookup_requests(emp, ops).collect())
    for chunk in (1, 3, 7):
        assert sorted(tuple(r) for r in employees.lookup_requests(emp, ops, chunk=chunk).collect()) == whole
