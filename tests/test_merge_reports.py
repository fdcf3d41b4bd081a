"""Unified bookings and their rollups against a plain-Python reading of the rules."""

from __future__ import annotations

import calendar
import collections
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closebook.config import PRODUCTS
from closebook.operators import periods
from closebook.plans import flash_jobs, live_jobs, merge_jobs
from closebook.schemas import FLASH_COLUMNS, MERGED_COLUMNS
from tests import flash_bruteforce as bf
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def expected_merged(small_dir):
    flash = bf.deal_rows(small_dir)
    locks: dict = {}
    for r in flash:
        locks[r["period"]] = max(locks.get(r["period"], 0), r["upload_id"])
    rel = duck(small_dir).sql(live_jobs.LIVE_BOOKINGS_HISTORY_SQL)
    live = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    rows = [r for r in flash if locks.get(r["period"]) == r["upload_id"]]
    rows += [r for r in live if r["period"] not in locks]
    return [{c: r.get(c) for c in MERGED_COLUMNS} for r in rows], locks


def test_merged_bookings(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    got = merge_jobs.merged_bookings(spark, small_dir)
    assert_same_rows(got, [tuple(r[c] for c in MERGED_COLUMNS) for r in rows], MERGED_COLUMNS)
    mixed = got.groupBy("period").agg(F.count_distinct("data_source").alias("n")).where("n > 1")
    assert mixed.count() == 0


def test_period_locks(spark, small_dir, expected_merged):
    _, locks = expected_merged
    got = merge_jobs.period_lock_update(spark, small_dir)
    assert_same_rows(got, [(p, "flash", u) for p, u in locks.items()], ["period", "source", "upload_id"])


def test_acv_by_geo_and_order(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    agg = collections.defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for r in rows:
        if r["is_closed_won"] and r["geo"] is not None:
            a = agg[(r["period"], r["geo"])]
            a[0] += r["total_acv_usd"]
            a[1] += r["nacv_usd"]
            a[2] += r["uoid"] is not None
    got = merge_jobs.acv_by_geo(spark, small_dir)
    assert_same_rows(got, [(k[0], k[1], *v) for k, v in agg.items()])
    keys = [(r["period"], r["geo"]) for r in got.collect()]
    assert keys == sorted(keys)


def test_rollups_parse_winning_uploads_only(spark, small_dir, expected_merged):
    _, locks = expected_merged
    plan = merge_jobs.acv_by_geo(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("Relation [file") <= 6
    assert all(str(upload) in plan for upload in set(locks.values()))


def test_acv_by_product_has_every_product_each_month(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    won = [r for r in rows if r["is_closed_won"]]
    months = {r["period"] for r in won}
    want = []
    for m in months:
        for p in PRODUCTS:
            sl = sum((r[f"{p}_sl"] for r in won if r["period"] == m), Decimal(0))
            cpi = sum((r[f"{p}_cpi"] for r in won if r["period"] == m), Decimal(0))
            want.append((m, p, sl, cpi, sl + cpi))
    got = merge_jobs.acv_by_product(spark, small_dir)
    assert_same_rows(got, want)
    assert got.count() == 15 * len(months)


def test_product_totals_drop_exact_zero(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    won = [r for r in rows if r["is_closed_won"]]
    want = []
    for p in PRODUCTS:
        sl = sum((r[f"{p}_sl"] for r in won), Decimal(0))
        cpi = sum((r[f"{p}_cpi"] for r in won), Decimal(0))
        if sl + cpi != 0:
            want.append((p, sl, cpi, sl + cpi))
    got = merge_jobs.product_totals(spark, small_dir)
    assert_same_rows(got, want)
    totals = [r["total"] for r in got.collect()]
    assert totals == sorted(totals, reverse=True)


def test_new_logos(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    won = [r for r in rows if r["is_closed_won"] and r["ucid"] is not None]
    first = {}
    for r in won:
        first[r["ucid"]] = min(first.get(r["ucid"], dt.date.max), r["period"])
    agg = collections.defaultdict(lambda: [0, Decimal(0)])
    for u, p in first.items():
        agg[p][0] += 1
        agg[p][1] += sum((r["total_acv_usd"] for r in won if r["ucid"] == u and r["period"] == p), Decimal(0))
    assert_same_rows(merge_jobs.new_logos_by_month(spark, small_dir), [(p, *v) for p, v in agg.items()])


def test_top_deals_by_month(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    won = [r for r in rows if r["is_closed_won"]]
    want = []
    for m in {r["period"] for r in won}:
        month = [r for r in won if r["period"] == m]
        month.sort(key=lambda r: (r["geo"] is None, r["geo"] or ""))
        month.sort(key=lambda r: (r["ucid"] is None, r["ucid"] or ""))
        month.sort(key=lambda r: (r["opp_id"] is None, r["opp_id"] or ""))
        month.sort(key=lambda r: r["total_acv_usd"], reverse=True)
        want += [(m, i + 1, r["opp_id"], r["ucid"], r["geo"], r["total_acv_usd"]) for i, r in enumerate(month[:10])]
    assert_same_rows(merge_jobs.top_deals_by_month(spark, small_dir), want)


def test_restatement_replaces_whole_months_and_is_idempotent(spark, small_dir, tmp_path):
    deals = flash_jobs.loaded_deals(spark, small_dir).select(*FLASH_COLUMNS).persist()
    store = periods.BookingsStore(spark, str(tmp_path / "store"))
    for u in sorted(r[0] for r in deals.select("upload_id").distinct().collect()):
        store.ingest(deals.where(f"upload_id = {u}"))
    once = store.current()
    want = [tuple(r) for r in periods.locked_rows(deals, periods.period_locks(deals)).collect()]
    assert_same_rows(once, want)
    last = max(r[0] for r in deals.select("upload_id").distinct().collect())
    store.ingest(deals.where(f"upload_id = {last}"))
    assert_same_rows(store.current(), want)
    deals.unpersist()


def test_files_of_one_upload_arrive_separately(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/sheet_rows.parquet")
    newest = rows.where(F.col("upload_id") == rows.agg(F.max("upload_id")).first()[0]).persist()
    files = sorted(r.file for r in newest.select("file").distinct().collect())
    assert len(files) > 1
    whole, parts = (periods.BookingsStore(spark, str(tmp_path / name)) for name in ("whole", "parts"))
    want_audit = flash_jobs.ingest_uploads(spark, newest, whole).collect()
    for name in files + files[:1]:
        audit = flash_jobs.ingest_uploads(spark, newest.where(F.col("file") == name), parts)
    assert_same_rows(parts.current(), [tuple(r) for r in whole.current().collect()])
    assert sorted(map(repr, audit.collect())) == sorted(map(repr, want_audit))
    newest.unpersist()


def _sum_by(rows, keys, value="total_acv_usd"):
    out = collections.defaultdict(lambda: Decimal(0))
    for r in rows:
        out[tuple(r[k] for k in keys)] += r[value]
    return out


def test_new_existing_channel_segment_and_ytd(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    won = [r for r in rows if r["is_closed_won"]]
    ne = _sum_by([r for r in won if r["geo"] is not None and r["new_vs_existing"] is not None],
                 ["period", "geo", "new_vs_existing"])
    assert_same_rows(merge_jobs.acv_by_new_existing(spark, small_dir), [(*k, v) for k, v in ne.items()])
    cs = _sum_by(won, ["period", "fulfillment_channel", "segment"])
    counts = collections.Counter((r["period"], r["fulfillment_channel"], r["segment"]) for r in won)
    assert_same_rows(merge_jobs.acv_by_channel_segment(spark, small_dir), [(*k, v, counts[k]) for k, v in cs.items()])
    month = _sum_by([r for r in won if r["geo"] is not None], ["period", "geo"])
    ytd = [(p, g, v, sum((w for (p2, g2), w in month.items() if g2 == g and p2.year == p.year and p2 <= p), Decimal(0)))
           for (p, g), v in month.items()]
    assert_same_rows(merge_jobs.acv_ytd_by_geo(spark, small_dir), ytd)


def test_product_family(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    won = [r for r in rows if r["is_closed_won"]]
    mapping = {r["product_key"]: r["product_family"]
               for r in spark.read.parquet(f"{small_dir}/product_mapping.parquet").collect()}
    out = collections.defaultdict(lambda: Decimal(0))
    for m in {r["period"] for r in won}:
        month = [r for r in won if r["period"] == m]
        for p in PRODUCTS:
            out[(m, mapping.get(p, "Unmapped"))] += sum((r[f"{p}_sl"] + r[f"{p}_cpi"] for r in month), Decimal(0))
        out[(m, mapping.get("services", "Unmapped"))] += sum((r["advisory_services_acv"] for r in month), Decimal(0))
        out[(m, mapping.get("support", "Unmapped"))] += sum((r["support_acv"] for r in month), Decimal(0))
    assert_same_rows(merge_jobs.acv_by_product_family(spark, small_dir), [(*k, v) for k, v in out.items()])


def test_top_customers_and_approximations(spark, small_dir, expected_merged):
    rows, _ = expected_merged
    won = [r for r in rows if r["is_closed_won"]]
    y2025 = [r for r in won if r["period"].year == 2025 and r["ucid"] is not None]
    totals = _sum_by(y2025, ["ucid"])
    counts = collections.Counter(r["ucid"] for r in y2025)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0][0]))[:20]
    want = [(i + 1, k[0], v, counts[k[0]]) for i, (k, v) in enumerate(ranked)]
    assert_same_rows(merge_jobs.top_customers_by_acv(spark, small_dir), want)

    exact = collections.defaultdict(set)
    for r in won:
        if r["ucid"] is not None:
            exact[r["period"]].add(r["ucid"])
    approx = {r["period"]: r["customers"] for r in merge_jobs.approx_distinct_customers(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    within = sum(abs(approx[p] - len(u)) <= 0.02 * len(u) for p, u in exact.items())
    assert within >= 0.95 * len(exact) and all(approx[p] > 0 for p in exact)

    sizes = collections.defaultdict(list)
    for r in won:
        if r["geo"] is not None and r["total_acv_usd"] > 0:
            sizes[r["geo"]].append(float(r["total_acv_usd"]))
    for q in merge_jobs.deal_size_quantiles(spark, small_dir).collect():
        values = sorted(sizes[q["geo"]])
        n = len(values)
        assert q["deals"] == n
        for name, level in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = sum(v < q[name] for v in values)
            hi = sum(v <= q[name] for v in values)
            assert lo <= (level + 0.01) * n and hi >= (level - 0.01) * n, (q["geo"], name)


def test_upload_restatement_diff(spark, small_dir):
    deals = bf.deal_rows(small_dir)
    uploads = sorted({d["upload_id"] for d in deals})
    totals = _sum_by(deals, ["upload_id", "period", "geo"])
    want = []
    for prev, cur in zip(uploads, uploads[1:]):
        periods_cur = {d["period"] for d in deals if d["upload_id"] == cur}
        periods_prev = {d["period"] for d in deals if d["upload_id"] == prev}
        for p in periods_cur & periods_prev:
            geos = {g for (u, p2, g) in totals if u in (cur, prev) and p2 == p}
            for g in geos:
                a, b = totals.get((prev, p, g), Decimal(0)), totals.get((cur, p, g), Decimal(0))
                want.append((cur, prev, p, g, a, b, b - a))
    assert want
    assert_same_rows(merge_jobs.upload_restatement_diff(spark, small_dir), want)


def test_live_vs_flash_latest_locked_month(spark, small_dir, expected_merged):
    from closebook.plans import check_jobs

    _, locks = expected_merged
    m = max(locks)
    flash = [r for r in bf.deal_rows(small_dir) if r["period"] == m and r["upload_id"] == locks[m]]
    month_end = m.replace(day=calendar.monthrange(m.year, m.month)[1])
    live_sql = live_jobs._duck_live_select(m.isoformat(), month_end.isoformat(), "2026-06-15")
    rel = duck(small_dir).sql(live_sql)
    live = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    f, lv = _sum_by(flash, ["geo"]), _sum_by(live, ["geo"])
    want = []
    for (g,) in set(f) | set(lv):
        a, b = f.get((g,)), lv.get((g,))
        diff = None if a is None or b is None else b - a
        passed = a is not None and b is not None and abs(b - a) <= Decimal("0.001") * abs(a)
        want.append((m, g, a, b, diff, passed))
    assert_same_rows(check_jobs.live_vs_flash(spark, small_dir), want)

    fd = _sum_by([r for r in flash if r["opp_id"] is not None], ["opp_id"])
    ld = _sum_by([r for r in live if r["opp_id"] is not None], ["opp_id"])
    deals = []
    for (o,) in set(fd) | set(ld):
        a, b = fd.get((o,)), ld.get((o,))
        status = "both" if a is not None and b is not None else ("flash_only" if a is not None else "live_only")
        deals.append((m, o, a, b, status, None if status != "both" else b - a))
    assert_same_rows(check_jobs.flash_vs_live_deals(spark, small_dir), deals)


def _months(first: dt.date, last: dt.date):
    m = first
    while m <= last:
        yield m
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)


def test_efficiency_metrics(spark, small_dir, expected_merged):
    from closebook.plans import metrics_jobs

    rows, _ = expected_merged
    won = _sum_by([r for r in rows if r["is_closed_won"]], ["period"])
    con = duck(small_dir)
    sm = {r[0]: r[3] for r in con.sql(metrics_jobs.SM_EXPENSE_SQL).fetchall()}
    want = []
    for m in _months(dt.date(2023, 1, 1), dt.date(2026, 6, 1)):
        w, s = won.get((m,), Decimal(0)), sm.get(m, Decimal(0))
        want.append((m, w, s, float(w) / float(s) if s else None))
    assert_same_rows(metrics_jobs.sm_efficiency(spark, small_dir), want)

    emps = spark.read.parquet(f"{small_dir}/employees.parquet").collect()
    heads = []
    for m in _months(dt.date(2023, 1, 1), dt.date(2026, 5, 1)):
        end = m.replace(day=calendar.monthrange(m.year, m.month)[1])
        ids = {e["employee_id"] for e in emps if e["is_quota_carrying"] and e["hire_date"] is not None
               and e["hire_date"] <= end and (e["termination_date"] is None or e["termination_date"] > end)}
        w = won.get((m,), Decimal(0))
        heads.append((m, w, len(ids), float(w) / len(ids) if ids else None))
    assert_same_rows(metrics_jobs.acv_per_sales_head(spark, small_dir), heads)

    arr_at = {r[0]: r[1] for r in con.sql(
        "SELECT balance_date, sum(c) FROM (SELECT ucid, balance_date, greatest(sum(arr), 0) AS c FROM arr_balances "
        "GROUP BY ALL) GROUP BY balance_date").fetchall()}
    quarters = []
    for q in sorted({dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1) for d in arr_at}):
        end = dt.date(q.year, q.month + 2, calendar.monthrange(q.year, q.month + 2)[1])
        pq_start = dt.date(q.year - (q.month == 1), (q.month - 4) % 12 + 1, 1)
        pq_end = dt.date(pq_start.year, pq_start.month + 2, calendar.monthrange(pq_start.year, pq_start.month + 2)[1])
        if end in arr_at and pq_end in arr_at:
            spend = sum((sm.get(m, Decimal(0)) for m in _months(pq_start, dt.date(pq_start.year, pq_start.month + 2, 1))),
                        Decimal(0))
            net = arr_at[end] - arr_at[pq_end]
            quarters.append((q, net, spend, float(net) / float(spend) if spend else None))
    assert quarters
    assert_same_rows(metrics_jobs.arr_sales_efficiency(spark, small_dir), quarters)
