"""Deal versions, report corrections and links by amount, against plain-Python readings of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closebook.config import PRODUCTS
from closebook.operators import history
from closebook.plans import live_jobs
from closebook.schemas import FLASH_COLUMNS
from tests import flash_bruteforce as bf

STATE = [c for c in FLASH_COLUMNS if c not in ("file", "upload_id")]


def versions_by_hand(rows):
    covering, states = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        covering[r["period"]].add(r["upload_id"])
        states[r["period"], r["opp_id"], r["upload_id"]].append(tuple(r[c] for c in STATE))
    out = []
    for period, opp_id in {k[:2] for k in states}:
        uploads, last = sorted(covering[period]), None
        for upload, following in zip(uploads, [*uploads[1:], None]):
            state = states.get((period, opp_id, upload))
            if state and last and collections.Counter(state) == collections.Counter(last["state"]):
                last["to"] = following
                continue
            changed = state and last and sorted(
                c for i, c in enumerate(STATE)
                if collections.Counter(r[i] for r in state) != collections.Counter(r[i] for r in last["state"]))
            last = state and {"from": upload, "to": following, "state": state, "changed": changed}
            if last:
                out.append((period, opp_id, last))
    total, won = STATE.index("total_acv_usd"), STATE.index("is_closed_won")
    return [(p, o, v["from"], v["to"], len(v["state"]), sum(r[total] for r in v["state"]),
             sum((r[total] for r in v["state"] if r[won]), Decimal(0)), v["changed"]) for p, o, v in out]


def test_values_that_change_places_are_a_new_version(spark):
    def row(upload, geo, tier, stage):
        return (dt.date(2026, 1, 1), "a", upload, geo, tier, stage, Decimal(1))
    rows = [row(1, None, "x", "y"), row(1, "x", None, "z"), row(2, None, "x", "z"), row(2, "x", None, "y"),
            row(3, "x", None, "y"), row(3, None, "x", "z"), row(3, None, "x", "z")]
    deals = spark.createDataFrame(rows, "period date, opp_id string, upload_id bigint, geo string, tier string, stage string, total_acv_usd decimal(20,6)")
    deals = deals.withColumns({c: F.lit(None).cast("string") for c in FLASH_COLUMNS if c not in deals.columns and c != "is_closed_won"})
    found = history.deal_versions(deals.withColumn("is_closed_won", F.lit(None).cast("boolean"))).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.deal_rows, r.won_acv_usd) for r in found] == [(1, 2, 2, 0), (2, 3, 2, 0), (3, None, 3, 0)]
    assert found[0].changed is None and found[1].changed == [] and {"geo", "stage", "tier", "total_acv_usd"} <= set(found[2].changed)


def changes_by_hand(spark, tables):
    def values(rows):
        out = collections.Counter()
        for r in rows:
            if r["is_closed_won"]:
                for p in PRODUCTS:
                    out["product", r["period"], None, p, None] += r[f"{p}_sl"] + r[f"{p}_cpi"]
                if r["geo"] is not None:
                    out["geo", r["period"], r["geo"], None, None] += r["total_acv_usd"]
                    if r["new_vs_existing"] is not None:
                        out["new_existing", r["period"], r["geo"], None, r["new_vs_existing"]] += r["total_acv_usd"]
        return out
    bookings = [r.asDict() for r in live_jobs.live_bookings_history(spark, tables).collect()]
    uploads = collections.defaultdict(list)
    for r in bf.deal_rows(tables):
        uploads[r["upload_id"]].append(r)
    before, out = values(bookings), []
    out += [(None, *k, v, v) for k, v in before.items() if v]
    for upload, rows in sorted(uploads.items()):
        months = {r["period"] for r in rows}
        bookings = [r for r in bookings if r["period"] not in months] + rows
        after = values(bookings)
        out += [(upload, *k, after[k], after[k] - before[k]) for k in {*after, *before} if after[k] != before[k]]
        before = after
    return out


def links_by_hand(rows, deals):
    pairs = sorted((abs(r[4] - d[3]), r[0], r[1], d[0]) for r in rows for d in deals
                   if r[2] is not None and r[2:4] == d[1:3] and abs(r[4] - d[3]) * 20 <= abs(d[3]))
    used_rows, used_deals, out = set(), set(), []
    for gap, file, row_no, opp_id in pairs:
        if (file, row_no) not in used_rows and opp_id not in used_deals:
            used_rows.add((file, row_no))
            used_deals.add(opp_id)
            out.append((file, row_no, opp_id, gap))
    return out


ROWS = "file string, row_no int, ucid string, period date, total_acv_usd decimal(20,6)"
DEALS = "opp_id bigint, ucid string, period date, total_acv_usd decimal(20,6)"
