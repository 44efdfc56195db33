"""Answers known at the moment of a request, against a search through all of them."""

from __future__ import annotations

import datetime as dt
import random

from dxflow.config import LIFESTYLE
from dxflow.operators.asof import known_then
from dxflow.plans.features import lifestyle_features_as_of
from dxflow.sources.tables import read_table


def _time(hour: int | None) -> dt.datetime | None:
    return None if hour is None else dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)


def test_requests_get_what_was_known_then(spark):
    draw = random.Random(4)
    feed = [(draw.choice(["a", "b", None]), draw.choice([None, "", "x", "y"]), draw.choice([None, "p"]), draw.randint(0, 6), draw.randint(0, 9)) for _ in range(60)]
    requests = [(i, draw.choice(["a", "b", "c", None]), draw.randint(-1, 10), "old") for i in range(40)] * 2
    found = known_then(
        spark.createDataFrame([(i, k, _time(t), v, "kept") for i, k, t, v in requests], "n int, k string, t timestamp, v string, row string"),
        spark.createDataFrame([(k, v, w, _time(u), _time(r)) for k, v, w, u, r in feed], "k string, v string, w string, u timestamp, r timestamp"),
        ["v", "w"], "k", "t", "r", "u",
    )
    assert found.columns == ["n", "k", "t", "row", "v", "w"]
    want = []
    for n, key, asked, _v in requests:
        known = [row for row in feed if row[0] == key is not None and row[4] <= asked]
        best = min(known, key=lambda r: (-r[3], -r[4], r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""), default=[None] * 3)
        want.append((n, best[1] or "", best[2] or ""))
    assert sorted((r.n, r.v or "", r.w or "") for r in found.collect()) == sorted(want)


def test_all_requests_at_one_moment_see_the_table_of_that_moment(spark, odd_dir):
    feed = read_table(spark, odd_dir, "lifestyle_updates")
    moment = feed.selectExpr("timestamp_seconds(avg(unix_seconds(received_at))) AS t").first().t
    keys = feed.select("record_id").where("record_id IS NOT NULL").distinct().selectExpr("record_id", f"timestamp_micros({int(moment.timestamp() * 1e6)}L) AS t")
    found = known_then(keys, feed, [*LIFESTYLE, "updated_at"], "record_id", "t", "received_at", "updated_at")
    table = lifestyle_features_as_of(spark, odd_dir, moment.astimezone(dt.timezone.utc))
    present = found.where("updated_at IS NOT NULL").select("record_id", *LIFESTYLE, "updated_at")
    assert present.exceptAll(table).count() == table.exceptAll(present).count() == 0 < table.count()
