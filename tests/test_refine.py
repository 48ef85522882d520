"""The complete run from CSV to CSV, with services that stop half-way."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from _csv_helpers import write_exports

from fedipost.functions import labels as L
from fedipost.plans.pipeline import Resources, refine_posts

KEY = ["export_file", "line_no"]


def service(folder, make, fail=lambda text: False):
    """A made-up service that notes each request as a file, and answers or fails."""
    os.makedirs(folder, exist_ok=True)

    def call(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
            with open(os.path.join(folder, key), "a") as f:
                f.write("x")
            failed = fail(text)
            rows.append({**make(text, failed), "request_key": key, "error": "HTTP 429" if failed else None, "replied_at": pd.Timestamp("2026-04-02")})
        return pd.DataFrame(rows)

    return call


def sent(folder):
    return {f: os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)}


def test_services_are_asked_once_and_a_rerun_asks_only_what_failed(spark, small, scratch):
    posts = spark.read.parquet(f"{small}/post_exports.parquet")
    write_exports(posts, f"{scratch}/in")
    logs = f"{scratch}/translations", f"{scratch}/stances"

    def run(name, fail):
        translate = service(f"{scratch}/t-{name}", lambda t, bad: {"detected_source": "xx", "translated": None if bad else f"rally {len(t)}"}, fail)
        stance = service(f"{scratch}/s-{name}", lambda t, bad: {"model": L.DEFAULT_STANCE_MODEL, "reply": None if bad else "Neutral"}, fail)
        rows = refine_posts(spark, f"{scratch}/in", small, f"{scratch}/out", f"{scratch}/pending-{name}", translate, stance, logs).collect()
        return rows, sent(f"{scratch}/t-{name}"), sent(f"{scratch}/s-{name}"), spark.read.parquet(f"{scratch}/pending-{name}").collect()

    def odd(text):
        return len(text) % 3 == 0

    rows, translated, asked, pending = run("first", odd)
    assert len(rows) == posts.count() and translated and asked
    assert {*translated.values(), *asked.values()} == {1}
    assert pending and {r["last_error"] for r in pending} == {"HTTP 429"}
    again, translated_again, asked_again, pending_again = run("second", lambda text: False)
    failed = {s: {r["request_key"] for r in pending if r["service"] == s} for s in ("translation", "stance")}
    assert translated_again.keys() == failed["translation"] and not pending_again
    # What was not translated before now has a new text, and so a new stance request.
    assert not asked_again.keys() & (asked.keys() - failed["stance"])
    third, *calls, _ = run("third", odd)
    assert calls == [{}, {}] and sorted(map(str, third)) == sorted(map(str, again))
    assert {r["stance_category"] for r in third if r["sentiment_text"] is not None} == {"Neutral"}
    assert all(r["original_text"] == r["sentiment_text"] or r["sentiment_text"].startswith("rally") for r in third if r["sentiment_text"])
