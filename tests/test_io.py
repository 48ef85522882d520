"""Round trips of post CSV files and saved timeline pages."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from fedipost.sources.csv import POST_CSV_COLUMNS, read_posts_csv, read_single_csv, write_single_csv
from fedipost.sources.statuses import STATUS_COLUMNS, read_statuses, write_statuses
from fedipost.plans.io import write_result

# Awkward field values made up for the test.
AWKWARD = ['say "hi"', "a,b", "line\nbreak", "cr\rhere", "crlf\r\nend", "back\\slash", 'back\\"q',
           "  padded  ", "NA", "", None, "emoji 🔥 and é"]


def test_single_csv_round_trip(spark, scratch):
    rows = [(f"2024-01-0{i % 9 + 1}", f"user{i}", t, f"https://x.example/{i}") for i, t in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in POST_CSV_COLUMNS))
    target = os.path.join(scratch, "out", "posts.csv")
    assert write_single_csv(df, target)
    assert os.path.isfile(target)
    back = read_single_csv(spark, target, POST_CSV_COLUMNS).orderBy("line_no").collect()
    assert [r["sentiment_text"] for r in back] == [None if t == "" else t for t in AWKWARD]
    assert [r["line_no"] for r in back] == list(range(1, len(AWKWARD) + 1))


def test_single_csv_skips_empty(spark, scratch):
    empty = spark.createDataFrame([], "a string")
    target = os.path.join(scratch, "none.csv")
    assert not write_single_csv(empty, target)
    assert not os.path.exists(target)


def test_result_csv_header_only_when_empty(spark, scratch):
    empty = spark.createDataFrame([], "export_file string, line_no bigint, final_text string")
    back = write_result(empty, os.path.join(scratch, "res"))
    assert back.count() == 0
    parts = [p for p in os.listdir(os.path.join(scratch, "res")) if p.endswith(".csv")]
    text = "".join(open(os.path.join(scratch, "res", p), encoding="utf-8").read() for p in parts)
    assert text.strip() == "export_file,line_no,final_text"


def test_exports_read_with_file_and_position(spark, scratch):
    import csv

    os.makedirs(os.path.join(scratch, "exports"))
    for name, texts in (("a.csv", AWKWARD[:6]), ("b.csv", AWKWARD[6:])):
        with open(os.path.join(scratch, "exports", name), "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, lineterminator="\n")
            w.writerow(POST_CSV_COLUMNS)
            for t in texts:
                w.writerow(["2024", "u", "" if t is None else t, "https://x.example"])
    got = read_posts_csv(spark, scratch).orderBy("export_file", "line_no").collect()
    assert [(r["export_file"], r["line_no"]) for r in got][:2] == [("exports/a.csv", 1), ("exports/a.csv", 2)]
    assert [r["sentiment_text"] for r in got] == [None if not t else t for t in AWKWARD]


def test_statuses_json_layouts_agree(spark, small, scratch):
    statuses = spark.read.parquet(f"{small}/statuses.parquet")
    lines = os.path.join(scratch, "lines")
    write_statuses(statuses, lines, by_timeline=True)
    from_lines = read_statuses(spark, lines)
    pages = os.path.join(scratch, "pages")
    os.makedirs(pages)
    rows = statuses.withColumn("fetched_at", F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")) \
        .toJSON().collect()
    for i in range(0, len(rows), 40):
        with open(os.path.join(pages, f"p{i}.json"), "w", encoding="utf-8") as f:
            json.dump([json.loads(r) for r in rows[i:i + 40]], f, ensure_ascii=False, indent=2)
    from_pages = read_statuses(spark, pages, pages=True)
    a = sorted((tuple(r) for r in from_lines.select(*STATUS_COLUMNS).collect()), key=str)
    b = sorted((tuple(r) for r in from_pages.select(*STATUS_COLUMNS).collect()), key=str)
    c = sorted((tuple(r) for r in statuses.select(*STATUS_COLUMNS).collect()), key=str)
    assert a == b == c


def test_files_with_a_page_per_line_are_not_read_as_one_page(spark, scratch):
    src = os.path.join(scratch, "page-lines")
    os.makedirs(src)
    with open(os.path.join(src, "a.json"), "w") as f:
        f.write('[{"id": "1"}, {"id": "2"}]\n[{"id": "3"}]\n')
    with pytest.raises(ValueError, match="pages=False"):
        read_statuses(spark, src, pages=True)
    assert {r["id"] for r in read_statuses(spark, src).collect()} == {"1", "2", "3"}


def test_malformed_json_fails_or_is_quarantined(spark, scratch):
    src = os.path.join(scratch, "bad")
    os.makedirs(src)
    with open(os.path.join(src, "a.json"), "w") as f:
        # A deliberately broken record, made up for the test.
        f.write('{"id": "1", "content": "ok", "hashtag": "x", "fetched_at": "2026-01-01T00:00:00.000000Z"}\n')
        f.write('{"id": "2", "content": \n')
    with pytest.raises(Exception):
        read_statuses(spark, src).collect()
    q = os.path.join(scratch, "quarantine")
    good = read_statuses(spark, src, quarantine_path=q)
    assert [r["id"] for r in good.collect()] == ["1"]
    assert spark.read.parquet(q).count() == 1


def test_collect_to_csv_reports_and_skips_empty(spark, small, scratch):
    from fedipost.plans.io import collect_to_csv

    statuses = spark.read.parquet(f"{small}/statuses.parquet")
    report = collect_to_csv(statuses, os.path.join(scratch, "posts.csv"), cap=25)
    assert report["kept"] == 25 and report["written"] and len(report["preview"]) == 10
    back = read_single_csv(spark, report["path"], POST_CSV_COLUMNS).count()
    assert back == 25
    none = collect_to_csv(statuses, os.path.join(scratch, "none.csv"), hashtag="no-such-tag")
    assert none == {"kept": 0, "written": False, "path": None, "preview": []}
    assert not os.path.exists(os.path.join(scratch, "none.csv"))


def test_validation_split_and_report(spark, small, scratch):
    from fedipost.operators.statuses import split_validated, validate_statuses

    v = validate_statuses(spark.read.parquet(f"{small}/statuses.parquet"))
    counts = dict(split_validated(v, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")).collect())
    clean = spark.read.parquet(os.path.join(scratch, "clean")).count()
    bad = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert clean + bad.count() == v.count()
    assert counts.get("bad_created_at", 0) == v.where("array_contains(problems, 'bad_created_at')").count()
    assert bad.where("size(problems) = 0").count() == 0


def test_continue_collection_appends_without_repeats(spark, small, scratch):
    from fedipost.operators.collection import collect_by_pages
    from fedipost.plans.io import continue_collection

    statuses = spark.read.parquet(f"{small}/statuses.parquet")
    store = os.path.join(scratch, "collected")
    first = continue_collection(statuses, store, cap=10, page_size=5)
    more = continue_collection(statuses, store, cap=33, page_size=5)
    assert continue_collection(statuses, store, cap=33, page_size=5) == 0
    got = spark.read.parquet(store).orderBy("position").collect()
    assert first == 10 and first + more == len(got) == 33
    assert [r["position"] for r in got] == list(range(1, 34))
    ids = [r["post_id"] for r in got]
    posts, _ = collect_by_pages(statuses, cap=10, page_size=5)
    assert ids[:10] == [r["post_id"] for r in posts.orderBy("raw_position").collect()]


def test_single_csv_quotes_exactly_what_needs_it(spark, scratch):
    df = spark.createDataFrame([("  padded  ", "plain", None, 'q"x', "")], "a string, b string, c string, d string, e string")
    target = os.path.join(scratch, "exact.csv")
    write_single_csv(df, target)
    text = open(target, encoding="utf-8", newline="").read()
    assert text == 'a,b,c,d,e\n"  padded  ",plain,,"q""x",\n'


def test_collection_from_pages_to_csv(spark, small, scratch):
    from fedipost.plans.io import collect_saved_pages
    from fedipost.sources.statuses import write_statuses

    write_statuses(spark.read.parquet(f"{small}/statuses.parquet"), f"{scratch}/pages", True)
    posts, report = collect_saved_pages(spark, f"{scratch}/pages", f"{scratch}/out/posts.csv", cap=7)
    rows = posts.orderBy("position").collect()
    assert report["kept"] == len(rows) == 7 and report["preview"] == [(r["username"], r["sentiment_text"]) for r in rows]
    assert os.path.isfile(f"{scratch}/out/posts.csv")
    _, report = collect_saved_pages(spark, f"{scratch}/pages", f"{scratch}/out/none.csv", hashtag="nosuchtag")
    assert report["kept"] == 0 and not os.path.exists(f"{scratch}/out/none.csv")


def test_resuming_appends_once_and_saves_its_state(spark, small, scratch):
    from fedipost.plans import timelines

    whole = [r["post_id"] for r in timelines.collect_timeline(spark, small, cap=12).orderBy("position").collect()]
    timelines.resume_collection(spark, small, cap=5, path=scratch)
    state = spark.read.parquet(f"{scratch}/state/batch=0/*").first()
    for _ in range(2):  # the second run writes nothing
        timelines.resume_collection(spark, small, state["cursor"], state["kept"], cap=12, path=scratch)
    stored = spark.read.parquet(f"{scratch}/posts/*/*").orderBy("position").collect()
    assert [r["post_id"] for r in stored] == whole and [r["position"] for r in stored] == list(range(1, 13))


def test_status_tables_are_written(spark, small, scratch):
    from fedipost.plans import timelines

    checked = timelines.validate_statuses(spark, small, f"{scratch}/v")
    bad = checked.where("NOT valid").count()
    assert spark.read.parquet(f"{scratch}/v/clean").count() == checked.count() - bad
    assert spark.read.parquet(f"{scratch}/v/quarantine").count() == bad
    first = timelines.merge_status_edits(spark, small, f"{scratch}/m")
    again = timelines.merge_status_edits(spark, small, f"{scratch}/m")
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
