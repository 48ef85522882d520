"""Writing a post table out as CSV export files, one per export_file, for reader tests."""

from __future__ import annotations

import csv
import os

from fedipost.sources.csv import POST_CSV_COLUMNS


def write_exports(posts, root: str) -> None:
    files: dict[str, list] = {}
    for r in posts.orderBy("export_file", "line_no").collect():
        files.setdefault(r["export_file"], []).append(r)
    for name, recs in files.items():
        target = os.path.join(root, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, lineterminator="\n")
            w.writerow(POST_CSV_COLUMNS)
            for r in recs:
                w.writerow(["" if r[c] is None else r[c] for c in POST_CSV_COLUMNS])
