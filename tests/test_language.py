"""Language profiles and detection: held-out accuracy, stable labels, unknown text."""

from __future__ import annotations

from _frames import one_col

from fedipost.operators import language as G
from fedipost.plans import language


def test_held_out_accuracy(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        rows = {r["lang"]: r for r in language.evaluate_language_detector(spark, f"{data_root}/{sf}").collect()}
        assert rows["all"]["accuracy"] >= 0.95, sf
        assert all(r["accuracy"] >= 0.90 for r in rows.values()), sf


def test_labels_depend_only_on_text(spark, small):
    profiles = language.fitted_profiles(spark, small)
    # Short texts made up for the test.
    texts = ["the crowds gathered near the embassy", "la foule devant l'ambassade", "", None, "1234 !!", "🔥🔥"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "k int, t string")
    a = {r["k"]: r["lang"] for r in G.detect_language(df, profiles, ["k"], "t").collect()}
    b = {r["k"]: r["lang"] for r in G.detect_language(df.repartition(3), profiles, ["k"], "t").collect()}
    assert a == b
    n = len(texts)
    assert all(a[i] == a[i + n] for i in range(n))
    assert a[2] == a[3] == a[4] == a[5] == "unknown"
    assert a[0] == "en"


def test_profile_log_probs_are_integers(spark, small):
    p = language.fit_language_profiles(spark, small)
    assert dict(p.dtypes)["log_prob"] == "bigint"
    assert p.where("count < 1").count() == 0
    assert one_col(spark, ["x"]).count() == 1
