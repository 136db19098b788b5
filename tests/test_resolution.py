"""Dimension value resolution: normalization, stages and fuzzy candidates."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

from pyspark.sql import functions as F

from orderlake.plans import resolution as R


def test_normalize(spark):
    forms = {
        "  'West Coast' ": "west coast", "food_and-drink": "food and drink", "Québec!!": "québec", "a&b": "a b", "  ": "",
        "北京 市": "北京 市", "x\t\ty": "x y", "`quoted`": "quoted", "“Both”": "both",
    }
    df = spark.createDataFrame([(s,) for s in forms], "s string")
    assert {r.s: r.n for r in df.select("s", R.normalize(F.col("s")).alias("n")).collect()} == forms


def test_pairs_that_meet_hold_all_similar_ones(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghijklmnop é\U0001f600", k=rng.randint(3, 25))) for _ in range(60)]
    typed = [t for text in texts for t in (text, text[:4] + text[5:], text[::-1], text + "xyz"[:rng.randint(0, 3)])]
    frames = [spark.createDataFrame([(t,) for t in found], f"{name} string") for found, name in ((typed, "norm"), (texts, "vnorm"))]
    met = {tuple(r) for r in R.similar_pairs(*frames).select("norm", "vnorm").collect()}
    similar = {(a, b) for a in typed for b in texts if SequenceMatcher(a=a, b=b).ratio() >= 0.82}
    assert len(similar) > 60 and similar <= met and len(met) < len(typed) * len(texts) / 10


def test_resolution_statuses(spark):
    stores = spark.createDataFrame([("s1", "West", "CA"), ("s2", "west ", "NV"), ("s3", "Pacific", "Oregon")],
                                   "store_id string, region string, state string")
    items = spark.createDataFrame([("i1", "Beverages", "Oregon")], "item_id string, category string, brand string")
    terms = spark.createDataFrame([
        (1, "t", "Pacific", None), (2, "t", "WEST", None), (3, "t", "Oregon", None), (4, "t", "Oregon", "item__brand"),
        (5, "t", "Beverage", None), (6, "t", "zz", None), (7, "t", "nothing like it", None)],
        "term_id bigint, tenant_id string, raw_text string, dimension_hint string")
    out = {}
    for r in R.resolve_terms(terms, R.governed_values(stores, items)).collect():
        out.setdefault(r.term_id, []).append(r)
    assert [(r.status, r.value) for r in out[1]] == [("RESOLVED", "Pacific")]
    assert {r.status for r in out[2]} == {"AMBIGUOUS"} and len(out[2]) == 2  # 'West' and 'west ' both normalize
    assert {r.status for r in out[3]} == {"AMBIGUOUS"}  # a state and a brand
    assert [(r.status, r.dimension) for r in out[4]] == [("RESOLVED", "item__brand")]
    assert out[5][0].status == "CANDIDATES" and out[5][0].value == "Beverages"
    assert out[5][0].score == round(SequenceMatcher(a="beverage", b="beverages").ratio(), 4)
    assert [r.status for r in out[6]] == ["NOT_FOUND"]
    assert [r.status for r in out[7]] == ["NOT_FOUND"]
