"""Laws stated for the jobs, checked over many generated or real inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnscope.functions.text import INTENT_KEYWORDS, route_intent
from churnscope.operators.quality import AcceptanceError
from churnscope.plans import customers, reports

# Fragments of questions made up for the test: keywords, filler and spaces.
FRAGMENTS = [w for _, words in INTENT_KEYWORDS for w in words] + [
    "请问", "多少", "Users", "rate", "是", "？", "How", "的", "　", "abc"]


def _variant(rng: random.Random, text: str) -> str:
    out = []
    for ch in text:
        if rng.random() < 0.3:
            out.append(" " * rng.randint(1, 3))
        out.append(ch.upper() if rng.random() < 0.5 else ch.lower())
    return "".join(out)


def test_ascii_case_and_spaces_never_change_the_intent(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        base = "".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(1, 4)))
        rows.append((i, base, _variant(rng, base)))
    df = spark.createDataFrame(rows, "id long, base string, variant string")
    diff = df.filter(route_intent("base") != route_intent("variant"))
    assert diff.count() == 0, diff.take(5)


def test_strict_acceptance_stops_on_repeated_ids(spark, sf_dir):
    cleaned = customers.clean_profiles(spark, sf_dir)
    repeated = cleaned.count() - cleaned.select("CustomerID").distinct().count()
    report = {r["check"]: r for r in customers.acceptance_report(spark, sf_dir).collect()}
    assert report["duplicate_customer_ids"]["observed"] == repeated
    if repeated:
        with pytest.raises(AcceptanceError):
            customers.acceptance_report(spark, sf_dir, strict=True)
        with pytest.raises(AcceptanceError):
            reports.topic_segment_reports(spark, sf_dir, strict=True)


def test_reports_reject_dimensions_outside_the_allow_list(spark, sf_dir):
    with pytest.raises(ValueError):
        customers.segment_analysis(spark, sf_dir, dimension="Gender")
    with pytest.raises(ValueError):
        customers.cross_analysis(spark, sf_dir, "TenureGroup", "TenureGroup")
    ok = customers.segment_analysis(spark, sf_dir, dimension="CityTier")
    assert sorted(r["sort_order"] for r in ok.collect()) == list(range(1, ok.count() + 1))
    assert ok.filter(F.col("segment").isNull()).isEmpty()
