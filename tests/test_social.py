from __future__ import annotations

import pytest
from sparkloom.operators import reports


TWEET_SCHEMA = ("tweet_id long, user struct<screen_name:string, followers_count:int>, "
                "entities struct<hashtags:array<struct<text:string>>>")


def test_reports_hand_cases(spark):
    # Made-up tracts and repositories for the test.
    tracts = spark.createDataFrame([("IA", 5), ("IA", 7), ("TX", 20), ("USPS", None)], "state string, aland long")
    assert [tuple(r) for r in reports.top_land_area(tracts).collect()] == [("TX", 20), ("IA", 12), ("USPS", None)]
    repos = spark.createDataFrame([("a", "Java", 3), ("b", "Java", 9), ("c", "Java", 9), ("d", "C", 0),
                                   ("e", None, None)], "repository string, language string, stars int")
    got = {r.language: tuple(r) for r in reports.language_summary(repos).collect()}
    assert got == {"Java": ("Java", 3, "b", 9), "C": ("C", 1, "", 0), "": ("", 1, "", 0)}
