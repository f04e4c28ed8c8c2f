"""Physical plan properties of the core jobs, and independence from partitioning."""

import pytest

from kindred.plans import posts, vocabulary


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_reaches_the_scan(spark, sf001):
    plan = _plan(vocabulary.forward_index(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<lang:string,text:string,user:struct<id_str:string,description:string>>" in plan


def test_top_terms_limit_applies_before_the_shuffle(spark, sf001):
    plan = _plan(vocabulary.edges(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
