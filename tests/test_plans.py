"""Physical plans: relational and text jobs stay in the JVM and scan only the columns they use."""

from __future__ import annotations

import pytest

from forum_analytics.plans import  text_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_comments_are_filtered_by_community_where_they_are(spark, sf_small):
    plan = _plan(text_jobs.lexicon_sentiment(spark, sf_small))
    assert "hashpartitioning(subreddit" not in plan


@pytest.mark.parametrize("job", [text_jobs.lexicon_sentiment, text_jobs.document_embeddings], ids=lambda j: j.__name__)
def test_tokens_are_exploded_and_grouped_once(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert plan.count("Generate ") == 1
    # Documents stay where the deduplication put them: comments are shuffled once.
    assert plan.count("hashpartitioning(id") == 1
