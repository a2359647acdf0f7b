"""Physical plan shape: pushdown, pruning, top-k and join strategies stay as designed."""

import re

import pytest

from rillet.plans import catalog, conversations, events, ingest, posts, reports, tickets


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(events.daily_event_category_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_type)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "event_type:string,event_timestamp:string"


def test_catalog_is_one_scan_and_one_shuffle(spark, small_dir):
    plan = _plan(catalog.directory_size_rollup(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("fn", [
    events.top_event_types_per_day, ingest.count_files_by_prefix, ingest.path_type_counts, catalog.search_paths,
    posts.lookup_posts, posts.post_lookup, tickets.attach_ticket_context, tickets.apply_review_decisions,
    conversations.attach_latest_user_message, conversations.fold_support_state, conversations.attach_step_config,
    reports.assemble_reports,
])
def test_no_pairwise_joins(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
