"""Tests for physical plan properties that affect performance at scale."""

import re
import uuid

import pytest

from orbitsift.plans import catalog, downloads, feed, messages
from tests.support import get_executed_plan, make_message_row, payload, write_data_dir


@pytest.fixture
def plan_of(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    settings({"spark.sql.debug.maxToStringFields": "99"})
    return lambda query: get_executed_plan(query(spark, sample_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(catalog.large_sunward_by_class)
    assert "GreaterThan(diameter,1000.0), LessThan(q,0.5)" in plan
    assert "ReadSchema: struct<diameter:double,q:double,class:string>" in plan


def test_logical_plan_is_independent_of_table_size(spark, tmp_path):
    plans = set()
    for num_rows in (3, 40_000):
        log_rows = [
            make_message_row(n, payload(uuid.uuid4().hex)) for n in range(num_rows)
        ]
        data_dir = write_data_dir(tmp_path / str(num_rows), approach_messages=log_rows)
        plan = (
            messages.decode_messages(spark, data_dir)
            ._jdf.queryExecution()
            .optimizedPlan()
        )
        plans.add(re.sub(r"#\d+", "", plan.toString()))
    assert len(plans) == 1 and "Repartition" not in plans.pop()


def test_delivery_audit_prunes_payload_and_avoids_window(plan_of):
    plan = plan_of(messages.topic_delivery_audit)
    assert "payload" not in plan and "Window" not in plan


def test_type_inference_casts_integers_only_to_bigint(plan_of):
    plan = plan_of(downloads.csv_inferred_types)
    assert set(re.findall(r"try_cast\(text#\d+ as (\w+)\)", plan)) == {"bigint"}


def test_top_n_limit_is_applied_before_window(plan_of):
    plan = plan_of(catalog.largest_bodies)
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")
    assert "Exchange" not in plan


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    plan = plan_of(catalog.largest_per_class)
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    "query",
    [
        catalog.rolling_albedo_stats,
        catalog.rolling_albedo_by_class,
        catalog.nearest_to_epoch,
    ],
)
def test_full_table_windows_use_one_multi_partition_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query",
    [
        downloads.catalog_hazard_changes,
        downloads.csv_inferred_types,
        feed.all_listed_approaches,
        feed.approach_forecast_revisions,
        feed.feed_day_coverage,
        feed.ten_day_outlook,
        messages.approx_distinct_bodies,
        messages.body_approach_history,
        messages.closest_approaches_per_day,
        messages.frequent_bodies,
        messages.hazard_watchlist,
    ],
)
def test_text_is_parsed_once_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert len(re.findall(r"from_json\(|regexp_extract_all\(", plan)) == 1
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)
