"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from monthcast.queries.listing import all_queries

QUERIES = all_queries()


@pytest.fixture
def explain(spark, data_dir, capsys):
    """Return a function that captures a query's plan as if on a cluster, with no table small enough to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_plan(name, mode="simple"):
        result_df = QUERIES[name](session, data_dir)
        capsys.readouterr()
        result_df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", ["training_table", "training_table_two_input"])
def test_features_avoid_joins_python_udfs_and_wide_row_shuffles(explain, name):
    plan = explain(name)
    assert not re.search("Join|Python|SinglePartition", plan)
    assert plan.count("Exchange") == 4
    assert "lag(" not in plan[plan.index("Exchange") :]


def test_scans_push_down_origin_filter_and_prune_columns(explain):
    scans = [
        line for line in explain("feature_table").splitlines() if "FileScan" in line
    ]
    assert len(scans) == 3
    assert all(
        "EqualTo(origen,Portal)" in scan
        and "loaded_at" not in scan
        and "view_id" not in scan
        for scan in scans
    )


def test_first_rollup_shuffle_is_preaggregated_and_partitioned_by_value(explain):
    plan = explain("daily_rollup")
    first_shuffle = plan[plan.rindex("Exchange") :]
    assert re.match(
        r"Exchange hashpartitioning\(site_id#\w+, fechafiltro#\w+, sessions#",
        first_shuffle,
    )
    assert "partial_sum" in first_shuffle


@pytest.mark.parametrize("name", ["top_movers"])
def test_rankings_apply_group_limit_before_shuffle(explain, name):
    assert re.search(r"WindowGroupLimit .*Partial", explain(name))


@pytest.mark.parametrize("name", ["window_features"])
def test_codegen_methods_stay_below_jit_size_limit(explain, name):
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", explain(name, "codegen"))
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) < 8000
