"""Tests for the physical plan properties needed to scale to large, skewed inputs."""

import re

import pytest
from factlake.cli import discover_queries
from factlake.plans.concepts.propagation import build_frontier_pairs
from factlake.plans.marts.models import Models
from factlake.plans.screener.screens import screen
from factlake.runtime.scratch import materialize
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_mart_reduces_facts_before_each_shuffle(spark, odd_dir):
    plan = get_physical_plan(Models.from_folder(spark, odd_dir).annual_mart())
    assert "EqualTo(fp,FY)" in plan
    assert "sha1" not in plan
    assert plan.count("BroadcastExchange") == 1
    assert plan.count("Exchange hashpartitioning") == 4
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 3


def test_documents_are_parsed_once_without_python_udfs(spark, odd_dir):
    plan = get_physical_plan(
        discover_queries()["flatten_company_facts"](spark, odd_dir)
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_screen_avoids_global_sort(spark, odd_dir):
    plan = get_physical_plan(discover_queries()["screen_top_companies"](spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_tag_check_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(
        discover_queries()["uncovered_revenue_tags"](spark, odd_dir)
    )
    assert "ReadSchema: struct<taxonomy:string,raw_tag:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "concept_coverage",
        "load_volume_anomalies",
        "valuation_ratios",
    ],
)
def test_grids_and_date_ranges_use_equi_joins(spark, odd_dir, name):
    plan = get_physical_plan(discover_queries()[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_tag_pairs_for_hot_key_are_distributed_across_partitions(spark):
    tags_df = spark.range(3000).selectExpr(
        "struct(1L AS cik, 5D AS value) AS reading",
        "'us-gaap' AS taxonomy",
        "string(id) AS raw_tag",
        "2L AS issuers",
        "if(id < 1500, struct('Sales' AS source_tag), NULL) AS source",
        "if(id < 1500, 0, NULL) AS hops",
    )
    partition_ids_df = build_frontier_pairs(materialize(tags_df)).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1500 * 1500
    assert len(partition_sizes) == 4 and max(partition_sizes) < sum(partition_sizes) / 2
