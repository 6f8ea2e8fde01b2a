"""Physical plan checks that ensure queries scale to tables of any size."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from opsmetrics.catalog import QUERIES
from opsmetrics.config import NIGHTLY_RUN_TIME
from opsmetrics.operators import joins
from opsmetrics.operators.ordered import (
    MAX_GROUP_ROWS,
    Timeline,
    top_k,
    with_history,
    with_next,
)
from opsmetrics.plans.census import history
from opsmetrics.plans.denials.fact import build_denial_fact_rows
from opsmetrics.plans.labor.reports import build_staffing_report
from opsmetrics.plans.providers.practices import with_practice_shares
from opsmetrics.plans.receivables.aging_metric import (
    build_aging_metric_rows,
    get_load_window,
)
from opsmetrics.sources.readers import Sources
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
    session_settings,
    force_shuffle_partitions,
)
from tests.test_ordered_operators import ORDERED_QUERIES

RUN_DAY = date(2024, 6, 11)
NUM_ROWS = 3 * MAX_GROUP_ROWS

CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")
GLOBAL_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)"
)
AMOUNT_SHUFFLE_PATTERN = re.compile(r"Exchange\nInput[^\n]* amount#")
COPIES_BROADCAST_PATTERN = re.compile(r"BroadcastExchange\nInput[^\n]*copies")


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing so the small sample tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def tables(spark) -> Sources:
    return Sources(spark, sample_folder("sf0.001"))


@pytest.fixture
def one_hot_key(spark):
    """Yield a skewed DataFrame where half the rows have key 0, with 16 shuffle partitions configured."""
    with force_shuffle_partitions(spark, 16):
        yield spark.range(NUM_ROWS, numPartitions=8).withColumn(
            "k", F.col("id") * (F.col("id") % 2)
        )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def get_table_scans(df, table: str) -> list[str]:
    """Return the physical plan's scan nodes for a source table."""
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if f"/{table}.parquet" in node
    ]


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in a plan."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput([^\n]*)", plan)
    ]


def max_partition_share(df) -> float:
    """Return the row count of the largest output partition as a fraction of NUM_ROWS."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max() / NUM_ROWS


def test_patterns_detect_cross_joins_and_global_windows(spark):
    ids_df = spark.range(3)
    assert CROSS_JOIN_PATTERN.search(
        get_physical_plan(
            ids_df.join(ids_df.toDF("other"), F.col("id") < F.col("other"))
        )
    )
    assert GLOBAL_WINDOW_PATTERN.search(
        get_physical_plan(ids_df.selectExpr("sum(id) OVER (ORDER BY id)"))
    )
    assert GLOBAL_WINDOW_PATTERN.search(
        get_physical_plan(ids_df.selectExpr("sum(id) OVER ()"))
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not name.startswith(("stream_", "warehouse_"))]
)
def test_plans_have_no_cross_joins_global_windows_or_python_udfs(
    spark, written_plans, name
):
    result_plan = get_physical_plan(QUERIES[name](spark, sample_folder("sf0.001")))
    assert written_plans or not name.endswith(("_load", "_backfill", "_refresh"))
    for plan in (*written_plans, result_plan):
        assert not (
            CROSS_JOIN_PATTERN.search(plan)
            or GLOBAL_WINDOW_PATTERN.search(plan)
            or re.search("EvalPython|InPandas", plan)
        )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_building_ordered_query_triggers_no_spark_jobs(spark, name):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    QUERIES[name](spark, sample_folder("sf0.001"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.range(1).count()
    assert get_job_ids(name) == []


def test_aging_load_scans_once_with_pushdown_and_does_not_shuffle_balances(tables):
    metric_df = build_aging_metric_rows(
        tables, NIGHTLY_RUN_TIME, get_load_window(RUN_DAY)
    )
    [scan] = get_table_scans(metric_df, "ar_history")
    assert "GreaterThanOrEqual(ar_history_date,2024-04-01T00:00)" in scan
    assert "GreaterThan(ar_amount_active,0.00)" in scan
    assert "transaction_id" not in scan
    assert not AMOUNT_SHUFFLE_PATTERN.search(get_physical_plan(metric_df))


def test_aging_metric_is_unchanged_when_mappings_exceed_broadcast_threshold(
    tables, monkeypatch
):
    broadcast_df = build_aging_metric_rows(tables, NIGHTLY_RUN_TIME)
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    shuffled_df = build_aging_metric_rows(tables, NIGHTLY_RUN_TIME)
    assert COPIES_BROADCAST_PATTERN.search(get_physical_plan(broadcast_df))
    assert AMOUNT_SHUFFLE_PATTERN.search(
        get_physical_plan(shuffled_df)
    ) and not COPIES_BROADCAST_PATTERN.search(get_physical_plan(shuffled_df))
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)


@pytest.mark.parametrize("hot_provider", ["5~7000", None])
def test_hot_or_null_provider_causes_no_skew_without_broadcast_or_aqe(
    spark, tables, one_hot_key, monkeypatch, hot_provider
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    provider_id = F.when(F.col("k") == 0, F.lit(hot_provider)).otherwise(
        F.col("k").cast("string")
    )
    columns = {
        "billing_provider_id": provider_id,
        "department_id": F.lit("5~1"),
        "post_date": F.lit(RUN_DAY),
    }
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_share(
                with_practice_shares(one_hot_key.withColumns(columns), tables)
            )
            < 0.15
        )


def test_census_rows_with_null_visit_id_bypass_account_join(tables, monkeypatch):
    join_inputs = []
    original_with_accounts = history._with_accounts
    monkeypatch.setattr(
        history,
        "_with_accounts",
        lambda *dfs: join_inputs.append(dfs[0]) or original_with_accounts(*dfs),
    )
    census_df = history.build_census_rows(
        tables, [RUN_DAY], [RUN_DAY], NIGHTLY_RUN_TIME
    )
    assert (
        join_inputs[0].where("visit_id IS NULL").isEmpty()
        and not census_df.where("visit_id IS NULL").isEmpty()
    )


def test_enriched_census_rows_are_shuffled_once_without_derived_columns(
    tables, warehouse, written_plans
):
    history.backfill_census(tables, warehouse, NIGHTLY_RUN_TIME)
    [shuffled_columns] = [
        columns
        for columns in get_shuffled_columns(written_plans[-1])
        if {"room_id", "account_number"} <= columns
    ]
    assert not shuffled_columns & {
        "census_id",
        "census_midnight",
        "service_line",
        "updated_datetime",
    }


def test_hours_per_patient_day_shuffles_enriched_census_rows_only_on_write(
    spark, written_plans
):
    report_plan = get_physical_plan(
        QUERIES["labor_hours_per_patient_day"](spark, sample_folder("sf0.001"))
    )
    shuffles = [
        columns
        for plan in (*written_plans, report_plan)
        for columns in get_shuffled_columns(plan)
    ]
    assert sum({"room_id", "account_number"} <= columns for columns in shuffles) == 1


def test_denial_fact_requires_no_shuffle(tables):
    fact_df = build_denial_fact_rows(
        tables["denials_source"], tables["lookups"], NIGHTLY_RUN_TIME
    )
    assert not re.search(r"\bExchange\b", get_physical_plan(fact_df))


@pytest.mark.parametrize(
    "table", ["visit_cases", "adt_events", "billing_transactions", "reg_accounts"]
)
def test_staffing_report_scans_each_fact_table_once(tables, table):
    assert len(get_table_scans(build_staffing_report(tables), table)) == 1


def test_daily_census_pushes_down_date_filters(tables):
    census_df = history.build_census_rows(
        tables, [RUN_DAY], [RUN_DAY], NIGHTLY_RUN_TIME
    )
    pushed_filters = {
        "room_census": "GreaterThanOrEqual(census_datetime,2024-06-10T00:00)",
        "adt_events": "GreaterThanOrEqual(event_datetime,2024-06-11T00:00)",
    }
    for table, predicate in pushed_filters.items():
        assert {predicate in scan for scan in get_table_scans(census_df, table)} == {
            True
        }
    assert not CROSS_JOIN_PATTERN.search(get_physical_plan(census_df))


def test_ordered_operators_spread_hot_key_across_partitions(one_hot_key):
    timeline = Timeline(one_hot_key, ["k"], ["id"])
    assert max_partition_share(with_history(one_hot_key, timeline)) < 0.15
    assert max_partition_share(with_next(one_hot_key, timeline, ["id"])) < 0.15


def test_null_safe_join_to_aggregate_spreads_hot_key_across_partitions(
    spark, one_hot_key
):
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_settings):
        assert (
            max_partition_share(
                joins.null_safe_join(
                    one_hot_key, one_hot_key.groupBy("k").count(), ["k"], "left"
                )
            )
            < 0.15
        )


def test_salted_join_spreads_hot_key_without_aqe(spark, one_hot_key):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_share(
                joins.salted_join(one_hot_key, one_hot_key.groupBy("k").count(), ["k"])
            )
            < 0.15
        )


def test_top_k_applies_partial_limit_before_shuffle(one_hot_key):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(top_k(one_hot_key, ["k"], ["id"], 10, "rank")),
    )
