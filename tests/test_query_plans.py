"""Tests for the query plan properties that the jobs rely on at scale, with auto-broadcast disabled."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, when

from starmart.operators.joins import fan_out_join, skew_join
from starmart.reports.queries import top_products_per_category
from starmart.repurchase.labels import label_rows
from starmart.schema import conform
from starmart.storage.scratch import materialize
from starmart.warehouse.derived import derived_star
from starmart.warehouse.model import FATO_CONTAS_RECEBER, FATO_VENDA
from starmart.warehouse.slice import (
    SLICE_COLUMNS,
    month_changes,
    sale_totals,
    slice_rows,
)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with lowered size thresholds, so small data gets cluster-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def skewed(cluster):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return cluster.range(300_000, numPartitions=12).withColumn("key", key)


def final_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_join_splits_hot_key_between_two_aggregations(skewed):
    def is_skew_optimized(join_fn) -> bool:
        joined_df = join_fn(skewed, skewed.groupBy("key").count(), "key", "left")
        return "skew=true" in final_plan(joined_df.groupBy("key").sum("id", "count"))

    assert is_skew_optimized(skew_join)
    assert not is_skew_optimized(DataFrame.join)


def test_fan_out_join_splits_skewed_child_partitions(cluster, skewed):
    joined_df = fan_out_join(cluster.range(6000).toDF("key"), skewed, "key")
    assert "skew=true" in final_plan(joined_df.agg(F.sum("id")))


def test_fan_out_join_reuses_shuffle_for_matched_and_unmatched_parents(cluster):
    parents_df = materialize(
        cluster.range(6).selectExpr("id AS parent", "nullif(id, 5) AS key")
    )
    children_df = cluster.range(4).selectExpr("id AS child", "id DIV 2 AS key")
    joined_df = fan_out_join(parents_df, children_df, "key")
    assert re.search(r"ReusedExchange \[parent#", final_plan(joined_df))
    assert sorted(row.parent for row in joined_df.collect()) == [0, 0, 1, 1, 2, 3, 4, 5]


def test_month_changes_does_not_shuffle_value_columns(cluster):
    def make_month_slice(start_id: int) -> DataFrame:
        overrides = {"cliente": col("id"), "ano": lit(2025), "mes": lit(1)}
        columns = dict.fromkeys(SLICE_COLUMNS, lit(None)) | overrides
        return conform(
            cluster.range(start_id, start_id + 5).withColumns(columns), SLICE_COLUMNS
        )

    changes_df = month_changes(make_month_slice(0), make_month_slice(2))
    assert not re.search(r"Exchange .*cliente", final_plan(changes_df))
    assert changes_df.collect() == [(2025, 1, 5, 2, 2, 5, True)]


def test_label_rows_splits_partition_skewed_by_customer_and_date(skewed):
    sales_df = skewed.withColumns(
        {
            "id_dim_cliente": col("key"),
            "data_venda": date_from_unix_date(col("key").cast("int")),
        }
    )
    labelled_df = label_rows(sales_df, ["id"])
    assert "skew=true" in final_plan(labelled_df.agg(F.sum("target_recompra_90d")))


def test_only_date_dimension_is_explicitly_broadcast(cluster, tiny_dir):
    star = derived_star(cluster, tiny_dir)
    step_dfs = (sale_totals(star), star.read(FATO_CONTAS_RECEBER), slice_rows(star))
    plan = "".join(map(final_plan, step_dfs))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    broadcast_joins = re.findall(r"BroadcastHashJoin .*", plan)
    assert broadcast_joins and all("[data#" in join for join in broadcast_joins)


def test_null_and_date_filters_are_pushed_down_to_sales_scans(cluster, tiny_dir):
    plan = final_plan(derived_star(cluster, tiny_dir).read(FATO_VENDA))
    pushed_filters = dict(
        re.findall(r"/(\w+)\.parquet\].*PushedFilters: \[(.*?)\]", plan)
    )
    for column in ("id_produto", "id_nota_fiscal"):
        assert f"IsNotNull({column})" in pushed_filters["item_nota_fiscal"]
    for predicate in (
        "IsNotNull(id_cliente)",
        "GreaterThanOrEqual(data_venda",
        "LessThan(data_venda",
    ):
        assert predicate in pushed_filters["nota_fiscal"]


def test_key_range_filter_is_pushed_through_skew_join(cluster, tiny_dir):
    line_items_df = cluster.read.parquet(f"{tiny_dir}/item_nota_fiscal.parquet")
    invoice_ids_df = (
        cluster.range(99).toDF("id_nota_fiscal").filter("id_nota_fiscal < 50")
    )
    plan = (
        skew_join(line_items_df, invoice_ids_df, "id_nota_fiscal")
        ._jdf.queryExecution()
        .toString()
    )
    assert "LessThan(id_nota_fiscal,50)" in plan


def test_slice_rows_computes_each_input_once(cluster, tiny_dir):
    files = slice_rows(derived_star(cluster, tiny_dir)).inputFiles()
    source_files = {
        file.rpartition("/")[2] for file in files if "starmart-rows-" not in file
    }
    assert source_files == {"situacao_titulo.parquet", "forma_pagamento.parquet"}


def test_sale_totals_prunes_unused_source_columns(cluster, tiny_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        final_plan(sale_totals(derived_star(cluster, tiny_dir))),
    )
    scanned_columns = {
        column.split("#")[0] for scan in scans for column in scan.split(",")
    }
    assert "valor_venda_real" in scanned_columns
    assert not scanned_columns & {
        "nome",
        "razao_social",
        "cpf",
        "descricao",
        "valor_unitario",
        "valor",
    }


def test_top_products_applies_window_group_limit_before_shuffle(cluster, tiny_dir):
    plan = final_plan(top_products_per_category(cluster, tiny_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
