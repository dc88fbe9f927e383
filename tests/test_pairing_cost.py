"""Tests for the scan and shuffle cost of joining a micro-batch to its parent rows."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from starmart.operators.keys import KeySet
from starmart.sources.extract import parquet_source
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.streaming.job import FileStreamSource
from starmart.streaming.pairing import ParentJoinBuffer
from starmart.streaming.warehouse import SalesStream
from starmart.warehouse import model
from starmart.warehouse.loads import load_tables
from starmart.warehouse.store import Warehouse
from tests.comparing import assert_same_rows
from tests.shop import create_dataframe, write_source

COLUMNS = {"id": "bigint", "parent": "bigint"}


def test_reading_released_rows_does_not_rescan_buffer(spark, folder):
    buffer = ParentJoinBuffer(folder / "waiting", COLUMNS, ["id"], "parent")
    parents = Table(folder / "parents", {"parent": "bigint"}, ["parent"], "parent")

    def process_batch(children: list, new_parents: list):
        new_parents_df = create_dataframe(spark, "parent bigint", new_parents)
        parents.merge(new_parents_df)
        children_df = create_dataframe(spark, "id bigint; parent bigint", children)
        return buffer.admit(children_df, KeySet(new_parents_df, "parent"), parents)

    with process_batch([(1, 7), (2, 8), (3, None)], []):
        pass
    with process_batch([], [(7,)]) as (released_df, _):
        assert_same_rows(released_df.collect(), [(1, 7)])
        assert not set(released_df.inputFiles()) & set(buffer.rows.read().inputFiles())
    assert_same_rows(buffer.rows.read().collect(), [(2, 8)])


@pytest.mark.parametrize("few_missing", [True, False])
def test_sales_stream_avoids_dimension_shuffles_within_broadcast_limit(
    spark, tmp_path, monkeypatch, few_missing
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if not few_missing:
        monkeypatch.setattr("starmart.operators.keys.MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr("starmart.warehouse.store.MAX_BROADCAST_KEYS", 0)
    customer_seller_ids = [(1, 1), (1, 9), (1, None), (9, 1), (None, 1)]
    sale_date = datetime(2025, 3, 1)
    line_items = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (1, 9),
        (1, None),
        (6, 1),
        (6, 9),
        (None, 1),
    ]
    source_dir = write_source(
        tmp_path / "inbox",
        pessoa_fisica=[{"id": 1}, {"id": 1}],
        categoria=[{"id": 1}],
        produto=[{"id": 1, "id_categoria": 1}],
        nota_fiscal=[
            {
                "id": key,
                "id_cliente": customer,
                "id_vendedor": seller,
                "data_venda": sale_date,
            }
            for key, (customer, seller) in enumerate(customer_seller_ids, 1)
        ],
        item_nota_fiscal=[
            {"id": key, "id_nota_fiscal": invoice, "id_produto": product}
            for key, (invoice, product) in enumerate(line_items, 1)
        ],
    )
    folder = Location(session, str(tmp_path))
    job = SalesStream(folder / "stream", Warehouse(folder / "warehouse"))
    load_tables(
        model.FATO_VENDA.dimensions, parquet_source(session, source_dir), job.warehouse
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    keys = [
        row[:4] for row in job.catch_up(FileStreamSource(session, source_dir)).collect()
    ]
    assert_same_rows(keys, [("1_1", 1, 1, 1), ("2_2", 1, 1, -1), ("3_3", 1, 1, -1)])
    assert sorted(row.id for row in job.lines.rows.read().collect()) == [8, 9]

    dimension_shuffle = re.search(
        r"hashpartitioning\(id_(produto|cliente|vendedor)", "".join(plans)
    )
    broadcast_semi_join = re.search(
        r"BroadcastHashJoin \[id_nota_fiscal.* LeftSemi", plans[-1]
    )
    assert (not dimension_shuffle, bool(broadcast_semi_join)) == (
        few_missing,
        few_missing,
    )
