"""Test that loads look up dimension keys without shuffling fact rows for each dimension."""

import re
from datetime import datetime

import pytest

from starmart.sources.extract import parquet_source
from starmart.storage.files import Location
from starmart.warehouse import model, store
from starmart.warehouse.loads import build_batch, load_tables
from tests.comparing import assert_same_rows
from tests.shop import write_source

SALES = [("1_1", 1, 1, 1), ("2_2", 1, 1, -1), ("3_3", 1, 1, -1)]


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    customer_seller_ids = [(1, 1), (1, 9), (1, None), (9, 1), (None, 1)]
    sale_date = datetime(2025, 3, 1)
    line_items = [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (1, 9), (1, None)]
    source_dir = write_source(
        tmp_path_factory.mktemp("source"),
        pessoa_fisica=[{"id": 1}],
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
    source = parquet_source(session, source_dir)
    warehouse = store.Warehouse(
        Location(session, str(tmp_path_factory.mktemp("warehouse")))
    )
    load_tables(model.FATO_VENDA.dimensions, source, warehouse)

    def get_keys_and_plan() -> tuple[list, str]:
        batch_df = build_batch(model.FATO_VENDA, source, warehouse)
        plan = batch_df._jdf.queryExecution().executedPlan().toString()
        return [row[:4] for row in batch_df.collect()], plan

    return get_keys_and_plan


def test_sales_are_not_shuffled_by_dimension_keys(sales):
    keys, plan = sales()
    assert_same_rows(keys, SALES)
    assert not re.search(r"hashpartitioning\(id_(produto|cliente|vendedor)", plan)


def test_falls_back_to_shuffle_join_when_unknown_ids_exceed_broadcast_limit(
    sales, monkeypatch
):
    monkeypatch.setattr(store, "MAX_BROADCAST_KEYS", 0)
    keys, plan = sales()
    assert_same_rows(keys, SALES)
    assert "hashpartitioning(id_produto" in plan
