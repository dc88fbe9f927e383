"""Test warehouse loads and the slice with hand-written rows and explicit expected results."""

import logging
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from starmart.errors import EmptyInputError, MissingOutputError, DuplicateKeyError
from starmart.plain_sql import load_statement
from starmart.sources.extract import parquet_source
from starmart.sources.tables import CONTA_PAGAR, WAREHOUSE_SOURCES
from starmart.warehouse import model, queries
from starmart.warehouse.constraints import (
    BatchCheckResult,
    ConstraintError,
    check_batch,
)
from starmart.warehouse.derived import DerivedStar
from starmart.warehouse.dimensions import build_calendar
from starmart.warehouse.loads import (
    duplicate_key_report,
    initialize,
    load,
    load_tables,
    merge_payable_changes,
)
from starmart.warehouse.slice import (
    publish_slice,
    refresh_slice,
    slice_rows,
    slice_table,
)
from starmart.warehouse.store import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.shop import StubStarSchema, EdgeCaseShopGenerator, write_source

SALE_TIMESTAMP = datetime(2024, 3, 5, 12)
LATER_TIMESTAMP = datetime(2025, 8, 1)

# Synthetic master data: person 1, company 2, id 3 in both tables, and product 2 without a category.
MASTER_DATA = {
    "pessoa_fisica": [{"id": 1, "nome": "\tAna\xa0"}, {"id": 3, "nome": "Bia"}],
    "pessoa_juridica": [{"id": 2}, {"id": 3, "razao_social": "Bia S.A."}],
    "categoria": [{"id": 1, "descricao": "Tintas"}] * 2,
    "produto": [{"id": 1, "id_categoria": 1}, {"id": 2, "id_categoria": 9}],
    "forma_pagamento": [{"id": 1, "descricao": " pix"}],
    "situacao_titulo": [{"id": 1, "descricao": "pago "}],
}


@pytest.fixture
def source_of(spark, tmp_path_factory):
    def make_source(**tables):
        folder = tmp_path_factory.mktemp("source")
        return parquet_source(spark, write_source(folder, **(MASTER_DATA | tables)))

    return make_source


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder)


def make_invoice(invoice_id, **overrides):
    return {
        "id": invoice_id,
        "id_cliente": 1,
        "id_vendedor": 1,
        "id_forma_pagto": 1,
        "data_venda": SALE_TIMESTAMP,
    } | overrides


def make_invoice_line(line_id, invoice_id, product=1):
    return {"id": line_id, "id_nota_fiscal": invoice_id, "id_produto": product}


def make_payable(payable_id, **overrides):
    return {
        "id": payable_id,
        "id_situacao": 1,
        "emissao": SALE_TIMESTAMP.date(),
        "vencimento": SALE_TIMESTAMP.date(),
    } | overrides


def test_calendar_covers_every_day_of_21_years(spark, tiny_dir):
    assert build_calendar(spark).count() == 7670
    assert_matches_sql(build_calendar(spark), tiny_dir, load_statement("dim_tempo"))


def test_initialize_creates_all_tables_and_preserves_loaded_rows(
    spark, warehouse, tmp_path
):
    initialize(warehouse)
    for table in model.TABLES:
        assert dict(warehouse.read(table).dtypes) == table.columns
    calendar_df = queries.init_warehouse(spark, write_source(tmp_path, **MASTER_DATA))
    assert_same_rows(
        calendar_df.groupBy("customers_kept").count().collect(), [(2, 7670)]
    )


def test_snapshots_without_record_timestamp_load_unless_keys_conflict(
    spark, warehouse, tmp_path_factory
):
    def make_snapshot_source(**tables):
        source_dir = tmp_path_factory.mktemp("full")
        snapshot_dir = tmp_path_factory.mktemp("plain")
        write_source(source_dir, **(MASTER_DATA | tables))
        for table_path in source_dir.iterdir():
            arrow_table = pq.read_table(table_path)
            snapshot_columns = [
                name for name in arrow_table.column_names if name != "gravado_em"
            ]
            pq.write_table(
                arrow_table.select(snapshot_columns), snapshot_dir / table_path.name
            )
        return parquet_source(spark, str(snapshot_dir), snapshots=WAREHOUSE_SOURCES)

    source = make_snapshot_source(
        nota_fiscal=[make_invoice(1)],
        item_nota_fiscal=[make_invoice_line(1, 1)],
        conta_pagar=[make_payable(1)],
    )
    source.check()
    results = load_tables(model.TABLES, source, warehouse)
    assert [results[fact].inserted for fact in model.FACTS] == [1, 0, 1]
    with pytest.raises(
        DuplicateKeyError, match="pessoa_fisica has different rows for the id 1"
    ):
        load(
            model.DIM_CLIENTE,
            make_snapshot_source(pessoa_fisica=[{"id": 1}, {"id": 1, "cpf": "1"}]),
            warehouse,
        )


def test_id_shared_by_person_and_company_is_reported_not_loaded(source_of, warehouse):
    load(model.DIM_CLIENTE, source_of(), warehouse)
    customers = warehouse.read(model.DIM_CLIENTE).collect()
    assert_same_rows(customers, [(1, "Ana", "Fisica"), (2, "None", "Juridica")])
    assert_same_rows(duplicate_key_report(warehouse).read().collect(), [(3,)])


def test_sales_require_product_customer_and_date_but_not_seller_or_payment_method(
    source_of, warehouse, caplog
):
    source = source_of(
        nota_fiscal=[
            make_invoice(1),
            make_invoice(2, id_vendedor=2, id_forma_pagto=None),
            make_invoice(3, id_cliente=3),
            make_invoice(4, data_venda=datetime(2031, 1, 1)),
            make_invoice(5),
        ],
        item_nota_fiscal=[
            *(make_invoice_line(2**33 + n, n) for n in (1, 2, 3, 4, 9)),
            make_invoice_line(7, 1, product=2),
        ],
    )
    with caplog.at_level(logging.INFO, "starmart"):
        load_tables([model.FATO_VENDA], source, warehouse)
    keys = [row[:6] for row in warehouse.read(model.FATO_VENDA).collect()]
    expected = [
        ("1_8589934593", 1, 1, 1, 1, 20240305),
        ("2_8589934594", 1, 1, -1, -1, 20240305),
    ]
    assert_same_rows(keys, expected)
    assert "fato_venda: 2 lines loaded, 4 dropped" in caplog.messages


def test_fact_load_fails_before_dimensions_are_loaded(source_of, warehouse):
    with pytest.raises(MissingOutputError, match="has not been loaded"):
        load(model.FATO_VENDA, source_of(), warehouse)


def test_empty_extract_raises_for_payables_only(source_of, warehouse):
    load_tables([model.FATO_VENDA, model.FATO_CONTAS_RECEBER], source_of(), warehouse)
    assert (
        load(model.DIM_VENDEDOR, source_of(pessoa_fisica=[]), warehouse).rows_after == 2
    )
    with pytest.raises(EmptyInputError):
        load(model.FATO_CONTAS_PAGAR, source_of(), warehouse)


def test_full_load_uses_latest_payable_and_incremental_merge_uses_latest_valid(
    source_of, warehouse
):
    source = source_of(
        conta_pagar=[
            make_payable(1, documento=" 007", data_pagamento=datetime(2203, 1, 1)),
            make_payable(2, documento="valid", data_pagamento=SALE_TIMESTAMP),
            make_payable(
                2, documento="invalid", id_situacao=9, gravado_em=LATER_TIMESTAMP
            ),
        ]
    )

    def read_payables():
        return warehouse.read(model.FATO_CONTAS_PAGAR).select(
            "documento", "id_dim_tempo_pagamento"
        )

    load_tables([model.FATO_CONTAS_PAGAR], source, warehouse)
    assert_same_rows(read_payables().collect(), [(" 007", None)])
    merge_payable_changes(source.rows(CONTA_PAGAR), warehouse)
    assert_same_rows(read_payables().collect(), [(" 007", None), ("valid", 20240305)])


def test_full_load_is_idempotent(source_of, warehouse):
    source = source_of(**EdgeCaseShopGenerator(seed=3).tables())
    initial_results = load_tables(model.TABLES, source, warehouse)
    for table, reload_result in load_tables(model.TABLES, source, warehouse).items():
        assert (reload_result.inserted, reload_result.updated, reload_result.kept) == (
            0,
            0,
            0,
        )
        assert reload_result.unchanged == initial_results[table].inserted > 0


def test_counts_violations_for_each_constraint_type(spark):
    valid_defaults = dict.fromkeys(model.FATO_CONTAS_PAGAR.not_null, 1)
    cases = [
        (1, {"documento": "\N{GHOST}" * 100}),
        (2, {}),
        (2, {}),
        (3, {"id_dim_situacao": None}),
        (4, {"id_dim_forma_pagamento": -1, "documento": "x" * 101}),
    ]
    star = StubStarSchema(
        spark,
        dim_tempo=[{"id_dim_tempo": 1}],
        dim_situacao_titulo=[{"id_dim_situacao": 1}],
        dim_forma_pagamento=[{"id_dim_forma_pagamento": 1}],
        fato_contas_pagar=[
            {"id_dim_conta_pagar": key, **valid_defaults, **overrides}
            for key, overrides in cases
        ],
    )
    expected_violations = {
        "primary key id_dim_conta_pagar": 2,
        "not null id_dim_situacao": 1,
        "length documento": 1,
        "foreign key id_dim_forma_pagamento": 1,
    }
    result = check_batch(
        star.read(model.FATO_CONTAS_PAGAR), model.FATO_CONTAS_PAGAR, star
    )
    assert result == BatchCheckResult(rows=5, bad_rows=4, broken=expected_violations)


def test_strict_warehouse_rejects_batch_with_one_invalid_row(source_of, warehouse):
    strict_warehouse = replace(warehouse, strict=True)
    invoices = [make_invoice(1), make_invoice(2), make_invoice(3, id_vendedor=9)]
    lines = [make_invoice_line(n, n) for n in (1, 2, 3)]
    load_tables(
        [model.FATO_VENDA],
        source_of(nota_fiscal=invoices[:1], item_nota_fiscal=lines),
        strict_warehouse,
    )
    with pytest.raises(ConstraintError, match="foreign key id_dim_vendedor: 1"):
        load(
            model.FATO_VENDA,
            source_of(nota_fiscal=invoices, item_nota_fiscal=lines),
            strict_warehouse,
        )
    assert [
        row.chave_negocio for row in strict_warehouse.read(model.FATO_VENDA).collect()
    ] == ["1_1"]


class TestSlice:
    def test_joins_sales_to_receivables_on_exact_invoice_number_only(self, source_of):
        invoice_numbers = {1: "007", 2: "007", 3: "7", 4: None}
        source = source_of(
            nota_fiscal=[
                make_invoice(key, numero_nf=number, id_cliente=2 if key == 2 else 1)
                for key, number in invoice_numbers.items()
            ],
            item_nota_fiscal=[
                make_invoice_line(key, key) | {"valor_venda_real": Decimal(key)}
                for key in invoice_numbers
            ],
            parcela=[
                {"id": key, "id_nota_fiscal": invoice_id}
                for key, invoice_id in [(1, 1), (2, 1), (3, 4)]
            ],
            conta_receber=[
                {
                    "id": 10 * key,
                    "id_parcela": key,
                    "id_situacao": 1,
                    "vencimento": SALE_TIMESTAMP,
                }
                for key in (1, 2, 3)
            ],
        )
        slice_df = slice_rows(DerivedStar(source)).select(
            "numero_nf",
            "cliente",
            "id_dim_conta_receber",
            "situacao_titulo",
            "id_dim_forma_pagamento",
        )
        matched = [
            ("007", name, receivable_id, "pago", -1)
            for name in ("Ana", "None")
            for receivable_id in (10, 20)
        ]
        unmatched = [(number, "Ana", None, None, None) for number in ("7", None)]
        assert_same_rows(slice_df.collect(), matched + unmatched)

    def test_empty_slice_does_not_overwrite_published_table(self, source_of, folder):
        published_table = slice_table(folder)
        single_sale_source = source_of(
            nota_fiscal=[make_invoice(1)], item_nota_fiscal=[make_invoice_line(1, 1)]
        )
        publish_slice(DerivedStar(single_sale_source), published_table)
        with pytest.raises(EmptyInputError):
            publish_slice(DerivedStar(source_of()), published_table)
        (file_path,) = published_table.read().inputFiles()
        assert "/ano=2024/mes=3/" in file_path

    def test_refresh_matches_full_rebuild_and_drops_empty_partition(
        self, source_of, folder
    ):
        def make_star_schema(*months):
            invoices = [
                make_invoice(n, data_venda=SALE_TIMESTAMP.replace(month=month))
                for n, month in enumerate(months)
            ]
            lines = [
                make_invoice_line(n, n) | {"quantidade": 1} for n in range(len(months))
            ]
            return DerivedStar(source_of(nota_fiscal=invoices, item_nota_fiscal=lines))

        published_table = slice_table(folder)
        updated_df = slice_rows(make_star_schema(1, 2, 2, 4))
        publish_slice(make_star_schema(1, 2, 3), published_table)
        assert_same_rows(
            refresh_slice(updated_df, published_table).drop("ano").collect(),
            [
                (1, 1, 0, 0, 1, False),
                (2, 1, 1, 1, 1, True),
                (3, 1, 0, 1, 0, True),
                (4, 0, 1, 0, 1, True),
            ],
        )
        assert_same_rows(published_table.read().collect(), updated_df.collect())
        assert sorted(pd.read_parquet(folder.uri).mes) == [1, 2, 4]
