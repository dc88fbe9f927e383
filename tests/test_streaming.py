"""Streaming results must match a full batch run despite out-of-order input and restarts."""

import os
import random
import shutil
from datetime import date, datetime, timedelta

import pytest
from starmart.reports.finance import receivables_aging
from starmart.sources.extract import parquet_source
from starmart.storage import tables
from starmart.storage.files import Location
from starmart.streaming.customers import LabelStream, SessionStream
from starmart.streaming.job import FileStreamSource
from starmart.streaming.totals import DailySalesStream, OpenPayablesStream
from starmart.streaming.warehouse import (
    DocumentStream,
    ProductStream,
    ReceivableStream,
    SalesStream,
)
from starmart.warehouse import model
from starmart.warehouse.loads import load_tables
from starmart.warehouse.slice import refresh_slice, slice_rows, slice_table
from starmart.warehouse.store import Warehouse
from tests.comparing import assert_same_rows
from tests.faults import restart_after_every_commit
from tests.shop import (
    StubStarSchema,
    EdgeCaseShopGenerator,
    append_source_file,
    write_source,
)

SHOP_TABLES = EdgeCaseShopGenerator(seed=4).tables()

# Maps the SQL statement for each job's expected result to (job factory, streamed source tables).
STREAMING_JOBS = {
    "stream_dim_produto": (ProductStream, ["produto"]),
    "fato_venda": (
        lambda location, _, star: SalesStream(location, star),
        ["item_nota_fiscal", "nota_fiscal"],
    ),
    "stream_fato_contas_receber": (ReceivableStream, ["conta_receber"]),
    "stream_daily_sales": (
        lambda location, _, star: DailySalesStream(location, star),
        ["nota_fiscal"],
    ),
    "stream_open_payables": (
        lambda location, *_: OpenPayablesStream(location),
        ["conta_pagar"],
    ),
    "stream_repurchase_labels": (
        lambda location, _, star: LabelStream(location, star),
        ["nota_fiscal"],
    ),
    "stream_customer_spells": (
        lambda location, _, star: SessionStream(location, star),
        ["nota_fiscal"],
    ),
}


@pytest.fixture(scope="module")
def loaded_dimensions(spark, tmp_path_factory):
    source = parquet_source(
        spark, write_source(tmp_path_factory.mktemp("source"), **SHOP_TABLES)
    )
    warehouse = Warehouse(Location(spark, str(tmp_path_factory.mktemp("warehouse"))))
    load_tables([model.DIM_TEMPO, *model.SOURCED_DIMENSIONS], source, warehouse)
    return warehouse


@pytest.fixture
def dimensions(spark, loaded_dimensions, tmp_path):
    """Return an isolated copy of the warehouse for each test, since streams write to it."""
    warehouse_path = shutil.copytree(
        loaded_dimensions.folder.uri, tmp_path / "warehouse"
    )
    return Warehouse(Location(spark, str(warehouse_path)))


def test_late_invoice_merges_sessions_and_updates_label(spark, tmp_path, folder):
    star = StubStarSchema(spark, dim_cliente=[{"id_dim_cliente": 1}])
    stream_source = FileStreamSource(spark, str(tmp_path))
    session_job = SessionStream(folder / "spells", star)
    label_job = LabelStream(folder / "labels", star)

    def append_invoices(*day_offsets: int) -> None:
        sale_timestamps = {
            day: datetime(2024, 1, 1) + timedelta(days=day, minutes=day)
            for day in day_offsets
        }
        rows = [
            {"id": day, "id_cliente": 1, "data_venda": timestamp}
            for day, timestamp in sale_timestamps.items()
        ]
        append_source_file(tmp_path, "nota_fiscal", rows)

    def get_first_label():
        return label_job.catch_up(stream_source).orderBy("data_venda").first()[-2:]

    append_invoices(0, 180, 271)
    assert session_job.catch_up(stream_source).count() == 3
    assert get_first_label() == (180, 0)
    append_invoices(90)
    assert_same_rows(
        session_job.catch_up(stream_source)
        .select("first_day", "last_day", "invoice_count")
        .collect(),
        [
            (date(2024, 1, 1), date(2024, 6, 29), 3),
            (date(2024, 9, 28), date(2024, 9, 28), 1),
        ],
    )
    assert get_first_label() == (90, 1)


def test_payment_closes_payable_and_reversal_reopens_it(spark, tmp_path, folder):
    job = OpenPayablesStream(folder)

    def process_payable_change(recorded_day: int, paid: bool) -> list:
        recorded_at = datetime(2024, 1, recorded_day)
        append_source_file(
            tmp_path,
            "conta_pagar",
            [
                {
                    "id": 1,
                    "gravado_em": recorded_at,
                    "data_pagamento": recorded_at if paid else None,
                }
            ],
        )
        return [
            tuple(row)
            for row in job.catch_up(FileStreamSource(spark, str(tmp_path))).collect()
        ]

    assert process_payable_change(1, paid=False) == [(None, 1, 0)]
    assert process_payable_change(3, paid=True) == []
    assert process_payable_change(2, paid=False) == []
    assert process_payable_change(4, paid=False) == [(None, 1, 0)]


def test_buffers_only_unmatched_lines_without_rewriting_on_unrelated_batches(
    spark, dimensions, tmp_path, folder
):
    job = SalesStream(folder, dimensions)
    lines = [{"id": key, "id_nota_fiscal": key} for key in (1, 2)]
    stream_source = FileStreamSource(
        spark, write_source(tmp_path, item_nota_fiscal=lines)
    )

    def get_pending_lines_after(*invoice_ids: int):
        append_source_file(
            tmp_path, "nota_fiscal", [{"id": key} for key in invoice_ids]
        )
        job.catch_up(stream_source)
        return job.lines.rows.read()

    initial_pending_df = get_pending_lines_after()
    assert (
        initial_pending_df.count() == 2
        and get_pending_lines_after(3).inputFiles() == initial_pending_df.inputFiles()
    )
    assert [row.id for row in get_pending_lines_after(1).collect()] == [2]


def test_streamed_rows_update_reports_and_slice_after_batch_load(
    spark, tmp_path, folder, monkeypatch
):
    march = datetime(2025, 3, 1)
    august = datetime(2025, 8, 1)
    invoice = {"id_cliente": 1, "data_venda": march}
    receivable = {"id_situacao": 1, "vencimento": march}
    source_dir = write_source(
        tmp_path,
        **{
            name: [{"id": 1}]
            for name in ("pessoa_fisica", "categoria", "situacao_titulo")
        },
        produto=[{"id": 1, "id_categoria": 1}],
        nota_fiscal=[invoice | {"id": 1, "numero_nf": "1"}],
        item_nota_fiscal=[
            {"id": key, "id_nota_fiscal": key, "id_produto": 1} for key in (1, 2)
        ],
        parcela=[{"id": key, "id_nota_fiscal": key} for key in (1, 2)],
        conta_receber=[receivable | {"id": key, "id_parcela": key} for key in (1, 2)],
    )
    source = parquet_source(spark, source_dir)
    warehouse = Warehouse(folder / "warehouse")
    facts = [model.FATO_VENDA, model.FATO_CONTAS_RECEBER]
    published_table = slice_table(folder / "slice")
    load_tables(facts, source, warehouse)
    published_table.replace(slice_rows(warehouse))
    assert receivables_aging(warehouse).count() == 1

    # Both receivables are paid. The second, its installment and an invoice line are buffered
    # until their invoice arrives.
    job = DocumentStream(folder / "stream", warehouse)
    job.take_over(source)
    paid_receivable = receivable | {"data_recebimento": august, "gravado_em": august}
    append_source_file(
        tmp_path,
        "conta_receber",
        [paid_receivable | {"id": key, "id_parcela": key} for key in (1, 2, 2)],
    )
    append_source_file(
        tmp_path,
        "nota_fiscal",
        [invoice | {"id": 2, "numero_nf": "2", "gravado_em": august}],
    )
    stream_source = FileStreamSource(spark, source_dir, since=date(2025, 7, 1))
    assert (
        restart_after_every_commit(lambda: job.catch_up(stream_source), monkeypatch) > 4
    )

    refresh_slice(slice_rows(warehouse), published_table)
    receipts = published_table.read().select("numero_nf", "data_recebimento").collect()
    assert_same_rows(receipts, [("1", august.date()), ("2", august.date())])
    assert receivables_aging(warehouse).isEmpty()
    reload_results = load_tables(facts, source, warehouse)
    assert [reload_results[fact].unchanged for fact in facts] == [2, 2]


def test_processes_late_file_with_old_modification_time(spark, tmp_path, folder):
    job = OpenPayablesStream(folder)
    stream_source = FileStreamSource(spark, str(tmp_path))
    append_source_file(tmp_path, "conta_pagar", [{"id": 1}])
    job.catch_up(stream_source)
    append_source_file(tmp_path, "conta_pagar", [{"id": 2}])
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(
        tmp_path / "conta_pagar.parquet" / "part-1.parquet", (old_mtime, old_mtime)
    )
    assert job.catch_up(stream_source).first().open_titles == 2


def test_take_over_does_not_remerge_loaded_facts(spark, dimensions, tmp_path, folder):
    source = parquet_source(spark, write_source(tmp_path / "inbox", **SHOP_TABLES))
    commits = []
    load_tables([model.FATO_VENDA, model.FATO_CONTAS_RECEBER], source, dimensions)
    job = DocumentStream(
        folder, Warehouse(dimensions.folder, before_commit=commits.append)
    )
    job.take_over(source)
    assert not commits
    receivables = job.versions.read().collect()
    assert receivables and all(receivable.gravado_em for receivable in receivables)
    assert job.versions.times.read().count() == len(receivables)


def test_pending_receivables_are_deduplicated_and_exclude_null_installment_ids(
    spark, dimensions, tmp_path, folder
):
    timestamp = datetime(2025, 3, 1)
    job = DocumentStream(folder, dimensions)
    customer_id = dimensions.read(model.DIM_CLIENTE).first()[0]
    status_id = dimensions.read(model.DIM_SITUACAO_TITULO).first()[0]
    receivable = {
        "id": 1,
        "id_parcela": 1,
        "id_situacao": status_id,
        "vencimento": timestamp,
    }
    receivables = [receivable, receivable, receivable | {"id": 2, "id_parcela": None}]
    stream_source = FileStreamSource(
        spark, write_source(tmp_path, conta_receber=receivables)
    )
    job.catch_up(stream_source)
    assert [row.id for row in job.titles.rows.read().collect()] == [1]

    append_source_file(tmp_path, "conta_receber", receivables)
    append_source_file(tmp_path, "parcela", [{"id": 1, "id_nota_fiscal": 1}])
    append_source_file(
        tmp_path,
        "nota_fiscal",
        [{"id": 1, "id_cliente": customer_id, "data_venda": timestamp}],
    )
    job.catch_up(stream_source)
    assert job.titles.rows.read().isEmpty()
    assert [row.id_dim_conta_receber for row in job.versions.read().collect()] == [1]
