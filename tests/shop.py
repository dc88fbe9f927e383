"""Build small source datasets for tests. All names, tax numbers and dirty text are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.schema import literal_df
from starmart.sources.tables import PEDIDO_PREVISAO, WAREHOUSE_SOURCES
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.star import Star

SOURCE_TABLES = {table.name: table for table in (*WAREHOUSE_SOURCES, PEDIDO_PREVISAO)}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
DEFAULT_WRITTEN_AT = datetime(2020, 1, 1)


def append_source_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table. Omitted columns are null, except `gravado_em`."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in SOURCE_TABLES[table_name].columns.items()
        }
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows_with_defaults = [{"gravado_em": DEFAULT_WRITTEN_AT, **row} for row in rows]
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, schema),
        table_dir / f"part-{part_number}.parquet",
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables, leaving unspecified tables empty."""
    for table_name in SOURCE_TABLES:
        append_source_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows and a schema string of the form 'name type; name type'."""
    return literal_df(spark, dict(field.split() for field in schema.split(";")), rows)


class StubStarSchema(Star):
    """A star schema backed by in-memory rows, keyed by table name. Omitted columns are null."""

    def __init__(self, spark: SparkSession, **tables: list[dict]):
        self.spark = spark
        self.tables = tables

    def read(self, table: WarehouseTable) -> DataFrame:
        rows = [
            [row.get(column) for column in table.columns]
            for row in self.tables[table.name]
        ]
        return literal_df(self.spark, table.columns, rows)


class EdgeCaseShopGenerator:
    """Generate a small random shop dataset with frequent edge cases and data quality issues.

    Foreign keys are skewed: one customer, one product and one invoice each account for about a
    third of the referencing rows.
    """

    EDGES = (
        datetime(1970, 1, 1),
        datetime(2009, 12, 31, 23, 59, 59, 999_999),
        datetime(2010, 1, 1),
        datetime(2020, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 2, 29, 12),
        datetime(2025, 6, 30, 23, 59, 59, 999_999),
        datetime(2025, 7, 1),
        datetime(2025, 12, 1),
        datetime(2025, 12, 31, 23, 59),
        datetime(2026, 1, 1),
        datetime(2030, 12, 31, 23, 59, 59),
        datetime(2031, 1, 1),
        datetime(2203, 5, 5),
    )
    TEXTS = (
        None,
        "",
        " \t",
        "None",
        "NULL",
        "Ana  Luz",
        "ana luz",
        "Ana Luzz",
        "\xa0Ana Lus\r\n",
        "Jos\xe9\N{IDEOGRAPHIC SPACE}",
        "Jose\N{COMBINING ACUTE ACCENT}",
        "Jose",
        'a "b", c\\',
        "\N{GRINNING FACE}x",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}x",
        "x" * 255,
        "x" * 256,
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        person_ids = range(1, 31)
        company_ids = [*range(29, 38), 2**40]
        invoice_ids = range(2**33, 2**33 + 260)
        installment_ids = range(1, 420)
        product_ids = range(1, 21)
        lookup_ids = range(1, 7)
        hot_timestamp = datetime(2024, 5, 5, 10)
        edge_case_numbers = [
            None,
            "",
            "7",
            "007",
            " 7",
            "A1",
            "a1",
            "9" * 51,
            *self.TEXTS[13:15],
        ]
        return {
            "forma_pagamento": self._codes(lookup_ids),
            "situacao_titulo": self._codes(lookup_ids),
            "categoria": self._codes(lookup_ids),
            "pessoa_fisica": self._versions(
                person_ids, nome=self._text, cpf=lambda: self._tax(11)
            ),
            "pessoa_juridica": self._versions(
                company_ids, razao_social=self._text, cnpj=lambda: self._tax(14)
            ),
            "produto": self._versions(
                product_ids,
                id_fornecedor=lambda: self._link(company_ids),
                id_categoria=lambda: self._link(lookup_ids),
                nome=self._text,
            ),
            "nota_fiscal": self._rows(
                invoice_ids,
                id_vendedor=lambda: self._link(person_ids[:5]),
                id_cliente=lambda: self._link([*person_ids, *company_ids]),
                id_forma_pagto=lambda: self._link(lookup_ids),
                data_venda=lambda: self._mostly(self._maybe_time(), hot_timestamp),
                numero_nf=lambda: self._mostly(
                    f"{self.random.randrange(900):05}", *edge_case_numbers
                ),
                valor=self._money,
                gravado_em=self._time,
            ),
            "item_nota_fiscal": self._rows(
                range(1, 1400),
                id_nota_fiscal=lambda: self._link(invoice_ids),
                id_produto=lambda: self._link(product_ids),
                quantidade=lambda: self._mostly(
                    self.random.randint(1, 5), None, 0, -2, 2**31 - 1
                ),
                valor_unitario=self._money,
                valor_venda_real=self._money,
                gravado_em=self._time,
            ),
            "parcela": self._rows(
                installment_ids,
                id_nota_fiscal=lambda: self._link(invoice_ids),
                numero=lambda: self._mostly(self.random.randint(1, 3), None),
                valor=self._money,
                gravado_em=self._time,
            ),
            "conta_receber": self._versions(
                range(1, 500),
                id_parcela=lambda: self._mostly(
                    self.random.choice(installment_ids), None, 999
                ),
                **self._title_columns(lookup_ids),
                vencimento=self._maybe_time,
                data_recebimento=lambda: self.random.choice([None, self._time()]),
            ),
            "conta_pagar": self._versions(
                range(1, 150),
                **self._title_columns(lookup_ids),
                emissao=self._maybe_day,
                vencimento=lambda: self.random.choice(
                    [date(2024, 1, 31), self._maybe_day()]
                ),
                data_pagamento=lambda: self.random.choice([None, self._time()]),
                documento=self._text,
                descricao=self._text,
            ),
            "pedido_previsao": self._redeliver(
                self._rows(
                    range(1, 60),
                    solicitado_em=self._time,
                    valor_total_venda=lambda: self._mostly(
                        9.5, None, float("nan"), float("inf")
                    ),
                    quantidade_total_itens=lambda: self._mostly(2, None, 0),
                    valor_parcela=lambda: self._mostly(4.75, None, float("-inf")),
                    numero_parcela=lambda: self._mostly(1, None),
                    tipo_cliente=lambda: self.random.choice(
                        [None, "", " fisica", "JURIDICA", "x"]
                    ),
                    situacao_titulo=self._text,
                    descricao_forma_pagamento=self._text,
                )
            ),
        }

    def _title_columns(self, lookup_ids) -> dict:
        return {
            "id_situacao": lambda: self._link(lookup_ids),
            "id_forma_pagamento": lambda: self._link(lookup_ids),
            "valor_original": self._money,
            "valor_atual": self._money,
        }

    def _rows(self, ids, **factories) -> list[dict]:
        return [
            {"id": key, **{column: factory() for column, factory in factories.items()}}
            for key in ids
        ]

    def _codes(self, ids) -> list[dict]:
        return self._redeliver(self._rows(ids, descricao=self._text))

    def _versions(self, ids, **factories) -> list[dict]:
        repeated_ids = [key for key in ids for _ in range(self.random.randint(1, 3))]
        rows = self._rows(repeated_ids, **factories, gravado_em=self._time)
        return self._redeliver(
            list({(row["id"], row["gravado_em"]): row for row in rows}.values())
        )

    def _redeliver(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5 + 1)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def _mostly(self, typical_value, *edge_cases):
        return (
            typical_value
            if self.random.random() < 0.88
            else self.random.choice(edge_cases)
        )

    def _link(self, ids):
        valid_id = ids[0] if self.random.random() < 1 / 3 else self.random.choice(ids)
        return self._mostly(valid_id, valid_id, None, 999)

    def _text(self):
        return self.random.choice(self.TEXTS)

    def _tax(self, num_digits: int):
        tax_id = f"{self.random.randrange(1, 60):0{num_digits}}"
        variants = [tax_id, f" {tax_id[:3]}.{tax_id[3:-2]}-{tax_id[-2:]}"]
        return self._mostly(
            self.random.choice(variants), None, "0" * num_digits, "isento", tax_id[1:]
        )

    def _money(self):
        cents = self.random.choice([1000, self.random.randrange(1, 50_000)])
        return self._mostly(Decimal(cents) / 100, None, Decimal(0), Decimal("-7.25"))

    def _time(self) -> datetime:
        minutes = self.random.randrange(5 * 365 * 24 * 60)
        return self._mostly(
            datetime(2021, 1, 1) + timedelta(minutes=minutes), *self.EDGES
        )

    def _maybe_time(self):
        return self._time() if self.random.random() < 0.97 else None

    def _maybe_day(self):
        timestamp = self._maybe_time()
        return timestamp and timestamp.date()
