import csv
import json
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.errors import EmptyInputError, MissingOutputError, SchemaMismatchError
from starmart.schema import literal_df, can_widen_to
from starmart.sources import tables as raw
from starmart.sources.documents import sales_extract
from starmart.sources.extract import parquet_source
from starmart.sources.queries import stage_payables_csv
from starmart.sources.staging import read_csv, write_csv
from tests.comparing import assert_same_rows
from tests.shop import append_source_file, create_dataframe, write_source


def test_extract_cutoff_at_midnight_is_exclusive(spark, tmp_path):
    versions = [
        {
            "id": 1,
            "nome": "june",
            "gravado_em": datetime(2025, 6, 30, 23, 59, 59, 999_999),
        },
        {"id": 1, "nome": "july", "gravado_em": datetime(2025, 7, 1)},
    ]
    source = parquet_source(spark, write_source(tmp_path, produto=versions))
    cutoff = date(2025, 7, 1)
    assert [row.nome for row in source.current(raw.PRODUTO).collect()] == ["july"]
    assert [
        row.nome for row in source.before(cutoff).current(raw.PRODUTO).collect()
    ] == ["june"]
    assert [
        row.nome for row in source.changes_since(cutoff, raw.PRODUTO).collect()
    ] == ["july"]


def test_schema_check_reports_missing_tables_columns_and_type_mismatches(
    spark, tmp_path
):
    pq.write_table(pa.table({"id": ["1"]}), tmp_path / "categoria.parquet")
    append_source_file(tmp_path, "parcela", [])
    source = parquet_source(spark, str(tmp_path))
    source.check([raw.PARCELA])
    with pytest.raises(SchemaMismatchError) as exc_info:
        source.check([raw.CATEGORIA, raw.PRODUTO])
    assert "categoria.id should be bigint but is string" in str(exc_info.value)
    assert "categoria.descricao should be string but is missing" in str(exc_info.value)
    assert "produto cannot be read" in str(exc_info.value)


@pytest.mark.parametrize(
    ("narrow", "wide"),
    [
        ("int", "bigint"),
        ("decimal(10,2)", "decimal(18,2)"),
        ("decimal(18,0)", "bigint"),
        ("int", "decimal(18,2)"),
        ("date", "timestamp_ntz"),
        ("varchar(9)", "string"),
    ],
)
def test_only_lossless_type_widening_is_allowed(narrow, wide):
    assert can_widen_to(narrow, wide) and not can_widen_to(wide, narrow)
    assert not any(
        can_widen_to(dtype, wide)
        for dtype in ("double", "decimal(19,0)", "decimal(9,3)")
    )


class TestStaging:
    def test_csv_round_trip_preserves_strings(self, spark, folder):
        # Synthetic edge-case strings chosen to stress CSV quoting and parsing.
        special_chars = [
            '"',
            "\\",
            ",",
            "\n",
            "\r",
            " ",
            "\0",
            "#",
            "\N{BYTE ORDER MARK}",
            "\N{GHOST}",
        ]
        texts = [
            "".join(chars)
            for length in range(4)
            for chars in product(special_chars, repeat=length)
        ]
        texts += [None, "NULL", "None", "nan", "\\N", "007", "x" * 100_000]
        columns = {"first": "string", "id": "int", "middle": "string", "last": "string"}
        rows = [(text, row_id, text, text) for row_id, text in enumerate(texts)]
        write_csv(literal_df(spark, columns, rows), columns, folder)
        assert_same_rows(read_csv(folder, columns).collect(), rows)

    def test_csv_round_trip_preserves_numbers_dates_and_timestamps(self, spark, folder):
        columns = {
            "id": "bigint",
            "amount": "decimal(18,2)",
            "day": "date",
            "at": "timestamp_ntz",
        }
        rows = [
            (
                2**62 + 1,
                Decimal("-9999999999999999.99"),
                date(1, 1, 1),
                datetime(2203, 1, 1, 0, 0, 0, 1),
            ),
            (0, None, None, None),
        ]
        write_csv(literal_df(spark, columns, rows), columns, folder)
        assert_same_rows(read_csv(folder, columns).collect(), rows)

    def test_output_is_readable_by_standard_csv_reader(self, spark, folder):
        columns = {"id": "int", "text": "string"}
        write_csv(literal_df(spark, columns, [(1, ' "\xe9",\r\n\\')]), columns, folder)
        (csv_path,) = Path(folder.uri).glob("*.csv")
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            assert list(csv.reader(csv_file)) == [
                ["id", "text"],
                ["1", ' "\xe9",\r\n\\'],
            ]

    def test_read_csv_raises_on_missing_files(self, folder):
        with pytest.raises(MissingOutputError):
            read_csv(folder, {"id": "int"})

    @pytest.mark.parametrize("expected", [{"id": "int"}, {"other": "string"}])
    def test_read_csv_raises_on_schema_mismatch(self, spark, folder, expected):
        write_csv(
            create_dataframe(spark, "id string", [["seven"]]), {"id": "string"}, folder
        )
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_csv(folder, expected).collect()

    def test_staging_raises_on_empty_payables_extract(self, spark, tmp_path):
        with pytest.raises(EmptyInputError):
            stage_payables_csv(spark, write_source(tmp_path))
