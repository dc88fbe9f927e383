"""Report data quality issues in the raw tables so that they can be fixed upstream."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.dates import in_calendar
from starmart.functions.numbers import ratio_or_zero
from starmart.operators.keys import KeySet
from starmart.operators.stack import union_with_label
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.sources.tables import DeliverySemantics, SourceTable

# Source columns that populate the fact tables' non-nullable keys.
REQUIRED_COLUMNS = {
    raw.NOTA_FISCAL: ("id_cliente", "id_vendedor", "id_forma_pagto", "data_venda"),
    raw.ITEM_NOTA_FISCAL: ("id_produto",),
    raw.CONTA_RECEBER: ("id_situacao", "id_forma_pagamento", "vencimento"),
    raw.CONTA_PAGAR: ("id_situacao", "id_forma_pagamento", "emissao", "vencimento"),
}

# Source foreign key columns and the parent tables they reference.
FOREIGN_KEYS = {
    raw.PRODUTO: {
        "id_fornecedor": [raw.PESSOA_JURIDICA],
        "id_categoria": [raw.CATEGORIA],
    },
    raw.NOTA_FISCAL: {
        "id_cliente": [raw.PESSOA_FISICA, raw.PESSOA_JURIDICA],
        "id_vendedor": [raw.PESSOA_FISICA],
        "id_forma_pagto": [raw.FORMA_PAGAMENTO],
    },
    raw.ITEM_NOTA_FISCAL: {
        "id_nota_fiscal": [raw.NOTA_FISCAL],
        "id_produto": [raw.PRODUTO],
    },
    raw.PARCELA: {"id_nota_fiscal": [raw.NOTA_FISCAL]},
    raw.CONTA_RECEBER: {
        "id_parcela": [raw.PARCELA],
        "id_situacao": [raw.SITUACAO_TITULO],
        "id_forma_pagamento": [raw.FORMA_PAGAMENTO],
    },
    raw.CONTA_PAGAR: {
        "id_situacao": [raw.SITUACAO_TITULO],
        "id_forma_pagamento": [raw.FORMA_PAGAMENTO],
    },
}

# Date columns for events that are recorded when they occur, or soon after. Excludes due dates.
EVENT_DATES = {
    raw.NOTA_FISCAL: ("data_venda",),
    raw.CONTA_RECEBER: ("data_recebimento",),
    raw.CONTA_PAGAR: ("emissao", "data_pagamento"),
}


def duplicate_keys(source: Source) -> DataFrame:
    """Return duplicate ids per table and, under 'cliente', ids shared by a person and a company.

    `distinct_rows` ignores `gravado_em`, so 1 means that the record's content never changed.
    """
    id_counts = {table: _rows_per_id(source, table) for table in raw.WAREHOUSE_SOURCES}
    customer_id_counts = {
        table.name: id_counts[table]
        for table in (raw.PESSOA_FISICA, raw.PESSOA_JURIDICA)
    }
    id_collisions = (
        union_with_label(customer_id_counts, "source_table")
        .groupBy("id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            count("*").alias("tables"),
        )
        .filter(col("tables") > 1)
        .drop("tables")
    )
    duplicates_by_table = {
        table.name: df.filter(col("row_count") > 1) for table, df in id_counts.items()
    }
    return union_with_label(
        duplicates_by_table | {"cliente": id_collisions}, "source_table"
    )


def null_violations(source: Source) -> DataFrame:
    """Return each required column's null count over current rows, and the lowest affected id."""
    null_counts_by_table = {
        table.name: _null_counts(source.current(table), columns)
        for table, columns in REQUIRED_COLUMNS.items()
    }
    return union_with_label(null_counts_by_table, "source_table")


def orphans(source: Source) -> DataFrame:
    """Return each orphaned foreign key value and the number of current rows that reference it."""
    orphans_by_table = {
        table.name: _orphans(source, table, foreign_keys)
        for table, foreign_keys in FOREIGN_KEYS.items()
    }
    return union_with_label(orphans_by_table, "source_table")


def implausible_dates(source: Source, max_delay_days: int = 730) -> DataFrame:
    """Return events dated after their current row was recorded, or over `max_delay_days` before.

    The loads only detect dates outside the calendar range. A date that is `in_calendar` is loaded
    as is, and distorts labels, cohorts and cash flow.
    """
    events_by_table = {
        table.name: source.current(table)
        .withColumnRenamed(raw.RECORDED_AT, "recorded_on")
        .withColumns(
            {name: col(name).cast("date") for name in (*columns, "recorded_on")}
        )
        .unpivot(["id", "recorded_on"], columns, "column_name", "dated")
        for table, columns in EVENT_DATES.items()
    }
    is_plausible = datediff("recorded_on", "dated").between(0, max_delay_days)
    implausible_events = union_with_label(events_by_table, "source_table").filter(
        ~is_plausible
    )
    return implausible_events.withColumn("in_calendar", in_calendar("dated"))


def _rows_per_id(source: Source, table: SourceTable) -> DataFrame:
    """Count total and distinct rows per id. Unique ids may be omitted for write-once tables."""
    df = source.rows(table)
    if table.delivery is DeliverySemantics.WRITTEN_ONCE:
        # These are the largest tables, so shuffle only their ids to find the duplicates.
        df = KeySet(df.groupBy("id").count().filter("count > 1"), "id").narrow(df, "id")
    content_df = df.drop(raw.RECORDED_AT)
    record_counts = content_df.groupBy(*content_df.columns).count()
    return record_counts.groupBy("id").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )


def _null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_metrics = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("checked_rows"),
            count_if(isnull(name)).alias("null_rows"),
            ratio_or_zero(count_if(isnull(name)), count("*")).alias("null_share"),
            F.min(when(isnull(name), col("id"))).alias("first_id"),
        )
        for name in columns
    ]
    return df.agg(array(*column_metrics).alias("findings")).select(inline("findings"))


def _orphans(
    source: Source,
    table: SourceTable,
    foreign_keys: Mapping[str, Sequence[SourceTable]],
) -> DataFrame:
    """Find orphaned values for all of a table's foreign keys in a single scan.

    Rows are aggregated before the join, so a hot key is looked up only once.
    """
    key_counts = (
        source.current(table)
        .unpivot("id", list(foreign_keys), "column_name", "missing_id")
        .filter(col("missing_id").isNotNull())
        .groupBy("column_name", "missing_id")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
    )
    keys_by_column = {
        column: reduce(
            DataFrame.union,
            (source.current(parent).select("id") for parent in parent_tables),
        )
        for column, parent_tables in foreign_keys.items()
    }
    parent_keys = union_with_label(keys_by_column, "column_name").select(
        "column_name", col("id").alias("missing_id")
    )
    return key_counts.join(parent_keys, ["column_name", "missing_id"], "left_anti")
