"""Detect stored rows that violate the warehouse's unenforced constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from starmart.functions.numbers import total
from starmart.operators.stack import union_with_label
from starmart.warehouse import model
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.slice import sale_totals
from starmart.warehouse.star import Star


def foreign_key_violations(star: Star) -> DataFrame:
    """Count the rows and distinct values with no dimension match, per declared foreign key.

    The placeholder -1 counts as a violation; null does not.
    """
    violations_by_table = {
        table.name: _find_orphan_keys(star, table)
        for table in model.TABLES
        if table.foreign_keys
    }
    return union_with_label(violations_by_table, "table_name")


def length_violations(star: Star) -> DataFrame:
    """Report every string that exceeds its column's maximum length, measured in code points."""
    violations_by_table = {
        table.name: _find_length_violations(star, table)
        for table in model.TABLES
        if table.max_lengths
    }
    return union_with_label(violations_by_table, "table_name")


def reused_invoice_numbers(star: Star) -> DataFrame:
    """Return invoice numbers shared by several customers, with their cross-matched slice row count.

    The count is derived without running the join: all sale-receivable pairs minus the
    same-customer pairs.
    """
    key_columns = ["numero_nf", "id_dim_cliente"]
    document_dfs = {
        "sales": sale_totals(star).select(*key_columns),
        "receivables": star.read(model.FATO_CONTAS_RECEBER).select(*key_columns),
    }
    counts_per_customer = (
        union_with_label(document_dfs, "kind")
        .filter(col("numero_nf").isNotNull())
        .groupBy(*key_columns)
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in document_dfs))
    )
    same_customer_pairs = F.sum(col("sales") * col("receivables"))
    counts_per_number = counts_per_customer.groupBy("numero_nf").agg(
        count("*").alias("customer_count"),
        F.sum("sales").alias("sale_count"),
        F.sum("receivables").alias("receivable_count"),
        (F.sum("sales") * F.sum("receivables") - same_customer_pairs).alias(
            "crossed_rows"
        ),
    )
    return counts_per_number.filter(col("customer_count") > 1)


def _find_orphan_keys(star: Star, table: WarehouseTable) -> DataFrame:
    """Count violations of all of a table's foreign keys in a single scan.

    Rows are aggregated before the join, so a hot key is looked up only once.
    """
    key_counts = (
        star.read(table)
        .unpivot([], list(table.foreign_keys), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
    )
    keys_by_column = {
        name: star.read(dimension).select(
            col(dimension.key).cast("bigint").alias("value")
        )
        for name, dimension in table.foreign_keys.items()
    }
    dimension_keys = union_with_label(keys_by_column, "column_name").withColumn(
        "known", lit(True)
    )
    joined_df = key_counts.join(dimension_keys, ["column_name", "value"], "left")

    column_metrics = []
    for name in table.foreign_keys:
        matches_column = col("column_name") == name
        is_orphan = matches_column & col("known").isNull()
        column_metrics.append(
            struct(
                lit(name).alias("column_name"),
                total(when(matches_column, col("count"))).alias("checked_rows"),
                total(when(is_orphan, col("count"))).alias("violating_rows"),
                count_if(is_orphan).alias("missing_keys"),
            )
        )
    return joined_df.agg(array(*column_metrics).alias("findings")).select(
        inline("findings")
    )


def _find_length_violations(star: Star, table: WarehouseTable) -> DataFrame:
    length_structs = [
        struct(
            lit(name).alias("column_name"),
            col(table.key).cast("string").alias("row_key"),
            length(name).alias("actual_length"),
            lit(max_length).alias("max_length"),
        )
        for name, max_length in table.max_lengths.items()
    ]
    lengths_df = star.read(table).select(inline(array(*length_structs)))
    return lengths_df.filter(col("actual_length") > col("max_length"))
