"""Entity resolution: find likely duplicate customers by tax number or name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regexp_replace,
    repeat,
    struct,
    substring,
    when,
)

from starmart.functions.text import MISSING_TEXT, normalize_text
from starmart.operators.components import connected_components
from starmart.operators.joins import skew_join
from starmart.operators.similarity import one_edit_pairs
from starmart.operators.stack import union_with_label
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.storage.scratch import materialize
from starmart.warehouse import model
from starmart.warehouse.dimensions import COMPANY, PERSON
from starmart.warehouse.star import Star

# Maps each customer type to its source table, tax number column and expected digit count.
TAX_NUMBERS = {
    PERSON: (raw.PESSOA_FISICA, "cpf", 11),
    COMPANY: (raw.PESSOA_JURIDICA, "cnpj", 14),
}


def identity_groups(source: Source) -> DataFrame:
    """Group ids of the same customer type that ever shared a tax number, directly or transitively.

    Each id is labelled with its group's minimum id and size. Unlinked ids form singleton groups.
    """
    records = union_with_label(
        {
            customer_type: _extract_tax_numbers(source.rows(table), column, num_digits)
            for customer_type, (table, column, num_digits) in TAX_NUMBERS.items()
        },
        "tipo_cliente",
    )
    tax_key = ["tipo_cliente", "tax_number"]
    valid_records = records.filter(col("tax_number").isNotNull())
    # Linking each id to its tax number's minimum id gives the same components as linking all pairs.
    shared_tax_numbers = (
        valid_records.groupBy(*tax_key)
        .agg(F.min("id").alias("b"), F.max("id").alias("last"))
        .filter(col("b") < col("last"))
    )
    edges = skew_join(
        valid_records.withColumnRenamed("id", "a"), shared_tax_numbers, tax_key
    )
    roots = connected_components(edges, ["tipo_cliente"]).toDF(
        "tipo_cliente", "id", "group_id"
    )

    group_key = ["tipo_cliente", "group_id"]
    group_sizes = roots.groupBy(*group_key).agg((count("*") + 1).alias("group_size"))
    members = (
        records.select("tipo_cliente", "id")
        .distinct()
        .join(roots, ["tipo_cliente", "id"], "left")
        .withColumn("group_id", coalesce("group_id", "id"))
    )
    return skew_join(members, group_sizes, group_key, "left").fillna(1, ["group_size"])


def similar_names(star: Star) -> DataFrame:
    """Find duplicate names and name pairs at edit distance 1 within each customer type.

    Case and whitespace are normalized; accents are not. Customers are aggregated by name first,
    so a very common name produces one row instead of a quadratic number of pairs.
    """
    names = materialize(
        star.read(model.DIM_CLIENTE)
        .filter(~col("cliente").isin("", MISSING_TEXT))
        .groupBy("tipo_cliente", normalize_text("cliente").alias("name"))
        .agg(count("*").alias("customers"))
    )
    record = struct(*names.columns)
    exact_matches = names.filter(col("customers") > 1).select(
        record.alias("a"), record.alias("b")
    )
    fuzzy_matches = one_edit_pairs(names, "name", within=["tipo_cliente"])
    return union_with_label({0: exact_matches, 1: fuzzy_matches}, "distance").select(
        "a.tipo_cliente",
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        "distance",
        col("a.customers").alias("customers_a"),
        col("b.customers").alias("customers_b"),
    )


def _extract_tax_numbers(df: DataFrame, column: str, length: int) -> DataFrame:
    """Return each row's id and tax number (null if the wrong length or a single repeated digit)."""
    digits = regexp_replace(column, "[^0-9]", "")
    valid = (F.length(digits) == length) & (
        digits != repeat(substring(digits, 1, 1), length)
    )
    return df.select("id", when(valid, digits).cast("bigint").alias("tax_number"))
