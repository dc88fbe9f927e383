"""Dimension table builders. Source ids are used as dimension keys, with no history (SCD Type 1)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    dayofmonth,
    max_by,
    month,
    quarter,
    when,
    year,
)

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, to_date_key, days
from starmart.functions.text import clean_text
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_with_label
from starmart.sources import tables as raw
from starmart.sources.extract import Source

PERSON = "Fisica"
COMPANY = "Juridica"


def build_calendar(spark: SparkSession) -> DataFrame:
    """Build the date dimension, with one row per date that a fact may reference."""
    return days(spark, CALENDAR_START, CALENDAR_END).select(
        to_date_key("data").alias("id_dim_tempo"),
        "data",
        year("data").alias("ano"),
        month("data").alias("mes"),
        dayofmonth("data").alias("dia"),
        quarter("data").alias("trimestre"),
    )


def customers(source: Source) -> DataFrame:
    """Build the customer dimension from people and companies, excluding ids found in both."""
    unambiguous = _parties(source).filter(col("is_person") != col("is_company"))
    return unambiguous.select(
        col("id").alias("id_dim_cliente"),
        clean_text("nome").alias("cliente"),
        when(col("is_person"), PERSON).otherwise(COMPANY).alias("tipo_cliente"),
    )


def ambiguous_customer_ids(source: Source) -> DataFrame:
    """Return the ids that `customers` excludes, so they can be fixed in the source system."""
    return _parties(source).filter(col("is_person") & col("is_company")).select("id")


def sellers(source: Source) -> DataFrame:
    """Build the seller dimension from all people, since any may be referenced as a seller."""
    return source.current(raw.PESSOA_FISICA).select(
        col("id").alias("id_dim_vendedor"),
        clean_text("nome").alias("nome_vendedor"),
        clean_text("cpf").alias("cpf"),
    )


def suppliers(source: Source) -> DataFrame:
    """Build the supplier dimension from all companies, since any may be a supplier."""
    return source.current(raw.PESSOA_JURIDICA).select(
        col("id").alias("id_dim_fornecedor"),
        clean_text("razao_social").alias("fornecedor"),
        clean_text("cnpj").alias("cnpj_fornecedor"),
    )


def payment_methods(source: Source) -> DataFrame:
    """Return one row per payment method id, without deduplicating by description."""
    return source.current(raw.FORMA_PAGAMENTO).select(
        col("id").alias("id_dim_forma_pagamento"),
        clean_text("descricao").alias("descricao_forma_pagamento"),
    )


def title_statuses(source: Source) -> DataFrame:
    """Return one row per receivable or payable status."""
    return source.current(raw.SITUACAO_TITULO).select(
        col("id").alias("id_dim_situacao"),
        clean_text("descricao").alias("situacao_titulo"),
    )


def products(source: Source) -> DataFrame:
    """Return the products whose current version has a known category."""
    return build_product_rows(source.current(raw.PRODUTO), source)


def build_product_rows(versions: DataFrame, source: Source) -> DataFrame:
    """Convert product versions to dimension rows, retaining `gravado_em`.

    Versions without a known category are dropped. The supplier id is not validated.
    """
    categories = source.current(raw.CATEGORIA).select(
        col("id").alias("id_categoria"), clean_text("descricao").alias("categoria")
    )
    return skew_join(versions, categories, "id_categoria").select(
        col("id").alias("id_dim_produto"),
        "id_fornecedor",
        "categoria",
        clean_text("nome").alias("descricao_produto"),
        raw.RECORDED_AT,
    )


def _parties(source: Source) -> DataFrame:
    """Return each id's latest name and person/company flags, using one shuffle for both tables."""
    people = source.rows(raw.PESSOA_FISICA)
    companies = source.rows(raw.PESSOA_JURIDICA).withColumnRenamed(
        "razao_social", "nome"
    )
    return (
        union_with_label({PERSON: people, COMPANY: companies}, "kind")
        .groupBy("id")
        .agg(
            max_by("nome", raw.RECORDED_AT).alias("nome"),
            bool_or(col("kind") == PERSON).alias("is_person"),
            bool_or(col("kind") == COMPANY).alias("is_company"),
        )
    )
