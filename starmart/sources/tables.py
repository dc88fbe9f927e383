"""Schemas and delivery semantics of the sales and finance system's raw tables."""

from dataclasses import dataclass
from enum import Enum, auto

from starmart.functions.numbers import MONEY
from starmart.schema import Columns

RECORDED_AT = "gravado_em"
TIME = "timestamp_ntz"


class DeliverySemantics(Enum):
    """How to interpret multiple rows with the same id."""

    WRITTEN_ONCE = auto()
    """Each id appears exactly once."""

    VERSIONED = auto()
    """Each change adds a row with a later `gravado_em`, and any row may be delivered again."""

    REPEATED = auto()
    """Rows with the same id are exact duplicates."""


@dataclass(frozen=True, eq=False)
class SourceTable:
    name: str
    delivery: DeliverySemantics
    columns: Columns


_CODE_COLUMNS = {"id": "bigint", "descricao": "string"}

FORMA_PAGAMENTO = SourceTable(
    "forma_pagamento", DeliverySemantics.REPEATED, _CODE_COLUMNS
)
SITUACAO_TITULO = SourceTable(
    "situacao_titulo", DeliverySemantics.REPEATED, _CODE_COLUMNS
)
CATEGORIA = SourceTable("categoria", DeliverySemantics.REPEATED, _CODE_COLUMNS)

PESSOA_FISICA = SourceTable(
    "pessoa_fisica",
    DeliverySemantics.VERSIONED,
    {"id": "bigint", "nome": "string", "cpf": "string", RECORDED_AT: TIME},
)

PESSOA_JURIDICA = SourceTable(
    "pessoa_juridica",
    DeliverySemantics.VERSIONED,
    {"id": "bigint", "razao_social": "string", "cnpj": "string", RECORDED_AT: TIME},
)

PRODUTO = SourceTable(
    "produto",
    DeliverySemantics.VERSIONED,
    {
        "id": "bigint",
        "id_fornecedor": "bigint",
        "id_categoria": "bigint",
        "nome": "string",
        RECORDED_AT: TIME,
    },
)

NOTA_FISCAL = SourceTable(
    "nota_fiscal",
    DeliverySemantics.WRITTEN_ONCE,
    {
        "id": "bigint",
        "id_vendedor": "bigint",
        "id_cliente": "bigint",
        "id_forma_pagto": "bigint",
        "data_venda": TIME,
        "numero_nf": "string",
        "valor": MONEY,
        RECORDED_AT: TIME,
    },
)

ITEM_NOTA_FISCAL = SourceTable(
    "item_nota_fiscal",
    DeliverySemantics.WRITTEN_ONCE,
    {
        "id": "bigint",
        "id_nota_fiscal": "bigint",
        "id_produto": "bigint",
        "quantidade": "int",
        "valor_unitario": MONEY,
        "valor_venda_real": MONEY,
        RECORDED_AT: TIME,
    },
)

PARCELA = SourceTable(
    "parcela",
    DeliverySemantics.WRITTEN_ONCE,
    {
        "id": "bigint",
        "id_nota_fiscal": "bigint",
        "numero": "int",
        "valor": MONEY,
        RECORDED_AT: TIME,
    },
)

CONTA_RECEBER = SourceTable(
    "conta_receber",
    DeliverySemantics.VERSIONED,
    {
        "id": "bigint",
        "id_parcela": "bigint",
        "id_situacao": "bigint",
        "id_forma_pagamento": "bigint",
        "valor_original": MONEY,
        "valor_atual": MONEY,
        "vencimento": TIME,
        "data_recebimento": TIME,
        RECORDED_AT: TIME,
    },
)

CONTA_PAGAR = SourceTable(
    "conta_pagar",
    DeliverySemantics.VERSIONED,
    {
        "id": "bigint",
        "id_situacao": "bigint",
        "id_forma_pagamento": "bigint",
        "valor_original": MONEY,
        "valor_atual": MONEY,
        "emissao": "date",
        "vencimento": "date",
        "data_pagamento": TIME,
        "documento": "string",
        "descricao": "string",
        RECORDED_AT: TIME,
    },
)

PEDIDO_PREVISAO = SourceTable(
    "pedido_previsao",
    DeliverySemantics.REPEATED,
    {
        "id": "bigint",
        "solicitado_em": TIME,
        "valor_total_venda": "double",
        "quantidade_total_itens": "int",
        "valor_parcela": "double",
        "numero_parcela": "int",
        "tipo_cliente": "string",
        "situacao_titulo": "string",
        "descricao_forma_pagamento": "string",
    },
)

# All tables that feed the warehouse, which excludes prediction requests.
WAREHOUSE_SOURCES = (
    FORMA_PAGAMENTO,
    SITUACAO_TITULO,
    CATEGORIA,
    PESSOA_FISICA,
    PESSOA_JURIDICA,
    PRODUTO,
    NOTA_FISCAL,
    ITEM_NOTA_FISCAL,
    PARCELA,
    CONTA_RECEBER,
    CONTA_PAGAR,
)
