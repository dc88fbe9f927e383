"""Schemas, keys and constraints of the seven dimension tables and three fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from starmart.functions.numbers import MONEY
from starmart.schema import Columns

# Sentinel key for a seller or payment method that is missing from its dimension.
UNRESOLVED = -1


@dataclass(frozen=True, eq=False)
class WarehouseTable:
    """Definition of a star schema table. The first column is the primary key.

    `ranged_by` is an expression that extracts the source id from that key, used to range-partition
    tables that grow. It is None for the calendar and the lookup tables, which do not grow.
    """

    name: str
    columns: Columns
    ranged_by: str | None = None
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, "WarehouseTable"] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def dimensions(self) -> list["WarehouseTable"]:
        """The distinct tables referenced by this table's foreign keys."""
        return list(dict.fromkeys(self.foreign_keys.values()))

    def declared_type(self, column: str) -> str:
        """Return the column's type, including its maximum length if it has one."""
        max_length = self.max_lengths.get(column)
        return f"varchar({max_length})" if max_length else self.columns[column]


DIM_TEMPO = WarehouseTable(
    "dim_tempo",
    {
        "id_dim_tempo": "int",
        "data": "date",
        "ano": "int",
        "mes": "int",
        "dia": "int",
        "trimestre": "int",
    },
    not_null=("data",),
)

DIM_CLIENTE = WarehouseTable(
    "dim_cliente",
    {"id_dim_cliente": "bigint", "cliente": "string", "tipo_cliente": "string"},
    ranged_by="id_dim_cliente",
    max_lengths={"cliente": 255, "tipo_cliente": 10},
)

DIM_VENDEDOR = WarehouseTable(
    "dim_vendedor",
    {"id_dim_vendedor": "bigint", "nome_vendedor": "string", "cpf": "string"},
    ranged_by="id_dim_vendedor",
    max_lengths={"nome_vendedor": 255, "cpf": 14},
)

DIM_FORNECEDOR = WarehouseTable(
    "dim_fornecedor",
    {
        "id_dim_fornecedor": "bigint",
        "fornecedor": "string",
        "cnpj_fornecedor": "string",
    },
    ranged_by="id_dim_fornecedor",
    max_lengths={"fornecedor": 255, "cnpj_fornecedor": 20},
)

DIM_FORMA_PAGAMENTO = WarehouseTable(
    "dim_forma_pagamento",
    {"id_dim_forma_pagamento": "bigint", "descricao_forma_pagamento": "string"},
    max_lengths={"descricao_forma_pagamento": 100},
)

DIM_SITUACAO_TITULO = WarehouseTable(
    "dim_situacao_titulo",
    {"id_dim_situacao": "bigint", "situacao_titulo": "string"},
    max_lengths={"situacao_titulo": 100},
)

DIM_PRODUTO = WarehouseTable(
    "dim_produto",
    {
        "id_dim_produto": "bigint",
        "id_fornecedor": "bigint",
        "categoria": "string",
        "descricao_produto": "string",
    },
    ranged_by="id_dim_produto",
    max_lengths={"categoria": 100, "descricao_produto": 255},
    foreign_keys={"id_fornecedor": DIM_FORNECEDOR},
)

FATO_VENDA = WarehouseTable(
    "fato_venda",
    {
        "chave_negocio": "string",
        "id_dim_produto": "bigint",
        "id_dim_cliente": "bigint",
        "id_dim_vendedor": "bigint",
        "id_dim_forma_pagamento": "bigint",
        "id_dim_tempo_venda": "int",
        "numero_nf": "string",
        "valor_total_nf": MONEY,
        "quantidade": "int",
        "valor_unitario": MONEY,
        "valor_venda_real": MONEY,
    },
    # Partition by line id, not invoice id, since invoice sizes can be arbitrarily skewed.
    ranged_by="bigint(substring_index(chave_negocio, '_', -1))",
    not_null=(
        "id_dim_produto",
        "id_dim_cliente",
        "id_dim_vendedor",
        "id_dim_forma_pagamento",
        "id_dim_tempo_venda",
    ),
    max_lengths={"chave_negocio": 100, "numero_nf": 50},
    foreign_keys={
        "id_dim_produto": DIM_PRODUTO,
        "id_dim_cliente": DIM_CLIENTE,
        "id_dim_vendedor": DIM_VENDEDOR,
        "id_dim_forma_pagamento": DIM_FORMA_PAGAMENTO,
        "id_dim_tempo_venda": DIM_TEMPO,
    },
)

FATO_CONTAS_RECEBER = WarehouseTable(
    "fato_contas_receber",
    {
        "id_dim_conta_receber": "bigint",
        "id_dim_situacao": "bigint",
        "id_dim_forma_pagamento": "bigint",
        "id_dim_cliente": "bigint",
        "id_dim_tempo_vencimento": "int",
        "id_dim_tempo_recebimento": "int",
        "valor_parcela": MONEY,
        "valor_original": MONEY,
        "valor_atual": MONEY,
        "numero_parcela": "int",
        "numero_nf": "string",
    },
    ranged_by="id_dim_conta_receber",
    not_null=(
        "id_dim_situacao",
        "id_dim_forma_pagamento",
        "id_dim_cliente",
        "id_dim_tempo_vencimento",
    ),
    max_lengths={"numero_nf": 50},
    foreign_keys={
        "id_dim_situacao": DIM_SITUACAO_TITULO,
        "id_dim_forma_pagamento": DIM_FORMA_PAGAMENTO,
        "id_dim_cliente": DIM_CLIENTE,
        "id_dim_tempo_vencimento": DIM_TEMPO,
        "id_dim_tempo_recebimento": DIM_TEMPO,
    },
)

FATO_CONTAS_PAGAR = WarehouseTable(
    "fato_contas_pagar",
    {
        "id_dim_conta_pagar": "bigint",
        "id_dim_situacao": "bigint",
        "id_dim_forma_pagamento": "bigint",
        "id_dim_tempo_emissao": "int",
        "id_dim_tempo_vencimento": "int",
        "id_dim_tempo_pagamento": "int",
        "valor_original": MONEY,
        "valor_atual": MONEY,
        "documento": "string",
        "descricao_pagamento": "string",
    },
    ranged_by="id_dim_conta_pagar",
    not_null=(
        "id_dim_situacao",
        "id_dim_forma_pagamento",
        "id_dim_tempo_emissao",
        "id_dim_tempo_vencimento",
    ),
    max_lengths={"documento": 100},
    foreign_keys={
        "id_dim_situacao": DIM_SITUACAO_TITULO,
        "id_dim_forma_pagamento": DIM_FORMA_PAGAMENTO,
        "id_dim_tempo_emissao": DIM_TEMPO,
        "id_dim_tempo_vencimento": DIM_TEMPO,
        "id_dim_tempo_pagamento": DIM_TEMPO,
    },
)

SOURCED_DIMENSIONS = (
    DIM_CLIENTE,
    DIM_VENDEDOR,
    DIM_FORNECEDOR,
    DIM_FORMA_PAGAMENTO,
    DIM_SITUACAO_TITULO,
    DIM_PRODUTO,
)
FACTS = (FATO_VENDA, FATO_CONTAS_RECEBER, FATO_CONTAS_PAGAR)
SOURCED_TABLES = (*SOURCED_DIMENSIONS, *FACTS)
TABLES = (DIM_TEMPO, *SOURCED_TABLES)
