"""The warehouse read interface used by load jobs and reports."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.operators.joins import lookup_key, skew_join
from starmart.operators.keys import KeySet
from starmart.warehouse.model import DIM_PRODUTO, FATO_VENDA, WarehouseTable

SALE_AMOUNT_COLUMNS = (
    "numero_nf",
    "id_dim_cliente",
    "id_dim_vendedor",
    "id_dim_tempo_venda",
    "quantidade",
    "valor_venda_real",
)


class Star(ABC):
    """Access to the star schema's tables, stored or computed, and two common sales views."""

    @abstractmethod
    def read(self, table: WarehouseTable) -> DataFrame:
        """Return all rows of a table."""

    def read_repeatedly(self, table: WarehouseTable) -> DataFrame:
        """Return all rows of a table in a form that is cheap to scan more than once."""
        return self.read(table)

    def near(self, keys: Mapping[WarehouseTable, KeySet]) -> "Star":
        """Return a view for a small batch, in which dimension rows not in `keys` may be pruned."""
        return self

    def for_ids(self, ids: Mapping[WarehouseTable, KeySet]) -> "Star":
        """Return a view for a large batch that looks up only `ids` in the given dimensions."""
        return self

    def resolve(
        self, df: DataFrame, column: str, dimension: WarehouseTable
    ) -> DataFrame:
        """Add the dimension key: the value of `column` if it exists in the dimension, else null."""
        keys = self.read(dimension).select(dimension.key)
        return lookup_key(
            df, column, keys, dimension.key, few_keys=not dimension.ranged_by
        )

    def sale_amounts(self) -> DataFrame:
        """Return the sales fact without product detail. Lines may be pre-aggregated per invoice."""
        return self.read(FATO_VENDA).select(*SALE_AMOUNT_COLUMNS)

    def most_sales(self) -> int:
        """Return a cheaply computed upper bound on the sales fact's row count."""
        return self.read(FATO_VENDA).count()

    def sales_with_category(self) -> DataFrame:
        """Return the sales fact with each line's product category (`categoria`)."""
        categories = self.read(DIM_PRODUTO).select(DIM_PRODUTO.key, "categoria")
        return skew_join(self.read(FATO_VENDA), categories, DIM_PRODUTO.key)
