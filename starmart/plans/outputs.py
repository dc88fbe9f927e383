"""Storage layout and control totals for the outputs of a pipeline run."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.functions.numbers import MONEY_TOTAL
from starmart.learning.registry import ModelRegistry
from starmart.operators.stack import union_with_label
from starmart.repurchase.features import feature_store
from starmart.storage.files import Location
from starmart.storage.partitioned import PartitionedTable
from starmart.warehouse import model
from starmart.warehouse.slice import slice_table
from starmart.warehouse.store import Warehouse

SLICE = "slice_analitico"
FEATURE_STORE = "feature_store"

# The column to sum for each output's control total.
CONTROL_AMOUNTS = {
    model.FATO_VENDA.name: "valor_venda_real",
    model.FATO_CONTAS_RECEBER.name: "valor_atual",
    model.FATO_CONTAS_PAGAR.name: "valor_atual",
    SLICE: "valor_parcela",
    FEATURE_STORE: "valor_parcela",
}


@dataclass(frozen=True)
class Outputs:
    """Persisted outputs that jobs use to pass their results downstream."""

    folder: Location
    warehouse: Warehouse
    slice: PartitionedTable
    features: PartitionedTable
    models: ModelRegistry

    @classmethod
    def below(cls, folder: Location, **warehouse_options) -> "Outputs":
        """Return outputs with the standard directory layout under `folder`."""
        return cls(
            folder,
            Warehouse(folder / "warehouse", **warehouse_options),
            slice_table(folder / SLICE),
            feature_store(folder / FEATURE_STORE),
            ModelRegistry(folder / "models"),
        )

    def control_totals(self) -> DataFrame:
        """Return each persisted output's row count and, where applicable, its monetary total."""
        output_dfs = {table.name: self.warehouse.read(table) for table in model.TABLES}
        output_dfs[SLICE] = self.slice.read()
        output_dfs[FEATURE_STORE] = self.features.read()
        output_dfs["model_metrics"] = self.models.metrics()
        return control_totals(output_dfs)


def control_totals(output_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each named output's `row_count` and, where applicable, its total `amount`."""
    totals_by_output = {
        name: df.agg(
            count("*").alias("row_count"),
            F.sum(CONTROL_AMOUNTS.get(name, lit(None)))
            .cast(MONEY_TOTAL)
            .alias("amount"),
        )
        for name, df in output_dfs.items()
    }
    return union_with_label(totals_by_output, "output_name")
