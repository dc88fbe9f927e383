"""The star schema as an initial load would populate it, computed on demand from the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.joins import skew_join
from starmart.sources import documents
from starmart.sources.extract import Source, parquet_source
from starmart.sources.tables import ITEM_NOTA_FISCAL
from starmart.storage.scratch import materialize_compactly
from starmart.warehouse import facts
from starmart.warehouse.loads import build_batch
from starmart.warehouse.model import DIM_PRODUTO, FATO_VENDA, WarehouseTable
from starmart.warehouse.star import SALE_AMOUNT_COLUMNS, Star


class DerivedStar(Star):
    """A star schema where each report is one Spark plan reading only the source columns it needs.

    The two sales views process invoice lines before joining them to invoices, which avoids a
    shuffle of the largest table.
    """

    def __init__(self, source: Source):
        self.source = source
        self._plans: dict[WarehouseTable, DataFrame] = {}

    def read(self, table: WarehouseTable) -> DataFrame:
        if table not in self._plans:
            self._plans[table] = build_batch(table, self.source, self)
        return self._plans[table]

    def read_repeatedly(self, table: WarehouseTable) -> DataFrame:
        return materialize_compactly(self.read(table))

    def sale_amounts(self) -> DataFrame:
        return facts.invoice_amounts(self.source, self).select(*SALE_AMOUNT_COLUMNS)

    def most_sales(self) -> int:
        return self.source.rows(ITEM_NOTA_FISCAL).count()

    def sales_with_category(self) -> DataFrame:
        products = self.read(DIM_PRODUTO).withColumn("id_produto", col(DIM_PRODUTO.key))
        lines = documents.invoice_lines(self.source.current(ITEM_NOTA_FISCAL))
        invoices = facts.calendar_invoices(self.source, self)
        sales = facts.sale_rows(invoices, skew_join(lines, products, "id_produto"))
        return sales.select(*FATO_VENDA.columns, "categoria")


def derived_star(spark: SparkSession, source_dir: str) -> DerivedStar:
    """Create a `DerivedStar` over a directory of Parquet source tables."""
    return DerivedStar(parquet_source(spark, source_dir))
