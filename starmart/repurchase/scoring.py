"""Score prediction requests and customers with a saved model."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from starmart.functions.text import capitalize, strip
from starmart.learning.counting import score_by_bin_combination
from starmart.learning.encoding import Encoding, has_valid_numeric_features
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.features import NUMERIC_FEATURES, TEXT_FEATURES
from starmart.repurchase.labels import NEXT_PURCHASE, SLICE_ORDER, label_rows
from starmart.storage.files import Location
from starmart.storage.tables import Table

SCORE_COLUMNS = {
    "scored": "boolean",
    "model_name": "string",
    "probability": "double",
    "prediction": "int",
}
CUSTOMER_SCORE_COLUMNS = {
    "id_dim_cliente": "bigint",
    "numero_nf": "string",
    "data_venda": "date",
    "id_dim_conta_receber": "bigint",
    **SCORE_COLUMNS,
}


def clean_requests(requests: DataFrame) -> DataFrame:
    """Normalize text features to match the warehouse categories the model was trained on.

    Callers send 'fisica' where the customer dimension has 'Fisica'. Nulls are preserved.
    """
    stripped = requests.withColumns({name: strip(name) for name in TEXT_FEATURES})
    return stripped.withColumn("tipo_cliente", capitalize("tipo_cliente"))


def encode_requests(requests: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each request's feature vector and its count of unseen categories.

    The vector is null if any numeric feature is invalid.
    """
    vector = when(
        has_valid_numeric_features(NUMERIC_FEATURES), vector_to_array(col("features"))
    )
    return encoding.encode(clean_requests(requests)).select(
        "id",
        vector.alias("features"),
        encoding.unknown_values().alias("unknown_values"),
    )


def score_requests(requests: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score requests with the model marked as best in the registry."""
    model_name = registry.best_name()
    scored = score_by_bin_combination(
        registry.load(model_name), clean_requests(requests)
    )
    return scored.withColumn("model_name", lit(model_name)).select(
        "id", "tipo_cliente", *SCORE_COLUMNS
    )


def score_customers(
    slice_df: DataFrame, registry: ModelRegistry, name: str, output: Location
) -> Table:
    """Score each customer's latest slice row (excluded from training) and overwrite old scores."""
    latest_df = label_rows(slice_df, SLICE_ORDER).filter(isnull(NEXT_PURCHASE))
    table = Table(output, CUSTOMER_SCORE_COLUMNS)
    table.replace(
        registry.load(name).score(latest_df).withColumn("model_name", lit(name))
    )
    return table
