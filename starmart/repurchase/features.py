"""The feature store: labelled slice rows with seven features, split into train and test."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from starmart.functions.numbers import ratio
from starmart.learning import SEED
from starmart.operators.sampling import holdout_size, mark_holdout
from starmart.repurchase.labels import (
    GAP,
    LABEL,
    SLICE_ORDER,
    class_balance,
    label_rows,
)
from starmart.storage.files import Location
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.scratch import materialize
from starmart.warehouse.slice import SLICE_COLUMNS, SLICE_KEY

log = logging.getLogger(__name__)

# Numeric features: sale total, units, installment amount and installment number.
# Categorical features: customer type, receivable status and payment method.
NUMERIC_FEATURES = (
    "valor_total_venda",
    "quantidade_total_itens",
    "valor_parcela",
    "numero_parcela",
)
TEXT_FEATURES = ("tipo_cliente", "situacao_titulo", "descricao_forma_pagamento")
FEATURES = (*NUMERIC_FEATURES, *TEXT_FEATURES)

TEST_SHARE = Fraction(1, 4)

STORE_COLUMNS = {
    **{name: SLICE_COLUMNS[name] for name in (*SLICE_KEY, *FEATURES)},
    LABEL: "int",
    "split": "string",
}


def build_examples(slice_rows: DataFrame) -> DataFrame:
    """Return keys, features and labels, excluding each customer's last row (outcome unknown)."""
    return _settled(_label_slice_rows(slice_rows))


def feature_store(folder: Location) -> PartitionedTable:
    """Return the feature store table, partitioned by train/test split."""
    return PartitionedTable(folder, STORE_COLUMNS, ["split"], rebalance=False)


def prepare_features(slice_rows: DataFrame, store: PartitionedTable) -> None:
    """Overwrite the store with the slice's examples, using a stratified 75/25 train/test split."""
    labelled = materialize(_label_slice_rows(slice_rows))
    counts = dict(labelled.groupBy(LABEL).count().collect())
    for label, count in sorted(counts.items()):
        log.info(
            "label %d: %d slice rows, %.1f%%",
            label,
            count,
            100 * count / sum(counts.values()),
        )
    examples = mark_holdout(_settled(labelled), LABEL, SLICE_KEY, TEST_SHARE, SEED)
    store.replace(
        examples.withColumn("split", when(col("held_out"), "test").otherwise("train"))
    )


def train_rows(store: PartitionedTable) -> DataFrame:
    return store.read().filter(col("split") == "train")


def held_out_rows(store: PartitionedTable) -> DataFrame:
    return store.read().filter(col("split") == "test")


def class_weights(slice_rows: DataFrame) -> DataFrame:
    """Compute train and test row counts per class, and balanced class weights for training."""
    test_size = holdout_size(col("row_count"), TEST_SHARE)
    class_counts = (
        class_balance(slice_rows)
        .filter("scope = 'model' AND row_count > 0")
        .select(
            LABEL,
            (col("row_count") - test_size).alias("train_rows"),
            test_size.alias("test_rows"),
        )
    )
    global_window = Window.partitionBy()
    num_classes = count_if(col("train_rows") > 0).over(global_window)
    weight = ratio(
        F.sum("train_rows").over(global_window), num_classes * col("train_rows")
    )
    return class_counts.withColumn("weight", weight)


def _label_slice_rows(slice_rows: DataFrame) -> DataFrame:
    return label_rows(slice_rows, SLICE_ORDER).select(*SLICE_KEY, *FEATURES, LABEL, GAP)


def _settled(labelled: DataFrame) -> DataFrame:
    return labelled.filter(col(GAP).isNotNull()).drop(GAP)
