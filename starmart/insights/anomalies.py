"""Detect anomalous payables that need review before payment.

Baselines are estimated from the payables themselves using medians and interquartile ranges, which
are robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    exp,
    greatest,
    isnull,
    lit,
    log,
    lower,
    max_by,
    percentile_approx,
    regexp_extract,
    struct,
    when,
)

from starmart.functions.numbers import ratio
from starmart.functions.text import strip_accents
from starmart.operators.joins import skew_join
from starmart.sources.tables import RECORDED_AT
from starmart.storage.scratch import materialize

# Minimum absolute robust z-score at which a payable is flagged.
THRESHOLD = 3.5

# Expense kinds with fewer payables than this fall back to the global baseline.
MIN_PEERS = 20

# Standard deviation floor per measure, so that small differences in a near-constant measure
# are not flagged as outliers.
MIN_SPREAD = {"amount": 0.1, "term": 7.0, "entry_lag": 30.0, "surcharge": 0.05}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_payable_measures(versions: DataFrame) -> DataFrame:
    """Return the latest record for each payable with its expense kind and anomaly measures.

    `kind` is the first word of the description. `amount` is the log of the original amount, `term`
    the days from issue date to due date, `entry_lag` the days from issue until the payable was
    first recorded, and `surcharge` the relative increase over the original amount.
    """
    columns = [
        "valor_original",
        "valor_atual",
        "emissao",
        "vencimento",
        "data_pagamento",
        "kind",
    ]
    first_word = regexp_extract("descricao", r"[\p{L}\p{M}]+", 0)
    payables = (
        versions.withColumn("kind", strip_accents(lower(first_word)))
        .groupBy("id")
        .agg(
            *(max_by(name, RECORDED_AT).alias(name) for name in columns),
            F.min(RECORDED_AT).cast("date").alias("entered"),
        )
    )
    growth = ratio("valor_atual", "valor_original") - 1
    return payables.withColumns(
        {
            "amount": log("valor_original"),
            "term": datediff("vencimento", "emissao").cast("double"),
            "entry_lag": datediff("entered", "emissao").cast("double"),
            # Ignore decreases: a cancelled payable drops to 0 and incurs no extra cost.
            "surcharge": when(growth < 0, 0.0).otherwise(growth),
        }
    )


def detect_payable_anomalies(
    versions: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return payables that trigger at least one anomaly rule, with their `reasons` and score.

    Amounts are compared within each expense kind; other measures are compared across all payables.
    `anomaly_score` is the largest absolute z-score. Missing or invalid values are also flagged.
    """
    payables = materialize(compute_payable_measures(versions))
    global_stats = payables.agg(
        *(_robust_stats(name).alias(name) for name in MIN_SPREAD)
    ).first()
    baselines = {
        name: [lit(v).cast("double") for v in global_stats[name]] for name in MIN_SPREAD
    }
    peer_stats = (
        payables.groupBy("kind")
        .agg(
            _robust_stats("amount").alias("peers"), count("amount").alias("peer_count")
        )
        .filter(col("peer_count") >= MIN_PEERS)
    )
    median, scale = baselines["amount"]
    baselines["amount"] = [
        coalesce("peers.centre", median),
        coalesce("peers.spread", scale),
    ]

    z_scores = {
        name: (col(name) - median) / scale
        for name, (median, scale) in baselines.items()
    }
    rules = {
        "amount_missing": isnull("valor_original"),
        "amount_not_positive": col("valor_original") <= 0,
        "date_missing": isnull("term"),
        "due_before_issue": col("term") < 0,
        **{f"unusual_{name}": F.abs(z) >= threshold for name, z in z_scores.items()},
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return (
        skew_join(payables, peer_stats, "kind", "left")
        .select(
            "id",
            col("kind").alias("expense_kind"),
            "valor_original",
            F.round(exp(baselines["amount"][0]), 2).alias("typical_amount"),
            "emissao",
            "vencimento",
            isnull("data_pagamento").alias("is_open"),
            greatest(lit(0.0), *map(F.abs, z_scores.values())).alias("anomaly_score"),
            reasons.alias("reasons"),
        )
        .filter(col("reasons") != "")
    )


def _robust_stats(measure: str) -> Column:
    """Return a measure's median and IQR-based standard deviation, floored at `MIN_SPREAD`."""
    quartiles = percentile_approx(measure, [0.25, 0.5, 0.75])
    scale = greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(MIN_SPREAD[measure])
    )
    return struct(quartiles[1].alias("centre"), scale.alias("spread"))
