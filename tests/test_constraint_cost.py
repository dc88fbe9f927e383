"""Test the shuffle cost of validating a batch against dimensions too large to broadcast."""

from pyspark.sql.functions import col

from starmart.schema import conform
from starmart.warehouse.constraints import BatchCheckResult, check_batch
from starmart.warehouse.model import FATO_VENDA
from starmart.warehouse.star import Star


class SequentialKeyStarSchema(Star):
    def __init__(self, spark):
        self.spark = spark

    def read(self, table):
        return self.spark.range(50_000).toDF(table.key)


def test_check_batch_shuffles_only_on_primary_key(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    column_exprs = dict.fromkeys(FATO_VENDA.columns, col("id")) | {
        "id_dim_cliente": col("id") - 3
    }
    batch_df = conform(
        session.range(5000).withColumns(column_exprs), FATO_VENDA.columns
    )
    plans, original_first = [], type(batch_df).first

    def spy_first(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_first(df)

    monkeypatch.setattr(type(batch_df), "first", spy_first)
    result = check_batch(batch_df, FATO_VENDA, SequentialKeyStarSchema(session))
    assert result == BatchCheckResult(5000, 3, {"foreign key id_dim_cliente": 3})
    assert "".join(plans).count("Exchange hashpartitioning") == 1
