"""Streaming inference for prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.learning.registry import ModelRegistry
from starmart.operators.keys import KeySet
from starmart.repurchase.scoring import SCORE_COLUMNS, clean_requests
from starmart.sources.tables import PEDIDO_PREVISAO, TIME
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.streaming.job import FileStreamSource, StreamJob

ANSWER_COLUMNS = {"id": "bigint", "solicitado_em": TIME, **SCORE_COLUMNS}


class RequestStream(StreamJob):
    """Stores one prediction per request id, even with duplicate or late deliveries.

    The model is loaded once, before the stream starts. Requests are deduplicated against the
    output table, so no separate state accumulates and replaying a batch is a no-op.
    """

    def __init__(self, folder: Location, registry: ModelRegistry, model_name: str):
        super().__init__(folder)
        self.model_name = model_name
        self.model = registry.load(model_name)
        self.answers = Table(folder / "answers", ANSWER_COLUMNS, ["id"], ranged_by="id")

    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        return clean_requests(stream_source.stream(PEDIDO_PREVISAO))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        already_scored = self.answers.read(near=KeySet(batch, "id"))
        new_requests = batch.dropDuplicates(["id"]).join(
            already_scored, "id", "left_anti"
        )
        self.answers.merge(
            self.model.score(new_requests).withColumn(
                "model_name", lit(self.model_name)
            )
        )

    def read(self) -> DataFrame:
        return self.answers.read()
