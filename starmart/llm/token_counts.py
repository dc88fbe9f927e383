"""Count tokens per document."""

from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from starmart.llm.batches import BATCH_BYTES, map_texts
from starmart.llm.documents import text, select_texts
from starmart.llm.tokenizing import broadcast_encoder


def count_tokens(
    docs: DataFrame, tokenizer_file: str | PathLike, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, using a `tokenizers` JSON file.

    Texts are encoded in batches of `batch_bytes`, and longer texts are split at token boundaries.
    There is no shuffle, and only the counts are sent back to the JVM. Nothing is truncated and no
    special tokens are added, but special-token strings in a text count as they do in the library.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts have zero tokens, empty input returns no rows, and other columns are dropped.
    """
    get_encoder = broadcast_encoder(
        docs.sparkSession, Tokenizer.from_file(str(tokenizer_file))
    )

    def make_counter():
        encoder = get_encoder()
        return lambda batch: [encoder.count(batch)]

    texts = select_texts(docs, octet_length(text()).cast("long").alias("n_bytes"))
    return map_texts(texts, make_counter, "n_tokens long", batch_bytes)
