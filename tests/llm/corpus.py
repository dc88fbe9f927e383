"""Small test corpora. All words, addresses, numbers and malformed texts here are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "One\ttwo\x0bthree\x0cfour\r\nfive  \n\n  six ",
    "It's 3.14, isn't it?  I'LL  see...",
    "non\xa0 breaking  \nspace　 \x85 end\x1c \x00 zero",
    "\N{BYTE ORDER MARK}École ΟΔΟΣ straße İstanbul é ́x",
    "東京は晴れ。\n\N{GRINNING FACE}\N{GRINNING FACE} \N{ZERO WIDTH JOINER}\U0010ffff",
    "before<|endoftext|> after  <|endoftext|>\n<|startoftext|>.",
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document page found measures numbers turn spans node root bucket place first row word count "
    "score ids length start offset kept reason n_words fingerprint removed_lines toxic _document"
).split()


def make_documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns that test for name collisions.

    Each row is a text, a (doc_id, text) tuple or a (doc_id, text, source) tuple.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_cols = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    null_cols = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(extra_cols | null_cols)
    )


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


class TextGenerator:
    """Generates synthetic text from random syllables."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ne su ta ri vo ze bu dé ño"
    ):
        self.random = random.Random(seed)
        self.syllables = syllables.split()

    def word(self) -> str:
        return "".join(self.random.choices(self.syllables, k=self.random.randint(1, 4)))

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def edited(self, text: str, changes: int = 1) -> str:
        words = text.split(" ")
        for _ in range(changes):
            words[self.random.randrange(len(words))] = self.word()
        return " ".join(words)


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    nodes = sorted(nodes)
    components = {node: {node} for node in nodes}
    for i, first in enumerate(nodes):
        for second in nodes[:i]:
            if components[first] is not components[second] and has_edge(first, second):
                merged = components[first] | components[second]
                components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def normalize_components(components_df: DataFrame) -> dict:
    """Map each node to the smallest node in its component, given (node, root) rows.

    Each root must be a member of its own component.
    """
    rows = sorted(components_df.collect(), reverse=True)
    roots = dict(rows)
    min_node_by_root = {root: node for node, root in rows}
    assert len(roots) == len(rows) and all(
        roots[root] == root for root in min_node_by_root
    )
    return {node: min_node_by_root[root] for node, root in rows}
