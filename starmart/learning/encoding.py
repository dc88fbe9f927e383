"""Encode feature columns into a model's input vector.

Numeric features are not scaled. Categorical features are one-hot encoded using the values seen
during fitting, in code point order with null as its own last category. Unseen values are all zeros.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from starmart.functions.numbers import is_finite

# StringIndexer cannot distinguish null from unseen values, so values are indexed as prefixed
# tokens. No value can collide with the null token, which also sorts last.
_VALUE_PREFIX = "="
_NULL_TOKEN = "__NULL__"


@dataclass(frozen=True)
class Encoding:
    """Fitted stages saved with a model: token mapper, indexer, one-hot encoder and assembler."""

    stages: Sequence[Transformer]

    @property
    def vocabularies(self) -> dict[str, list[str]]:
        """The tokens of each categorical feature."""
        indexer = self.stages[1]
        names = (column.removesuffix("__token") for column in indexer.getInputCols())
        return {name: list(tokens) for name, tokens in zip(names, indexer.labelsArray)}

    @property
    def numeric_features(self) -> list[str]:
        return [
            name
            for name in self.stages[-1].getInputCols()
            if not name.endswith("__hot")
        ]

    def inputs(self) -> list[tuple[str, str]]:
        """Return the feature name and source column for each position in the vector."""
        numeric_inputs = [(f"num__{name}", name) for name in self.numeric_features]
        one_hot_inputs = [
            (f"cat__{name}_{token.removeprefix(_VALUE_PREFIX)}", name)
            for name, tokens in self.vocabularies.items()
            for token in tokens
        ]
        return numeric_inputs + one_hot_inputs

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector and intermediate columns. Numeric nulls are encoded as NaN."""
        return PipelineModel(list(self.stages)).transform(df)

    def unknown_values(self) -> Column:
        """Count the categorical features with an out-of-vocabulary value in each encoded row."""
        return sum(
            (col(f"{name}__index") == len(tokens)).cast("int")
            for name, tokens in self.vocabularies.items()
        )


def split_by_type(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split `features` into numeric and categorical column names."""
    numeric_cols = [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric_cols, [name for name in features if name not in numeric_cols]


def has_valid_numeric_features(numeric_features: Sequence[str]) -> Column:
    """Check that all of a row's numeric features are non-null and finite; nothing is imputed."""
    return reduce(and_, map(is_finite, numeric_features), lit(True))


def fit_encoding(df: DataFrame, features: Sequence[str]) -> Encoding:
    """Fit the vocabularies in one pass.

    Requires at least one string feature, and each must hold category codes rather than free text.
    """
    numeric_cols, categorical_cols = split_by_type(df, features)
    token_exprs = ", ".join(
        f"coalesce(concat('{_VALUE_PREFIX}', {name}), '{_NULL_TOKEN}') AS {name}__token"
        for name in categorical_cols
    )
    token_mapper = SQLTransformer(statement=f"SELECT *, {token_exprs} FROM __THIS__")
    indexer = StringIndexer(
        inputCols=[f"{name}__token" for name in categorical_cols],
        outputCols=[f"{name}__index" for name in categorical_cols],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(token_mapper.transform(df))

    nonempty_cols = [
        name
        for name, vocabulary in zip(categorical_cols, indexer.labelsArray)
        if vocabulary
    ]
    one_hot_cols = [f"{name}__hot" for name in nonempty_cols]
    # The last index represents unseen values; dropping it encodes them as all zeros.
    encoder = OneHotEncoder(
        inputCols=[f"{name}__index" for name in nonempty_cols],
        outputCols=one_hot_cols,
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=numeric_cols + one_hot_cols,
        outputCol="features",
        handleInvalid="keep",
    )
    return Encoding(
        Pipeline(stages=[token_mapper, indexer, encoder, assembler]).fit(df).stages
    )
