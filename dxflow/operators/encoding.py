"""One-hot encoding with vocabularies learned on the training rows.

A vocabulary holds a column's distinct values on the fitting rows, exact
text, sorted by code point, with null (when present) as a category of its
own placed last. A value outside the vocabulary encodes as all zeros.

The encoding is built from MLlib stages so that it saves and loads with the
model: an ``SQLTransformer`` maps each value to an injective key (the column's
position, then ``v:`` plus the text, or ``w`` for null, so that a null is a category
and no text can collide with it), and one ``CountVectorizerModel`` over the keys of
all columns gives the one-hot blocks in a single step per row, skipping keys that it
doesn't know. A ``VectorAssembler`` then appends the unscaled numeric columns. The
vocabulary is given, never fitted on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NULL_NAME = "nan"
# Most category values that an encoder may hold, over all columns.
MOST_VALUES = 1_000_000


def vocabulary_table(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """(column, position, value) for each categorical column's vocabulary.

    One pass: the (column, value) pairs are de-duplicated with a partially
    aggregated group-by, whose size is the number of distinct values.
    """
    cells = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in categorical]))
    )
    distinct = cells.groupBy("column", "value").agg(F.lit(1).alias("_one")).drop("_one")
    order = Window.partitionBy("column").orderBy(F.col("value").asc_nulls_last())
    return distinct.select("column", (F.row_number().over(order) - 1).cast("int").alias("position"), "value")


def collect_vocabularies(vocab: DataFrame, categorical: Sequence[str]) -> dict[str, list[str | None]]:
    """The vocabulary table as {column: [values in encoding order]}.

    An encoder must hold them anyway. More than ``MOST_VALUES`` raise an error,
    since such columns are hardly categories.
    """
    rows = vocab.limit(MOST_VALUES + 1).collect()
    if len(rows) > MOST_VALUES:
        raise ValueError(f"the categorical columns have more than {MOST_VALUES} distinct values")
    out: dict[str, list[str | None]] = {c: [] for c in categorical}
    for row in sorted(rows, key=lambda r: (r["column"], r["position"])):
        out[row["column"]].append(row["value"])
    return out


def design_names(vocabularies: dict[str, list[str | None]], categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """Names of the design columns: one-hot blocks, then the numeric columns."""
    names = []
    for c in categorical:
        for v in vocabularies[c]:
            names.append(f"cat__{c}_{NULL_NAME if v is None else v}")
    names += [f"remainder__{c}" for c in numeric]
    return names


NULL_KEY = "w"
KEYS = "_category_keys"


def _key(position: int, value: str | None) -> str:
    return f"{position}:{NULL_KEY}" if value is None else f"{position}:v:{value}"


def _keys_sql(categorical: Sequence[str]) -> str:
    keys = ", ".join(f"coalesce(concat('{i}:v:', `{c}`), '{i}:{NULL_KEY}')" for i, c in enumerate(categorical))
    return f"SELECT *, array({keys}) AS `{KEYS}` FROM __THIS__"


def _all_keys(vocabularies: dict[str, list[str | None]], categorical: Sequence[str]) -> list[str]:
    """Keys of all one-hot columns, in the order of the design."""
    return [_key(i, v) for i, c in enumerate(categorical) for v in vocabularies[c]]


def encoding_stages(
    vocabularies: dict[str, list[str | None]],
    categorical: Sequence[str],
    numeric: Sequence[str],
    features_col: str = "features",
) -> list[Transformer]:
    """Encoding stages whose state comes from the vocabularies alone, so no
    pass over the data is needed to build them."""
    if not categorical:
        return [VectorAssembler(inputCols=list(numeric), outputCol=features_col, handleInvalid="keep")]
    onehot = CountVectorizerModel.from_vocabulary(_all_keys(vocabularies, categorical), inputCol=KEYS, outputCol="_categories")
    assembler = VectorAssembler(inputCols=["_categories", *numeric], outputCol=features_col, handleInvalid="keep")
    return [SQLTransformer(statement=_keys_sql(categorical)), onehot, assembler]


def design_entries(
    indexed: DataFrame,
    vocabularies: dict[str, list[str | None]],
    categorical: Sequence[str],
    numeric: Sequence[str],
    id_col: str = "id",
) -> DataFrame:
    """The non-zero entries of the design matrix as (id, position, value).

    Reads the category keys and the numeric columns directly, so each row yields at
    most one cell per input column instead of a densified vector as wide as the design.
    """
    keys = _all_keys(vocabularies, categorical) if categorical else []
    positions = indexed.sparkSession.createDataFrame(list(enumerate(keys)), "position int, key string")
    # An encoder must hold the vocabularies anyway, so every task can.
    ones = indexed.select(id_col, F.explode(KEYS).alias("key")).join(F.broadcast(positions), "key")
    cells = []
    for i, c in enumerate(numeric):
        v = F.col(c).cast("double")
        cells.append(F.when(v != F.lit(0.0), F.struct(F.lit(len(keys) + i).alias("position"), v.alias("value"))))
    numbers = indexed.select(id_col, F.inline(F.array_compact(F.array(*cells))))
    return ones.select(id_col, "position", F.lit(1.0).alias("value")).unionByName(numbers)


def index_stages(stages: Sequence[Transformer]) -> list[Transformer]:
    """The stages of an encoding up to and including the category keys."""
    return [stage for stage in stages if isinstance(stage, SQLTransformer)]
