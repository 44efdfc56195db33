"""Feature lookups and training-set assembly.

A lookup fetches named feature columns from a keyed table by a key of the
base rows, as a left outer equi-join: every base row survives, and a base
row whose key is missing gets null features. A feature function adds a
derived column from columns already present. A ``TrainingSetSpec`` names the
lookups, functions and exclusions, and is saved with a model so that scoring
replays exactly what training did.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureLookup:
    """Fetch ``features`` from the named ``table`` by ``lookup_key``."""

    table: str
    features: tuple[str, ...]
    lookup_key: str
    table_key: str = "id"


@dataclass(frozen=True)
class FeatureFunction:
    """Bind input columns to the SQL function ``name`` and call the result ``output``.

    ``definition`` is the function's ``CREATE TEMPORARY FUNCTION`` statement,
    stored so that the function can be recreated in any later session.
    """

    name: str
    inputs: tuple[str, ...]
    output: str
    definition: str


@dataclass(frozen=True)
class TrainingSetSpec:
    lookups: tuple[FeatureLookup, ...] = ()
    functions: tuple[FeatureFunction, ...] = ()
    exclude: tuple[str, ...] = ()
    label: str | None = None
    extras: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "TrainingSetSpec":
        raw = json.loads(text)
        return TrainingSetSpec(
            lookups=tuple(
                FeatureLookup(
                    table=d["table"],
                    features=tuple(d["features"]),
                    lookup_key=d["lookup_key"],
                    table_key=d.get("table_key", "id"),
                )
                for d in raw.get("lookups", [])
            ),
            functions=tuple(
                FeatureFunction(name=d["name"], inputs=tuple(d["inputs"]), output=d["output"], definition=d["definition"])
                for d in raw.get("functions", [])
            ),
            exclude=tuple(raw.get("exclude", [])),
            label=raw.get("label"),
            extras=raw.get("extras", {}),
        )


def feature_lookup(
    base: DataFrame,
    features: DataFrame,
    lookup_key: str,
    names: Sequence[str],
    table_key: str = "id",
    prefer_existing: bool = False,
) -> DataFrame:
    """Left outer lookup of ``names`` from ``features`` (unique on ``table_key``).

    With ``prefer_existing``, a feature column the base rows already carry is
    kept instead of being looked up. Otherwise same-named base columns are
    replaced by the looked-up values.
    """
    wanted = [n for n in names if not (prefer_existing and n in base.columns)]
    if not wanted:
        return base
    side = features.select(F.col(table_key).alias("_lookup_key"), *[F.col(n).alias(f"_lookup_{n}") for n in wanted])
    joined = base.join(side, base[lookup_key] == side["_lookup_key"], "left")
    out = joined.drop("_lookup_key")
    for n in wanted:
        if n in base.columns:
            out = out.drop(n)
    return out.withColumnsRenamed({f"_lookup_{n}": n for n in wanted})


def apply_function(df: DataFrame, fn: FeatureFunction) -> DataFrame:
    """Add ``fn.output`` by calling the registered SQL function on its inputs."""
    return df.withColumn(fn.output, F.call_function(fn.name, *[F.col(c) for c in fn.inputs]))


def build_training_set(
    spark: SparkSession,
    base: DataFrame,
    spec: TrainingSetSpec,
    tables: dict[str, DataFrame],
    prefer_existing: bool = False,
) -> DataFrame:
    """Apply a spec's lookups, then its functions, then drop its exclusions.

    ``tables`` gives the feature tables as they are now, by name.
    One lazy plan; the label, when present, is kept.
    """
    out = base
    for lk in spec.lookups:
        out = feature_lookup(out, tables[lk.table], lk.lookup_key, lk.features, lk.table_key, prefer_existing)
    for fn in spec.functions:
        spark.sql(fn.definition)
        out = apply_function(out, fn)
    drop = [c for c in spec.exclude if c in out.columns]
    return out.drop(*drop) if drop else out
