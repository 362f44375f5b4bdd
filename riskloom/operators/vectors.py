"""Feature vectors: arrays of doubles with slot names stored as MLlib metadata."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sql import array_sql, quote


def build_slot_metadata(
    names: Sequence[str], cardinalities: Mapping[str, int] | None = None
) -> dict:
    """Build MLlib attribute metadata that names each slot and marks those in ``cardinalities`` as nominal."""
    cardinalities = cardinalities or {}
    attrs: dict[str, list[dict]] = {}
    for index, name in enumerate(names):
        if name in cardinalities:
            attrs.setdefault("nominal", []).append(
                {"idx": index, "name": name, "num_vals": cardinalities[name]}
            )
        else:
            attrs.setdefault("numeric", []).append({"idx": index, "name": name})
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(names)}}


def get_slot_names(df: DataFrame, column: str = "features") -> list[str]:
    """Return a vector column's slot names in index order."""
    attr_groups = df.schema[column].metadata["ml_attr"]["attrs"].values()
    return [
        name
        for _, name in sorted(
            (attr["idx"], attr["name"]) for attrs in attr_groups for attr in attrs
        )
    ]


def with_feature_vector(
    df: DataFrame,
    columns: Sequence[str],
    handle_missing: Literal["keep", "skip"] = "keep",
) -> DataFrame:
    """Add a ``features`` vector. For nulls and NaNs, ``keep`` stores NaN in the slot and ``skip`` drops the row."""
    if handle_missing not in ("keep", "skip"):
        raise ValueError(
            f"Missing values are handled by 'keep' or 'skip', not {handle_missing!r}."
        )
    if handle_missing == "skip":
        df = df.dropna(subset=[quote(name) for name in columns])
    vector = expr(
        array_sql(f"coalesce(double({quote(name)}), double('nan'))" for name in columns)
    )
    return df.select(
        "*", vector.alias("features", metadata=build_slot_metadata(columns))
    )


def feature_sum(columns: Iterable[str]) -> Column:
    """Sum a row's encoded features as a checksum. Using ``aggregate`` keeps the expression tree shallow."""
    sum_expr = f"aggregate(CAST({array_sql(map(quote, columns))} AS array<double>), 0D, (total, value) -> total + value)"
    return expr(sum_expr).alias("feature_sum")
