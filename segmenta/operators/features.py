"""Feature preparation for typed attribute tables.

Numeric attributes named by a catalogue become the leading elements of a vector;
categorical attributes are flattened into one indicator per distinct value; count-like
attributes are rounded into integer buckets. All of it is projections and small
aggregates; a flattened attribute's level names reach the driver, since they become columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INT_MAX = 2147483647


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def assemble(df: DataFrame, names: list[str], id_col: str = "customer_id") -> DataFrame:
    """``id_col, features``: the named columns as doubles, in order; NULL stays NULL."""
    return df.select(id_col, F.array(*[F.col(n).cast("double") for n in names]).alias("features"))


def categorical_levels(df: DataFrame, attributes: list[str]) -> DataFrame:
    """``attribute, value, column_name, level_index, rows`` for every non-null value.

    Values compare exactly; ``level_index`` follows code-point order.
    """
    parts = []
    for a in attributes:
        parts.append(df.where(F.col(a).isNotNull()).groupBy(F.col(a).alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows")).withColumn("attribute", F.lit(a)))
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    w = Window.partitionBy("attribute").orderBy("value")
    out = (levels.withColumn("column_name", level_column_expr())
           .withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))
           .select("attribute", "value", "column_name", "level_index", "rows"))
    return out


def level_column_expr() -> Column:
    return F.concat(F.col("attribute"), F.lit("_"), F.regexp_replace(F.col("value"), " ", "_"))


def collect_levels(levels: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Level lists per attribute, in level order."""
    out: dict[str, list[tuple[str, str]]] = {}
    for r in levels.orderBy("attribute", "level_index").collect():
        out.setdefault(r["attribute"], []).append((r["value"], r["column_name"]))
    return out


def flatten(df: DataFrame, levels: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Replace each categorical attribute by one Boolean column per level (NULL gives false).

    Column names are compared without case. A level whose name is taken gets its index appended.
    """
    cols = []
    taken = {c.lower() for c in df.columns if c not in levels}
    for c in df.columns:
        if c not in levels:
            cols.append(F.col(c))
        for i, (v, name) in enumerate(levels.get(c, [])):
            while name.lower() in taken:
                name = f"{name}_{i}"
            taken.add(name.lower())
            cols.append(F.coalesce(F.col(c) == F.lit(v), F.lit(False)).alias(name))
    return df.select(*cols)


def integer_bucket(c: Column, name: str) -> Column:
    """Round a non-negative value to an int, halves up; fails on negative, NaN, infinite or too large.

    ``x % 1`` and ``x - x % 1`` are exact on doubles, so the half test is exact.
    """
    frac = c % F.lit(1.0)
    rounded = (c - frac) + F.when(frac >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    bad = (c < 0) | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(bad, F.raise_error(F.concat(F.lit(f"{name} cannot be bucketed: "), c.cast("string"))).cast("int"))
            .when(rounded > INT_MAX, F.raise_error(F.concat(F.lit(f"{name} bucket too large: "), c.cast("string")))
                  .cast("int"))
            .otherwise(rounded.cast("int")))


@dataclass
class FeatureVectors:
    """Complete vectors (``customer_id, features, feature_names`` plus kept columns) and
    the count of rows left out for null or non-finite numeric values."""

    vectors: DataFrame
    left_out: DataFrame
    names: list[str]


def _indicators(c: Column, values: list[str]) -> Column:
    """1.0 at the place of the column's value, 0.0 elsewhere."""
    listed = F.lit(values) if values else F.array().cast("array<string>")
    return F.transform(listed, lambda v: F.when(c == v, F.lit(1.0)).otherwise(F.lit(0.0)))


def distinct_rows(df: DataFrame, used: set[str]) -> DataFrame:
    """Rows of ``df`` without repeats.

    Text columns that are not ``used`` later take part in the comparison as SHA-256
    digests, so long free text is not shuffled.
    """
    return df.select(*[F.sha2(F.col(f.name), 256).alias(f.name)
                       if f.name not in used and f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields]).distinct()


def named_features(df: DataFrame, names: list[str]) -> tuple[Column, list[str], list[str]]:
    """The vector that a model's feature names describe, and the numeric and text columns it reads.

    A name is a numeric column, or a text column, ``_`` and one of its values with spaces written as
    ``_``: 1.0 where the row has that value, else 0.0.
    """
    text = sorted((f.name for f in df.schema.fields if f.dataType.simpleString() == "string"), key=len, reverse=True)
    numeric, parts, found, last = [], [], [], None
    for name in names:
        if name in df.columns and name not in text:
            numeric.append(name)
            parts.append(F.array(F.col(name).cast("double")))
            last = None
            continue
        column = next((c for c in text if name.startswith(f"{c}_")), None)
        if column is None:
            raise ValueError(f"no column for feature {name!r}")
        if not parts or last != column:
            parts.append((column, []))
        parts[-1][1].append(name[len(column) + 1:])
        found.append(column)
        last = column
    vector = F.concat(*[_indicators(F.translate(F.col(p[0]), " ", "_"), p[1]) if isinstance(p, tuple) else p for p in parts])
    return vector, numeric, found


def feature_vectors(df: DataFrame, numeric: list[str], levels: dict[str, list[tuple[str, str]]],
                    categorical: list[str], keep: tuple[str, ...] = (), id_col: str = "customer_id") -> FeatureVectors:
    """Numeric attributes then indicators, for distinct complete rows of ``df``.

    Rows repeated in full collapse to one.
    """
    rows = distinct_rows(df, {id_col, *numeric, *categorical, *keep})
    nums = [F.col(n).cast("double") for n in numeric]
    complete = None
    for n in nums:
        complete = finite(n) if complete is None else complete & finite(n)
    indicators, names = [], list(numeric)
    for a in categorical:
        indicators.append(_indicators(F.col(a), [v for v, _ in levels.get(a, [])]))
        names += [name for _, name in levels.get(a, [])]
    flagged = rows.withColumn("_complete", complete)
    vectors = (flagged.where("_complete")
               .select(id_col, F.concat(F.array(*nums), *indicators).alias("features"),
                       F.lit(names).alias("feature_names"), *keep))
    left_out = flagged.where(~F.col("_complete")).agg(F.count(F.lit(1)).alias("rows_left_out"))
    return FeatureVectors(vectors, left_out, names)
