"""Attribute catalogues: ``name,flag,flatten`` lines, one per column of the data.

``flag = 1`` marks an attribute for clustering and ``flatten = 1`` marks it
categorical. Line order is column order, so a line's position counts every line of
its catalogue, blank and invalid ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.sources.lines import trim_edges


def split_catalog(catalog_lines: DataFrame) -> DataFrame:
    """Each catalogue line with ``position``, its trimmed fields and validity checks.

    Catalogues are a few lines each, so numbering lines within a catalogue by window
    is cheap.
    """
    w = Window.partitionBy("catalog").orderBy("line_no")
    fields = F.split(F.col("line"), ",", -1)
    return (catalog_lines
            .withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("_f", F.transform(fields, trim_edges))
            .withColumn("n_fields", F.size("_f"))
            .withColumn("name", F.get("_f", 0))
            .withColumn("flag_text", F.get("_f", 1))
            .withColumn("flatten_text", F.get("_f", 2))
            .withColumn("shape_ok", F.col("n_fields") == 3)
            .withColumn("name_ok", F.col("name") != "")
            .withColumn("flag_ok", F.col("flag_text").isin("0", "1"))
            .withColumn("flatten_ok", F.col("flatten_text").isin("0", "1"))
            .withColumn("valid", F.col("shape_ok") & F.col("name_ok") & F.col("flag_ok") & F.col("flatten_ok"))
            .drop("_f"))


def parse_catalog(catalog_lines: DataFrame) -> DataFrame:
    """Valid lines as ``catalog, position, name, flag, flatten``; a repeated name keeps all rows."""
    return (split_catalog(catalog_lines).where("valid")
            .select("catalog", "position", "name", F.col("flag_text").cast("int").alias("flag"),
                    F.col("flatten_text").cast("int").alias("flatten")))


def catalog_errors(catalog_lines: DataFrame) -> DataFrame:
    """One row per (catalog, line_no, problem) for every problem of every line."""
    s = split_catalog(catalog_lines)
    named = (F.col("name").isNotNull()) & (F.col("name") != "")
    earlier = Window.partitionBy("catalog", "name").orderBy("line_no")
    s = s.withColumn("_seen", F.when(named, F.row_number().over(earlier)))
    problems = F.when(~F.col("shape_ok"), F.array(F.lit("field_count"))).otherwise(
        F.filter(F.array(F.when(~F.col("name_ok"), F.lit("empty_name")),
                         F.when(~F.col("flag_ok"), F.lit("bad_flag")),
                         F.when(~F.col("flatten_ok"), F.lit("bad_flatten")),
                         F.when(F.col("_seen") > 1, F.lit("repeated_name"))),
                 lambda p: p.isNotNull()))
    return (s.select("catalog", F.col("line_no").cast("int").alias("line_no"), F.explode(problems).alias("problem"),
                     "line"))


def check_columns(catalog_lines: DataFrame, columns: list[str], prefix: str = "customer_attrs_") -> DataFrame:
    """Position-by-position comparison of each catalogue with a table's column list."""
    s = split_catalog(catalog_lines.where(F.col("catalog").startswith(prefix)))
    spark = catalog_lines.sparkSession
    n_cols = len(columns)
    per_cat = s.groupBy("catalog").agg(F.count(F.lit(1)).alias("_n"))
    positions = per_cat.select("catalog", F.explode(F.sequence(F.lit(0), F.greatest("_n", F.lit(n_cols)) - 1))
                               .alias("position"))
    names = s.where("valid").select("catalog", "position", F.col("name").alias("catalog_name"))
    cols = spark.createDataFrame(list(enumerate(columns)), "position int, column_name string")
    errors = catalog_errors(catalog_lines.where(F.col("catalog").startswith(prefix))).select("catalog").distinct()
    rows = (positions.join(names, ["catalog", "position"], "left").join(F.broadcast(cols), "position", "left")
            .withColumn("matches", F.coalesce(F.col("catalog_name") == F.col("column_name"), F.lit(False))))
    ok = (rows.groupBy("catalog").agg(F.min(F.col("matches").cast("int")).alias("_all"))
          .join(errors.withColumn("_err", F.lit(True)), "catalog", "left")
          .select("catalog", ((F.col("_all") == 1) & F.col("_err").isNull()).alias("catalog_ok")))
    return rows.join(ok, "catalog").select("catalog", F.col("position").cast("int"), "catalog_name", "column_name",
                                           "matches", "catalog_ok")


def require_matching(catalog_lines: DataFrame, columns: list[str], catalog: str) -> DataFrame:
    """The parsed rows of ``catalog``; raises unless it matches ``columns`` exactly."""
    check = check_columns(catalog_lines.where(F.col("catalog") == catalog), columns, prefix=catalog)
    ok = check.select("catalog_ok").distinct().collect()
    if not ok or not all(r[0] for r in ok):
        raise ValueError(f"catalogue {catalog!r} does not describe the table's columns")
    return parse_catalog(catalog_lines.where(F.col("catalog") == catalog))


def read_catalog_text(spark, path: str) -> DataFrame:
    """Read a ``name,flag,flatten`` text file as catalogue lines (``catalog, line_no, line``).

    The whole file is one value, split in order, so line numbers follow the file.
    """
    raw = spark.read.text(path, wholetext=True)
    return (raw.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)).alias("i", "line"))
            .select(F.lit(path).alias("catalog"), (F.col("i") + 1).cast("int").alias("line_no"),
                    F.regexp_replace("line", r"\r$", "").alias("line")))
