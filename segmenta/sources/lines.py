"""Export-line reading: validation, parsing, quarantine and re-delivery handling.

An export line is one row of headerless, tab-separated text. Each feed has a fixed
number of fields; ``profile_keyed`` lines lead with a customer reference. All rules
are Spark expressions, so parsing runs in whole-stage generated code and the
scan reads only the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the stored export lines, read with this schema instead of inferring it.
LINE_SCHEMA = ("line_id bigint, dataset string, file_name string, line_no bigint, line string, "
               "exported_at timestamp")

# Fields per line for each known feed.
FEED_WIDTHS = {"profile_core": 8, "profile_keyed": 7, "usage_wide": 32}
# Feeds whose first field is a customer reference rather than a feature.
KEYED_FEEDS = ("profile_keyed",)
# Feature-vector width of each feed, after any customer reference is removed.
FEATURE_WIDTHS = {"profile_core": 8, "profile_keyed": 6, "usage_wide": 32}

# Rejection reasons, in the order they are tested.
REASONS = ("unknown_feed", "empty", "bad_key", "width", "bad_field", "non_finite")

# Characters at or below U+0020 are trimmed from both ends of a field.
# Patterns end in \z, since $ would also match before a final line terminator.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_BLANK = r"^[\x00-\x20]*\z"
# An ASCII decimal number: sign, digits with an optional fraction or a fraction
# alone, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Non-finite spellings that are well formed but rejected as non-finite.
_SPECIAL = ("NaN", "Infinity", "+Infinity", "-Infinity")
_INTEGER = r"^[+-]?[0-9]+\z"
# Most lines hold nothing but short plain numbers, so they are valid if their width is right. One test of the whole line
# tells, which spares them the tests of each field. Numbers this short are finite, and such keys fit a bigint.
_SHORT = r"[+-]?[0-9]{1,18}+(?:\.[0-9]{1,18}+)?+"
_PLAIN = rf"^{_SHORT}(?:\t{_SHORT})*+\z"
_PLAIN_KEYED = rf"^[+-]?[0-9]{{1,18}}+(?:\t{_SHORT})++\z"


def trim_edges(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE, "")


def _fields(line: Column) -> Column:
    stripped = F.regexp_replace(line, r"\t+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, "\t", -1))


def field_count(line: Column) -> Column:
    """Number of tab-separated fields after dropping trailing empty ones."""
    return F.size(_fields(line)).cast("int")


def _width_of(ds: Column) -> Column:
    out = None
    for feed, width in FEED_WIDTHS.items():
        out = F.when(ds == feed, F.lit(width)) if out is None else out.when(ds == feed, F.lit(width))
    return out


def parse_lines(lines: DataFrame, width: Column | None = None, with_id: bool = True) -> DataFrame:
    """Add ``field_count``, ``reason`` (NULL when valid), ``customer_ref`` and ``features``.

    Works on any DataFrame with ``dataset`` and ``line`` columns, batch or stream. The
    rules are array expressions over the split fields, the same for every feed but for
    its width and whether a customer reference leads. With ``width``, the number of fields
    expected, ``lines`` needs no ``dataset``: every line leads with an integer id, or has
    features only when ``with_id`` is false.
    """
    keyed = F.lit(with_id) if width is not None else F.col("dataset").isin(*KEYED_FEEDS)
    plain = F.when(keyed, F.col("line").rlike(_PLAIN_KEYED)).otherwise(F.col("line").rlike(_PLAIN))
    split = F.split("line", "\t", -1)
    staged = (lines
              .withColumn("_p", plain)
              .withColumn("_t", F.when(F.col("_p"), split).otherwise(F.transform(_fields(F.col("line")), trim_edges)))
              .withColumn("field_count", F.size("_t").cast("int"))
              .withColumn("_w", width if width is not None else _width_of(F.col("dataset")))
              .withColumn("_v", F.when(keyed, F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(1))))
                          .otherwise(F.col("_t")))
              .withColumn("_k", F.when(keyed & F.get("_t", 0).rlike(_INTEGER),
                                       F.get("_t", 0).try_cast("bigint"))))
    bad_field = F.exists("_v", lambda t: ~(t.rlike(_DECIMAL) | t.isin(*_SPECIAL)))
    non_finite = F.exists("_v", lambda t: t.isin(*_SPECIAL) | (F.abs(t.try_cast("double")) == F.lit(float("inf"))))
    reason = (F.when(F.col("_p") & (F.size(split) == F.col("_w")), F.lit(None).cast("string"))
              .when(F.col("_w").isNull(), F.lit("unknown_feed"))
              .when(F.col("line").rlike(_BLANK), F.lit("empty"))
              .when(keyed & F.col("_k").isNull(), F.lit("bad_key"))
              .when(F.col("field_count") != F.col("_w"), F.lit("width"))
              .when(bad_field, F.lit("bad_field"))
              .when(non_finite, F.lit("non_finite")))
    valid = F.col("reason").isNull()
    return (staged.withColumn("reason", reason)
            .withColumn("customer_ref", F.when(valid, F.col("_k")))
            .withColumn("features", F.when(valid, F.col("_v").try_cast("array<double>")))
            .drop("_p", "_t", "_w", "_v", "_k"))


def read_points(lines: DataFrame) -> DataFrame:
    """Valid ``profile_core`` and ``usage_wide`` lines as ``line_id, dataset, features``."""
    kept = lines.where(F.col("dataset").isin("profile_core", "usage_wide"))
    return (parse_lines(kept).where(F.col("reason").isNull())
            .select("line_id", "dataset", "features"))


def read_keyed_points(lines: DataFrame) -> DataFrame:
    """Valid ``profile_keyed`` lines as ``line_id, customer_ref, features``."""
    kept = lines.where(F.col("dataset") == "profile_keyed")
    return (parse_lines(kept).where(F.col("reason").isNull())
            .select("line_id", "customer_ref", "features"))


def valid_features(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every accepted line of every feed: ``line_id, dataset, features`` plus ``extra``.

    Keyed feeds contribute their features without the customer reference.
    """
    return (parse_lines(lines).where(F.col("reason").isNull())
            .select("line_id", "dataset", "features", *extra))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line with the first reason that applies."""
    return (parse_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "dataset", "file_name", "line_no", "reason", "field_count", "line"))


def dedupe_deliveries(lines: DataFrame) -> DataFrame:
    """One row per physical line ``(file_name, line_no)``, kept from its first delivery.

    A single hash aggregate on the physical-line key; no key can be hot, since a line
    is delivered only a few times.
    """
    first = F.min(F.struct("line_id", "dataset", "line", "exported_at"))
    return (lines.groupBy("file_name", "line_no")
            .agg(first.alias("k"), F.count(F.lit(1)).alias("deliveries"),
                 (F.min("line") == F.max("line")).alias("same_text"))
            .select(F.col("k.line_id").alias("kept_line_id"), F.col("k.dataset").alias("dataset"),
                    "file_name", "line_no", F.col("k.line").alias("line"),
                    F.col("k.exported_at").alias("exported_at"), "deliveries", "same_text"))


def kept_lines(lines: DataFrame) -> DataFrame:
    """The kept delivery of each physical line, in the shape of the raw line table."""
    return (dedupe_deliveries(lines)
            .select(F.col("kept_line_id").alias("line_id"), "dataset", "file_name", "line_no",
                    "line", "exported_at"))


def training_lines(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid, once-delivered lines of every feed: ``line_id, dataset, features``."""
    return valid_features(kept_lines(lines), extra)
