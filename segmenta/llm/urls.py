"""URL verdicts from a list of host and path rules, behind a blocked Bloom filter.

Each URL names a few canonical keys: its host and parent domains, each with the beginnings of
its path that are as long as some rule's. A Bloom filter of the listed keys, whose bits for one key
share one 64-bit word, tests them inside the scan. URLs without a possible hit are judged there and never
shuffled; the rest are joined exactly with the list, which removes false hits. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY = 16
MOST_WORDS = 1 << 20


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z folded; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of one 64-bit word, from the hash bits that do not choose the word."""
    h = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(h, n).bitwiseAND(F.lit(63)).cast("int")) for n in (28, 36, 44, 52)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """One row ``words`` (array of 64-bit words) over the column ``key``, and the number of words.

    The filter takes ``BITS_PER_KEY`` bits for each key up to ``MOST_WORDS`` words (8 MB); beyond that,
    more keys pass on to the exact join.
    """
    words = 1
    while words < MOST_WORDS and words * 64 < keys.count() * BITS_PER_KEY:
        words *= 2
    filled = keys.groupBy(_word(F.col("key"), words).alias("id")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("id")).join(filled, "id", "left")
    array = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(F.transform(array, lambda x: x["bits"]).alias("words")), words


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """``page`` (the input row as a struct), ``host``, ``path``, ``rule`` and ``verdict`` for every row with a ``url``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains where the URL's path
    starts with the rule's path. The longest fitting rule (host and path together, then host) decides;
    one listed with several verdicts takes the last in alphabetical order, so ``block`` beats ``allow``.
    Without a fitting rule, ``rule`` is null and the verdict is ``unlisted``. A null URL or one
    without ``://`` has an empty host and path. Rules with a null host or path are ignored.
    """
    listed = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna(subset=["host", "path"])
              .groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("path_length"))
              .agg(F.max("verdict").alias("verdict")))
    keys = listed.select("key")
    filter_row, words = bloom_filter(keys)
    lengths = listed.agg(F.sort_array(F.collect_set("path_length")).alias("lengths"))
    table, sizes = filter_row.scalar(), lengths.scalar()

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    candidates = F.flatten(F.transform(domains, lambda d: F.transform(
        F.filter("lengths", lambda n: n <= F.length("path")),
        lambda n: F.struct(F.concat(d, F.substring("path", F.lit(1), n)).alias("key"), n.alias("path_length")))))
    possible = F.filter(candidates, lambda c: F.get(F.col("words"), _word(c["key"], words))
                        .bitwiseAND(_bits(c["key"])) == _bits(c["key"]))
    judged = (pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                           sizes.alias("lengths"), table.alias("words"))
              .select("page", "host", "path", possible.alias("hits")))
    passed = judged.where(F.size("hits") > 0)
    best = (passed.select("host", "path", "hits").distinct()
            .select("host", "path", F.explode("hits").alias("hit"))
            .select("host", "path", F.col("hit.key").alias("key"), F.col("hit.path_length").alias("path_length"))
            .join(listed, ["key", "path_length"]).groupBy("host", "path")
            .agg(F.max(F.struct(F.length("key").alias("length"), (-F.col("path_length")).alias("host_first"), "key", "verdict"))
                 .alias("best")))
    found = passed.join(best, ["host", "path"], "left").select(
        "page", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
    return found.unionByName(judged.where(F.size("hits") <= 0).select(
        "page", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict")))
