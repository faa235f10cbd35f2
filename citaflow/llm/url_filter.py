"""URL verdicts from path rules and an exact list of unwanted hosts.

The list is tested with a cascade of Bloom filters.  The first filter holds the
listed keys; the second the other keys of the corpus that the first lets
through by mistake; the third the listed keys that the second lets through,
and so on until no mistake is left.  The corpus's keys are all known, so the
first filter that lacks a key settles it exactly, and pages are judged by bit
tests alone, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.text_columns import ascii_lower
from citaflow.session import ensure_checkpoint_dir
from citaflow.sources.tables import read_table

#: Verdict, host and path start of each rule.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Parts of a host name, between dots and hyphens, that put the host on the list.
UNWANTED = ("bets", "casino", "farm", "pills", "spam", "track", "win")

HASHES = 4
BITS_PER_KEY = 8
#: Largest filter that is sent to the executors: 16 MB.
MOST_BITS = 1 << 27


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(turn)), F.lit(bits)) for turn in range(HASHES)]


def _build_filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's bits as an array of 64-bit words."""
    word, bit = F.floor(F.col("position") / 64), (F.col("position") % 64).cast("int")
    one = F.lit(1).cast("long")
    found = (
        keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("position"))
        .groupBy(word.alias("id")).agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("bits"))
    )
    every = keys.sparkSession.range(bits // 64).withColumn("bits", F.lit(0).cast("long"))
    words = found.unionByName(every).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda item: item["bits"]).alias("words"))


def _contains(key: Column, words: Column, level: int, bits: int) -> Column:
    tests = [
        F.getbit(F.get(words, F.floor(position / 64).cast("int")), (position % 64).cast("int")) == 1
        for position in _positions(key, level, bits)
    ]
    found = tests[0]
    for test in tests[1:]:
        found = found & test
    return found


def is_listed(keys: DataFrame, listed: DataFrame, key: Column) -> Column | None:
    """Exact test whether ``key`` is one of the ``listed`` keys, for any key in ``keys``.

    Both tables have one column, ``key``.  Returns None if the list is too long
    for filters of ``MOST_BITS``; join with it then.
    """
    inside = listed.where("key IS NOT NULL").distinct().join(keys.distinct(), "key", "left_semi").checkpoint()
    outside = keys.where("key IS NOT NULL").distinct().join(inside, "key", "left_anti").checkpoint()
    verdicts, level = [], 0
    while count := inside.count():
        bits = 64 * -(-count * BITS_PER_KEY // 64)
        if bits > MOST_BITS:
            return None
        words = _build_filter(inside, level, bits).checkpoint().scalar()
        verdicts.append(_contains(key, words, level, bits))
        mistaken = outside.where(_contains(F.col("key"), words, level, bits)).checkpoint()
        # The next filter holds the mistakes; only the keys in this one can get that far.
        inside, outside, level = mistaken, inside, level + 1
    result = F.lit(len(verdicts) % 2 == 1)
    for place in reversed(range(len(verdicts))):
        result = F.when(verdicts[place], result).otherwise(F.lit(place % 2 == 1))
    return F.coalesce(result, F.lit(False))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the URL is NULL or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(part, F.lit("")) for part in (ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits a host and path, else NULL.

    A rule fits its host and every subdomain if the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda rule: len(rule[1] + rule[2]), reverse=True)
    found = F.lit(None)
    for verdict, name, start in reversed(ordered):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, id_column: str = "page_id", url_column: str = "url", rules=RULES) -> DataFrame:
    """Allow or block every URL: by its longest rule, else block the ``listed`` hosts.

    ``listed`` has one column of host names.  Returns one row per input row: the
    id column, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.  A
    URL without a host fits no rule and is on no list, so it is allowed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = split_url(F.col(url_column))
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    listed = listed.toDF("key")
    unwanted = is_listed(split.select(F.col("host").alias("key")), listed, F.col("host"))
    if unwanted is None:
        marked = listed.where("key IS NOT NULL").distinct().withColumn("unwanted", F.lit(True))
        split = split.join(marked, F.col("host") == F.col("key"), "left")
        unwanted = F.coalesce("unwanted", F.lit(False))
    ruled = longest_rule(F.col("host"), F.col("path"), rules)
    other = F.when(unwanted, F.lit("block")).otherwise(F.lit("allow"))
    return split.select(id_column, "host", "path", ruled["rule"].alias("rule"), F.coalesce(ruled["verdict"], other).alias("verdict"))


def unwanted_hosts(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Hosts with an unwanted word in their name."""
    host, _ = split_url(F.col(url_column))
    return pages.select(host.alias("host")).where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED)))).distinct()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, unwanted_hosts(pages))
