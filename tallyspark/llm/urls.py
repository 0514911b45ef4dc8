"""Judge urls by host and path rules with a sweep over sorted keys.

A host written backwards by labels (``com.example.www.``) turns "this host and
all its subdomains" into an interval of keys.  Rules of one path have nested
intervals, so after any start or end of an interval it is known which rule is
innermost: at an end, the one that encloses the rule that ends.  Sorted
together with these marks, every url takes the rule of the last mark before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import read_table, stored

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
RULE_SCHEMA = "host string, path string, verdict string"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _marks(rules: DataFrame) -> DataFrame:
    """Where the innermost rule of a path changes: ``path``, ``key``, ``kind`` (0 end, 1 start) and the rule from there on."""
    rules = rules.groupBy("path", "host").agg(F.max("verdict").alias("verdict")).select(
        "path", _host_key(F.col("host")).alias("key"), F.struct(F.length("host").alias("length"), "host", "verdict").alias("rule"))
    labels = F.split("key", r"\.", -1)
    outer = rules.select("path", "key", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 2))).alias("depth"), labels.alias("labels"))
    outer = outer.select("path", "key", F.concat(F.array_join(F.slice("labels", F.lit(1), F.col("depth")), "."), F.lit(".")).alias("outer")).where("outer <> key")
    enclosing = outer.join(rules.select("path", F.col("key").alias("outer"), "rule"), ["path", "outer"]).groupBy("path", "key").agg(F.max("rule").alias("before"))
    starts = rules.select("path", "key", F.lit(1).alias("kind"), "rule")
    # "/" is the character after ".", so this is the end of all keys that start with the rule's.
    past = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return starts.union(rules.join(enclosing, ["path", "key"], "left").select("path", past, F.lit(0), "before"))


def _with_rule(keys: DataFrame, marks: DataFrame) -> DataFrame:
    """Add to each row of ``path`` and ``key`` the innermost ``rule`` by one sorted sweep.

    Rows are dealt out by range, so a popular host spreads over many tasks.
    Each range then takes over the last mark of the ranges before it.
    """
    spot = F.struct("path", "key", "kind")
    rows = keys.withColumns({"kind": F.lit(2), "rule": F.lit(None).cast(marks.schema["rule"].dataType)}).unionByName(
        marks.withColumn("row", F.lit(None).cast(keys.schema["row"].dataType)))
    rows = rows.withColumn("mark", F.when(F.col("kind") < 2, F.struct("path", "rule")))
    ranged = stored(rows.repartitionByRange("path", "key", "kind", F.xxhash64("row")).withColumn("range", F.spark_partition_id()), "url-keys")
    last = ranged.where("kind < 2").groupBy("range").agg(F.max_by("mark", spot).alias("last"))
    ranges = ranged.select("range").distinct().join(last, "range", "left").select("range", F.last("last", ignorenulls=True).over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    swept = ranged.withColumn("mark", F.last("mark", ignorenulls=True).over(Window.partitionBy("range").orderBy("path", "key", "kind")))
    mark = F.coalesce("mark", "carried")
    return swept.where("kind = 2").join(ranges, "range").select("row", "path", F.when(mark["path"] == F.col("path"), mark["rule"]).alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """The ``host``, ``path``, deciding ``rule`` and ``verdict`` of every row's ``url``, with its ``page_id``.

    A rule fits its host and all subdomains, for paths that start with the
    rule's.  The longest fitting rule wins: the one with most characters in
    host and path together, then with the longer path.  If one rule is listed
    with several verdicts, ``block`` wins.  Urls that no rule fits, null ones
    included, get a null rule and the verdict ``otherwise``.
    """
    rules = stored(rules.where("host IS NOT NULL AND path IS NOT NULL").select(_lower(F.col("host")).alias("host"), "path", "verdict"), "url-rules")
    parts = stored(pages.select("page_id", url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")), "urls")
    # Each distinct host and path is judged once, for every length that a rule's path has.
    # There are no more such lengths than characters in the longest of these paths.
    lengths = [n for (n,) in rules.select(F.length("path")).distinct().collect()]
    names = parts.select(F.struct("host", "path").alias("row")).distinct()
    keys = names.select("row", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length")).where("length(row.path) >= length")
    keys = keys.select("row", F.expr("left(row.path, length)").alias("path"), _host_key(F.col("row.host")).alias("key"))
    found = _with_rule(keys, _marks(rules)).where("rule IS NOT NULL")
    best = found.groupBy("row").agg(F.max(F.struct((F.col("rule.length") + F.length("path")).alias("length"), F.length("path").alias("path_length"), "rule", "path")).alias("best"))
    judged = parts.withColumn("row", F.struct("host", "path")).join(best, "row", "left")
    return judged.select("page_id", "host", "path", F.concat("best.rule.host", "best.path").alias("rule"),
                         F.coalesce("best.rule.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), spark.createDataFrame(RULES, RULE_SCHEMA))
