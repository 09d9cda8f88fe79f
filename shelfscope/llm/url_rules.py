"""Apply allow and block rules to urls by a sorted sweep.

With its labels reversed, a host name is a prefix of all its subdomains, so each rule host
covers one interval of sorted keys. Urls and rules are sorted together, range by range. The
sweep keeps a stack of the rule hosts open at a url; the longest of their rules that fits
the url decides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfscope.llm.documents import each, map_texts

# Ranges for each shuffle partition, and urls sampled for each range to find its bounds.
RANGES, SAMPLED = 4, 5

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_LAST = "\U0010ffff"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def host_key(host: str) -> str:
    """Labels from the last to the first, each closed, so that only subdomains begin with a host's key."""
    return "".join(label + "\x01" for label in reversed(host.split(".")))


class OpenHost:
    """The rules of one host, added in the order of their paths."""

    def __init__(self, key: str):
        self.key = key
        self.paths: list[str] = []
        self.outer: list[int] = []  # the longest other path that a path begins with, or -1
        self.rules: list[tuple[str, str]] = []

    def _enclosing(self, at: int, path: str) -> int:
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.outer[at]
        return at

    def add(self, path: str, rule: str, verdict: str) -> None:
        self.outer.append(self._enclosing(len(self.paths) - 1, path))
        self.paths.append(path)
        self.rules.append((rule, verdict))

    def longest(self, path: str) -> tuple[str, str] | None:
        at = self._enclosing(bisect_right(self.paths, path) - 1, path)
        return self.rules[at] if at >= 0 else None


def _sweep(batches, names: list[str], default: str):
    """Verdicts of the urls among rows sorted by range and key, each host's rules before its urls."""
    stack: list[OpenHost] = []
    here = None
    for batch in batches:
        rows, values = [], []
        columns = [batch.column(name).to_pylist() for name in ("bucket", "key", "path", "rule", "verdict")]
        for number, (bucket, key, path, rule, verdict) in enumerate(zip(*columns)):
            if bucket != here:
                stack, here = [], bucket
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                fits = [found for host in reversed(stack) if (found := host.longest(path))]
                rows.append(number)
                values.append(max(fits, key=lambda found: len(found[0]), default=(None, default)))
            else:
                if not stack or stack[-1].key != key:
                    stack.append(OpenHost(key))
                stack[-1].add(path, rule, verdict)
        urls = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([urls.column("id"), urls.column("host"), urls.column("path"),
                                          pa.array([v[0] for v in values], pa.string()),
                                          pa.array([v[1] for v in values], pa.string())], names)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every url, one row per input row.

    ``rules`` has the columns ``rule`` (host and path prefix, like ``example.com/en/``) and
    ``verdict``. A rule fits its host and all subdomains if the url's path begins with the
    rule's; the longest wins, of equally long ones that of the longer host. If a rule is
    listed twice, the verdict later in the alphabet (block) wins. Without a fitting rule,
    ``rule`` is null and the verdict ``default``.
    """
    spark = pages.sparkSession
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = pages.select(url_column).orderBy(F.rand(1)).limit(ranges * SAMPLED).collect()
    bounds = sorted(host_key(split_url(row[0])[0]) for row in sample)[SAMPLED::SAMPLED]

    def place_url(url):
        host, path = split_url(url)
        key = host_key(host)
        first, last = bisect_left(bounds, key), bisect_right(bounds, key)
        return host, path, key, first, last - first + 1

    def place_rule(rule):
        host, slash, path = rule.partition("/")
        key = host_key(host.translate(_LOWER))
        return slash + path, key, list(range(bisect_left(bounds, key), bisect_right(bounds, key + _LAST) + 1))

    urls = map_texts(pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")), ["id"], ["url"],
                     "host string, path string, key string, low int, width int", lambda: each(place_url))
    # a host that fills several ranges is dealt over them, rows with equal urls too
    urls = urls.withColumn("bucket", F.expr("cast(low + pmod(xxhash64(id, path), width) AS int)")).drop("low", "width")
    placed = map_texts(rules.where("rule is not null").select("rule", "verdict").distinct(), ["rule", "verdict"],
                       ["rule"], "path string, key string, buckets array<int>", lambda: each(place_rule))
    both = urls.unionByName(placed.withColumn("bucket", F.explode("buckets")).drop("buckets"), allowMissingColumns=True)
    names = [id_column, "host", "path", "rule", "verdict"]
    schema = StructType([StructField(name, both.schema[own].dataType)
                         for name, own in zip(names, ["id", "host", "path", "rule", "verdict"])])
    return both.repartition(ranges, "bucket") \
        .sortWithinPartitions("bucket", "key", F.col("rule").isNull(), "path", "verdict") \
        .mapInArrow(lambda batches: _sweep(batches, names, default), schema)
