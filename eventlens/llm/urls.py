"""Allow and block lists for URLs, probed as a memory-mapped array of digests.

A list can hold hundreds of millions of rules. It is written once as one file: the
sorted 64-bit xxHash digests of the rules and, beside them, the rules themselves.
Spark hands the file to every executor, where all Python workers map the same
pages. A URL asks for every rule that could fit it; one binary search answers for
a whole batch, and the stored rule is compared, so that a digest shared by
chance never counts.
"""

from __future__ import annotations

import mmap
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import Cache
from eventlens.session import scratch_path

SEED = 42  # of Spark's xxhash64


def host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty for a URL without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def publish(rules: DataFrame) -> str:
    """Write rules (`host`, `path`, `verdict` allow or block) as a digest file for all executors; returns its name.

    `block` wins where a rule is given with both verdicts; rules with a null are left out.
    The driver holds the file's bytes while it writes them, about 20 a rule and the rules' text."""
    spark = rules.sparkSession
    rows = rules.dropna(subset=["host", "path", "verdict"]).groupBy(F.concat("host", "path").alias("rule"), F.length("host").alias("split"))
    rows = rows.agg(F.max("verdict").alias("verdict")).orderBy(F.xxhash64("rule"), "rule", "split")
    digests, ends, flags, text = bytearray(), bytearray(), bytearray(), bytearray()
    sizes = set()
    for rule, split, verdict in rows.toLocalIterator():
        data = rule.encode()
        sizes.add(len(rule) - split)
        digests += xxhash.xxh64_intdigest(data, SEED).to_bytes(8, "little")
        text += data
        ends += len(text).to_bytes(8, "little")
        flags.append(verdict == "block")
    head = np.array([len(flags), len(sizes), *sorted(sizes)], "<i8").tobytes()
    target = f"{scratch_path(spark, 'url-rules')}.bin"
    place = spark._jvm.org.apache.hadoop.fs.Path(target)
    out = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place)
    try:
        for part in (head, digests, ends, flags, text):
            for at in range(0, len(part), 1 << 20):
                out.write(bytearray(part[at : at + (1 << 20)]))
    finally:
        out.close()
    spark.sparkContext.addFile(target)
    return target.rsplit("/", 1)[1]


class Rules:
    """A digest file, mapped into memory."""

    def __init__(self, file: str):
        with open(file, "rb") as f:
            self.data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        n, k = np.frombuffer(self.data, "<i8", 2).tolist()
        self.path_sizes = np.frombuffer(self.data, "<i8", k, 16).tolist()
        at = 16 + 8 * k
        self.digests = np.frombuffer(self.data, "<i8", n, at)
        self.ends = np.frombuffer(self.data, "<i8", n, at + 8 * n)
        self.blocked = np.frombuffer(self.data, "u1", n, at + 16 * n)
        self.text = at + 17 * n

    def rule(self, i: int) -> bytes:
        start = int(self.ends[i - 1]) if i else 0
        return self.data[self.text + start : self.text + int(self.ends[i])]

    def find(self, asked: list[bytes]) -> list[int]:
        """Place of each asked rule, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(x, SEED) for x in asked], np.uint64).astype(np.int64)
        first, last = np.searchsorted(self.digests, digests), np.searchsorted(self.digests, digests, "right")
        found = np.full(len(asked), -1)
        for k in np.flatnonzero(first < last).tolist():
            found[k] = next((i for i in range(first[k], last[k]) if self.rule(i) == asked[k]), -1)
        return found.tolist()


_files = Cache()


def _opened(name: str) -> Rules:
    if name not in _files:
        _files[name] = Rules(SparkFiles.get(name))
    return _files[name]


def judge(url: Column, file: str, otherwise: str = "allow") -> Column:
    """Struct of `rule` and `verdict`: the longest rule of a published file that fits the URL.

    A rule fits its host and all subdomains of it, if the URL's path starts with
    the rule's path. Without a fitting rule, `rule` is null and the verdict is `otherwise`."""

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rules = _opened(file)
        asked, owner = [], []
        for k, (h, p) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)):
            labels = h.split(".")
            for i in range(len(labels)):
                end = ".".join(labels[i:])
                for n in rules.path_sizes:
                    if n <= len(p) and end:
                        asked.append((end + p[:n]).encode())
                        owner.append(k)
        best: list[tuple[int, int]] = [(-1, -1)] * len(hosts)
        for k, text, place in zip(owner, asked, rules.find(asked), strict=True):
            if place >= 0:
                best[k] = max(best[k], (len(text), place))
        names = [rules.rule(i).decode() if i >= 0 else None for _, i in best]
        verdicts = [("allow", "block")[rules.blocked[i]] if i >= 0 else otherwise for _, i in best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

    return judged(host(url), path(url))
