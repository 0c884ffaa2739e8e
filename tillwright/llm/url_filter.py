"""Allow and block rules for URLs, held as a sorted array of digests.

A rule is a host and the beginning of a path; it fits the host, its subdomains,
and every path that begins so, and the longest fitting rule decides.  Rules are
stored in one file: their 64-bit xxhash keys in order, then their full strings.
Tasks map the file into memory, so the workers of a machine share its pages.
A URL is looked up by the keys of its host's suffixes with each path length
that rules have, all URLs of a batch in one binary search.  A hit counts only
if the stored string is the same, so colliding digests never decide.

A list of more than RULES_IN_FILE rules becomes several files that are looked
up one after the other in the same scan.

Defined results for odd rows: a NULL URL, or one without ``://``, has an empty
host and path and is allowed; so is every URL that no rule fits.  Of equal
rules with both verdicts, block holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.warehouse import new_scratch_path
from tillwright.workers import run_in_workers

run_in_workers(__name__)

RULES_IN_FILE = 2_000_000
DEFAULT = "allow"
_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = {ord(a): a.lower() for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

EXAMPLE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host, and path, of ``url``."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def _packed(rules: pd.DataFrame) -> bytes:
    """One file: number of rules, number and values of path lengths, keys, offsets, verdicts, strings."""
    strings = [(host + path).encode() for host, path in zip(rules["host"], rules["path"])]
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
    order = np.argsort(keys, kind="stable")
    strings = [strings[i] for i in order]
    lengths = np.unique([len(path) for path in rules["path"]]).astype(np.int64)
    offsets = np.cumsum([0, *map(len, strings)]).astype(np.int64)
    blocked = (rules["verdict"].to_numpy()[order] == "block").astype(np.int64)
    head = np.array([len(strings), len(lengths)], np.int64)
    return b"".join(x.tobytes() for x in (head, lengths, keys[order], offsets, blocked)) + b"".join(strings)


class _Digests:
    """The mapped file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count, widths = data[:16].view(np.int64).tolist()
        parts = np.split(data[16 : 16 + 8 * (widths + 3 * count + 1)].view(np.int64), np.cumsum([widths, count, count + 1]))
        self.lengths, self.keys, self.offsets, self.blocked = parts[0].tolist(), parts[1].view(np.uint64), parts[2], parts[3]
        self.strings = data[16 + 8 * (widths + 3 * count + 1) :]

    def matches(self, candidates: list[bytes]) -> list[int]:
        """Row of each candidate's rule, or -1."""
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, candidates), np.uint64, len(candidates))
        low, high = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        found = np.full(len(candidates), -1)
        for i in np.flatnonzero(high > low):
            for row in range(low[i], high[i]):
                if self.strings[self.offsets[row] : self.offsets[row + 1]].tobytes() == candidates[i]:
                    found[i] = row
        return found.tolist()


def _judge(name: str):
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digests = _Digests(SparkFiles.get(name))
        for batch in batches:
            candidates, owner, host_length = [], [], []
            for i, (host, path) in enumerate(zip(batch["host"], batch["path"])):
                labels = host.split(".")
                for k in range(len(labels)):
                    suffix = ".".join(labels[k:])
                    for length in digests.lengths:
                        if suffix and length <= len(path):
                            candidates.append((suffix + path[:length]).encode())
                            owner.append(i)
                            host_length.append(len(suffix))
            rules, verdicts = batch["rule"].tolist(), batch["verdict"].tolist()
            best = [(len(rule), rule.find("/")) if rule else (-1, -1) for rule in rules]
            for k, row in enumerate(digests.matches(candidates)):
                if row >= 0:
                    rule = candidates[k].decode()
                    if (len(rule), host_length[k]) > best[owner[k]]:
                        best[owner[k]] = len(rule), host_length[k]
                        rules[owner[k]], verdicts[owner[k]] = rule, ("allow", "block")[digests.blocked[row]]
            yield batch.assign(rule=rules, verdict=verdicts)

    return judge


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [host_and_path(url) for url in batch["url"]]
        host, path = ([part[k] for part in parts] for k in (0, 1))
        yield batch[["page_id"]].assign(host=host, path=path, rule=None, verdict=DEFAULT)


def _shared_file(spark: SparkSession, content: bytes) -> str:
    """Store ``content`` in the shared scratch folder and have Spark hand it to every executor; returns its name."""
    path = new_scratch_path(spark, "url-digests")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, deciding ``rule`` and ``verdict`` of each row of ``pages(page_id, url)``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).
    """
    spark = pages.sparkSession
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    files = max(1, -(-rules.count() // RULES_IN_FILE))
    found = pages.select("page_id", "url").mapInPandas(
        _split, "page_id bigint, host string, path string, rule string, verdict string"
    )
    for i in range(files):
        part = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(files)) == i).orderBy("host", "path").toPandas()
        found = found.mapInPandas(_judge(_shared_file(spark, _packed(part))), found.schema)
    return found


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page in ``pages``, by the example rules."""
    rules = spark.createDataFrame(EXAMPLE_RULES, "host string, path string, verdict string")
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
