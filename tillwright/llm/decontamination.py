"""Documents that hold benchmark questions, re-worded numbers and names included.

Texts are turned into templates: numbers, names and units become typed
placeholders, other words are lower-cased without punctuation.  Every window
of eight template words of the corpus is looked up among the windows of the
benchmark.  A document holds an item if, along one alignment, three tenths of
the item's windows occur in it, and the values in its slots are consistent: an
item's value that recurs is replaced by one and the same value.

Windows of mostly placeholders are too general for that, and whether a capital
makes a name depends on the word before it.  So the lower-cased words are looked
up as they are, too: a document also holds an item if three tenths of its
windows occur word for word, unless values around them are inconsistent.

The benchmark is cut into slices of bounded size.  Each is sent to the tasks
as a sorted array, and the documents pass through all of them in one scan
without a shuffle, whatever the size of the benchmark.

Defined results for odd rows: a NULL or empty text holds nothing; an item of
fewer than five words, or of placeholders alone, is looked for word for word
only; an item without a letter or digit is not looked for; repeated items count
once; an item of up to seven words is one window.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.words import windows
from tillwright.workers import run_in_workers

run_in_workers(__name__)

WINDOW = 8
SHORTEST = 5
LEAST_SHARE = 0.3
# Characters of benchmark text in one slice: some 200 MB of index in each task.
SLICE_CHARS = 32_000_000

# Units of measure and currency that follow a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi inches feet miles meters metres g kg mg lb lbs oz grams kilograms pounds ounces ton tons "
    "ml l liters litres gallons s sec seconds min minutes h hr hours day days week weeks month months year years "
    "mph kph % percent degrees usd eur gbp dollars euros cents".split()
)
_NUMBER, _UNIT, _NAME = (np.uint64(16 * i) for i in (1, 2, 3))
_IS_NUMBER, _IS_UNIT, _IS_CAPITAL, _ENDS = (np.uint64(1 << i) for i in range(4))
_DIGIT = re.compile(r"\d")
_EDGES = string.punctuation + "«»“”‘’¿¡…"


class _Lexicon(dict):
    """Code of each word: a hash in the upper 60 bits, and what the word can be in the lower four."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(_EDGES)
        lower = bare.lower()
        code = xxhash.xxh3_64_intdigest(lower.encode()) & ~15
        code |= bool(_DIGIT.search(bare)) | (lower in UNITS) << 1 | (bare[:1].isupper() and not bare.isupper()) << 2 | (word[-1] in ".!?:") << 3
        if len(self) > 500_000:
            self.clear()
        self[word] = code
        return code


def _read(tokens: list[str], lexicon: _Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the same with the codes of placeholders.

    A capital counts as a name unless it opens a sentence or all letters are capitals.
    """
    codes = np.fromiter(map(lexicon.__getitem__, tokens), np.uint64, len(tokens))
    literal = codes & ~np.uint64(15)
    before = np.concatenate([[_ENDS], codes[:-1]])[: len(codes)]
    number = codes & _IS_NUMBER > 0
    unit = (codes & _IS_UNIT > 0) & (before & _IS_NUMBER > 0)
    name = (codes & _IS_CAPITAL > 0) & (before & _ENDS == 0)
    return literal, np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], literal)


def _is_slot(template: np.ndarray) -> np.ndarray:
    return template <= _NAME


class _Index:
    """Windows of items, sorted by hash."""

    def __init__(self, parts: list[tuple[int, np.ndarray, np.ndarray, int]]):
        """``parts`` has an item, its windows, where they begin and their size."""
        self.found = {item: len(at) for item, _, at, _ in parts}
        columns = [(hashes, np.full(len(at), item), at, np.full(len(at), size)) for item, hashes, at, size in parts]
        columns = [np.concatenate(x) for x in zip(*columns)] if parts else [np.empty(0, np.uint64), *[np.empty(0, int)] * 3]
        order = np.argsort(columns[0], kind="stable")
        self.hashes, self.item, self.at, self.size = (x[order] for x in columns)
        self.sizes = np.unique(self.size).tolist()

    def aligned(self, codes: np.ndarray) -> dict[tuple[int, int], set[int]]:
        """Where the windows begin that ``codes`` has of an item, by item and shift."""
        aligned = defaultdict(set)
        for size in self.sizes:
            hashes = windows(codes, size)
            low = np.searchsorted(self.hashes, hashes)
            hits = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes)
            high = np.searchsorted(self.hashes, hashes[hits], "right")
            for i, first, last in zip(hits.tolist(), low[hits].tolist(), high.tolist()):
                for k in range(first, last):
                    if self.size[k] == size:
                        aligned[int(self.item[k]), i - int(self.at[k])].add(int(self.at[k]))
        return aligned

    def enough(self, item: int, starts: set[int]) -> bool:
        return len(starts) >= LEAST_SHARE * self.found.get(item, np.inf)


class _Benchmark:
    """One slice of a benchmark, to be looked up word for word and by template."""

    def __init__(self, items: pd.DataFrame):
        lexicon, exact, general = _Lexicon(), [], []
        self.ids, self.tokens, self.templates = [], [], []
        for item_id, text in zip(items["item_id"], items["text"]):
            tokens = (text or "").split()
            if not any(token.strip(_EDGES) for token in tokens):
                continue
            literal, template = _read(tokens, lexicon)
            size = min(WINDOW, len(tokens))
            exact.append((len(self.ids), windows(literal, size), np.arange(len(tokens) - size + 1), size))
            slots = np.convolve(_is_slot(template), np.ones(size, int), "valid")
            at = np.flatnonzero(2 * slots <= size)
            if len(at) and len(tokens) >= SHORTEST:
                general.append((len(self.ids), windows(template, size)[at], at, size))
            self.ids.append(item_id)
            self.tokens.append(tokens)
            self.templates.append(template)
        self.exact, self.general = _Index(exact), _Index(general)

    def held_by(self, text: str | None, lexicon: _Lexicon) -> list:
        """Ids of the items that ``text`` holds."""
        tokens = (text or "").split()
        literal, template = _read(tokens, lexicon)
        exact, general = self.exact.aligned(literal), self.general.aligned(template)
        held = set()
        for item, shift in exact.keys() | general.keys():
            same, alike = exact.get((item, shift), set()), general.get((item, shift), set())
            if self.exact.enough(item, same) or self.general.enough(item, alike):
                if self._consistent(item, shift, same | alike, tokens):
                    held.add(item)
        return [self.ids[item] for item in sorted(held)]

    def _consistent(self, item: int, shift: int, starts: set[int], tokens: list[str]) -> bool:
        size = min(WINDOW, len(self.tokens[item]))
        value: dict[tuple, str] = {}
        for i in sorted({start + k for start in starts for k in range(size)}):
            kind = int(self.templates[item][i])
            if kind <= _NAME:
                slot = (kind, self.tokens[item][i].strip(_EDGES))
                if value.setdefault(slot, tokens[shift + i].strip(_EDGES)) != tokens[shift + i].strip(_EDGES):
                    return False
        return True


def _search(benchmark: _Benchmark):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = _Lexicon()
        for batch in batches:
            held = [[*before, *benchmark.held_by(text, lexicon)] for before, text in zip(batch["_items"], batch["text"])]
            yield batch.assign(_items=held)

    return search


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``_items``: the ids of the ``benchmark(item_id, text)`` items that each text holds."""
    items = benchmark.select("item_id", "text").where("text is not null").dropDuplicates(["text"])
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + chars // SLICE_CHARS
    kind = dict(benchmark.dtypes)["item_id"]
    found = docs.withColumn("_items", F.array().cast(f"array<{kind}>"))
    for i in range(slices):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == i).orderBy("item_id", "text").toPandas()
        found = found.mapInPandas(_search(_Benchmark(part)), found.schema)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, unchanged."""
    return with_benchmark_items(docs, benchmark).where(F.size("_items") == 0).drop("_items")


def decontamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` that hold no item of ``benchmark``."""
    return without_benchmark_items(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
