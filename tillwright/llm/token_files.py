"""Token ids in binary files that give any token without decoding its neighbours.

An id is cut into chunks of eight bits.  The first level holds the lowest chunk
of every id; a bitmap beside it marks the ids that go on, and the next level
holds the next chunk of those alone.  A directory counts the marks before every
BLOCK_BITS-th bit, so the place of an id in the next level is one directory entry
plus the marks of less than one block.  Small ids take one byte and a bit.

Texts are encoded in id order by tasks that each write a run of files of about
FILE_TOKENS tokens, on any file system that pyarrow can open.  Each attempt of a
task writes new names and only the files of finished tasks are listed, so a lost
executor leaves at most an unlisted file.

File layout, all numbers little-endian: MAGIC; then the counts of documents and
levels as unsigned 64-bit numbers; the number of ids of each level; for
every document a flag for a known id and the id, then the place of its first
token, with one more for the end; then for each level its chunks, its bitmap and
its directory.  Every section begins at a multiple of eight bytes.

Defined results for odd rows: a NULL or empty text has only the end id; NULL doc
ids come first and are NULL when read; rows that share an id are ordered by
a hash of their text; an empty table gives no files.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwright.sources.warehouse import Stages, new_scratch_path
from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

MAGIC = b"TOKDAC01"
BLOCK_BITS = 512
FILE_TOKENS = 4_000_000
END_ID = 2
# Encodings of words kept by a task; enough for the vocabulary of most corpora.
_KEPT_WORDS = 1_000_000
# White space before a space and more of it behind: there a cut could change the tokens.
_WIDE_SPACE = re.compile(r"\s \s|\s $")
# Latin letters up to something that is certainly no letter.
_LETTERS = re.compile(r"(?:[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\x00-\x7f]))?")


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins text across the space before a word, nor
    letters with the punctuation after them, so a text is the sequence of its
    words, each with that space, and a word is its letters and the rest.  Texts
    with runs of white space are encoded whole.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self._has_space = np.array([(token or "").startswith("\u0120") for token in vocabulary])
        self._words: dict[str, bytes] = {}
        self._letters: dict[str, bytes] = {"": b""}
        self._rests: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def _learn_letters(self, runs: list[str]) -> None:
        """Encode runs of letters as one text; each begins at a token with a space."""
        ids = np.frombuffer(self._ids(["".join([" " + run for run in runs])])[0], "<u4")
        begins = np.append(np.flatnonzero(self._has_space[ids]), len(ids)) * 4
        data = ids.tobytes()
        self._letters.update((run, data[i:j]) for run, i, j in zip(runs, begins.tolist(), begins[1:].tolist()))

    def _learn(self, words: list[str]) -> None:
        cuts = [_LETTERS.match(word).end() for word in words]
        letters = [word[:cut] for word, cut in zip(words, cuts)]
        # A word that does not begin with letters keeps its space.
        rests = [word[cut:] if cut else " " + word for word, cut in zip(words, cuts)]
        if new := list(set(letters) - self._letters.keys()):
            self._learn_letters(new)
        new = list(set(rests) - self._rests.keys())
        self._rests.update(zip(new, self._ids(new)))
        ids = map(add, map(self._letters.__getitem__, letters), map(self._rests.__getitem__, rests))
        self._words.update(zip(words, ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit little-endian numbers."""
        if len(self._words) > _KEPT_WORDS:
            self._words, self._letters, self._rests = {}, {"": b""}, {"": b""}
        split = [[text] if _WIDE_SPACE.search(text) else text.split(" ") for text in texts]
        firsts = self._ids([words.pop(0) for words in split])
        self._learn(list(set().union(*split) - self._words.keys()))
        ids = self._words.__getitem__
        return [first + b"".join(map(ids, words)) for first, words in zip(firsts, split)]


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


def pack_tokens(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One file holding the token ids of several documents."""
    tokens = np.concatenate(ids).astype(np.uint32) if ids else np.zeros(0, np.uint32)
    counts, levels = [], []
    while True:
        more = tokens > 255
        marks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS)) if len(more) else np.zeros(0, np.int64)
        directory = np.concatenate([[0], np.cumsum(marks)]).astype("<u8")
        bitmap = np.packbits(more, bitorder="little").tobytes()
        counts.append(len(tokens))
        levels += [(tokens & 255).astype(np.uint8).tobytes(), bitmap, directory.tobytes()]
        tokens = tokens[more] >> 8
        if len(tokens) == 0:
            break
    sections = [
        MAGIC,
        np.array([len(doc_ids), len(counts), *counts], "<u8").tobytes(),
        bytes(doc_id is not None for doc_id in doc_ids),
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes(),
        np.cumsum([0, *map(len, ids)]).astype("<u8").tobytes(),
        *levels,
    ]
    return b"".join(map(_padded, sections))


class TokenFile:
    """Random access to a file of :func:`pack_tokens`, from its bytes or a memory map of them."""

    def __init__(self, data):
        self._data, self._at = memoryview(data), 8
        if self._data[:8] != MAGIC:
            raise ValueError("not a token file")
        docs, levels = map(int, self._section("<u8", 2, pad=False))
        counts = self._section("<u8", levels, pad=False)
        known = self._section(np.uint8, docs)
        self.doc_ids = [int(i) if k else None for i, k in zip(self._section("<i8", docs), known)]
        self.starts = self._section("<u8", docs + 1).astype(np.int64)
        self._levels = []
        for count in map(int, counts):
            chunks = self._section(np.uint8, count)
            bitmap = self._section(np.uint8, -(-count // 8))
            self._levels.append((chunks, bitmap, self._section("<u8", -(-count // BLOCK_BITS) + 1)))

    @classmethod
    def open(cls, path: str) -> TokenFile:
        """Open a file on any file system; local ones are mapped, not read."""
        files, inner = fs.FileSystem.from_uri(path)
        if isinstance(files, fs.LocalFileSystem):
            return cls(pa.memory_map(inner).read_buffer())
        with files.open_input_file(inner) as source:
            return cls(source.read_buffer())

    def _section(self, kind, count: int, pad: bool = True) -> np.ndarray:
        section = np.frombuffer(self._data, kind, count, self._at)
        self._at += section.nbytes + (-section.nbytes % 8 if pad else 0)
        return section

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def _marks_before(self, level: int, place: int) -> int:
        """How many ids before ``place`` of a level go on to the next one."""
        _, bitmap, directory = self._levels[level]
        block = place // BLOCK_BITS
        begin, end = block * BLOCK_BITS // 8, place // 8
        count = int(directory[block]) + int.from_bytes(bitmap[begin:end].tobytes(), "little").bit_count()
        rest = place % 8
        return count + ((int(bitmap[end]) & ((1 << rest) - 1)).bit_count() if rest else 0)

    def token(self, place: int) -> int:
        """The id at ``place``; reads a byte or two and less than a block of bits per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            value |= int(chunks[place]) << (8 * level)
            if not bitmap[place // 8] >> (place % 8) & 1:
                break
            place = self._marks_before(level, place)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        values = np.zeros(max(0, stop - start), np.uint32)
        places = np.arange(len(values))
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            if len(places) == 0:
                break
            values[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8 : -(-stop // 8)], bitorder="little")
            places = places[bits[start % 8 :][: len(places)].astype(bool)]
            start = self._marks_before(level, start)
            stop = start + len(places)
        return values

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids."""
        every = self.tokens(0, len(self))
        yield from zip(self.doc_ids, np.split(every, self.starts[1:-1]))


_FILES = "part int, number int, path string, documents long, tokens long"


def _written(tokenizer: str, folder: str, end_id: int):
    """A function for tasks: encode the texts of one partition into files and list them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        files, root = fs.FileSystem.from_uri(folder)
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, ids, size, number, part = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            path = f"{part:08d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(f"{root}/{path}") as out:
                out.write(pack_tokens(doc_ids, ids))
            row = {"part": part, "number": number, "path": f"{folder}/{path}", "documents": len(ids), "tokens": size}
            types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_pylist([row], pa.schema(list(zip(row, types))))

        for batch in batches:
            part = batch["part"][0].as_py()
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                texts = [text or "" for text in rows["text"].to_pylist()]
                for doc_id, found in zip(rows["doc_id"].to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    ids.append(np.frombuffer(found + end, "<u4"))
                    size += len(ids[-1])
                if size >= FILE_TOKENS:
                    yield flush()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    return write


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text)`` to ``folder`` in ascending doc_id order.

    Returns the list of files, stored: part, number, path, documents, tokens and
    ``start``, the tokens in all files before.  ``folder`` must be new and
    reachable by every executor; the tokenizer file is read here and sent along.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer = source.read()
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    order = [c("doc_id").asc_nulls_first(), F.xxhash64("text"), c("text")]
    rows = docs.select(c("doc_id").cast("long"), "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    listed = rows.withColumn("part", F.spark_partition_id()).mapInArrow(_written(tokenizer, folder, end_id), _FILES)
    listed = Stages(docs.sparkSession).save("token-files", listed)
    # One short row per file of millions of tokens, so one task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return listed.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            source = TokenFile.open(path)
            sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in source.documents()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(source.doc_ids, pa.int64()),
                    "start": pa.array(source.starts[:-1] + first, pa.int64()),
                    "n_tokens": pa.array(np.diff(source.starts), pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def check_token_files(listed: DataFrame) -> DataFrame:
    """Read every listed file back: each document's place in the token stream, length and CRC-32 of its ids."""
    spread = listed.select("path", "start").repartition(c("path"))
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files into the shared scratch folder and read them back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return check_token_files(write_token_files(docs, tokenizer, new_scratch_path(spark, "tokens")))
