"""Language of each text, from a linear-chain conditional random field over its words.

Every word gets a score for each language from hashed features: its character
trigrams, three letters at either end, and the word itself as learned lexicon.
Learned transitions say how readily a text switches language.  Forward-backward
gives each word a probability for every language; their mean over a text is the
text's language profile, and its largest entry the prediction.  The words of a
code-switched text keep labels of their own.

The field is fitted on a bounded sample of labelled texts, TRAINING_TEXTS in
all, drawn evenly over languages by a hash of the text.  Lines of different
texts are shuffled into chains, so that switches occur in training.  Prediction
reads every text in full.

Defined results for odd rows: a text that is NULL or has no letter is ``und``
with score 0; a language with few texts takes part with what it has; without
any labelled text, every row is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

TRAINING_TEXTS = 1600
UNKNOWN = "und"
_PASSES = 6
_LINES_IN_CHAIN = 6
_BATCH_LETTERS = 250_000
# Texts labelled together; a worker needs about 120 times as many bytes.
_CHUNK_LETTERS = 500_000
_TABLE_BITS = 18
# Word characters other than digits; some of them, such as ½, are numbers.
_WORDY = re.compile(r"[^\W\d_]+")
# Bytes below 128 other than letters separate words; all others belong to one.
_SEPARATED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, found[0])) for found in _WORDY.finditer(text))


def _slots(values: np.ndarray, kind: int) -> np.ndarray:
    """Place of each feature in the weight table."""
    return (((values + np.uint64(kind << 40)) * _FACTOR) >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)


class _Words:
    """The words of several texts with their features."""

    def __init__(self, texts: list[str]):
        parts = [b" " + text.encode().translate(_SEPARATED) + b" " for text in texts]
        data = np.frombuffer(b"   " + b"".join(parts) + b"   ", np.uint8)
        inside = data != 32
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, ends = edge[0::2], edge[1::2]
        cuts = 3 + np.cumsum([0, *map(len, parts)])
        self.offsets = np.searchsorted(self.starts, cuts)
        wide = data.astype(np.uint64)
        triples = np.zeros(len(data), np.uint64)
        triples[1:-1] = wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]
        self.at = np.flatnonzero(inside)
        self.first = np.searchsorted(self.at, self.starts)
        self.word_of = np.repeat(np.arange(len(self.starts)), ends - self.starts)
        self.trigrams = _slots(triples[self.at], 1)
        place = (self.at - self.starts[self.word_of]).astype(np.uint64)
        spelled = (wide[self.at] + (place << np.uint64(8)) + np.uint64(1)) * _FACTOR
        spelled = (spelled ^ (spelled >> np.uint64(29))) * _FACTOR
        whole = np.add.reduceat(spelled, self.first) if len(self.first) else spelled[:0]
        self.lexical = [
            _slots(whole >> np.uint64(8), 2),
            _slots(triples[self.starts + 1], 3),
            _slots(triples[ends - 2], 4),
        ]

    def __len__(self) -> int:
        return len(self.starts)


class LanguageField:
    """The fitted model: feature weights and transitions between ``languages``."""

    def __init__(self, languages: list[str]):
        size = len(languages)
        self.languages = languages
        self.weights = np.zeros((1 << _TABLE_BITS, size), np.float32)
        self.transitions = np.zeros((size, size))

    def _scores(self, words: _Words) -> np.ndarray:
        scores = np.add.reduceat(self.weights[words.trigrams], words.first, axis=0)
        for slots in words.lexical:
            scores += self.weights[slots]
        return scores

    def marginals(self, words: _Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for every word, and expected transitions, chain by chain.

        Chains advance together, the longest first, so each step is one array operation.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        scores = self._scores(words).astype(np.float64)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(self.transitions - self.transitions.max())
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t, n in enumerate(active):
            at = starts[:n] + t
            now = local[at] if t == 0 else local[at] * (forward[at - 1] @ step)
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            now = (local[at] * backward[at]) @ step.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        marginal = forward * backward
        marginal /= marginal.sum(axis=1, keepdims=True)
        inner = np.setdiff1d(np.arange(len(words)), offsets[:-1])
        pairs = forward[inner - 1][:, :, None] * step * (local[inner] * backward[inner])[:, None, :]
        return marginal, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def fit(self, texts: pd.DataFrame) -> LanguageField:
        """Gradient ascent on the likelihood of the labels of ``texts(text, lang)``, with steps scaled per weight."""
        rng = np.random.default_rng(11)
        codes = {language: i for i, language in enumerate(self.languages)}
        lines = [(line, codes[lang]) for text, lang in zip(texts["text"], texts["lang"]) for line in text.splitlines() if line]
        lines = [lines[i] for i in rng.permutation(len(lines))]
        seen, moved = np.full_like(self.weights, 1e-3), np.full_like(self.transitions, 1e-3)
        batches, size = [], 0
        for line in lines:
            if not batches or size > _BATCH_LETTERS:
                batches.append([])
                size = 0
            batches[-1].append(line)
            size += len(line[0])
        for _ in range(_PASSES):
            for batch in batches:
                words = _Words([line for line, _ in batch])
                if len(words) == 0:
                    continue
                label = np.repeat([code for _, code in batch], np.diff(words.offsets))
                chains = np.append(words.offsets[:-1:_LINES_IN_CHAIN], len(words))
                chains = np.unique(chains)
                marginal, expected = self.marginals(words, chains)
                error = np.eye(len(codes))[label] - marginal
                slots = np.concatenate([words.trigrams, *words.lexical])
                errors = np.concatenate([error[words.word_of], *[error] * len(words.lexical)])
                for k in range(len(codes)):
                    slope = np.bincount(slots, errors[:, k], 1 << _TABLE_BITS) / len(words)
                    seen[:, k] += slope**2
                    self.weights[:, k] += 0.3 * slope / np.sqrt(seen[:, k])
                inner = np.setdiff1d(np.arange(len(words)), chains[:-1])
                observed = np.zeros_like(self.transitions)
                np.add.at(observed, (label[inner - 1], label[inner]), 1)
                slope = (observed - expected) / len(words)
                moved += slope**2
                self.transitions += 0.3 * slope / np.sqrt(moved)
        return self

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of ``text`` with its most likely language."""
        words = _Words([text])
        if len(words) == 0:
            return []
        marginal, _ = self.marginals(words, np.array([0, len(words)]))
        found = text.encode().translate(_SEPARATED).split()
        return [(word.decode(), self.languages[k]) for word, k in zip(found, marginal.argmax(axis=1))]

    def profiles(self, texts: list[str]) -> np.ndarray:
        """Mean probability of each language over the words of every text; each must have a word."""
        # Chains advance word by word, so texts of like length go together.
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        out = np.zeros((len(texts), len(self.languages)))
        begin, size = 0, 0
        for end, i in enumerate(order, 1):
            size += len(texts[i])
            if size > _CHUNK_LETTERS or end == len(texts):
                words = _Words([texts[j] for j in order[begin:end]])
                marginal, _ = self.marginals(words, words.offsets)
                sums = np.add.reduceat(marginal, words.offsets[:-1])
                out[order[begin:end]] = sums / np.diff(words.offsets)[:, None]
                begin, size = end, 0
        return out


def fit_language_field(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageField:
    """Fit on about ``texts`` rows of ``labelled(text, lang)``, as many of each language as there are."""
    labelled = labelled.where(c("lang").isNotNull() & c("text").rlike(r"\p{L}")).select("text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageField([])
    wanted = F.lit(False)
    for lang, count in counts.items():
        share = min(1.0, texts / len(counts) / count)
        wanted |= (c("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    sample = labelled.where(wanted).dropDuplicates(["text"]).orderBy(F.xxhash64("text"), "text").limit(2 * texts).toPandas()
    return LanguageField(sorted(counts)).fit(sample)


def _predicted(field: LanguageField):
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            known = np.flatnonzero([bool(field.languages and _has_letter(text)) for text in texts])
            found, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if len(known):
                profile = field.profiles([texts.iloc[i] for i in known])
                found[known] = np.array(field.languages, object)[profile.argmax(axis=1)]
                score[known] = profile.max(axis=1).clip(0, 1)
            yield batch.assign(lang_pred=found, score=score)

    return predict


def with_language(docs: DataFrame, field: LanguageField) -> DataFrame:
    """``docs(text, ...)`` with ``lang_pred`` and ``score``, the mean probability of that language over the words."""
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInPandas(_predicted(field), schema)


def _fold() -> Column:
    return F.crc32(c("doc_id").cast("string").cast("binary")) % 5


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in five is held out of the fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(_fold() == 0, F.lit(False))
    field = fit_language_field(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), field).drop("text")
