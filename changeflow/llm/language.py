"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the characters of its words, given up to three characters before them
(a word starts after spaces and ends with one).  N-grams are kept as sorted arrays of 64-bit hashes;
beside each stands its smoothed log probability in every language, and beside each context the
log weight that smoothing leaves to the next shorter one.  A text gets the language with the lowest
cross-entropy per character.

The models are fitted on the words of a bounded sample of labelled documents.  A second sample
calibrates the score (how sure the choice is) and the rejection limit: a text whose cross-entropy
lies clearly above that of its language's own texts is in none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources.tables import read_table

ORDER = 4
SAMPLE = 800  # documents of each language that the models are fitted on, about
CALIBRATION = 300  # documents of each language that calibrate score and rejection, about
UNKNOWN = "und"
_PIECE = 1 << 20  # characters handled at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.uint64(32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full((2, 2 * _PIECE), 1, np.uint64)
    up[1:], down[1:] = _BASE, np.uint64(pow(int(_BASE), -1, 2**64))
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Characters, and start, end and hash of each run of letters."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    edges = np.flatnonzero(np.diff(_letters()[chars], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers()
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_mixed(chars.astype(np.uint64) + np.uint64(1)) * up[: len(chars)], out=sums[1:])
    return chars, starts, ends, (sums[ends] - sums[starts]) * down[starts]


def _grams(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 0 to ORDER characters up to each predicted one, per length; each word's predictions.

    A word predicts its letters and one closing space.
    """
    sizes = ends - starts + ORDER
    first = np.cumsum(sizes) - sizes
    line = np.full(int(sizes.sum()) + 1, _SPACE)
    letters = np.arange(int((ends - starts).sum()))
    skip = np.cumsum(ends - starts) - (ends - starts)
    line[letters + np.repeat(first + ORDER - 1 - skip, ends - starts)] = chars[letters + np.repeat(starts - skip, ends - starts)]
    symbols = _mixed(line + np.uint64(1))
    to = np.arange(int((ends - starts + 1).sum()))
    n = ends - starts + 1
    to = to + np.repeat(first + ORDER - 1 - (np.cumsum(n) - n), n)
    hashes = [np.zeros(len(to), np.uint64)]
    for k in range(ORDER):
        hashes.append(hashes[-1] * _BASE + symbols[to - k])
    return hashes, n


def _contexts(hashes: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the characters before each predicted one: those of each n-gram without its last."""
    return [hashes[k] - hashes[1] * np.uint64(pow(int(_BASE), k - 1, 2**64)) for k in range(1, ORDER + 1)]


def _rows(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


@dataclass
class LanguageModels:
    """Models of all languages over the same n-grams; arrays by n-gram length from 1."""

    languages: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_rest: list[np.ndarray]
    typical: np.ndarray | None = None
    limit: np.ndarray | None = None
    sharpness: float = 1.0

    def _log_p(self, k: int, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        if k == 0:
            return np.full((len(grams[0]), len(self.languages)), -np.log(0x110000))
        at, there = _rows(self.grams[k - 1], grams[k])
        out = self.log_p[k - 1][at]
        if len(new := np.flatnonzero(~there)):
            rest = self._log_p(k - 1, [g[new] for g in grams], [c[new] for c in contexts])
            at, there = _rows(self.contexts[k - 1], contexts[k - 1][new])
            out[new] = rest + np.where(there[:, None], self.log_rest[k - 1][at], 0)
        return out

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and the number of characters predicted."""
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for owners, text in _pieces(texts):
            chars, starts, ends, hashes = _words(text)
            if not len(starts):
                continue
            _, one, every = np.unique(hashes, return_index=True, return_inverse=True)  # each word once
            grams, sizes = _grams(chars, starts[one], ends[one])
            each = self._log_p(ORDER, grams, _contexts(grams))
            words = np.add.reduceat(each, np.cumsum(sizes) - sizes, axis=0)
            rows, begins = owners
            of = rows[np.searchsorted(begins, starts, "right") - 1]
            for i in range(len(self.languages)):
                total[:, i] -= np.bincount(of, words[every, i], len(texts))
            n += np.bincount(of, sizes[every], len(texts)).astype(np.int64)
        return total / np.maximum(n, 1)[:, None], n

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is rejected, of each text."""
        entropy, n = self.cross_entropies(texts)
        best = entropy.argmin(axis=1)
        low = entropy[np.arange(len(best)), best]
        p = 1 / np.exp((low[:, None] - entropy) * (self.sharpness * np.minimum(n, 50))[:, None]).sum(axis=1)
        above = (low - self.typical[best]) * np.sqrt(n / (n + 100))
        none = n == 0
        return ([UNKNOWN if x else self.languages[b] for x, b in zip(none, best)], np.where(none, 0, p),
                none | (above > self.limit[best]))


def _pieces(texts: list[str | None]) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], str]]:
    """Lower-case texts joined to pieces of about a million characters; longer ones are cut after a word."""
    rows, begins, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        text, at = (text or "").lower(), 0
        while at < len(text):
            end = min(len(text), at + _PIECE)
            while end < len(text) and end - at < _PIECE * 3 // 2 and text[end].isalpha():
                end += 1
            if size and size + end - at > _PIECE:
                yield (np.array(rows), np.array(begins)), "".join(parts)
                rows, begins, parts, size = [], [], [], 0
            rows.append(i)
            begins.append(size)
            parts += [text[at:end], "\n"]
            size += end - at + 1
            at = end
    if rows:
        yield (np.array(rows), np.array(begins)), "".join(parts)


def fit(words: dict[str, tuple[list[str], np.ndarray]]) -> LanguageModels:
    """Models from each language's distinct words and their counts."""
    languages, levels = sorted(words), [[] for _ in range(ORDER)]
    for language in languages:
        distinct, counts = words[language]
        chars, starts, ends, _ = _joined(distinct)
        grams, sizes = _grams(chars, starts, ends)
        contexts = _contexts(grams)
        weight = np.repeat(counts, sizes)
        for k in range(ORDER, 0, -1):
            codes, first, every = np.unique(grams[k], return_index=True, return_inverse=True)
            n = np.bincount(every, weight)
            levels[k - 1].append((codes, n, contexts[k - 1][first], grams[k - 1][first]))
            # Shorter n-grams count the different characters they follow, not their occurrences.
            grams, contexts, weight = [g[first] for g in grams], [c[first] for c in contexts], np.ones(len(first))
    tables = LanguageModels(languages, [], [], [], [])
    below = np.full((1, len(languages)), 1 / 0x110000)
    for k, level in enumerate(levels):
        codes, first = np.unique(np.concatenate([x[0] for x in level]), return_index=True)
        context, shorter = (np.concatenate([x[i] for x in level])[first] for i in (2, 3))
        known = np.unique(context)
        p, rest = np.zeros((len(codes), len(languages))), np.ones((len(known), len(languages)))
        for i, (own, n, before, _) in enumerate(level):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            at = np.searchsorted(known, before)
            total, kinds = np.bincount(at, n, len(known)), np.bincount(at, minlength=len(known))
            rest[:, i] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            p[np.searchsorted(codes, own), i] = np.maximum(n - discount, 0) / total[at]
        lower = below[np.searchsorted(tables.grams[k - 1], shorter)] if k else below
        below = p + rest[np.searchsorted(known, context)] * lower
        tables.grams.append(codes)
        tables.log_p.append(np.log(below).astype(np.float32))
        tables.contexts.append(known)
        tables.log_rest.append(np.log(rest).astype(np.float32))
    return tables


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, None]:
    chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(w) for w in words])
    return chars, ends - np.array([len(w) for w in words]), ends, None


def calibrate(models: LanguageModels, texts: list[str], labels: list[str]) -> LanguageModels:
    """Set score and rejection limit from labelled texts that the models were not fitted on."""
    entropy, n = models.cross_entropies(texts)
    truth = np.array([models.languages.index(x) for x in labels], int)
    own = entropy[np.arange(len(truth)), truth]
    size = len(models.languages)
    models.typical, models.limit = np.full(size, 3.0), np.full(size, 3.0)
    for i in range(size):
        if len(x := np.flatnonzero((truth == i) & (n > 0))):
            models.typical[i] = np.median(own[x])
            models.limit[i] = max(1.0, 2 * np.quantile((own[x] - models.typical[i]) * np.sqrt(n[x] / (n[x] + 100)), 0.99))

    def surprise(sharpness: float) -> float:
        x = (own[:, None] - entropy) * (sharpness * np.minimum(n, 50))[:, None]
        return float(np.log(np.exp(np.minimum(x, 700)).sum(axis=1)).sum())

    models.sharpness = min((0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0), key=surprise) if len(truth) else 1.0
    return models


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, found, counts = [], [], []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for _, piece in _pieces([text]):
                _, starts, ends, hashes = _words(piece)
                _, one, n = np.unique(hashes, return_index=True, return_counts=True)
                labels += [lang] * len(one)
                found += [piece[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
                counts += n.tolist()
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(found, pa.string()),
                                          pa.array(counts, pa.int64())], names=["lang", "word", "n"])


def learn_languages(docs: DataFrame, sample: int = SAMPLE, calibration: int = CALIBRATION) -> LanguageModels | None:
    """Fit on rows of ``docs`` (``text``, ``lang``); rows without either are left out.  No rows, no models.

    About ``sample`` and ``calibration`` rows of each language are used, chosen by the hash of both.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("lang", "text").alias("at"))
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return None
    share = F.pmod("at", F.lit(1 << 40)) / (1 << 40)
    rows = F.element_at(F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)), F.col("lang"))
    picked = docs.withColumn("at", share * rows)
    # Few rows serve both purposes.
    fitted = picked.where((F.col("at") < sample) | (rows <= calibration)).select("lang", "text")
    counts = (fitted.mapInArrow(_word_counts, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    words = {lang: (g["word"].tolist(), g["n"].to_numpy(float)) for lang, g in counts.groupby("lang")}
    if not words:
        return None
    held = picked.where(((F.col("at") >= sample) & (F.col("at") < sample + calibration)) | (rows <= sample + calibration))
    held = held.select("lang", "text").collect()  # about `calibration` rows of each language
    held = [r for r in held if r["lang"] in words]
    return calibrate(fit(words), [r["text"] for r in held], [r["lang"] for r in held])


def identify_languages(docs: DataFrame, models: LanguageModels | None, keep_text: bool = False) -> DataFrame:
    """The columns of ``docs`` (among them ``text``), with ``lang_pred, score, rejected``.

    ``text`` itself is returned only if asked for: sending it back costs more than reading it.
    A text that is NULL or has no letter gets ``und``, score 0 and is rejected; so is every text
    if there are no models.  Ties go to the language first in the alphabet.  Columns named like the
    new ones are replaced.
    """
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected") and (c != "text" or keep_text)]
    at = keep.index("text") if keep_text else len(keep)
    models = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the sample they were fitted on

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = ([UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool))
            if models.value is not None and texts:
                found = models.value.identify(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()),
                 pa.array(found[2], pa.bool_())], names=[*keep, "lang_pred", "score", "rejected"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, *([] if keep_text else ["text"])).mapInArrow(identify, f"{schema}lang_pred string, score double, rejected boolean")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    models = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop("rejected")
