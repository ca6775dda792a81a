"""Tell a text's language with one character model per language.

Each language has an interpolated Kneser-Ney model of character trigrams,
learned from a bounded sample of labelled documents. All models share one
sorted array of trigram hashes and a matrix of log probabilities beside it,
so one search per character scores every language. The language with the
lowest cross-entropy per character wins; a text whose cross-entropy is far
above what the language's own documents show is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from ledgerline.llm.documents import fields, texts
from ledgerline.llm.words import slices, utf8

UNKNOWN = "und"
BITS = 21
DISCOUNT = 0.75
PARTS = 64
#: Bytes of text judged at a time; each takes a worker about a hundred bytes.
PART = 1 << 18


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it's no letter."""
    return np.array([0 if not (c := chr(i)).isalpha() else ord(c.lower()) if len(c.lower()) == 1 else i for i in range(0x110000)], np.int64)


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A code for each letter, and the gap after a word, with the two characters before it; and bounds by text.

    Runs of other characters count as one gap, and every text starts after one.
    """
    data, bounds = utf8(column)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
    chars = letters()[points]
    opens = np.zeros(len(chars) + 1, bool)
    opens[starts] = True
    opens = opens[:-1]
    before = np.concatenate(([0], chars[:-1]))
    before[opens] = 0
    kept = (chars > 0) | (before > 0)
    count = np.concatenate(([0], np.cumsum(kept)))[starts]
    chars, one = chars[kept], before[kept]
    two = np.concatenate(([0], one[:-1]))
    two[one == 0] = 0
    return (two << 2 * BITS) | (one << BITS) | chars, count


class Model(NamedTuple):
    """For characters, bigrams and trigrams: sorted codes, with one column of log probabilities per language."""

    languages: list[str]
    codes: list[np.ndarray]
    values: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    unseen: float
    limits: np.ndarray = np.zeros(0)

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and its number of characters."""
        grams, bounds = trigrams(column)
        totals = np.zeros((len(bounds), len(self.languages)))
        step = max(1, (1 << 20) // len(self.languages))
        before = np.zeros(len(self.languages))
        for at in range(0, len(grams), step):
            sums = before + np.cumsum(self.look_up(grams[at : at + step], 2), 0)
            ends = slice(np.searchsorted(bounds, at, "right"), np.searchsorted(bounds, at + step, "right"))
            totals[ends] = sums[bounds[ends] - at - 1]
            before = sums[-1]
        count = np.diff(bounds)
        return -np.diff(totals, axis=0) / np.maximum(count, 1)[:, None], count

    def judge(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: the best language's number (one past the last: none), its score, and whether it's accepted."""
        if not self.languages:
            return np.zeros(len(column), np.int64), np.zeros(len(column)), np.zeros(len(column), bool)
        entropy, length = self.entropies(column)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(best)), best]
        score = np.where(length > 0, 1 / np.exp(-20 * (entropy - lowest[:, None])).sum(1), 0.0)
        accepted = (length > 0) & ((lowest <= self.limits[best]) | (length <= 40))
        return np.where(length > 0, best, len(self.languages)), score, accepted

    def look_up(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log probability of each code's last character after the ``order`` ones before it."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), self.unseen)
        at = np.minimum(np.searchsorted(self.codes[order], grams), len(self.codes[order]) - 1)
        out = self.values[order][at]
        missing = np.flatnonzero(self.codes[order][at] != grams)
        if len(missing):
            context = grams[missing] >> BITS
            where = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            weight = np.where((self.contexts[order][where] == context)[:, None], self.weights[order][where], 0.0)
            out[missing] = weight + self.look_up(shorter(grams[missing], order), order - 1)
        return out


def shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """The codes without their first character."""
    return grams & ((1 << order * BITS) - 1)


def kneser_ney(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> Model:
    """Fit the models to trigram counts, given one row per language and trigram.

    Bigrams and characters count as often as they follow different characters.
    """
    levels = [(language, grams, counts)]
    for order in (2, 1):
        of, codes, _ = levels[0]
        (of, codes), times = np.unique(np.stack((of, shorter(codes, order))), axis=1, return_counts=True)
        levels.insert(0, (of, codes, times))
    model = Model(languages, [], [], [], [], -float(np.log(len(np.unique(levels[0][1])) + 1)))
    for order, (of, gram, times) in enumerate(levels):
        codes, at = np.unique(gram, return_inverse=True)
        table = np.zeros((len(codes), len(languages)))
        table[at, of] = times
        contexts, where = np.unique(codes >> BITS, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, where, table)
        np.add.at(kinds, where, table > 0)
        # A context that a language never had leaves all weight to the shorter one.
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        share = np.maximum(table - DISCOUNT, 0) / np.maximum(total, 1)[where]
        value = np.log(share + weight[where] * np.exp(model.look_up(shorter(codes, order), order - 1)))
        for kept, new in zip(model[1:5], (codes, value, contexts, np.log(weight))):
            kept.append(new)
    return model


def learn(labelled: DataFrame, per_language: int = 1500) -> Model:
    """Fit models to labelled documents with columns doc_id, text and lang.

    At most ``per_language`` whole documents of each language are used, those
    whose ids hash lowest; every fifth of them sets the limits for rejection.
    Without any labelled text the model knows no language.
    """
    # A language may have most documents, so parts of it are ranked first; the lowest of all are among the lowest of each part.
    part, whole = (Window.partitionBy("lang", *keys).orderBy("pick", "doc_id") for keys in ([F.pmod("pick", F.lit(PARTS))], []))
    ids = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("pick")).where("lang is not null and doc_id is not null")
    for window in (part, whole):
        ids = ids.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= per_language)
    chosen = ids.select("doc_id", (F.col("rank") % 5 == 0).alias("calibrates"))
    # At most per_language rows for each language.
    sample = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text", "calibrates").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=PART):
            grams, bounds = trigrams(batch.column("text"))
            names, language = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            owner = np.repeat(language, np.diff(bounds))
            for i, name in enumerate(names):
                found, times = np.unique(grams[owner == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(times)], names=["lang", "gram", "times"])

    counted = sample.where("not calibrates").select("lang", "text").mapInArrow(count, fields(sample, "lang", gram=LongType(), times=LongType()))
    # As many rows as the bounded sample has distinct trigrams.
    table = counted.groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    if not languages:
        return Model([], [], [], [], [], 0.0)
    language = np.searchsorted(np.array(languages), np.array(table.column("lang").to_pylist()))
    model = kneser_ney(languages, language, table.column("gram").to_numpy(), table.column("times").to_numpy())

    def residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=PART):
            entropy, length = model.entropies(batch.column("text"))
            own = np.searchsorted(np.array(languages), np.array(batch.column("lang").to_pylist(), object).astype(str))
            used = np.flatnonzero((length > 0) & (own < len(languages)))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(used)), pa.array(entropy[used, own[used]]), pa.array(length[used])], names=["lang", "entropy", "length"])

    seen = sample.where("calibrates").select("lang", "text").mapInArrow(residuals, fields(sample, "lang", entropy=DoubleType(), length=LongType()))
    usual = {r["lang"]: (r["mean"], r["high"]) for r in seen.groupBy("lang").agg(F.mean("entropy").alias("mean"), F.max("entropy").alias("high")).collect()}
    limits = [max(1.5 * usual[x][0], 1.2 * usual[x][1]) if x in usual else np.inf for x in languages]
    return model._replace(limits=np.array(limits))


def predict(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and accepted of every document.

    ``score`` is the winner's share of probability after 20 characters typical
    of the text. A text without letters, or NULL, is ``und`` with score 0 and
    not accepted, and neither is any text if the model knows no language. Texts of up to 40
    characters are too short to be rejected for their cross-entropy.
    """
    source = texts(docs, id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in slices(batches, size=PART):
            language, score, accepted = known.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[language], pa.string()), pa.array(score), pa.array(accepted)], names=["doc_id", "lang_pred", "score", "accepted"])

    return source.mapInArrow(rows, fields(source, "doc_id", lang_pred=StringType(), score=DoubleType(), accepted=BooleanType()))


def accepted_documents(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, that :func:`predict` accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(BooleanType())
    def accepted(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(shared.value.judge(part.column("text"))[2]) for part in slices(iter([pa.record_batch([column], names=["text"])]), size=PART)])

    return docs.where(accepted(F.col(text_column).cast("string")))
