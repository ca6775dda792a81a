"""Score texts with a log-bilinear language model.

The model predicts each word's class from the three words before it: their
vectors, each weighed by its position, add up to a prediction, and the
classes' probabilities follow from its products with all class vectors. The
most frequent words are classes of their own. The other frequent ones share
classes with words about as frequent, of the same ending where possible, and are
predicted within them from the same context. Classes grow with the square
root of their words' rank, so that a token is compared with a few hundred
vectors, however many words there are. All other words are one class, told apart by
their endings and, below them, their smoothed share of the corpus. So every word,
known or not, has a probability, and those of all words add up to one.

Word counts come from the whole training corpus through Spark. The vectors
are trained by noise-contrastive estimation in every task on the texts it
reads, and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, ShortType

from ledgerline.llm.documents import fields
from ledgerline.llm.words import FOLDED_VALUES, U64, mix, slices, utf8, words

OWN = 64
GROUPS = 224
ENDINGS = 94
# The class of the rare words follows the groups, then that of the end of a text.
RARE = OWN + GROUPS
END = RARE + 1
CLASSES = END + 1
CONTEXT = 3
SIZE = 24
NOISE = 32
# In training so many tokens of a class are compared with each other.
RIVALS = 8
# The vectors are summed up in so many parts.
PARTS = 64
FREQUENT = 1 << 17
# Leading bits of a hash by which frequent words are found.
BITS = 18


class Known(NamedTuple):
    """The most frequent words, sorted by hash, with their counts and classes; and each class's smoothed and real count.

    A class without words has a smoothed count of 0. ``ending_totals`` are the
    smoothed counts of the rare words by ending.
    """

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    class_counts: np.ndarray
    ending_totals: np.ndarray = np.ones(ENDINGS)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each word and of the end (hash 0, ending ``ENDINGS``) after each text, and the bounds by text."""
    data, bounds = utf8(column)
    found = words(data, bounds)
    last = FOLDED_VALUES[data[found.ends - 1]]
    second = np.where(found.ends - found.starts > 1, FOLDED_VALUES[data[found.ends - 2]], U64(0))
    ending = (mix(last + (second << U64(1))) % U64(ENDINGS)).astype(np.int64)
    ends = found.bounds + np.arange(len(found.bounds))
    at = np.arange(len(found.hashes)) + np.repeat(np.arange(len(bounds) - 1), np.diff(found.bounds))
    hashes, endings = np.zeros(ends[-1], U64), np.full(ends[-1], ENDINGS)
    hashes[at], endings[at] = found.hashes, ending
    return hashes.view(np.int64), endings, ends


def word_counts(source: DataFrame) -> DataFrame:
    """word (its hash, 0 for the end), ending and count over all texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            hashes, endings, _ = tokens(batch.column("text"))
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings[first].astype(np.int16)), pa.array(times)], names=["word", "ending", "times"])

    counted = source.select("text").mapInArrow(rows, fields(source, word=LongType(), ending=ShortType(), times=LongType()))
    return counted.groupBy("word", "ending").agg(F.sum("times").alias("times"))


def known_words(counts: DataFrame) -> Known:
    """The most frequent words, ``FREQUENT`` at most, and the totals per class, all of bounded size."""
    # Numbers of words by size of their count, in steps of an eighth of a power of two.
    step = F.floor(F.log2("times") * 8)
    sizes = counts.where("word <> 0").groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("times").alias("least")).collect()
    least, taken = None, 0
    for row in sorted(sizes, key=lambda r: -r["step"]):
        taken += row["words"]
        if taken > FREQUENT:
            break
        least = row["least"]
    frequent = counts.where(F.col("word") != 0).where(F.col("times") >= least if least else F.lit(False)).toArrow()
    hashes, times, endings = (frequent.column(c).to_numpy() for c in ("word", "times", "ending"))
    rank = np.lexsort((hashes, -times))
    classes = np.empty(len(rank), np.int64)
    classes[rank] = word_classes(endings[rank])
    # Each ending has one more share, for all words that training never saw.
    seen, kinds = np.zeros(ENDINGS + 1), np.ones(ENDINGS + 1)
    for row in counts.groupBy("ending").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("words")).collect():
        seen[row["ending"]] = row["times"]
        kinds[row["ending"]] += row["words"]
    seen -= np.bincount(endings, times, ENDINGS + 1)
    kinds -= np.bincount(endings, minlength=ENDINGS + 1)
    class_counts, totals = np.bincount(classes, times, CLASSES), np.bincount(classes, times + 1, CLASSES)
    class_counts[RARE:] = seen[:-1].sum() + ENDINGS, seen[-1]
    totals[RARE:] = (seen + kinds)[:-1].sum(), seen[-1] + 1
    order = np.argsort(hashes)
    return Known(hashes[order], times[order], classes[order], totals, class_counts, (seen + kinds)[:-1])


def word_classes(endings: np.ndarray) -> np.ndarray:
    """The classes of the frequent words, whose endings are given from the most frequent one on."""
    count = len(endings)
    classes = np.arange(count)
    if count > OWN:
        reach = (np.sqrt(classes[OWN:]) - np.sqrt(OWN)) / (np.sqrt(count) - np.sqrt(OWN))
        groups = OWN + (reach * GROUPS).astype(np.int64)
        # Eight neighbouring groups exchange their words so that equal endings meet.
        classes[OWN + np.lexsort((endings[OWN:], groups // 8))] = groups
    return classes


class Members(NamedTuple):
    """The members of all classes, class by class: the frequent words, the rare words' endings, the end of a text; and its start.

    Those of class i begin at ``first[i]``. ``classes``, ``counts`` (0 for
    endings) and ``shares`` (of the class) are theirs. ``places`` has the
    member of each frequent word, and ``starts`` where the words with the same leading bits of
    their hash begin.
    """

    first: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, known: Known) -> Members:
        order, count = np.argsort(known.classes, kind="stable"), len(known.hashes)
        classes = np.concatenate((known.classes[order], np.full(ENDINGS, RARE), [END, END])).astype(np.int64)
        counts = np.concatenate((known.counts[order], np.zeros(ENDINGS + 2, np.int64)))
        weights = np.concatenate((known.counts[order] + 1.0, known.ending_totals, [1, 1]))
        shares = weights / np.bincount(classes, weights, CLASSES)[classes]
        shares[-2:] = 1
        places = np.empty(count, np.int64)
        places[order] = np.arange(count)
        by_bits = np.argsort(known.hashes.astype(np.int64).view(U64))
        hashes = known.hashes[by_bits].astype(np.int64)
        starts = np.searchsorted(hashes.view(U64) >> U64(64 - BITS), np.arange((1 << BITS) + 1, dtype=U64)).astype(np.int32)
        return cls(np.searchsorted(classes[:-1], np.arange(CLASSES + 1)), classes, counts, shares, np.append(hashes, 0), np.append(places[by_bits], 0), starts)

    def find(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The member that each token is."""
        out = endings + (len(self.places) - 1)
        bits = (hashes.view(U64) >> U64(64 - BITS)).astype(np.int64)
        at, left = self.starts.take(bits), None
        last = self.starts.take(bits + 1)
        while len(at):
            same = (self.hashes.take(at) == hashes) & (at < last)
            found = np.flatnonzero(same)
            out[found if left is None else left[found]] = self.places.take(at[found])
            more = np.flatnonzero(~same & (at + 1 < last))
            left = more if left is None else left[more]
            at, last, hashes = at[more] + 1, last[more], hashes[more]
        return out

    def line_up(self, found: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members of all texts in a row, each text after ``CONTEXT`` starts; and the place of each token.

        More starts at the end make the tokens a multiple of ``RIVALS``.
        """
        at = np.arange(len(found)) + CONTEXT * np.repeat(np.arange(1, len(ends)), np.diff(ends))
        size = len(found) + CONTEXT * (len(ends) - 1)
        row = np.full(size + (CONTEXT - size) % RIVALS, len(self.classes) - 1)
        row[at] = found
        return row, at


class Vectors(NamedTuple):
    """Members' vectors as context, their weight by position, class vectors and biases, and members' vectors and biases within their class."""

    context: np.ndarray
    position: np.ndarray
    classes: np.ndarray
    bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def start(cls, known: Known) -> Vectors:
        """Small class vectors only, so that each class has its share of the corpus, and each member that of its class."""
        share = np.where(known.class_totals > 0, known.class_counts + 1, 0)
        bias = np.log(np.maximum(share / share.sum(), 1e-30))
        drawn = np.random.default_rng(1).normal(0, 0.3, (CLASSES, SIZE))
        shares = Members.of(known).shares
        none = np.zeros((len(shares), SIZE))
        return cls(*(x.astype(np.float32) for x in (none, np.ones((CONTEXT, SIZE)), drawn, bias, none, np.log(shares))))


def predictions(model: Vectors, vectors: np.ndarray) -> np.ndarray:
    """What each ``CONTEXT`` neighbouring vectors predict, as a vector; the last ones predict nothing that is asked for."""
    out = vectors[:-CONTEXT] * model.position[CONTEXT - 1]
    for i in range(CONTEXT - 1):
        out += vectors[CONTEXT - 1 - i : -1 - i] * model.position[i]
    return out


def adjust(weights: np.ndarray, past: np.ndarray, rows: np.ndarray, step: np.ndarray, rate: float) -> None:
    """Add the steps to these rows, scaled by the rows' past ones; rows with few steps move little."""
    total = past.take(rows, 0)
    total += step * step
    past[rows] = total
    total += 1
    step *= rate
    step /= np.sqrt(total, out=total)
    weights[rows] = weights.take(rows, 0) + step


def summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each run of rows; a run begins at each row in ``first``."""
    rest = np.ones(len(values), bool)
    rest[first] = False
    runs, rest = np.cumsum(~rest) - 1, np.flatnonzero(rest)
    out, width = values.take(first, 0), values.shape[1]
    # Most runs are one row, so adding the others to them is quicker than reducing all.
    np.add.at(out.ravel(), (runs.take(rest)[:, None] * width + np.arange(width)).ravel(), values.take(rest, 0).ravel())
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function; changes ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def train(model: Vectors, squares: Vectors, members: Members, row: np.ndarray, noise: np.ndarray, random: np.random.Generator, rate: float, batch: int = 4096) -> None:
    """One pass of noise-contrastive estimation over texts in a row; changes the model in place.

    For each token the model learns to tell the true class from ``NOISE``
    classes that are drawn by their share of the corpus, and the true word
    from those of other tokens with the same class. Steps are scaled by
    each number's past gradients, whose ``squares`` are summed up.
    """
    expected = np.log(np.maximum(NOISE * noise, 1e-30)).astype(np.float32)
    usual = np.log(members.shares).astype(np.float32)
    fewer = np.log(np.maximum(np.arange(RIVALS), 1)).astype(np.float32)
    itself = np.arange(RIVALS)
    classes = members.classes.copy()
    classes[-1] = CLASSES
    draws = random.choice(len(noise), (len(row) // batch + 1, NOISE), p=noise)
    for drawn, at in zip(draws, range(CONTEXT, len(row), batch)):
        near = row[at - CONTEXT : at + batch]
        count = len(near) - CONTEXT
        vectors = model.context.take(near, 0)
        # Tokens of a class become neighbours; starts of texts come last and aren't predicted.
        keys = np.sort((classes.take(near[CONTEXT:]) << 16) | np.arange(count))
        order, true = keys & 0xFFFF, keys >> 16
        real = np.searchsorted(true, CLASSES)
        true[real:] = END
        given = predictions(model, vectors).take(order, 0)
        right_vectors, other = model.classes.take(true, 0), model.classes[drawn]
        offset = expected - model.bias
        up = sigmoid(offset.take(true) - np.einsum("ij,ij->i", given, right_vectors))
        down = given @ -other.T
        down += offset[drawn]
        # One less the chance that a drawn class isn't taken for the true one.
        down = sigmoid(down)
        down -= 1
        up[real:], down[real:] = 0, 0
        right_vectors *= up[:, None]
        change = down @ other
        change += right_vectors
        steps, pulls = np.zeros_like(model.classes), np.bincount(true, up, CLASSES).astype(np.float32)
        first = np.flatnonzero(np.diff(true, prepend=-1))
        steps[true[first]] = np.add.reduceat(up[:, None] * given, first)
        np.add.at(steps, drawn, (given.T @ down).T)
        np.add.at(pulls, drawn, np.ones(count, np.float32) @ down)

        found = near[CONTEXT:].take(order)
        low, high = np.searchsorted(true, (OWN, END))
        low, high = low - low % RIVALS, high + -high % RIVALS
        step, pull = np.zeros((count, SIZE), np.float32), np.zeros(count, np.float32)
        if low < high:
            group, inner = true[low:high].reshape(-1, RIVALS), found[low:high]
            rivals = (group[:, :, None] == group[:, None]) & ((group >= OWN) & (group < END))[:, None]
            rivals[:, itself, itself] = False
            others = rivals.sum(2)
            outputs, context = (x.reshape(-1, RIVALS, SIZE) for x in (model.members.take(inner, 0), given[low:high]))
            fit = context @ outputs.transpose(0, 2, 1)
            fit += (model.member_bias.take(inner) - usual.take(inner)).reshape(-1, 1, RIVALS)
            fit -= fewer[others][:, :, None]
            fit = sigmoid(fit)
            own = (1 - fit[:, itself, itself]) * (others > 0)
            fit *= rivals
            np.negative(fit, out=fit)
            fit[:, itself, itself] = own
            change[low:high] += (fit @ outputs).reshape(-1, SIZE)
            step[order[low:high]] = (fit.transpose(0, 2, 1) @ context).reshape(-1, SIZE)
            pull[order[low:high]] = fit.sum(1).ravel()

        ahead = np.zeros((count + CONTEXT, SIZE), np.float32)
        ahead[order] = change
        weighing = np.stack([np.einsum("ij,ij->j", vectors[CONTEXT - 1 - i : -1 - i], ahead[:count]) for i in range(CONTEXT)])
        back = sum(ahead[i + 1 : i + 1 + count] * model.position[i] for i in range(CONTEXT))
        keys = np.sort((near[CONTEXT:] << 16) | np.arange(count))
        order, found = keys & 0xFFFF, keys >> 16
        first = np.flatnonzero(np.diff(found, prepend=-1))
        words = found[first]
        adjust(model.context, squares.context, words, summed(back.take(order, 0), first), rate)
        several = slice(*np.searchsorted(words, members.first[[OWN, END]]))
        if several.start < several.stop:
            low, high = first[several.start], np.append(first, count)[several.stop]
            first, order = first[several] - low, order[low:high]
            adjust(model.members, squares.members, words[several], summed(step.take(order, 0), first), rate)
            adjust(model.member_bias, squares.member_bias, words[several], np.add.reduceat(pull.take(order), first), rate)
        for weights, past, change in zip(model[1:4], squares[1:4], (weighing, steps, pulls)):
            past += change * change
            weights += rate * change / np.sqrt(past + 1)


def learn(source: DataFrame, known: Known, rate: float = 0.1) -> Vectors:
    """Train on all texts, one model per task, and average by the number of tokens."""
    start = source.sparkSession.sparkContext.broadcast(known)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = start.value
        members, model = Members.of(known), Vectors.start(known)
        squares = Vectors(*map(np.zeros_like, model))
        noise = np.where(known.class_totals > 0, known.class_counts + 1, 0)
        random, seen = np.random.default_rng(2), 0
        for batch in slices(batches, size=4 << 20):
            hashes, endings, ends = tokens(batch.column("text"))
            row, _ = members.line_up(members.find(hashes, endings), ends)
            train(model, squares, members, row, noise / noise.sum(), random, rate)
            seen += len(hashes)
        if seen:
            weights = np.concatenate([x.ravel() for x in model])
            for i, part in enumerate(np.array_split(weights, PARTS)):
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([seen]), pa.array([part.tobytes()])], names=["part", "seen", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for part, seen, weights in zip(*(batch.column(c) for c in ("part", "seen", "weights"))):
                before, total = totals.get(part.as_py(), (0, 0.0))
                totals[part.as_py()] = before + seen.as_py(), total + np.frombuffer(weights.as_buffer(), np.float32) * float(seen.as_py())
        for part, (seen, total) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([seen]), pa.array([(total / seen).astype(np.float32).tobytes()])], names=["part", "seen", "weights"])

    schema = fields(source, part=LongType(), seen=LongType(), weights=BinaryType())
    trained = source.select("text").mapInArrow(rows, schema)
    # One averaged model comes to the driver, about 26 MB with the most words.
    parts = trained.repartition(16, "part").mapInArrow(add, schema).collect()
    model = Vectors.start(known)
    if not parts:
        return model
    weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(parts, key=lambda r: r["part"])])
    cuts = np.split(weights, np.cumsum([x.size for x in model])[:-1])
    return Vectors(*(x.reshape(y.shape) for x, y in zip(cuts, model)))


def log_shares(given: np.ndarray, vectors: np.ndarray, bias: np.ndarray, picked: np.ndarray, batch: int = 512) -> np.ndarray:
    """The natural logarithm of each picked row's probability among all rows of ``vectors``; ``given`` ends with a column of ones."""
    out, ones = np.empty(len(given), np.float32), np.ones(len(vectors), np.float32)
    # Powers of two are quicker than those of e.
    table = np.vstack((vectors.T, bias)) * np.float32(np.log2(np.e))
    for at in range(0, len(given), batch):
        part = given[at : at + batch]
        scores = part @ table
        true = scores.ravel().take(np.arange(len(part)) * len(vectors) + picked[at : at + batch])
        total = np.exp2(scores, out=scores) @ ones
        if not 1e-30 < total.min() <= total.max() < 1e30:
            scores = part @ table
            top = scores.max(1)
            total = np.exp2(scores - top[:, None]) @ ones
            true -= top
        out[at : at + batch] = true - np.log2(total)
    return out * np.float32(np.log(2))


def log_probabilities(model: Vectors, classes: np.ndarray, before: np.ndarray, given: np.ndarray | None = None) -> np.ndarray:
    """The natural logarithm of each token's class probability, normalised over all classes; ``given`` has the predictions, if known."""
    if given is None:
        given = np.insert((model.context[before] * model.position[:, None]).sum(0), SIZE, 1, axis=1)
    return log_shares(given, model.classes, model.bias, classes)


def token_scores(model: Vectors, members: Members, row: np.ndarray) -> np.ndarray:
    """The natural logarithm of each member's probability after those before it in the row."""
    found, given = row[CONTEXT:], np.ones((len(row) - CONTEXT, SIZE + 1), np.float32)
    for at in range(0, len(found), 4096):
        given[at : at + 4096, :SIZE] = predictions(model, model.context.take(row[at : at + 4096 + CONTEXT], 0))
    keys = np.sort((found << 32) | np.arange(len(found)))
    order, found = keys & 0xFFFFFFFF, keys >> 32
    given = given.take(order, 0)
    scores = log_probabilities(model, members.classes.take(found), row, given)
    bounds = np.searchsorted(found, members.first)
    for i in range(OWN, END):
        first, last = members.first[i : i + 2]
        if last - first > 1 and bounds[i] < bounds[i + 1]:
            used = slice(bounds[i], bounds[i + 1])
            scores[used] += log_shares(given[used], model.members[first:last], model.member_bias[first:last], found[used] - first)
    out = np.zeros(len(row), np.float32)
    out[CONTEXT + order] = scores
    return out


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts where ``training`` holds.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those
    seen in training), train_tokens, base_score (log10 probability by smoothed
    word frequencies alone) and score (the model's). NULL texts count as
    empty: just the end. Rows with NULL or repeated ids are scored one by one.
    Without any training text all words share one unknown weight.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), (~F.coalesce(training, F.lit(False))).alias("held_out"))
    trained = source.where("not held_out").select("text")
    counts = word_counts(trained).checkpoint()
    known = known_words(counts)
    totals = counts.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    ends = counts.where("word = 0").agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    shared = docs.sparkSession.sparkContext.broadcast((known, learn(trained, known)))
    kinds = dict(n_tokens=LongType(), seen=LongType(), frequency=DoubleType(), model=DoubleType(), others=ArrayType(LongType()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        members = Members.of(known)
        counts = members.counts.copy()
        counts[members.classes == END] = ends
        weights = np.log10(counts + 1.0)
        # Among the rare words of its ending a word weighs its count and one.
        less = np.zeros(len(counts))
        less[members.classes == RARE] = np.log10(known.ending_totals)
        for batch in slices(batches, size=4 << 20):
            hashes, endings, bounds = tokens(batch.column("text"))
            member = members.find(hashes, endings)
            row, at = members.line_up(member, bounds)
            times, found = counts[member], weights[member]
            likely = token_scores(model, members, row)[at] / np.log(10) - less[member]
            sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
            other = (times == 0) & (endings != ENDINGS)
            cuts = np.concatenate(([0], np.cumsum(other)))[bounds].astype(np.int32)
            columns = [np.diff(bounds), sums(times > 0), sums(found), sums(likely)]
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[other]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *map(pa.array, columns), lists], names=["doc_id", "held_out", *kinds])

    scored = source.mapInArrow(rows, fields(source, "doc_id", "held_out", **kinds)).select(F.monotonically_increasing_id().alias("row"), "*").checkpoint()
    # The counts of less frequent words are joined; words that training never saw weigh one, whose logarithm is 0.
    joined = scored.select("row", F.explode("others").alias("word")).join(counts.select("word", "times"), "word")
    rest = joined.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("times") + 1)).alias("weight"))
    weight = F.coalesce("weight", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("frequency") + weight - F.col("n_tokens") * float(np.log10(totals["tokens"] + totals["words"] + 1))).alias("base_score"),
        (F.col("model") + weight).alias("score"),
    )
