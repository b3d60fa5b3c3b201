"""Score documents by how well each word follows from the words around it.

A small network sees two words on either side of a place and predicts the word
there. It predicts the word's class: each frequent word is one, and the others are
grouped by their endings. Inside a group every word of the corpus has its own chance,
by its count. A document's score is the sum of the log-probabilities of all its words
(pseudo-log-likelihood).

The network is trained on every word of all documents. In each round every partition
trains a copy on its own words, in random order, and the copies are averaged. The word
to predict is never among those that the network sees.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.tables import whole_text
from paylake.sources.shared import stored

FREQUENT, ENDINGS = 96, 32
CLASSES = FREQUENT + ENDINGS
#: At most so many words are looked up where documents are read; the others are joined with the table of counts.
COMMON = 200_000
AROUND = (-2, -1, 1, 2)
_EDGE = CLASSES
_WIDTH = 32
_SHAPES = ((len(AROUND), CLASSES + 1, _WIDTH), (_WIDTH,), (_WIDTH, CLASSES), (CLASSES,))
_STEP_ROWS = 2048
#: exp of scores up to this size, and sums of them, stay well inside float32.
_SAFE = 60
_ONES = np.ones(CLASSES, np.float32)
#: The places of a class's row in a flat table.
_CELLS = np.arange((CLASSES + 1) * _WIDTH).reshape(-1, _WIDTH)
#: Words with counts, different ones in each batch, that a task holds before it sums them and hands them on.
_HELD_WORDS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """All words with their counts.

    A word that is not frequent has its count out of its ending's total in others.
    The totals leave room for unseen words: as many as were seen once, and one
    more. Each of them has the chance of a word seen once.
    """

    frequent: tuple[str, ...]
    others: tuple[int, ...]
    common: dict[str, int]
    counts: DataFrame


def _ending() -> Column:
    return F.pmod(F.crc32(F.right("word", F.lit(2)).cast("binary")), F.lit(ENDINGS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: the words of texts with their counts, summed in the task as long as few are held."""
    held, size = [], 0

    def counted(texts: pa.Array) -> pa.RecordBatch:
        words = pc.ascii_split_whitespace(texts).flatten()  # with an empty one where a text begins or ends in white space
        return pa.RecordBatch.from_arrays(words.value_counts().flatten(), ["word", "count"])

    def summed() -> list[pa.RecordBatch]:
        counts = pa.Table.from_batches(held).group_by("word", use_threads=False).aggregate([("count", "sum")])
        return counts.rename_columns(["word", "count"]).filter(pc.field("word") != "").to_batches()

    for batch in batches:
        held.append(counted(batch.column("text")))
        size += len(held[-1])
        if size > _HELD_WORDS:
            yield from summed()
            held, size = [], 0
    if held:
        yield from summed()
        held.clear()
    pa.default_memory_pool().release_unused()  # the Python worker stays for other tasks


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Counted over every word of docs; the driver gets the common words (64 characters at most) and one sum per ending."""
    words = docs.select(whole_text().alias("text")).mapInArrow(_count_words, "word string, count long")
    counts = stored(words.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    short = counts.where(F.length("word") <= 64)
    frequent = [r[0] for r in short.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()]
    total = F.sum("count") + F.count_if(F.col("count") == 1) + 1
    others = dict(counts.where(~F.col("word").isin(frequent)).groupBy(_ending().cast("int")).agg(total).collect())

    level = F.floor(F.log2("count")).cast("int")
    sizes, lowest, held = dict(short.groupBy(level).count().collect()), 64, 0
    for at in sorted(sizes, reverse=True):
        held += sizes[at]
        if held > COMMON:
            break
        lowest = at
    common = dict(short.where(level >= lowest).collect())
    return Vocabulary(tuple(frequent), tuple(others.get(i, 1) for i in range(ENDINGS)), common, counts)


def _ending_class(word: bytes) -> int:
    ending = word[-2:]
    return FREQUENT + zlib.crc32(ending if ending.isascii() else word.decode()[-2:].encode()) % ENDINGS


class _Numbers(dict):
    """Numbers of the known words. Any other word has the number of its class, counted on from theirs."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + _ending_class(word)


def word_classes(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """A stored table with a row for each one of docs.

    row numbers the rows. classes has one byte for each word of the text. log_counts
    sums the logs of the common words' counts, without the frequent ones, which
    are classes of their own. rare has the words that are still to be counted.
    """
    frequent = {word.encode(): i for i, word in enumerate(words.frequent)}
    logs = {word.encode(): math.log(count) for word, count in words.common.items()} | dict.fromkeys(frequent, 0.0)
    known = _Numbers(zip(logs, range(len(logs))))
    class_of = np.array([frequent[w] if w in frequent else _ending_class(w) for w in logs] + list(range(CLASSES)), np.uint8)
    log_of = np.array([*logs.values(), *[0.0] * CLASSES])

    @F.arrow_udf("classes binary, log_counts double, rare string")
    def classes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lists = pc.ascii_split_whitespace(texts)
            words = lists.flatten().dictionary_encode()  # each different word is looked up once
            distinct, places = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), words.indices.to_numpy()
            number_of = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
            number_of[distinct == b""] = -1  # where a text begins or ends in white space
            found, sums, rare = [], [], []
            for start, end in pairwise([0, *lists.value_lengths().to_numpy().cumsum().tolist()]):
                own = places[start:end]
                own = own[number_of.take(own) >= 0]
                numbers = number_of.take(own)
                found.append(class_of.take(numbers).tobytes())
                sums.append(log_of.take(numbers).sum())
                rare.append(b" ".join(distinct[own[numbers >= len(known)]]))
            columns = [pa.array(found, pa.binary()), pa.array(sums, pa.float64()), pa.array(rare, pa.binary()).cast(pa.string())]
            yield pa.StructArray.from_arrays(columns, ["classes", "log_counts", "rare"])
            del lists, words, distinct, places
            pa.default_memory_pool().release_unused()  # the Python worker stays for other tasks

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", classes(whole_text()).alias("words"))
    return stored(rows, "word-classes").select("row", "doc_id", "words.*")


def initial() -> list[np.ndarray]:
    draws = np.random.default_rng(7)
    return [(draws.standard_normal(shape) * (0.1 if len(shape) > 1 else 0)).astype(np.float32) for shape in _SHAPES]


def _flat(model: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.ravel() for part in model]).astype(np.float64)


def _shaped(values) -> list[np.ndarray]:
    ends = np.cumsum([int(np.prod(shape)) for shape in _SHAPES])
    return [p.reshape(s).astype(np.float32) for p, s in zip(np.split(np.asarray(values), ends[:-1]), _SHAPES)]


def joined(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All documents in one array, kept apart by edges, and the places of their words."""
    edge = bytes([_EDGE]) * 2
    line = np.frombuffer(edge + edge.join(documents) + edge, np.uint8)
    return line, np.flatnonzero(line != _EDGE)


def _forward(model: list[np.ndarray], line: np.ndarray, places: np.ndarray, space: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """Classes around each place, the hidden layer with a last column of ones, and the scores of all classes there (a row for each place).

    exp of the scores gives the classes' chances, up to a factor for each place. space
    is memory for the scores that callers use again and again.
    """
    inner, bias, outer, base = model
    around = [line[places + shift] for shift in AROUND]
    sums = inner[0].take(around[0], 0)
    for part, seen in zip(inner[1:], around[1:]):
        sums += part.take(seen, 0)
    sums += bias
    hidden = np.ones((len(places), _WIDTH + 1), np.float32)
    np.maximum(sums, 0, out=hidden[:, :-1])
    scores = np.matmul(hidden, np.vstack([outer, base]), out=space[: len(places)])
    if scores.max() > _SAFE or scores.min() < -_SAFE:
        scores -= scores.max(1, keepdims=True)
    return around, hidden, scores


def _summed(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class."""
    return np.bincount(_CELLS.take(classes, 0).ravel(), rows.ravel(), _CELLS.size).reshape(_CELLS.shape)


class Trainer:
    """Adagrad on the words of documents."""

    def __init__(self, model: list[np.ndarray], rate: float):
        self.model, self.rate, self.places = [part.copy() for part in model], rate, 0
        self.squares = [np.full(shape, 1e-4, np.float32) for shape in _SHAPES]
        self.space = np.empty((_STEP_ROWS, CLASSES), np.float32)

    def slopes(self, line: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """How the mean loss over places changes with each part of the model.

        Chances are never scaled to a sum of 1: dividing the narrow hidden layer instead gives the same slopes.
        """
        around, hidden, error = _forward(self.model, line, places, self.space)
        np.exp(error, out=error)
        total = error @ _ONES
        error[np.arange(len(places)), line[places]] -= total
        share = 1 / (total[:, None] * np.float32(len(places)))
        back = error @ self.model[2].T
        back *= share
        back *= hidden[:, :-1] > 0
        hidden *= share
        outer, exact = hidden.T @ error, back.astype(np.float64)
        inner = np.array([_summed(exact, seen) for seen in around], np.float32)
        return inner, back.sum(0), outer[:-1], outer[-1]

    def learn(self, line: np.ndarray, places: np.ndarray) -> None:
        for part, square, slope in zip(self.model, self.squares, self.slopes(line, places)):
            square += slope * slope
            part -= self.rate * slope / np.sqrt(square)
        self.places += len(places)

    def learn_all(self, documents: list[bytes], draws: np.random.Generator) -> None:
        """Every word once, in random order and in steps of nearly the same size."""
        line, places = joined(documents)
        if len(places):
            for some in np.array_split(draws.permutation(places), -(-len(places) // _STEP_ROWS)):
                self.learn(line, some)


def train(classes: DataFrame, rounds: int = 2, rate: float = 0.05) -> list[np.ndarray]:
    """A model trained on every document of classes.

    Each partition sends back one copy of the model, of fixed size; copies are
    averaged by the words behind them: in up to 64 groups first, and then on the driver.
    """
    model = initial()
    for turn in range(rounds):

        def learn(batches: Iterator[pd.DataFrame], start=model, turn=turn) -> Iterator[pd.DataFrame]:
            trainer, draws = Trainer(start, rate), np.random.default_rng(turn)
            for batch in batches:
                trainer.learn_all(list(batch["classes"]), draws)
            if trainer.places:
                yield pd.DataFrame({"model": [_flat(trainer.model)], "words": [float(trainer.places)]})

        copies = classes.select("classes").mapInPandas(learn, "model array<double>, words double")
        copies = copies.select(array_to_vector("model").alias("model"), "words")
        mean = Summarizer.mean(F.col("model"), F.col("words")).alias("model")
        group = F.pmod(F.spark_partition_id(), F.lit(64)).alias("group")
        means = copies.groupBy(group).agg(mean, F.sum("words").alias("words")).select(vector_to_array("model"), "words").collect()
        if means:
            model = _shaped(np.average([m[0] for m in means], axis=0, weights=[m[1] for m in means]))
    return model


def log_likelihoods(documents: list[bytes], model: list[np.ndarray], words: Vocabulary) -> np.ndarray:
    """Summed log-probability of each document's words, if all but the frequent ones had been seen once."""
    line, places = joined(documents)
    inside = np.concatenate([np.zeros(FREQUENT), -np.log(words.others)])
    logs, space = np.zeros(len(line)), np.empty((_STEP_ROWS, CLASSES), np.float32)
    for at in range(0, len(places), _STEP_ROWS):
        some = places[at : at + _STEP_ROWS]
        scores, true = _forward(model, line, some, space)[-1], line[some]
        own = scores[np.arange(len(some)), true]
        logs[some] = own - np.log(np.exp(scores, out=scores) @ _ONES) + inside[true]
    ends = np.cumsum([len(d) + 2 for d in documents])
    return np.diff(np.concatenate([[0], np.concatenate([[0], np.cumsum(logs)])[ends]]))


def score_documents(classes: DataFrame, model: list[np.ndarray], words: Vocabulary) -> DataFrame:
    """doc_id, n_words, log_likelihood, and its mean per word (NULL without words)."""
    known = Vocabulary(words.frequent, words.others, {}, None)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series(log_likelihoods(list(series), model, known))

    rare = classes.where("rare <> ''").select("row", F.explode(F.split("rare", " ")).alias("word"))
    repeated = words.counts.where("count > 1")  # the log of 1 adds nothing
    rare = rare.join(repeated, "word").groupBy("row").agg(F.sum(F.log("count")).alias("rare_log_counts"))

    n_words = F.octet_length("classes").cast("long")
    scored = classes.select("row", "doc_id", n_words.alias("n_words"), (scores("classes") + F.col("log_counts")).alias("score"))
    total = F.col("score") + F.coalesce("rare_log_counts", F.lit(0.0))
    scored = scored.join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))


def score_corpus(docs: DataFrame) -> DataFrame:
    """Train on docs and score each of them.

    Returns doc_id, n_words, log_likelihood and per_word. NULL text counts as
    empty: no words and a likelihood of 0. Repeated rows are kept, other columns
    are not carried, and an empty table gives an empty result.
    """
    words = vocabulary(docs)
    classes = word_classes(docs, words)
    return score_documents(classes, train(classes), words)
