"""Score texts by how well each word fits between its neighbours.

A small network sees the two words on either side of a place, never the word
itself, and predicts the word that stands there: first its class, then the word
among those of the class, both from the neighbours. The sum over all places is the text's masked
pseudo-likelihood. Frequencies are counted over all documents. The network
knows the most frequent words, more of them the larger the corpus is; a rarer
word is predicted with all words of its ending, then by its own frequency among
them, which is joined from a table of all words. Every part of the corpus trains a copy of the network from the same start, over all of its
texts, and the copies are averaged by the words they saw.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.durable import durable, new_folder
from changeflow.llm.rows import append_columns, in_portions, texts_in

WORDS_AND_SPACES = re.compile(r"\w+|[^\w\s]| ").findall
#: At least so many frequent words have ids of their own; others share one of RARE ids by their ending.
FREQUENT = 3000
RARE = 256
CLASSES = 64
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
#: Places that are computed together.
BATCH = 4096
#: Words whose numbers are averaged together.
PIECE = 64
#: Multiplications of a matrix product; the linear algebra library starts threads for larger ones.
STRIP = 1 << 18
#: Different words that a task counts before it hands them on.
REMEMBERED = 300_000
#: Bytes of texts whose words are looked up together.
TOGETHER = 8_000_000


@dataclass
class Vocabulary:
    """Ids of frequent words, each id's class and its log-frequency within the class.

    `members` lists the ids class by class; those of class c start at `first[c]`.
    `spread` is the negative log-frequency of an ending, which its words share
    by their own frequencies, and zero for frequent words. `counts` has all words.
    """

    ids: dict[str, int]
    classes: np.ndarray
    within: np.ndarray
    members: np.ndarray
    first: np.ndarray
    spread: np.ndarray
    counts: DataFrame | None

    def __getstate__(self) -> dict:
        """Tasks get everything but the table of all words."""
        return self.__dict__ | {"counts": None}

    def reader(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, pa.Array]]:
        """A function that gives the ids of all words of some texts, the first place of each text and the end, and each text's rare words."""
        kind = np.min_scalar_type(len(self.classes))

        def read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
            words, index, places = words_of(texts)
            known = [self.ids.get(word) or rare_id(word) for word in texts_in(words)]
            ids = np.array(known, kind)[index]
            rare = ids <= RARE
            before = np.r_[0, np.cumsum(rare)][places]
            return ids, places, pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.take(pa.array(index[rare])))

        return read


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words, the number of the word at each place of all texts, and the first place of each text and the end.

    Only different parts between spaces are searched for words, all at once.
    One of the words is a space, which stands at no place.
    """
    cut = pc.split_pattern(texts.cast(pa.large_string()), " ")
    parts = cut.values.dictionary_encode()
    found = pa.array(WORDS_AND_SPACES(" ".join([*texts_in(parts.dictionary), ""]).lower() or " "), pa.string()).dictionary_encode()
    numbers, part = np.array(found.indices), np.array(parts.indices)
    spaces = np.flatnonzero(numbers == numbers[-1])  # one after each part
    first = np.r_[0, spaces[:-1] + 1]
    sizes = (spaces - first)[part]
    ends = np.r_[0, np.cumsum(sizes)]
    index = numbers[np.repeat(first[part] - ends[:-1], sizes) + np.arange(ends[-1])]
    return found.dictionary, index, ends[np.array(cut.offsets)]


def rare_id(word: str) -> int:
    return 1 + crc32(word[-3:].encode("utf-8", "replace")) % RARE


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all whole texts; counts are added up in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for texts in in_portions(batch.column(0), TOGETHER):
                words, index, _ = words_of(texts)
                for word, n in zip(texts_in(words), np.bincount(index, minlength=len(words)).tolist()):
                    if n:
                        total[word] = total.get(word, 0) + n
                if len(total) > REMEMBERED:
                    yield counted()
                    total.clear()
        yield counted()

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(docs: DataFrame, text: str = "text") -> Vocabulary:
    """Counts of all words, ids for the most frequent ones, and classes of words of similar frequency.

    The number of ids grows with the square root of the corpus, as the number of
    different words does; all other words are also counted with their ending.
    """
    counts = durable(count_words(docs, text))
    frequent = max(FREQUENT, isqrt(counts.agg(F.sum("n")).first()[0] or 0))
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).collect()
    endings = F.pmod(F.crc32(F.substring("word", -3, 3).cast("binary")), F.lit(RARE))
    ids = {r.word: 1 + RARE + i for i, r in enumerate(top)}
    n = np.ones(1 + RARE + len(top))
    for row in counts.groupBy(endings.alias("ending")).agg(F.sum("n").alias("n")).collect():
        n[1 + row.ending] += row.n
    for row in top:
        n[ids[row.word]] += row.n
        n[rare_id(row.word)] -= row.n
    order = np.argsort(-n, kind="stable")
    weight = np.sqrt(n[order])  # between classes of equal size and of equal frequency, which both cost more a word
    before = np.cumsum(weight) - weight
    number = max(CLASSES, isqrt(len(n)) * 2 // 3)
    classes = np.empty(len(n), np.int16)  # short numbers are sorted several times as fast
    classes[order] = np.minimum(number - 1, before / weight.sum() * number)
    spread = np.where(np.arange(len(n)) <= RARE, -np.log(n), 0)
    within = np.log(n / np.bincount(classes, n, number)[classes])
    return Vocabulary(ids, classes, within, order, np.searchsorted(classes[order], np.arange(number + 1)), spread, counts)


def within_range(logits: np.ndarray) -> np.ndarray:
    """The logits, less each column's largest (in place) where exponentials could leave the range of numbers."""
    if logits.max() > 60 or logits.min() < -60:
        logits -= logits.max(axis=0)
    return logits


class Network:
    """Word vectors for each offset, summed, squashed, and turned into probabilities of classes and of the words within each.

    `vectors` has a row for each offset and id, `class_out` one for each class
    and `word_out` one for each id, in the order of the vocabulary's `members`.
    The last column of the latter two is a bias, which starts as the word's
    frequency in its class.
    """

    def __init__(self, vocabulary: Vocabulary):
        rng = np.random.default_rng(11)
        ids, classes = len(vocabulary.classes), len(vocabulary.first) - 1
        self.vectors = rng.normal(0, 0.1, (len(OFFSETS), ids, WIDTH)).astype(np.float32)
        self.class_out = np.c_[rng.normal(0, 0.1, (classes, WIDTH)), np.zeros(classes)].astype(np.float32)
        self.word_out = np.c_[np.zeros((ids, WIDTH)), vocabulary.within[vocabulary.members]].astype(np.float32)
        self.classes, self.first = vocabulary.classes, vocabulary.first
        self.place = np.argsort(vocabulary.members)
        self.ones = np.ones(max(ids, classes), np.float32)  # a product with them adds up columns

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """All numbers of each of the words, side by side."""
        return np.concatenate([*self.vectors[:, ids], self.word_out[self.place[ids]]], axis=1)

    def set_rows(self, ids: np.ndarray, rows: np.ndarray) -> None:
        *vectors, out = np.split(rows, WIDTH * np.arange(1, len(OFFSETS) + 1), axis=1)
        self.vectors[:, ids] = vectors
        self.word_out[self.place[ids]] = out

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """One column for each place, with a one at its end for the bias."""
        out = np.ones((WIDTH + 1, around.shape[1]), np.float32)
        np.tanh(sum(v.take(ids, axis=0) for v, ids in zip(self.vectors, around)).T, out=out[:WIDTH])
        return out

    def choices(self, words: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """The choice of each word's class, then of the word in each class of several words; `words` are sorted by class.

        For each choice: its rows, what was chosen in each, and the weights (a
        view that learning changes). Rows come in strips so short that their
        products are computed in the task's own thread.
        """
        classes = self.classes.take(words).astype(np.intp)
        place = self.place.take(words)
        ends = np.searchsorted(classes, np.arange(len(self.first)))
        spans = [(0, len(words), classes, self.class_out)]
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.first) > 1)):
            spans.append((ends[c], ends[c + 1], place - self.first[c], self.word_out[self.first[c] : self.first[c + 1]]))
        for begin, end, chosen, weights in spans:
            strip = max(1, STRIP // weights.size)
            for a in range(begin, end, strip):
                rows = slice(a, min(end, a + strip))
                yield rows, chosen[rows], weights

    def score(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The log-probability of each word between its neighbours."""
        order = np.argsort(self.classes.take(words), kind="stable")
        hidden, chance = self.hidden(around[:, order]), np.zeros(len(words))
        places = np.arange(len(words))
        for rows, chosen, weights in self.choices(words[order]):
            logits = within_range(weights @ hidden[:, rows])
            own = logits.ravel().take(chosen * len(chosen) + places[: len(chosen)])
            chance[order[rows]] += own - np.log(self.ones[: len(logits)] @ np.exp(logits, out=logits))
        return chance

    def learn(self, around: np.ndarray, words: np.ndarray, rate: float) -> None:
        order = np.argsort(self.classes.take(words), kind="stable")
        around = around[:, order]
        hidden = self.hidden(around)
        back, places = np.zeros_like(hidden), np.arange(len(words))
        for rows, chosen, weights in self.choices(words[order]):
            near, count = hidden[:, rows], len(chosen)
            wrong = within_range(weights @ near)
            total = self.ones[: len(wrong)] @ np.exp(wrong, out=wrong)
            wrong.ravel()[chosen * count + places[:count]] -= total
            share = 1 / total  # applied to the narrow side of both products
            back[:, rows] += (weights.T @ wrong) * share
            weights -= wrong @ (near * (rate / count * share)).T
        back = np.ascontiguousarray((back * (1 - hidden * hidden))[:WIDTH].T)
        for vectors, ids in zip(self.vectors, around):
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            count = np.diff(np.r_[first, len(ids)])[:, None]
            vectors[ids[first]] -= rate * np.add.reduceat(back.take(order, axis=0), first) / (count + 20)


def neighbours(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ids at each offset from every place; zero beyond the ends of its text. Texts start and end at `places`."""
    around = np.zeros((len(OFFSETS), len(ids)), ids.dtype)
    for row, offset in zip(around, OFFSETS):
        if offset < 0:
            row[-offset:] = ids[:offset]
        else:
            row[:-offset] = ids[offset:]
        for step in range(abs(offset)):  # these places have their neighbour in another text
            edge = places[:-1] + step if offset < 0 else places[1:] - 1 - step
            row[edge[(edge >= 0) & (edge < len(ids))]] = 0
    return around


def train_network(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", rate: float = 0.3) -> Network:
    """One pass over all texts in every partition, then the average of all copies.

    A task hands on the numbers of only those words that it saw. Each word's
    numbers are averaged over these tasks, weighted by how often they saw it.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, network = vocabulary.reader(), Network(vocabulary)
        seen = np.zeros(len(vocabulary.classes), np.int64)
        for batch in batches:
            for texts in in_portions(batch.column(0), TOGETHER):
                words, places, _ = read(texts)
                around, begin = neighbours(words, places), 0
                while begin < len(words):  # whole texts together, at least some 16 batches of places
                    end = places[min(np.searchsorted(places, begin + 16 * BATCH), len(places) - 1)]
                    for a in range(begin, end, BATCH):
                        b = min(a + BATCH, end)
                        network.learn(around[:, a:b], words[a:b], rate)
                    begin = end
                seen += np.bincount(words, minlength=len(seen))
        if seen.any():
            yield from packed(-1, np.zeros(1, np.int64), seen.sum(keepdims=True), network.class_out.reshape(1, -1))
            ids = np.flatnonzero(seen)
            rows = network.rows_of(ids)
            for begin, end in pairwise([*np.flatnonzero(np.diff(ids // PIECE, prepend=-1)), len(ids)]):
                yield from packed(int(ids[begin]) // PIECE, ids[begin:end], seen[ids[begin:end]], rows[begin:end])

    def packed(piece: int, ids: np.ndarray, seen: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = [[piece], [ids.astype("<i8").tobytes()], [seen.astype("<i8").tobytes()], [rows.astype("<f4").tobytes()]]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["piece", "ids", "seen", "rows"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, *columns in zip(*(batch.column(k).to_pylist() for k in range(4))):
                ids, seen, rows = (np.frombuffer(c, kind) for c, kind in zip(columns, ("<i8", "<i8", "<f4")))
                rows = rows.reshape(len(ids), -1)
                if piece not in sums:
                    sums[piece] = np.zeros(PIECE, np.int64), np.zeros((PIECE if piece >= 0 else 1, rows.shape[1]))
                total, weighted = sums[piece]
                total[ids % PIECE] += seen
                weighted[ids % PIECE] += rows * seen[:, None]
        for piece, (total, weighted) in sums.items():
            found = np.flatnonzero(total)
            yield from packed(piece, max(piece, 0) * PIECE + found, total[found], weighted[found] / total[found, None])

    schema = "piece bigint, ids binary, seen binary, rows binary"
    copies = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(train, schema)
    network = Network(vocabulary)
    for row in copies.repartition("piece").mapInArrow(average, schema).collect():  # one network
        rows = np.frombuffer(row.rows, "<f4")
        if row.piece < 0:
            network.class_out = rows.reshape(network.class_out.shape).copy()
        else:
            ids = np.frombuffer(row.ids, "<i8")
            network.set_rows(ids, rows.reshape(len(ids), -1))
    return network


def add_pseudo_likelihood(df: DataFrame, vocabulary: Vocabulary, network: Network, text: str = "text") -> DataFrame:
    """Append `n_tokens bigint`, `log_likelihood double` (the sum over all places) and `per_token double`.

    Null, empty and blank texts have no tokens, a sum of zero and a null mean.
    The rows are stored once, so that the frequencies of rare words can be joined to them.
    """

    def start():
        read = vocabulary.reader()

        def scored(texts: pa.Array) -> list[pa.Array]:
            ids, places, rare = read(texts)
            around, chance = neighbours(ids, places), vocabulary.spread[ids]
            for a in range(0, len(ids), 4 * BATCH):
                b = a + 4 * BATCH
                chance[a:b] += network.score(around[:, a:b], ids[a:b])
            sizes = np.diff(places)
            sums = np.bincount(np.repeat(np.arange(len(texts)), sizes), chance, len(texts))
            return [pa.array(sizes), pa.array(sums.astype(float)), pa.nulls(len(texts), pa.float64()), rare]

        def work(column: pa.Array) -> list[pa.Array]:
            return [pa.concat_arrays(parts) for parts in zip(*map(scored, in_portions(column, TOGETHER)))]

        return work

    path = new_folder(df.sparkSession, "likelihoods")
    fields = "n_tokens bigint, log_likelihood double, per_token double, __rare array<string>"
    append_columns(df, text, fields, start).withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    scored = df.sparkSession.read.parquet(path)
    repeated = vocabulary.counts.where("n > 1")  # the logarithm of one adds nothing, nor do words that were never counted
    own = scored.select("__row", F.explode("__rare").alias("word")).join(repeated, "word").groupBy("__row").agg(F.sum(F.ln("n")).alias("__own"))
    total = F.col("log_likelihood") + F.coalesce("__own", F.lit(0.0))
    whole = scored.drop("__rare").join(own, "__row", "left").withColumn("log_likelihood", total)
    return whole.withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))).drop("__row", "__own")
