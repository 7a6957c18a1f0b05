"""Token ids in compressed files that many tasks can read at once.

Ids are coded with a range asymmetric numeral system: one table of
frequencies, counted over all documents, serves all blocks. Each block is
coded alone, by many interleaved coders that numpy moves in step. Checkpoints
inside a block let a reader start there, and a checksum guards each block.

Layout of a block, little-endian: `RANS`, then as unsigned 32-bit integers the
number of ids, coders, checkpoints and documents and the crc32 of all ids;
documents' sizes (32-bit); for each checkpoint the first word after it (32-bit)
and the coders' states (64-bit); then the coded words (32-bit).
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from changeflow.llm.durable import new_folder
from changeflow.llm.rows import append_columns, texts_in, texts_of

PRECISION = 20
LOWEST = np.uint64(1 << 31)
#: Ids of a block; one document may exceed it.
BLOCK_IDS = 1 << 19
MOST_CODERS = 2048
#: Steps between checkpoints; a step codes one id with every coder.
CHECKPOINT_STEPS = 128
HEADER = struct.Struct("<4s5I")
#: White space as Unicode defines it. The split pattern never joins a word to what stands after it.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+").findall
#: A space that does not stand right before a word; texts without one can be cut at each space.
LOOSE_SPACE = re.compile(f" (?:[{SPACES}]|\\Z)").search
#: Lines without other white space than a space at the start; each line break is an id of its own.
LINES = re.compile(f" ?[^{SPACES}]+(?:\n[^{SPACES}]+)+").fullmatch
LATIN = " ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
LATIN_WORDS = re.compile(LATIN).findall
#: A word and what stands after it, which the split pattern parts.
WORD_FIRST = re.compile(f"({LATIN})([!-@[-`{{-~].*)?", re.DOTALL).fullmatch
#: Byte-level vocabularies write bytes that are no visible Latin-1 characters as characters from 256 on.
HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
VISIBLE = np.arange(256, dtype="<u4")
VISIBLE[HIDDEN_BYTES] = np.arange(256, 256 + len(HIDDEN_BYTES))
REMEMBERED = 400_000
#: Characters of texts whose words are looked up together.
TOGETHER = 4_000_000


class WordEncoder:
    """Encodes whole texts as the library does, but each word only once while it is remembered."""

    def __init__(self, tokenizer: Tokenizer, width: str):
        self.tokenizer, self.width = tokenizer, width
        self.merges = Tokenizer(tokenizer.model)  # the same vocabulary for words that are parted already
        self.merges.pre_tokenizer = Split(chr(VISIBLE[ord("\n")]), "isolated")
        self.known: dict[str, bytes] = {}
        self.line_break = self.ids("\n")

    def learn(self, words: list[str]) -> None:
        """Encode words of Latin letters, with or without a space before them, all at once."""
        shown = VISIBLE[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-32-le")
        (found,) = self.merges.encode_batch_fast([shown], add_special_tokens=False)
        ids = np.array(found.ids, self.width)
        data, breaks = ids.tobytes(), np.flatnonzero(ids == np.frombuffer(self.line_break, self.width))
        starts, stops = (ids.itemsize * np.r_[0, breaks + 1]).tolist(), (ids.itemsize * np.r_[breaks, len(ids)]).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, starts, stops))))

    def ids(self, unit: str) -> bytes:
        """The ids of a part of a text that the split pattern never joins to what stands around it."""
        found = self.known.get(unit)
        if found is None:
            if "\n" in unit and LINES(unit):
                found = self.line_break.join(map(self.ids, unit.split("\n")))
            elif (parts := WORD_FIRST(unit)) and parts[2]:
                found = self.ids(parts[1]) + self.ids(parts[2])
            else:
                found = np.array(self.tokenizer.encode(unit, add_special_tokens=False).ids, self.width).tobytes()
            if len(unit) < 64:
                self.known[unit] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Only different words are looked up; Arrow finds them and puts their ids in a row."""
        if any(map(LOOSE_SPACE, texts)):
            return [b"".join(map(self.ids, UNITS(text))) if LOOSE_SPACE(text) else self.encode([text])[0] for text in texts]
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        stops = np.array(cut.offsets)
        words = cut.values.dictionary_encode()
        starts = cut.values.take(pa.array(stops[:-1]))  # these have no space before them
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), words.dictionary, pa.scalar(" ", pa.large_string()))
        units = texts_in(pa.concat_arrays([spaced, starts]))
        if len(self.known) > REMEMBERED:  # common words are in use now too
            self.known = {unit: self.known[unit] for unit in units if unit in self.known}
        found = list(map(self.known.get, units))
        missing = [place for place, ids in enumerate(found) if ids is None]
        if new := set(LATIN_WORDS("\n".join(map(units.__getitem__, missing)))).difference(self.known):
            self.learn(list(new))
        for place in missing:
            found[place] = self.known.get(units[place]) or self.ids(units[place])
        index = np.array(words.indices)
        index[stops[:-1]] = np.arange(len(units) - len(starts), len(units))
        row = pa.array(found, pa.large_binary()).take(pa.array(index))
        places = np.frombuffer(row.buffers()[1], np.int64)[stops].tolist()
        data = memoryview(row.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(places, places[1:])]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_file: str, width: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps the words it knows for the worker's next tasks."""
    return WordEncoder(Tokenizer.from_file(tokenizer_file), width)


def encode_ids(df: DataFrame, tokenizer_file: str, end_id: int, text: str = "text", width: str = "<u4") -> DataFrame:
    """Append `ids binary`: the ids of each whole text and `end_id`, as little-endian unsigned integers.

    `width` is `<u4`, or `<u2` for vocabularies of up to 65,536 ids. The file
    must hold a byte-level vocabulary with the split pattern that such files
    use by default, and no added token may hold white space or end in
    punctuation. Null counts as empty and has the end id alone.
    """

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_of(tokenizer_file, width)
        end = np.array([end_id], width).tobytes()

        def work(column: pa.Array) -> list[pa.Array]:
            packed, waiting, size = [], [], 0
            for text in texts_of(column):
                waiting.append(text)
                size += len(text)
                if size > TOGETHER:
                    packed += encoder.encode(waiting)
                    waiting, size = [], 0
            return [pa.array([ids + end for ids in packed + encoder.encode(waiting)], pa.binary())]

        return work

    return append_columns(df, text, "ids binary", start)


class FrequencyTable:
    """Frequencies of all ids, scaled to a sum of 2 ** PRECISION, each at least 1."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        total = 1 << PRECISION
        if len(ids) > total // 2:
            raise ValueError("too many different ids for the table's precision")
        share = np.maximum(1, np.floor(counts / max(1.0, counts.sum()) * total)).astype(np.int64)
        while len(share) and (extra := int(share.sum()) - total):
            if extra < 0:
                share[np.argmax(share)] -= extra
            else:  # take what is too much from the large ones
                large = share > 1
                cut = np.where(large, np.minimum(share - 1, np.ceil(share * (extra / share[large].sum()))), 0).astype(np.int64)
                over = np.cumsum(cut)
                share -= np.clip(extra - (over - cut), 0, cut)
        self.share = share.astype(np.uint64)
        self.first = (np.cumsum(share) - share).astype(np.uint64)
        self.places = np.repeat(np.arange(len(share), dtype=np.uint32), share)


def write_block(table: FrequencyTable, documents: list[np.ndarray]) -> bytes:
    """Code the ids of whole documents."""
    ids = np.concatenate(documents)
    place = np.searchsorted(table.ids, ids)
    share, first = table.share[place], table.first[place]
    coders = int(min(MOST_CODERS, max(1, len(ids) // 64)))
    steps = -(-len(ids) // coders)
    state = np.full(coders, LOWEST)
    words, saved, count = [], [], 0
    for step in range(steps - 1, -1, -1):
        a, b = step * coders, min(len(ids), (step + 1) * coders)
        x, f = state[: b - a], share[a:b]
        full = x >= f << np.uint64(63 - PRECISION)
        out = x[full].astype(np.uint32)
        x = np.where(full, x >> np.uint64(32), x)
        high, low = np.divmod(x, f)
        state[: b - a] = (high << np.uint64(PRECISION)) + low + first[a:b]
        words.append(out)
        count += len(out)
        if step % CHECKPOINT_STEPS == 0:
            saved.append((count, state.copy()))
    saved.reverse()
    points = b"".join(struct.pack("<I", count - after) + states.astype("<u8").tobytes() for after, states in saved)
    sizes = np.array([len(d) for d in documents], "<u4").tobytes()
    head = HEADER.pack(b"RANS", len(ids), coders, len(saved), len(documents), crc32(ids.astype("<u4").tobytes()))
    return head + sizes + points + np.concatenate(words[::-1]).astype("<u4").tobytes()


def read_part(table: FrequencyTable, block: bytes, point: int) -> np.ndarray:
    """The ids from one checkpoint to the next."""
    _, total, coders, points, documents, _ = HEADER.unpack_from(block)
    width = 4 + 8 * coders
    at = HEADER.size + 4 * documents + point * width
    (word,) = struct.unpack_from("<I", block, at)
    state = np.frombuffer(block, "<u8", coders, at + 4).astype(np.uint64)
    words = np.frombuffer(block, "<u4", offset=HEADER.size + 4 * documents + points * width)
    begin = point * CHECKPOINT_STEPS * coders
    stop = min(total, begin + CHECKPOINT_STEPS * coders)
    places = np.empty(stop - begin, np.uint32)
    mask, wide = np.uint64((1 << PRECISION) - 1), np.uint64(32)
    for a in range(begin, stop, coders):
        n = min(coders, stop - a)
        x = state[:n]
        slot = x & mask
        place = places[a - begin : a - begin + n] = table.places[slot]
        x = table.share[place] * (x >> np.uint64(PRECISION)) + slot - table.first[place]
        low = np.flatnonzero(x < LOWEST)
        x[low] = x[low] << wide | words[word : word + len(low)]
        word += len(low)
        state[:n] = x
    return table.ids[places]


def read_block(table: FrequencyTable, block: bytes) -> list[np.ndarray]:
    """The ids of each document; a ValueError if they don't have the stored checksum."""
    magic, total, _, points, documents, checksum = HEADER.unpack_from(block)
    if magic != b"RANS":
        raise ValueError("not a block of token ids")
    ids = np.concatenate([read_part(table, block, p) for p in range(points)])
    if len(ids) != total or crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return np.split(ids, np.cumsum(np.frombuffer(block, "<u4", documents, HEADER.size))[:-1])


def _table_of(rows: list) -> FrequencyTable:
    return FrequencyTable(np.array([r.id for r in rows], np.int64), np.array([r.n for r in rows], np.int64))


def write_token_files(tokens: DataFrame, path: str, key: str = "doc_id", width: str = "<u4") -> None:
    """Write `ids binary` of all rows in ascending order of `key` to the new folder `path`.

    `path`/frequencies has the table, `path`/blocks the blocks with the number
    of their file, their place in it, the keys of their documents and the ids
    before them in the file. Null keys come first. The input is read three
    times, so it should be stored.
    """
    kind = tokens.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_py(), width))
                if len(own) > len(total):
                    own, total = total, own
                total[: len(own)] += own
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.collect()  # no more than the vocabulary has
    tokens.sparkSession.createDataFrame([(r.id, r.n) for r in rows], "id bigint, n bigint").coalesce(1).write.parquet(f"{path}/frequencies")
    table = _table_of(rows)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, size, before, number = [], [], 0, 0, 0
        key_type = None

        def block() -> pa.RecordBatch:
            columns = [[TaskContext.get().partitionId()], [number], [before], [size]]
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array([keys], pa.list_(key_type)), pa.array([write_block(table, documents)], pa.binary())], names=["file", "block", "before", "n_ids", "keys", "data"])

        for batch in batches:
            key_type = batch.column(0).type
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                documents.append(np.frombuffer(ids.as_py(), width))
                size += len(documents[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    keys, documents, size, before, number = [], [], 0, before + size, number + 1
        if keys:
            yield block()

    ordered = tokens.select(F.col(f"`{key}`").alias("key"), "ids").repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(code, f"file bigint, block bigint, before bigint, n_ids bigint, keys array<{kind}>, data binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row for each document: `key`, `start` (the ids of all documents before it) and `ids binary`."""
    table = _table_of(spark.read.parquet(f"{path}/frequencies").collect())
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["keys"].dataType.elementType
    totals = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).orderBy("file").collect()  # one row for each file
    offsets, total = {}, 0
    for row in totals:
        offsets[row.file] = total
        total += row.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before, keys, data in zip(*(batch.column(i) for i in range(4))):
                documents = read_block(table, data.as_py())
                starts = np.cumsum([0, *map(len, documents)])[:-1] + offsets[file.as_py()] + before.as_py()
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(starts, pa.int64()), pa.array([d.astype("<u4").tobytes() for d in documents], pa.binary())], names=[key, "start", "ids"])

    return blocks.select("file", "before", "keys", "data").mapInArrow(decode, f"`{key}` {kind.simpleString()}, start bigint, ids binary")


def store_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the token files to the new folder `path`.

    The ids are first stored in the session's shared folder, so that texts are
    encoded once.
    """
    spark = docs.sparkSession
    plain = new_folder(spark, "ids")
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    width = "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"
    encode_ids(source, tokenizer_file, end_id, width=width).select("key", "ids").write.option("compression", "zstd").parquet(plain)
    write_token_files(spark.read.parquet(plain), path, "key", width)
