"""Benchmark passages in documents, copied or with other numbers, names and units.

Both sides are read in three ways: word by word, and as two templates in which
numbers, names and units become typed slots. A capital at the start of a
sentence may or may not mark a name, so one template takes such words as they
are and the other takes them for names. Documents and benchmark items that share
a window of one reading are joined on the window's hash. A window with changed
slots counts only if every slot value of the item was replaced by the same value
throughout the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNITS = frozenset("mm cm m km in ft yd mi g kg mg lb oz l ml s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw v a k c f % € $ £ usd eur gbp meter meters metre metres mile miles gram grams pound pounds liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents".split())
#: Units that are also common words; they count as units only after a number.
COMMON_WORDS = frozenset(("a", "in"))
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%)?").fullmatch
LITERAL, NUMERIC, UNIT, NAME = range(4)
PLAIN, TEMPLATE, OPENERS_AS_NAMES = READINGS = range(3)
SLOT_HASHES = np.array([0, *(xxhash.xxh64_intdigest(f"slot {k}") for k in (NUMERIC, UNIT, NAME))], np.uint64)
#: Words whose template form a task remembers.
REMEMBERED = 300_000
#: The filter of benchmark windows has two to this power bits, whatever the size of the benchmark.
FILTER_BITS = 22
FACTOR = 0x9E3779B97F4A7C15
#: So many copied words in a row are evidence by themselves, however small a part of the item they are.
LONG_COPY = 13
#: Matches whose offsets differ by no more than this from the next belong to one passage.
NEAR = 3
MARKS = ".,;:!?\"'()[]{}<>|*#&$"


class _Forms(dict):
    """For each word its literal hash, whether it is a common word, whether a sentence ends here, and its kind, in one number."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isalpha() and word.islower():  # most words, which need no closer look
            self[word] = value = xxhash.xxh64_intdigest(word.casefold()) >> 4 << 4 | (word in COMMON_WORDS) << 3 | (UNIT if word in UNITS else LITERAL)
            return value
        bare = word.strip(MARKS)
        kind = NUMERIC if NUMBER(bare) else UNIT if bare.lower() in UNITS and bare else NAME if len(bare) > 1 and bare.istitle() else LITERAL
        ends = word.rstrip("\"')]").endswith((".", "!", "?", ":"))
        self[word] = value = xxhash.xxh64_intdigest(bare.casefold()) >> 4 << 4 | (bare.lower() in COMMON_WORDS) << 3 | ends << 2 | kind
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _read(texts: pa.Array, known: _Forms) -> tuple[pa.Array, np.ndarray, list[int]]:
    """The words of all texts in a row, their forms, and where each text begins. Only different words are looked up."""
    trimmed = pc.utf8_trim_whitespace(texts.fill_null(""))
    lists = pc.utf8_split_whitespace(trimmed)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0  # an empty text gives one empty word
    sizes = np.where(pc.binary_length(trimmed).to_numpy() > 0, lists.value_lengths().to_numpy(), 0)
    words = words.filter(pa.array(filled)).dictionary_encode()
    forms = known.of(words.dictionary.to_pylist())[words.indices.to_numpy()]
    return words, forms, np.cumsum([0, *sizes]).tolist()


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2 ** 64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(self.up):
            grown = [np.full(2 * size, f, np.uint64) for f in (FACTOR, pow(FACTOR, -1, 1 << 64))]
            for g in grown:
                g[0] = 1
            self.up, self.down = (np.multiply.accumulate(g) for g in grown)
        return self.up[:size], self.down[:size]


def _tokens(forms: np.ndarray, reading: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of one reading: hash, kind, and first word of each. Neighbouring words of a name are one token."""
    if reading == PLAIN:
        return forms >> np.uint64(4), np.zeros(len(forms), np.int64), np.arange(len(forms))
    kind = (forms & np.uint64(3)).astype(np.int64)
    kind[((forms & np.uint64(8)) > 0) & (np.r_[LITERAL, kind[:-1]] != NUMERIC)] = LITERAL
    opens = np.r_[True, (forms[:-1] & np.uint64(4)) > 0]
    if reading == TEMPLATE:
        kind[(kind == NAME) & opens] = LITERAL
    first = np.flatnonzero((kind != NAME) | opens | (np.r_[LITERAL, kind[:-1]] != NAME))
    kind = kind[first]
    return np.where(kind == LITERAL, forms[first] >> np.uint64(4), SLOT_HASHES[kind]), kind, first


def _ends(kind: np.ndarray, words: int, literals: int) -> np.ndarray:
    """Where the window from each token ends: after `words` tokens, or later, once it holds `literals` literal ones. Tokens too near the end have none."""
    literal = np.r_[0, np.cumsum(kind == LITERAL)]
    ends = np.maximum(np.arange(len(kind)) + words, np.searchsorted(literal, literal[:-1] + literals))
    return ends[: np.searchsorted(ends, len(kind), "right")]


def windows_of(texts: DataFrame, words: int, slots: int, only: np.ndarray | None = None, lengths: set[tuple[int, int]] = frozenset()) -> DataFrame:
    """Windows of (key, text) in each reading: key, reading, hash, position, the text's number of windows, the slots' values in lower case, and `whole`.

    A text without a window in some reading is one window as a whole; `whole` is
    its number of tokens then, else zero. `only` is a bit filter of hashes;
    windows that it lacks are left out. With it, texts are searched for windows
    of the given (reading, length) too, and are not taken as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, powers = _Forms(), _Powers()
        for batch in batches:
            rows: list[tuple] = []
            all_words, all_forms, starts_at = _read(batch.column(1), known)
            for key, low, high in zip(batch.column(0).to_pylist(), starts_at, starts_at[1:]):
                if low == high:
                    continue
                forms = all_forms[low:high]
                up, down = powers.to(len(forms))
                for reading in READINGS:
                    token, kind, first = _tokens(forms, reading)
                    size = len(token)
                    sums = np.r_[np.uint64(0), np.cumsum(token * up[:size], dtype=np.uint64)]
                    ends = _ends(kind, words, words - slots)
                    spans, whole = [(np.arange(len(ends)), ends)], 0
                    if only is not None:
                        spans += [(np.arange(size - n + 1), np.arange(n, size + 1)) for r, n in lengths if r == reading and n <= size]
                    elif not len(ends) and (kind == LITERAL).any():
                        spans, whole = [(np.zeros(1, np.int64), np.array([size]))], size
                    for starts, stops in spans:
                        found = (sums[stops] - sums[starts]) * down[starts] + np.uint64(reading)
                        found = (found ^ found >> np.uint64(32)) * np.uint64(FACTOR)
                        chosen = range(len(starts))
                        if only is not None:
                            bit = found >> np.uint64(64 - FILTER_BITS)
                            chosen = np.flatnonzero(only[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).tolist()
                        for i in chosen:
                            a, b = int(starts[i]), int(stops[i])
                            limits = [*first[a:b].tolist(), int(first[b]) if b < size else len(forms)]
                            values = [" ".join(w.strip(MARKS) for w in all_words[low + limits[j] : low + limits[j + 1]].to_pylist()).lower() for j in np.flatnonzero(kind[a:b]).tolist()]
                            rows.append((key, reading, int(found[i].view(np.int64)), a, len(starts), values, whole))
            columns = list(zip(*rows)) or [()] * 7
            types = (batch.column(0).type, pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "reading", "hash", "position", "total", "slots", "whole"])

    pair = texts.toDF("key", "text")
    return pair.mapInArrow(run, f"key {pair.schema['key'].dataType.simpleString()}, reading int, hash bigint, position int, total int, slots array<string>, whole int")


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each hash, gathered as at most 2 ** (FILTER_BITS - 6) words of 64 bits."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = windows.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63))")).alias("bits")).collect()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in rows:
        words[row.word] = row.bits
    return words.view(np.uint8)


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 8, slots: int = 3, least_share: float = 0.5, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item it holds: `key`, `item`, windows, share, reworded, words.

    Windows have `words` words, and more where over `slots` of them are slots,
    until enough are not; a shorter item is one window. A passage
    that runs along an item at one offset, or at offsets near each other, counts if it covers at least
    `least_share` of the item's windows and has a window copied as it stands or consistently replaced slots.
    With `LONG_COPY` copied words in a row a smaller share will do. `reworded` marks consistent replacements;
    `windows`, `share` and `words` are those of the longest such passage. An item of one or two
    words is found wherever these stand, so `words` tells how much a match means. Null texts and null keys match
    nothing; repeated keys count as one document.
    """
    items = windows_of(benchmark.select(F.col(f"`{item}`"), F.col(f"`{item_text}`")).where(F.col(f"`{item}`").isNotNull()), words, slots).distinct()
    lengths = {(r.reading, r.whole) for r in items.where("whole > 0").select("reading", "whole").distinct().collect()}
    source = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).where(F.col(f"`{key}`").isNotNull())
    found = windows_of(source, words, slots, _filter(items), lengths).select("key", "hash", "position", "slots")
    of_item = items.select(F.col("key").alias("item"), "reading", "hash", F.col("position").alias("at"), "total", "whole", F.col("slots").alias("old"))
    shared = found.join(of_item, "hash").withColumn("offset", F.col("position") - F.col("at"))
    swaps: Column = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("old", "slots"))))
    copied = F.count_if(F.col("slots") == F.col("old"))
    runs = shared.groupBy("key", "item", "reading", "offset").agg(F.collect_set("at").alias("places"), F.first("total").alias("total"), F.first("whole").alias("whole"), swaps.alias("swaps"), copied.alias("copied"))
    along = Window.partitionBy("key", "item", "reading").orderBy("offset")
    runs = runs.withColumn("apart", (F.col("offset") - F.lag("offset").over(along) > NEAR).cast("int")).withColumn("passage", F.coalesce(F.sum("apart").over(along), F.lit(0)))
    joined = F.struct(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.array_distinct(F.flatten(F.collect_list("swaps"))).alias("swaps"), F.sum("copied").alias("copied"))
    each = F.collect_list(F.struct("places", "swaps", "copied"))
    passages = runs.groupBy("key", "item", "reading", "passage").agg(F.first("total").alias("total"), F.first("whole").alias("whole"), F.concat(each, F.array(joined)).alias("runs"))
    passages = passages.select("key", "item", "total", "whole", F.explode("runs").alias("run")).select("key", "item", "total", "whole", "run.*").withColumn("windows", F.size("places").cast("long"))
    consistent = F.size(F.array_distinct("swaps.old")) == F.size("swaps")
    reworded = consistent & F.exists("swaps", lambda s: s["old"] != s["slots"])
    span = F.when(F.col("whole") > 0, F.col("whole")).otherwise(F.col("windows") + words - 1)
    passages = passages.select("key", "item", "windows", "copied", (F.col("windows") / F.col("total")).alias("share"), reworded.alias("reworded"), span.cast("long").alias("words"))
    covered = (F.col("share") >= least_share) & ((F.col("copied") > 0) | F.col("reworded"))
    kept = passages.where(covered | (F.col("copied") + words - 1 >= LONG_COPY))
    best = kept.groupBy("key", "item").agg(F.max(F.struct("windows", "share", ~F.col("reworded"), "words")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.windows", "best.share", (~F.col("best.col3")).alias("reworded"), "best.words")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", least_words: int = 5, **options) -> DataFrame:
    """The documents that hold no benchmark item; rows with a null key are kept.

    Matches of fewer than `least_words` words prove nothing and are no reason to leave a document out.
    """
    hit = contaminated(docs, benchmark, key=key, **options).where(F.col("words") >= least_words).select(F.col(f"`{key}`").alias("__hit")).distinct()
    return docs.join(hit, F.col(f"`{key}`") == F.col("__hit"), "left_anti")
