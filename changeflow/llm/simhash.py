"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in at least two of a few more bit
blocks. Those two blocks are the top node of an index: under it, fingerprints
are sorted by their Gray rank, so that neighbours share long bit patterns.
Runs of neighbours form nodes, runs of nodes form higher nodes, and each node
keeps only the shared bits that no node above it has. A search adds up the
differing bits on its way down and leaves a whole group as soon as the sum is
too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.durable import durable
from changeflow.llm.hot_keys import join_groups
from changeflow.llm.rows import append_columns, texts_of

BITS = 64
#: Distinct fingerprints that one task compares with one another; larger top nodes are split.
SPLIT_ABOVE = 50_000
#: Rows of whole top nodes that a task indexes at a time.
INDEXED_ROWS = 500_000
#: Comparisons that a search holds at a time.
FRONTIER = 2_000_000
FANOUT = 8


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text as an unsigned integer; zero for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    width = min(shingle_words, len(words))
    hashes = [digest(joined[a : b - 1], seed) for a, b in zip(starts, starts[width:])]
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Append the SimHash of each whole text as `fingerprint bigint` (the unsigned value's bits).

    Letters A-Z count as lower case. Shingles are runs of `shingle_words`
    words with repeats; a shorter text is one shingle. Null, empty and blank
    texts have fingerprint zero.
    """

    def start():
        def work(column: pa.Array) -> list[pa.Array]:
            values = np.array([fingerprint(t, shingle_words) for t in texts_of(column)], np.uint64)
            return [pa.array(values.view(np.int64))]

        return work

    return append_columns(df, text, "fingerprint bigint", start)


def _gray_rank(value):
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _top_nodes(max_bits: int) -> list[int]:
    """Masks of all pairs out of `max_bits + 2` blocks of bits."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _levels(group: np.ndarray, prints: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes from the single fingerprints up to one node for each group.

    A node has the first of its children (`child`, and one more entry at the
    end), its group, the last row below it, and the shared bits (`mask`,
    `bits`) that its parent does not have.
    """
    levels = [{"group": group, "all": prints, "any": prints, "last": np.arange(len(prints))}]
    while True:
        low = levels[-1]
        first = np.flatnonzero(np.r_[True, low["group"][1:] != low["group"][:-1]])
        if len(first) == len(low["group"]):
            break
        sizes = np.diff(np.r_[first, len(low["group"])])
        within = np.arange(len(low["group"])) - np.repeat(first, sizes)
        child = np.flatnonzero(within % FANOUT == 0)
        ends = np.r_[child[1:], len(low["group"])]
        levels.append({"group": low["group"][child], "all": np.bitwise_and.reduceat(low["all"], child), "any": np.bitwise_or.reduceat(low["any"], child), "last": low["last"][ends - 1], "child": np.r_[child, len(low["group"])]})
    for low, high in zip(levels, [*levels[1:], None]):
        shared = low["all"] | ~low["any"]
        low["mask"] = shared if high is None else shared & ~np.repeat(high["all"] | ~high["any"], np.diff(high["child"]))
        low["bits"] = low["all"] & low["mask"]
    return levels


def _search(levels: list[dict[str, np.ndarray]], query: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, later row) within `max_bits`; `node` is the top node of each query."""
    prints, differing = levels[0]["all"], np.zeros(len(query), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        differing = differing + np.bitwise_count((prints[query] ^ level["bits"][node]) & level["mask"][node])
        near = (differing <= max_bits) & (level["last"][node] > query)
        query, node, differing = query[near], node[near], differing[near]
        if depth:
            first, count = level["child"][node], np.diff(level["child"])[node]
            node = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum()) if len(count) else node
            query, differing = np.repeat(query, count), np.repeat(differing, count)
    return query, node


def near_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Tie each fingerprint to the first one it is linked to, directly or through others of its group.

    `group` is sorted. Returns the ends of one link for each tied row.
    """
    change = np.r_[True, group[1:] != group[:-1], True]
    shared = ~(change[1:] & change[:-1])  # rows with company
    group, prints = group[shared], prints[shared]
    if not len(prints):
        return prints, prints
    levels = _levels(group, prints)
    top = np.searchsorted(levels[-1]["group"], group) if len(levels) > 1 else np.arange(len(group))
    sizes = np.bincount(top)[top]
    root = np.arange(len(prints))
    blocks = np.cumsum(sizes) // FRONTIER
    for block in np.split(root.copy(), np.flatnonzero(np.diff(blocks)) + 1):
        left, right = _search(levels, block, top[block], max_bits)
        while len(left):
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    tied = np.flatnonzero(root != np.arange(len(root)))
    return prints[tied], prints[root[tied]]


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` bits of each other.

    `prints` has one column of distinct fingerprints. Each pair that is near
    enough shares a top node, where it is found; a chain of links stands for
    pairs whose ends are already connected, so a group of n gives at most n - 1
    links. A top node of many fingerprints is dealt out to several tasks, one
    for each pair of its parts, so that no task grows with it.
    """
    value = F.col(prints.columns[0])
    keys = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m - (1 << BITS) if m >> 63 else m))) for i, m in enumerate(_top_nodes(max_bits))]
    keyed = prints.select(value.alias("print"), F.explode(F.array(*keys)).alias("node"))
    large = keyed.groupBy("node").count().where(F.col("count") > SPLIT_ABOVE)
    large = large.select("node", F.ceil(F.col("count") / SPLIT_ABOVE).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = keyed.join(large, "node", "left").select("node", "print", F.pmod(F.xxhash64("print"), parts).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    group = F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
    sorted_rows = dealt.select(group.alias("group"), "print").repartition("group").sortWithinPartitions("group", _gray_rank(F.col("print")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            a, b = near_links(group, found.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        groups, found, rows = [], [], 0
        for batch in batches:
            groups.append(batch.column(0).to_numpy())
            found.append(batch.column(1).to_numpy())
            rows += len(groups[-1])
            if rows >= INDEXED_ROWS:
                group, values = np.concatenate(groups), np.concatenate(found)
                cut = int(np.searchsorted(group, group[-1]))  # the last group may go on
                yield links(group[:cut], values[:cut])
                groups, found, rows = [group[cut:]], [values[cut:]], 0
        if groups:
            yield links(np.concatenate(groups), np.concatenate(found))

    return sorted_rows.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row for each document: `key`, `fingerprint` and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_bits`
    bits; `component_id` is the smallest `key` that links lead to. Documents
    without words share fingerprint zero and are linked like any others.
    Rows with a null key stay, and don't give a component its name; repeated
    keys give repeated rows.
    """
    marked = durable(add_fingerprints(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), "text", shingle_words).select("key", "fingerprint"))
    prints = marked.groupBy("fingerprint").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    near = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    named = durable(prints.join(near, prints.fingerprint == near.node, "left").select("fingerprint", "first", "copies", F.coalesce("component", "fingerprint").alias("component")))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("prints"))
    of_print = join_groups(named, names, "component", "prints", named.count()).select("fingerprint", "copies", "component_id")
    return join_groups(marked, of_print, "fingerprint", "copies", marked.count()).select(F.col("key").alias(key), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep of each group of near-duplicate documents the one with the smallest `key`; a null key counts as the greatest.

    Rows with equal keys are documents of their own: one of them stays at most
    if they are near copies, and each is judged by its own text if not.
    """
    rows = durable(docs.withColumn("__row", F.monotonically_increasing_id()))  # stored, so that the numbers stay
    place = F.struct(F.col(f"`{key}`").isNull(), F.col(f"`{key}`"), F.col("__row").alias("row"))
    groups = near_duplicate_groups(rows.select(place.alias("place"), F.col(f"`{text}`").alias("text")), "place", "text", shingle_words, max_bits)
    copies = groups.where("place != component_id").select(F.col("place.row").alias("__row"))
    return rows.join(copies, "__row", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
