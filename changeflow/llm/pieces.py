"""Exact tokenization with a merge-type SentencePiece vocabulary.

A text splits into chunks at the borders that no piece crosses. In a chunk, an
Aho-Corasick automaton finds every piece at every position. The longest piece
is tried first; it is accepted if merging it anew together with its left
neighbour gives back the same two pieces. A position from which nothing fits is
marked in a bit field and never entered again, so a chunk takes time in
proportion to its length. The result equals that of merging by score.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from changeflow.llm.rows import append_columns, texts_of

SPACE = "▁"
#: Chunks whose ids are remembered. Once half as many are new, those not met since are forgotten.
REMEMBERED = 200_000
#: Pairs of adjacent pieces that are remembered for as long as a Python worker runs.
PAIRS = 300_000
#: Texts that are decoded together.
TOGETHER = 500
#: The score of two pieces that don't merge.
NEVER = float("-inf")


class PieceEncoder:
    """Encodes texts with the pieces and scores of a merge-type model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("only models that keep the text as it is can be encoded here")
        self.end_id = model.eos_id()
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.texts: list[str] = []
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.finder = ahocorasick.Automaton()
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            self.texts.append(piece)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                self.scores[piece] = model.get_score(i)
                self.ids[piece] = i
                self.finder.add_word(piece, i)
        self.finder.make_automaton()
        #: The longest shorter piece that a piece begins with; -1 if there is none.
        self.shorter = [next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1) if p in self.ids else -1 for p in self.texts]
        self.lengths = [*map(len, self.texts), 1]  # the last one is that of a character without a piece
        self.widest = max(map(len, self.ids))
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        apart = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.chunks = re.compile(r"(?s).+" if crossing else f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|\n+").findall
        self.pairs: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NEVER:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def fits(self, left: int, right: int, pair: int) -> bool:
        """Whether two adjacent pieces stay as they are when merged anew; left is -1 at a border. `pair` is their number."""
        own = [self.texts[right]] if left < 0 else [self.texts[left], self.texts[right]]
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        self.pairs[pair] = fits = self.merged("".join(own)) == own
        return fits

    def encode_chunk(self, chunk: str) -> list[int]:
        size, pairs, shorter, lengths, longest, widest = len(chunk), self.pairs, self.shorter, self.lengths, self.finder.iter_long, self.widest
        failed = None  # the bit field of positions from which nothing fits
        taken: list[int] = []  # -1: a character that the vocabulary lacks, which belongs to no piece
        at, before = 0, -1
        while at < size:
            last, piece = next(longest(chunk[at : at + widest]), (0, -1))
            if piece < 0 or last + 1 != lengths[piece]:
                taken.append(-1)
                at, before = at + 1, -1
                continue
            while True:
                while piece >= 0:
                    stop = at + lengths[piece]
                    pair = before << 32 | piece
                    if (pairs[pair] if pair in pairs else self.fits(before, piece, pair)) and not (failed and failed[stop >> 3] >> (stop & 7) & 1):
                        break
                    piece = shorter[piece]
                if piece >= 0:
                    taken.append(piece)
                    at, before = stop, piece
                    break
                # nothing fits here: take the piece before back and try a shorter one in its place
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= lengths[piece]
                piece, before = shorter[piece], taken[-1] if taken else -1
        if -1 not in taken:
            return taken
        starts = accumulate((lengths[piece] for piece in taken), initial=0)
        return [i for start, piece in zip(starts, taken) for i in ([piece] if piece >= 0 else [self.byte_ids[b] for b in chunk[start].encode()])]

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, without an end id."""
        if not text:
            return b""
        known, parts = self.known, []
        for chunk in self.chunks((SPACE + text).replace(" ", SPACE)):
            ids = known.get(chunk)
            if ids is None:
                ids = self.older.get(chunk)
                if ids is None:
                    ids = array("i", self.encode_chunk(chunk)).tobytes()
                if len(chunk) < 64:
                    if len(known) >= REMEMBERED // 2:
                        self.older, self.known = known, {}
                        known = self.known
                    known[chunk] = ids
            parts.append(ids)
        return b"".join(parts)


@lru_cache(maxsize=1)
def encoder_of(model_file: str) -> PieceEncoder:
    """The encoder of a Python worker, which keeps its tables for the worker's next tasks."""
    return PieceEncoder(model_file)


class PieceDecoder:
    """Turns ids back into text as the library's `decode` does."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        self.surfaces: list[bytes] = []
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_control(i):
                self.surfaces.append(b"")
            elif self.model.is_byte(i):
                self.surfaces.append(bytes([int(piece[3:5], 16)]))
            elif self.model.is_unknown(i):
                self.surfaces.append(b"\xff")  # never valid, so the library decodes such a text
            else:
                self.surfaces.append(piece.replace(SPACE, " ").encode())

        #: Pieces that stand for text of their own, so that a text is their surfaces in a row.
        self.plain = np.array([not (self.model.is_byte(i) or self.model.is_unknown(i)) for i in range(len(self.surfaces))])
        self.spaced = np.array([surface.startswith(b" ") for surface in self.surfaces])
        self.table = pa.array(self.surfaces + [surface[1:] for surface in self.surfaces], pa.large_binary())

    def decode(self, ids: list[int]) -> str:
        if not ids or not self.surfaces[ids[0]].startswith(b" "):
            return self.model.decode(ids)
        try:
            return b"".join(map(self.surfaces.__getitem__, ids))[1:].decode()
        except UnicodeDecodeError:
            return self.model.decode(ids)

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The texts of many lists of ids, gathered at once; those with bytes or unknown characters are decoded one by one."""
        ids = np.array(lists.flatten(), np.int64)
        stops = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        filled = np.flatnonzero(np.diff(stops))
        first = stops[filled]
        alone = np.zeros(len(lists), bool)
        alone[filled[~self.spaced[ids[first]]]] = True
        alone[np.searchsorted(stops, np.flatnonzero(~self.plain[ids]), "right") - 1] = True
        index = ids.copy()
        index[first] += len(self.surfaces)  # the space before a text is not part of it
        gathered = self.table.take(pa.array(index))
        places = np.frombuffer(gathered.buffers()[1], np.int64)[: len(index) + 1] if len(index) else np.zeros(1, np.int64)
        texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(places[stops].tobytes()), gathered.buffers()[2] or pa.py_buffer(b""))
        if alone.any():
            own = [self.decode(ids[stops[i] : stops[i + 1]].tolist()) for i in np.flatnonzero(alone).tolist()]
            texts = pc.replace_with_mask(texts, pa.array(alone), pa.array(own, pa.large_string()))
        return texts.cast(pa.string())


@lru_cache(maxsize=1)
def decoder_of(model_file: str) -> PieceDecoder:
    """The decoder of a Python worker."""
    return PieceDecoder(model_file)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids", add_end: bool = True) -> DataFrame:
    """Append the SentencePiece ids of every whole text as `ids array<int>`.

    A null text counts as empty; an empty text has the end id alone, or no ids
    without `add_end`. Equal texts get equal ids. `model_file` must be readable
    on every executor.
    """

    def start():
        encoder = encoder_of(model_file)
        encoder.forget()
        end = np.array([encoder.end_id] if add_end else [], np.int32).tobytes()

        def work(column: pa.Array) -> list[pa.Array]:
            packed = [encoder.packed(t) + end for t in texts_of(column)]
            offsets = np.fromiter(accumulate((len(p) // 4 for p in packed), initial=0), np.int32, len(packed) + 1)
            return [pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))]

        return work

    return append_columns(df, text, f"`{ids}` array<int>", start)


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Append the text of every list of ids; null and empty lists give an empty text."""

    def start():
        decoder = decoder_of(model_file)
        # a few rows at a time, as the steps of gathering take several times the memory of their texts
        parts = lambda column: [decoder.decode_all(column[i : i + TOGETHER]) for i in range(0, len(column), TOGETHER)]
        return lambda column: [pa.concat_arrays(parts(column) or [pa.array([], pa.string())])]

    return append_columns(df, ids, f"`{text}` string", start)
