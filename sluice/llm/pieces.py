"""SentencePiece encoding with seeded merge-dropout, and its exact decoding.

A chunk (a word with the spaces before it) starts as single characters, and an
agenda merges the adjacent pair with the best-scored piece first. With dropout,
every candidate merge of a text is skipped or not by a draw of its own, so a word
splits anew wherever it occurs. The draws are seeded by seed, text and copy: a
rerun splits the same way, another seed or copy differently. Workers remember
what a word becomes when given candidates are skipped, which no seed changes.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from bisect import bisect_left
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SIGNS = r"\n!-/:-@\[-`{-~"  # line breaks and ASCII punctuation
_COARSE = re.compile(r" *[^ ]+| +")
_FINE = re.compile(f" *[^ {_SIGNS}]+| *[{_SIGNS}]+| +")
_REMEMBERED = 300_000
_LONG = 64  # characters; longer chunks seldom recur
_NONE = 1 << 31  # the rank of a pair that makes no piece


class PieceCodec:
    """Encoder and decoder for a BPE ``.model`` file with byte fallback and no text normalisation."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        self.dropout, self.seed = dropout, seed
        self.bytes, self.rank, self.ids, self.surface = {}, {}, {}, []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i.to_bytes(4, "little")
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.surface.append(b"")
            else:
                piece = piece.replace("▁", " ")
                self.rank[piece], self.ids[piece] = int(-sp.get_score(i)), i.to_bytes(4, "little")
                self.surface.append(piece.encode())
        # Signs that no piece joins to a letter end a chunk; texts with the few exceptions keep coarse chunks.
        across = re.compile(f"(?=([^ {_SIGNS}][{_SIGNS}]|[{_SIGNS}][^ {_SIGNS}]))")
        self.joined = {c for piece in self.rank for pair in across.findall(piece) for c in pair if not re.match(f"[{_SIGNS}]", c)}
        self.seen: dict[str | tuple[str, int], tuple[int, bytes]] = {}

    def _split(self, chunk: str, skip: int) -> list[str]:
        """Pieces of a short chunk: the agenda is a list with the rank of each adjacent pair.

        Bit n of ``skip`` says to skip the n-th candidate merge. ``self.met`` is then how many there were.
        """
        parts, rank, met = list(chunk), self.rank.get, 0
        agenda = [rank(a + b, _NONE) for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) < _NONE:
            i = agenda.index(best)
            met += 1
            if skip >> met - 1 & 1:
                agenda[i] = _NONE
                continue
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(parts[i - 1] + parts[i], _NONE)
            if i < len(agenda):
                agenda[i] = rank(parts[i] + parts[i + 1], _NONE)
        self.met = met
        return parts

    def _split_long(self, chunk: str, skip: int) -> list[str]:
        """The same pieces by an agenda kept as a heap, for chunks of any length."""
        parts, rank, n = list(chunk), self.rank, len(chunk)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        bits, self.met = skip.to_bytes(max(3 * n, skip.bit_length()) // 8 + 1, "little"), 0
        agenda = [(rank[p], i, p) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != piece:
                continue
            self.met += 1
            if bits[self.met - 1 >> 3] >> (self.met - 1 & 7) & 1:
                continue
            parts[i], parts[j] = piece, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n and (p := parts[left] + parts[right]) in rank:
                    heapq.heappush(agenda, (rank[p], left, p))
        return [p for p in parts if p]

    def _skips(self, text: str, copy: int) -> np.ndarray:
        """Which candidate merges of a text to skip, by their number; n characters have under 3 n candidates."""
        if not self.dropout:
            return np.array([3 * len(text) + 3])
        key = hashlib.blake2b(text.encode(), digest_size=16, salt=copy.to_bytes(8, "little", signed=True), key=str(self.seed).encode()).digest()
        draws, last, found = np.random.Generator(np.random.PCG64(int.from_bytes(key, "little"))), -1, []
        while last < 3 * len(text) + 3:
            found.append(last + np.cumsum(draws.geometric(self.dropout, int(3 * len(text) * self.dropout) + 16)))
            last = int(found[-1][-1])
        return np.concatenate(found)

    def _encode(self, chunk: str, skips: list[int], at: int, first: int) -> tuple[int, bytes]:
        """Candidates met and piece ids of a chunk whose first candidate has the number ``first``; ``at`` is the next skip's place."""
        skip, found, n = 0, self.seen.get(chunk), at
        while found and skips[n] < first + found[0]:
            skip |= 1 << skips[n] - first
            n += 1
            found = self.seen.get((chunk, skip))
        if found:
            return found
        end = first + 3 * len(chunk)
        if len(chunk) <= _LONG:
            while skips[n] < end:
                skip |= 1 << skips[n] - first
                n += 1
            parts = self._split(chunk, skip)
        else:
            bits = np.zeros(3 * len(chunk), bool)
            bits[np.array(skips[at : bisect_left(skips, end, at)], int) - first] = True
            parts = self._split_long(chunk, int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little"))
        found = self.met, b"".join([self.ids.get(p) or b"".join([self.bytes[b] for b in p.encode()]) for p in parts])
        if len(chunk) <= _LONG:
            skip &= (1 << self.met) - 1
            self.seen[(chunk, skip) if skip else chunk] = found
        return found

    def encode(self, text: str, copy: int = 0) -> bytes:
        """Piece ids of a text, as 32-bit integers one after another."""
        if not text:
            return b""
        if len(self.seen) > _REMEMBERED:
            self.seen.clear()
        chunks = _COARSE if len(self.joined) > 8 or any(c in text for c in self.joined) else _FINE
        skips, seen, out, at, first = self._skips(text, copy).tolist(), self.seen.get, [], 0, 0
        for chunk in chunks.findall(" " + text):
            found = seen(chunk)
            if not found or first + found[0] > skips[at]:
                found = self._encode(chunk, skips, at, first)
            first += found[0]
            while skips[at] < first:
                at += 1
            out.append(found[1])
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.surface.__getitem__, ids)).decode()[1:]


@cache
def _codec(model: bytes, dropout: float, seed: int) -> PieceCodec:
    """One codec, with the chunks that it remembers, for each worker process."""
    return PieceCodec(model, dropout, seed)


def encoded(spark: SparkSession, text: Column | str, model_file: str, dropout: float = 0.1, seed: int = 0, copy: Column | str | None = None) -> Column:
    """Piece ids of a text under a SentencePiece BPE model, without begin or end markers.

    ``dropout`` is the share of candidate merges to skip; 0 gives the library's
    own segmentation. ``copy`` numbers the copies of a text, so that each splits in
    its own way. Null stays null and an empty text has no pieces. A literal
    U+2581, the model's sign for a space, is written as bytes, so that decoding
    returns it. The model is read here and sent to the executors.
    """
    with open(model_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def encode(texts: pa.Array, copies: pa.Array) -> pa.Array:
        codec = _codec(shared.value, dropout, seed)
        ids = [codec.encode(x.as_py() or "", n.as_py() or 0) for x, n in zip(texts, copies)]
        offsets = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(texts.is_null()))

    # Else Spark encodes again for every use of the result, such as decoding it.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text, F.lit(0) if copy is None else copy)


def decoded(spark: SparkSession, ids: Column | str, model_file: str) -> Column:
    """The text that :func:`encoded` made ``ids`` from, character for character; null for null."""
    with open(model_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(shared.value, 0.0, 0)
        ids, at, null = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy(), lists.is_null().to_pylist()
        return pa.array([None if null[i] else codec.decode(ids[at[i] : at[i + 1]].tolist()) for i in range(len(lists))], pa.string())

    return F.arrow_udf(decode, "string")(ids)
