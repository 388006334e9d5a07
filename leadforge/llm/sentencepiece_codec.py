"""SentencePiece encoding and decoding of whole text columns by suffix-array matching.

For models of kind BPE.  No piece crosses from a word into the blank after it,
so a text is cut into units (blanks, then a word), and each distinct unit is
encoded once.  The new units of a batch are concatenated and indexed by a
suffix array as deep as the longest piece; a binary search gives the range of
all occurrences of each piece.  These edges, sorted by position, say which
neighbouring symbols may join, and are relaxed in the order of the pieces'
scores for all units at once, which is the order BPE defines.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from .words import hash_spans, slices, text_bytes

BLANK = "▁"
LITERAL = "\ud800"         # stands for a U+2581 of the text itself; no valid text has it
LONG = 64                  # characters; longer units are joined by a queue, one at a time
BLOCK = 500_000            # characters indexed at once
KEPT = 1_000_000           # distinct units remembered between batches
NONE = np.iinfo(np.int32).max
SAME = np.arange(256, dtype=np.uint8)


class Codec:
    """A vocabulary as arrays; encodes and decodes columns."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        plain = [i for i in range(len(pieces)) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        if any("\n" in pieces[i] or BLANK in pieces[i].lstrip(BLANK) for i in plain):
            raise ValueError("pieces that cross words are not supported")
        _, rank = np.unique([-sp.get_score(i) for i in plain], return_inverse=True)
        self.ids = {pieces[i]: i for i in plain}
        self.rank = {pieces[i]: int(r) for i, r in zip(plain, rank)}
        self.bytes = np.array([next(i for i in range(len(pieces)) if sp.is_byte(i) and pieces[i] == f"<0x{b:02X}>") for b in range(256)])
        chars = sorted(set("".join(self.ids)))
        self.code = np.zeros(0x110000, np.uint16)
        self.code[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.char_id = np.full(0x110000, -1, np.int32)
        self.char_id[[ord(c) for c in chars]] = [self.ids.get(c, -1) for c in chars]
        self.depth = max(map(len, self.ids))
        self.by_length = []
        for n in range(2, self.depth + 1):
            own = [p for p in self.ids if len(p) == n]
            keys = np.array([self._key(p) for p in own], f"S{2 * self.depth}")
            self.by_length.append((n, keys, np.array([self.rank[p] for p in own], np.int32)))
        raw = [p.replace(BLANK, " ").encode() for p in pieces]
        for b, i in enumerate(self.bytes):
            raw[i] = bytes([b])
        for i in set(range(len(pieces))) - set(plain) - set(self.bytes.tolist()):
            raw[i] = b""
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw])
        self.raw_start = np.cumsum(self.raw_size) - self.raw_size
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _key(self, text: str) -> bytes:
        return self.code[[ord(c) for c in text]].astype(">u2").tobytes()

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """[position, length] -> rank of the piece there, or NONE."""
        wide = np.concatenate([codes, np.zeros(self.depth, np.uint16)]).astype(">u2")
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(wide, self.depth)[:len(codes)])
        suffixes = suffixes.view(f"S{2 * self.depth}")[:, 0]
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        table = np.full((len(codes), self.depth + 1), NONE, np.int32)
        for n, keys, ranks in self.by_length:
            low = np.searchsorted(suffixes, keys)
            above = np.array([k.ljust(2 * n, b"\0") + b"\xff" * 2 * (self.depth - n) for k in keys.tolist()], keys.dtype)
            count = np.searchsorted(suffixes, above, side="right") - low
            at = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
            table[at, n] = np.repeat(ranks, count)
        return table

    def join(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(unit, start, end) of the final symbols of short units, by unit and position."""
        text = "".join(units)
        table = self.edges(self.code[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)])
        unit = np.repeat(np.arange(len(units)), [len(u) for u in units])
        start = np.arange(len(text))
        end, done = start + 1, []
        while len(unit):
            same = np.append(unit[1:] == unit[:-1], False)
            reach = np.append(end[1:], 0) - start
            best = np.where(same & (reach <= self.depth), table[start, np.where(same, np.minimum(reach, self.depth), 0)], NONE)
            first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            least = np.repeat(np.minimum.reduceat(best, first), np.diff(np.append(first, len(unit))))
            over = least == NONE
            if over.any():
                done.append((unit[over], start[over], end[over]))
            at = np.flatnonzero((best == least) & ~over)
            at = at[np.append(True, unit[at][1:] != unit[at][:-1])] if len(at) else at
            end[at] = end[at + 1]
            over[at + 1] = True
            unit, start, end = unit[~over], start[~over], end[~over]
        unit, start, end = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(start, kind="stable")
        return unit[order], start[order], end[order]

    def join_long(self, text: str) -> list[str]:
        """The final symbols of one long unit."""
        n, rank = len(text), self.rank
        end, left, right = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rank[text[i:i + 2]], i, i + 2) for i in range(n - 1) if text[i:i + 2] in rank]
        heapq.heapify(queue)
        while queue:
            _, a, to = heapq.heappop(queue)
            b = right[a]
            if end[a] == 0 or b >= n or end[b] != to:
                continue
            end[a], end[b], right[a] = to, 0, right[b]
            if right[a] < n:
                left[right[a]] = a
            for x in (left[a], a):
                y = right[x] if x >= 0 else n
                if x >= 0 and y < n and end[y] - x <= self.depth and text[x:end[y]] in rank:
                    heapq.heappush(queue, (rank[text[x:end[y]]], x, end[y]))
        return [text[i:end[i]] for i in range(n) if end[i]]

    def tokens(self, text: str, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, symbol of each id); a character without a piece is spelled in bytes."""
        length = end - start
        ids = self.char_id[codes[start]]
        longer = np.flatnonzero(length > 1)
        ids[longer] = [self.ids[text[a:b]] for a, b in zip(start[longer].tolist(), end[longer].tolist())]
        missing = np.flatnonzero(ids < 0)
        spelled = [text[start[i]].replace(LITERAL, BLANK).encode() for i in missing]
        count = np.ones(len(ids), np.int64)
        count[missing] = [len(s) for s in spelled]
        symbol = np.repeat(np.arange(len(ids)), count)
        out = ids[symbol]
        out[out < 0] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return out, symbol

    def learn(self, units: list[str]) -> None:
        """Encode units not seen before."""
        flat, sizes, at = [self.flat], [self.size], 0
        while at < len(units):
            to, total = at, 0
            while to < len(units) and len(units[to]) <= LONG and total < BLOCK:
                total += len(units[to])
                to += 1
            if to > at:
                text = "".join(units[at:to])
                unit, start, end = self.join(units[at:to])
            else:
                text, to = units[at], at + 1
                end = np.cumsum([len(s) for s in self.join_long(text)])
                start, unit = np.append(0, end[:-1]), np.zeros(len(end), np.int64)
            ids, symbol = self.tokens(text, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), start, end)
            flat.append(ids)
            sizes.append(np.bincount(unit[symbol], minlength=to - at))
            at = to
        self.flat, self.size = np.concatenate(flat), np.concatenate(sizes)
        self.start = np.cumsum(self.size) - self.size

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of each text; null and empty texts have none."""
        if len(self.known) > KEPT:
            self.forget()
        raw, offsets = text_bytes(column)
        full = np.diff(offsets) > 0
        raw = np.insert(raw, offsets[:-1][full], 32)             # the blank put before each text
        offsets = offsets + np.append(0, np.cumsum(full))
        blank, line = raw == 32, raw == 10
        begins = blank | line
        begins[1:] &= ~(blank[1:] & blank[:-1])
        begins[1:] |= line[:-1]
        begins[offsets[:-1][full]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(raw))
        hashes, first, used = np.unique(hash_spans(raw, starts, ends, SAME), return_index=True, return_inverse=True)
        known, new, number = self.known, [], []
        for h, i in zip(hashes.tolist(), first.tolist()):
            k = known.get(h)
            if k is None:
                k = known[h] = len(known)
                new.append(raw[starts[i]:ends[i]].tobytes().decode().replace(BLANK, LITERAL).replace(" ", BLANK))
            number.append(k)
        if new:
            self.learn(new)
        used = np.array(number, np.int64)[used]
        size = self.size[used]
        until = np.cumsum(size)
        ids = self.flat[np.repeat(self.start[used] - (until - size), size) + np.arange(size.sum())]
        return ids, np.append(0, until)[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offsets) of the texts that the ids spell."""
        size = self.raw_size[ids]
        ends = np.cumsum(size)
        raw = self.raw[np.repeat(self.raw_start[ids] - (ends - size), size) + np.arange(size.sum())]
        at = np.concatenate([[0], ends])[offsets]
        lead = at[:-1][(np.diff(at) > 0)]
        lead = lead[raw[lead] == 32]              # the blank put before each text
        gone = np.zeros(len(raw) + 1, np.int64)
        gone[lead + 1] = 1
        return np.delete(raw, lead), at - np.cumsum(gone)[at]


@cache
def _codec(model: bytes) -> Codec:
    """The model's codec, made once per process."""
    return Codec(model)


def _encode(batches: Iterator[pa.RecordBatch], text_col: str, kept: list[str], model) -> Iterator[pa.RecordBatch]:
    codec = _codec(model.value)
    for batch in batches:
        for part in slices(batch, text_col, limit=1 << 20):
            ids, offsets = codec.encode(part.column(text_col))
            raw, at = text_bytes(part.column(text_col))
            back, back_at = codec.decode(ids, offsets)
            same = back_at[1:] - back_at[:-1] == np.diff(at)
            if len(back) != len(raw) or (back != raw).any():
                same &= [back[a:b].tobytes() == raw[c:d].tobytes()
                         for a, b, c, d in zip(back_at[:-1], back_at[1:], at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*part.select(kept).columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(same)],
                names=[*kept, "token_ids", "exact"])
    codec.forget()                                # the process outlives the task


def encoded(docs: DataFrame, model: bytes, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` and ``exact`` (decoding the ids gives the text back).

    ``model`` is the content of a SentencePiece model file.  Null and empty
    texts have no ids.  Characters without a piece are spelled in bytes, and
    so is U+2581, which the file format uses for blanks.  Columns of these two
    names are replaced.
    """
    docs = docs.drop("token_ids", "exact")
    kept = [c for c in docs.columns if keep_text or c != text_col]
    schema = StructType([docs.schema[c] for c in kept]
                        + [StructField("token_ids", ArrayType(IntegerType())), StructField("exact", BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_encode, text_col=text_col, kept=kept, model=shared), schema)


def _decode(batches: Iterator[pa.RecordBatch], ids_col: str, text_col: str, model) -> Iterator[pa.RecordBatch]:
    codec = _codec(model.value)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            ids = part.column(ids_col)
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            raw, offsets = codec.decode(flat.astype(np.int64), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))
            texts = [raw[a:b].tobytes().decode(errors="replace") for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text_col])


def decoded(rows: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that their ids spell; null and empty lists give an empty text."""
    rows = rows.drop(text_col)
    schema = StructType([*rows.schema.fields, StructField(text_col, StringType())])
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(partial(_decode, ids_col=ids_col, text_col=text_col, model=shared), schema)
