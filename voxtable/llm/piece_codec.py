"""SentencePiece byte-pair encoding and decoding in whole-array steps.

A text is cut before each run of spaces, across which no piece reaches. The
distinct words of a Python worker are encoded together: one flat array holds
the symbols of all of them, each round finds every word's best pair (lowest
rank, leftmost on ties), merges these pairs at once and closes the gaps, until
no word has a pair left. Decoding copies the bytes of all pieces in one gather.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.arrow_text import WordTable, binary_column, flat_text, held_by_worker, list_column, mapped, ragged, sums

SPACE = "▁"
LONG_WORD = 200
_NONE = np.int64(1) << 62

codecs.register_error("replace_each", lambda e: ("�", e.start + 1))


class PieceModel:
    """Merge table and piece bytes of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = source.get_piece_size()
        pieces = [source.id_to_piece(i) for i in range(n)]
        if any(source.is_unused(i) for i in range(n)) or source.encode("a  b") != source.encode("a ▁b"):
            raise ValueError("models with unused pieces or rewritten text are not supported")
        special = np.array([source.is_control(i) or source.is_unknown(i) for i in range(n)])
        is_byte = np.array([source.is_byte(i) for i in range(n)])
        self.end_id, self.first_byte = source.eos_id(), int(np.flatnonzero(is_byte)[0])
        ids = {p: i for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        ranks = {s: r for r, s in enumerate(sorted({-source.get_score(i) for i in ids.values()}))}
        # Characters that occur only inside longer pieces get symbols of their own, above the ids.
        symbols = dict(ids)
        for char in sorted({c for p in ids for c in p} - set(ids)):
            symbols[char] = len(pieces) + len(symbols)
        self.size = np.int64(len(pieces) + len(symbols) + 1)
        self.char_symbol = np.full(0x110000, -1, np.int64)
        self.symbol_char = {}
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.char_symbol[ord(piece)] = symbol
                self.symbol_char[symbol] = piece
        pairs = array("q")  # key, rank and result of each merge, flat to keep workers small
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.extend((left * int(self.size) + right, ranks[-source.get_score(i)], i))
        table = np.array(pairs, np.int64).reshape(-1, 3)
        self.keys, self.ranks, self.merged = np.ascontiguousarray(table[np.argsort(table[:, 0])].T)
        self.n_ids = n
        raw = [b"" if source.is_control(i) else bytes([i - self.first_byte]) if is_byte[i] else
               source.decode([i]).encode() if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.piece_sizes = np.array([len(x) for x in raw], np.int64)
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.is_byte, self.is_special = is_byte, special

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, and what it merges to; pairs that are no piece have the rank ``_NONE``."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NONE), self.merged[at]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and the number of ids of each."""
        texts = [w.decode().replace(" ", SPACE) for w in words]
        size = np.array([len(t) for t in texts], np.int64)
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbol = self.char_symbol[chars]
        word = np.repeat(np.arange(len(words)), size)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for i in np.flatnonzero(size > LONG_WORD).tolist():
            at = int(size[:i].sum())
            kept, places = self._merge_long(symbol[at:at + size[i]])
            done.append((np.full(len(kept), i), kept, chars[at + places]))
        short = size[word] <= LONG_WORD
        symbol, word, chars = symbol[short], word[short], chars[short]
        rank, out = self._rank(symbol, np.append(symbol[1:], -1))
        rank[np.flatnonzero(np.diff(word, append=-1))] = _NONE
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            place = np.where(rank < _NONE, (rank << 32) + np.arange(len(rank)), _NONE)
            best = np.minimum.reduceat(place, first)
            merging = best < _NONE
            if not merging.all():
                ended = np.repeat(~merging, np.diff(first, append=len(word)))
                done.append((word[ended], symbol[ended], chars[ended]))
                at = (best[merging] & 0xFFFFFFFF) - np.cumsum(ended)[best[merging] & 0xFFFFFFFF]
                stay = ~ended
                symbol, word, chars, rank, out = symbol[stay], word[stay], chars[stay], rank[stay], out[stay]
            else:
                at = best & 0xFFFFFFFF
            if not len(symbol):
                break
            symbol[at] = out[at]
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            symbol, word, chars, rank, out = symbol[stay], word[stay], chars[stay], rank[stay], out[stay]
            touched = np.concatenate((at, at[at > 0] - 1))
            after = np.minimum(touched + 1, len(symbol) - 1)
            new_rank, out[touched] = self._rank(symbol[touched], symbol[after])
            rank[touched] = np.where((word[touched] == word[after]) & (after > touched), new_rank, _NONE)
        if not done:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        word, symbol, chars = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._finish(word[order], symbol[order], chars[order], len(words))

    def _finish(self, word: np.ndarray, symbol: np.ndarray, chars: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become the ids of their bytes."""
        missing = (symbol < 0) | (symbol >= self.n_ids)
        if not missing.any():
            return symbol.astype(np.uint32), np.bincount(word, minlength=n)
        width = np.where(missing, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), 1)
        ids = np.repeat(symbol, width)
        raw = chars[missing].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(missing, width)] = np.frombuffer(raw, np.uint8).astype(np.int64) + self.first_byte
        return ids.astype(np.uint32), np.bincount(np.repeat(word, width), minlength=n)

    def _merge_long(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same merges for one long word, taken from a heap instead of a search in each round."""
        rank, out = self._rank(symbol[:-1], symbol[1:])
        held, after, before = symbol.tolist(), list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        heap = [(r, i, held[i], held[i + 1], o) for i, (r, o) in enumerate(zip(rank.tolist(), out.tolist())) if r < _NONE]
        heapq.heapify(heap)
        pair = {k: v for k, v in zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))}
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if held[i] != left or j >= len(held) or held[j] != right:
                continue
            held[i], held[j], after[i] = merged, None, after[j]
            if after[j] < len(held):
                before[after[j]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(held)
                if b < len(held) and held[a] >= 0 and held[b] >= 0 and (found := pair.get(held[a] * int(self.size) + held[b])):
                    heapq.heappush(heap, (found[0], a, held[a], held[b], found[1]))
        places = np.array([i for i, s in enumerate(held) if s is not None], np.int64)
        return np.array([held[i] for i in places.tolist()], np.int64), places

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all rows and their offsets. The space put before each text is taken off again."""
        size = self.piece_sizes[ids]
        starts = self.piece_starts[ids]
        shown = np.flatnonzero(~self.is_special[ids])
        at = np.searchsorted(shown, offsets[:-1])
        rows = np.flatnonzero(at < np.searchsorted(shown, offsets[1:]))
        first = shown[at[rows]]
        # Special ids before the first piece keep its space only if they show text themselves.
        first = first[(size[first] > 0) & (self.piece_bytes[starts[first]] == 32) & ~self.is_byte[ids[first]]]
        size[first] -= 1
        starts[first] += 1
        data = self.piece_bytes[ragged(starts, size)]
        ends = np.concatenate(([0], np.cumsum(size)))[offsets]
        if self.is_byte[ids].any():
            try:
                data.tobytes().decode()
            except UnicodeDecodeError:
                raw = data.tobytes()
                texts = [raw[a:b].decode(errors="replace_each").encode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        return data, ends


def _loaded(model: bytes) -> tuple[PieceModel, WordTable]:
    def load() -> tuple[PieceModel, WordTable]:
        pieces = PieceModel(model)
        return pieces, WordTable(pieces.encode_words, np.uint32, 1 << 19)

    return held_by_worker(hashlib.sha256(model).hexdigest(), load)


def _with_leading_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text that isn't empty, with a space before it; the sign for a space is a space too."""
    raw = data.tobytes()
    if SPACE.encode() in raw:
        texts = [raw[a:b].replace(SPACE.encode(), b" ") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    full = np.diff(offsets) > 0
    moved = offsets + np.concatenate(([0], np.cumsum(full)))
    out = np.full(int(moved[-1]), 32, np.uint8)
    inner = np.ones(len(out), bool)
    inner[moved[:-1][full]] = False
    out[inner] = data
    return out, moved


def encode_pieces(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text and the end id, as the model's own library gives them.

    Null and empty texts have the end id alone. A column already named
    ``ids_column`` is replaced.
    """
    return mapped(docs, f"`{ids_column}` array<int>", lambda part: [_encode(model, part.column(text_column))], size_by=text_column)


def decode_pieces(docs: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's ids; a null list gives an empty text."""
    return mapped(docs, f"`{text_column}` string", lambda part: [_decode(model, part.column(ids_column))])


def _encode(model: bytes, column: pa.Array) -> pa.Array:
    pieces, table = _loaded(model)
    data, offsets = _with_leading_space(*flat_text(column))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    cut[offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    found = table.lookup(data, starts, np.diff(starts, append=len(data)))
    ends = np.cumsum(sums(table.counts(found), np.searchsorted(starts, offsets)) + 1)
    ids = np.full(int(ends[-1]), pieces.end_id, np.int32)
    inner = np.ones(len(ids), bool)
    inner[ends - 1] = False
    ids[inner] = table.values(found)
    return list_column(ids, np.concatenate(([0], ends)))


def _decode(model: bytes, column: pa.Array) -> pa.Array:
    pieces, _ = _loaded(model)
    parts, step = [], max(1, int(len(column) * (1 << 20) / max(1, len(column.flatten()))))
    for start in range(0, len(column), step):
        part = column.slice(start, step)
        counts = pc.fill_null(part.value_lengths(), 0).to_numpy(zero_copy_only=False)
        data, offsets = pieces.decode(part.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(counts))))
        parts.append(binary_column(data, offsets, pa.string()))
    return pa.concat_arrays(parts)


def round_trip(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``: each text encoded, and the text that its ids decode to.

    Both are made in one pass, so that a task needs one Python worker only.
    """
    def run(part: pa.RecordBatch) -> list[pa.Array]:
        ids = _encode(model, part.column(text_column))
        return [ids, _decode(model, ids)]

    return mapped(docs, "ids array<int>, decoded string", run, size_by=text_column).withColumn("n_tokens", F.size("ids").cast("long"))
