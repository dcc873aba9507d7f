"""SentencePiece encoding and decoding in numpy batches.

A text falls into segments that no piece crosses: runs of spaces with the letters
after them.  Segments of equal length advance together: rolling hashes give the
key of any substring, which is looked up among the sorted piece keys, and the
best choice is a vectorised maximum.

A unigram model is encoded by Viterbi search: at each position the best piece
that ends there, with its start as backpointer.  For a byte-pair model the highest
sum of scores is not the model's own encoding, so there the same keys and maxima
choose the merge of highest score in each segment, again and again."""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from .rows import derive, quoted

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
LONG = 48           # longer segments are merged one by one, in time n log n
CACHED = 400_000    # segments whose ids a worker remembers


def rolling(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row of code points."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    letters = (codes.astype(np.uint64) + np.uint64(1)) * MIX
    letters ^= letters >> np.uint64(31)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + letters[:, i]
    return out


def code_rows(segments: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32).reshape(-1, length)


class PieceTable:
    """Pieces by hash, with scores and ids, and the 256 byte pieces."""

    def __init__(self, pieces: list[tuple[str, float, int]], bytes_from: int, texts: list[bytes], merges: bool):
        self.bytes_from, self.texts, self.merges = bytes_from, texts, merges
        keys = np.array([rolling(code_rows([p], len(p)))[0, -1] for p, _, _ in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array([s for _, s, _ in pieces])[order]
        self.ids = np.array([i for _, _, i in pieces], np.int32)[order]
        self.longest = max(len(p) for p, _, _ in pieces)
        self.powers = np.ones(2, np.uint64)

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a .model file, whose pieces with scores of merge ranks (whole numbers
        from 0 down) mark a byte-pair model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = [(model.id_to_piece(i), model.get_score(i), i) for i in plain]
        texts = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                 else b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in size]
        return cls(pieces, next(i for i in size if model.is_byte(i)), texts,
                   all(score == int(score) for _, score, _ in pieces))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Places of ``hashes`` in the table, -1 where there is no such piece."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def part(self, prefix: np.ndarray, rows, start, end) -> np.ndarray:
        """Hashes of the substrings from ``start`` to ``end``."""
        if len(self.powers) < prefix.shape[1]:
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(prefix.shape[1], BASE)], dtype=np.uint64)
        return prefix[rows, end] - prefix[rows, start] * self.powers[end - start]

    def viterbi(self, codes: np.ndarray) -> np.ndarray:
        """Token ends of the best segmentation of each row: a mask over positions 1 to n.
        A character without a piece costs more than any piece."""
        n_rows, n = codes.shape
        prefix, rows = rolling(codes), np.arange(n_rows)
        best, back = np.zeros((n_rows, n + 1)), np.zeros((n_rows, n + 1), np.int64)
        for end in range(1, n + 1):
            starts = np.arange(max(0, end - self.longest), end)
            at = self.look_up(self.part(prefix, rows[:, None], starts[None, :], np.full((1, len(starts)), end)))
            missing = np.where(starts == end - 1, self.scores.min() - 10, -np.inf)
            total = best[:, starts] + np.where(at >= 0, self.scores[at], missing[None, :])
            choice = total.argmax(1)
            best[:, end], back[:, end] = total[rows, choice], starts[choice]
        ends, at = np.zeros((n_rows, n + 1), bool), np.full(n_rows, n)
        while at.any():
            ends[rows, at] = True
            at = back[rows, at]
        return ends[:, 1:] if n else ends

    def merged(self, codes: np.ndarray) -> np.ndarray:
        """Token ends, as above, after merging in each row the pair whose union has the
        highest score, leftmost first, until no union is a piece."""
        n_rows, n = codes.shape
        prefix, ends = rolling(codes), np.ones((n_rows, n + 1), bool)
        left = np.tile(np.arange(-1, n), (n_rows, 1))       # neighbouring token ends of each
        right = np.tile(np.arange(1, n + 2), (n_rows, 1))

        def union(rows, cut):       # score of the piece over both sides of a cut, if it is one
            inner = (cut > 0) & (cut < n)
            rows, at = rows[inner], cut[inner]
            found = self.look_up(self.part(prefix, rows, left[rows, at], right[rows, at]))
            score[rows, at] = np.where(found >= 0, self.scores[found], -np.inf)

        score = np.full((n_rows, n + 1), -np.inf)
        union(np.repeat(np.arange(n_rows), n - 1), np.tile(np.arange(1, n), n_rows))
        rows = np.arange(n_rows)
        while len(rows):
            cut = score[rows].argmax(1)
            merges = score[rows, cut] > -np.inf
            rows, cut = rows[merges], cut[merges]
            start, end = left[rows, cut], right[rows, cut]
            ends[rows, cut], score[rows, cut] = False, -np.inf
            right[rows, start], left[rows, end] = end, start
            union(rows, start)
            union(rows, end)
        return ends[:, 1:]

    def merged_long(self, codes: np.ndarray) -> np.ndarray:
        """``merged`` for one long row, with the open merges in a heap."""
        n, prefix, zero = codes.shape[1], rolling(codes), np.zeros(1, np.int64)
        left, right = list(range(-1, n)), list(range(1, n + 2))     # neighbouring cuts of each cut
        heap: list[tuple[float, int, int, int]] = []

        def offer(cuts: list[int]) -> None:
            a, b = np.array([left[c] for c in cuts]), np.array([right[c] for c in cuts])
            at = self.look_up(self.part(prefix, zero, a, b))
            for c, k, start, end in zip(cuts, at, a, b):
                if k >= 0:
                    heapq.heappush(heap, (-self.scores[k], int(start), c, int(end)))

        offer(list(range(1, n)))
        cut = np.ones((1, n + 1), bool)
        while heap:
            _, start, c, end = heapq.heappop(heap)
            if cut[0, c] and left[c] == start and right[c] == end:
                cut[0, c], right[start], left[end] = False, end, start
                if near := [x for x in (start, end) if 0 < x < n]:
                    offer(near)
        return cut[:, 1:]

    def encode_segments(self, segments: list[str]) -> dict[str, bytes]:
        """Ids of each segment, as the bytes of 32-bit integers."""
        by_length, out = defaultdict(list), {}
        for segment in segments:
            by_length[len(segment)].append(segment)
        for length, same in by_length.items():
            for start in range(0, len(same), step := max(1, 200_000 // length) if length <= LONG else 1):
                some = same[start:start + step]
                codes = code_rows(some, length)
                ends = (self.viterbi if not self.merges else self.merged if length <= LONG else self.merged_long)(codes)
                row, end = np.nonzero(ends)
                end = end + 1
                begin = np.where(np.r_[True, row[1:] != row[:-1]], 0, np.r_[0, end[:-1]])
                at = self.look_up(self.part(rolling(codes), row, begin, end))
                ids = np.where(at >= 0, self.ids[at], -1).astype(np.int32)
                bounds = np.searchsorted(row, np.arange(len(some) + 1)).tolist()
                packed, strange = ids.tobytes(), set(row[ids < 0].tolist())
                for k, segment in enumerate(some):
                    first, last = bounds[k], bounds[k + 1]
                    if k not in strange:
                        out[segment] = packed[4 * first:4 * last]
                    else:       # characters without a piece are spelt in bytes
                        out[segment] = np.array([
                            i for one, a, z in zip(ids[first:last].tolist(), begin[first:last], end[first:last])
                            for i in ([one] if one >= 0 else [self.bytes_from + b for b in segment[a:z].encode()])
                        ], np.int32).tobytes()
        return out

    def encoder(self):
        """A function from a list of texts to their id arrays, which remembers segments."""
        known: dict[str, bytes] = {}

        def encode(texts: list[str | None]) -> list[np.ndarray | None]:
            split = [SEGMENT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
            if len(known) > CACHED:
                known.clear()
            new = {s for segments in split for s in segments if s not in known}
            known.update(self.encode_segments(list(new)))
            return [None if t is None else np.frombuffer(b"".join([known[s] for s in segments]), np.int32)
                    for t, segments in zip(texts, split)]
        return encode

    def decode(self, ids: np.ndarray | list | None) -> str | None:
        """The text of ``ids``, without the space that encoding puts in front."""
        if ids is None:
            return None
        text = b"".join([self.texts[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_tokens(docs: DataFrame, model: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``exact``, whether they decode to the very text.

    ``model`` is the path of a .model file on the driver; by default the 32k byte-pair
    model in the folder TOKENIZER_DIR.  A null text has null ids, an empty one none."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model_path(model)))

    def make():
        pieces = shared.value
        encode = pieces.encoder()

        def work(texts):
            ids = encode(texts)
            return ids, [None if t is None else pieces.decode(i) == t for t, i in zip(texts, ids)]
        return work

    return derive(docs, [quoted(text_col)], {"token_ids": "array<int>", "exact": "boolean"}, make)


def with_text(tokens: DataFrame, model: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text of their ids; null for null ids."""
    shared = tokens.sparkSession.sparkContext.broadcast(PieceTable.load(model_path(model)))

    def make():
        pieces = shared.value
        return lambda lists: ([pieces.decode(ids) for ids in lists],)

    return derive(tokens, [quoted(ids_col)], {"decoded": "string"}, make, rows=64)
