"""SentencePiece encoding and decoding as a weighted transducer.

The model's normaliser, pieces and byte fallback are compiled into arcs. A text
composed with them is a lattice: its nodes are (position, last piece), its arcs
are the pieces that fit there, and the encoding is the path of least weight,
weights being added along a path (the tropical semiring).

- Unigram models: a piece weighs its negative score.
- BPE models: an arc weighs 0 if merging leaves the last piece and the next one
  as they are, and infinity otherwise. A text's only path of weight 0 is what
  the merges give, because every merge that crosses a border between two pieces
  would show in those two alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import map_batches
from shoppulse.llm.memo import Memo

SPACE = "▁"
_MARKS = ".,;:!?#$%&*|()"
_BATCH_CHARS = 4_000_000


class PieceTransducer:
    """Encode and decode with the pieces of a SentencePiece model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep characters and white space as they are can be compiled")
        self._prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        kinds = proto.ModelProto.SentencePiece
        self._bpe = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        self._ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self._text = [p.piece for p in spec.pieces]
        self._score = [p.score for p in spec.pieces]
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self._unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self._out = [b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for value, i in self._bytes.items():
            self._out[i] = bytes([value])
        self._out[self._unknown] = " ⁇ ".encode()
        # The longest piece that starts with three given characters; shorter pieces need no entry.
        self._reach: dict[str, int] = {}
        for p in self._ids:
            self._reach[p[:3]] = max(len(p), self._reach.get(p[:3], 0))
        # Texts may be cut wherever no piece holds both neighbours: usually before a space
        # and between marks and other characters.
        bare = [p.lstrip(SPACE) for p in self._ids]
        if any(SPACE in p or "\n" in p and p != "\n" for p in bare):
            self._cut = re.compile(r"(?s).+")
        elif any(len({c in _MARKS for c in p}) > 1 for p in bare):
            self._cut = re.compile(r" *[^ \n]+|\n| +")
        else:
            marks = re.escape(_MARKS)
            self._cut = re.compile(rf" *(?:[^ \n{marks}]+|[{marks}]+)|\n| +")
        self._stable = Memo(self._unmerged)
        self._words = Memo(lambda word: np.array(self._path(word.replace(" ", SPACE)), "<i4").tobytes(), 400_000)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text."""
        parts = self._cut.findall(self._prefix + text) if text else []
        return np.frombuffer(b"".join(map(self._words.__getitem__, parts)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        text = b"".join(map(self._out.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text

    def _merged(self, text: str) -> list[str]:
        """Join neighbours into the best-scored piece, leftmost first, until none fits."""
        parts, ids, score = list(text), self._ids, self._score
        while len(parts) > 1:
            best, at = -math.inf, -1
            for i in range(len(parts) - 1):
                piece = ids.get(parts[i] + parts[i + 1])
                if piece is not None and score[piece] > best:
                    best, at = score[piece], i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _unmerged(self, pair: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are; for the pair's key see ``_free_path``."""
        last, piece = pair >> 24, pair & 0xFFFFFF
        parts = [self._text[last - 1], self._text[piece]] if last else [self._text[piece]]
        return self._merged("".join(parts)) == parts

    def _arcs(self, text: str, at: int) -> Iterator[tuple[int, int]]:
        """Pieces that start at a position, longest first, with their ends."""
        for end in range(min(len(text), at + self._reach.get(text[at:at + 3], 2)), at, -1):
            piece = self._ids.get(text[at:end])
            if piece is not None:
                yield piece, end

    def _fallback(self, char: str) -> list[int]:
        return [self._bytes[b] for b in char.encode()] if self._bytes else [self._unknown]

    def _path(self, text: str) -> list[int]:
        return self._free_path(text) if self._bpe else self._cheapest_path(text)

    def _free_path(self, text: str) -> list[int]:
        """Depth-first search, longest pieces first, for the path of weight 0; no other path weighs less."""
        find, reach, stable, size = self._ids.get, self._reach.get, self._stable, len(text)
        trail: list[tuple[int, int, int]] = []  # last piece + 1 (0: none), position, next end to try
        last, at, end = 0, 0, min(size, reach(text[:3], 2))
        while at < size:
            while end > at:
                piece = find(text[at:end])
                if piece is not None and stable[last << 24 | piece]:
                    break
                end -= 1
            else:
                if text[at] in self._ids:  # a dead end: shorten the piece before
                    last, at, end = trail.pop()
                    continue
                piece, end = -1, at + 1  # no piece knows this character, and none can join it
            trail.append((last, at, end - 1))
            last, at = piece + 1, end
            end = min(size, at + reach(text[at:at + 3], 2))
        ids: list[int] = []
        for (_, start, _), (piece, _, _) in zip(trail, [*trail[1:], (last, 0, 0)]):
            ids += [piece - 1] if piece else self._fallback(text[start])
        return ids

    def _cheapest_path(self, text: str) -> list[int]:
        """Shortest path by position, where weights don't depend on the last piece."""
        cost, back = [0.0] + [math.inf] * len(text), [(0, -1)] * (len(text) + 1)
        worst = min(self._score) - 10
        for at in range(len(text)):
            for piece, end in (*self._arcs(text, at), *([(-1, at + 1)] if text[at] not in self._ids else [])):
                weight = cost[at] - (self._score[piece] if piece >= 0 else worst)
                if weight < cost[end]:
                    cost[end], back[end] = weight, (at, piece)
        ids: list[list[int]] = []
        end = len(text)
        while end:
            at, piece = back[end]
            ids.append([piece] if piece >= 0 else self._fallback(text[at:end]))
            end = at
        return [i for part in reversed(ids) for i in part]


@lru_cache(maxsize=2)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept for all tasks of a Python worker."""
    return PieceTransducer(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces`` and ``decoded``. Null and empty
    texts have no pieces and decode to an empty text. Repeated rows are encoded
    again; other columns are ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = transducer(model)
        for batch in batches:
            rows, chars, keys = [], 0, batch.column(0)
            for i, text in enumerate(batch.column(1)):
                rows.append(fst.encode(text.as_py()))
                chars += len(text.as_py())
                if chars >= _BATCH_CHARS or i == len(keys) - 1:
                    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(i + 1 - len(rows), len(rows)), ids, pa.array(np.diff(ends).astype(np.int64)),
                         pa.array(map(fst.decode, rows), pa.string())], ["doc_id", "piece_ids", "n_pieces", "decoded"])
                    rows, chars = [], 0

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(source, encode, "doc_id long, piece_ids array<int>, n_pieces long, decoded string")
