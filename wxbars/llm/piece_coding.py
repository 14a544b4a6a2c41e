"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are laid end to end and their suffixes sorted.  A
binary search then finds the range of suffixes that begin with a piece, and so
every place where it occurs, for all pieces at once.  The resulting edges are
sorted by position.  Starting from single characters, the best edge that spans two
neighbouring symbols of a word joins them, until no edge does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from wxbars.llm.token_cache import WordCache

SPACE = "▁"                       # how the model writes a space
NORMAL, BYTE, BPE = 1, 6, 2            # codes of the model format
ROWS_AT_ONCE = 1024
HEAD, LETTER_BITS = 3, 21              # so many letters fit one 64-bit number


def _heads(letters: np.ndarray) -> np.ndarray:
    """The first letters of each row as one number, in the order of the rows."""
    return (letters[..., 0] << 2 * LETTER_BITS) | (letters[..., 1] << LETTER_BITS) | letters[..., 2]


class PieceModel(WordCache):
    """A byte-pair model with byte fallback, read from its file."""

    words_at_once = 25_000
    cached_words = 1_000_000

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != BPE or model.normalizer_spec.precompiled_charsmap:
            raise ValueError(f"{path} is not a byte-pair model without normalisation")
        self.prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        pieces = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL]
        self.single = {ord(p): i for p, i, _ in pieces if len(p) == 1}
        self.of_byte = np.zeros(256, np.uint32)
        self.written = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.of_byte[int(p.piece[1:-1], 16)] = i
                self.written[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == NORMAL:
                self.written[i] = p.piece.replace(SPACE, " ").encode()
        longer = sorted(x for x in pieces if len(x[0]) > 1)
        self.sizes = np.array([len(p) for p, _, _ in longer])
        self.numbers = np.array([i for _, i, _ in longer])
        self.scores = np.array([s for _, _, s in longer])
        self.width = max(int(self.sizes.max()), HEAD)
        self.letters = np.zeros((len(longer), self.width), np.int64)
        for row, (p, _, _) in zip(self.letters, longer):
            row[:len(p)] = [ord(c) for c in p]
        beyond = np.arange(self.width) >= self.sizes[:, None]
        self.first_head = _heads(self.letters)
        self.last_head = _heads(np.where(beyond, (1 << LETTER_BITS) - 1, self.letters))
        self.written_pieces = pa.array(self.written, pa.large_binary())

    def encode_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and where each text's begin and the last ends.

        A word begins with its text or with the first of its spaces, since no piece
        goes on from a letter to a space.
        """
        spaced = [self.prefix + t.replace(SPACE.encode(), b" ") if t else b"" for t in texts]
        data = b"".join(spaced)
        edges = np.r_[0, np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced)))]
        space = np.frombuffer(data, np.uint8) == ord(" ")
        begins = space & ~np.r_[False, space[:-1]] if len(data) else space
        begins[edges[edges < len(data)]] = True
        starts = np.append(np.flatnonzero(begins), len(data))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        ids, counts = self.encode_flat(words)
        return ids, np.r_[0, np.cumsum(counts)][np.searchsorted(starts, edges)]

    def _suffixes(self, text: np.ndarray) -> np.ndarray:
        """Suffix array by the first `width` letters: ranks of one letter are
        combined to ranks of two, four and so on."""
        rank, covered = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1
        while covered < self.width:
            after = np.r_[rank[covered:], np.zeros(min(covered, len(rank)), np.int64)]
            rank = np.unique(rank * (len(text) + 2) + after[:len(rank)], return_inverse=True)[1] + 1
            covered *= 2
        return np.argsort(rank, kind="stable")

    def _edge(self, padded: np.ndarray, suffixes: np.ndarray, rows: np.ndarray,
              low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
        """First suffix between low and high that begins with the piece of each row,
        or the first after those."""
        columns = np.arange(self.width)
        letters, used = self.letters[rows], columns < self.sizes[rows, None]
        low, high = low.copy(), high.copy()
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going]) // 2
            found, wanted = padded[suffixes[middle, None] + columns], letters[going]
            differs = (found != wanted) & used[going]
            first = differs.argmax(axis=1)[:, None]
            less = np.take_along_axis(found, first, 1) < np.take_along_axis(wanted, first, 1)
            below = np.where(differs.any(axis=1), less[:, 0], after)
            low[going[below]] = middle[below] + 1
            high[going[~below]] = middle[~below]
        return low

    def _ranges(self, text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First suffix that begins with each piece, and the first after those.

        The first letters leave few suffixes for most pieces, and none for many.
        """
        padded = np.r_[text, np.zeros(self.width, np.int64)]
        heads = _heads(padded[suffixes[:, None] + np.arange(HEAD)])
        low = np.searchsorted(heads, self.first_head)
        high = np.searchsorted(heads, self.last_head, side="right")
        rows = np.flatnonzero((low < high) & (self.sizes > HEAD))
        begin, end = low[rows], high[rows]
        low[rows] = self._edge(padded, suffixes, rows, begin, end, False)
        high[rows] = self._edge(padded, suffixes, rows, low[rows], end, True)
        return low, high

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a piece as position * (width + 1) + length, sorted,
        and which piece it is."""
        suffixes = self._suffixes(text)
        low, high = self._ranges(text, suffixes)
        count = high - low
        at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        piece = np.repeat(np.arange(len(count)), count)
        keys = suffixes[at] * (self.width + 1) + self.sizes[piece]
        order = np.argsort(keys)
        return keys[order], piece[order]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode("utf-8", "replace").replace(" ", SPACE) for w in words]
        # Letter 0 parts the words; no piece holds it.
        text = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        keys, pieces = self._edges(text)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        word_of = np.repeat(np.arange(len(texts)), lengths)
        starts = np.arange(lengths.sum()) + word_of
        sizes, piece = np.ones(len(starts), np.int64), np.full(len(starts), -1)
        done: list[tuple[np.ndarray, ...]] = []
        while len(starts):
            # The edge that spans each symbol and the next one of its word.
            pair = np.flatnonzero(word_of[1:] == word_of[:-1])
            span = sizes[pair] + sizes[pair + 1]
            pair, span = pair[span <= self.width], span[span <= self.width]
            wanted = starts[pair] * (self.width + 1) + span
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            known = keys[at] == wanted if len(keys) else np.zeros(len(pair), bool)
            pair, span, at = pair[known], span[known], at[known]
            # Each word joins its best pair, the first of equals.
            score, word = self.scores[pieces[at]], word_of[pair]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            highest = np.maximum.reduceat(score, first) if len(first) else score
            best = np.flatnonzero(score == np.repeat(highest, np.diff(first, append=len(word))))
            best = best[np.diff(word[best], prepend=-1) > 0]
            joined = pair[best]
            sizes[joined], piece[joined] = span[best], pieces[at[best]]
            keep = np.ones(len(starts), bool)
            keep[joined + 1] = False
            # Words without a pair are finished.
            going = np.zeros(len(texts), bool)
            going[word_of[joined]] = True
            going = going[word_of]
            over = keep & ~going
            done.append((word_of[over], starts[over], piece[over]))
            keep &= going
            starts, sizes, piece, word_of = starts[keep], sizes[keep], piece[keep], word_of[keep]
        word_of, starts, piece = (np.concatenate(x) for x in zip(*done)) if done else [starts] * 3
        order = np.argsort(starts)
        return self._numbered(word_of[order], text[starts[order]], piece[order], len(words))

    def _numbered(self, word_of: np.ndarray, letter: np.ndarray, piece: np.ndarray,
                  n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the symbols; a letter without a piece becomes its bytes."""
        ids = self.numbers[piece].astype(np.uint32)
        lone = np.flatnonzero(piece < 0)
        which, inverse = np.unique(letter[lone], return_inverse=True)
        coded = [np.array([self.single[c]], np.uint32) if c in self.single else
                 self.of_byte[np.frombuffer(chr(c).encode("utf-8", "replace"), np.uint8)]
                 for c in which.tolist()]
        counts = np.ones(len(piece), np.int64)
        width = np.fromiter(map(len, coded), np.int64, len(coded))
        counts[lone] = width[inverse] if len(lone) else 0
        out = np.repeat(ids, counts)
        if len(lone):
            begin = (np.cumsum(counts) - counts)[lone]
            for i in range(int(width.max())):
                has = width[inverse] > i
                table = np.array([c[i] if len(c) > i else 0 for c in coded], np.uint32)
                out[begin[has] + i] = table[inverse[has]]
        return out, np.bincount(word_of, weights=counts, minlength=n_words).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_all(ids, np.array([0, len(ids)]))[0]

    def decode_all(self, ids: np.ndarray, edges: np.ndarray) -> list[str]:
        """The text of each run of ids between two edges."""
        pieces = self.written_pieces.take(pa.array(ids))
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else edges
        data, cuts = memoryview(pieces.buffers()[2] or b""), ends[edges].tolist()
        return [bytes(data[start:end]).removeprefix(self.prefix).decode("utf-8", "replace")
                for start, end in zip(cuts, cuts[1:])]


_MODELS: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """One model per file and worker process, kept between tasks."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """(id, pieces): the piece ids of every text, one row per input row.

    Null texts have null pieces, empty ones none.  Other columns are ignored.
    `decoded_col` adds the text that the pieces stand for, as a check of what the
    coding keeps.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column("text").to_pylist()
                missing = np.array([t is None for t in texts])
                ids, edges = model.encode_texts([t or b"" for t in texts])
                back = model.decode_all(ids, edges) if decoded_col else [None] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32)),
                                              mask=pa.array(missing)),
                     pa.array(back, pa.string(), mask=missing)], names=["id", "pieces", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(run, f"id {kind}, pieces array<int>, decoded string")
    return coded.select(F.col("id").alias(id_col), "pieces",
                        *([F.col("decoded").alias(decoded_col)] if decoded_col else []))


def decode_pieces(encoded: DataFrame, model_path: str, pieces_col: str = "pieces",
                  text_col: str = "decoded") -> DataFrame:
    """Add the text that the piece ids stand for; null pieces have none."""
    @F.pandas_udf("string")
    def decode(column):
        model = piece_model(model_path)
        return column.map(lambda ids: None if ids is None else model.decode(ids))
    return encoded.withColumn(text_col, decode(pieces_col))
