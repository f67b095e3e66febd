"""Tokenization of whole Arrow text columns that encodes every distinct piece once.

Byte-level and word-level tokenizers never form a token across certain places: where a
run of white space begins after a letter, digit or mark, before a space that leads a
word, and between an ASCII letter and ASCII punctuation. Texts are cut there, equal
pieces of a batch are encoded once, and ids are put together again for every text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from bracketlab.llm import words

#: Bytes that surely belong to a character other than white space: after them, and as first byte.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_LEADS = _SOLID.copy()
_LEADS[0xC3:0xE1] = _LEADS[0xE4:0xF5] = True
_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True
_MARK = _SOLID & ~_LETTER
_MARK[ord("0"):ord("9") + 1] = _MARK[ord("'")] = False


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin, with the length of ``data`` as a last entry."""
    before, after = data[:-1], data[1:]
    cut = np.zeros(len(data) + 1, bool)
    inner = cut[1:-1]
    inner |= _SOLID[before] & ((after == 0x20) | (after == 0x0A))
    inner |= _LEADS[after] & (before == 0x0A)
    leading = ((before == 0x20) | (before == 0x0A)) & _LEADS[after]
    leading[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # the next text's first byte
    cut[:-2] |= leading
    inner |= (_LETTER[before] & _MARK[after]) | (_MARK[before] & _LETTER[after])
    cut[offsets] = True
    return np.flatnonzero(cut)


def piece_strings(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The pieces as an Arrow column over the same bytes."""
    return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the elements of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


#: What a known piece takes besides its characters: text object, number and table entry.
PIECE_BYTES = 180


class PieceEncoder:
    """Ids of texts, by way of their distinct pieces.

    ``encode`` takes a list of pieces and returns all ids in a row and the number of ids
    of each piece. Pieces stay known between the batches of a task, up to about ``most_bytes``;
    beyond that the memory starts afresh, which changes the speed only.
    """

    def __init__(self, encode, most_bytes: int = 64 << 20):
        self._encode, self._most = encode, most_bytes
        self.forget()

    def forget(self) -> None:
        """Drop all known pieces. Tasks end with this, since a worker process outlives them."""
        self._bytes = 0
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        new = [piece for piece in pieces if piece not in self._known]
        if new:
            ids, counts = self._encode(new)
            self._ids = np.concatenate([self._ids, np.asarray(ids, np.uint32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            self._bytes += sum(map(len, new)) + PIECE_BYTES * len(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))

    def learn(self, texts: pa.Array) -> None:
        """Encode every new piece of a batch in one call, ahead of the texts themselves."""
        if self._bytes > self._most:
            self.forget()
        found = pa.array([], pa.string())
        for _, data, offsets in words.blocks(texts, 8 * words.BLOCK_BYTES):
            if len(data):
                pieces = piece_strings(data, cut_pieces(data, offsets)).unique()
                found = pa.concat_arrays([found, pieces]).unique()
        self._learn(found.to_pylist())

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) and where each text's begin and end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = cut_pieces(data, offsets)
        pieces = piece_strings(data, cuts).dictionary_encode()
        if self._bytes > 2 * self._most:
            self.forget()
        names = pieces.dictionary.to_pylist()
        self._learn(names)
        places = np.fromiter(map(self._known.__getitem__, names), np.int64, len(names))[pieces.indices.to_numpy()]
        starts = self._ends[places]
        lengths = self._ends[places + 1] - starts
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[gather(starts, lengths)], bounds[np.searchsorted(cuts, offsets)]


def library_encoder(definition: str) -> PieceEncoder:
    """An encoder by the tokenizers library, from the tokenizer's JSON text.

    No special tokens are added, and their strings within a text are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> tuple[list[int], np.ndarray]:
        out = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return out.ids, np.bincount(np.asarray(out.word_ids, np.int64), minlength=len(pieces))
    return PieceEncoder(encode)


_encoders: dict[str, PieceEncoder] = {}


def shared_encoder(definition: str) -> PieceEncoder:
    """The encoder of this worker process for a tokenizer definition."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = library_encoder(definition)
    return _encoders[definition]
