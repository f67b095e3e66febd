"""Byte-level BPE by replaying the merges over all distinct words of a batch at once.

Instead of encoding word after word, a batch's distinct words lie in one long array of
tokens. An inverted index leads from every rank to the positions of the token pairs that
it joins. The merges are applied in rank order, each at all its positions together, and
only the pairs beside a new token are looked up and entered into the index again.

The result is that of the usual word-by-word method, which always joins the pair of
lowest rank. Should a merge bring up a pair of a lower rank than its own, which a
trained vocabulary hardly ever does, the word is encoded on its own instead.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.llm import words
from bracketlab.llm.encoding import PieceEncoder, gather

#: Ranks whose pairs are sorted into the index together.
BAND = 512
NO_RANK = np.iinfo(np.int64).max


def parse_ranks(file: str) -> dict[bytes, int]:
    """Token bytes and ranks from the text of a rank file: base64, a space, the rank."""
    pairs = (line.split() for line in file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class MergeReplay:
    """Encoder and decoder for one table of ranks and a split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        self.ranks, self._split = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                a, b = ranks.get(token[:i]), ranks.get(token[i:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self._keys = np.array(sorted(pairs), np.int64)
        self._joined = np.array([pairs[k] for k in self._keys.tolist()], np.int64)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair's joint token; a negative token marks a word's edge."""
        keys = a << 32 | np.maximum(b, 0)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (a >= 0) & (b >= 0), self._joined[at], NO_RANK)

    def encode_word(self, word: bytes) -> list[int]:
        """One word on its own: join the leftmost pair of lowest rank until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_RANK:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def encode_words(self, batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each."""
        lengths = np.array([len(w) for w in batch], np.int64)
        # Each word is followed by an edge, which belongs to no pair.
        starts = np.cumsum(lengths + 1) - lengths - 1
        data = np.frombuffer(b"\0".join(batch) + b"\0", np.uint8)
        token = self._bytes[data]
        token[starts + lengths] = -1
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        pair = np.full(len(token), NO_RANK, np.int64)
        pair[:-1] = self._rank(token[:-1], token[1:])
        alone = np.zeros(len(batch), bool)
        waiting = np.flatnonzero(pair != NO_RANK)
        while len(waiting):
            band = int(pair[waiting].min()) // BAND
            now = waiting[pair[waiting] < (band + 1) * BAND]
            now = now[np.argsort(pair[now], kind="stable")]
            ranks, firsts = np.unique(pair[now], return_index=True)
            index = {r: [p] for r, p in zip(ranks.tolist(), np.split(now, firsts[1:]), strict=True)}
            order = list(index)
            while order:
                rank = heapq.heappop(order)
                at = index.pop(rank)
                at = at[0] if len(at) == 1 else words.distinct(np.concatenate(at))
                at = self._apart(at[pair[at] == rank], after)
                if not len(at):
                    continue
                gone = after[at]
                token[at], token[gone], pair[gone] = rank, -2, NO_RANK
                after[at] = after[gone]
                before[after[at]] = at
                left = before[at]
                left = left[(left >= 0) & (token[left] >= 0)]
                touched = np.concatenate([at, left])
                new = self._rank(token[touched], token[after[touched]])
                pair[touched] = new
                found = new != NO_RANK
                touched, new = touched[found], new[found]
                if not len(new):
                    continue
                if new.min() < rank:
                    alone[np.searchsorted(starts, touched[new < rank], side="right") - 1] = True
                near = new < (band + 1) * BAND  # the rest is found when its band comes
                for r, p in zip(new[near].tolist(), touched[near].tolist(), strict=True):
                    if r not in index:
                        index[r] = []
                        heapq.heappush(order, r)
                    index[r].append(np.array([p]))
            waiting = np.flatnonzero(pair != NO_RANK)
        live = token >= 0
        counts = np.add.reduceat(live, starts) if len(batch) else lengths
        ids = token[live]
        if alone.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(alone).tolist():
                parts[i] = np.array(self.encode_word(batch[i]), np.int64)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, counts

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Drop pairs that share a token with a pair to their left, as in a run of equal tokens."""
        if len(at) > 1 and (after[at[:-1]] == at[1:]).any():
            kept, taken = [], -1
            for p, q in zip(at.tolist(), after[at].tolist(), strict=True):
                if p != taken:
                    kept.append(p)
                    taken = q
            return np.array(kept, np.int64)
        return at

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Split pieces of text by the pattern and encode their distinct words together."""
        numbers: dict[str, int] = {}
        sequence, counts = [], []
        for piece in pieces:
            found = self._split(piece)
            counts.append(len(found))
            sequence += [numbers.setdefault(word, len(numbers)) for word in found]
        batch = [word.encode() for word in numbers]
        whole = np.array([self.ranks.get(word, -1) for word in batch], np.int64)
        parts = np.flatnonzero(whole < 0)
        ids, sizes = self.encode_words([batch[i] for i in parts.tolist()])
        each = np.ones(len(batch), np.int64)
        each[parts] = sizes
        ends = np.cumsum(each)
        table = np.repeat(whole, each)
        table[table < 0] = ids
        sequence = np.array(sequence, np.int64)
        bounds = np.concatenate([[0], np.cumsum(each[sequence])])
        edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        return table[gather((ends - each)[sequence], each[sequence])], np.diff(bounds[edges])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that a sequence of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_replays: dict[tuple[str, str], tuple[MergeReplay, PieceEncoder]] = {}


def _shared(ranks: str, pattern: str) -> tuple[MergeReplay, PieceEncoder]:
    """This worker process's encoder for a rank file and a pattern."""
    if (ranks, pattern) not in _replays:
        _replays.clear()
        replay = MergeReplay(parse_ranks(ranks), pattern)
        _replays[ranks, pattern] = replay, PieceEncoder(replay.encode_pieces)
    return _replays[ranks, pattern]


def encode_column(text: Column, ranks: str, pattern: str) -> Column:
    """Token ids of a text column (``array<int>``); a null text has none."""
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _shared(ranks, pattern)[1]
        encoder.learn(texts)
        ids, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, data, offsets in words.blocks(texts, 8 * words.BLOCK_BYTES):
            found, bounds = encoder(data, offsets)
            ids.append(found.astype(np.int32))
            ends.append(ends[-1][-1] + bounds[1:])
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(ids))
    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(ids: Column, ranks: str, pattern: str) -> Column:
    """The bytes behind a column of token ids (``binary``)."""
    def decode(batch: pa.Array) -> pa.Array:
        replay = _shared(ranks, pattern)[0]
        return pa.array([None if row is None else replay.decode(row) for row in batch.to_pylist()], pa.binary())
    return F.arrow_udf(decode, "binary")(ids)


def digest_column(ids: Column, ranks: str, pattern: str) -> Column:
    """Digests of a column of ids: their number, the SHA-256 of the decimal ids joined by
    commas, and the SHA-256 of the bytes they decode to."""
    def digest(batch: pa.Array) -> pa.Array:
        replay = _shared(ranks, pattern)[0]
        names = {i: str(i) for i in replay.tokens}
        flat, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
        counts, of_ids, of_bytes = [], [], []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            row = flat[a:b].tolist()
            counts.append(len(row))
            of_ids.append(hashlib.sha256(",".join(map(names.__getitem__, row)).encode()).hexdigest())
            of_bytes.append(hashlib.sha256(replay.decode(row)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])
    return F.arrow_udf(digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(ids)


def encode_documents(docs: DataFrame, ranks: str, pattern: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every document's id and token ``ids``.

    ``ranks`` is the text of a rank file, ``pattern`` the regular expression whose matches
    are encoded separately. Null and empty texts have no ids; null and repeated document
    ids are carried along; other columns are ignored.
    """
    return docs.select(id_col, encode_column(F.col(text_col), ranks, pattern).alias("ids"))
