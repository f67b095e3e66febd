"""Ranked lexical search: the best documents for each query text, by branch and bound on term tries.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. One
pass over the texts keeps each document's counts of the terms that occur in any query. The
documents of a task are then put into a trie: their terms, the most frequent first, share
paths as in an FP-tree. Every subtree knows the largest count of each term and the smallest
length measure below it, which bounds the score of any document in it. For each query the trie
is walked depth first, the most promising branch first, and a branch whose bound stays below
the tenth best score so far is not entered.

Scores are whole numbers, so the order is the same on every cluster. A text of any length is
read in slices; only its counts stay in memory.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bracketlab.llm import words
from bracketlab.llm.storage import saved

#: Queries are taken in blocks of at most so many, with about so many different terms.
BLOCK_QUERIES, BLOCK_TERMS = 256, 16_384
#: Documents of a trie, of a leaf, and cells (nodes by terms) of its table of maxima.
TRIE_DOCUMENTS, LEAF_DOCUMENTS, TRIE_CELLS = 4096, 32, 1 << 26

#: Bytes of terms in lower case; all others as a space.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _a, _b in (("0", "9"), ("A", "Z"), ("a", "z")):
    _TERM_BYTES[ord(_a):ord(_b) + 1] = words.LOWER[ord(_a):ord(_b) + 1]
_TERM_BYTES[0x80:] = np.arange(0x80, 0x100)


def term_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the terms of all texts: the first text's index, the hashes, and where each text's
    begin. A text longer than a block comes in several slices under the same index."""
    for at, data, offsets in words.blocks(texts):
        while len(data):
            end = len(data)
            if end > 2 * words.BLOCK_BYTES:  # a long text alone: cut between two terms
                gaps = np.flatnonzero(_TERM_BYTES[data[words.BLOCK_BYTES:2 * words.BLOCK_BYTES]] == 0x20)
                end = words.BLOCK_BYTES + int(gaps[0]) if len(gaps) else end
            piece = _TERM_BYTES[data[:end]]
            starts, ends, first = words.find_words(piece, np.minimum(offsets, end))
            yield at, words.hash_words(piece, starts, ends), first
            data, offsets = data[end:], np.maximum(offsets - end, 0)


def _counts(vocabulary: np.ndarray):
    """Mapper to each document's length in terms and its counts of the vocabulary's terms."""
    def count(batches):
        for batch in batches:
            n = np.zeros(batch.num_rows, np.int64)
            keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for at, hashes, first in term_slices(batch.column(1)):
                per_text = np.diff(first)
                n[at:at + len(per_text)] += per_text
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[term] == hashes
                row = np.repeat(np.arange(at, at + len(per_text)), per_text)
                found, times = np.unique((row * len(vocabulary) + term)[known], return_counts=True)
                keys.append(found)
                counts.append(times)
            key, place = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)
            bounds = np.searchsorted(key, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n),
                 pa.ListArray.from_arrays(bounds, (key % len(vocabulary)).astype(np.int32)),
                 pa.ListArray.from_arrays(bounds, times)], names=["id", "n", "terms", "counts"])
    return count


def contribution(counts: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term with weight 1 adds to a score; grows with its count, falls with the length measure."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * measure)


class Trie:
    """Documents by their term vectors, sorted so that every subtree is a range of documents.

    ``terms`` (the most frequent is 0) and ``counts`` hold the documents' vectors one after the
    other and ``bounds`` where they begin; no vector is empty.
    """

    def __init__(self, terms: np.ndarray, counts: np.ndarray, bounds: np.ndarray, measure: np.ndarray, n_terms: int):
        flat = terms.astype(">u4").tobytes()
        paths = [flat[4 * a:4 * b] for a, b in itertools.pairwise(bounds.tolist())]
        self.order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        lengths = np.diff(bounds)[self.order]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(bounds[:-1][self.order] - self.starts[:-1], lengths) + np.arange(len(terms))
        self.terms, counts, measure = terms[take], counts[take], measure[self.order]
        self.parts = contribution(counts, np.repeat(measure, lengths))
        self._lengths = lengths
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow()
        highest = np.zeros((len(self.ranges), n_terms), np.int64)
        lowest = np.zeros(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):  # children come after their parent
            a, b = self.ranges[node]
            if self.children[node]:
                highest[node] = highest[self.children[node]].max(axis=0)
            else:
                np.maximum.at(highest[node], self.terms[self.starts[a]:self.starts[b]],
                              counts[self.starts[a]:self.starts[b]])
            lowest[node] = measure[a:b].min()
        self.highest = contribution(highest, lowest[:, None])

    def _add(self, a: int, b: int) -> int:
        self.ranges.append((a, b))
        self.children.append([])
        return len(self.ranges) - 1

    def _grow(self) -> None:
        """Split the documents where their paths part; small neighbouring branches share a leaf."""
        open_nodes = [(self._add(0, len(self._lengths)), 0)]
        while open_nodes:
            node, depth = open_nodes.pop()
            a, b = self.ranges[node]
            edges = [a, b]
            while len(edges) == 2 and b - a > LEAF_DOCUMENTS and depth < self._lengths[a:b].max():
                inside = depth < self._lengths[a:b]
                step = np.where(inside, self.terms[np.minimum(self.starts[a:b] + depth, len(self.terms) - 1)], -1)
                edges = [a, *(a + 1 + np.flatnonzero(np.diff(step))).tolist(), b]
                depth += 1
            if len(edges) == 2:
                continue
            left = a
            for begin, end in itertools.pairwise(edges):
                if end - begin > LEAF_DOCUMENTS:
                    if left < begin:
                        self.children[node].append(self._add(left, begin))
                    child = self._add(begin, end)
                    self.children[node].append(child)
                    open_nodes.append((child, depth))
                    left = end
                elif end - left > LEAF_DOCUMENTS:
                    self.children[node].append(self._add(left, begin))
                    left = begin
            if left < b:
                self.children[node].append(self._add(left, b))

    def search(self, weights: np.ndarray, bounds: list[float], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scores (places in the input, scores) leaf by leaf, the most promising branch first.

        ``bounds`` holds every node's bound for this query. Send the least score that still
        matters back after each leaf; ``least`` is the first.
        """
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] < least:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            a, b = self.ranges[node]
            begin, end = self.starts[a], self.starts[b]
            gain = weights[self.terms[begin:end]] * self.parts[begin:end]
            least = yield self.order[a:b], np.add.reduceat(gain, self.starts[a:b] - begin)


def _rank_key(found: tuple) -> tuple:
    score, doc = found
    return -score, doc is None, doc


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], rank: np.ndarray, documents: int, terms: int, k: int):
    """Mapper to the task's ``k`` best documents for each query."""
    def search(batches):
        weights = np.zeros((len(queries), len(rank)), np.int64)
        for row, (places, weight) in zip(weights, queries, strict=True):
            row[rank[places]] = weight
        as_float = weights.T.astype(np.float64)  # scores stay far below 2^53, so products are exact
        size = max(LEAF_DOCUMENTS, min(TRIE_DOCUMENTS, TRIE_CELLS // (4 * len(rank))))
        best: list[list[tuple]] = [[] for _ in queries]
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, size):
                rows = batch.slice(at, size)
                ids = rows.column(0).to_pylist()
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(rows.column(2)).to_numpy())])
                term = rank[rows.column(2).flatten().to_numpy()]
                order = np.lexsort((term, np.repeat(np.arange(len(ids)), np.diff(bounds))))
                measure = 25 + 75 * rows.column(1).to_numpy() * documents // terms
                trie = Trie(term[order], rows.column(3).flatten().to_numpy()[order], bounds, measure, len(rank))
                limits = (trie.highest.astype(np.float64) @ as_float).T.tolist()
                for row, limit, found in zip(weights, limits, best, strict=True):
                    least = found[-1][0] if len(found) == k else 1
                    walk = trie.search(row, limit, least)
                    step = next(walk, None)
                    while step is not None:
                        places, scores = step
                        good = scores >= least
                        if good.any():
                            found += zip(scores[good].tolist(), [ids[i] for i in places[good]], strict=True)
                            found.sort(key=_rank_key)
                            del found[k:]
                            least = found[-1][0] if len(found) == k else 1
                        try:
                            step = walk.send(least)
                        except StopIteration:
                            step = None
        columns = list(zip(*[(q, doc, score) for q, found in enumerate(best) for score, doc in found], strict=True))
        if columns:
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], id_type), pa.array(columns[2], pa.int64())],
                names=["query", "doc", "score"])
    return search


def _query_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Queries with their distinct term hashes and how often each occurs, in blocks of limited size."""
    block, terms = [], 0
    for item in items.distinct().toLocalIterator():
        parts = [hashes for _, hashes, _ in term_slices(pa.array([item["text"]], pa.large_string()))]
        hashes, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
        if not len(hashes):
            continue
        if block and (len(block) == BLOCK_QUERIES or terms + len(hashes) > BLOCK_TERMS):
            yield block
            block, terms = [], 0
        block.append((item["id"], hashes, times))
        terms += len(hashes)
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple], k: int, item_type: str) -> DataFrame | None:
    spark, doc_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    vocabulary = np.unique(np.concatenate([hashes for _, hashes, _ in block]))
    counted = saved(docs.mapInArrow(
        _counts(vocabulary), f"id {doc_type}, n bigint, terms array<int>, counts array<bigint>"), "term-counts")
    documents, terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holders = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()])
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(vocabulary))
    places = [np.searchsorted(vocabulary, hashes) for _, hashes, _ in block]
    queries = [(p, weight[p] * times) for p, (_, _, times) in zip(places, block, strict=True)]
    found = counted.where("size(terms) > 0").mapInArrow(
        _searcher(queries, rank, documents, terms, k), f"query int, doc {doc_type}, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    names = spark.createDataFrame([(i, item) for i, (item, _, _) in enumerate(block)], f"query int, item {item_type}")
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item", "rank", "doc", "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query item, best first:
    the item's id, ``rank`` from 1, the document's id and ``score``.

    Equal scores rank by ascending document id, null ids last. Null, blank or symbol-only texts
    have no terms: such documents are never found and such items get no rows. Repeated documents
    rank each on their own, equal items are searched once, and items that share an id but not a
    text get a list each. Other columns are ignored; without documents or items there are no rows.
    """
    source = docs.select(F.col(doc_col).alias("id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    item_type = queries.schema["id"].dataType.simpleString()
    result = docs.sparkSession.createDataFrame(
        [], f"item {item_type}, rank int, doc {source.schema['id'].dataType.simpleString()}, score bigint")
    for block in _query_blocks(queries):
        found = _search_block(source, block, k, item_type)
        result = result if found is None else result.union(found)
    return result.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(doc_col), "score")
