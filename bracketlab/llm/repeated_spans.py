"""Removal of long passages that occur earlier in the corpus, over a compacted De Bruijn graph.

A passage counts as repeated from ``SPAN_WORDS`` words on. All texts are walks through the
graph whose edges are runs of ``EDGE_WORDS`` words. Of the edges within a span only the one
with the smallest hash is looked at, so equal spans always meet at an equal edge while only
one word in eight has to be shuffled.

1. Edges that occur once are dropped: no span there is repeated.
2. Spans at one edge form a path. Where every text that uses the edge runs along the same
   path, the path is compact: one comparison of source coordinates settles all its spans.
   Equal paths are joined to their first occurrence, and all later ones are repeats.
3. At edges where texts branch (a passage begins or ends, a copy was edited), the first
   occurrence of every different path is read again, and its spans are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.llm import words
from bracketlab.llm.storage import saved

SPAN_WORDS = 20
EDGE_WORDS = 6

#: A place is a text's print (31 bits) and the span's first word; rows with one id are told apart by the print.
_PLACE_BITS = 32


def _print(text: Column) -> Column:
    return F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1))


def _paths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Paths of spans that share their smallest edge: text, first span's first word, number
    of spans, hash of the edge, and hash of the edge's place with all words covered."""
    starts, ends, first = words.find_words(data, offsets)
    hashes = words.hash_words(data, starts, ends)
    edges, n = words.hash_runs(hashes, EDGE_WORDS), len(hashes) - SPAN_WORDS + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),) * 2
    best, step = edges[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, SPAN_WORDS - EDGE_WORDS + 1):
        smaller = edges[k:k + n] < best
        step[smaller] = k
        np.minimum(best, edges[k:k + n], out=best)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    inside = text_of[:n] == text_of[SPAN_WORDS - 1:]
    at = np.arange(n) + step
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    head = np.flatnonzero(new)
    size = np.add.reduceat(inside, head) if len(head) else head
    # The words covered, as a difference of running sums that is moved to the path's begin.
    up, down = words.powers(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    covered = (sums[head + size + SPAN_WORDS - 1] - sums[head]) * down[head]
    path = words.mix(words.mix(covered + size.astype(np.uint64)) + step[head].astype(np.uint64))
    return text_of[head], head - first[text_of[head]], size, best[head], path


def _walk(batches):
    for batch in batches:
        prints = batch.column(2).to_numpy()
        for row, data, offsets in words.blocks(batch.column(1)):
            text, start, size, edge, path = _paths(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(edge.view(np.int64)), pa.array(path.view(np.int64)),
                 batch.column(0).take(pa.array(text + row)), pa.array(prints[text + row] << _PLACE_BITS | start),
                 pa.array(size.astype(np.int8))], names=["edge", "path", "id", "place", "size"])


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists and the row of each."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), counts)


def _spans(batches):
    """Hashes of the single spans on the chosen paths of each text."""
    for batch in batches:
        heads, rows = _lists(batch.column(3))
        sizes, _ = _lists(batch.column(4))
        prints = batch.column(2).to_numpy()
        for at, data, offsets in words.blocks(batch.column(1)):
            starts, ends, first = words.find_words(data, offsets)
            spans = words.hash_runs(words.hash_words(data, starts, ends), SPAN_WORDS)
            a, b = np.searchsorted(rows, [at, at + len(offsets) - 1])
            text = np.repeat(rows[a:b], sizes[a:b])
            ends_at = np.cumsum(sizes[a:b], dtype=np.int64)
            start = np.arange(len(text)) + np.repeat(heads[a:b] - ends_at + sizes[a:b], sizes[a:b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans[first[text - at] + start].view(np.int64)), batch.column(0).take(pa.array(text)),
                 pa.array(prints[text] << _PLACE_BITS | start)], names=["span", "id", "place"])


def _cut(texts: pa.Array, heads: pa.Array, sizes: pa.Array) -> pa.Array:
    """Texts without the words that the given spans cover, nor the white space after them."""
    heads, rows = _lists(heads)
    sizes, _ = _lists(sizes)
    out, counts, removed = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, data, offsets in words.blocks(texts):
        starts, _, first = words.find_words(data, offsets)
        a, b = np.searchsorted(rows, [at, at + len(offsets) - 1])
        begin = first[rows[a:b] - at] + heads[a:b]
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + sizes[a:b] + SPAN_WORDS - 1, -1)
        gone = np.cumsum(depth)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(gone)])
        counts.append(np.diff(first))
        removed.append(np.diff(total[first]))
        keep, places = data, offsets
        if gone.any():
            text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            until = np.minimum(np.append(starts[1:], len(data)), offsets[text_of + 1])
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, starts[gone], 1)
            np.add.at(edge, until[gone], -1)
            kept = np.cumsum(edge)[:-1] == 0
            places = np.concatenate([[0], np.cumsum(kept)])[offsets]
            keep = data[kept]
        out.append(pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(places.astype(np.int32)),
                                               pa.py_buffer(np.ascontiguousarray(keep))))
    return pa.StructArray.from_arrays(
        [pa.concat_arrays([pa.array([], pa.string()), *out]), pa.array(np.concatenate(counts)),
         pa.array(np.concatenate(removed))], names=["text", "n_words", "n_removed"])


def _by_text(spans: DataFrame) -> DataFrame:
    """Spans gathered per text; their number is bounded by the text's length."""
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int").alias("start"), F.col("size").cast("int").alias("size"))))
    return (spans.groupBy(F.col("id").alias("__id"), F.shiftright("place", _PLACE_BITS).alias("__print"))
            .agg(ordered.alias("s")).select("__id", "__print", F.col("s.start").alias("__starts"),
                                            F.col("s.size").alias("__sizes")))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``cut`` added: ``text`` without repeats, ``n_words``, ``n_removed``.

    A word goes if it lies in 20 consecutive words of its document that also start earlier:
    in a document with a smaller id or before it in the same one. Repeats are judged on the
    texts as given. Whatever is not removed stays as it was. A null text gives an empty one.
    Null ids come first; different texts with one id have a fixed order by their hashes, and
    rows equal in id and text are one document, so neither removes the other's words.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _print(F.col(text_col)).alias("print"))
    kind = own.schema["id"].dataType.simpleString()
    walks = own.mapInArrow(_walk, f"edge bigint, path bigint, id {kind}, place bigint, size tinyint")
    busy = walks.groupBy("edge").count().where("count > 1").select("edge")
    walks = saved(walks.join(busy, "edge"), "repeated-edges")

    here = F.struct("id", "place")
    first = walks.groupBy("edge", "path").agg(F.min(here).alias("first"))
    branching = first.groupBy("edge").count().where("count > 1").select("edge")
    first = first.join(branching.withColumn("branching", F.lit(True)), "edge", "left")
    placed = saved(walks.join(first, ["edge", "path"]).where((here != F.col("first")) | F.col("branching"))
                   .select("id", "place", "size", (here != F.col("first")).alias("later")), "repeated-paths")

    def joined(texts: DataFrame, spans: DataFrame, id_name: str, print_of: Column, how: str) -> DataFrame:
        return texts.join(_by_text(spans), F.col(id_name).eqNullSafe(F.col("__id")) & (print_of == F.col("__print")), how)

    open_paths = placed.where("NOT later").select("id", "place", "size").distinct()
    spans = joined(own, open_paths, "id", F.col("print"), "inner").select(
        "id", "text", "print", "__starts", "__sizes").mapInArrow(_spans, f"span bigint, id {kind}, place bigint")
    spans = saved(spans.distinct(), "open-spans")
    first = spans.groupBy("span").agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = spans.join(first, "span").where(here != F.col("first")).select("id", "place", F.lit(1).alias("size"))
    repeats = placed.where("later").select("id", "place", F.col("size").cast("int")).union(single).distinct()
    without = F.arrow_udf(_cut, "text string, n_words bigint, n_removed bigint")
    cut = joined(docs, repeats, id_col, _print(F.col(text_col)), "left")
    return cut.select(*[docs[c] for c in docs.columns],
                      without(F.col(text_col), F.col("__starts"), F.col("__sizes")).alias("cut"))
