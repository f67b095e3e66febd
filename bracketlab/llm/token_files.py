"""Token ids of a corpus in flat files that training jobs can memory-map.

A folder of token files holds, for each part of the corpus:

- ``*.tokens``: ids as little-endian unsigned integers, 16 bits wide if the vocabulary
  fits and 32 otherwise, one document after the other in ascending id order;
- ``*.offsets``: where each document begins within the part, then the part's length, as
  unsigned 64-bit integers;
- ``*.documents``: the documents' ids as signed 64-bit integers (a null id: the smallest).

``parts`` is a Parquet table with one row a part: its file names, sizes and ``base``, the
number of ids in all parts before it. A document's position in the whole corpus is its
part's base plus its offset.
"""

from __future__ import annotations

import itertools
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketlab.llm import words
from bracketlab.llm.encoding import shared_encoder

NULL_ID = np.iinfo(np.int64).min
PART_SCHEMA = "part int, name string, width int, n_documents bigint, n_tokens bigint"
READ_BLOCK = 1 << 20


def _writer(folder: str, definition: str, end_id: int, width: int):
    def write(batches):
        encode, part = shared_encoder(definition), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        # Every attempt writes files of its own; only those of finished tasks get into the table.
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        n_documents = n_tokens = 0
        with (store.open_output_stream(f"{root}/{name}.tokens") as tokens,
              store.open_output_stream(f"{root}/{name}.offsets") as places,
              store.open_output_stream(f"{root}/{name}.documents") as documents):
            for batch in batches:
                documents.write(np.ascontiguousarray(batch.column(0).fill_null(NULL_ID).to_numpy(), "<i8").tobytes())
                for _, data, offsets in words.blocks(batch.column(1), 8 * words.BLOCK_BYTES):
                    ids, bounds = encode(data, offsets)
                    tokens.write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
                    places.write((n_tokens + bounds[:-1] + np.arange(len(bounds) - 1)).astype("<u8").tobytes())
                    n_documents += len(bounds) - 1
                    n_tokens += len(ids) + len(bounds) - 1
            places.write(np.array([n_tokens], "<u8").tobytes())
        encode.forget()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([name]), pa.array([width], pa.int32()),
             pa.array([n_documents]), pa.array([n_tokens])],
            names=["part", "name", "width", "n_documents", "n_tokens"])
    return write


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text whole, append ``end_id``, and write the ids below ``folder``.

    ``definition`` is the tokenizer's JSON text; ``folder`` must be new and visible to
    every executor. A null or empty text becomes the end id alone. Null ids come first;
    rows that share an id lie in the order of their texts' hashes. Other columns are
    ignored. An empty table gives parts without documents. The parts' bases are prefix
    sums over one row a part.
    """
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    order = [F.asc_nulls_first("id"), F.xxhash64("text").asc()]
    parts = (ordered.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_writer(folder, definition, end_id, 2 if size <= 1 << 16 else 4), PART_SCHEMA)).collect()
    parts.sort(key=lambda p: p["part"])
    bases = itertools.accumulate((p["n_tokens"] for p in parts), initial=0)
    rows = [(*p, base) for p, base in zip(parts, bases, strict=False)]
    docs.sparkSession.createDataFrame(rows, f"{PART_SCHEMA}, base bigint").coalesce(1).write.parquet(f"{folder}/parts")


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if store.get_file_info(path).size else np.zeros(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def _reader(folder: str):
    def read(batches):
        for part in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            tokens = _mapped(folder, f"{part['name']}.tokens", f"<u{part['width']}")
            places = _mapped(folder, f"{part['name']}.offsets", "<u8").astype(np.int64)
            documents = _mapped(folder, f"{part['name']}.documents", "<i8")
            first = 0
            while first < len(documents):
                last = int(np.searchsorted(places, places[first] + READ_BLOCK, side="right")) - 1
                last = min(max(last, first + 1), len(documents))
                bounds = places[first:last + 1]
                ids = np.ascontiguousarray(tokens[bounds[0]:bounds[-1]], "<u4")
                found = np.array(documents[first:last])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, mask=found == NULL_ID), pa.array(part["base"] + bounds[:-1]),
                     pa.array(np.diff(bounds)),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [
                         None, pa.py_buffer((bounds - bounds[0]) * 4), pa.py_buffer(ids)]).cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last
    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    parts = spark.read.parquet(f"{folder}/parts")
    tasks = max(1, parts.count())
    return parts.repartition(tasks).mapInArrow(
        _reader(folder), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
