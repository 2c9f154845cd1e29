"""Token-id files: a corpus as ids in document order, grammar-compressed shard by shard.

The files are Parquet.  A row is a shard: the ids of neighbouring documents, each followed by
an end id, compressed with a grammar of its own (see ``grammar``).  Columns:

* ``part, shard``: place in the corpus; shards in this order hold ascending document ids;
* ``doc_ids``: the documents in order;
* ``left, right, lengths``: the rules, as unsigned 32-bit and (lengths) signed 64-bit integers;
* ``symbols, ends``: the compressed ids, unsigned 32-bit, and each document's last symbol's end,
  signed 64-bit;
* ``n_tokens``: ids in the shard.

All integers are little-endian.  A document can be read alone: its symbols are a slice, and only
the rules they name are expanded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import session
from shopstream.llm import corpus
from shopstream.llm.encoding import ID_TYPE, worker_encoder
from shopstream.llm.grammar import Grammar, compress

SHARD_SCHEMA = ("part int, shard int, doc_ids array<bigint>, left binary, right binary, lengths binary, "
                "symbols binary, ends binary, n_tokens bigint")
_SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("left", pa.binary()),
    ("right", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()), ("ends", pa.binary()),
    ("n_tokens", pa.int64())])
_WIDE = np.dtype("<i8")


def shard_grammar(shard: dict) -> Grammar:
    """The grammar of one row of the files."""
    return Grammar(np.frombuffer(shard["left"], ID_TYPE), np.frombuffer(shard["right"], ID_TYPE),
                   np.frombuffer(shard["lengths"], _WIDE), np.frombuffer(shard["symbols"], ID_TYPE),
                   np.frombuffer(shard["ends"], _WIDE))


def write_token_files(docs: DataFrame, path: str, *, tokenizer_file: str, end_id: int,
                      tokens_per_shard: int = 2_000_000, bytes_per_task: int = 16 << 20) -> None:
    """Encode every whole text of ``docs`` and write the shards to the folder ``path``.

    A null or empty text is its end id alone.  Rows with a null ``doc_id`` come first, and rows
    that share a ``doc_id`` are kept, next to each other.  A shard closes at ``tokens_per_shard``
    ids, whatever the number of documents; a longer document has a shard of its own size.  Other
    columns are ignored; an empty table gives files without rows.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        texts: list[bytes] = []
        held = 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), ID_TYPE)
            g = compress(ids, np.array([len(t) // ID_TYPE.itemsize for t in texts]))
            row = {"part": part, "shard": number, "doc_ids": doc_ids, "left": g.left.astype(ID_TYPE).tobytes(),
                   "right": g.right.astype(ID_TYPE).tobytes(), "lengths": g.lengths.astype(_WIDE).tobytes(),
                   "symbols": g.symbols.astype(ID_TYPE).tobytes(), "ends": g.ends.astype(_WIDE).tobytes(),
                   "n_tokens": len(ids)}
            return pa.RecordBatch.from_pylist([row], schema=_SHARD_ARROW)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                ids += end
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // ID_TYPE.itemsize
                if held >= tokens_per_shard:
                    yield closed()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield closed()

    tasks = corpus.chunk_count(docs, "text", bytes_per_task)
    ordered = (docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
               .repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", F.length("text"), "text"))
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.mode("error").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards in the files, each with the number of ids before it (``start``)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One small row per shard of millions of ids passes through this window.
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = session.materialize(shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0))
                                               .alias("start")))
    return shards.join(corpus.broadcast_if_small(starts), ["part", "shard"])


def token_digests(shards: DataFrame) -> DataFrame:
    """Decode the shards: one row per document with the number and checksum of its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned CRC-32 of
    its ids, end id included, as little-endian unsigned 32-bit integers.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                g = shard_grammar(shard)
                lengths = np.cumsum(g.expanded_lengths(g.symbols))[g.ends - 1]
                ids = memoryview(g.expand(g.symbols).astype(ID_TYPE).tobytes())
                begins = np.concatenate(([0], lengths[:-1]))
                sums = [zlib.crc32(ids[a * ID_TYPE.itemsize:b * ID_TYPE.itemsize]) for a, b in zip(begins, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(begins + shard["start"], pa.int64()),
                     pa.array(lengths - begins, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(decoded, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files in a new shared folder and digest what they hold."""
    path = session.new_run_dir(spark, "token_files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(corpus.read_corpus(spark, tables_dir), path, tokenizer_file=tokenizer_file, end_id=2)
    return token_digests(read_token_files(spark, path))
