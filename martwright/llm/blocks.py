"""Store a corpus as blocks of dictionary-encoded documents.

Joining on every word would shuffle several times the corpus size, with heavy skew on a few hot
keys. Instead, each block has a dictionary of its distinct words and stores documents as indices
into it. Only the dictionaries are joined, so even the most frequent word has one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, monotonically_increasing_id

from martwright.llm.arrays import sizes_to_offsets
from martwright.llm.execution import Batches, map_batches, materialize_bucketed

_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "codes": pa.binary(),
        "dictionary": pa.binary(),
    }
)


class EncodedTexts(NamedTuple):
    """Encoded texts: `dictionary[codes]` gives the words in order, `lengths` the count per text."""

    lengths: np.ndarray
    codes: np.ndarray
    dictionary: pa.Array


def encode_documents(
    docs_df: DataFrame,
    text: Column,
    tokenize: Callable[[pa.Array], EncodedTexts],
    block_bytes: int,
) -> DataFrame:
    """Encode whole documents into one row per `block_bytes` of input, with a unique `block` ID.

    `codes` and `dictionary` are compressed. The result is materialized so that retried tasks see
    the same document-to-block assignment, and bucketed so that joins on `block` do not shuffle it.
    """

    def encode_partition(batches: Batches) -> Iterator[list]:
        doc_ids, chunks, buffered_bytes = [], [], 0
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            chunks.append(tokenize(batch["text"]))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield _build_block(doc_ids, chunks)
                doc_ids, chunks, buffered_bytes = [], [], 0
        if chunks:
            yield _build_block(doc_ids, chunks)

    utf8 = make_valid_utf8(text).cast("binary")
    texts_df = docs_df.select(col("doc_id").cast("long"), utf8.alias("text"))
    blocks_df = map_batches(texts_df, encode_partition, _BLOCK_SCHEMA)
    return materialize_bucketed(
        blocks_df.withColumn("block", monotonically_increasing_id()), "block"
    )


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting one at a time to limit memory use."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first to group the mostly zero high bytes."""
    byte_planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decompress integers written by `pack_numbers`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def pack_strings(strings: list[bytes]) -> bytes:
    """Compress UTF-8 strings, terminating each with 0xFF, which never occurs in valid UTF-8."""
    return zstandard.compress(b"\xff".join([*strings, b""]))


def unpack_strings(packed: bytes) -> list[bytes]:
    """Decompress strings written by `pack_strings`."""
    return zstandard.decompress(packed).split(b"\xff")[:-1]


def _build_block(doc_ids: list[int | None], chunks: list[EncodedTexts]) -> list:
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in chunks]
    ).dictionary_encode()
    code_map = merged.indices.to_numpy()
    offsets = sizes_to_offsets([len(chunk.dictionary) for chunk in chunks])
    codes = np.concatenate(
        [code_map[start:][chunk.codes] for start, chunk in zip(offsets, chunks)]
    )

    # Assign the smallest codes to the most frequent words to improve compression.
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    rank = np.argsort(by_frequency).astype(np.int32)
    return [
        [doc_ids],
        [np.concatenate([chunk.lengths for chunk in chunks])],
        [pack_numbers(rank[codes])],
        [pack_strings(merged.dictionary.take(by_frequency).to_pylist())],
    ]
