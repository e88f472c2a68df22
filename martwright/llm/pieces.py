"""SentencePiece encoding and decoding, with a lookup table of distinct chunks for encoding.

A chunk is a word plus its leading word boundary markers. Pieces never cross chunk boundaries, so a
text's token ids are the concatenated ids of its chunks. The lookup table is hash-partitioned, and
the task that owns a chunk tokenizes it once for the whole corpus. Each document block's dictionary
is shuffled to the owner partitions, then the token ids are joined back and reassembled in order.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, concat, lit, replace, struct, when
from sentencepiece import SentencePieceProcessor

from martwright.llm.arrays import (
    balanced_batches,
    from_binary,
    from_lists,
    sizes_to_offsets,
    run_offsets,
    to_binary,
    to_lists,
)
from martwright.llm.blocks import (
    EncodedTexts,
    encode_documents,
    iter_rows,
    pack_numbers,
    pack_strings,
    unpack_numbers,
    unpack_strings,
)
from martwright.llm.columns import text_or_empty
from martwright.llm.execution import Batches, map_batches, with_computed_columns
from martwright.llm.tokenizer_files import (
    WORD_BOUNDARY_MARKER,
    load_sentencepiece_model,
    can_split_at_markers,
)
from martwright.operators.sizing import get_shuffle_partitions

# A partition's cache is cleared above this size, so too few partitions cost time, not memory.
MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_BATCH = 200_000

_REQUEST_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "block": pa.int64(),
        "slots": pa.binary(),
        "chunks": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "slots": pa.binary(),
        "sizes": pa.binary(),
        "ids": pa.binary(),
    }
)
_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})


def encode(docs: DataFrame, model_file: str, block_bytes: int = 32 << 20) -> DataFrame:
    """Return `doc_id` and `ids` for each row, matching SentencePiece's output with BOS and EOS ids.

    Null or empty text yields only those two ids, and long texts are never truncated. Rows with a
    null or duplicate `doc_id` each get their own result, other columns are ignored, and empty
    input returns no rows. Raises ValueError if the model's pieces may cross word boundary markers.
    """
    content = Path(model_file).read_bytes()
    model = load_sentencepiece_model(content)
    if not can_split_at_markers(model):
        raise ValueError(f"{model_file} rewrites text or has pieces that span words")

    normalized = replace(text_or_empty(), lit(WORD_BOUNDARY_MARKER), lit(" "))
    marked = when(text_or_empty() != "", concat(lit(" "), normalized)).otherwise("")
    blocks = encode_documents(docs, marked, _split_chunks, block_bytes)
    owners = get_shuffle_partitions(docs.sparkSession)

    requests = map_batches(
        blocks.select("block", "dictionary"),
        partial(_build_chunk_requests, owners),
        _REQUEST_SCHEMA,
    )
    partitioned_requests = requests.repartitionById(owners, col("owner").cast("int"))
    responses = map_batches(
        partitioned_requests, partial(_encode_chunk_requests, content), _RESPONSE_SCHEMA
    )
    # A block collects one result per dictionary entry, so `block_bytes` bounds the list size.
    responses_by_block = responses.groupBy("block").agg(
        collect_list(struct("slots", "sizes", "ids")).alias("answers")
    )
    joined_blocks = blocks.drop("dictionary").join(
        responses_by_block.hint("merge"), "block", "left"
    )
    return map_batches(
        joined_blocks, partial(_assemble_documents, content), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column; null ids decode to an empty string.

    Other columns pass through. An existing `decoded` column is replaced.
    """
    decoder_factory = partial(decoder, Path(model_file).read_bytes())
    return with_computed_columns(
        encoded, col("ids"), decoder_factory, pa.schema({"decoded": pa.string()})
    )


def decoder(content: bytes) -> Callable[[pa.Array], list[list[str]]]:
    """Return the batch decoder used by `decode`, for tasks that combine it with other work."""
    return partial(_decode, load_sentencepiece_model(content))


def _split_chunks(marked: pa.Array) -> EncodedTexts:
    data, text_offsets = from_binary(marked)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_chunk_start = np.ones(len(data) + 1, bool)
    is_chunk_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    chunks = to_binary(data, chunk_offsets).dictionary_encode()
    chunk_counts = np.diff(np.searchsorted(chunk_offsets, text_offsets))
    return EncodedTexts(chunk_counts, chunks.indices.to_numpy(), chunks.dictionary)


def _build_chunk_requests(owners: int, batches: Batches) -> Iterator[list]:
    """Hash-partition each block's dictionary into one row of chunks and slots per owner."""
    for row in iter_rows(batches):
        chunks = np.array(unpack_strings(row["dictionary"]), object)
        owner_ids = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64) % owners
        ).astype(int)
        order = np.argsort(owner_ids, kind="stable")
        slots_by_owner = [
            order[start:end] for start, end in pairwise(run_offsets(owner_ids[order]))
        ]
        yield [
            [owner_ids[slots[0]] for slots in slots_by_owner],
            [row["block"]] * len(slots_by_owner),
            [pack_numbers(np.diff(slots, prepend=0)) for slots in slots_by_owner],
            [pack_strings(chunks[slots]) for slots in slots_by_owner],
        ]


def _encode_chunk_requests(content: bytes, batches: Batches) -> Iterator[list]:
    """Encode the chunks requested from one partition, caching their token ids on first use."""
    model = load_sentencepiece_model(content)
    marker_only_ids = [model.piece_to_id(WORD_BOUNDARY_MARKER)]
    cache: dict[bytes, bytes] = {}

    def encode_chunks(chunks: list[bytes]) -> tuple[bytes, bytes]:
        if len(cache) > MAX_CACHED_CHUNKS:
            cache.clear()
        if uncached := [chunk for chunk in chunks if chunk not in cache]:
            # SentencePiece restores the stripped leading marker unless the remainder is empty.
            for chunk, ids in zip(
                uncached, model.encode([chunk[1:] for chunk in uncached])
            ):
                cache[chunk] = array("i", ids or marker_only_ids).tobytes()
        encoded_chunks = [cache[chunk] for chunk in chunks]
        ids = np.frombuffer(b"".join(encoded_chunks), np.intc)
        sizes = np.fromiter(map(len, encoded_chunks), np.int64) // ids.itemsize
        return pack_numbers(sizes), pack_numbers(ids)

    for batch in batches:
        responses = [
            encode_chunks(unpack_strings(request))
            for request in batch["chunks"].to_pylist()
        ]
        yield [batch["block"], batch["slots"], *zip(*responses)]


def _assemble_documents(content: bytes, batches: Batches) -> Iterator[list]:
    model = load_sentencepiece_model(content)
    bos, eos = (
        [token_id] if token_id >= 0 else []
        for token_id in (model.bos_id(), model.eos_id())
    )
    for row in iter_rows(batches):
        dictionary = _ids_by_slot(row["answers"] or [])
        dictionary = pa.concat_arrays(
            [dictionary, pa.array([bos, eos], dictionary.type)]
        )
        bos_eos_codes = [len(dictionary) - 2, len(dictionary) - 1]
        codes = unpack_numbers(row["codes"])
        lengths = np.array(row["lengths"])
        doc_offsets = sizes_to_offsets(lengths)
        for doc_slice in balanced_batches(lengths, _CHUNKS_PER_BATCH):
            boundaries = np.repeat(sizes_to_offsets(lengths[doc_slice]), 2)[1:-1]
            chunk_codes = codes[
                doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]
            ]
            delimited_codes = np.insert(
                chunk_codes, boundaries, np.resize(bos_eos_codes, len(boundaries))
            )
            ids, chunk_offsets = from_lists(dictionary.take(delimited_codes))
            yield [
                row["doc_ids"][doc_slice],
                to_lists(ids, chunk_offsets[sizes_to_offsets(lengths[doc_slice] + 2)]),
            ]


def _ids_by_slot(responses: list[dict]) -> pa.Array:
    def concatenate(parts: Iterator[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int32), *parts])

    slots = concatenate(
        np.cumsum(unpack_numbers(response["slots"])) for response in responses
    )
    sizes = concatenate(unpack_numbers(response["sizes"]) for response in responses)
    ids = concatenate(unpack_numbers(response["ids"]) for response in responses)
    return to_lists(ids, sizes_to_offsets(sizes)).take(np.argsort(slots))


def _decode(model: SentencePieceProcessor, encoded: pa.Array) -> list[list[str]]:
    ids, offsets = from_lists(encoded)
    return [
        [
            model.decode(ids[start:end].tolist()) or ""
            for start, end in pairwise(offsets)
        ]
    ]
