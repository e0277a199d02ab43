"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each partition tokenizes and packs its documents in a single pass, with a fixed number of open bins.
Only bins still open at the end of a partition are shuffled, to be merged with those of other partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termwise.llm.best_fit import BestFitPacker, DocumentChunk, PackingBin
from termwise.llm.corpus import store, select_texts
from termwise.llm.tokens import TOKEN_ID_DTYPE, Encoder
from termwise.llm.words import to_utf8_bytes, slice_batches

_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
            pa.int64(),
        ),
        "ids": pa.binary(),
    }
)
# Sequence ID bit layout, high to low: partition ID, a flag for leftover bins, and a counter.
_PARTITION_SHIFT, _LEFT_OVER = 33, 1 << 32
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingOptions:
    """Options for sequence packing. Sequences hold up to `capacity` tokens, and each document ends with `end_id`.

    Each partition keeps `open_windows` bins open. If a document fits in none of them, the fullest is
    emitted; if that bin has more than `max_padding` free slots, the document is first split to fill it.
    One task merges the leftover bins of `merged_partitions` partitions, leaving one partial sequence.
    """

    capacity: int = 4096
    end_id: int = 2
    open_windows: int = 32
    max_padding: int = 16
    merged_partitions: int = 16

    def packer(self) -> BestFitPacker:
        return BestFitPacker(self.capacity, self.open_windows, self.max_padding)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document chunk.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.
    `tokenizer_path` is a local JSON file in the `tokenizers` library format. `start` is the chunk's token
    offset in its document, and `offset` is its token offset in its sequence. `ids` holds little-endian
    uint32 token IDs. Every token belongs to exactly one chunk. Sequence IDs are unique but not
    consecutive, and the layout depends on the input partitioning. Best-fit ties go to the oldest bin.

    Null or empty text yields only the end token, and long text spans as many sequences as needed.
    Duplicate rows and rows with a null ID are each packed. Empty input returns an empty result.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    chunks = store(
        select_texts(docs).mapInArrow(
            partial(_pack_partition, tokenizer, options), schema
        ),
        "pieces",
    )
    is_leftover = F.expr(f"sequence_id & {_LEFT_OVER} != 0")
    repacked = (
        chunks.where(is_leftover)
        .selectExpr(
            "*",
            f"shiftright(sequence_id, {_PARTITION_SHIFT}) DIV {options.merged_partitions} AS merger",
        )
        .groupBy("merger")
        .applyInArrow(lambda leftovers: _repack_leftovers(leftovers, options), schema)
    )
    return chunks.where(~is_leftover).union(repacked)


def assemble_sequences(
    chunks: DataFrame, capacity: int = PackingOptions.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per `sequence_id`, with its `n_tokens` and `ids`.

    Sequences are padded to `capacity` unless their length is a power of two, which already batches well.
    """
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens)"
    concatenated_ids = (
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))"
    )
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.expr("sum(length) AS n_tokens"),
            F.expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"concat({concatenated_ids}, unhex(repeat('{pad_hex}', {pad_length}))) AS ids",
        )
    )


def _pack_partition(
    tokenizer: Broadcast, options: PackingOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers cache broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    packer = options.packer()
    end_token = np.array([options.end_id], TOKEN_ID_DTYPE)
    documents = (
        DocumentChunk(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))
        for batch in slice_batches(batches, _SLICE_BYTES)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            encoder.encode(to_utf8_bytes(batch["text"])),
            strict=True,
        )
    )
    first_sequence_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
    yield from _to_record_batches(
        chain.from_iterable(map(packer.place, documents)), first_sequence_id
    )
    yield from _to_record_batches(packer.windows, first_sequence_id + _LEFT_OVER)


def _repack_leftovers(leftovers: pa.Table, options: PackingOptions) -> pa.Table:
    """Repack chunks from open bins, longest first, reusing the first partition's leftover sequence ID range."""
    rows = leftovers.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    chunks = (
        DocumentChunk(
            row["doc_id"],
            row["doc_tokens"],
            row["start"],
            np.frombuffer(row["ids"], TOKEN_ID_DTYPE),
        )
        for row in rows.to_pylist()
    )
    packer = options.packer()
    bins = [*chain.from_iterable(map(packer.place, chunks)), *packer.drain()]
    return pa.Table.from_batches(
        _to_record_batches(bins, min(rows["sequence_id"].to_pylist())), _CHUNK_SCHEMA
    )


def _to_record_batches(
    bins: Iterable[PackingBin], first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    numbered_bins = enumerate(bins, first_sequence_id)
    while batch := list(islice(numbered_bins, 256)):
        rows = []
        for sequence_id, packing_bin in batch:
            offset = 0
            for doc_id, doc_tokens, start, ids in packing_bin.pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
        yield pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], _CHUNK_SCHEMA
        )
