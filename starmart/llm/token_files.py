"""Read and write token ids as Huffman-coded binary shards, in ascending order of document id.

All shards share one Huffman code, built from corpus-wide token frequencies. Shard layout (little-endian):

    stream       each document's codewords, most significant bit first, padded to a byte boundary
    doc_ids      int64 per document
    token_counts int64 per document
    checkpoints  int64 per block: its bit offset in the stream
    code_lengths uint8 per token id, used to rebuild the canonical code
    footer       int64 counts of stream bytes, documents, blocks, vocabulary ids, tokens per block and
                 tokens in earlier shards, followed by `MAGIC`

A block holds up to `block_tokens` consecutive tokens of one document and can be decoded independently.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    run_offsets,
    batch_slices,
    to_binary,
)
from starmart.llm.corpus import Batches, map_batches, deduplicate_by_id
from starmart.llm.huffman import HuffmanCode, compute_code_lengths
from starmart.llm.shards import (
    list_files,
    mark_complete,
    create_output_dir,
    open_file,
    write_file,
)
from starmart.llm.tokenizing import ENCODE_BATCH_BYTES, TOKEN_DTYPE, broadcast_encoder
from starmart.llm.words import document_slices
from starmart.operators.ordering import with_running_total
from starmart.storage.files import is_file
from starmart.storage.scratch import Scratch

MAGIC = b"TOKHUF01"
_FOOTER = struct.Struct("<6q8s")
_ENCODE_BATCH_TOKENS = 1 << 17
_DECODE_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
    min_shards: int = 64,
    block_tokens: int = 256,
    max_code_length: int = 18,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id` to each and write them to a new directory.

    Documents are sharded by start offset into ranges of `shard_tokens` tokens. The ranges shrink for a small
    corpus, targeting `min_shards` shards for parallel reads and writes. Output depends only on the input rows,
    so task retries are idempotent. Returns each shard's `path`, `documents`, `tokens` and `bytes`.

    Null or empty text is encoded as just `end_id`, and documents are never split across shards. Rows with a
    null id are dropped, and duplicate ids keep the lexicographically greatest text. Other columns are ignored.
    Empty input produces a directory that is marked complete but has no shards.
    """
    spark = docs.sparkSession
    uri = create_output_dir(spark, output_dir)
    with Scratch(spark) as scratch:
        tokenized, id_dtype, counts = _tokenize(docs, tokenizer_file, end_id, scratch)
        code = HuffmanCode(compute_code_lengths(counts, max_code_length))
        first_doc_ids, token_offsets = _shard_starts(
            tokenized, min(shard_tokens, counts.sum() // min_shards + 1)
        )

        def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in (
                    batch[doc_slice]
                    for doc_slice in batch_slices(
                        batch["n_tokens"].to_numpy(), _ENCODE_BATCH_TOKENS
                    )
                ):
                    shard_ids = (
                        np.searchsorted(
                            first_doc_ids, rows["doc_id"].to_numpy(), "right"
                        )
                        - 1
                    )
                    encoded_columns = _encode_documents(
                        code, *from_binary(rows["ids"], id_dtype), block_tokens
                    )
                    yield pa.record_batch(
                        {
                            "shard": shard_ids,
                            "doc_id": rows["doc_id"],
                            **encoded_columns,
                        }
                    )

        def write_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            for shard, chunks in groupby(
                _split_by_shard(batches), lambda chunk: chunk["shard"][0].as_py()
            ):
                path = f"{uri}/shard-{shard:08d}.huf"
                yield pa.RecordBatch.from_pylist(
                    [
                        _write_shard(
                            path, chunks, code, block_tokens, token_offsets[shard]
                        )
                    ]
                )

        encoded = map_batches(
            tokenized,
            encode_batches,
            "shard long, doc_id long, n_tokens long, code binary, blocks binary",
        )
        sorted_docs = encoded.repartition("shard").sortWithinPartitions(
            "shard", "doc_id"
        )
        shard_stats = map_batches(
            sorted_docs,
            write_shards,
            "path string, documents long, tokens long, bytes long",
        )
        manifest = Scratch(spark).keep(shard_stats)
    mark_complete(spark, output_dir)
    return manifest


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a completed shard directory as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (uint32)."""
    if not is_file(spark, f"{input_dir}/_SUCCESS"):
        raise FileNotFoundError(f"{input_dir} holds no completely written token files")

    def read_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                shard = ShardReader(file)
                for doc_slice in batch_slices(shard.token_counts, _DECODE_BATCH_TOKENS):
                    counts = shard.token_counts[doc_slice]
                    ids = to_binary(
                        shard.read(doc_slice).astype(TOKEN_DTYPE, copy=False),
                        lengths_to_offsets(counts),
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[doc_slice],
                            "start": shard.starts[doc_slice],
                            "n_tokens": counts,
                            "ids": ids,
                        }
                    )

    return map_batches(
        list_files(spark, input_dir, "*.huf"),
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class ShardReader:
    """Random-access shard reader that decodes only the requested documents."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a whole token file")
        (
            stream_bytes,
            n_docs,
            n_blocks,
            vocab_size,
            self._block_tokens,
            token_offset,
            _,
        ) = _FOOTER.unpack(footer)
        n_index_entries = 2 * n_docs + n_blocks
        index = file.read_at(8 * n_index_entries + vocab_size, stream_bytes)
        self.doc_ids, self.token_counts, checkpoints = np.split(
            np.frombuffer(index, "<i8", n_index_entries), [n_docs, 2 * n_docs]
        )
        self.starts = token_offset + lengths_to_offsets(self.token_counts)[:-1]
        self._file = file
        self._code = HuffmanCode(
            np.frombuffer(index, np.uint8, offset=8 * n_index_entries)
        )
        self._checkpoints = np.append(checkpoints, 8 * stream_bytes)
        self._first_blocks = lengths_to_offsets(
            -(-self.token_counts // self._block_tokens)
        )

    def read(self, doc_slice: slice) -> np.ndarray:
        """Decode the token ids of consecutive documents, selected by their positions in this shard."""
        first_blocks = self._first_blocks[doc_slice.start : doc_slice.stop + 1]
        bit_offsets = self._checkpoints[first_blocks[0] : first_blocks[-1] + 1]
        n_blocks = np.diff(first_blocks)
        n_remaining = np.repeat(
            self.token_counts[doc_slice], n_blocks
        ) - self._block_tokens * concat_ranges(0, n_blocks)
        data = self._file.read_at(
            (bit_offsets[-1] - bit_offsets[0]) // 8, bit_offsets[0] // 8
        )
        return self._code.decode(
            data,
            bit_offsets[:-1] - bit_offsets[0],
            np.minimum(n_remaining, self._block_tokens),
        )


def _tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, scratch: Scratch
) -> tuple[DataFrame, str, np.ndarray]:
    """Tokenize once into scratch storage. Return the documents, the stored token id dtype and the token frequencies."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    vocab_size = max(encoder.value.vocabulary_size, end_id + 1)
    id_dtype = "<u2" if vocab_size <= 1 << 16 else TOKEN_DTYPE

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_slices(batches, ENCODE_BATCH_BYTES):
            ids, offsets = encoder.value.encode(texts, end_id)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(ids.astype(id_dtype), offsets),
                }
            )

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, _ = from_binary(batch["ids"], id_dtype)
            for start in range(0, len(ids), _DECODE_BATCH_TOKENS):
                counts += np.bincount(
                    ids[start : start + _DECODE_BATCH_TOKENS], minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    tokenized = scratch.keep(
        map_batches(docs, tokenize_batches, "doc_id long, n_tokens long, ids binary")
    )
    totals = (
        map_batches(tokenized.select("ids"), count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return tokenized, id_dtype, counts


def _shard_starts(
    tokenized: DataFrame, shard_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shard's first document id and global token offset. Collects 16 bytes per shard to the driver."""
    ends = with_running_total(
        tokenized.select("doc_id", "n_tokens"), "end", col("n_tokens"), ["doc_id"]
    )
    starts = ends.selectExpr("doc_id", "end - n_tokens as start")
    boundaries = (
        starts.groupBy(expr(f"start div {shard_tokens}"))
        .agg(F.min("doc_id"), F.min("start"))
        .toArrow()
    )
    return np.sort(boundaries[1].to_numpy()), np.sort(boundaries[2].to_numpy())


def _encode_documents(
    code: HuffmanCode, ids: np.ndarray, doc_offsets: np.ndarray, block_tokens: int
) -> dict:
    """Huffman-encode each document, returning its token count, encoded bytes and the relative bit offsets of its blocks."""
    data, bit_offsets = code.encode(ids, doc_offsets)
    n_blocks = -(-np.diff(doc_offsets) // block_tokens)
    doc_starts = np.repeat(doc_offsets[:-1], n_blocks)
    block_bit_offsets = (
        bit_offsets[doc_starts + block_tokens * concat_ranges(0, n_blocks)]
        - bit_offsets[doc_starts]
    )
    return {
        "n_tokens": np.diff(doc_offsets),
        "code": to_binary(data, bit_offsets[doc_offsets] // 8),
        "blocks": to_binary(
            block_bit_offsets.astype("<i8"), lengths_to_offsets(n_blocks)
        ),
    }


def _split_by_shard(batches: Batches) -> Batches:
    for batch in batches:
        offsets = run_offsets(batch["shard"].to_numpy())
        yield from (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _write_shard(
    path: str,
    batches: Iterable[pa.RecordBatch],
    code: HuffmanCode,
    block_tokens: int,
    token_offset: int,
) -> dict:
    index, stream_bytes = [], 0
    with write_file(path) as file:
        for batch in batches:
            data, byte_offsets = from_binary(batch["code"], "u1")
            block_bit_offsets, first_blocks = from_binary(batch["blocks"], "<i8")
            checkpoints = block_bit_offsets + 8 * np.repeat(
                stream_bytes + byte_offsets[:-1], np.diff(first_blocks)
            )
            index.append(
                (np.array(batch["doc_id"]), np.array(batch["n_tokens"]), checkpoints)
            )
            stream_bytes += file.write(data)
        doc_ids, token_counts, checkpoints = map(np.concatenate, zip(*index))
        file.write(np.concatenate([doc_ids, token_counts, checkpoints]).astype("<i8"))
        file.write(code.lengths)
        sizes = stream_bytes, len(doc_ids), len(checkpoints), len(code.lengths)
        file.write(_FOOTER.pack(*sizes, block_tokens, token_offset, MAGIC))
        return {
            "path": path,
            "documents": len(doc_ids),
            "tokens": int(token_counts.sum()),
            "bytes": file.tell(),
        }
