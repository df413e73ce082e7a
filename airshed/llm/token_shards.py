"""Sharded storage for a tokenized corpus. Each shard is a compressed file containing a wavelet matrix.

A file consists of the magic bytes, a header of five counts, and one Zstandard frame of little-endian
arrays: the bit planes, the document ids and lengths, the distinct tokens, and a null mask for the ids.
``manifest.parquet`` lists the shards with their start offsets in the corpus. It is written last, so a
folder without a manifest is incomplete.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from airshed.functions.sql import aliased_columns
from airshed.llm import task_files
from airshed.llm.encoding import Encoder, WordEncoder
from airshed.llm.task_memory import release_freed, with_memory_cleanup
from airshed.llm.wavelet import BitPlane, WaveletMatrix, count_plane_words
from airshed.llm.words import VALID_TEXT_EXPR, lengths_to_bounds, chunk_texts
from airshed.operators.running import with_exclusive_running_total
from airshed.sources import files
from airshed.sources.scratch import checkpoint

_MAGIC = b"WAVETOK1"
# Counts of tokens, planes, documents and distinct tokens, then the uncompressed frame size.
_HEADER_FORMAT = "<5Q"
_MANIFEST_FILE = "manifest.parquet"


@dataclass(frozen=True)
class Shard:
    """Tokens of consecutive documents. Document ``i`` spans positions ``[bounds[i], bounds[i + 1])``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        matrix = self.matrix
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        doc_metadata = np.array(
            [self.doc_ids.fill_null(0), np.diff(self.bounds)], "<i8"
        )
        body = b"".join(
            [
                *(plane.blocks for plane in matrix.planes),
                doc_metadata,
                matrix.symbols,
                null_mask,
            ]
        )
        header = struct.pack(
            _HEADER_FORMAT,
            matrix.length,
            len(matrix.planes),
            len(null_mask),
            len(matrix.symbols),
            len(body),
        )
        return (
            _MAGIC
            + header
            + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(body)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard file. The frame checksum detects corruption."""
        if not content.startswith(_MAGIC):
            raise ValueError("This is not a token shard.")
        num_tokens, num_planes, num_documents, num_symbols, body_size = (
            struct.unpack_from(_HEADER_FORMAT, content, len(_MAGIC))
        )
        body = np.frombuffer(
            zstandard.decompress(
                content[len(_MAGIC) + struct.calcsize(_HEADER_FORMAT) :], body_size
            ),
            np.uint8,
        )
        section_sizes = [
            8 * num_planes * count_plane_words(num_tokens),
            8 * num_documents,
            8 * num_documents,
            4 * num_symbols,
        ]
        plane_words, ids, lengths, symbols, null_mask = np.split(
            body, np.cumsum(section_sizes)
        )
        planes = [
            BitPlane(row, num_tokens)
            for row in plane_words.view("<u8").reshape(
                num_planes, count_plane_words(num_tokens)
            )
        ]
        doc_ids = pa.array(ids.view("<i8"), mask=null_mask.view(bool))
        return cls(
            doc_ids,
            lengths_to_bounds(lengths.view("<i8")),
            WaveletMatrix(num_tokens, symbols.view("<u4"), planes),
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    eos_token_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    """Encode documents in order, flushing a shard once it reaches ``shard_tokens``. Documents are never split."""

    def flush_shard(buffer: list[tuple]) -> Shard:
        # Arrow's pool retains the memory freed by encoding, so release it before NumPy allocates the matrix.
        release_freed()
        doc_ids, lengths, tokens = zip(*buffer, strict=True)
        buffer.clear()
        tokens = np.concatenate(tokens)
        return Shard(
            pa.concat_arrays(doc_ids),
            lengths_to_bounds(np.concatenate(lengths)),
            WaveletMatrix.of(tokens),
        )

    buffer, remaining_capacity = [], shard_tokens
    for batch in batches:
        doc_ids = batch["doc_id"]
        for chunk in chunk_texts(batch["text"]):
            token_ids, bounds = encoder.encode(chunk)
            downcast_ids = token_ids.astype(
                np.min_scalar_type(token_ids.max(initial=eos_token_id))
            )
            tokens, lengths = (
                np.insert(downcast_ids, bounds[1:], eos_token_id),
                np.diff(bounds) + 1,
            )
            while len(lengths):
                num_documents = min(
                    np.cumsum(lengths).searchsorted(remaining_capacity) + 1,
                    len(lengths),
                )
                num_tokens = lengths[:num_documents].sum()
                buffer.append(
                    (
                        doc_ids[:num_documents],
                        lengths[:num_documents],
                        tokens[:num_tokens],
                    )
                )
                doc_ids, lengths, tokens, remaining_capacity = (
                    doc_ids[num_documents:],
                    lengths[num_documents:],
                    tokens[num_tokens:],
                    remaining_capacity - num_tokens,
                )
                if remaining_capacity <= 0:
                    yield flush_shard(buffer)
                    buffer, remaining_capacity = [], shard_tokens
    if buffer:
        yield flush_shard(buffer)


@dataclass(frozen=True)
class TokenShards:
    """A corpus stored as token shards. Positions are token offsets from the start of its first document."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_file: str,
        eos_token_id: int,
        by_word: bool = False,
        shard_tokens: int = 1 << 24,
    ) -> TokenShards:
        """Encode each full ``text``, append ``eos_token_id``, and write to an empty folder in ``doc_id`` order.

        A null or empty text produces only the EOS token. Every row is written, including duplicates. Null
        ids sort last, and ties are broken by a hash of the text. Other columns are ignored, and an
        empty table produces an empty manifest. ``by_word`` selects :class:`WordEncoder`.
        """
        spark = documents.sparkSession
        encoder_class = WordEncoder if by_word else Encoder
        output_folder = task_files.create_output_folder(spark, folder)
        # Each worker deserializes a broadcast once, so an encoder cached in it is reused across that worker's tasks.
        encoder_cache = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            if "encoder" not in encoder_cache.value:
                encoder_cache.value["encoder"] = encoder_class(
                    encoder_cache.value["definition"]
                )
            shards = _encode_shards(
                batches, encoder_cache.value["encoder"], eos_token_id, shard_tokens
            )
            for shard, file_name in zip(
                shards, task_files.iter_part_file_names("tokens", ".wvm")
            ):
                with task_files.publish(output_folder, file_name) as stream:
                    stream.write(shard.to_bytes())
                yield pa.record_batch(
                    {"file": [file_name], "n_tokens": [shard.matrix.length]}
                )

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "text"
        ).repartitionByRange(*sort_keys)
        sorted_texts = texts.sortWithinPartitions(*sort_keys).selectExpr(
            "doc_id", f"{VALID_TEXT_EXPR} AS text"
        )
        shard_files = checkpoint(
            sorted_texts.mapInArrow(
                with_memory_cleanup(write_shards), "file string, n_tokens bigint"
            )
        )
        with_exclusive_running_total(
            shard_files, ["file"], "n_tokens", "start"
        ).write.parquet(files.join_path(output_folder, _MANIFEST_FILE))
        return cls(spark, output_folder)

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard: ``file``, ``n_tokens`` and ``start``."""
        return self.spark.read.parquet(
            files.join_path(files.escape_glob(self.folder), _MANIFEST_FILE)
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, token ``ids``.

        The checksum covers the decoded token ids as little-endian unsigned 32-bit integers.
        """

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            tokens = shard.matrix.tokens()
            bounds = shard.bounds
            checksums = [
                zlib.crc32(tokens[start:end])
                for start, end in pairwise(bounds.tolist())
            ]
            columns = {
                "doc_id": shard.doc_ids,
                "start": shard_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            ids_column = (
                {"ids": pa.ListArray.from_arrays(bounds, tokens.view("<i4"))}
                if with_ids
                else {}
            )
            return {**columns, "ids_crc32": checksums, **ids_column}

        schema = (
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
            + ", ids array<int>" * with_ids
        )
        return self._per_shard(self.manifest(), decode_documents, schema)

    def between(self, start: int, end: int) -> DataFrame:
        """Return ``(position, token)`` for the range ``[start, end)``, reading only the shards that overlap it."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.matrix.length)
            )
            tokens = [
                shard.matrix.access(chunk)
                for chunk in np.array_split(positions, len(positions) // 65536 + 1)
            ]
            return {
                "position": shard_start + positions,
                "token": np.concatenate(tokens).view("<i4"),
            }

        overlapping_shards = self.manifest().filter(
            f"start < {end} AND start + n_tokens > {start}"
        )
        return self._per_shard(
            overlapping_shards, read_range, "position bigint, token int"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return corpus-wide ``(token, count)`` rows for the given tokens, using only rank queries."""
        unique_tokens = np.unique(np.array(tokens, np.int32))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token": unique_tokens,
                "count": np.array(
                    [shard.matrix.count(token) for token in unique_tokens], np.int64
                ),
            }

        shard_counts = self._per_shard(
            self.manifest(), count_tokens, "token int, count bigint"
        )
        return shard_counts.groupBy("token").agg(*aliased_columns(count="sum(count)"))

    def occurrences(self, token: int) -> DataFrame:
        """Find all occurrences of a token with select queries: ``position``, ``doc_id`` and in-document ``offset``."""

        def locate_token(shard: Shard, shard_start: int) -> dict:
            positions = shard.matrix.locate(token)
            doc_indices = shard.bounds.searchsorted(positions, "right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._per_shard(
            self.manifest(),
            locate_token,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _per_shard(
        self,
        manifest: DataFrame,
        query_shard: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        folder = files.qualify_path(self.spark, self.folder)

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with task_files.open_file(f"{folder}/{entry['file']}") as stream:
                    yield pa.record_batch(
                        query_shard(Shard.from_bytes(stream.read()), entry["start"])
                    )
                release_freed()

        # Each tiny manifest row represents a whole shard, so partition by shard count rather than input size.
        num_shards = manifest.count()
        num_partitions = max(
            min(num_shards, 4 * self.spark.sparkContext.defaultParallelism),
            num_shards // 16,
            1,
        )
        return manifest.repartition(num_partitions).mapInArrow(
            with_memory_cleanup(scan_shards), schema
        )
