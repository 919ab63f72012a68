"""SentencePiece encoding (batched Viterbi search) and decoding. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flockwise.kernels.ragged import batch_slices
from flockwise.llm.frames import annotate, share
from flockwise.llm.kernels.arrays import text_blocks
from flockwise.llm.kernels.piece_codec import PieceCodec

# Larger blocks contain more repeated words, but a task needs about 30 times the block size in memory.
_BLOCK_BYTES = 3 << 20


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenize the ``text`` column, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``model_file`` is a unigram or BPE SentencePiece model. The ids match the library's output for the full
    text, without BOS or EOS tokens. ``round_trip`` indicates whether decoding them reproduces the text; it is
    false where the model's normalisation is lossy.

    Null text is treated as empty and has no ids. Text is never truncated, but a very long unbroken run of letters is
    slow to encode. Rows are encoded independently, so duplicates are preserved and empty input produces empty output.
    Other columns are preserved unless an output column replaces them.
    """
    load_codec = share(docs.sparkSession, PieceCodec(Path(model_file).read_bytes()))

    def encode(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        codec = load_codec()
        for texts in text_blocks(batches, _BLOCK_BYTES):
            ids = codec.encode(texts)
            yield ids, pc.list_value_length(ids).cast(pa.int64()), pc.equal(
                codec.decode(ids), texts
            )

    return annotate(
        docs,
        "text",
        "token_ids array<int>, n_tokens bigint, round_trip boolean",
        encode,
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode the ``token_ids`` column into ``text``, replacing that column if it exists.

    A null or empty list decodes to an empty string, and BOS and EOS tokens are skipped. Null or out-of-vocabulary
    ids decode as the unknown token, and invalid UTF-8 bytes as the replacement character.
    """
    load_codec = share(df.sparkSession, PieceCodec(Path(model_file).read_bytes()))

    def decode(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        codec = load_codec()
        for id_lists in batches:
            for block in batch_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                _BLOCK_BYTES // 4,
            ):
                yield (codec.decode(id_lists[block]),)

    return annotate(df, "token_ids", "text string", decode)
