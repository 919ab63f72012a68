"""Count tokens exactly in bounded memory by encoding large texts in overlapping chunks and splicing the results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flockwise.llm.frames import annotate, share
from flockwise.llm.kernels.arrays import text_blocks
from flockwise.llm.kernels.splicing import SplicingEncoder


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``n_chunks`` and ``n_widenings`` for the ``text`` column.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. The count matches that library's result for
    the full text, without added special tokens, truncation or padding. Each text is encoded in ``n_chunks`` chunks
    of about ``chunk_chars`` characters; ``n_widenings`` counts how often an overlap was too short for splicing.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output. Existing output columns are replaced; all other columns are preserved.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    load_encoder = share(
        docs.sparkSession, SplicingEncoder(tokenizer_json, chunk_chars, overlap_chars)
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = load_encoder()
        for block in text_blocks(batches):
            yield pc.binary_length(block).cast(pa.int64()), *zip(
                *map(encoder.count, block.to_pylist())
            )

    return annotate(
        docs,
        "text",
        "n_bytes bigint, n_tokens bigint, n_chunks int, n_widenings int",
        count_batch_tokens,
    )
