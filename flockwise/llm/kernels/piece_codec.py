"""Encode batches of texts as SentencePiece token ids and decode them back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from flockwise.kernels.ragged import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from flockwise.llm.kernels.viterbi import INSIDE, Lattice, code_points

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class PieceCodec:
    """A unigram or BPE tokenizer. ``sentencepiece`` is used only to load the vocabulary and normalize texts.

    User-defined symbols are matched like any other piece.
    """

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        vocab = [processor.id_to_piece(i) for i in ids]
        scores = [processor.get_score(i) for i in ids]
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = [
            "" if any(check(i) for check in special_checks) else vocab[i] for i in ids
        ]
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        self._lattice = Lattice(
            pieces,
            scores,
            processor.unk_id(),
            is_bpe=all(score.is_integer() for score in scores),
        )

        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = (
            np.array(byte_ids, np.int32)
            if all(map(processor.is_byte, byte_ids))
            else None
        )
        surfaces = [
            (piece.replace(_SPACE_MARK, " ") or processor.decode([i])).encode()
            for i, piece in enumerate(pieces)
        ]
        for byte, piece_id in enumerate(() if self._byte_ids is None else byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARK)
        self._opens_with_space = np.array(
            [adds_dummy_prefix and piece.startswith(_SPACE_MARK) for piece in pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is segmented only once."""
        normalized = [self._library.normalize(text) for text in texts.to_pylist()]
        chars = code_points("".join(normalized))
        offsets = sizes_to_offsets([len(text) for text in normalized])
        is_start = np.append(self._lattice.can_cut(chars), True)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(4 * starts), pa.py_buffer(chars)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.flatten().to_numpy()
        sizes = np.diff(ids_by_word.offsets.to_numpy()[starts.searchsorted(offsets)])
        if self._byte_ids is not None:
            return to_list_array(ids, sizes)
        # Without byte fallback, consecutive unknown characters collapse into one token.
        keep_mask = (ids != self._lattice.unknown_id) | (
            np.roll(ids, 1) != self._lattice.unknown_id
        )
        keep_mask[sizes_to_offsets(sizes)[:-1][sizes > 0]] = True
        return to_list_array(ids[keep_mask], row_sums(keep_mask, sizes))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._lattice.unknown_id
        )
        has_surface = (pc.binary_length(self._surfaces).to_numpy() > 0)[ids]
        ids = ids[has_surface]
        sizes = row_sums(has_surface, sizes)
        prefix_lengths = np.zeros(len(sizes), int)
        prefix_lengths[sizes > 0] = self._opens_with_space[
            ids[sizes_to_offsets(sizes)[:-1][sizes > 0]]
        ]
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids), sizes), b""
        ).to_pylist()
        return pa.array(
            [
                raw[skip:].decode(errors="replace")
                for raw, skip in zip(joined, prefix_lengths)
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy() // 4
        chars = np.frombuffer(words.buffers()[2] or b"", np.uint32, lengths.sum())
        end_ids = self._lattice.segment(chars, sizes_to_offsets(lengths)[:-1], lengths)
        n_ids = (end_ids != INSIDE).astype(np.int64)
        if self._byte_ids is None:
            return to_list_array(np.repeat(end_ids, n_ids), row_sums(n_ids, lengths))
        unknown = np.flatnonzero(end_ids == self._lattice.unknown_id)
        n_ids[unknown] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, chars[unknown], side="right"
        )
        ids = np.repeat(end_ids, n_ids)
        utf8_bytes = chars[unknown].tobytes().decode("utf-32-le").encode()
        ids[concat_ranges(sizes_to_offsets(n_ids)[unknown], n_ids[unknown])] = (
            self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        )
        return to_list_array(ids, row_sums(n_ids, lengths))
