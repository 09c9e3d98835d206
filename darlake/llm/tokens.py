"""Exact, batched tokenization with public vocabulary files.

Texts are split at safe boundaries: before a space or newline that follows a visible character, and before
a period or comma that follows a letter. No token spans such a boundary, so tokenizing the fragments is
equivalent to tokenizing the whole text. Most fragments are common words, so each task caches their token IDs.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from darlake.llm.arrays import lengths_to_offsets, concat_ranges
from darlake.llm.batches import to_binary_array, slice_by_bytes, to_byte_buffer

TEXT_BATCH_BYTES = 8 << 20

_ENCODING_BYTES = 256 << 10
_REMEMBERED_BYTES = 12 << 20
_FRAGMENTS_PER_STRING = 128
_SPACE, _NEWLINE, _FULL_STOP, _COMMA = b" \n.,"

# Lookup table of the byte pairs that can end in a whitespace character. SentencePiece treats U+2581 as a space.
_ENDS_BLANK = np.zeros((256, 256), bool)
_ENDS_BLANK[:, : _SPACE + 1] = True
for _blank in ("\u2581", *filter(str.isspace, map(chr, range(0x80, 0x3001)))):
    _ENDS_BLANK[tuple(_blank.encode()[-2:])] = True

_PROBE = "One, e.g. of the  two.\n\nIt's a 12 345.\n é e\u0301 Σ ΑΣ 日本 語, \t tab \r\n( in the end ) \u00a0 x!\n y \n"


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` .json or ``sentencepiece`` .model file, read once and serialized with the tasks."""

    content: bytes
    is_json: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a vocabulary file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model file."
            )
        return cls(path.read_bytes(), path.suffix == ".json")


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 text can be split without breaking a token."""
    tail = data[1:]
    candidates = (
        np.flatnonzero(
            (tail == _SPACE)
            | (tail == _NEWLINE)
            | (tail == _FULL_STOP)
            | (tail == _COMMA)
        )
        + 1
    )
    prev_bytes = data[candidates - 1]
    after_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    to_check = np.flatnonzero(~after_letter)
    is_unsafe = (data[candidates[to_check]] > _SPACE) | _ENDS_BLANK[
        data[candidates[to_check] - 2], prev_bytes[to_check]
    ]
    return np.delete(candidates, to_check[is_unsafe])


class Encoder:
    """A per-task tokenizer that adds no special tokens and never truncates or pads.

    Some vocabularies have tokens that span the split boundaries. The encoder detects this with a probe text
    and falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._model = (_JsonModel if vocabulary.is_json else _SentencePieceModel)(
            vocabulary.content
        )
        self._forget()
        self._cutting = True
        probe = pa.array([" ".join([_PROBE, *self._model.added_tokens, _PROBE])])
        self._cutting = np.array_equal(
            self.encode(probe)[0], self._model.encode_texts(probe)[0]
        )
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices, offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._lengths[cache_indices])[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        indices, offsets = self._look_up(texts)
        lengths = self._lengths[indices]
        return (
            self._ids[
                concat_ranges(lengths_to_offsets(self._lengths)[indices], lengths)
            ],
            lengths_to_offsets(lengths)[offsets],
        )

    def _forget(self) -> None:
        self._known, self._ids, self._lengths = (
            pa.array([], pa.binary()),
            np.empty(0, "<u4"),
            np.empty(0, np.int64),
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached fragments, then return each fragment's cache index and the offsets that delimit each text."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        if self._cutting and self._model.prefix:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, self._model.prefix),
            )
        data, text_offsets = to_byte_buffer(texts)
        boundaries = (
            np.sort(
                np.concatenate((find_safe_boundaries(data), text_offsets)),
                kind="stable",
            )
            if self._cutting
            else text_offsets
        )
        encode = (
            self._model.encode_fragments if self._cutting else self._model.encode_texts
        )
        num_cached = len(self._known)
        dict_array = pa.concat_arrays(
            [self._known, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._known = dict_array.dictionary
        uncached = self._known[num_cached:].cast(pa.string())
        encoded = [
            encode(uncached[batch])
            for batch in slice_by_bytes(uncached, _ENCODING_BYTES)
        ]
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        self._lengths = np.concatenate(
            [self._lengths, *(lengths for _, lengths in encoded)]
        )
        return dict_array.indices[num_cached:].to_numpy(), np.searchsorted(
            boundaries, text_offsets
        )


class _JsonModel:
    prefix = ""

    def __init__(self, content: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = (
            self._measure_tokens() if self._is_plain_byte_level() else None
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _flatten_sequences([encoding.ids for encoding in encodings])

    def encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each fragment."""
        if self._token_bytes is None:
            return self.encode_texts(fragments)
        # The per-string overhead exceeds the cost of encoding a word, so concatenate fragments that meet at a
        # safe boundary. The lengths of the byte-level tokens are enough to recover where each fragment ends.
        data, offsets = to_byte_buffer(fragments)
        split_mask = ~np.isin(offsets, find_safe_boundaries(data))
        split_mask[::_FRAGMENTS_PER_STRING] = True
        ids, _ = self.encode_texts(
            to_binary_array(data, offsets[split_mask]).cast(pa.string())
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            return self.encode_texts(fragments)
        return ids, np.diff(np.searchsorted(token_offsets, offsets))

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = (
            json.loads(pre_tokenizer.__getstate__())
            if pre_tokenizer is not None
            else {}
        )
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return (
            self._tokenizer.normalizer is None and expected.items() <= settings.items()
        )

    def _measure_tokens(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        lengths[list(vocab.values())] = list(map(len, vocab))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


class _SentencePieceModel:
    """Adapter for SentencePiece, which prepends a space to every input, although only a full text should get one.

    The space is added to each text as ``prefix``. Fragments are encoded after a newline whose tokens are then dropped.
    """

    prefix = " "
    added_tokens = ()

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        return _flatten_sequences(
            self._processor.encode(texts.to_pylist(), num_threads=1)
        )

    def encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each fragment."""
        num_prefix_tokens = len(self._processor.encode("\n"))
        encoded = self._processor.encode(
            [f"\n{fragment}" for fragment in fragments.to_pylist()], num_threads=1
        )
        return _flatten_sequences([ids[num_prefix_tokens:] for ids in encoded])


def _flatten_sequences(sequences: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(sequences), "<u4"), np.fromiter(
        map(len, sequences), np.int64
    )
