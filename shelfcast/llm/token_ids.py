"""Batch-encode texts into the same token ids as the ``tokenizers`` library, at a fraction of the cost."""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shelfcast.errors import OptionError
from shelfcast.llm.arrays import binary_array, lengths_to_offsets, concat_ranges

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Leading bytes of characters that are never whitespace and cannot start a special token.
_IS_WORD_START_BYTE = np.array(
    [
        bytes([b]).isalnum() or (b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3))
        for b in range(256)
    ]
)
# Matches the UTF-8 bytes of a space followed by a short Latin-script word, which all Unicode versions split the same way.
_LATIN_WORD = r"^ [0-9A-Za-z\xC3-\xC8][\t\n\r -;=-~\x80-\xBF\xC3-\xC8]*$"
_MAX_LATIN_WORD_LENGTH = 256


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise OptionError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(directory, filename))


class TextEncoder:
    """Encodes texts using a ``tokenizers`` file that is read on the driver and loaded once per worker after broadcast.

    Plain byte-level BPE never merges across the space before a word, so texts are split there and each distinct word
    in a block is encoded once. Latin-script words use ``tiktoken``, which applies the same merges faster. All other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _extract_byte_level_ranks(json.loads(self._definition))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their per-text offsets. No special tokens are added."""
        if self._ranks is None:
            ids, counts = self._encode_each(texts)
            return ids, lengths_to_offsets(counts)
        data = np.frombuffer(b"".join([*texts, b"\n"]), np.uint8)
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        is_boundary = data == ord(" ")
        space_offsets = np.flatnonzero(is_boundary)
        is_boundary[space_offsets[~_IS_WORD_START_BYTE[data[space_offsets + 1]]]] = (
            False
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        return (
            ids[concat_ranges(starts[word_indices], counts[word_indices])],
            lengths_to_offsets(counts[word_indices])[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count in that array."""
        lengths = pc.binary_length(words).to_numpy()
        is_latin = pc.match_substring_regex(words, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_latin &= lengths <= _MAX_LATIN_WORD_LENGTH
        try:
            latin_text = (
                words.filter(is_latin)
                .buffers()[2][: lengths[is_latin].sum()]
                .to_pybytes()
                .decode()
            )
        except UnicodeDecodeError:
            latin_text, is_latin = "", np.zeros(len(words), bool)
        latin_ids = self._merger.encode_to_numpy(latin_text, disallowed_special=())
        latin_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[latin_ids]),
            lengths_to_offsets(lengths[is_latin]),
        )
        other_ids, other_counts = self._encode_each(words.filter(~is_latin).to_pylist())
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[is_latin], counts[is_latin] = latin_offsets[:-1], np.diff(latin_offsets)
        starts[~is_latin], counts[~is_latin] = (
            len(latin_ids) + lengths_to_offsets(other_counts)[:-1],
            other_counts,
        )
        return np.concatenate([latin_ids, other_ids]), starts, counts

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
            [len(text_ids) for text_ids in ids], np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        lengths[list(self._ranks.values())] = [len(token) for token in self._ranks]
        return lengths


def _extract_byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order. Return None for other tokenizers."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and all(_is_single_word_token(token) for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    # In the vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_latin1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    if len(byte_tokens) != 256 or not np.all(
        np.diff([model["vocab"][token] for token in merged_tokens]) > 0
    ):
        return None
    return {
        token.translate(to_latin1).encode("latin-1"): model["vocab"][token]
        for token in byte_tokens + merged_tokens
    }


def _is_single_word_token(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        added_token["content"].startswith("<")
        and " " not in added_token["content"]
        and not is_context_sensitive
    )
