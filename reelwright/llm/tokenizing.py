"""Text encoding with a ``tokenizers`` vocabulary, using a cache to avoid tokenizing repeated words."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelwright.errors import MissingInputError
from reelwright.functions.arrays import flatten, concat_ranges
from reelwright.llm.kernels import as_bytes, byte_view, from_byte_view, sizes_to_offsets

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 64 << 20

# Takes distinct words and returns a list of token ids for each.
WordEncodeFn = Callable[[pa.Array], pa.Array]


class WordCache:
    """A cache of token ids by word. When it exceeds its size limit, it evicts all but the latest batch's words."""

    def __init__(self, max_bytes: int = _MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        word_offsets: np.ndarray,
        text_offsets: np.ndarray,
        encode_words: WordEncodeFn,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``word_offsets``, returning their token ids and each text's token offset."""
        words = from_byte_view(data, word_offsets).dictionary_encode()
        ids, offsets = flatten(self._look_up(words.dictionary, encode_words))
        codes = np.asarray(words.indices)
        token_counts = np.diff(offsets)[codes]
        return (
            np.asarray(ids)[concat_ranges(offsets[codes], token_counts)],
            sizes_to_offsets(token_counts)[word_offsets.searchsorted(text_offsets)],
        )

    def _look_up(self, words: pa.Array, encode_words: WordEncodeFn) -> pa.Array:
        """Return token ids for distinct ``words``. The hash table is built on them, as the cache is far larger."""
        word_indices = pc.index_in(self._known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[np.asarray(word_indices.drop_null())] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        all_words = pa.concat_arrays([self._known_words, new_words])
        all_ids = pa.concat_arrays([self._known_ids, encode_words(new_words)])
        ids = all_ids.take(cache_indices)
        within_limit = all_words.nbytes + all_ids.nbytes <= self._max_bytes
        self._known_words, self._known_ids = (
            (all_words, all_ids) if within_limit else (words, ids)
        )
        return ids


class Encoder:
    """Produces exactly the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    In a plain byte-level vocabulary, no token spans a boundary where whitespace follows a non-whitespace
    character, or where a period or comma follows a letter. For these vocabularies, texts are split at those
    boundaries and each word's ids are looked up in a cache. Other vocabularies encode each text in full.
    """

    def __init__(
        self,
        definition: str,
        special_as_text: bool = False,
        memo_bytes: int = _MAX_CACHE_BYTES,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._token_bytes = _token_byte_lengths(json.loads(definition))
        self._memo = WordCache(memo_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into concatenated token ids and per-text offsets, including the end offset."""
        if self._token_bytes is None:
            return self._encode_whole(as_bytes(texts))
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_boundary[spaces[_is_word_end(data, spaces)]] = True
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[
            before_punctuation[(data[before_punctuation] | 0x20) - ord("a") < 26] + 1
        ] = True
        return self._memo.encode(
            data, np.flatnonzero(is_boundary), text_offsets, self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where the tokenizer will split them again to halve the cost per word."""
        data, offsets = byte_view(words)
        word_starts = offsets[:-1]
        can_concat = np.isin(data[word_starts], list(b" \n")) & _is_word_end(
            data, word_starts
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            as_bytes(
                from_byte_view(data, np.append(word_starts[~can_concat], len(data)))
            )
        )
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets), ids
        )

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
            for text in texts
        )
        ids = [encoding.ids for (encoding,) in encodings]
        return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(
            list(map(len, ids))
        )


def vocabulary_file(path: str | None, default_name: str) -> Path:
    """Return ``path``, falling back to ``default_name`` in the directory set by the TOKENIZER_DIR environment variable."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to a folder with {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))


def _is_word_end(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each offset is guaranteed not to be whitespace.

    In UTF-8, non-ASCII whitespace starts with byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    """
    last, second_last, third_last = (
        data.take(offsets - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the vocabulary is not plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    )
    if not is_plain:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
