"""A common interface to ``tokenizers`` and SentencePiece for encoding text and mapping token ids to bytes."""

import json
import re
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reelwright.llm.kernels import as_bytes, byte_view
from reelwright.llm.tokenizing import Encoder, WordCache

# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
# A task holds two vocabularies, so each gets half the default cache size.
_MAX_CACHE_BYTES = 32 << 20


class Vocabulary(ABC):
    """Base tokenizer interface. ``tokens`` maps ids to bytes, and ``encode`` treats special tokens as plain text."""

    tokens: pa.Array

    @abstractmethod
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into concatenated token ids and per-text offsets, including the end offset.

        Every text must be valid UTF-8 and start with a space, matching the prefix that SentencePiece adds.
        """


class ByteLevelVocabulary(Vocabulary):
    """A vocabulary loaded from a byte-level ``tokenizers`` definition."""

    def __init__(self, content: bytes):
        definition = json.loads(content)
        vocab = definition["model"]["vocab"]
        unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | dict(
            zip(map(chr, range(256, 512)), unprintable_bytes)
        )
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab
            if char_to_byte.keys() >= set(token)
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        self.tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )
        self._encoder = Encoder(
            content.decode(), special_as_text=True, memo_bytes=_MAX_CACHE_BYTES
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.encode(texts)


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece vocabulary. Encodings are cached per word unless any piece spans a word boundary."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = list(map(self._bytes_of, range(self._model.get_piece_size())))
        self.tokens = pa.array(pieces, pa.large_binary())
        self._spans_words = any(re.search(b"[^ ] ", piece) for piece in pieces)
        self._memo = WordCache(_MAX_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = byte_view(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
            # Keep a trailing space with the preceding word, because the model emits no tokens for an empty word.
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        return self._memo.encode(
            data, np.flatnonzero(is_boundary), text_offsets, self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words after stripping the leading space, which the model adds back."""
        stripped_words = [
            word.decode()
            for word in as_bytes(pc.binary_replace_slice(words, 0, 1, b""))
        ]
        return pa.array(
            self._model.encode(stripped_words, num_threads=1) if stripped_words else [],
            pa.large_list(pa.int32()),
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )


def load_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    """Load a vocabulary from the contents of a ``.model`` file or a ``.json`` definition."""
    return (
        SentencePieceVocabulary(content)
        if suffix == ".model"
        else ByteLevelVocabulary(content)
    )
