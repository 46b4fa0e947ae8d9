"""Batch tokenization with a cache, so each distinct word is encoded only once."""

import os
import string
from array import array
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from spokehouse.llm.arrays import to_binary_array, to_list_array, get_bytes_and_offsets
from spokehouse.llm.words import is_whitespace

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_LENGTH = 48

_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = "It's  a trial,\n\tcafé 語 \u00a0 12.\r\n\nEnd... a-b(c) "
# ASCII punctuation, excluding the characters that follow a letter inside special tokens.
_PUNCTUATION_BYTES = set(string.punctuation.encode()) - set(b"|>]_")
_IS_PUNCTUATION = bytes(byte in _PUNCTUATION_BYTES for byte in range(256))
_IS_LETTER = bytes(byte in string.ascii_letters.encode() for byte in range(256))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class Encoder:
    """Encodes texts to the same ids as the ``tokenizers`` library, without adding special tokens.

    Texts are split into pieces wherever whitespace or punctuation follows a word, and each piece's token
    ids are cached. Only the contents of the tokenizer file are serialized to workers, which build the
    rest lazily. With ``check=False`` the constructor does not build the tokenizer either, and the caller
    must validate it with :meth:`keeps_words_apart`.
    """

    def __init__(self, path: str, *, check: bool = True):
        self.definition = Path(path).read_text(encoding="utf-8")
        if check and not self.keeps_words_apart():
            raise ValueError(f"the tokens of {path} reach across the ends of words")

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def added_tokens(self) -> list[str]:
        return [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]

    def keeps_words_apart(self) -> bool:
        """Return whether a probe text gets the same token ids when encoded piece by piece and as a whole."""
        probe_text = " ".join([_PROBE_TEXT, *self.added_tokens])
        expected = self.library.encode(probe_text, add_special_tokens=False).ids
        return self.encode(pa.array([probe_text])).to_pylist() == [expected]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids_by_piece = self._ids_of_all(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = get_bytes_and_offsets(
            pa.array(ids_by_piece, pa.large_binary()).take(pieces.indices)
        )
        return to_list_array(
            ids.view(np.int32),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def encode_piece(self, piece: str) -> Iterable[int]:
        # Fast path: most pieces are a single ASCII word, which a byte-level tokenizer passes straight to its model.
        if (
            self._word_model
            and piece[0] == " "
            and piece.isascii()
            and piece[1:].isalpha()
        ):
            return [
                token.id
                for token in self._word_model.tokenize(_BYTE_LEVEL_SPACE + piece[1:])
            ]
        return self.library.encode(piece, add_special_tokens=False).ids

    @cached_property
    def _word_model(self) -> Model | None:
        is_plain_byte_level = self.library.normalizer is None and isinstance(
            self.library.pre_tokenizer, ByteLevel
        )
        has_added_words = any(token.strip().isalpha() for token in self.added_tokens)
        return (
            self.library.model if is_plain_byte_level and not has_added_words else None
        )

    @cached_property
    def _remembered(self) -> dict[bytes, bytes]:
        return {}

    def _ids_of_all(self, pieces: Sequence[bytes]) -> list[bytes]:
        cache = self._remembered
        ids_by_piece = list(map(cache.get, pieces))
        for i in [i for i, ids in enumerate(ids_by_piece) if ids is None]:
            ids_by_piece[i] = array(
                "i", self.encode_piece(pieces[i].decode())
            ).tobytes()
            if len(pieces[i]) <= MAX_CACHED_PIECE_LENGTH:
                cache[pieces[i]] = ids_by_piece[i]
        # Frequent pieces tend to be cached first, so evict the newest entries.
        if len(cache) > MAX_CACHED_PIECES:
            while len(cache) > MAX_CACHED_PIECES * 3 // 4:
                cache.popitem()
        return ids_by_piece


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of punctuation after an ASCII letter, and ASCII whitespace after known non-whitespace.

    In UTF-8, all non-ASCII whitespace starts with the byte C2 or one of E1 to E3.
    """
    after_word = np.zeros(len(data) + 3, bool)
    after_word[1:-2] = (data > 0x20) & (data < 0x7F)
    after_word[2:-1] |= (data > 0xC2) & (data < 0xE0)
    after_word[3:] |= (data == 0xE0) | (data > 0xE3)
    is_word_end = after_word[:-2] & np.append(is_whitespace(data), False)
    is_letter, is_punctuation = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION)
    )
    is_word_end[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    return is_word_end
