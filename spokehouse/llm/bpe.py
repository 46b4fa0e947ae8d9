"""Byte-pair encoding and decoding of text columns, matching the output of the ``tokenizers`` library.

That library is only used for normalisation and pre-tokenization. Merges are applied by the streaming
:class:`~spokehouse.llm.transducer.MergeTransducer`, and decoding uses an incremental UTF-8 decoder.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from spokehouse.llm.arrays import get_bytes_and_offsets
from spokehouse.llm.corpus import null_to_empty
from spokehouse.llm.tasks import map_columns
from spokehouse.llm.tokenizing import Encoder
from spokehouse.llm.transducer import MergeTransducer

IDS_PER_BLOCK = 4096

# Byte-level vocabularies map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeColumns:
    """Column functions for the BPE tokenizer in a ``tokenizer.json`` file.

    Values are processed independently, without truncation or a shuffle. Duplicate rows produce
    identical results, other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._codec = spark.sparkContext.broadcast(StreamingCodec(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text, including special tokens, as token ids. Null or empty text returns an empty array."""
        codec = self._codec
        return map_columns(
            lambda texts: codec.value.encode(texts), "ARRAY<INT>", null_to_empty(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null array returns an empty string. Null or unknown ids are skipped.
        """
        codec = self._codec
        return map_columns(lambda id_lists: codec.value.decode(id_lists), "STRING", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return map_columns(
            encode_and_decode, "ids ARRAY<INT>, decoded STRING", null_to_empty(text)
        )


class StreamingCodec(Encoder):
    """A BPE tokenizer with an optional byte-level decoder. Without one, tokens are joined with spaces."""

    def encode_piece(self, piece: str) -> Iterator[int]:
        normalizer = self._normalizer
        pre_tokenizer = self._splitter
        vocabulary = self._vocabulary
        for index, part in enumerate(self._around_added_tokens.split(piece)):
            if index % 2:
                yield vocabulary[part]
                continue
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(part) if normalizer else part
            ):
                for token in self.transducer.tokens(word):
                    yield vocabulary[token]

    def decode_stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode blocks of token ids incrementally, yielding text as it becomes available.

        The only state carried between blocks is any incomplete UTF-8 sequence and whether a token
        has been seen yet. Invalid byte sequences are replaced with U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        separator, token_bytes = self._spelling
        bytes_to_skip = len(separator)
        for ids in blocks:
            data, _ = get_bytes_and_offsets(
                token_bytes.take(ids[(ids >= 0) & (ids < len(token_bytes))])
            )
            if len(data):
                yield decoder.decode(data[bytes_to_skip:].tobytes())
                bytes_to_skip = 0
        yield decoder.decode(b"", final=True)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        end_offsets = id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        texts = []
        for ids in np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[
            :-1
        ]:
            blocks = (
                ids[start : start + IDS_PER_BLOCK]
                for start in range(0, len(ids), IDS_PER_BLOCK)
            )
            texts.append("".join(self.decode_stream(blocks)))
        return pa.array(texts, pa.string())

    @cached_property
    def transducer(self) -> MergeTransducer:
        config = json.loads(self.library.to_str())
        model = config["model"]
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token[name]
                for token in config["added_tokens"]
                for name in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError(
                "only plain byte-level BPE, with or without word ends, is supported"
            )
        return MergeTransducer(
            list(map(tuple, model["merges"])), model["end_of_word_suffix"] or ""
        )

    @cached_property
    def _normalizer(self):
        return self.library.normalizer

    @cached_property
    def _splitter(self):
        return self.library.pre_tokenizer

    @cached_property
    def _vocabulary(self) -> dict[str, int]:
        return self.library.get_vocab()

    @cached_property
    def _around_added_tokens(self) -> re.Pattern:
        """Regex that splits text on added tokens, longest match first, leaving them at the odd indices."""
        alternatives = "|".join(
            map(re.escape, sorted(self.added_tokens, key=len, reverse=True))
        )
        return re.compile(f"({alternatives or '(?!)'})")

    @cached_property
    def _spelling(self) -> tuple[bytes, pa.Array]:
        """The token separator and a lookup table from token id to the token's separator-prefixed bytes."""
        is_byte_level = self.library.decoder is not None
        separator = b"" if is_byte_level else b" "
        bytes_by_id = [b""] * (max(self._vocabulary.values()) + 1)
        for token, token_id in self._vocabulary.items():
            is_byte_encoded = is_byte_level and all(
                char in _CHAR_TO_BYTE for char in token
            )
            token_bytes = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_encoded
                else token.encode()
            )
            bytes_by_id[token_id] = separator + token_bytes
        return separator, pa.array(bytes_by_id, pa.large_binary())
