"""Lempel-Ziv phrase fingerprints, which approximate compression-based similarity by comparing short arrays.

Each text is parsed into its LZ78 dictionary. Texts that compress well together share many phrases,
and MinHash is used to estimate the overlap (Raff and Nicholas,
"An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    transform,
    when,
    zip_with,
)

from spokehouse.llm.arrays import to_list_array, get_bytes_and_offsets
from spokehouse.llm.corpus import null_to_empty
from spokehouse.llm.tasks import map_columns
from spokehouse.llm.words import hash_spans

_EMPTY_BIN_HASH = np.iinfo(np.uint64).max
_MAX_SIGNATURE_VALUE = np.iinfo(np.int16).max


def fingerprint(text: Column | str, bins: int = 256) -> Column:
    """Compute the MinHash signature of a text, without truncation, as an array of ``bins`` 16-bit integers.

    Each phrase is hashed to one bin, which stores 15 bits of its minimum phrase hash, or 0 if it is empty.
    The signature depends only on the text, so duplicate rows produce identical signatures and other
    columns are ignored. Null or empty text produces all zeros.
    """
    return map_columns(
        lambda texts: _compute_signatures(texts, bins),
        "ARRAY<SMALLINT>",
        null_to_empty(text),
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Two empty texts have a similarity of 1. Returns null if either fingerprint is null.
    """
    bin_matches = array_compact(
        zip_with(first, second, lambda a, b: when((a > 0) | (b > 0), a == b))
    )
    match_ratios = transform(
        array(bin_matches),
        lambda matches: when(array_size(matches) == 0, 1.0).otherwise(
            array_size(array_remove(matches, False)) / array_size(matches)
        ),
    )
    return match_ratios[0]


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by scanning left to right and adding the shortest unseen phrase at each step."""
    dictionary = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signatures(texts: pa.Array, bins: int) -> pa.ListArray:
    dictionaries = [
        pa.array(list(extract_lz78_phrases(text)), pa.string())
        for text in texts.to_pylist()
    ]
    data, offsets = get_bytes_and_offsets(
        pa.concat_arrays([pa.array([], pa.string()), *dictionaries])
    )
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    bin_offsets = bins * np.arange(len(texts) + 1)
    bin_indices = (hashes % np.uint64(bins)).view(np.int64)
    min_hashes = np.full(bin_offsets[-1], _EMPTY_BIN_HASH)
    np.minimum.at(
        min_hashes,
        np.repeat(bin_offsets[:-1], list(map(len, dictionaries))) + bin_indices,
        hashes,
    )
    signatures = np.where(
        min_hashes == _EMPTY_BIN_HASH,
        0,
        min_hashes // np.uint64(bins) % _MAX_SIGNATURE_VALUE + 1,
    )
    return to_list_array(signatures.astype(np.int16), bin_offsets)
