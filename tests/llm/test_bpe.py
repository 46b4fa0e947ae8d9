import json
import random
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm.bpe import BpeColumns, StreamingCodec
from spokehouse.llm.jobs import PACKING_TOKENIZER, WORD_TOKENIZER
from spokehouse.llm.tokenizing import Encoder, resolve_tokenizer_path
from spokehouse.llm.transducer import MergeTransducer, compute_lookahead
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_words, table

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "the",
    " ",
    "  ",
    "\n",
    "\r\n",
]
FRAGMENTS += [
    "\u00a0",
    "\u2028",
    "\u3000",
    "\x85",
    "\x1c",
    "é",
    "e\u0301",
    "Σ",
    "漢",
    "😀",
    "12",
    "!",
]
FRAGMENTS += [" Word", " thereon", ".", "'", "<", "\u0338", "\xd7"]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return StreamingCodec(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_bpe_merge(merges, word):
    tokens = list(word)
    for pair in merges:
        while pair in (pairs := list(pairwise(tokens))):
            index = pairs.index(pair)
            tokens[index : index + 2] = ["".join(pair)]
    return tokens


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(codec, encoder, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert encoder.encode(pa.array(texts, pa.string())) == ids
    actual = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    assert list(actual) == [reference_round_trip(library, text) for text in texts]


def test_bpe_columns_handle_edge_case_and_long_texts(spark, path, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [*EDGE_CASE_TEXTS, "one", long_word, " ".join(generate_words(1, 30_000))]
    bpe = BpeColumns(spark, path)
    encoded_df = table(spark, [(None, text) for text in texts]).withColumn(
        "ids", bpe.encode("text")
    )
    actual = encoded_df.select("text", "ids", bpe.decode("ids")).collect()
    assert len(actual) == len(texts)
    assert all(row[1:] == reference_round_trip(library, row.text) for row in actual)
    assert table(spark, []).select(bpe.encode("text")).collect() == []

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64, 10**6, 65],)], "ids ARRAY<INT>"
    )
    assert invalid_ids_df.select(bpe.decode("ids")).collect() == [
        ("",),
        (library.decode([64, 65]),),
    ]


def test_decode_stream_handles_split_and_invalid_utf8_across_blocks(codec, library):
    ids = [
        *reference_round_trip(library, "漢字 😀 é")[0],
        *random.Random(0).choices(range(256), k=400),
    ]
    chunks = codec.decode_stream(np.array([token_id]) for token_id in ids)
    assert "".join(chunks) == library.decode(ids, skip_special_tokens=False)


def test_transducer_streams_infinite_word_with_bounded_buffer(codec):
    consumed = []

    def generate_symbols():
        rng = random.Random(1)
        while True:
            consumed.append(rng.choice("abcdeghinst"))
            yield consumed[-1]

    emitted_length = 0
    for token in islice(codec.transducer.tokens(generate_symbols()), 3000):
        assert len(consumed) - emitted_length <= codec.transducer.capacity < 3000
        emitted_length += len(token)


def test_lookahead_covers_right_to_left_merge_chain():
    merges = list(pairwise("abcdefgh"))[::-1]
    assert (
        reference_bpe_merge(merges, "abcdefg")[0]
        != reference_bpe_merge(merges, "abcdefgh")[0]
    )
    assert compute_lookahead(merges) == 8
    assert compute_lookahead(merges[::-1]) == 2


@pytest.mark.parametrize("seed", range(20))
def test_tokens_are_stable_beyond_lookahead_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 3 + seed:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    word = "".join(rng.choices(tokens, k=80))
    transducer = MergeTransducer(merges)
    expected = reference_bpe_merge(merges, word)
    assert list(transducer.tokens(word)) == expected
    for prefix_length in range(transducer.lookahead, min(len(word), 120)):
        prefix_tokens = reference_bpe_merge(merges, word[:prefix_length])
        num_stable = np.searchsorted(
            np.cumsum(list(map(len, prefix_tokens))),
            prefix_length - transducer.lookahead,
            "right",
        )
        assert prefix_tokens[:num_stable] == expected[:num_stable]


def test_rejects_out_of_order_merges_and_unsupported_decoder(library, tmp_path):
    with pytest.raises(ValueError, match="before the merge that makes it"):
        compute_lookahead([("ab", "c"), ("a", "b")])
    unsupported_config = json.loads(library.to_str()) | {"decoder": {"type": "Fuse"}}
    (tmp_path / "other.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        StreamingCodec(tmp_path / "other.json")
