import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import parcels
from spokehouse.llm.arrays import hash64
from spokehouse.llm.jaccard import find_near_duplicates
from spokehouse.llm.substrings import find_repeated_passages
from spokehouse.llm.tasks import map_batches
from tests.llm.made_up import apply_random_edits, generate_words, table


@pytest.fixture
def through_depots(monkeypatch):
    monkeypatch.setattr(parcels, "MOST_DIRECT_SHARDS", 3)
    monkeypatch.setattr(parcels, "DEPOTS", 3)


def test_packed_row_count_is_bounded_with_millions_of_shards():
    numbers = np.arange(300_000)
    packed = parcels.PackedShuffle({"number": np.int64}, 20_000_000).pack(
        hash64(numbers), number=numbers
    )
    assert parcels.DEPOTS / 2 < len(packed) <= parcels.DEPOTS
    assert (
        np.sort(np.frombuffer(b"".join(packed["number"].to_pylist()), np.int64))
        == numbers
    ).all()


@pytest.mark.parametrize("shards", [3, 50])
def test_direct_and_two_stage_shuffles_deliver_each_shard_in_one_call(
    spark, through_depots, shards
):
    shuffle = parcels.PackedShuffle({"number": np.int64}, shards)
    num_records = 6_000_000

    def pack_batch(batch):
        numbers = batch["id"].to_numpy()
        return shuffle.pack(numbers.astype(np.uint64), number=numbers)

    def summarize_shard(number):
        return pa.record_batch(
            {"first": [number.min()], "count": [len(number)], "total": [number.sum()]}
        )

    packed_df = map_batches(spark.range(num_records), pack_batch, shuffle.schema)
    result_df = shuffle.deliver(
        packed_df, summarize_shard, "first BIGINT, count BIGINT, total BIGINT"
    )
    expected = (range(shard, num_records, shards) for shard in range(shards))
    assert sorted(result_df.collect()) == [
        (values[0], len(values), sum(values)) for values in expected
    ]


def test_finds_near_duplicates_and_repeated_passages_with_two_stage_shuffle(
    spark, through_depots
):
    base = generate_words(1, 200)
    texts = [
        base,
        [*base, "and", "more"],
        [*generate_words(2, 100), *base[:60]],
        apply_random_edits(base, 3, 150),
    ]
    docs_df = table(spark, enumerate(map(" ".join, texts)))
    assert [
        row.component_id for row in sorted(find_near_duplicates(docs_df).collect())
    ] == [0, 0, 2, 3]
    assert [
        row.n_removed for row in sorted(find_repeated_passages(docs_df).collect())
    ] == [0, 200, 60, 0]
