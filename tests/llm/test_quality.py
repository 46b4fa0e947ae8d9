import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from spokehouse.llm.corpus import DOCUMENTS
from spokehouse.llm.labellers import ABSTAIN, LabelModel
from spokehouse.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, table

SENTENCE = "The river runs past the old mill, and a few boats lie on its bank. "
LONG_SENTENCE = "Nobody has used them since the bridge was built, though children still play there in summer."


@pytest.fixture(scope="module")
def documents(spark, supplied_dir):
    labels_df = spark.read.parquet(f"{supplied_dir}/labels.parquet")
    return DOCUMENTS.read(spark, supplied_dir).join(labels_df, "doc_id", "left").cache()


@pytest.fixture(scope="module")
def model(documents):
    return fit_quality_model(documents.filter("quality IS NULL"), max_training_docs=500)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(np.int8)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert label_model.shares == pytest.approx([0.3, 0.7], abs=0.015)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert np.mean((label_model.posterior(votes) > 0.5) == true_labels[:, 0]) > np.mean(
        majority_vote == true_labels[:, 0]
    )


def test_classifier_matches_labels_on_held_out_documents(documents, model):
    scored_df = classify_quality(documents, model).join(
        documents.filter("quality IS NOT NULL"), "doc_id"
    )
    keep_rate = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.02


def test_scores_edge_case_rows_and_drops_low_quality_text(spark, model):
    # The low-quality samples are synthetic.
    clean_texts = [SENTENCE, SENTENCE + LONG_SENTENCE]
    low_quality_texts = [
        None,
        "",
        " \n",
        "buy " * 200_000,
        (SENTENCE + LONG_SENTENCE).replace(" ", "### "),
    ]
    rows = [
        *enumerate(clean_texts + low_quality_texts),
        (0, SENTENCE),
        (None, SENTENCE),
    ]
    actual = drop_low_quality(table(spark, rows), model).collect()
    assert sorted(actual, key=str) == sorted(
        table(spark, [*enumerate(clean_texts), *rows[-2:]]).collect(), key=str
    )
    assert actual[0][2:] == CONFLICTING_COLUMN_NAMES

    scores = (
        classify_quality(table(spark, enumerate(EDGE_CASE_TEXTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.quality_score for row in scores[:3]] == [0, 0, 0]
    assert all(0.5 < row.quality_score <= 1 for row in scores[3:])


def test_keeps_all_documents_in_clean_corpus(documents):
    assert (
        classify_quality(documents.filter("quality = 1")).filter("NOT kept").isEmpty()
    )


def test_model_is_independent_of_partitioning(documents, model):
    repartitioned_model = fit_quality_model(
        documents.filter("quality IS NULL").repartition(5), max_training_docs=500
    )
    assert (repartitioned_model.weights == model.weights).all()


def test_model_fit_on_empty_input_keeps_documents_and_threshold_is_inclusive(spark):
    untrained_model = fit_quality_model(table(spark, []))
    (row,) = classify_quality(table(spark, [(1, "word")]), untrained_model).collect()
    assert row == (1, pytest.approx(0.75), True)
    assert (
        classify_quality(
            table(spark, [(1, "word")]), untrained_model, threshold=row.quality_score
        )
        .first()
        .kept
    )
    assert classify_quality(table(spark, []), untrained_model).collect() == []
