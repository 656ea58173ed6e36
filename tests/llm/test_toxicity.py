"""Tests for toxicity scoring. The insults are made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    assert_passed_through,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

# The last two phrases are toxic only in this word order; their words also occur in clean texts.
TOXIC = ["blorp", "go away", "you {} fool"]
CLEAN = ["", "away go", "fool {} you"]


def example(seed):
    phrase = (TOXIC if seed % 2 else CLEAN)[seed % 3].format(prose(seed, 1, "bb"))
    return f"{prose(seed, 25)} {phrase} {prose(seed + 0.5, 25)}"


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, doc_id="bigint", toxic="int"))


@pytest.fixture(scope="module")
def training(spark):
    labels = [(n, n % 2) for n in range(600)] + [
        (600, None),
        (601, 7),
        (None, 1),
        (999, 1),
    ]
    texts = [*map(example, range(602)), None]
    return with_conflicting_columns(
        make_numbered_documents(spark, texts)
    ), make_labelled_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_learns_unigrams_bigrams_and_skip_grams(spark, model):
    seeds = range(1000, 1120)
    scored_df = score_toxicity(
        make_numbered_documents(spark, list(map(example, seeds))), model
    )
    assert collect_sorted_tuples(scored_df.select("doc_id", "predicted")) == [
        (n, n % 2) for n in range(len(seeds))
    ]


def test_model_is_sparse(model):
    assert len(model.weights) < 100


def test_detects_single_insult_at_end_of_long_text(model):
    clean_text = prose("long", 5000)
    scores = model.scores(pa.array([clean_text, f"{clean_text} “BLORP!”"])).to_pylist()
    assert scores[0] < 0.3 and scores[1] > 0.7


def fit_model(texts, labels):
    return fit(
        [pa.record_batch([texts, labels], names=["text", "label"])],
        ToxicityTrainingConfig(),
    )


def test_generalises_to_unseen_insult_variants_from_few_examples():
    toxic_texts = [f"{prose(n, 200)} blorp{n}a blorp{n}b" for n in range(12)]
    model = fit_model(
        toxic_texts + [prose(n, 200) for n in range(12, 120)], [1] * 12 + [0] * 108
    )
    clean_texts = [prose(n, 200) for n in range(500, 520)]
    assert model.scores(pa.array(clean_texts)).to_numpy().max() < 0.3
    assert (
        model.scores(pa.array([f"{t} blorpish blorpy" for t in clean_texts]))
        .to_numpy()
        .min()
        > 0.7
    )


def test_word_in_both_classes_is_toxic_only_above_baseline_frequency():
    labels = [n % 2 for n in range(300)]
    texts = [
        prose(n, 200) + " rat" * (6 if label else 1) for n, label in enumerate(labels)
    ]
    long_clean_text = " ".join(f"{prose(n, 200)} rat" for n in range(500, 600))
    scores = fit_model(texts, labels).scores(
        pa.array([long_clean_text, prose(700, 200) + " rat" * 6])
    )
    assert scores[0].as_py() < 0.3 and scores[1].as_py() > 0.7


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_always_predicts_that_class(label):
    model = fit_model([*map(prose, range(20)), ""], [label] * 21)
    assert (
        model.scores(pa.array([prose(99), ""])).to_numpy().round().tolist()
        == [label] * 2
    )


def test_features_do_not_cross_document_boundaries(model):
    batch_scores = model.scores(pa.array(["go", "away"])).to_pylist()
    assert batch_scores == [
        model.scores(pa.array([text]))[0].as_py() for text in ("go", "away")
    ]


def test_training_is_invariant_to_row_order_and_duplicates(
    training, as_if_large, model
):
    retrained = train_toxicity(*(df.union(df).repartition(5) for df in training))
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.bias == model.bias
    )


def test_training_sample_respects_size_limits(training):
    assert (
        len(
            train_toxicity(
                *training, ToxicityTrainingConfig(max_per_class=1, min_documents=3)
            ).weights
        )
        == 0
    )
    batch = pa.record_batch([["blorp"], [1]], names=["text", "label"])
    assert len(fit([batch] * 50, ToxicityTrainingConfig(max_bytes=1)).weights) == 0


def test_handles_edge_case_rows(odd, model):
    scored_df = score_toxicity(odd, model)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scores[1] == scores[2] == scores[3] < 0.5 and scores[6] == scores[7]
    assert all(0 <= score <= 1 for score in scores.values())
    assert_passed_through(scored_df, "score", "predicted")
    assert drop_toxic(odd, model).count() == odd.count()


def test_filter_drops_only_toxic_documents(spark, model):
    filtered_df = drop_toxic(
        make_numbered_documents(spark, [example(2000), example(2001), None]), model
    )
    assert collect_sorted_tuples(filtered_df) == [(0, example(2000)), (2, None)]


def test_training_without_labels_gives_neutral_scores(spark, empty):
    model = train_toxicity(empty, make_labelled_df(spark, []))
    assert score_toxicity(make_numbered_documents(spark, ["blorp"]), model).first()[
        2:
    ] == (0.5, 0)
    assert score_toxicity(empty, model).collect() == []
