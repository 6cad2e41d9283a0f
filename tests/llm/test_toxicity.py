"""Tests for the toxicity classifier chain: multi-label training, holdout accuracy and out-of-fold probabilities."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from holdfast.llm.recipe import fit_toxicity_chain
from holdfast.llm.toxicity import ChainStage, fit_chain
from holdfast.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, table, words

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
# Synthetic placeholder words for insults and threats.
LEXICONS = (["grobnik", "snarfle", "dworp"], ["skrunch", "blatter"])


def labelled(n: int) -> tuple[tuple, tuple]:
    rng = random.Random(n)
    tokens = words(n, 40 + n % 100)
    labels = [rng.random() < 0.2 for _ in LEXICONS]
    for lexicon, is_positive in zip(LEXICONS, labels):
        for _ in range(3 * is_positive):
            tokens.insert(
                rng.randrange(len(tokens)),
                rng.choice(lexicon) + rng.choice(["", "s", "ing!"]),
            )
    return (n, " ".join(tokens)), (n, *map(int, labels), int(any(labels)))


DOCUMENTS, MARKS = map(list, zip(*map(labelled, range(900))))


@pytest.fixture(scope="module")
def chain(spark):
    edge_case_labels = [
        MARKS[0],
        (None, 1, 1, 1),
        (9_000, 0, None, 0),
        (9_006, 0, 0, 0),
        (9_001, None, None, None),
    ]
    # A third of the labelled rows are near-duplicates of one toxic document.
    near_duplicates = [
        (n, f"{generate_text('family', 600)} {'dworp skrunch ' * 9} {n}")
        for n in range(1_000, 1_300)
    ]
    labels = MARKS[:600] + edge_case_labels + [(n, 1, 1, 1) for n, _ in near_duplicates]
    documents_df = corpora.with_clashing_columns(
        table(spark, DOCUMENTS + near_duplicates + corpora.edge_case_documents())
    )
    return fit_chain(documents_df, table(spark, labels, LABELS_SCHEMA), CATEGORIES)


def test_predicts_all_categories_on_holdout_documents(spark, chain):
    scores = sorted(chain.score(table(spark, DOCUMENTS[600:])).collect())
    predictions = [
        (row.doc_id, row.p_insult >= 0.5, row.p_threat >= 0.5, row.toxic)
        for row in scores
    ]
    assert (
        sum(row == labels for row, labels in zip(predictions, MARKS[600:], strict=True))
        >= 297
    )


def test_final_stage_uses_earlier_categories_as_features(chain):
    assert [len(stage.weights) - len(stage.columns) - 1 for stage in chain.links] == [
        0,
        1,
        2,
    ]
    assert (chain.links[-1].weights[-3:-1] > 0.5).all()


def test_later_stages_train_on_out_of_fold_probabilities(spark, monkeypatch):
    # Each document pair shares a token and an arbitrary label, which is easy to memorise but does not generalise.
    noise_labels = [int(pair % 12 == 0) for pair in range(200)]
    documents = [(n, f"{generate_text(n, 5)} q{n // 2}q") for n in range(400)]
    labels = [(n, noise_labels[n // 2], 0, n % 2) for n in range(400)]
    fit_calls, original_fit = [], ChainStage.fit
    monkeypatch.setattr(
        ChainStage, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    noisy_chain = fit_chain(
        table(spark, documents),
        table(spark, labels, LABELS_SCHEMA),
        ["insult", "toxic"],
        n_folds=2,
    )

    is_positive = np.repeat(noise_labels, 2) == 1
    in_sample_preds = (
        np.array(noisy_chain.probabilities(pa.array([text for _, text in documents])))[
            is_positive, 0
        ]
        > 0.5
    )
    out_of_fold_preds = fit_calls[-1][2][is_positive, 0] > 0.5
    assert in_sample_preds.mean() > 0.9 and out_of_fold_preds.mean() < 0.1


def test_max_examples_limits_training_sample(spark, monkeypatch):
    sample_sizes, original_fit = [], ChainStage.fit
    monkeypatch.setattr(
        ChainStage,
        "fit",
        lambda *args: sample_sizes.append(len(args[-1])) or original_fit(*args),
    )
    fit_chain(
        table(spark, DOCUMENTS[:500]),
        table(spark, MARKS, LABELS_SCHEMA),
        ["toxic"],
        max_examples=120,
    )
    assert sample_sizes == [120]


def test_drop_toxic_keeps_edge_case_rows_and_does_not_truncate_long_texts(spark, chain):
    toxic_rows = [
        (None, generate_text("long", 30_000) + " GROBNIK, skrunch!" * 1_000),
        (1, "dworp dworp snarfle"),
    ] * 2
    rows = corpora.edge_case_documents()
    filtered_df = chain.drop_toxic(
        corpora.with_clashing_columns(table(spark, rows + toxic_rows))
    )
    assert_same_rows(corpora.without_clashing_columns(filtered_df), rows)
    assert chain.score(table(spark, [])).count() == 0


def test_chain_fitted_without_labels_predicts_non_toxic(spark):
    untrained_chain = fit_chain(
        table(spark, DOCUMENTS[:5]), table(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert_same_rows(
        untrained_chain.score(table(spark, [(1, "dworp")])), [(1, False, 0.0, 0.0, 0.0)]
    )


def test_holdout_accuracy_on_supplied_labels(spark, supplied_tables):
    data_dir = str(supplied_tables.with_name("sf0.1"))
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    is_holdout = col("doc_id") % 2 == 0
    scores_df = fit_toxicity_chain(documents_df, labels_df.filter(~is_holdout)).score(
        documents_df.filter(is_holdout)
    )
    joined_df = scores_df.join(
        labels_df.select("doc_id", col("toxic").alias("label")), "doc_id"
    )
    flag_rate_by_label = dict(
        joined_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.88 and flag_rate_by_label[0] < 0.005
