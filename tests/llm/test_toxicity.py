"""Test the positive-unlabelled (PU) toxicity classifier on held-out data. The insults are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from branchtally.llm.queries import toxicity
from branchtally.llm.toxicity import (
    PresenceMatrix,
    TrainingConfig,
    minimize_risk,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    write_documents,
    write_table,
)
from tests.support import assert_same_rows, create_df, collect_tuples

INSULTS = ["Zorkface!", "zorkbrain", "(grumph)", "SNIVVEL,"]
LABELS_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def build_corpus() -> list[tuple]:
    rng = random.Random(0)
    return [
        (
            doc_id,
            generate_prose(doc_id, 40)
            + (f" {rng.choice(INSULTS)}" if doc_id % 5 == 0 else ""),
        )
        for doc_id in range(900)
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        *build_corpus(),
        *EDGE_CASE_ROWS,
        (10_000, f"{generate_prose('long', 70_000)} grumph"),
    ]
    data_dir = write_documents(tmp_path, rows)
    results = []
    for flipped in (False, True):
        labels = [
            (doc_id, int((doc_id % 5 == 0) != (flipped and is_held_out(doc_id))))
            for doc_id in range(450)
        ]
        write_table(
            tmp_path,
            "labels",
            [*labels, (None, 1), (451, None), (77_777, 1)],
            LABELS_SCHEMA,
        )
        results.append(collect_tuples(toxicity(spark, data_dir)))
    assert_same_rows(*results)
    assert len(results[0]) == len(rows) and all(
        0 <= score <= 1 for _, _, score, _ in results[0]
    )
    assert all(
        held_out == (doc_id is not None and is_held_out(doc_id))
        for doc_id, held_out, _, _ in results[0]
    )
    assert {doc_id for doc_id, _, _, predicted in results[0] if predicted} - {9005} == {
        *range(0, 900, 5),
        10_000,
    }


def test_model_trained_on_capped_sample_generalizes_by_stem(spark):
    toxic_ids = create_df(
        spark, [(doc_id,) for doc_id in range(0, 900, 5)], "doc_id long"
    )
    model = train_toxicity(
        create_documents_df(spark, build_corpus()),
        toxic_ids,
        0.2,
        TrainingConfig(max_positives=100, max_unlabelled=500),
    )
    unseen_score, benign_score, *known_scores = model.scores(
        pa.array(["you zorknose", "nothing wrong", *INSULTS])
    ).to_pylist()
    assert min(known_scores) >= 0.5 > benign_score and unseen_score > 3 * benign_score


def test_scores_equal_prior_without_positive_examples(spark):
    model = train_toxicity(
        create_documents_df(spark, build_corpus()[:20]),
        create_df(spark, [], "doc_id long"),
        0.1,
    )
    assert model.scores(pa.array(["grumph", ""])).to_pylist() == pytest.approx(
        [0.1, 0.1]
    )


def test_overfitting_positives_does_not_collapse_unlabelled_scores():
    positives = PresenceMatrix(np.arange(50), np.arange(50), 50)
    unlabelled = PresenceMatrix(np.empty(0, int), np.empty(0, int), 500)
    parameters = minimize_risk(
        positives, unlabelled, 50, 0.3, TrainingConfig(sparsity=0, dropout=0)
    )
    # Without the non-negative risk constraint, all unlabelled text would score as non-toxic, contradicting the prior.
    assert unlabelled.mean_score(parameters)[0] > 0.1


def test_held_out_accuracy_on_labelled_documents(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    predictions = (
        toxicity(spark, medium_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
        .merge(labels)
    )
    positive_rate = predictions.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.6 and positive_rate[0] <= 0.03
