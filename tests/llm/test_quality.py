"""Test quality signals against a reference implementation, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pytest import approx

from branchtally.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, assess_quality
from branchtally.llm.queries import quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, collect_tuples


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_reference_implementation(spark, tmp_path):
    rng, fragments = random.Random(1), ["a ", "b\n", "#🌿 ", "\n", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, [9, 3, 1, 1, 1], k=size)) for size in range(120)
    ]
    rows = [*enumerate(random_texts), *EDGE_CASE_ROWS]
    actual = collect_tuples(quality_rules(spark, write_documents(tmp_path, rows)))
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows],
    )
    assert not any(failed and kept for *_, failed, kept, _ in actual)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    good_accuracies = (0.98, 0.9, 0.7, 0.95, 0.6)
    bad_accuracies = (0.6, 0.85, 0.9, 0.4, 0.7)

    def sample_votes() -> tuple:
        true_label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.8 else (BAD, bad_accuracies)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = LabelModel.fit(Counter(sample_votes() for _ in range(60_000)), 5)
    assert (model.prior, *model.right_on_good, *model.right_on_bad) == approx(
        (0.8, *good_accuracies, *bad_accuracies), abs=0.03
    )


def test_tolerates_single_bad_vote_but_drops_low_quality_documents(spark):
    repetitive_text = (
        generate_prose("song", 240)
        + "\nLa la." * 3
        + "\nOh no.\nNo oh." * 2
        + "\nYes." * 7
        + "\nLa la." * 2
    )
    bad_texts = [
        generate_prose("a", 90).upper().replace(" ", "!! "),
        generate_prose("b", 90).replace(" ", " | "),
    ]
    bad_texts.append("#$% ".join(split_words(generate_prose("c", 90))))
    rows = [
        *enumerate(generate_prose(seed, 150) for seed in range(40)),
        (40, repetitive_text),
        *enumerate(bad_texts * 2, start=41),
    ]
    results_by_id = {
        row.doc_id: row
        for row in assess_quality(create_documents_df(spark, rows)).collect()
    }
    assert BAD in results_by_id[40].votes
    assert [doc_id for doc_id, _ in rows if results_by_id[doc_id].kept] == list(
        range(41)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [(seed, generate_prose(seed, 20 + 7 * seed)) for seed in range(60)]
    assert all(
        row.kept for row in assess_quality(create_documents_df(spark, rows)).collect()
    )


def test_predictions_agree_with_unseen_labels(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    predictions = (
        quality_rules(spark, medium_dir)
        .where("NOT base_failed")
        .toArrow()
        .to_pandas()
        .merge(labels)
    )
    keep_rate = predictions.groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.05
