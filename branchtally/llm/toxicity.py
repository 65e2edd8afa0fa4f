"""A toxicity classifier trained on confirmed toxic examples and unlabelled text, with no negative examples.

Unlabelled text is a mixture of toxic and clean text with a known toxic fraction, the class *prior*. The loss on
clean text is therefore the loss on unlabelled text minus the prior times the loss on the toxic examples. A flexible
model can make that difference negative by overfitting, so it is clamped at zero (Kiryo, Niu, du Plessis and
Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).

The model is linear in term presence features (words and their stems). Weights are non-negative, so adding harmless
text cannot mask toxic content. The model is fitted to a bounded sample and then scores every text in full.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.llm import arrays
from branchtally.llm.corpus import text_or_empty
from branchtally.sources.scratch import Scratch

_STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    At most ``max_positives`` and ``max_unlabelled`` distinct texts are sampled by hash. The model uses the top
    ``max_terms`` terms with evidence of at least ``min_evidence``, where evidence is the log-likelihood ratio of a
    term's examples under toxic versus unlabelled text. Each text is collected to the driver only as term indices.

    ``sparsity`` scales an L1 penalty. ``dropout`` is the fraction of terms masked at each step, which keeps the
    model from overfitting to a few spuriously correlated terms.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    max_terms: int = 2_000
    min_evidence: float = 7.0
    sparsity: float = 0.007
    dropout: float = 0.4
    steps: int = 400
    learning_rate: float = 0.1


class PresenceMatrix(NamedTuple):
    """A sparse binary document-term matrix in coordinate format, with ``n_texts`` rows."""

    texts: np.ndarray
    terms: np.ndarray
    n_texts: int

    def probabilities(self, parameters: np.ndarray) -> np.ndarray:
        """Return each text's score. ``parameters`` holds the term weights followed by the bias."""
        logits = (
            np.bincount(self.texts, parameters[self.terms], self.n_texts)
            + parameters[-1]
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score, which is the sigmoid loss if these texts are clean, and its gradient."""
        scores = self.probabilities(parameters)
        grads = scores * (1 - scores) / self.n_texts
        return scores.mean(), np.append(
            np.bincount(self.terms, grads[self.texts], len(parameters) - 1), grads.sum()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the selected ``terms``. ``parameters`` holds one weight per term, followed by the bias."""

    terms: tuple[str, ...]
    parameters: tuple[float, ...]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score between 0 and 1 for each text. Texts must be non-null."""
        terms = pa.array(self.terms, pa.string())
        parameters = np.array(self.parameters)
        blocks = arrays.split_into_blocks([pa.record_batch({"text": texts})])
        scores = [
            _build_presence_matrix(block["text"], terms).probabilities(parameters)
            for block in blocks
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))


def train_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``documents``, using those with a ``doc_id`` in ``toxic_ids`` as positives and all as unlabelled.

    ``prior`` is the fraction of toxic documents. Duplicate texts and ids count once, and null ids never match.
    If there are no usable examples, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    with Scratch() as scratch:
        sample = scratch.store(
            _sample_training_texts(documents, toxic_ids, config), "toxicity-sample"
        )
        terms = _select_informative_terms(sample, prior, config)
        if not terms:
            return ToxicityModel((), (math.log(prior / (1 - prior)),))
        positives, unlabelled = (
            _collect_presence(sample.filter(cond), terms)
            for cond in ("toxic", "NOT toxic")
        )
    return ToxicityModel(
        terms,
        tuple(minimize_risk(positives, unlabelled, len(terms), prior, config).tolist()),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's toxicity score. Null texts are scored as empty strings."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    return documents.withColumn(output_col, score(text_or_empty()))


def minimize_risk(
    positives: PresenceMatrix,
    unlabelled: PresenceMatrix,
    n_terms: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam, clamping the estimated risk on clean text at zero."""
    parameters = np.append(np.zeros(n_terms), math.log(prior / (1 - prior)))
    penalty = config.sparsity * prior / math.sqrt(positives.n_texts)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    for step in range(1, config.steps + 1):
        keep_mask = np.append(rng.random(n_terms) >= config.dropout, True)
        positive_score, positive_grad = positives.mean_score(parameters * keep_mask)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(
            parameters * keep_mask
        )
        clean_risk = unlabelled_score - prior * positive_score
        clean_grad = unlabelled_grad - prior * positive_grad
        gradient = (clean_grad * (clean_risk >= 0) - prior * positive_grad) * keep_mask
        gradient[:-1] += penalty
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters -= config.learning_rate * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _sample_training_texts(
    documents: DataFrame, toxic_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct ``toxic`` and unlabelled texts. The bounded key sets are broadcast to avoid a corpus shuffle."""
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    ids = (
        toxic_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_positives)
    )
    hashes = (
        texts.select("text_hash")
        .distinct()
        .orderBy("text_hash")
        .limit(config.max_unlabelled)
    )
    positives = texts.join(F.broadcast(ids), "doc_id", "left_semi").withColumn(
        "toxic", F.lit(True)
    )
    unlabelled = texts.join(F.broadcast(hashes), "text_hash", "left_semi").withColumn(
        "toxic", F.lit(False)
    )
    return (
        positives.unionByName(unlabelled)
        .select("toxic", "text_hash", "text")
        .distinct()
    )


def _select_informative_terms(
    sample: DataFrame, prior: float, config: TrainingConfig
) -> tuple[str, ...]:
    """Select terms whose texts are at least 50% likely to be toxic, ranked by evidence."""
    sizes = dict(sample.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ()

    def count_docs(cond: str, output_col: str) -> DataFrame:
        counts = (
            sample.filter(cond)
            .select("text")
            .mapInArrow(_count_terms, "term string, texts long")
        )
        return counts.groupBy("term").agg(F.sum("texts").alias(output_col))

    counts = (
        count_docs("toxic", "positives")
        .join(count_docs("NOT toxic", "unlabelled"), "term", "left")
        .fillna(0)
    )
    lift = (F.col("positives") / sizes[True]) / (
        (F.col("unlabelled") + 2) / sizes[False]
    )
    evidence = F.col("positives") * F.log(lift)
    ranked = counts.filter(
        (prior * lift >= 0.5) & (evidence >= config.min_evidence)
    ).orderBy(evidence.desc(), "term")
    return tuple(row.term for row in ranked.limit(config.max_terms).collect())


def _collect_presence(sample: DataFrame, terms: tuple[str, ...]) -> PresenceMatrix:
    def extract_term_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_into_blocks(batches):
            matrix = _build_presence_matrix(block["text"], pa.array(terms))
            offsets = np.searchsorted(matrix.texts, np.arange(matrix.n_texts + 1))
            term_ids = pa.ListArray.from_arrays(offsets, matrix.terms.astype(np.int32))
            yield pa.record_batch({"text_hash": block["text_hash"], "terms": term_ids})

    features = sample.mapInArrow(
        extract_term_ids, "text_hash long, terms array<int>"
    ).toArrow()
    id_lists = features.sort_by("text_hash")["terms"].combine_chunks()
    return PresenceMatrix(
        pc.list_parent_indices(id_lists).to_numpy(),
        id_lists.flatten().to_numpy(),
        len(id_lists),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_into_blocks(batches):
        words = _TokenizedTexts(block["text"])
        terms = pa.concat_arrays(words.forms).unique().drop_null()
        yield pa.record_batch(
            {
                "term": terms,
                "texts": np.bincount(words.presence(terms).terms, minlength=len(terms)),
            }
        )


def _build_presence_matrix(texts: pa.Array, terms: pa.Array) -> PresenceMatrix:
    return _TokenizedTexts(texts).presence(terms)


class _TokenizedTexts:
    """Texts split into lowercase alphanumeric words. String operations run once per distinct token."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        words = pc.split_pattern_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+"
        )
        self._n_texts = len(texts)
        self._text_of_token = pc.list_parent_indices(tokens).to_numpy()
        self._tokens = encoded.indices.to_numpy()
        self._word_bounds = words.offsets.to_numpy()
        words, lengths = words.flatten(), pc.utf8_length(words.flatten())
        self.forms = [pc.if_else(pc.greater(lengths, 0), words, None)]
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            self.forms.append(pc.if_else(pc.greater(lengths, length), stems, None))

    def presence(self, terms: pa.Array) -> PresenceMatrix:
        """Return the presence matrix for ``terms``, matched as words or stems and sorted by text index."""
        term_ids = np.stack(
            [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in self.forms],
            axis=1,
        ).ravel()
        offsets = arrays.counts_to_offsets(term_ids >= 0)[
            self._word_bounds * len(self.forms)
        ]
        counts = np.diff(offsets)[self._tokens]
        matched_ids = term_ids[term_ids >= 0][
            arrays.concat_ranges(offsets[self._tokens], counts)
        ]
        pairs = np.sort(np.repeat(self._text_of_token, counts) << 32 | matched_ids)
        pairs = pairs[arrays.run_bounds(pairs)[:-1]]
        return PresenceMatrix(pairs >> 32, pairs & 0xFFFFFFFF, self._n_texts)
