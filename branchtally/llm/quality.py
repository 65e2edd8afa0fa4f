"""Quality filtering by weak supervision, in built-in expressions only.

Each rule looks at one signal and votes good, votes bad or abstains. Expectation-maximisation learns from their
agreement, without labels, how often each is right about good and about bad documents (Dawid and Skene, 1979).
The verdict is the posterior probability of being good, so one unreliable rule cannot reject a document alone.

Texts are read once and never shuffled. The model is fitted to the counts of the vote patterns of all documents,
of which there are at most 3 to the power of the number of rules.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchtally.llm.corpus import (
    WORD,
    integer_range,
    let,
    text_or_empty,
    row_struct,
    split_words,
)
from branchtally.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on the signals. The rule abstains where neither holds, and on texts without words."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """``GOOD``, ``ABSTAIN`` or ``BAD``."""
        silent = F.when(F.col("n_words") == 0, ABSTAIN)
        return (
            silent.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule(
        "word_length",
        "word_chars / n_words BETWEEN 4 AND 7",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    Rule("symbols", "n_symbols / n_words <= 0.02", "n_symbols / n_words > 0.1"),
    Rule("letters", "n_letters / word_chars >= 0.92", "n_letters / word_chars < 0.88"),
    Rule(
        "lower_case",
        "n_letters - n_capitals >= 0.88 * word_chars",
        "n_letters - n_capitals < 0.7 * word_chars",
    ),
    Rule(
        "exclamations",
        "n_exclamations / n_words <= 0.05",
        "n_exclamations / n_words > 0.25",
    ),
    Rule(
        "plain_words",
        "n_plain_words / n_words >= 0.85",
        "n_plain_words / n_words < 0.7",
    ),
    Rule(
        "running_text",
        "n_prose_pairs / n_words >= 0.7",
        "n_prose_pairs / n_words < 0.5",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words >= 5 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words)",
    ),
    Rule(
        "repeated_lines",
        "n_lines >= 10 AND n_dup_lines = 0",
        "n_dup_lines / n_lines > 0.3",
    ),
    Rule(
        "repeated_windows",
        "n_words >= 200 AND n_repeat_words = 0",
        "n_repeat_words / n_words > 0.2",
    ),
)

# A word as prose has it: letters that are not all capitals, perhaps with quotes and punctuation around them.
_PLAIN_WORD = (
    r"""^["'(\[¿¡«“‘]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*["')\]»”]?[.,;:!?]?["')\]»”]?$"""
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule is right when it votes on a good or on a bad one."""

    prior: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def presumed(cls, n_rules: int) -> "LabelModel":
        """What is believed before any vote: a rule rarely condemns good text, and knows only some kinds of junk."""
        return cls(0.7, (0.95,) * n_rules, (0.5,) * n_rules)

    @classmethod
    def fit(
        cls,
        patterns: Mapping[tuple[int, ...], int],
        n_rules: int,
        presumed_votes: float = 10,
    ) -> "LabelModel":
        """Fit to the number of documents with each pattern of votes.

        The presumed model counts as ``presumed_votes`` observations, which steadies small or uniform corpora.
        """
        model = presumed = cls.presumed(n_rules)
        while True:
            good = {
                votes: count * model.probability(votes)
                for votes, count in patterns.items()
            }
            bad = {votes: count - good[votes] for votes, count in patterns.items()}
            on_good = _estimate_accuracies(
                good, GOOD, presumed.right_on_good, presumed_votes
            )
            on_bad = _estimate_accuracies(
                bad, BAD, presumed.right_on_bad, presumed_votes
            )
            prior = (sum(good.values()) + presumed_votes * presumed.prior) / (
                sum(patterns.values()) + presumed_votes
            )
            # A rule may turn out useless, but its votes are never read as their opposite.
            before, model = model, cls(
                prior, on_good, tuple(max(b, 1 - g) for g, b in zip(on_good, on_bad))
            )
            if math.dist(before._parameters(), model._parameters()) < 1e-6:
                return model

    @cached_property
    def weights(self) -> list[dict[int, float]]:
        """What each vote of each rule adds to the log-odds that a document is good."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.right_on_good, self.right_on_bad)
        ]

    def probability(self, votes: Sequence[int]) -> float:
        """The probability that a document with these votes is good."""
        odds = (
            self.prior
            / (1 - self.prior)
            * math.exp(sum(by[vote] for by, vote in zip(self.weights, votes)))
        )
        return odds / (1 + odds)

    def probability_column(self, votes: Column) -> Column:
        """``probability`` for a column of vote arrays."""
        log_odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, weight in enumerate(self.weights):
            log_odds += F.lit([weight[BAD], weight[ABSTAIN], weight[GOOD]])[
                votes[rule] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))

    def _parameters(self) -> tuple[float, ...]:
        return self.prior, *self.right_on_good, *self.right_on_bad


def _estimate_accuracies(
    documents: Mapping[tuple[int, ...], float],
    truth: int,
    presumed: Sequence[float],
    presumed_votes: float,
) -> tuple[float, ...]:
    """Each rule's share of right votes, given each pattern's expected number of documents of class ``truth``."""

    def accuracy(rule: int) -> float:
        right = sum(count for votes, count in documents.items() if votes[rule] == truth)
        wrong = sum(
            count for votes, count in documents.items() if votes[rule] == -truth
        )
        return (right + presumed_votes * presumed[rule]) / (
            right + wrong + presumed_votes
        )

    return tuple(map(accuracy, range(len(presumed))))


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Per input row: ``doc_id``, the ``text_signals``, ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    ``base_failed`` marks what no vote can save: too few words, or too many in repeated windows. Any other row is
    kept if ``p_good`` reaches the ``threshold``. A null or empty text has zeros and fails. Rows are judged one by
    one, so null ids and repeated rows need no special care; repeats count in the fit as often as they occur.
    """
    return _assess(documents, F.col("doc_id"), rules, threshold)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """The whole rows that ``assess_quality`` keeps."""
    return (
        _assess(documents, row_struct(documents), rules, threshold)
        .filter("kept")
        .select("row.*")
    )


def _assess(
    documents: DataFrame, carried: Column, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    signals = documents.select(
        carried, F.inline(F.array(text_signals(text_or_empty())))
    )
    voted = materialize(
        signals.withColumn("votes", F.array(*[rule.vote() for rule in rules])),
        "quality-votes",
    )
    patterns = sorted(
        (tuple(votes), count)
        for votes, count in voted.groupBy("votes").count().collect()
    )
    p_good = LabelModel.fit(dict(patterns), len(rules)).probability_column(
        F.col("votes")
    )
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return voted.withColumns(
        {
            "p_good": p_good,
            "base_failed": failed,
            "kept": ~failed & (p_good >= threshold),
        }
    )


def text_signals(text: Column) -> Column:
    """A struct of the counts that rules can use.

    ``n_lines`` counts lines with a word, and ``n_dup_lines`` those of them that equal an earlier one.
    ``n_repeat_words`` counts the words inside any window of eight that the text has more than once.
    ``n_prose_pairs`` counts the plain words that are followed by a different plain word.
    """

    def signals(words: Column, plain: Column, lines: Column, marks: Column) -> Column:
        def count_of(characters: str) -> Column:
            return F.length(marks) - F.length(
                F.regexp_replace(marks, f"{characters}+", "")
            )

        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_of("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": word_chars - count_of(r"[^\p{L}\x20\x09-\x0D]"),
            "n_capitals": count_of(r"\p{Lu}"),
            "n_exclamations": count_of("!"),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_plain_words": F.size(F.array_remove(plain, False)),
            "n_prose_pairs": F.size(
                F.filter(
                    words,
                    lambda word, at: plain[at]
                    & F.get(plain, at + 1)
                    & (word != F.get(words, at + 1)),
                )
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def with_words(words: Column) -> Column:
        parts = {
            "plain": F.transform(words, lambda word: word.rlike(_PLAIN_WORD)),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
            # Without lower-case letters and spaces, little is left in which to count the other characters.
            "marks": F.regexp_replace(text, r"[\p{Ll} ]++", ""),
        }
        together = F.struct(*[part.alias(name) for name, part in parts.items()])
        return let(
            together, lambda known: signals(words, *[known[name] for name in parts])
        )

    return let(split_words(text), with_words)


def _count_repeated_words(words: Column) -> Column:
    """Most texts show by checksums that no window repeats. The others have their windows sorted and compared."""
    starts = integer_range(1, F.size(words) - (REPEAT_WINDOW - 1))

    def window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["words"].isin(
                F.get(windows, at - 1)["words"], F.get(windows, at + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        gains = F.transform(
            repeated,
            lambda start, at: F.least(
                start - F.get(repeated, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    exact = let(
        let(F.sort_array(F.transform(starts, window)), repeated_starts), covered
    )
    distinct_checksums = F.size(F.array_distinct(_window_checksums(words))) - 1
    return F.when(distinct_checksums > F.size(words) - REPEAT_WINDOW, 0).otherwise(
        exact
    )


def _window_checksums(words: Column) -> Column:
    """A checksum of the eight words from each word on, made by doubling; null for the last seven."""

    def doubled(sums: Column, width: int, shift: int) -> Column:
        later = F.slice(sums, width + 1, F.size(sums))
        return F.zip_with(
            sums, later, lambda left, right: F.shiftleft(left, shift).bitwiseXOR(right)
        )

    checksums = F.transform(words, lambda word: F.crc32(word))
    for width, shift in ((1, 1), (2, 7), (4, 24)):
        checksums = let(checksums, partial(doubled, width=width, shift=shift))
    return checksums
