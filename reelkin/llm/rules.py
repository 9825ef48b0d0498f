"""Quality rules combined by weak supervision. Uses DataFrame functions only.

Each rule is a labeling function that votes for a text, votes against it, or abstains. Expectation-maximization
(Dawid and Skene, 1979) estimates each rule's accuracy on good and on bad texts from the votes alone, and a text
is scored by its posterior probability of being good. Unlike a filter that requires every rule to pass, this
keeps a single unreliable rule from rejecting a text.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, exp, lit, try_divide, when

from reelkin.llm.text_signals import text_signals
from reelkin.sources.scratch import materialize

log = logging.getLogger(__name__)

FOR, ABSTAIN, AGAINST = 1, 0, -1
# Vote pattern counts are collected to the driver, and there can be up to 3 ** MAX_RULES patterns.
MAX_RULES = 12
# Priors for the fraction of good texts and for a rule's accuracy on good and on bad texts, each weighted as
# `PRIOR_PSEUDOCOUNT` observations. Accuracy on bad texts is low because most rules detect only one kind of defect.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.4
PRIOR_PSEUDOCOUNT = 5


class Rule(NamedTuple):
    """Votes on the signal ratio ``count / per``: `FOR` if at most `good`, `AGAINST` if at least `bad`, else `ABSTAIN`."""

    count: str
    per: str
    good: float
    bad: float

    def vote(self) -> Column:
        ratio = try_divide(self.count, self.per)
        return (
            when(ratio <= self.good, FOR)
            .when(ratio >= self.bad, AGAINST)
            .otherwise(ABSTAIN)
        )


RULES = {
    "symbols": Rule("n_symbols", "n_words", good=0.03, bad=0.1),
    "shouting": Rule("n_shouts", "n_words", good=0.1, bad=0.3),
    "sign_runs": Rule("n_sign_runs", "n_words", good=0.02, bad=0.1),
    "signs": Rule("n_signs", "word_chars", good=0.04, bad=0.08),
    "long_words": Rule("word_chars", "n_words", good=8, bad=10),
    "open_lines": Rule("n_open_lines", "n_lines", good=0.3, bad=0.6),
    "repeated_lines": Rule("n_dup_lines", "n_lines", good=0.1, bad=0.3),
    "repeated_words": Rule("n_repeat_words", "n_words", good=0.2, bad=0.4),
}


class LabelModel(NamedTuple):
    """The fraction of good texts and each rule's accuracy on good and on bad texts."""

    good_share: float
    on_good: list[float]
    on_bad: list[float]

    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) per vote. Abstaining contributes 0."""
        return [
            {
                FOR: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                AGAINST: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]


def score_by_rules(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return each row's `text_signals`, a ``quality`` score in [0, 1] and the names of rules that voted ``against`` it.

    Rule accuracies are estimated from all rows, including duplicates. All rules abstain on a text that is null
    or has no words, so its quality equals the estimated fraction of good texts. Rows with null ids are kept, and
    empty input yields no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    signals = materialize(text_signals(documents))
    votes = [rule.vote() for rule in rules.values()]
    counts_by_pattern = {
        tuple(row[:-1]): row[-1] for row in signals.groupBy(*votes).count().collect()
    }
    model = fit_label_model(counts_by_pattern, len(rules))

    log_odds = lit(model.prior_odds())
    for vote, weights in zip(votes, model.evidence()):
        log_odds += (
            when(vote == FOR, weights[FOR])
            .when(vote == AGAINST, weights[AGAINST])
            .otherwise(0.0)
        )
    failed_rules = array_compact(
        array(*(when(vote == AGAINST, name) for name, vote in zip(rules, votes)))
    )
    return signals.withColumns(
        {"quality": 1 / (1 + exp(-log_odds)), "against": failed_rules}
    )


def fit_label_model(
    counts_by_pattern: Mapping[tuple[int, ...], int],
    n_rules: int,
    tolerance: float = 1e-9,
    max_iterations: int = 1_000,
) -> LabelModel:
    """Fit the model to vote pattern counts with EM, stopping when every posterior changes by less than `tolerance`."""
    pattern_counts = sorted(
        (votes, count) for votes, count in counts_by_pattern.items() if any(votes)
    )
    model = LabelModel(
        PRIOR_GOOD_SHARE, [PRIOR_ON_GOOD] * n_rules, [PRIOR_ON_BAD] * n_rules
    )
    posteriors = _posteriors(model, pattern_counts)
    for _ in range(max_iterations):
        good_counts = [
            (votes, count * posterior)
            for (votes, count), posterior in zip(pattern_counts, posteriors)
        ]
        bad_counts = [
            (votes, count * (1 - posterior))
            for (votes, count), posterior in zip(pattern_counts, posteriors)
        ]
        on_good = [
            _estimate_accuracy(good_counts, i, FOR, PRIOR_ON_GOOD)
            for i in range(n_rules)
        ]
        # Clamp each rule to no worse than chance, so a vote against a text never raises its score.
        on_bad = [
            max(
                _estimate_accuracy(bad_counts, i, AGAINST, PRIOR_ON_BAD), 1 - on_good[i]
            )
            for i in range(n_rules)
        ]
        good_share = _smoothed_ratio(
            sum(count for _, count in good_counts),
            sum(count for _, count in pattern_counts),
            PRIOR_GOOD_SHARE,
        )
        model = LabelModel(good_share, on_good, on_bad)
        prev_posteriors, posteriors = posteriors, _posteriors(model, pattern_counts)
        if all(
            abs(new - old) < tolerance for new, old in zip(posteriors, prev_posteriors)
        ):
            return model
    log.warning(
        "the accuracies of the rules were still changing after %d passes",
        max_iterations,
    )
    return model


def _posteriors(
    model: LabelModel, pattern_counts: Sequence[tuple[tuple[int, ...], float]]
) -> list[float]:
    rule_weights = model.evidence()
    log_likelihood_ratios = (
        sum(weights[vote] for weights, vote in zip(rule_weights, votes))
        for votes, _ in pattern_counts
    )
    return [
        1 / (1 + math.exp(-model.prior_odds() - llr)) for llr in log_likelihood_ratios
    ]


def _estimate_accuracy(
    pattern_counts: Sequence[tuple[tuple[int, ...], float]],
    rule_idx: int,
    correct_vote: int,
    prior: float,
) -> float:
    n_correct = sum(
        count for votes, count in pattern_counts if votes[rule_idx] == correct_vote
    )
    return _smoothed_ratio(
        n_correct,
        sum(count for votes, count in pattern_counts if votes[rule_idx] != ABSTAIN),
        prior,
    )


def _smoothed_ratio(numerator: float, denominator: float, prior: float) -> float:
    return (numerator + PRIOR_PSEUDOCOUNT * prior) / (denominator + PRIOR_PSEUDOCOUNT)
