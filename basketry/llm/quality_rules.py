"""Quality filtering by weak supervision, implemented in pure Spark SQL.

Each rule checks one text metric and votes good, votes bad or abstains. No labels are needed:
expectation-maximisation (EM) uses agreement between rules to estimate each rule's accuracy on good
and bad documents (Dawid and Skene, 1979). Documents are then filtered on their posterior probability
of being good, so a single vote from an unreliable rule is not enough to reject one.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from basketry.llm.selection import anti_join_keys
from basketry.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A SQL metric over the columns of `compute_text_signals`, with conditions for voting good or bad.

    The rule abstains if neither condition holds or the metric is null.
    """

    name: str
    measure: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        return f"CASE WHEN ({self.measure}) {self.bad} THEN false WHEN ({self.measure}) {self.good} THEN true END"


RULES = (
    Rule("length", "n_words", good=">= 50", bad="< 10"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        good="BETWEEN 3 AND 7",
        bad="NOT BETWEEN 2.5 AND 10",
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", good="<= 0.02", bad="> 0.1"),
    Rule(
        "non_letters",
        "try_divide(n_non_letters, word_chars)",
        good="<= 0.1",
        bad="> 0.25",
    ),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good="<= 0.1",
        bad="> 0.3",
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good="<= 0.15", bad="> 0.4"),
    Rule(
        "finished_lines",
        "try_divide(n_finished_lines, n_lines)",
        good=">= 0.9",
        bad="< 0.5",
    ),
    Rule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good="<= 0.1", bad="> 0.4"
    ),
    Rule(
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        good="<= 0.2",
        bad="> 0.5",
    ),
    Rule(
        "doubled_words",
        "try_divide(n_doubled_words, n_words)",
        good="<= 0.05",
        bad="> 0.2",
    ),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=">= 0.88",
        bad="< 0.7",
    ),
)

# Reject documents that are too short or mostly repetitive, regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Priors and their weight as a document pseudo-count. They assume that most documents are good, and that
# each rule rarely flags a good document but detects only some kinds of bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_RIGHT_ON_GOOD = 0.99
_PRIOR_RIGHT_ON_BAD = 0.35
_PRIOR_WEIGHT = 20

_MAX_STEPS, _TOLERANCE = 50, 1e-3


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def quality(self) -> Column:
        """Return the posterior probability that a document is good, given its `votes` array."""
        log_odds_terms = [f"{math.log(self.good_share / (1 - self.good_share))}D"]
        for rule_index, (good_accuracy, bad_accuracy) in enumerate(
            zip(self.right_on_good, self.right_on_bad)
        ):
            # Ignore rules that perform no better than chance rather than inverting their votes.
            if good_accuracy + bad_accuracy > 1:
                good_vote_weight = math.log(good_accuracy / (1 - bad_accuracy))
                bad_vote_weight = math.log((1 - good_accuracy) / bad_accuracy)
                log_odds_terms.append(
                    f"CASE votes[{rule_index}] WHEN true THEN {good_vote_weight}D WHEN false THEN {bad_vote_weight}D ELSE 0 END"
                )
        return expr(f"1 / (1 + exp(-({' + '.join(log_odds_terms)})))")


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    base_failure_condition: str = BASE_FAILURE_CONDITION,
) -> DataFrame:
    """Return doc_id, text signals, rule `votes`, the `quality` probability, base_failed and kept for each row.

    The model is fitted on all distinct texts, since duplicates add no evidence. Ids do not affect the result,
    and duplicate rows get the same result. Texts with no words have all-zero signals and fail the default base check.
    """
    signals = materialize(
        compute_text_signals(docs.select("doc_id", "text")), "signals"
    )
    votes = signals.selectExpr(
        "*", f"array({', '.join(rule.vote for rule in rules)}) AS votes"
    )
    model = fit_label_model(votes.select("text_hash", "votes").distinct(), len(rules))
    for rule, good_accuracy, bad_accuracy in zip(
        rules, model.right_on_good, model.right_on_bad
    ):
        log.info(
            "Rule %s is right on %.4f of good and %.4f of bad documents",
            rule.name,
            good_accuracy,
            bad_accuracy,
        )
    scored = votes.withColumns(
        {"quality": model.quality(), "base_failed": expr(base_failure_condition)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    base_failure_condition: str = BASE_FAILURE_CONDITION,
) -> DataFrame:
    """Drop the rows rejected by `evaluate_quality`.

    The join key is a 64-bit hash of text and id, so rows with null or duplicate ids are filtered on their own text.
    """
    rejected = evaluate_quality(
        docs, rules, min_quality, base_failure_condition
    ).filter("NOT kept")
    rejected = rejected.withColumn("row_hash", xxhash64("text_hash", "doc_id"))
    return anti_join_keys(
        docs, rejected, "row_hash", xxhash64(xxhash64(docs["text"]), docs["doc_id"])
    )


def fit_label_model(votes: DataFrame, rules: int) -> LabelModel:
    """Fit the label model by running EM on the counts of distinct `votes` patterns (at most 3 ** rules)."""
    update_exprs = [
        _smoothed_ratio("sum(count * quality)", "sum(count)", _PRIOR_GOOD_SHARE)
    ]
    classes = (
        ("quality", "true", _PRIOR_RIGHT_ON_GOOD),
        ("1 - quality", "false", _PRIOR_RIGHT_ON_BAD),
    )
    for weight, label, prior in classes:
        for rule_index in range(rules):
            sum_template = (
                f"sum(count * ({weight})) FILTER (WHERE votes[{rule_index}] {{}})"
            )
            update_exprs.append(
                _smoothed_ratio(
                    sum_template.format(f"= {label}"),
                    sum_template.format("IS NOT NULL"),
                    prior,
                )
            )

    def build_model(params: Sequence[float]) -> LabelModel:
        return LabelModel(
            params[0], tuple(params[1 : 1 + rules]), tuple(params[1 + rules :])
        )

    params = [
        _PRIOR_GOOD_SHARE,
        *[_PRIOR_RIGHT_ON_GOOD] * rules,
        *[_PRIOR_RIGHT_ON_BAD] * rules,
    ]
    with Workspace(votes.sparkSession, "votes") as workspace:
        pattern_counts = workspace.materialize(
            votes.groupBy("votes").count().repartition(1).sortWithinPartitions("votes")
        )
        for _ in range(_MAX_STEPS):
            posteriors = pattern_counts.coalesce(1).withColumn(
                "quality", build_model(params).quality()
            )
            prev_params, (params,) = (
                params,
                posteriors.selectExpr(f"array({', '.join(update_exprs)})").first(),
            )
            if math.dist(params, prev_params) < _TOLERANCE:
                break
    return build_model(params)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Replace `text` with its hash and its word, character, line and repetition counts.

    Only lines containing a word are counted. n_repeat_words is the number of words covered by word
    trigrams that occur more than once in the text, including their first occurrences.
    """
    parts_expr = r"""named_struct(
        'words', regexp_extract_all(text, r'\S+', 0),
        'lines', filter(split(text, '\n'), line -> line RLIKE r'\S'),
        'marks', regexp_replace(text, r'[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+', ''))"""
    counts_expr = rf"""named_struct(
        'n_words', size(hashes),
        'word_chars', length(array_join(part.words, '')),
        'n_symbols', length(regexp_replace(part.marks, '[^#*$%&|<>]+', '')),
        'n_dup_lines', size(part.lines) - size(array_distinct(part.lines)),
        'n_repeat_words', {_words_in_repeated_windows("hashes")},
        'n_distinct_words', size(array_distinct(hashes)),
        'n_doubled_words', size(filter(hashes, (word, i) -> word = get(hashes, i - 1))),
        'n_letterless_words', regexp_count(concat(' ', text), r'\s[^\s\p{{L}}]++(?!\S)'),
        'n_capitals', length(regexp_replace(part.marks, r'\P{{L}}+', '')),
        'n_non_letters', length(regexp_replace(part.marks, r'\p{{L}}+', '')),
        'n_lines', size(part.lines),
        'n_finished_lines', size(filter(part.lines, line -> {_ends_sentence("line")})))"""
    signals_expr = _let(
        "hashes", "transform(part.words, word -> xxhash64(word))", counts_expr
    )
    passthrough_columns = [name for name in docs.columns if name != "text"]
    texts = docs.selectExpr(
        *passthrough_columns,
        "xxhash64(text) AS text_hash",
        "coalesce(text, '') AS text",
    )
    # A generator is evaluated once per row, however often downstream filters and projections reference its fields.
    signals = texts.selectExpr(
        *passthrough_columns,
        "text_hash",
        f"inline(transform(array({parts_expr}), part -> {signals_expr}))",
    )
    return signals.withColumns(
        {
            name: col(name).cast("long")
            for name in signals.columns[len(passthrough_columns) :]
        }
    )


def _words_in_repeated_windows(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Sorting makes duplicate trigrams adjacent. Most texts have none, so a cheaper hash-based check runs first.
    """
    trigrams = f"""transform(slice({words}, 1, greatest(size({words}) - 2, 0)),
        (word, i) -> xxhash64(word, {words}[i + 1], {words}[i + 2]))"""
    sorted_trigrams = "sort_array(transform(windows, (key, place) -> named_struct('key', key, 'place', place)))"
    repeated_trigrams = "filter(sorted, (one, i) -> one.key = get(sorted, i - 1).key OR one.key = get(sorted, i + 1).key)"
    covered_positions = f"flatten(transform({repeated_trigrams}, one -> array(one.place, one.place + 1, one.place + 2)))"
    count_expr = _let(
        "sorted", sorted_trigrams, f"size(array_distinct({covered_positions}))"
    )
    return _let(
        "windows",
        trigrams,
        f"IF(size(array_distinct(windows)) = size(windows), 0, {count_expr})",
    )


def _ends_sentence(line: str) -> str:
    return rf"""substring_index(rtrim({line}), ' ', -1) RLIKE r'[.!?…。！？।؟][\p{{Pe}}\p{{Pf}}\p{{Pi}}"\x27]*+\s*+\z'"""


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body` to evaluate it once. The optimizer would inline a plain alias into each loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _smoothed_ratio(numerator: str, denominator: str, prior: float) -> str:
    return f"(coalesce({numerator}, 0) + {_PRIOR_WEIGHT * prior}D) / (coalesce({denominator}, 0) + {_PRIOR_WEIGHT})"
