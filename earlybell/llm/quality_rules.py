"""Filter low-quality documents with a rule cascade that short-circuits at the first failed rule.

Each rule's cost and rejection rate are profiled on a sample. The rules are then ordered greedily by marginal
rejections (among documents that passed earlier rules) per unit of cost (Munagala et al., The Pipelined Set
Cover Problem, ICDT 2005). The order affects the evaluation cost and which failed rule is reported, never
whether a document is kept. Everything runs as built-in expressions, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    java_method,
    lit,
    struct,
    when,
)

from earlybell.llm.columns import let, text_or_empty, with_struct_fields
from earlybell.llm.text_measures import MEASURES, split_words

SAMPLE_ROWS = 2_000

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over the measures defined in ``text_measures``."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A planned rule, its mean time per sampled document, and the fraction of the sample it is first to reject."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def _has_abnormal_word_length(text: Measures) -> Column:
    return let(
        text["word_chars"],
        lambda chars: ~chars.between(2 * text["n_words"], 15 * text["n_words"]),
    )


TOO_FEW_WORDS = Rule("too_few_words", lambda text: text["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda text: 2 * text["n_repeat_words"] > text["n_words"]
)

# These rules apply to any language with space-delimited words.
STANDARD_RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda text: 2 * text["n_dup_lines"] > text["n_lines"]),
    Rule("many_symbols", lambda text: 4 * text["n_symbols"] > text["n_words"]),
    Rule(
        "few_real_words",
        lambda text: 10 * text["n_letterless_words"] > 3 * text["n_words"],
    ),
    Rule("mostly_capitals", lambda text: 2 * text["n_capital_runs"] > text["n_words"]),
    Rule("odd_word_length", _has_abnormal_word_length),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the measures named in ``report``, ``rejected_by`` (a failed rule, or null) and ``kept`` to every row.

    Other measures are computed only for documents that reach a rule that needs them. Null or empty text
    has no words, so the standard rules reject it; long text is measured in full, with no length limit.
    The result depends only on the text, so duplicate rows get the same result and other columns may be null.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    ordered_rules = [
        step.rule for step in plan_cascade(documents, rules, report, sample_rows)
    ]

    def build_result(measures: Measures) -> Column:
        report_cols = (measures[name].alias(name) for name in report)
        return struct(
            *report_cols, _first_failure(ordered_rules, measures).alias("rejected_by")
        )

    return with_struct_fields(
        documents, _bind_measures(report, build_result)
    ).withColumn("kept", isnull("rejected_by"))


def drop_rejected(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as kept, with their columns unchanged."""
    ordered_rules = [
        step.rule for step in plan_cascade(documents, rules, sample_rows=sample_rows)
    ]
    return documents.filter(first_failed_rule(ordered_rules).isNull())


def first_failed_rule(ordered_rules: Sequence[Rule]) -> Column:
    """Build the cascade expression for a fixed rule order, so a plan can be reused on new data or a stream."""
    return _bind_measures((), lambda measures: _first_failure(ordered_rules, measures))


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by profiling about ``sample_rows`` random documents. Costs exclude measures in ``report``."""
    sample_df = documents.sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    trials_df = sample_df.select(
        _bind_measures(report, lambda measures: _time_rules(rules, measures)).alias(
            "trial"
        )
    )
    rule_indices = range(len(rules))
    elapsed_cols = (
        F.sum(col("trial")[i]["ended"] - col("trial")[i]["began"]) for i in rule_indices
    )
    # Collect one row per distinct combination of rule results in the sample.
    outcomes = (
        trials_df.groupBy(col("trial.rejects").alias("rejects"))
        .agg(count("*").alias("documents"), array(*elapsed_cols).alias("spent"))
        .collect()
    )
    sample_size = max(sum(outcome.documents for outcome in outcomes), 1)
    costs = {
        i: max(sum(outcome.spent[i] for outcome in outcomes) / sample_size, 1.0)
        for i in rule_indices
    }

    steps = []
    while costs:
        rejection_rates = {
            i: sum(row.documents for row in outcomes if row.rejects[i]) / sample_size
            for i in costs
        }
        best_index = max(
            costs, key=lambda i: (rejection_rates[i] / costs[i], -costs[i])
        )
        steps.append(
            CascadeStep(
                rules[best_index], costs.pop(best_index), rejection_rates[best_index]
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best_index]]
    return steps


def _bind_measures(report: Sequence[str], body: Callable[[Measures], Column]) -> Column:
    """Pass a row's measures to ``body``, precomputing those in ``report`` once and evaluating the rest lazily."""
    text = text_or_empty()

    def with_words(words: Column) -> Column:
        lazy_measures = {
            name: measure(text, words).cast("long")
            for name, measure in MEASURES.items()
        }
        report_struct = struct(*(lazy_measures[name].alias(name) for name in report))
        return let(
            report_struct,
            lambda computed: body(
                lazy_measures | {name: computed[name] for name in report}
            ),
        )

    return let(split_words(text), with_words)


def _first_failure(rules: Sequence[Rule], measures: Measures) -> Column:
    """Return the first failed rule's name, or null. ``coalesce`` short-circuits at its first non-null argument."""
    return coalesce(
        *(when(rule.rejects(measures), rule.name) for rule in rules),
        lit(None).cast("string"),
    )


def _time_rules(rules: Sequence[Rule], measures: Measures) -> Column:
    """Evaluate and time each rule using the executor's clock, so that job overhead is excluded."""

    def nano_time(name: str) -> Column:
        return (
            java_method(lit("java.lang.System"), lit("nanoTime"))
            .cast("long")
            .alias(name)
        )

    trials = (
        struct(
            nano_time("began"),
            rule.rejects(measures).alias("rejects"),
            nano_time("ended"),
        )
        for rule in rules
    )
    return array(*trials).cast(
        "array<struct<began: long, rejects: boolean, ended: long>>"
    )
