"""Tests for the quality rule cascade."""

import random
from collections import Counter

from pyspark.sql.functions import lit, raise_error

from earlybell.llm import text_measures
from earlybell.llm.quality_rules import (
    REPEATED_PHRASES,
    STANDARD_RULES,
    TOO_FEW_WORDS,
    Rule,
    drop_rejected,
    first_failed_rule,
    apply_quality_rules,
    plan_cascade,
)
from earlybell.llm.queries import quality_verdicts
from tests.llm.corpus import run_reference_query, documents, prose
from tests.support import assert_same_rows

# Synthetic low-quality texts, each keyed by the first rule it fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 49),
    "repeated_phrases": f"{prose(2, 30)} " * 3,
    "repeated_lines": "\n".join(
        f"{line}\nmenu\nmenu" for line in prose(3, 240).split("\n")
    ),
    "many_symbols": prose(4).replace(" ", "# "),
    "few_real_words": prose(5) + "".join(f" {number}" for number in range(100, 170)),
    "mostly_capitals": prose(6).upper(),
    "odd_word_length": prose(7).replace(" ", "x" * 14 + " "),
}


def test_verdicts_match_reference_query(spark, corpus_dir):
    assert_same_rows(
        quality_verdicts(spark, corpus_dir),
        run_reference_query("quality_verdicts", corpus_dir),
    )


def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark):
    clean_texts = [prose(8, 50), prose(9, 5_000)]
    corpus = documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *clean_texts]))
    reasons = (
        corpus.orderBy("doc_id").select(first_failed_rule(STANDARD_RULES)).collect()
    )
    assert [reason for (reason,) in reasons] == [*LOW_QUALITY_TEXTS, None, None]
    assert {row.text for row in drop_rejected(corpus).collect()} == set(clean_texts)


def test_repeated_phrases_are_exact_even_if_all_hashes_collide(spark, monkeypatch):
    def count_words_in_repeated_trigrams(words):
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        return len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )

    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "A"], k=size % 25)) for size in range(200)
    ]
    monkeypatch.setattr(text_measures.F, "xxhash64", lambda *_: lit(7).cast("long"))
    actual = apply_quality_rules(
        documents(spark, enumerate(texts)), [TOO_FEW_WORDS], report=["n_repeat_words"]
    ).collect()
    assert all(
        row.n_repeat_words == count_words_in_repeated_trigrams(row.text.split())
        for row in actual
    )


def test_cascade_short_circuits_after_first_failed_rule(spark):
    raising_rule = Rule("trap", lambda measures: raise_error(lit("reached")).isNull())
    result_df = documents(spark, [(1, "short")]).select(
        first_failed_rule([TOO_FEW_WORDS, raising_rule])
    )
    assert result_df.collect() == [("too_few_words",)]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    corpus = documents(
        spark,
        [
            (doc_id, "spam " * 2_000 if doc_id % 4 else prose(doc_id))
            for doc_id in range(200)
        ],
    )
    cheap_rule = Rule("long", lambda measures: measures["n_words"] > 1_000)
    noop_rule = Rule("none", lambda measures: measures["n_words"] < 0)
    steps = plan_cascade(corpus, [REPEATED_PHRASES, noop_rule, cheap_rule])
    assert [step.rule for step in steps] == [cheap_rule, noop_rule, REPEATED_PHRASES]
    assert [step.rejected_share for step in steps] == [0.75, 0, 0]
    assert steps[0].nanoseconds < steps[2].nanoseconds
