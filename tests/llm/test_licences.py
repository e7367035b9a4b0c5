"""Tests for licence scanning, compared with a brute-force search over all passages."""

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise, permutations, product

import pytest

from earlybell.llm.licences import Template, scan_licences, standard_templates
from earlybell.llm.queries import document_licences
from tests.llm.corpus import documents, prose, read_texts_by_id

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan(spark, texts, templates=None, **options):
    scanned_df = scan_licences(
        documents(spark, enumerate(texts)), templates or standard_templates(), **options
    )
    return [row.licences for row in scanned_df.orderBy("doc_id").collect()]


def test_detects_corpus_notices_without_false_positives(spark, corpus_dir):
    texts = read_texts_by_id(corpus_dir)
    scanned_rows = document_licences(spark, corpus_dir).collect()
    actual = {
        row.doc_id: {match.licence for match in row.licences} for row in scanned_rows
    }
    assert actual == {
        doc_id: {name for notice, name in NOTICES.items() if notice in text}
        for doc_id, text in texts.items()
    }


def test_identifies_each_template_embedded_in_text(spark):
    templates = standard_templates()
    template_texts = [
        template.text.translate({ord("{"): None, ord("}"): None})
        for template in templates
    ]
    comment_blocks = [
        textwrap.fill(text.replace("License", "LICENCE"), 50, subsequent_indent=" * ")
        for text in template_texts
    ]
    actual = scan(spark, [f"{prose(1)} {text} {prose(2)}" for text in comment_blocks])
    assert [[match[:3] for match in matches] for matches in actual] == [
        [(t.licence, t.family, 1.0)] for t in templates
    ]


def test_locates_edited_licence_and_second_notice(spark):
    full_text = max(
        (
            template.text
            for template in standard_templates()
            if template.licence == "MIT"
        ),
        key=len,
    )
    edited_text = full_text.replace(
        "THE\nAUTHORS OR COPYRIGHT HOLDERS", "A MADE-UP COMPANY"
    )
    text = f"İ 🎉 All rights\nreserved! {prose(3)}\n{edited_text}"
    [[licence, notice]] = scan(spark, [text])
    assert licence.licence == "MIT" and 0.9 < licence.dice < 1
    assert (text[licence.start : licence.end], text[notice.start : notice.end]) == (
        edited_text[:-1],
        "All rights\nreserved",
    )


def test_unknown_licences_and_versions_do_not_match(spark):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "under the terms of the lease",
        "All rights of way",
    ]
    assert scan(spark, texts) == [[], [], []]


def test_detects_all_related_licences_in_one_text(spark):
    header_template = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU {}General Public License as published by the Free Software Foundation, {}"
    )
    headers = {
        "GPL-3.0": header_template.format(
            "", "either version 3 of the License, or (at your option) any later version"
        ),
        "GPL-2.0": header_template.format("", "version 2 of the License"),
        "AGPL-3.0": header_template.format("Affero ", "version 3 of the License"),
    }
    orderings = [
        *permutations(headers, 2),
        *permutations(headers),
        ("GPL-3.0", "GPL-2.0", "GPL-3.0"),
    ]
    cases = [
        (names, separator.join(map(headers.get, names)))
        for names in orderings
        for separator in (".\n", f". {prose(4)}\n")
    ]
    for (names, text), matches in zip(
        cases, scan(spark, [text for _, text in cases]), strict=True
    ):
        actual = [
            (m.licence, text[m.start : m.end])
            for m in sorted(matches, key=lambda match: match.start)
        ]
        assert actual == [(name, headers[name]) for name in names]


def test_reports_every_occurrence_of_repeated_notice(spark):
    notice = "All rights reserved. "
    [matches] = scan(spark, [notice * 3_000])
    assert [match.start for match in matches] == list(
        range(0, len(notice) * 3_000, len(notice))
    )


def longest_common_subsequence_length(left, right):
    lengths = Counter()
    for (i, a), (j, b) in product(enumerate(left), enumerate(right)):
        lengths[i, j] = max(
            lengths[i - 1, j], lengths[i, j - 1], lengths[i - 1, j - 1] + (a == b)
        )
    return max(lengths.values())


def brute_force_matches(words, templates, threshold):
    """Return non-overlapping matches by scoring every passage. Offsets assume one-letter words."""
    candidates, selected = [], []
    for index, template in enumerate(templates):
        template_bigrams = list(pairwise(filter(str.isalpha, template.text)))
        required_words = template.required_words()
        for first, last in combinations(range(len(words)), 2):
            bigrams = list(pairwise(passage := words[first : last + 1]))
            dice = (
                2
                * (Counter(bigrams) & Counter(template_bigrams)).total()
                / (len(bigrams) + len(template_bigrams))
            )
            if (
                dice >= threshold
                and bigrams[0] in template_bigrams
                and bigrams[-1] in template_bigrams
                and required_words <= set(passage)
            ):
                candidates.append(
                    (
                        -dice,
                        first,
                        last,
                        longest_common_subsequence_length(bigrams, template_bigrams),
                        index,
                    )
                )
    while candidates:
        best_per_template = {
            passage[-1]: passage for passage in sorted(candidates, reverse=True)
        }.values()
        selected.append(
            min(
                (neg_dice * lcs_length, index, -neg_dice, first, last)
                for neg_dice, first, last, lcs_length, index in best_per_template
            )
        )
        *_, first, last = selected[-1]
        candidates = [
            passage for passage in candidates if passage[2] < first or last < passage[1]
        ]
    return [
        (templates[n].licence, templates[n].family, dice, 2 * a, 2 * b + 1)
        for _, n, dice, a, b in sorted(selected)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    def dice_coefficient(passage):
        passage_counts = Counter(pairwise(passage))
        template_counts = Counter(pairwise(template_words))
        return (
            2
            * (passage_counts & template_counts).total()
            / (passage_counts.total() + template_counts.total())
        )

    rng = random.Random(10)
    template_words = "a b a b c d a b".split()
    texts = [rng.choices("aabbcdx", k=rng.randrange(30)) for _ in range(300)]
    templates = [Template("made up", "none", " ".join(template_words))]
    actual = scan(spark, map(" ".join, texts), templates, threshold=threshold)
    best_scores = [
        max(
            (
                dice_coefficient(words[a:b])
                for a, b in combinations(range(len(words) + 1), 2)
            ),
            default=0,
        )
        for words in texts
    ]
    assert [sorted(m.dice for m in matches)[-1:] for matches in actual] == [
        [score] * (score >= threshold) for score in best_scores
    ]
    assert actual == [
        brute_force_matches(words, templates, threshold) for words in texts
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_search_with_overlaps_and_required_words_matches_brute_force(spark, threshold):
    rng = random.Random(11)
    template_texts = ["a b a b {c} d a b", "a b a {d}", "{c} a b b a {d}", "b a b"]
    templates = [
        Template(f"made up {index}", "none", text)
        for index, text in enumerate(template_texts)
    ]
    texts = [rng.choices("aabbcdx", k=rng.randrange(40)) for _ in range(150)]
    actual = scan(spark, map(" ".join, texts), templates, threshold=threshold)
    assert actual == [
        brute_force_matches(words, templates, threshold) for words in texts
    ]
