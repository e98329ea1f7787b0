"""Test the filtered join against a brute-force comparison of blocks and license templates."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text
from tillbook.llm.license_templates import TEMPLATES
from tillbook.llm.licenses import WORD_PATTERN, scan_licenses, find_template_matches


def word_set(text):
    return set(re.findall(WORD_PATTERN, text.encode().lower().decode()))


def make_corrupted_notice(rng):
    """Build a deliberately corrupted license notice by dropping, adding and shuffling words."""
    words = [word for word in rng.choice(TEMPLATES).text.split() if rng.random() < 0.85]
    words += (
        rng.sample(rng.choice(TEMPLATES).text.split(), 1) + random_text(0, 3).split()
    )
    rng.shuffle(words)
    return " ".join(words)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_finds_each_match_meeting_threshold_exactly_once(spark, percent):
    rng = random.Random(percent)
    texts = [
        "\n".join(make_corrupted_notice(rng) for _ in range(4)) for _ in range(100)
    ] + EDGE_CASE_TEXTS
    expected = [
        (doc_id, block_index, template_index, len(shared) / len(template_words))
        for doc_id, text in enumerate(texts)
        for block_index, line in enumerate((text or "").split("\n"))
        for template_index, template_words in enumerate(
            word_set(template.text) for template in TEMPLATES
        )
        if 100 * len(shared := template_words & word_set(line))
        >= percent * len(template_words)
    ]
    matches_df = find_template_matches(
        make_documents_df(spark, enumerate(texts)), threshold=percent / 100
    )
    assert len(expected) > 50
    assert_rows(
        matches_df.select("doc_id", "block", "template", "containment"), expected
    )


def test_detects_phrases_and_notices_in_edge_case_documents(spark):
    rows = [
        (1, "Released UNDER the\nMIT-license; cc by nc cc by nc. All rights reserved."),
        (2, "See the GNU Lesser General Public License, version 3."),
        (3, "under the mİt license, écc by nc, apache license version 20"),
        (4, random_text(0, 30_000) + " Apache License, Version 2.0"),
        (5, "This is free, unencumbered software released into the domain"),
        (6, None),
        (6, None),
        (7, "...\n"),
        (None, "cc by nc"),
    ]
    conflicting_cols = {
        name: F.lit("x") for name in ("words", "labels", "score", "rank", "block")
    }
    scanned_df = scan_licenses(
        make_documents_df(spark, rows).withColumns(conflicting_cols)
    )
    assert_rows(
        scanned_df.select("doc_id", "n_words", "phrases.word", "labels", "score"),
        [
            (1, 14, [1, 5, 8], ["all-rights-reserved", "cc-by-nc", "mit"], 1.0),
            (2, 9, [], ["lgpl-3"], 1.0),
            (3, 11, [], [], 0.0),
            (4, 30_005, [30_000], ["apache-2"], 1.0),
            (5, 9, [], ["unlicense"], 9 / 11),
            (6, 0, [], [], 0.0),
            (7, 0, [], [], 0.0),
        ],
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_physical_plan(scanned_df)
    )
