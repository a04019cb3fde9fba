"""Tests for template cosine similarity and license inheritance from the nearest directory."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from opslake.llm.license_templates import PROPRIETARY, UNKNOWN, standard_templates
from opslake.llm.licenses import scan_licenses, compute_template_similarities
from tests.llm.support import to_multiset, random_prose, table, with_conflicting_columns

FILES = "doc_id long, path string, text string"
TEMPLATES = "license string, text string"


def test_sparse_cosine_similarity_matches_dense_reference(spark):
    rng = Random(1)
    templates = [(f"L{i}", random_prose(rng, 15, syllables="a b")) for i in range(5)]
    passages = [
        (passage_id, random_prose(rng, 20, syllables="a b c"))
        for passage_id in range(20)
    ]

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(term for _, text in templates for term in count_terms(text))

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(5 / doc_freq.get(term, 5)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = {
        (passage_id, name): cosine
        for passage_id, passage in passages
        for name, text in templates
        if (
            cosine := sum(
                w * compute_tfidf(text).get(term, 0)
                for term, w in compute_tfidf(passage).items()
            )
        )
    }
    similarities_df = compute_template_similarities(
        table(spark, passages, "id long, text string"),
        table(spark, templates, TEMPLATES),
    )
    assert {row[:2]: row.cosine for row in similarities_df.collect()} == pytest.approx(
        expected, abs=1e-6
    )


def test_inline_notice_overrides_nearest_license_file(spark, as_if_large):
    templates = standard_templates()
    notices = {name: text for name, text in reversed(templates)}
    header = "".join(f"# {line}\n" for line in notices["Apache-2.0"].splitlines())
    gpl_notice = (
        "This work is licensed under the GNU General Public License, version {}."
    )
    cases = [
        (
            "p/LICENSE",
            f"Copyright 2020 Some Body\n{notices['MIT']}",
            "MIT",
            "p/LICENSE",
        ),
        ("p/a/b/c.py", "print(1)", "MIT", "p/LICENSE"),
        ("p/a/b/c.py", "print(1)", "MIT", "p/LICENSE"),
        ("./p//empty", None, "MIT", "p/LICENSE"),
        ("p/a/own.py", f"{header}import os", "Apache-2.0", "p/a/own.py"),
        ("p/v/COPYING.txt", notices["BSD-3-Clause"], "BSD-3-Clause", "p/v/COPYING.txt"),
        ("p/v/u/LICENSE", "To be decided.", UNKNOWN, "p/v/u/LICENSE"),
        ("p/v/u/x.c", "", UNKNOWN, "p/v/u/LICENSE"),
        ("p/v/w/LICENSE", " ", "BSD-3-Clause", "p/v/COPYING.txt"),
        ("p/v/w/x.c", "", "BSD-3-Clause", "p/v/COPYING.txt"),
        ("p/vv/x.c", "Their driving license had expired.", "MIT", "p/LICENSE"),
        ("q/LICENSE-2", "Licensed under the MIT License.", "MIT", "q/LICENSE-2"),
        ("q/LICENSE-1", "Licensed under the ISC License.", "ISC", "q/LICENSE-1"),
        ("q/tie", "", "ISC", "q/LICENSE-1"),
        (
            "long",
            f"{random_prose(Random(2), 300_000)}\n{gpl_notice.format(3)}",
            "GPL-3.0",
            "long",
        ),
        ("both", f"All rights reserved. {gpl_notice.format(2)}", "GPL-2.0", "both"),
        ("closed", "ALL!! RIGHTS RESERVED.", PROPRIETARY, "closed"),
        (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
        (None, "nothing", None, None),
        ("r/alone", "nothing", None, None),
    ]
    files_df = with_conflicting_columns(
        table(spark, [(None, *case[:2]) for case in cases], FILES)
    )
    actual = scan_licenses(
        files_df, table(spark, [*templates, (None, None)], TEMPLATES)
    ).collect()
    assert to_multiset(
        (row.path, row.license, row.license_path) for row in actual
    ) == to_multiset((path, *rest) for path, _, *rest in cases)
    for row in actual:
        origin = "own" if row.license_path == row.path else "inherited"
        assert row.origin == (origin if row.license else "none")


def test_bare_license_name_overrides_inherited_license(spark):
    # The files are synthetic.
    cases = [
        ("p/LICENSE", "MIT License", "MIT"),
        ("p/data/LICENSE", "CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("p/data/rows.csv", "a,b", "CC-BY-NC-4.0"),
        ("p/header.py", "# CC0 1.0\n# Universal\nimport os", "CC0-1.0"),
        ("p/sentence.md", "Some notes.\nCC BY-SA 4.0\nMore notes.", "CC-BY-SA-4.0"),
        ("p/paragraph.md", "Some notes.\n\nCC\nBY\n4.0\n\nMore notes.", "CC-BY-4.0"),
    ]
    files_df = table(spark, [(None, path, text) for path, text, _ in cases], FILES)
    actual = scan_licenses(
        files_df, table(spark, standard_templates(), TEMPLATES)
    ).collect()
    assert {row.path: (row.license, row.cosine) for row in actual} == {
        path: (name, 1.0) for path, _, name in cases
    }


def test_distinguishes_license_versions_and_variants(spark):
    # Each synthetic license file has a title and a body that mentions a different license.
    body = f"\n\n{random_prose(Random(4), 500)}"
    body += "\n\nOr apply the\nGNU General Public License, version 3\n\nAll Rights Reserved."
    cases = {
        "This work is licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        "Creative Commons Attribution-NoDerivs 3.0 Unported License (CC BY-ND 3.0)": "CC-BY-ND-3.0",
        "This work is licensed under CC BY-NC-ND 5.0.": UNKNOWN,
        "This work is licensed under the GNU General Public License, version 4.": UNKNOWN,
        "This work is licensed under the GNU General Public License.": UNKNOWN,
        "Released under the MIT License, non-commercial.": UNKNOWN,
        "Tool v2.1: Released under the MIT License.": "MIT",
    }
    titles = {
        "\n GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "LGPL-2.1",
        "GNU GENERAL PUBLIC LICENSE\n Version 1, February 1989": "GPL-1.0",
        "MOZILLA PUBLIC LICENSE\n Version 1.1": "MPL-1.1",
        "MOZILLA PUBLIC LICENSE\n Version 1.7": UNKNOWN,
    }
    templates = standard_templates()
    rows = [(f"{i}/notes", text, name) for i, (text, name) in enumerate(cases.items())]
    rows += [
        (f"t{i}/LICENSE", text + body, name)
        for i, (text, name) in enumerate(titles.items())
    ]
    restricted_mit = f"MIT License\n{templates[0][1]}\n\nFor non-commercial use only."
    rows += [("rider/LICENSE", restricted_mit, UNKNOWN)]
    rows += [(f"own{i}", text, name) for i, (name, text) in enumerate(templates)]
    files_df = table(spark, [(None, path, text) for path, text, _ in rows], FILES)
    actual = scan_licenses(files_df, table(spark, templates, TEMPLATES)).collect()
    assert {row.path: row.license for row in actual} == {
        path: name for path, _, name in rows
    }


def test_scan_with_custom_templates_matches_exhaustive_scoring(spark):
    # The templates and texts are synthetic.
    rng = Random(3)
    vocabulary = "frei nutzbar für alle только для себя 2".split()

    def generate_text(max_words):
        return " ".join(rng.choices(vocabulary, k=rng.randint(1, max_words)))

    templates_df = table(
        spark, [(f"L{i}", generate_text(4)) for i in range(5)], TEMPLATES
    )
    files_df = table(
        spark,
        [(doc_id, f"f{doc_id}", generate_text(5)) for doc_id in range(300)],
        FILES,
    )
    similarities_df = compute_template_similarities(
        files_df.withColumnRenamed("doc_id", "id"), templates_df
    )
    expected = dict(
        similarities_df.filter("cosine >= 0.7").groupBy("id").max("cosine").collect()
    )
    actual_df = (
        scan_licenses(files_df, templates_df)
        .filter("origin = 'own'")
        .select("doc_id", "cosine")
    )
    assert 0 < len(expected) < 300 and dict(actual_df.collect()) == expected


def test_empty_tables(spark):
    files = [(1, "LICENSE", "MIT License")]
    templates = [("MIT", "MIT License")]
    assert (
        scan_licenses(
            table(spark, [], FILES), table(spark, templates, TEMPLATES)
        ).collect()
        == []
    )
    unmatched_df = scan_licenses(
        table(spark, files, FILES), table(spark, [], TEMPLATES)
    )
    assert unmatched_df.first().license == UNKNOWN
