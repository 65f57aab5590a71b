"""Tests for the license scan on a synthetic file tree, with cosine similarity checked in pure Python."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyspark
import pytest

from modelwatch.llm import license_templates as wording
from modelwatch.llm.license_scan import scan_licenses
from modelwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

FILES_SCHEMA = "path string, text string"


def test_files_use_own_notice_or_inherit_nearest_license_file(spark, either_path):
    bsd_text = "\n\n".join(
        [wording.BSD_TWO_CLAUSES, wording.BSD_THIRD_CLAUSE, wording.BSD_DISCLAIMER]
    )
    apache_header = "".join(
        f"# {line}\n" for line in wording.APACHE_HEADER.splitlines()
    )
    code = "".join(f"value{n} = compute(other{n})\n" for n in range(20_000))
    cases = {
        ("a/LICENSE", f"Copyright (c) 2020 Some Body\n\n{wording.MIT_TEXT}"): (
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        ("a/x/y/deep.py", "pass"): ("MIT", "inherited", "a/LICENSE"),
        ("./a//untidy.py", None): ("MIT", "inherited", "a/LICENSE"),
        ("a/license.py", "# checks a driving license number"): (
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        ("a/own.py", apache_header + code): ("Apache-2.0", "header", "a/own.py"),
        ("a/end.md", code + "Licensed under CC BY-NC 4.0."): (
            "CC-BY-NC-4.0",
            "header",
            "a/end.md",
        ),
        ("a/lib/COPYING.txt", f"All rights reserved.\n\n{bsd_text}"): (
            "BSD-3-Clause",
            "license_file",
            "a/lib/COPYING.txt",
        ),
        ("a/lib/LICENSE-notes", "ask us"): (
            "NOASSERTION",
            "license_file",
            "a/lib/LICENSE-notes",
        ),
        ("a/lib/z/z.c", ""): ("BSD-3-Clause", "inherited", "a/lib/COPYING.txt"),
        ("a/library/z.c", ""): ("MIT", "inherited", "a/LICENSE"),
        ("a/closed/LICENSE", None): ("NOASSERTION", "license_file", "a/closed/LICENSE"),
        ("a/closed/z.c", "x"): ("NOASSERTION", "inherited", "a/closed/LICENSE"),
        ("b/z.c", "x"): (None, None, None),
        ("", "x"): (None, None, None),
        (None, "x"): (None, None, None),
        (None, "// SPDX-License-Identifier: GPL-2.0"): ("GPL-2.0", "header", None),
    }
    rows = [*cases, *[("a/x/y/deep.py", "pass")] * 100]
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, rows, FILES_SCHEMA)).selectExpr(
            "*", "1 AS license"
        )
    )
    assert collect_multiset(
        result_df, "path", "license", "origin", "license_path"
    ) == Counter((row[0], *cases[row]) for row in rows)
    assert_conflicting_columns_preserved(result_df)


def test_every_template_matches_itself_and_root_license_is_inherited(spark):
    rows = [(f"{n}.txt", template.text) for n, template in enumerate(TEMPLATES)]
    result_df = scan_licenses(
        table(
            spark, [*rows, ("LICENSE", wording.ISC_TEXT), ("x/y.c", "")], FILES_SCHEMA
        )
    )
    expected = {f"{n}.txt": template.license for n, template in enumerate(TEMPLATES)}
    assert collect_as_dict(result_df, "path", "license") == expected | {
        "LICENSE": "ISC",
        "x/y.c": "ISC",
    }


def test_cosine_similarity_and_tie_breaking(spark):
    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def build_tfidf_vector(text):
        idf = {
            term: 1
            + math.log(4 / (1 + sum(term in count_terms(t) for _, t in templates)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    template_text = "license to share and to change"
    notice = "A license to share, to share and to change"
    templates = [
        LicenseTemplate("A", template_text),
        LicenseTemplate("B", template_text),
        LicenseTemplate("C", "license to look only"),
    ]
    files_df = table(
        spark, [("near", notice), ("far", "license plates of the world")], FILES_SCHEMA
    )
    rows_by_path = {
        row.path: row for row in scan_licenses(files_df, templates=templates).collect()
    }
    assert (rows_by_path["near"].license, rows_by_path["far"].license) == ("B", None)
    assert rows_by_path["near"].cosine == pytest.approx(
        sum(
            build_tfidf_vector(template_text)[t] * weight
            for t, weight in build_tfidf_vector(notice).items()
        )
    )


def test_detects_notices_without_legal_keywords(spark):
    full_license_name = "Creative Commons Attribution-NonCommercial 4.0 International"
    cases = {
        ("LICENSE", wording.MIT_TEXT): ("MIT", "license_file"),
        ("short.md", "CC BY-SA 4.0"): ("CC-BY-SA-4.0", "header"),
        ("footer.md", "A poem\nabout rain\nReleased under CC BY-NC 4.0."): (
            "CC-BY-NC-4.0",
            "header",
        ),
        ("header.py", f"# {full_license_name}\npass"): ("CC-BY-NC-4.0", "header"),
        ("art/LICENSE", "CC BY-NC 4.0"): ("CC-BY-NC-4.0", "license_file"),
        ("art/poem.md", "A poem"): ("CC-BY-NC-4.0", "inherited"),
    }
    result_df = scan_licenses(table(spark, cases, FILES_SCHEMA))
    assert collect_multiset(result_df, "path", "license", "origin") == Counter(
        (row[0], *cases[row]) for row in cases
    )


@pytest.mark.parametrize("min_cosine", [0.3, 0.6, 1.0])
def test_detects_every_passage_meeting_min_cosine(spark, min_cosine):
    rng = random.Random(0)
    words = generate_words(25, "terms")
    templates = [
        LicenseTemplate(f"T{n}", " ".join(rng.choices(words, k=1 + n)))
        for n in range(12)
    ]
    texts = [
        " ".join(text.split()[start:end])
        for _, text in templates
        for start, end in combinations(range(13), 2)
    ]
    files_df = table(
        spark, [(f"{n}.txt", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    cosine_by_path = collect_as_dict(
        scan_licenses(files_df, templates=templates, min_cosine=0), "path", "cosine"
    )
    expected = {
        path: cosine
        for path, cosine in cosine_by_path.items()
        if cosine and cosine >= min_cosine
    }
    matched_df = scan_licenses(
        files_df, templates=templates, min_cosine=min_cosine
    ).filter("license IS NOT NULL")
    assert (
        len(expected) >= len(templates)
        and collect_as_dict(matched_df, "path", "cosine") == expected
    )


def test_matches_on_many_low_weight_terms(spark):
    words = [f"word{n}" for n in range(1000)]
    files_df = table(
        spark,
        [("half", " ".join(words[:500])), ("quarter", " ".join(words[:250]))],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(
        files_df, templates=[LicenseTemplate("Long", " ".join(words))]
    )
    assert collect_as_dict(result_df, "path", "license") == {
        "half": "Long",
        "quarter": None,
    }


def test_long_licenses_match_full_text_templates(spark):
    def get_longest_template_text(spdx_id):
        return max((text for name, text in TEMPLATES if name == spdx_id), key=len)

    cc0_text = (
        Path(pyspark.__file__).parent / "licenses" / "LICENSE-CC0.txt"
    ).read_text(encoding="utf-8")
    # Synthetic AGPL text: the AGPL title and name applied to the terms it shares with the GPL.
    agpl_text = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\n"
    agpl_text += (
        get_longest_template_text("GPL-3.0")
        .partition("TERMS AND CONDITIONS")[2]
        .replace("GNU General", "GNU Affero General")
    )
    cases = {
        ("a/LICENSE", cc0_text): "CC0-1.0",
        ("a/x/y.c", "x"): "CC0-1.0",
        ("b/terms.txt", cc0_text): "CC0-1.0",
        ("c/COPYING", agpl_text): "AGPL-3.0",
    }
    for spdx_id in (
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
        "Unlicense",
    ):
        text = get_longest_template_text(spdx_id)
        cases[f"{spdx_id}/LICENSE", text[len(text) // 10 : len(text) * 8 // 10]] = (
            spdx_id
        )
    result_df = scan_licenses(table(spark, cases, FILES_SCHEMA))
    assert collect_as_dict(result_df, "path", "license") == {
        path: spdx_id for (path, _), spdx_id in cases.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).count() == 0
