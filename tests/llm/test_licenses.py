"""Tests for text-based license detection and inheritance from the nearest enclosing directory.

All files are synthetic, except for the license texts.
"""

import itertools
import math
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.samples import generate_text
from tests.support import assert_same_rows, frame
from tripmill.llm.license_templates import LICENSE_TEMPLATES
from tripmill.llm.licenses import match_templates, scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def get_license_text(license_id):
    return max(
        (
            template.text
            for template in LICENSE_TEMPLATES
            if template.license == license_id
        ),
        key=len,
    )


def terms(text):
    words = re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", text.lower())
    return Counter([*words, *map(" ".join, zip(words, words[1:]))])


def compute_tfidf_vector(text, doc_freq):
    idf = {
        term: 1 + math.log((len(LICENSE_TEMPLATES) + 1) / (doc_freq[term] + 1))
        for term in terms(text)
    }
    weights = {
        term: (1 + math.log(count)) * idf[term] for term, count in terms(text).items()
    }
    return Counter(
        {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }
    )


def test_cosine_similarity_matches_reference_and_distinguishes_similar_licenses(spark):
    passages = {
        "CC-BY-NC-4.0": "This text is licensed under CC BY-NC 4.0",
        "CC-BY-4.0": "licensed under cc by 4.0",
        "LGPL-3.0": "Distributed under the GNU Lesser General Public License, version 3",
        "GPL-2.0": "# SPDX-License-Identifier: GPL-2.0-only",
        "BSD-2-Clause": "Copyright 2019 Nobody. " + get_license_text("BSD-2-Clause"),
        "BSD-3-Clause": "Copyright 2019 Nobody. " + get_license_text("BSD-3-Clause"),
    }
    doc_freq = Counter(
        term for template in LICENSE_TEMPLATES for term in terms(template.text)
    )
    template_vectors = [
        compute_tfidf_vector(template.text, doc_freq) for template in LICENSE_TEMPLATES
    ]
    matches = match_templates(
        frame(spark, "passage_id string, passage string", passages.items())
    ).collect()
    assert len(matches) == len(passages)
    for row in matches:
        passage_vector = compute_tfidf_vector(passages[row.passage_id], doc_freq)
        assert row.license == row.passage_id
        assert row.similarity == pytest.approx(
            max(
                sum(passage_vector[term] * vector[term] for term in passage_vector)
                for vector in template_vectors
            )
        )


def test_files_use_declared_license_or_inherit_nearest(
    spark, with_clashing_columns, any_size
):
    header = "# " + get_license_text("GPL-3.0").replace(". ", ".\n# ") + "\nprint()\n"
    cases = [
        (
            1,
            "a/LICENSE",
            "Copyright Nobody. All rights reserved.\n" + get_license_text("MIT"),
            "MIT",
            "own",
            "a/LICENSE",
        ),
        (2, "a/x.txt", generate_text(2), "MIT", "inherited", "a/LICENSE"),
        (2, "a/x.txt", generate_text(2), "MIT", "inherited", "a/LICENSE"),
        (3, "./a//b/c/y.txt", None, "Apache-2.0", "inherited", "a/b/COPYING.md"),
        (
            4,
            "a/b/COPYING.md",
            get_license_text("Apache-2.0"),
            "Apache-2.0",
            "own",
            "a/b/COPYING.md",
        ),
        (
            5,
            "a/b/LICENSE-ISC",
            get_license_text("ISC"),
            "ISC",
            "own",
            "a/b/LICENSE-ISC",
        ),
        (6, "a/b/tool.py", header, "GPL-3.0", "own", "a/b/tool.py"),
        (7, "a/bc/license.py", "", "MIT", "inherited", "a/LICENSE"),
        (
            8,
            "a/vendor/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "own",
            "a/vendor/LICENSE",
        ),
        (
            None,
            "a/vendor/z.txt",
            "I lost my driving license.",
            "NOASSERTION",
            "inherited",
            "a/vendor/LICENSE",
        ),
        (
            9,
            "ab/long.txt",
            generate_text(9, 50_000) + "\nLicensed under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            "own",
            "ab/long.txt",
        ),
        (
            10,
            "ab/both.txt",
            "All rights reserved. Under the MIT License.",
            "MIT",
            "own",
            "ab/both.txt",
        ),
        (11, "top.txt", generate_text(11), None, "none", None),
        (12, None, "All rights reserved.", "LicenseRef-Proprietary", "own", None),
        (None, None, None, None, "none", None),
    ]
    result_df = scan_licenses(
        with_clashing_columns(
            frame(spark, FILES_SCHEMA, [case[:3] for case in cases]).coalesce(2)
        )
    )
    assert_same_rows(
        result_df.drop("similarity").collect(),
        [(*case[:2], *case[3:]) for case in cases],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the system's copies of the standard licences",
)
def test_standard_license_files_are_matched_in_full_and_inherited(spark):
    names = (
        "Apache-2.0",
        "GPL-1",
        "GPL-2",
        "GPL-3",
        "LGPL-2",
        "LGPL-2.1",
        "LGPL-3",
        "MPL-1.1",
        "MPL-2.0",
    )
    expected = {name: name if "." in name else f"{name}.0" for name in names} | {
        "BSD": "BSD-3-Clause"
    }
    files = [
        (1, f"{name}/COPYING", (SYSTEM_LICENSES_DIR / name).read_text())
        for name in expected
    ]
    files += [(2, f"{name}/src/main.c", generate_text(2)) for name in expected]
    actual = scan_licenses(frame(spark, FILES_SCHEMA, files)).collect()
    assert {row.path: row.license for row in actual} == {
        path: expected[path.split("/")[0]] for _, path, _ in files
    }
    assert min(row.similarity for row in actual) > 0.9


def test_license_file_is_not_misclassified_as_similar_license(spark):
    licenses = sorted(
        {template.license for template in LICENSE_TEMPLATES if not template.fallback}
    )
    files = [
        (i, f"{name}/LICENSE", f"{generate_text(i, 20)}\n\n{get_license_text(name)}")
        for i, name in enumerate(licenses)
    ]
    result_df = scan_licenses(frame(spark, FILES_SCHEMA, files)).select(
        "doc_id", "license"
    )
    assert_same_rows(result_df.collect(), list(enumerate(licenses)))


def make_gnu_header(name, version):
    return (
        f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {name}"
        f" as published by the Free Software Foundation; either version {version} of the License, or (at your option)"
        " any later version.\nThis library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
        " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the"
        f" GNU {name} for more details.\nYou should have received a copy of the GNU {name} along with this library."
    )


def test_detects_wrapped_headers_without_line_comment_markers(spark):
    full_text_licenses = ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")
    headers = {
        **{
            name: re.sub(r" (?=\d\. |TH\w+ SOFTWARE IS)", "\n", get_license_text(name))
            for name in full_text_licenses
        },
        "GPL-2.0": make_gnu_header("General Public License", "2"),
        "GPL-3.0": make_gnu_header("General Public License", "3"),
        "LGPL-2.1": make_gnu_header("Lesser General Public License", "2.1"),
        "AGPL-3.0": make_gnu_header("Affero General Public License", "3"),
    }
    comment_styles = ('"""{}"""', "<!--\n{}\n-->", "/*\n{}\n*/", "{}")
    files = [(0, "LICENSE", "Licensed under the Apache License, Version 2.0.")]
    for (name, header), style, width, separator in itertools.product(
        headers.items(), comment_styles, (24, 76), ("\n", "\r\n\r\n")
    ):
        paragraphs = [
            "Copyright 2020 Nobody. All rights reserved.",
            *header.split("\n"),
        ]
        wrapped = style.format(
            separator.join(textwrap.fill(paragraph, width) for paragraph in paragraphs)
        )
        files.append(
            (
                len(files),
                f"{name}/file",
                f"{generate_text(1, 600)}\n{wrapped}\n{generate_text(2, 600)}",
            )
        )
    result_df = (
        scan_licenses(frame(spark, FILES_SCHEMA, files))
        .filter("doc_id > 0")
        .select("doc_id", "license", "origin")
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, path.split("/")[0], "own") for doc_id, path, _ in files[1:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(frame(spark, FILES_SCHEMA, [])).collect() == []
