"""Tests for license detection. All repositories and copyright holders are fictional."""

import math
import textwrap
from collections import Counter

import pytest

from darlake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from darlake.llm.licenses import scan_licenses
from darlake.session import create_local_dataframe
from tests.llm.corpora import generate_text

SCHEMA = {
    "doc_id": "bigint",
    "repo": "string",
    "path": "string",
    "text": "string",
    "license": "int",
    "folder": "int",
}


def files(spark, rows):
    return create_local_dataframe(
        spark, [dict(zip(SCHEMA, row)) for row in rows], SCHEMA
    )


def make_source_with_license_header(notice):
    wrapped = textwrap.fill(" ".join(notice.split()), 72)
    return (
        textwrap.indent(
            f"Copyright 2020 Ada Example. All rights reserved.\n{wrapped}", "# "
        )
        + "\nimport os\n"
    )


# Each case pairs an input (repo, path, text) with the expected (license, origin, license_path).
REPO_FILE_CASES = [
    (
        ("a", "LICENSE", f"MIT License\n\n{TEMPLATES['MIT'][-1]}"),
        ("MIT", "own", "LICENSE"),
    ),
    *[(("a", "src/deep/er/main.py", "print(1)"), ("MIT", "inherited", "LICENSE"))] * 2,
    (
        ("a", "lib/COPYING.txt", TEMPLATES["GPL-2.0"][-1]),
        ("GPL-2.0", "own", "lib/COPYING.txt"),
    ),
    (("a", "./lib//x/y.c", None), ("GPL-2.0", "inherited", "lib/COPYING.txt")),
    (("a", "library/z.c", ""), ("MIT", "inherited", "LICENSE")),
    (
        ("a", "lib/t.c", "// SPDX-License-Identifier: MIT OR Zlib\nint x;"),
        ("MIT OR Zlib", "own", "lib/t.c"),
    ),
    (("a", "odd/LICENCE", "Ask us first."), ("NOASSERTION", "own", "odd/LICENCE")),
    (("a", "odd/license.py", "x = 1"), ("NOASSERTION", "inherited", "odd/LICENCE")),
    (
        ("a", None, "They renewed their driving license under protest."),
        ("MIT", "inherited", "LICENSE"),
    ),
    (("b", "lib/free.c", "int y;"), (None, "none", None)),
    (
        ("b", "long", f"{generate_text(1, 40_000)}\nLicensed under CC BY-NC 4.0."),
        ("CC-BY-NC-4.0", "own", "long"),
    ),
    (
        (
            "b",
            "gnu",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("GPL-3.0", "own", "gnu"),
    ),
    (
        ("b", "closed", "Text.\nAll rights reserved."),
        (ALL_RIGHTS_RESERVED, "own", "closed"),
    ),
    ((None, "LICENSE-A", TEMPLATES["ISC"][0]), ("ISC", "own", "LICENSE-A")),
    ((None, "LICENSE-B", TEMPLATES["MIT"][0]), ("MIT", "own", "LICENSE-B")),
    ((None, None, None), ("MIT", "inherited", "LICENSE-B")),
    *(
        (
            ("headers", name, make_source_with_license_header(texts[-1])),
            (name, "own", name),
        )
        for name, texts in TEMPLATES.items()
    ),
]


def test_resolves_license_from_own_notice_or_nearest_ancestor(spark, as_on_a_cluster):
    results = scan_licenses(
        files(spark, [(None, *row) for row, _ in REPO_FILE_CASES])
    ).collect()
    actual = Counter(
        (row.repo, row.path, row.license, row.origin, row.license_path)
        for row in results
    )
    assert actual == Counter((*row[:2], *expected) for row, expected in REPO_FILE_CASES)


def test_license_file_uses_first_license_and_ignores_cited_or_bundled_licenses(spark):
    def make_license_text(*paragraphs):
        return "\n \n".join((*paragraphs, generate_text(3, 2000)))

    citation = "You may combine this work with one that is licensed\nunder the GNU Affero General Public License."
    bundled = (
        f"Bundled code:\n\nSPDX-License-Identifier: Zlib\n\n{TEMPLATES['MIT'][-1]}"
    )
    terms = [
        f"{number}. These conditions apply: {generate_text(number, 40)}"
        for number in range(8)
    ]
    bsd = (
        " ".join(TEMPLATES["BSD-3-Clause"][1].split())
        .replace(": ", ":\n\n")
        .replace(". ", ".\n\n", 3)
    )
    texts = {
        "GPL-3.0": make_license_text(
            "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", citation
        ),
        "GPL-2.0": make_license_text(
            "GNU GENERAL PUBLIC LICENSE\r\n  Version 2, June 1991\r", citation
        ),
        "LGPL-2.1": make_license_text(
            "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", citation
        ),
        "Apache-2.0": make_license_text(
            "Apache License\n  Version 2.0, January 2004", *terms, bundled
        ),
        "CC0-1.0": make_license_text(
            "Creative Commons Legal Code", "CC0 1.0 Universal", *terms
        ),
        "BSD-3-Clause": make_license_text(
            "Copyright Ada Example.\nAll rights reserved.",
            bsd,
            *["Copies."] * 3,
            bundled,
        ),
        "MIT OR Zlib": make_license_text(
            "Copyright Ada",
            "SPDX-License-Identifier: MIT OR Zlib",
            TEMPLATES["MIT"][-1],
        ),
    }
    rows = [
        (1, name, *file)
        for name, text in texts.items()
        for file in (("COPYING", text), ("src/a.c", ""))
    ]
    results = scan_licenses(files(spark, rows)).collect()
    assert sorted((row.repo, row.license) for row in results) == sorted(
        [(name, name) for name in texts] * 2
    )


def detect_file_licenses(spark, texts, templates=TEMPLATES):
    """Return (license, score) for each text, scanned as a file in a directory with an unrecognised LICENSE file."""
    rows = [
        (-1, "r", "LICENSE", "Ask us first."),
        *((doc_id, "r", f"{doc_id}.py", text) for doc_id, text in enumerate(texts)),
    ]
    return [
        (row.license, row.score)
        for row in sorted(scan_licenses(files(spark, rows), templates).collect())[1:]
    ]


def format_comment_block(notice, width, prefix="# "):
    lines = textwrap.wrap(" ".join(notice.split()), width, break_long_words=False)
    return "\n".join(prefix + line for line in lines)


SOURCE_BODY = "\n".join(
    f"check('{generate_text(number, 6)}', version={number})" for number in range(100)
)


def test_wrapped_header_is_scored_as_one_block_at_any_position(spark):
    notices = [
        (name, TEMPLATES[name][-1])
        for name in ("MIT", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "Unlicense")
    ]
    notices += [
        (name, text)
        for name in ("BSD-2-Clause", "BSD-3-Clause", "CC-BY-NC-4.0")
        for text in TEMPLATES[name]
    ]
    cases = [
        (name, text)
        for name, notice in notices
        for header in (
            format_comment_block(notice, 72),
            format_comment_block(notice, 30, " * "),
            format_comment_block(notice, 1, "// "),
        )
        for text in (
            f"{header}\n{SOURCE_BODY}",
            f"{SOURCE_BODY}\n{header}\n{SOURCE_BODY}".replace("\n", "\r\n"),
            f"{SOURCE_BODY}\n{header}",
        )
    ]
    assert detect_file_licenses(spark, [text for _, text in cases]) == [
        (name, pytest.approx(1)) for name, _ in cases
    ]


def test_detects_header_with_paragraphs_holder_names_and_alphabetic_comment_prefix(
    spark,
):
    notice = " ".join(TEMPLATES["BSD-3-Clause"][1].split()).replace(
        "the copyright holder", "Ada Example Ltd"
    )
    clauses = (
        f"{number}. {clause}." for number, clause in enumerate(notice.split(". "))
    )
    paragraphs = ["Copyright 2020 Ada Example. All rights reserved.", *clauses]
    headers = [
        f"\n{prefix}\n".join(
            format_comment_block(paragraph, 70, prefix) for paragraph in paragraphs
        )
        for prefix in ("# ", "dnl ")
    ]
    results = detect_file_licenses(
        spark, [f"{header}\n{SOURCE_BODY}" for header in headers]
    )
    assert [name for name, _ in results] == ["BSD-3-Clause"] * 2


def test_detects_notice_embedded_in_long_line(spark):
    notices = {
        "MIT": TEMPLATES["MIT"][0],
        "BSD-3-Clause": " ".join(TEMPLATES["BSD-3-Clause"][1].split()),
    }
    texts = [
        f"{generate_text(1, 900)}. {notice} {generate_text(2, 900)}."
        for notice in notices.values()
    ]
    assert detect_file_licenses(spark, texts) == [
        (name, pytest.approx(1)) for name in notices
    ]


def test_detects_header_matching_long_custom_template(spark):
    terms = f"{generate_text(501, 700)} license {generate_text(502, 700)}"
    results = detect_file_licenses(
        spark,
        [
            f"{SOURCE_BODY}\n{format_comment_block(terms, 60)}\n{SOURCE_BODY}",
            f"license\n{SOURCE_BODY}",
        ],
        {"Long": [terms]},
    )
    assert results == [("Long", pytest.approx(1)), ("NOASSERTION", 0)]


def test_score_matches_hand_computed_cosine_similarity(spark):
    templates = {"Red": ["red license"], "Blue": ["blue license"]}
    (row,) = scan_licenses(
        files(spark, [(1, "r", "f", "red license now")]), templates, matches_from=0.1
    ).collect()
    common_idf = 1
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    dot_product = common_idf**2 + 2 * rare_idf**2
    assert (row.license, row.score) == (
        "Red",
        pytest.approx(math.sqrt(dot_product / (dot_product + 2 * unseen_idf**2))),
    )


def test_empty_input(spark):
    assert not scan_licenses(files(spark, [])).collect()
