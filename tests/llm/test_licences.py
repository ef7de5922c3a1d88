"""Tests for licence detection on synthetic repositories."""

import math
import re

import pytest

from termbook.llm.scanning import licences
from termbook.llm.scanning.licence_match import TemplateIndex
from termbook.llm.scanning.licence_templates import NOTICES, RESERVED_RIGHTS, TEMPLATES
from termbook.llm.scanning.licences import scan_licences
from termbook.llm.support.frames import join_spread
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.compare import collect_sorted
from tests.support.data import create_df
from tests.support.plans import get_executed_plan

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
TEMPLATE_INDEX = TemplateIndex(TEMPLATES)


def format_licence_header(notice):
    words = notice.split()
    lines = (" ".join(words[start : start + 9]) for start in range(0, len(words), 9))
    return (
        "\n * ".join(
            ["/*", "Copyright 2031 Made Up Ltd. All rights reserved.", "", *lines]
        )
        + "\n */\nint main() {}"
    )


def test_score_is_tf_idf_cosine_similarity():
    index = TemplateIndex([("A", "license alpha"), ("B", "license beta")])
    common_idf = 1
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    template_vector = [common_idf, rare_idf, rare_idf]
    text_vector = [common_idf, rare_idf * (1 + math.log(2)), rare_idf, unseen_idf]
    cosine = (
        sum(x * y for x, y in zip(template_vector, text_vector))
        / math.hypot(*template_vector)
        / math.hypot(*text_vector)
    )
    assert index.match("Licence: alpha, ALPHA", False, 0.1) == (
        "A",
        pytest.approx(cosine),
    )
    assert index.match("license", False, 0.1)[0] == "A"


@pytest.mark.parametrize("licence", NOTICES)
def test_detects_rewrapped_notice_in_comment(licence):
    assert (
        TEMPLATE_INDEX.match(format_licence_header(NOTICES[licence]), False, 0.6)[0]
        == licence
    )


@pytest.mark.parametrize(
    "line, licence",
    [
        ("# SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            "This project is licensed under the MIT License - see the LICENSE file for details.",
            "MIT",
        ),
        ("Copyright 2031 Made Up Ltd. All rights reserved.", RESERVED_RIGHTS),
        ("You need a driving licence, and permission from the owner.", None),
    ],
)
def test_detects_licence_line_anywhere_in_text(line, licence):
    match = TEMPLATE_INDEX.match(
        f"{generate_text(20_000, 1)}\n{line}\n{generate_text(100, 2)}", False, 0.6
    )
    assert (match and match[0]) == licence


def test_files_inherit_from_nearest_licence_file_in_repository(spark):
    no_licence = None, None, None
    cases = [
        (("app", "LICENSE", NOTICES["MIT"]), ("MIT", "own", "LICENSE")),
        (("app", "main.c", None), ("MIT", "inherited", "LICENSE")),
        (("app", "./src//deep/er/util.c", ""), ("MIT", "inherited", "LICENSE")),
        (
            ("app", "src/copied.c", format_licence_header(NOTICES["GPL-2.0"])),
            ("GPL-2.0", "own", "src/copied.c"),
        ),
        (("app", "src/license.py", "print(1)"), ("MIT", "inherited", "LICENSE")),
        (("app", "lib/COPYING.txt", NOTICES["ISC"]), ("ISC", "own", "lib/COPYING.txt")),
        (
            ("app", "lib/LICENSE-odd", "Ask us first."),
            ("NOASSERTION", "own", "lib/LICENSE-odd"),
        ),
        (("app", "lib/a/b.c", "x"), ("ISC", "inherited", "lib/COPYING.txt")),
        (("app", "library/b.c", "x"), ("MIT", "inherited", "LICENSE")),
        (
            ("app", "closed/Licence.md", None),
            ("NOASSERTION", "own", "closed/Licence.md"),
        ),
        (("app", "closed/c.c", "x"), ("NOASSERTION", "inherited", "closed/Licence.md")),
        (("other", "main.c", "x"), no_licence),
        ((None, "LICENSE", NOTICES["MIT"]), ("MIT", "own", "LICENSE")),
        ((None, "main.c", "x"), no_licence),
        (("app", None, "x"), no_licence),
        (("app", "/", "Released under the MIT License."), ("MIT", "own", "/")),
        *(
            (("app", f"busy/{i % 300}/f.c", "x"), ("MIT", "inherited", "LICENSE"))
            for i in range(600)
        ),
    ]
    rows = [(doc_id, *file) for doc_id, (file, _) in enumerate(cases)]
    files_df = with_conflicting_columns(
        create_df(spark, [*rows, rows[0], (None, *rows[1][1:])], FILES_SCHEMA),
        "licence",
        "score",
        "directory",
    )
    expected = [
        (doc_id, *licence_info) for doc_id, (_, licence_info) in enumerate(cases)
    ]
    actual = collect_sorted(
        scan_licences(files_df), "doc_id", "licence", "origin", "declared_in"
    )
    assert actual == [expected[0], *expected, (None, *expected[1][1:])]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_df(spark, [], FILES_SCHEMA)).count() == 0


def test_directory_licences_are_not_broadcast(spark, monkeypatch):
    plans = []

    def join_and_record_plan(*args):
        joined_df = join_spread(*args)
        joined_df.collect()
        plans.append(get_executed_plan(joined_df))
        return joined_df

    monkeypatch.setattr(licences, "join_spread", join_and_record_plan)
    files = [
        (0, "r", "LICENSE", ""),
        *((doc_id, "r", f"{doc_id}/a.py", "") for doc_id in range(1, 51)),
    ]
    assert (
        scan_licences(create_df(spark, files, FILES_SCHEMA))
        .filter("origin = 'inherited'")
        .count()
        == 50
    )
    assert len(plans) == 2 and not any(
        re.search("BroadcastHashJoin .*_salt#", plan) for plan in plans
    )
