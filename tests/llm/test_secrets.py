"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

import pytest

from termbook.llm import queries
from termbook.llm.scanning.secrets import find_secrets, redact_secrets, scan_secrets
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    generate_text,
    create_documents_from_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import sort_rows, collect_sorted

HEX_TOKEN = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2

EXPECTED_MATCHES = {
    f'token = "{HEX_TOKEN}"': [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
    f"😀 {ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX_TOKEN[1:]}": [("access", ACCESS_KEY)],
    "API_KEY': 'six666, secret=five5": [("assign", "six666")],
    'db_pwd = "n0t-r3al!"': [("literal", "n0t-r3al!")],
    'password: str = "n0t!r3al"': [("literal", "n0t!r3al")],
    'var signingKey string = "made-up-1"': [("literal", "made-up-1")],
    "export DB_PASS=Made9Up7Value": [("literal", "Made9Up7Value")],
    "conf['authToken2'] => 'Made\\'Up7Value'": [("literal", "Made\\'Up7Value")],
    '#define MASTER_KEY "made-up-2"': [("literal", "made-up-2")],
    "<passphrase>made-up-3</passphrase>": [("literal", "made-up-3")],
    '{"dsn": "Server=db;Pwd=made-up-4;"}': [("literal", "made-up-4")],
    'private_key = """made-up\nlines-5"""': [("literal", "made-up\nlines-5")],
    'a = "made-"\nb = a + "up-6"\nc = b\ndb.pwd := c': [
        ("constant", "made-"),
        ("constant", "up-6"),
    ],
    'pwd = "ma"\npwd += "de-up-7"': [("constant", "ma"), ("literal", "de-up-7")],
    'pwd: "${LATER}"\nLATER=made-up-8': [("constant", "made-up-8")],
    'x = "made-up-9"\nx = read()\npwd = x': [],
    'title = "made-up-10"\npwd_file = "/etc/made-up-11"\nsort_key = "surname"': [],
    'pwd = user_input\npwd = "<your password>"\npwd = "changeme"\nif pwd == "made-up-12": pass': [],
    'pwd = "never closed 13\nHer credentials: impeccable.': [],
}


def find_base_matches(text):
    assignments = re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        text,
    )
    spans = [(*match.span(), "assign") for match in assignments if len(match[2]) >= 6]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.mark.parametrize("text", EXPECTED_MATCHES)
def test_classifies_literals_by_assignment_target(text):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_secrets(text)
    ] == EXPECTED_MATCHES[text]


def test_score_depends_on_variable_name_and_value():
    weak_name, weak_value, strong = find_secrets(
        'salt = "Made9Up7Value!"; pwd = "aaaaaa"; pwd = "Made9Up7Value!"'
    )
    assert (
        max(weak_name.score, weak_value.score) < strong.score == 1
        and strong.target == "pwd"
    )


def test_scans_long_assignment_chains_and_adversarial_input_in_linear_time():
    assignment_chain = 'a = "made-up-14"\n' + "a = a + a\n" * 20_000 + "pwd = a"
    assert [span[:3] for span in find_secrets(assignment_chain)] == [
        ("constant", 5, 15)
    ]
    assert not find_secrets("x=" * 50_000 + "y='" * 30_000 + 'z="' + "\\" * 100_000)


def test_spans_overwrite_conflicting_column_and_use_code_point_offsets(spark):
    long_text = f"{generate_text(50_000, 1)} 😀 {ACCESS_KEY}"
    rows = (
        scan_secrets(
            with_conflicting_columns(
                create_documents_from_texts(
                    spark, [None, "", long_text, *EXPECTED_MATCHES]
                ),
                "spans",
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in rows[:3]] == [
        [],
        [],
        [("access", len(long_text) - 20, len(long_text), 1, None)],
    ]
    assert [row.spans for row in rows[3:]] == list(map(find_secrets, EXPECTED_MATCHES))


def test_redaction_masks_each_span_once_and_leaves_no_secrets(spark):
    docs = with_conflicting_columns(
        create_documents_from_texts(
            spark,
            [
                None,
                "",
                "Plain.",
                f'{HEX_TOKEN} a token = "{HEX_TOKEN}" b {ACCESS_KEY}',
                *EXPECTED_MATCHES,
            ],
        ),
        "spans",
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    texts = [text for _, text in collect_sorted(redacted_df, "doc_id", "text")]
    assert texts[:4] == [None, "", "Plain.", '[SECRET] a token = "[SECRET]" b [SECRET]']
    assert not any(map(find_secrets, texts[1:]))


def test_report_counts_and_hashes_base_pattern_matches(
    spark, sample, empty_corpus, tmp_path
):
    edge_case_texts = [
        *EXPECTED_MATCHES,
        "to\N{KELVIN SIGN}en=abcdefgh",
        "token=a token=token=abcdef",
        f"secret={ACCESS_KEY}{HEX_TOKEN}",
    ]
    edge_case_corpus = write_corpus(
        tmp_path,
        [
            *(
                make_document(*id_and_text)
                for id_and_text in enumerate(edge_case_texts)
            ),
            *make_edge_case_documents(),
        ],
    )
    for corpus in (edge_case_corpus, sample, empty_corpus):
        expected = []
        for row in queries.read_documents(spark, corpus).collect():
            base_spans = find_base_matches(row.text or "")
            base_spans_str = ",".join(
                f"{kind}:{start}:{end}" for start, end, kind in base_spans
            )
            counts = (
                sum(span[2] == kind for span in base_spans)
                for kind in ("assign", "access", "hex")
            )
            all_spans = find_secrets(row.text or "", whole_matches=True)
            all_spans_str = ",".join(
                f"{span.kind}:{span.start}:{span.end}" for span in all_spans
            )
            expected.append(
                (
                    row.doc_id,
                    *counts,
                    hashlib.sha256(base_spans_str.encode()).hexdigest(),
                    all_spans_str,
                )
            )
        assert collect_sorted(queries.secret_scan(spark, corpus)) == sort_rows(expected)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    corpus = write_corpus(tmp_path, [make_document(1, f'😀 Token = "{HEX_TOKEN}"')])
    expected_spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(expected_spans.encode()).hexdigest()
    assert collect_sorted(queries.secret_scan(spark, corpus)) == [
        (1, 1, 0, 1, digest, expected_spans)
    ]
