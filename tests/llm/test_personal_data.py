"""Test strict PII matches against Python regexes, and the additional spans found by weak supervision.

All names, addresses, numbers and keys in this module are synthetic test data.
"""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    run_without_python_udfs,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tunemill.llm import jobs
from tunemill.llm.personal_data import BASE_RATE, estimate_reliabilities, detect_pii


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def assert_strict_spans_are_exact(actual, rows):
    spans_by_doc = {doc_id: find_strict_spans(text) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            *(
                sum(span.startswith(kind) for span in doc_spans)
                for kind in STRICT_PII_RULES
            ),
            hashlib.sha256(",".join(doc_spans).encode()).hexdigest(),
        )
        for doc_id, doc_spans in spans_by_doc.items()
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    for row in actual:
        assert [
            span for span in row.spans.split(",") if span in spans_by_doc[row.doc_id]
        ] == spans_by_doc[row.doc_id]


def test_strict_spans_match_reference_on_random_fragments(
    spark, tmp_path, checked_writes
):
    rng = random.Random(0)
    fragments = [*"  ..--@+_()\n😀é٣", "ann@mail.example", "10.0.0.1", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 9999"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(1_500)
    ] + [(-1, None)]
    result = run_without_python_udfs(
        jobs.personal_data_spans, spark, write_corpus(tmp_path, rows)
    )
    assert_strict_spans_are_exact(result.collect(), rows)


def test_no_false_positives_in_sample_prose(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    result = jobs.personal_data_spans(spark, sample_dir).collect()
    assert_strict_spans_are_exact(result, rows)
    prose_doc_ids = {
        doc_id for doc_id, text in rows if not re.search(r"\d\d|@|\d\w|\w\d", text)
    }
    assert not [row for row in result if row.spans and row.doc_id in prose_doc_ids]


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    expected = {
        "Please call (555) 010-9999 today": [("phone", "(555) 010-9999")],
        "Write to ann [at] mail [dot] org": [("email", "ann [at] mail [dot] org")],
        "Dear Maria Example, hello": [("name", "Maria Example")],
        "They live at 12 Imaginary Road now": [("address", "12 Imaginary Road")],
        "SSN 078-05-1120": [("id_number", "078-05-1120")],
        'password = "0a1b2c3d4e5f6a7b8c9d"': [("secret", "0a1b2c3d4e5f6a7b8c9d")],
        "amex 3782 822463 10005": [("card", "3782 822463 10005")],
        "from host 2001:db8::1": [("ip", "2001:db8::1")],
        "card 4111111111111111": [("card", "4111111111111111")],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999")],
        "Dear Mr Olusegun Exampleyemi": [("name", "Olusegun Exampleyemi")],
        "My name is Keisha Sampleton": [("name", "Keisha Sampleton")],
        "Signed, Dmitri Primerov": [("name", "Dmitri Primerov")],
        "who lives at 12 Rue Imaginaire": [("address", "12 Rue Imaginaire")],
        "password: madeup2xyz": [("secret", "madeup2xyz")],
        "key Made0Up/For7TheTest/NotARealKey+12345": [
            ("secret", "Made0Up/For7TheTest/NotARealKey+12345")
        ],
        "model: abc123def, see https://site.example/a1/b2": [],
        "order 1234567890123456": [],
        "commit 0a1b2c3d4e5f6a7b8c9d": [],
        "Blah Blah Blah and the United Nations": [],
    }
    result = detect_pii(make_documents_df(spark, enumerate(expected))).collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in result
    } == expected


def test_precision_and_recall_per_kind_on_out_of_gazetteer_values(spark):
    rng = random.Random(1)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def random_name():
        return f"Q{random_string(string.ascii_lowercase, 5)} X{random_string(string.ascii_lowercase, 6)}"

    def random_number(*lengths):
        return "-".join(random_string("12345", length) for length in lengths)

    templates = {
        "name": (["Dear Ms", "my name is", "Signed,"], random_name),
        "address": (
            ["lives at", "ship to"],
            lambda: f"{random_number(2)} {random_name()}",
        ),
        "secret": (
            ["password:", "token ="],
            lambda: "z9" + random_string(string.ascii_lowercase, rng.choice([6, 30])),
        ),
        "phone": (["call", "or else"], lambda: random_number(3, 3, 4)),
        "id_number": (["SSN", "or else"], lambda: random_number(3, 2, 4)),
        None: (
            ["we toured", "the order", "commit"],
            lambda: rng.choice([random_name(), random_number(9)]),
        ),
    }
    rows, expected = [], set()
    for doc_id, kind in enumerate(list(templates) * 150):
        prefix = f"{prose(rng, 20)} {rng.choice(templates[kind][0])} "
        value = templates[kind][1]()
        rows.append((doc_id, f"{prefix}{value} {prose(rng, 20)}"))
        expected.add((doc_id, kind, len(prefix), len(prefix) + len(value)))
    result = detect_pii(make_documents_df(spark, rows)).collect()
    detected = {(row.doc_id, *span[:3]) for row in result for span in row.spans}
    for kind in templates.keys() - {None}:
        true_spans, predicted_spans = (
            {span for span in spans if span[1] == kind}
            for spans in (expected, detected)
        )
        assert len(true_spans & predicted_spans) >= 0.95 * max(
            len(true_spans), len(predicted_spans)
        ), kind


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((30_000, 1)) < BASE_RATE, 1, -1)
    votes = np.where(
        rng.random((30_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((30_000, 4)) < 0.7)
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_handles_edge_case_rows(spark):
    long_text = (
        "a" * 300_000
        + " "
        + "1-" * 100_000
        + "x "
        + "7" * 200_000
        + " x@"
        + "y." * 50_000
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "1.2.3.4"),
        (3, "1.2.3.4"),
        (3, "none"),
        (4, long_text),
    ]
    rows += [(5, "a@b.c " * 5_000)]
    result = detect_pii(with_clashing_columns(make_documents_df(spark, rows))).collect()
    assert_conflicting_columns_preserved(result)
    span_stats = [
        (row.doc_id, len(row.spans), max((span.end for span in row.spans), default=0))
        for row in result
    ]
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 1, 5),
        (3, 1, 7),
        (3, 1, 7),
        (3, 0, 0),
        (4, 1, len(long_text) - 1),
    ]
    assert_same_rows(span_stats, [*expected, (5, 5_000, 29_999)])


def test_empty_input_returns_no_spans(spark):
    assert detect_pii(make_documents_df(spark, [])).isEmpty()
