import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm.kernels.boosting import BoostedTrees, platt_scaling, sigmoid
from tastemill.llm.pii.candidates import find_candidate_spans, find_candidate_lines
from tastemill.llm.pii.examples import generate_synthetic_examples
from tastemill.llm.pii.redaction import detect_pii, redact
from tastemill.llm.pii.rules import RULE_KINDS
from tastemill.llm.pii.selection import train_span_classifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    raw_bytes_as_string,
    prose,
)

# All addresses, numbers and credentials in this module are synthetic test data.
TEXT_FRAGMENTS = [
    *(
        "a.b@c.de",
        "@",
        "x",
        ".",
        "-",
        " ",
        "\n",
        "é🙂",
        "+",
        "(",
        "1",
        "007",
        "256",
        "10.0.0.1",
    ),
    *("4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-0199"),
]


def is_luhn_valid(digits):
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def brute_force(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda v, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v, d: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v, d: 13 <= len(d) <= 19 and is_luhn_valid(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def redacted(spark, classifier, texts):
    return [
        row.text
        for row in redact(make_documents_df(spark, texts), classifier)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def selector(spark):
    return train_span_classifier(
        generate_synthetic_examples(
            make_documents_df(spark, [prose(seed, 30) for seed in range(50)])
        )
    )


def test_boosting_learns_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.3) == (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(6000) < true_probs

    margins = BoostedTrees.fit(features[:4000], labels[:4000], 20, 3).margins(
        features[4000:]
    )

    predicted_probs = sigmoid(
        np.polyval(platt_scaling(margins, labels[4000:]), margins)
    )
    assert np.abs(predicted_probs - true_probs[4000:]).mean() < 0.06


@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, " at ", "[at]", " dot ", "(DOT) ", "name", "=", "abcdefg"]
        )
    )
)
def test_line_prefilter_keeps_all_candidate_spans(fragments):
    text = "".join(fragments)

    candidate_lines = {line for _, _, line in find_candidate_lines(pa.array([text]))}

    assert {
        line for line in text.split("\n") if find_candidate_spans(line)
    } <= candidate_lines


def test_rule_spans_match_brute_force(spark, selector):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(1500)
        ),
    ]

    rows = (
        detect_pii(make_documents_df(spark, texts), selector)
        .orderBy("doc_id")
        .collect()
    )

    actual = [[span for span in row.spans if span.kind in RULE_KINDS] for row in rows]
    assert actual == list(map(brute_force, texts))
    assert {span.kind for spans in actual for span in spans} == set(RULE_KINDS)


def test_precision_and_recall_on_held_out_texts(spark, selector):
    held_out_df = make_documents_df(
        spark, [prose(seed, 30, "fr") for seed in range(50)]
    )
    examples_df = generate_synthetic_examples(
        held_out_df, 2000, seed=1
    ).withColumnRenamed("spans", "truth")

    rows = detect_pii(examples_df, selector).collect()

    is_correct = [
        span in row.truth
        for row in rows
        for span in row.spans
        if span.kind not in RULE_KINDS
    ]
    is_detected = [
        span[1:] in [pred[1:] for pred in row.spans]
        for row in rows
        for span in row.truth
    ]
    assert np.mean(is_correct) > 0.97 and np.mean(is_detected) > 0.95


def test_context_disambiguates_identical_formats(spark, selector):
    digest = "9b71d224bd62f3785d96d46ad3ea3d73319bfbc2"
    redactions = {
        f'so token = "{digest}" then': 'so token = "<SECRET>" then',
        "please call 415-555-0134 today": "please call <LOCAL_PHONE> today",
        "🙂 ask jo@example.org\nor 10.0.0.1": "🙂 ask <EMAIL>\nor <IP>",
        "or robin [at] example [dot] org": "or <SPELLED_EMAIL>",
        "pay DE89 3704 0044 0532 0130 00 now": "pay <IBAN> now",
    }
    non_pii_texts = [
        f"see commit {digest}",
        "order 415-555-0134",
        "on 2021-03-14 at 12:30:45",
        prose(1, 99),
    ]

    actual = redacted(spark, selector, [*redactions, *non_pii_texts, *EDGE_CASE_TEXTS])

    assert actual == [*redactions.values(), *non_pii_texts, *EDGE_CASE_TEXTS]


def test_redacts_pii_after_very_long_tokens(spark, selector):
    long_tokens = ["a" * 1_000_000, "7" * 300_000, "0" * 9000 + ".0.0.300"]

    actual = redacted(
        spark, selector, [f"{token}, jo@example.org" for token in long_tokens]
    )

    assert all(text.endswith(", <EMAIL>") for text in actual)


def test_handles_empty_tables_duplicate_rows_and_column_name_collisions(
    spark, selector
):
    docs_df = make_documents_df(spark, ["1.2.3.4"]).withColumns(
        {"spans": F.lit(1), "kind": F.lit(2)}
    )
    result_df = detect_pii(docs_df.union(docs_df), selector)

    assert result_df.collect() == [(0, "1.2.3.4", [("ip", 0, 7)], 2)] * 2
    assert "Exchange" not in get_executed_plan(result_df)
    assert (
        redacted(
            spark,
            train_span_classifier(
                generate_synthetic_examples(make_documents_df(spark, []), 300)
            ),
            [],
        )
        == []
    )


def test_detects_and_redacts_pii_in_malformed_utf8(spark, selector):
    # The malformed text is synthetic test data.
    docs_df = spark.range(1).select(
        raw_bytes_as_string(b"caf\xe9 jo@example.org \xff").alias("text")
    )

    assert detect_pii(docs_df, selector).first().spans == [("email", 5, 19)]
    assert redact(docs_df, selector).first().text == "caf\ufffd <EMAIL> \ufffd"


def test_fully_redacts_line_with_thousands_of_candidate_spans(spark, selector):
    line = "SSN 123-45-6789 and " * 3000

    assert redacted(spark, selector, [line]) == ["SSN <NATIONAL_ID> and " * 3000]
