"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_personal_data
from orderloom.llm.pii import Policy, find_disclosures, sanitize
from orderloom.llm.pii_patterns import UNDELIMITED_NUMBER, find_identifiers
from orderloom.llm.queries import personal_data_spans
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CARD_NUMBER = "4111 1111 1111 1111"


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + position % 2), 10))
            for position, d in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture
def corpus(spark, draw):
    """Return a corpus where a name, town and postcode correlate with one email address.

    The term `contact` and the other postcodes do not correlate with it.
    """
    pii_text = "contact Zorblat in Quuxton 94110 at zq@mail.example"
    texts = [
        f"{generate_text(draw, 3)} {pii_text} {generate_text(draw, 3)}"
        for _ in range(5)
    ]
    texts += [f"contact {generate_text(draw, 8)} 94{200 + n}" for n in range(200)]
    return documents(spark, enumerate([*texts, "Zorblat waved."]))


@pytest.fixture
def among_prose(spark, draw):
    """Return a factory that builds a corpus from the given texts plus 200 texts without PII."""
    filler_texts = [generate_text(draw, 8) for _ in range(200)]
    return lambda texts: documents(spark, enumerate([*texts, *filler_texts]))


def test_identifiers_match_reference_patterns(spark, draw):
    fragments = [*"a.@-+ ()é\U0001f5b1", "0", "1.", "255", "256", "007"]
    fragments += ["b.c", "x@y.z", "1.2.3.4", CARD_NUMBER]
    texts = [
        "".join(draw.choices(fragments, k=draw.randint(1, 25))) for _ in range(3000)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{'0' * 30}1.2.3.4",
        None,
    ]
    result = documents(spark, enumerate(texts)).select(
        "doc_id", F.inline(find_identifiers(F.col("text")))
    )
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in reference_spans(text)
    ]
    assert {kind for _, kind, *_ in expected} == REFERENCE_PATTERNS.keys()
    assert_rows(
        result.where(F.col("kind") != UNDELIMITED_NUMBER).drop("value"), expected
    )


def test_scans_long_tokens_and_many_spans_without_truncation(spark):
    texts = ["a" * 10**6 + " @ x@y.z", "7" * 10**6, "x@" + "y." * 10**5 + "z"]
    texts.append("é 1.2.3.4 " * 30_000)
    spans = find_identifiers(F.col("text"))
    result = documents(spark, enumerate(texts)).select("doc_id", spans.alias("spans"))
    assert_rows(
        result.select("doc_id", F.size("spans"), F.array_max("spans.end")),
        [(0, 1, 10**6 + 8), (1, 0, None), (2, 1, 200_003), (3, 30_000, 299_999)],
    )


def test_disclosure_is_mutual_information_over_information_content(corpus):
    information_content = math.log(206 / 5)
    expected_scores = {
        "quuxton": 1.0,
        "94110": 1.0,
        "zorblat": 1 + math.log(5 / 6) / information_content,
    }
    expected_scores |= {"in": 1.0, "at": 1.0}
    assert_rows(
        find_disclosures(corpus),
        [("zq@mail.example", *pair) for pair in expected_scores.items()],
    )


@pytest.mark.usefixtures("either_join")
def test_disclosing_terms_are_generalized_if_safe_otherwise_redacted(corpus):
    texts = dict(collect_rows(sanitize(corpus).select("text", "sanitized")))
    assert texts.pop("Zorblat waved.") == "[REDACTED] waved."
    changed = [sanitized for text, sanitized in texts.items() if sanitized != text]
    assert len(changed) == 5
    expected = "contact [REDACTED] [REDACTED] [REDACTED] 94*** [REDACTED] [EMAIL]"
    assert all(expected in text for text in changed)


def test_policy_applies_custom_generalizations_to_all_documents(corpus):
    policy = Policy(
        broader={"zorblat": "contact", "quuxton": "quuxshire"}, everywhere=True
    )
    texts = dict(collect_rows(sanitize(corpus, policy).select("doc_id", "sanitized")))
    assert texts[205] == "contact waved."
    assert "quuxshire" not in texts[0]


def test_query_and_pipeline_stage_detect_name_without_its_email(
    spark, corpus, tmp_path
):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    spans = personal_data_spans(spark, str(tmp_path)).where("doc_id = 205")
    assert_rows(spans.select("n_email", "spans"), [(0, "term:0:7")])
    sanitized = remove_personal_data(spark, corpus, str(tmp_path)).where("doc_id = 205")
    assert_rows(sanitized.select("text", "n_chars"), [("[REDACTED] waved.", 17)])


def test_shared_passage_is_counted_once_per_document(spark):
    rows = [*((n, "Zorblat is at 10.0.0.1") for n in range(20)), (20, "nothing here")]
    expected = [("10.0.0.1", term, 1.0) for term in ("zorblat", "is", "at")]
    assert_rows(find_disclosures(documents(spark, rows)), expected)


def test_flags_name_seen_twice_with_email_but_not_chance_cooccurrences(among_prose):
    hosts = ", ".join(f"10.0.0.{n}" for n in range(200))
    texts = [
        "Zorblat zq@mail.example blip",
        "Zorblat zq@mail.example blop",
        f"blup {hosts}",
    ]
    assert_rows(
        find_disclosures(among_prose(texts)), [("zq@mail.example", "zorblat", 1.0)]
    )


def test_singleton_identifiers_are_grouped_by_kind(among_prose):
    texts = [f"Zorblat z{n}@mail.example blip{n}" for n in range(6)]
    assert_rows(find_disclosures(among_prose(texts)), [("[EMAIL]", "zorblat", 1.0)])


def test_detects_disclosure_when_name_and_email_are_far_apart(among_prose):
    texts = [f"Zorblat {f'blip{n} ' * 100}zq@mail.example" for n in range(5)]
    assert_rows(
        find_disclosures(among_prose(texts)), [("zq@mail.example", "zorblat", 1.0)]
    )


def test_joint_and_marginal_counts_agree_on_duplicates_and_identifier_substrings(
    among_prose,
):
    docs = among_prose(
        [*["Zorblat zorblat@mail.example"] * 3, *["zorblat@mail.example"] * 3]
    )
    assert_rows(
        find_disclosures(docs.union(docs)), [("zorblat@mail.example", "zorblat", 1.0)]
    )


def test_sanitize_preserves_edge_case_columns_and_merges_overlapping_spans(
    spark, capsys
):
    masked = {
        f"\U0001f5b1 {CARD_NUMBER.replace(' ', '')}@pay.example﻿!": "\U0001f5b1 [EMAIL]﻿!",
        "+1.20.30.40 55 and 10.0.0.1": "[PHONE] and [IP]",
        CARD_NUMBER: "[CARD]",
        f"{CARD_NUMBER} {CARD_NUMBER}, +1 (202) 555-0100 190.137.223.204": "[NUMBER] [NUMBER], [NUMBER] [IP]",
    }
    rows = [*edge_case_rows(*masked), (None, CARD_NUMBER), (None, CARD_NUMBER)]
    result = sanitize(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        result.select("doc_id", "sanitized", "term", "`a.b c`"),
        [(doc_id, masked.get(text, text), "extra", "extra") for doc_id, text in rows],
    )
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_query_counts_and_digests_match_reference_spans(spark):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result = personal_data_spans(spark, data_folder("sf0.01"))
    assert_rows(
        result.withColumn(
            "spans", F.regexp_replace("spans", r",?(term|number):\d+:\d+", "")
        ),
        [
            build_expected_row(*row)
            for row in read_shared_rows("documents", "doc_id", "text")
        ],
    )
