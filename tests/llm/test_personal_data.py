"""Test PII detection against a regex reference implementation. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tradeloom.llm import queries
from tradeloom.llm.personal_data import find_personal_data, mask_personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_result(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture
def spans_of(spark):
    def find_spans(*texts):
        rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
        return [
            [
                (span.kind, row.text[span.start : span.end], span.score)
                for span in row.spans
            ]
            for row in rows
        ]

    return find_spans


def test_base_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        " ",
        "-",
        "+",
        "(",
        "0",
        "1",
        "255",
        "256",
        "😀",
        "_",
        "order ",
        "x@y.z",
        "1.2.",
    ]
    fragments += ["4111111111111111", "+1 (555) 010-0199", "10.0.0.1", "0" * 12]
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:5]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.personal_data(spark, str(tmp_path))
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result))
    for (_, *actual, spans), (*expected, base_spans) in zip(
        collect_sorted_rows(result), map(plain_result, texts), strict=True
    ):
        assert actual == expected
        assert (
            ",".join(
                span
                for span in spans.split(",")
                if span.partition(":")[0] in REFERENCE_RULES
            )
            == base_spans
        )


def test_checksum_validation_drops_invalid_matches(spans_of):
    assert spans_of(
        "GB82 WEST 1234 5698 7654 32 BIC, not GB83WEST12345698765432",
        "routing 123456780, not routing 123456781",
        "4111-1111-1111-1111, not 4111-1111-1111-1112",
        "2001:db8::8a2e:370 at 12:30:45",
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        [("routing_number", "123456780", 0.6)],
        [("card", "4111-1111-1111-1111", 0.8)],
        [("ipv6", "2001:db8::8a2e:370", 0.6)],
    ]


def test_context_words_adjust_score(spans_of):
    texts = [
        "SSN: 123-45-6789",
        "part 123-45-6789",
        "Call 555-010-0199",
        "recall 555-010-0199",
        "version 1.2.3.4",
    ]
    assert spans_of(*texts, "Call" + " " * 40 + "555-010-0199") == [
        [("ssn", "123-45-6789", 0.75)],
        [],
        [("local_phone", "555-010-0199", 0.65)],
        [],
        [("ip", "1.2.3.4", 0.5)],
        [],
    ]


def test_context_word_applies_to_all_numbers_within_window(spark):
    expected_by_text = {
        "Call 555-010-0199 or 555-010-0188": "Call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "123456780, 123456780 (routing)": "[ROUTING_NUMBER], [ROUTING_NUMBER] (routing)",
    }
    for filler in "-§€😀":
        for n_fillers, expected_distant_ssn in ((25, "[SSN]"), (26, "234-56-7890")):
            padding, gap = filler * 200, filler * n_fillers
            expected_by_text[f"{padding}SSN 123-45-6789{gap}234-56-7890"] = (
                f"{padding}SSN [SSN]{gap}{expected_distant_ssn}"
            )
            expected_by_text[f"234-56-7890{gap}123-45-6789 SSN{padding}"] = (
                f"{expected_distant_ssn}{gap}[SSN] SSN{padding}"
            )
    assert collect_sorted_rows(
        mask_personal_data(documents(spark, expected_by_text)), "doc_id", "text"
    ) == list(enumerate(expected_by_text.values()))


def test_detects_adjacent_numbers(spans_of):
    assert spans_of("+1 (555) 010-0199 4111111111111111") == [
        [
            ("area_phone", "+1 (555) 010-0199", 0.6),
            ("card_number", "4111111111111111", 0.6),
        ]
    ]


def test_detects_national_formats_and_ignores_dates(spans_of):
    accounts = ["gb82 west 1234 5698 7654 32", "GB82-WEST-1234-5698-7654-32"]
    phones = ["020 7946 0958", "01 99 00 45 67", "030-23125000"]
    phone_text = " ".join(f"tél {phone}" for phone in phones)
    assert spans_of(
        " or ".join(accounts),
        phone_text,
        "3782 822463 10005 2024",
        "call 01.02.2020 12:30",
    ) == [
        [("iban", account, 0.8) for account in accounts],
        [("local_phone", phone, 0.65) for phone in phones],
        [("card_number", "3782 822463 10005", 0.6)],
        [],
    ]


def test_fully_masks_emails_with_accents(spark):
    texts = [
        "a josé.garcía@example.org, b",
        "zoë@example.org",
        "a@mail.bücher.example.",
        "请写a@example.org谢谢",
    ]
    expected = ["a [INTL_EMAIL], b", "[INTL_EMAIL]", "[EMAIL].", "请写[EMAIL]谢谢"]
    assert collect_sorted_rows(
        mask_personal_data(documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


def test_masks_only_detected_spans_for_any_text_length(spark):
    expected_by_text = {
        text: text
        for text in [
            *EDGE_CASE_TEXTS,
            "7" * 200_000,
            "1 " * 100_000,
            "a." * 100_000 + "@",
        ]
    }
    expected_by_text["é😀 a@example.org,10.0.0.1"] = "é😀 [EMAIL],[IP]"
    expected_by_text["to 4111111111111111.x@10.0.0.1.example then"] = "to [EMAIL] then"
    expected_by_text["é a@example.org " * 20_000] = "é [EMAIL] " * 20_000
    docs = with_conflicting_columns(
        documents(
            spark, [*expected_by_text] * 2, doc_id=[None] * 2 * len(expected_by_text)
        ),
        "spans",
        "kind",
        "start",
    )
    result = mask_personal_data(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("text", "spans"),
        [(text, "own spans") for text in expected_by_text.values()] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_personal_data(with_conflicting_columns(documents(spark, []), "spans"))
        )
        == []
    )
