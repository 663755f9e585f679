"""Tests that pseudonyms are valid, consistent across formats, one-to-one and reversible. All PII and keys are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tastemap.llm import jobs
from tastemap.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.support import (
    EDGE_CASE_ID_ROWS,
    collect_by_id,
    make_documents,
    read_stored_rows,
)
from tests.support import get_executed_plan, session_settings

KEY = "a key made up for the tests"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "4222222222222",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89 3704 0044 0532 0130 00",
    ],
    "ssn": ["123-45-6789", "665-01-0001", "899-99-9999"],
    "ipv4": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202)555-0143",
        "+12025550143",
        "+44 20 7946 0958",
        "+49301234",
    ],
    "email": ["Jo.Doe+7@example.org", "é1ab@mail.example.com"],
}
INVALID_PII_TEXT = """4111111111111112 a4111111111111111 666-12-3456 000-12-3456 256.1.1.1 1.2.3.4.5
2023-02-29 13/13/2020 1899-12-31 3.14 @x GB83 WEST 1234 5698 7654 32"""


def run_pseudonymization(spark, texts, key=KEY):
    pseudonymized_df = (
        make_documents(spark, texts)
        .select("doc_id", pseudonymize("text", key).alias("new"))
        .select("doc_id", "new.*")
    )
    results_by_id = collect_by_id(
        pseudonymized_df.withColumn("restored", depseudonymize("text", key)),
        "text",
        "kinds",
        "restored",
    )
    assert [results_by_id[doc_id][2] for doc_id in range(len(texts))] == texts
    return [results_by_id[doc_id][:2] for doc_id in range(len(texts))]


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def test_pseudonyms_are_format_preserving_valid_and_consistent_across_formats(
    spark, no_python_in_tasks
):
    cases = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    pseudonyms = {kind: [] for kind in PII_VALUES}
    texts = [f"See {value}, or\n{value}." for _, value in cases]
    for (kind, value), (text, kinds) in zip(cases, run_pseudonymization(spark, texts)):
        pseudonym = re.fullmatch(r"See (.*), or\n\1\.", text)[1]
        assert kinds == [kind, kind] and pseudonym != value
        assert re.sub(r"\w", "x", pseudonym) == re.sub(r"\w", "x", value)
        pseudonyms[kind].append(pseudonym)

    assert (
        all(passes_luhn(digits(card)) for card in pseudonyms["card"])
        and len(set(map(digits, pseudonyms["card"][:3]))) == 1
    )
    ibans = [iban.replace(" ", "") for iban in pseudonyms["iban"]]
    assert all(
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    )
    assert ibans[0] == ibans[1] and ibans[0].startswith("GB")
    assert all(map(ipaddress.ip_address, pseudonyms["ipv4"]))
    day = date.fromisoformat(pseudonyms["date"][0])
    assert pseudonyms["date"][1:3] == [f"{day:%m/%d/%Y}", f"{day:%d.%m.%Y}"]
    assert len(
        {digits(phone)[-10:] for phone in pseudonyms["phone"][:4]}
    ) == 1 and pseudonyms["phone"][4].startswith("+44")
    assert re.fullmatch(
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\+\d@example\.org", pseudonyms["email"][0]
    )


def test_mapping_is_one_to_one_and_key_dependent(spark):
    emails = [" ".join(f"{i:03d}@example.org" for i in range(1000))]
    dates = [
        " ".join(str(date(1999, 12, 1) + timedelta(offset)) for offset in range(400))
    ]
    (email_pseudonyms, _), (date_pseudonyms, _) = run_pseudonymization(
        spark, emails + dates
    )
    assert (
        sorted(email_pseudonyms.split())
        == emails[0].split()
        != email_pseudonyms.split()
    )
    assert len(set(map(date.fromisoformat, date_pseudonyms.split()))) == 400
    assert run_pseudonymization(spark, dates, "another key")[0][0] != date_pseudonyms


def test_month_name_and_numeric_dates_map_to_same_pseudonym(spark):
    def render_date_formats(day):
        return f"{day} | {day:%Y/%m/%d} | {day:%B} {day.day}, {day.year} | on {day.day} {day:%B %Y}."

    dates = [date(1999, 12, 1) + timedelta(offset) for offset in range(0, 400, 7)]
    for day, (text, kinds) in zip(
        dates, run_pseudonymization(spark, list(map(render_date_formats, dates)))
    ):
        assert (
            render_date_formats(day)
            != text
            == render_date_formats(date.fromisoformat(text[:10]))
            and kinds == ["date"] * 4
        )


def test_day_first_dates_remain_unambiguous(spark):
    dates = [
        day
        for offset in range(1500)
        if (day := date(2020, 1, 1) + timedelta(offset)).day > 12
    ]
    [(text, kinds)] = run_pseudonymization(
        spark, [" ".join(f"{day:%d/%m/%Y}" for day in dates)]
    )
    date_pseudonyms = {datetime.strptime(token, "%d/%m/%Y") for token in text.split()}
    assert (
        len(date_pseudonyms) == len(kinds) == len(dates)
        and min(day.day for day in date_pseudonyms) == 13
    )


def test_ipv6_pseudonyms_are_consistent_across_notations(spark):
    address = ipaddress.ip_address("2001:db8:85a3::8a2e:370:7334")
    notations = [address.compressed, address.exploded, address.exploded.upper()]
    edge_cases = [
        "2001:db8::",
        "2001::",
        "std::vector",
        "12:30:45",
        "2001:1:2:3::4:5:6:7",
        "2001:db8:1",
    ]
    texts, kinds = zip(*run_pseudonymization(spark, notations + edge_cases))
    assert kinds == (["ipv6"],) * 4 + ([],) * 5 and list(texts[4:]) == edge_cases[1:]
    pseudonym = ipaddress.ip_address(texts[0])
    assert pseudonym != address and texts[:3] == (
        pseudonym.compressed,
        pseudonym.exploded,
        pseudonym.exploded.upper(),
    )


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [
        INVALID_PII_TEXT,
        None,
        "",
        "plain words",
        "7" * 300_000,
        "a" * 300_000 + "@",
        *(text for _, text in EDGE_CASE_ID_ROWS),
    ]
    assert run_pseudonymization(spark, texts) == [(text, []) for text in texts]
    assert run_pseudonymization(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize("text", "")


def test_job_replaces_all_phone_numbers_and_emails_reversibly(
    spark, medium_dir, no_python_in_tasks
):
    with session_settings(spark, {jobs.PSEUDONYM_KEY_SETTING: KEY}):
        result_df = jobs.pseudonymize_documents(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    results_by_id = collect_by_id(
        result_df.withColumn("restored", depseudonymize("text", KEY)),
        "text",
        "restored",
    )
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        assert results_by_id[doc_id][1] == text
        assert not any(
            value in results_by_id[doc_id][0]
            for value in re.findall(r"\(\d+\) \d+-\d+|\b\w{3,}\.\d+@", text)
        )
