"""Tests that pseudonymization is format-preserving, consistent and reversible with the key."""

import re
import unicodedata
from datetime import date
from ipaddress import IPv4Address
from itertools import product

from pyspark.sql import functions as F

from hoursift.llm import jobs
from hoursift.llm.feistel import permute
from hoursift.llm.pseudonyms import pseudonymise, pseudonymise_text
from tests.building import table
from tests.comparing import bag
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    uses_python_workers,
    read_sample_rows,
)

# The key and all PII values are synthetic test data.
SECRET_KEY = "made up"
PII_VALUES = {
    "Ann.Lee7@mail.example.com": "email",
    "ann.lee7@MAIL.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "192.0.2.7": "ipv4",
    "219-09-9999": "social_security",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "+1 (100) 555-0143": "phone",
    "198.51.100.1": "ipv4",
    "9792 0000 0000 0003": "card",
}
NON_PII_TEXT = (
    "4111111111111112, 300.1.1.1, 1.2.3.4.5, 2023-02-29, 1850-01-01, 666-12-3456, 123-456-7890,"
    " GB83WEST12345698765432, f4111111111111111, a@b, version 4.0, 1,000,000"
)


def pseudonymize_texts(spark, texts, key=SECRET_KEY):
    df = table(spark, "old string", zip(texts)).select(
        "old", pseudonymise_text(F.col("old"), key)
    )
    return dict(df.collect())


def digits(value):
    return re.sub(r"\D", "", value)


def test_feistel_network_is_invertible_permutation(spark):
    domain = list(product(range(3), range(10), range(7)))
    bases = F.lit([3, 10, 7])
    key = F.lit(SECRET_KEY)
    rows = table(spark, "old array<int>", zip(domain))
    rows = rows.withColumn("new", permute(F.col("old"), bases, key))
    rows = rows.withColumn(
        "back", permute(F.col("new"), bases, key, inverse=True)
    ).collect()
    assert sorted(tuple(row.new) for row in rows) == domain
    assert (
        all(row.back == row.old for row in rows)
        and sum(row.new == row.old for row in rows) < 8
    )


def test_pseudonyms_preserve_format_and_referential_integrity(spark):
    results = pseudonymize_texts(spark, [*PII_VALUES, NON_PII_TEXT])
    assert results[NON_PII_TEXT] == (NON_PII_TEXT, [])
    pseudonyms = {original: results[original].text for original in PII_VALUES}
    for original, kind in PII_VALUES.items():
        assert results[original].kinds == [kind] and pseudonyms[original] != original
        assert re.sub(r"\w", "x", pseudonyms[original]) == re.sub(r"\w", "x", original)
    email, recased_email, card, spaced_card, _, iban, spaced_iban, ip, _, *remaining = (
        pseudonyms.values()
    )
    iso_date, eu_date, us_date, *phones = remaining

    assert email.lower() == recased_email.lower() and email.endswith(".com")
    luhn_terms = (
        sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card)
    )
    assert card == digits(spaced_card) and sum(luhn_terms) % 10 == 0
    assert iban == spaced_iban.replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(ip) and digits(phones[0]) == "1" + digits(phones[1])
    assert [eu_date, us_date] == [
        f"{date.fromisoformat(iso_date):{fmt}}" for fmt in ("%d.%m.%Y", "%m/%d/%Y")
    ]
    assert all(
        result.text != pseudonyms[original]
        for original, result in pseudonymize_texts(spark, PII_VALUES, "other").items()
    )


def test_email_pseudonyms_preserve_unicode_script(spark):
    def get_scripts(text):
        return [unicodedata.name(char).split()[0] for char in text]

    emails = [
        "иван@пример.рф",
        "ИВАН@ПРИМЕР.РФ",
        "νικος@δοκιμη.ελ",
        "민수@예시.한국",
        "éèñç@àêü.test",
    ]
    pseudonyms = {
        email: result.text
        for email, result in pseudonymize_texts(spark, emails).items()
    }
    for email in emails:
        assert pseudonyms[email].split("@")[0] != email.split("@")[0] and get_scripts(
            pseudonyms[email]
        ) == get_scripts(email)
    assert pseudonyms[emails[0]].upper() == pseudonyms[emails[1]]
    pseudonymized_df = documents(spark, enumerate(map(pseudonyms.get, emails)))
    assert bag(pseudonymise(pseudonymized_df, SECRET_KEY, inverse=True)) == bag(
        documents(spark, enumerate(emails))
    )


def test_preserves_unspaced_text_around_email(spark):
    email = "ann@example.com"
    sentence = "请联系ann@example.com谢谢"
    results = pseudonymize_texts(spark, [email, sentence])
    assert (
        results[sentence].text
        == sentence.replace(email, results[email].text)
        != sentence
    )


def test_documents_round_trip_with_key(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(PII_VALUES) + "."),
        (2, "x" * 200_000 + " at 2020-01-31T10:00"),
    ]
    docs = documents(spark, rows)
    pseudonymized_df = pseudonymise(docs, SECRET_KEY)
    assert (
        not uses_python_workers(pseudonymized_df)
        and pseudonymise(docs.limit(0), SECRET_KEY).isEmpty()
    )
    pseudonymized_df.write.parquet(str(tmp_path / "hidden"))
    pseudonymized_df = spark.read.parquet(str(tmp_path / "hidden"))
    assert sorted(row[0] for row in bag(pseudonymized_df) - bag(docs)) == [1, 2]
    assert not any(
        original in pseudonymized_df.where("doc_id = 1").first().text
        for original in PII_VALUES
    )
    assert bag(pseudonymise(pseudonymized_df, SECRET_KEY, inverse=True)) == bag(docs)


def test_job_replaces_pii_and_preserves_clean_text(spark, medium_tables):
    original_texts = dict(
        read_sample_rows(medium_tables, "documents", "doc_id", "text")
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+(?:\.\d+){3}|\b4\d{15}\b"
    )
    for doc_id, text, n_replaced, _ in jobs.pseudonymised_documents(
        spark, medium_tables
    ).collect():
        assert not any(
            value in text for value in pii_pattern.findall(original_texts[doc_id])
        )
        assert (text == original_texts[doc_id]) == (n_replaced == 0)
        assert re.search(r"\d", text) or n_replaced == 0
