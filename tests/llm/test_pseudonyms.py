"""Tests that pseudonymisation is format-preserving, consistent for equal values, and reversible with the key."""

import datetime
import ipaddress
import re

import pytest

from shelfmark.llm import queries
from shelfmark.llm.feistel import KeyedPermutation
from shelfmark.llm.inputs import PSEUDONYM_SECRET_CONF
from shelfmark.llm.personal_formats import iban_remainder, luhn_remainder
from shelfmark.llm.pseudonyms import pseudonymise, depseudonymise
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, load_sample_documents

# The key and all PII and credentials in this file are synthetic test data.
KEY = b"key of the tests"
PII_SAMPLES = {
    "jo.doe+1@mail7.example.com": "email",
    "René@example.org": "email",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "4111111111111112": "number",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (017) 555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "00:00:5e:00:53:af": "mac",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "July 4, 1976": "date",
    "+14155550134": "phone",
    "(212) 555 0147": "phone",
    "25/12/1980": "date",
    "25-12-1980": "date",
    "12-25-1980": "date",
}
NON_PII_TEXTS = [
    "version 1.2.3.4.5 and 999.1.1.1 at 12:30:45, pi 3.14159265358979323",
    "2023-02-30 or 000-12-3456 or DE00 3704 0044 0532 0130 01, page 12, 1999 2000 2001 2003",
    "a token of thanks @ noon; the password: 'x'",
]


def pseudonymise_texts(documents, texts: list[str], key: bytes = KEY) -> list[str]:
    return [row.text for row in pseudonymise(documents(texts), key).collect()]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [KeyedPermutation(KEY).number(value, size, "t") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert size == 1 or all(output != value for value, output in enumerate(permuted))
    assert [
        KeyedPermutation(KEY, step=-1).number(output, size, "t") for output in permuted
    ] == list(range(size))


def test_each_pii_type_preserves_format_and_round_trips(documents):
    texts = [f"é: ({value})!\nend" for value in PII_SAMPLES]
    masked_df = pseudonymise(documents(texts), KEY)
    pseudonyms = {}
    for (value, kind), row in zip(
        PII_SAMPLES.items(), masked_df.collect(), strict=True
    ):
        assert [tuple(finding) for finding in row.findings] == [
            (kind, 4, len(row.text) - 6)
        ]
        pseudonyms[value] = row.text[4:-6]
        assert pseudonyms[value] != value
        formats = {
            re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))
            for text in (value, pseudonyms[value])
        }
        assert len(formats) == 1 or value.startswith("July")
    assert [
        luhn_remainder(pseudonyms[value].replace(" ", ""))
        for value in list(PII_SAMPLES)[2:5]
    ] == [0, 0, 1]
    assert iban_remainder(pseudonyms["GB82WEST12345698765432"]) == 1
    assert ipaddress.ip_address(
        pseudonyms["192.0.2.17"]
    ) and datetime.date.fromisoformat(pseudonyms["1984-02-29"])
    assert [row.text for row in depseudonymise(masked_df, KEY).collect()] == texts


def test_replaces_secret_values_and_preserves_prefixes(documents):
    secrets = {
        'token = "': "0a1b2c3d" * 4 + '"',
        "AKIA": "MADEUP0123456789",
        "API_KEY=": "made-up-for-the-test",
    }
    secrets |= {"Bearer ": "madeUp" * 20_000, "'": "abcdef" * 6 + "'"}
    masked_texts = pseudonymise_texts(
        documents, [prefix + value for prefix, value in secrets.items()]
    )
    for (prefix, value), text in zip(secrets.items(), masked_texts):
        assert (
            text.startswith(prefix)
            and len(text) == len(prefix + value)
            and value not in text
        )
    assert re.fullmatch(r'token = "[0-9a-f]{32}"', masked_texts[0])


def test_detects_sensitive_values_from_context(documents):
    values_by_template = {
        "postgres://jo:{}@db.example.com/shop": "made-up!",
        "redis://:{}@localhost": "madeUp1",
        "password: {}": "madeup4test",
        "Tel.: {}": "212 555 0147",
        "SSN: {}": "123 45 6789",
        "social security number {}": "123456789",
        "at {}T10:15:00Z": "1984-02-29",
        "eyJtYWRlIjoidXAifQ.eyJ{}": "tYWRlIjoidXAifQ.made-up_signature",
        "{} BIC MADEUP": "BE68 5390 0754 7034",
        "{} EUR 50": "AT61 1904 3002 3457 3201",
        "{} EUR": "ES9121000418450200051332",
    }
    texts = [template.format(value) for template, value in values_by_template.items()]
    non_pii_texts = [
        "sizes 212 555 0147",
        "the secret: perseverance",
        "http://localhost:8080/@jo",
        "31/31/1980",
    ]
    non_pii_texts += ["order 123456789", "part 1984-02-29Tx", "BE00 5390 0754 7034 BIC"]
    masked_df = pseudonymise(documents(texts + non_pii_texts), KEY)
    rows = masked_df.collect()
    for (template, value), row in zip(values_by_template.items(), rows):
        ((_, start, end),) = row.findings
        assert (
            row.text == template.format(row.text[start:end]) and value not in row.text
        )
    assert [row.text for row in rows[len(texts) :]] == non_pii_texts
    assert [
        row.text for row in depseudonymise(masked_df, KEY).collect()
    ] == texts + non_pii_texts


def test_private_keys_are_replaced_line_by_line(documents):
    body = ["madeUp+0" * 8, "madeUp/1" * 8, "end0=="]
    lines = [
        "-----BEGIN PGP PRIVATE KEY BLOCK-----",
        "Version: 1",
        "",
        *body,
        "-----END-----",
        "Goodbye",
    ]
    texts = [
        "\n".join(lines),
        "\r\n".join(lines),
        "\n".join(lines).replace("PRIVATE", "PUBLIC"),
    ]
    *private_keys, public_key = masked_texts = pseudonymise_texts(documents, texts)
    for text in private_keys:
        assert [
            line
            for line, masked in zip(lines, text.splitlines(), strict=True)
            if line != masked
        ] == body
    assert public_key == texts[2]
    assert [
        row.text for row in depseudonymise(documents(masked_texts), KEY).collect()
    ] == texts


def test_ordinal_suffix_matches_pseudonymised_day(documents):
    def format_date(date: datetime.date) -> str:
        suffix = (
            "th"
            if 4 <= date.day <= 20 or 24 <= date.day <= 30
            else ["st", "nd", "rd"][date.day % 10 - 1]
        )
        return f"{date} is {date:%B} {date.day}{suffix}, {date.year}, or {date.day}{suffix} {date:%B %Y}"

    texts = [format_date(datetime.date(1980, 7, day)) for day in range(1, 32)]
    for text, masked in zip(texts, pseudonymise_texts(documents, texts), strict=True):
        assert text != masked == format_date(datetime.date.fromisoformat(masked[:10]))


def test_day_first_and_month_first_dates_round_trip_without_collisions(documents):
    dates = [
        datetime.date(1980, 1, 1) + datetime.timedelta(offset) for offset in range(366)
    ]
    texts = sorted(
        {
            date.strftime(date_format)
            for date in dates
            for date_format in ("%d/%m/%Y", "%m/%d/%Y")
        }
    )
    masked_texts = pseudonymise_texts(documents, texts)
    assert len(set(masked_texts)) == len(texts) and all(
        masked != text for masked, text in zip(masked_texts, texts)
    )
    assert [
        row.text for row in depseudonymise(documents(masked_texts), KEY).collect()
    ] == texts


def test_abbreviated_dates_preserve_format_and_match_iso_pseudonym(documents):
    iso, month_first, day_first = pseudonymise_texts(
        documents, ["1980-01-05", "Jan 5, 1980", "5 Jan 1980"]
    )
    date = datetime.date.fromisoformat(iso)
    assert (month_first, day_first) == (
        f"{date:%b} {date.day}, {date.year}",
        f"{date.day} {date:%b %Y}",
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(documents):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "2001-09-08",
        "09/08/2001",
        "+1 (415) 555-0134",
        "415.555.0134",
    ]
    card, dashed_card, iso_date, us_date, *phones = pseudonymise_texts(documents, texts)
    assert card == dashed_card.replace("-", "")
    assert datetime.date.fromisoformat(iso_date).strftime("%m/%d/%Y") == us_date
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in phones}) == 1
    assert pseudonymise_texts(documents, texts[:1], b"another key") != [card]


def test_preserves_non_pii_texts_and_fully_scans_long_texts(documents):
    texts = [*EDGE_CASE_TEXTS, *NON_PII_TEXTS, "1" * 100_000, "a." * 20_000 + "@"]
    docs = documents(
        [*texts, prose(0, 100_000) + " 192.0.2.17"],
        doc_id=[None] * 15,
        findings=["x"] * 15,
    )
    *unchanged_rows, long_row = pseudonymise(docs, KEY).collect()
    assert [(row.text, row.findings) for row in unchanged_rows] == [
        (text, []) for text in texts
    ]
    assert len(long_row.findings) == 1 and "192.0.2.17" not in long_row.text
    assert pseudonymise(documents([]), KEY).collect() == []


def test_filters_by_pii_type_and_rejects_invalid_arguments(documents):
    docs = documents(["1984-02-29 from 192.0.2.17"])
    assert (
        pseudonymise(docs, KEY, kinds=["ipv4"])
        .first()
        .text.startswith("1984-02-29 from ")
    )
    for args in ((b"",), (KEY, ["name"])):
        with pytest.raises(ValueError):
            pseudonymise(docs, *args)


def test_query_replaces_all_pii_and_preserves_other_text(
    spark, sample_folder, configure
):
    pii_pattern = re.compile(
        r"\w\S*@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{32,}"
    )
    originals = {
        row["doc_id"]: row["text"] for row in load_sample_documents(sample_folder)
    }
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.pseudonymised_texts(spark, sample_folder)
    configure(PSEUDONYM_SECRET_CONF, KEY.decode())
    rows = rows_of(queries.pseudonymised_texts(spark, sample_folder))
    assert len(rows) == len(originals) and sum(row["n_findings"] for row in rows) > 50
    for row in rows:
        original = originals[row["doc_id"]]
        assert not any(value in row["text"] for value in pii_pattern.findall(original))
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", original)
