"""Pseudonyms keep format, validity, links and differences. All personal data here is made up for the test."""

from __future__ import annotations

import datetime
import re

from pitchlab.llm.pseudonyms import pseudonymised


def valid_card(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def changed(spark, texts: list[str | None], key: str = "k") -> list[str | None]:
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "key long, text string")
    return [row.text for row in sorted(pseudonymised(docs, key).collect(), key=lambda row: row.key)]


def test_formats_and_links(spark):
    texts = [
        "Pay 4111111111111111 or 4111-1111-1111-1111.", "Again 4111111111111111", "call +1 (017) 555-7713 now", "é jo.doe7@mail.example.com, ok",
        "from 192.168.0.254.", "on 2024-02-29 and 31/12/1999 and 01.02.2003", "x 4111111111111111 12",
    ]
    new = changed(spark, texts)

    def shape(text: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[0-9]", "9", text))

    for i in (0, 1, 2, 3, 5, 6):
        assert shape(new[i]) == shape(texts[i]) and new[i] != texts[i]
    cards = re.findall(r"[0-9][0-9-]{15,}", new[0])
    assert all(map(valid_card, cards)) and cards[0] == cards[1].replace("-", "") == new[1].split()[1] == new[6].split()[1]
    assert new[2].startswith("call +1 (") and new[3].endswith("@mail.example.com, ok")
    octets = new[4].removeprefix("from ").rstrip(".").split(".")
    assert len(octets) == 4 and all(int(octet) < 256 for octet in octets) and new[4] != texts[4]
    datetime.date.fromisoformat(new[5].split()[1])
    datetime.datetime.strptime(new[5].split()[3], "%d/%m/%Y")
    assert changed(spark, texts, "other")[1] != new[1]


def test_phone_numbers_of_any_grouping(spark):
    phones = ["+44 20 7946 0958", "+33 6 12 34 56 78", "+49 30 12345678", "+442079460958", "+44 (0)20 7946-0958", "+47 22.33.44.55", "+352\u00a027\u00a012\u00a034"]
    new = changed(spark, [f"call {phone}, or 2024-02-29" for phone in phones] + ["+33 6 12 34 56 78 2024-02-29", "+44 20 7946 0958 192.168.0.1"])
    found = [text.removeprefix("call ").split(",")[0] for text in new[:7]]
    for old, one, country in zip(phones, found, ("+44", "+33", "+49", "+44", "+44 (0)", "+47", "+352"), strict=True):
        assert one.startswith(country) and one != old and re.sub("[0-9]", "9", one) == re.sub("[0-9]", "9", old)
    assert found[0].replace(" ", "") == found[3] == re.sub(r"\(0\)|[ -]", "", found[4])
    assert new[7] == f"{found[1]} {new[1].split()[-1]}" and new[8].startswith(f"{found[0]} ")


def test_dates_with_the_month_first(spark):
    days = [datetime.date(1999, 1, 1) + datetime.timedelta(days=i) for i in range(700)]
    texts = [f"{day:%m/%d/%Y}" for day in days if day.day > 12] + [f"{day:%d/%m/%Y}" for day in days]
    new = changed(spark, texts)
    assert all(a != b for a, b in zip(texts, new, strict=True)) and len(set(new)) == len(texts)
    for old, one in zip(texts, new, strict=True):
        datetime.datetime.strptime(one, "%m/%d/%Y" if int(old[3:5]) > 12 else "%d/%m/%Y")


def test_what_is_not_valid_stays(spark):
    texts = [None, "", "9807915762804490", "256.1.1.1", "2023-02-30", "version 1.2.3", "+1 12", "a@b", "1.2.3.4.5"]
    assert changed(spark, texts) == texts


def test_ordinary_numbers_after_a_plus_sign_stay(spark):
    texts = [
        "+0.25 0.50 0.75 1.00", "+1.25 2.50 3.75 4.00", "+44.50 12.30 99.10 7.25", "profit +45 000 000 EUR", "+12 345 678 901 units", "+1 234 567",
        "+5 10 15 20", "a\t+3.1\t4.15\t92.6\t53.58", "+12,345,678.90", "+45\u202f000\u202f000, then 7", "x+1234567890123", "+999 12 34 56 78",
    ]
    assert changed(spark, texts) == texts


def test_different_values_stay_different(spark):
    days = [str(datetime.date(2020, 1, 1) + datetime.timedelta(days=i)) for i in range(700)]
    phones = [f"+44 200 555 {i:04}" for i in range(700)]
    assert len(set(changed(spark, days))) == len(set(changed(spark, phones))) == 700
