"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import ipaddress
import re
from datetime import date
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lariat.llm import queries
from lariat.llm.entities import (
    GIVEN_NAMES,
    HAN_SURNAMES,
    PREFILTER_PATTERN,
    find_entities,
    iban_remainder,
    luhn_sum,
)
from lariat.llm.keyed_cycle import KeyedCycle
from lariat.llm.surrogates import Surrogates, with_surrogates
from lariat.workspace import create_small_dataframe

SURROGATES = Surrogates(b"key of the tests")
FRAGMENTS = (
    "Dr. |Anna |Hans-|van |İnan|O'Neil| |-|.|@|a.org|12 |0|Elm |Road|weg |rue |Calle |"
    "born |1/2/1999|030 |555|王|先生|ab:"
).split("|")


def get_replacements(text: str, surrogates: Surrogates = SURROGATES) -> list[str]:
    rewritten, entities = surrogates.rewrite(text)
    return [rewritten[start:end] for start, end, _ in entities]


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def get_non_entity_segments(text: str, entities: list) -> list[str]:
    bounds = [0, *(bound for entity in entities for bound in entity[:2]), len(text)]
    return [
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]


@pytest.mark.parametrize(
    ("kind", "mention"),
    [
        ("email", "Jo.Doe+7@mail3.example.com"),
        ("phone", "+1 (415) 555-0134"),
        ("phone", "415.555.0134"),
        ("phone", "+49 30 9018204"),
        ("phone", "020 7946 0958"),
        ("phone", "01 99 00 53 00"),
        ("street", "221B Old Baker Street"),
        ("street", "Lindenweg 14"),
        ("street", "8 rue de la Paix"),
        ("street", "Calle Mayor, 10"),
        ("card", "4111111111111111"),
        ("card", "5500-0000-0000-0004"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("ipv4", "203.0.113.77"),
        ("ssn", "078-05-1120"),
    ],
)
def test_surrogate_preserves_entity_kind_and_format(kind, mention):
    text, entities = SURROGATES.rewrite(f"é {mention}, then")
    [surrogate] = get_replacements(mention)
    assert (
        text == f"é {surrogate}, then"
        and surrogate != mention
        and shape(surrogate) == shape(mention)
    )
    assert entities == find_entities(text) == [(2, 2 + len(mention), kind)]
    assert get_replacements(mention, Surrogates(b"another key")) != [surrogate]


def test_checksums_and_prefixes_stay_valid():
    card, iban, phone, ip_address = get_replacements(
        "4111111111111111 GB82WEST12345698765432 +442079460958 2001:db8::ff00:42"
    )
    assert card[0] == "4" and luhn_sum(card) == 0
    assert iban[:2] == "GB" and iban_remainder(iban) == 1
    assert phone.startswith("+44") and ipaddress.ip_address(
        ip_address
    ) != ipaddress.ip_address("2001:db8::ff00:42")


def test_name_surrogates_are_consistent_and_preserve_gender_and_script():
    text = "Maria Keller met Mr. Peter O'Neil. Dr. Keller, or KELLER, is Maria. Иван Петров и Анна Петрова."
    (
        maria,
        keller,
        peter,
        _,
        keller_with_title,
        keller_upper,
        maria_repeated,
        ivan,
        petrov,
        anna,
        petrova,
    ) = get_replacements(text)
    assert (
        maria == maria_repeated != "Maria"
        and keller == keller_with_title != "Keller"
        and keller_upper == keller.upper()
    )
    assert (
        maria in GIVEN_NAMES["latin", "female"]
        and peter in GIVEN_NAMES["latin", "male"]
    )
    assert (
        anna in GIVEN_NAMES["cyrillic", "female"]
        and ivan in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", petrov) and petrova == f"{petrov}а" != "Петрова"
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Mrs. Zelda Marlow wrote. Marlow left.", "Zelda Marlow Marlow"),
        ("John Fenwick Hale met Anna van der Berg", "John Fenwick Hale Anna Berg"),
        (
            "Juan García López y Hans-Peter Müller",
            "Juan García López Hans Peter Müller",
        ),
        ("Dr. J. R. Smith-Jones, or SMITH", "Smith Jones SMITH"),
        ("Dr. Smith The results came from Jane Hale Mr. Poe", "Smith Jane Hale Poe"),
        ("请找王伟先生。王伟和王女士在", "王伟 王伟 王"),
    ],
)
def test_replaces_all_name_parts(text, names):
    assert [text[start:end] for start, end, _ in find_entities(text)] == names.split()
    assert re.search(PREFILTER_PATTERN, text) and not set(get_replacements(text)) & set(
        names.split()
    )


def test_chinese_name_surrogates_preserve_script_and_share_surname():
    full_name, repeated_name, surname = get_replacements("请找王伟先生。王伟和王女士在")
    assert (
        full_name == repeated_name
        and full_name[0] == surname in HAN_SURNAMES
        and re.fullmatch("[\u4e00-\u9fff]{2}", full_name)
    )


def test_birth_date_surrogate_preserves_decade_and_is_consistent_across_formats():
    iso_date, us_date, german_date = get_replacements(
        "DOB: 1984-02-29, born on 02/29/1984, geboren am 29.2.1984"
    )
    birth_date = date.fromisoformat(iso_date)
    assert birth_date != date(1984, 2, 29) and birth_date.year // 10 == 198
    assert (us_date, german_date) == (
        f"{birth_date:%m/%d/%Y}",
        f"{birth_date:%d}.{birth_date.month}.{birth_date.year}",
    )


def test_mac_address_surrogate_is_hexadecimal():
    (mac_address,) = get_replacements("at 00:1A:2B:3C:4D:5E.")
    assert (
        re.fullmatch("([0-9A-F]{2}:){5}[0-9A-F]{2}", mac_address)
        and mac_address != "00:1A:2B:3C:4D:5E"
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_rewrite_changes_only_entity_spans(text):
    rewritten, rewritten_entities = SURROGATES.rewrite(text)
    entities = find_entities(text)
    assert get_non_entity_segments(
        rewritten, rewritten_entities
    ) == get_non_entity_segments(text, entities) and (
        not entities or re.search(PREFILTER_PATTERN, text)
    )
    assert all(
        text[entity.start : entity.end] != surrogate
        for entity, surrogate in zip(entities, get_replacements(text), strict=True)
    )


def test_entity_format_variants_share_surrogate():
    international, national, lower, upper = get_replacements(
        "+1 (415) 555-0134, 415-555-0134, jo@example.org, JO@EXAMPLE.ORG"
    )
    assert (
        re.sub(r"\D", "", international) == "1" + re.sub(r"\D", "", national)
        and upper == lower.upper()
    )


def test_distinct_entities_stay_distinct_across_documents():
    addresses = [
        f"1.{number // 100}.{number // 10 % 10}.{number % 10}" for number in range(1000)
    ]
    surrogates = [get_replacements(address)[0] for address in addresses]
    assert len(set(surrogates)) == 1000 and all(map(str.__ne__, addresses, surrogates))


def test_email_surrogate_matches_owner_name_surrogate():
    given_name, surname, email = get_replacements(
        "Anna Keller wrote from Anna.Keller7@example.org"
    )
    assert re.fullmatch(rf"{given_name}\.{surname}[0-689]@[a-z]{{7}}\.org", email)
    assert get_replacements("anna.keller7@example.org") == [email.lower()]


def test_surnames_with_and_without_gendered_suffix_stay_distinct_across_documents():
    surnames = [
        "".join(letters)
        for letters in product("AEIOU", "aeiou", "aeiou", "aeiou", "lnv")
    ]
    assert len({get_replacements(f"Mr {surname}")[0] for surname in surnames}) == len(
        surnames
    )


@pytest.mark.parametrize("n_names", [3, 6])
def test_surrogates_do_not_collide_with_entities_in_same_document(n_names):
    names = GIVEN_NAMES["greek", "male"][:n_names]
    surrogates = get_replacements(", ".join(f"Dr. {name}" for name in names))
    assert len(set(surrogates) - set(names)) == n_names


def test_keyed_cycle_visits_every_value():
    cycle = KeyedCycle(b"key")
    alphabets = ["abc", range(7)]
    assert (
        len(
            {
                tuple(cycle.advance("test", ["b", 3], alphabets, steps))
                for steps in range(21)
            }
        )
        == 21
    )


@pytest.mark.parametrize(
    "text",
    [
        "Order 4111111111111112 of 2024-05-17",
        "version 1.2.3.4.5 or 999.1.1.1",
        "at 12:30:45 @home",
        "The Grand Hotel",
        "born on 31/02/1990, 3 miles down the Road",
    ],
)
def test_text_resembling_pii_is_unchanged(text):
    assert SURROGATES.rewrite(text) == (text, [])


@pytest.mark.parametrize(("n_together", "broadcast_bytes"), [(2, 1000), (6, 2**27)])
def test_name_to_surrogate_mapping_is_one_to_one_across_documents(
    spark, limits, n_together, broadcast_bytes
):
    names = GIVEN_NAMES["greek", "female"]
    groups = [
        *combinations(names, 1),
        *combinations(names, n_together),
        ("Anna",),
        ("Anna", *get_replacements("Dr. Anna")),
    ]
    texts = [", ".join(f"Dr. {name}" for name in group) for group in groups] + [
        "anna@example.org"
    ]
    docs_df = create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    )
    with limits(broadcast_bytes=broadcast_bytes):
        *name_rows, email_row = (
            with_surrogates(docs_df, b"key of the tests").orderBy("doc_id").collect()
        )
    pairs = set()
    for group, row in zip(groups, name_rows, strict=True):
        surrogates = [row.text[start:end] for start, end, _ in row.entities]
        assert not set(surrogates) & set(group)
        pairs |= set(zip(group, surrogates, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert all(surrogate.isalpha() for _, surrogate in pairs)
    assert email_row.text.startswith(f"{dict(pairs)['Anna'].lower()}@")
