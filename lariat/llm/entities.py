"""Detect PII in text: addresses and numbers by regex and checksum, person names by name lists and titles."""

import ipaddress
from bisect import bisect
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import regex

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma "
        "Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria "
        "María Marie Mary Monika Nancy Olivia Patricia Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Anthony Antonio Carlos Charles Christopher Daniel David Diego Edward François George Hans "
        "Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Lukas Manuel Matthew Michael "
        "Miguel Mohammed Nicolas Oliver Pablo Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Titles that precede a surname.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
# Particles that connect the parts of a name.
PARTICLES = (
    "al bin da de del della den der di dos du la las le los ten ter van von zu".split()
)
# Words that often start a sentence, and so end a name rather than continue it.
SENTENCE_OPENERS = (
    "Also An And As At But By Das Der Die El En Er Es Et For From He Her His If Il In It La Le Les Los Of On Or She "
    "Sie That The Then There They This To Und We When With You"
).split()
# Common Chinese surnames, and the honorifics that follow a name.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑"
HAN_TITLES = "先生 女士 小姐 教授 博士".split()
# Street types: they follow the name in English, are a suffix in German, and precede the name in French and Spanish.
STREET_WORDS = {
    "en": "Avenue Boulevard Drive Lane Road Street".split(),
    "de": "allee gasse platz straße strasse weg".split(),
    "fr": "avenue boulevard chemin rue".split(),
    "es": "Avenida Calle Paseo Plaza".split(),
}

NAME_POOLS = {name: pool for pool in GIVEN_NAMES.values() for name in pool}

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,7}"
_CAPITALISED = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_STREET = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_WORDS.items()
}
_STREET_NAME = rf"{_PARTICLES}{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}"
_HOUSE = r"[1-9][0-9]{0,4}[A-Za-z]?"
# In order of precedence where matches overlap.
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]{1,63}+\.){1,127}\p{L}{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w+])(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))(?!\w)",
    "ipv4": rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
    "ipv6": rf"(?<![\w:])(?=[0-9A-Fa-f]{{4}}:){_HEX_GROUPS}(?:::{_HEX_GROUPS})?(?![\w:])",
    "mac": r"(?<![\w:-])[0-9A-Fa-f]{2}([:-])(?:[0-9A-Fa-f]{2}\1){4}[0-9A-Fa-f]{2}(?![\w:-])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w|-[0-9])",
    "phone": (
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}|0[1-9](?:[ .][0-9]{2}){4}"
        r"|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14})(?!\w|[.-][0-9])"
    ),
    "birth_date": (
        r"\b(?i:born(?: on)?|dob|date of birth|geboren am|née? le|nacid[oa] el):? \K"
        r"(?:[12][0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[12][0-9]{3})(?!\w)"
    ),
    "street": (
        rf"\b(?:{_HOUSE},? (?:{_STREET_NAME} {_STREET['en']}|{_STREET['fr']} {_STREET_NAME})"
        rf"|(?:{_CAPITALISED}{_STREET['de']}|{_STREET['es']} {_STREET_NAME},?) {_HOUSE})\b"
    ),
}
_COMPILED = {kind: regex.compile(pattern) for kind, pattern in _PATTERNS.items()}

_SURNAME = rf"{_PARTICLES}(?!\L<openers>\b)(?P<other>{_CAPITALISED})\b"
_PERSON = regex.compile(
    r"\b(?=(?:\L<titles>|\L<given>)\b)(?:(?P<title>\L<titles>)\.? )*(?:(?P<given>\L<given>)[ -])*(?:\p{Lu}\. ){0,2}"
    rf"{_SURNAME}(?:[ -](?!\L<titles>\b){_SURNAME}){{0,2}}",
    titles=TITLES,
    given=list(NAME_POOLS),
    openers=SENTENCE_OPENERS,
)
_NAME_WORD = regex.compile(r"\b\p{Lu}(?:['’]\p{Lu})?\p{L}+\b")
_HAN_TITLE = f"(?={'|'.join(HAN_TITLES)})"
_HAN_PERSON = regex.compile(rf"[{HAN_SURNAMES}]\p{{Han}}{{0,2}}?{_HAN_TITLE}")

# A cheap prefilter that matches every text containing an entity.
PREFILTER_PATTERN = "|".join(
    [
        "[0-9@]",
        "[A-Fa-f]{2}[:-][A-Fa-f:]",
        rf"({'|'.join([*TITLES, *NAME_POOLS])})\.?[ -]",
        *HAN_TITLES,
    ]
)


class Entity(NamedTuple):
    """An entity mention spanning the code point offsets [`start`, `end`)."""

    start: int
    end: int
    kind: str


def find_entities(text: str) -> list[Entity]:
    """Return the non-overlapping entity mentions in a text, sorted by position."""
    entities = []
    for kind, pattern in _COMPILED.items():
        matches = (
            Entity(*match.span(), kind)
            for match in pattern.finditer(text)
            if _is_valid(kind, match[0])
        )
        entities = _merge_non_overlapping(entities, matches)
    return _merge_non_overlapping(
        _merge_non_overlapping(entities, _find_name_mentions(text)),
        _find_han_name_mentions(text),
    )


def extract_date_fields(mention: str) -> dict[str, str]:
    """Extract the raw `year`, `month` and `day` of a numeric date. Slashes imply month-first order where possible."""
    parts = regex.findall("[0-9]+", mention)
    order = (
        ("month", "day", "year")
        if "/" in mention and int(parts[0]) <= 12
        else ("day", "month", "year")
    )
    return dict(
        zip(("year", "month", "day") if "-" in mention else order, parts, strict=True)
    )


def parse_date(mention: str) -> date:
    """Parse a numeric date. Raises `ValueError` if it is invalid."""
    return date(
        **{field: int(value) for field, value in extract_date_fields(mention).items()}
    )


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_valid(kind: str, mention: str) -> bool:
    if kind == "card":
        return luhn_sum("".join(filter(str.isdigit, mention))) == 0
    if kind == "iban":
        return iban_remainder(mention.replace(" ", "")) == 1
    if parse := {"ipv6": ipaddress.IPv6Address, "birth_date": parse_date}.get(kind):
        try:
            parse(mention)
        except ValueError:
            return False
    return True


def _find_name_mentions(text: str) -> Iterator[Entity]:
    """Yield person names, detected as up to three capitalised words after a title or a known given name.

    Once detected, each part of a name is matched throughout the text.
    """
    kind_by_name = {}
    for person in _PERSON.finditer(text):
        if person["title"] or person["given"]:
            for name in (*person.captures("given"), *person.captures("other")):
                kind_by_name[name.lower()] = (
                    "given_name" if name in NAME_POOLS else "surname"
                )
    for word in _NAME_WORD.finditer(text) if kind_by_name else ():
        if word[0].lower() in kind_by_name:
            yield Entity(*word.span(), kind_by_name[word[0].lower()])


def _find_han_name_mentions(text: str) -> Iterator[Entity]:
    """Yield Chinese names, detected as a known surname and up to two characters before a title.

    Once detected, full names are matched throughout the text.
    """
    if names := set(_HAN_PERSON.findall(text)):
        longest_first = sorted(
            (name for name in names if len(name) > 1), key=len, reverse=True
        )
        for match in regex.finditer(
            "|".join([*longest_first, f"[{HAN_SURNAMES}]{_HAN_TITLE}"]), text
        ):
            yield Entity(*match.span(), "han_name")


def _merge_non_overlapping(
    entities: list[Entity], candidates: Iterator[Entity]
) -> list[Entity]:
    """Merge `candidates` into the sorted `entities`, skipping those that overlap an existing entity."""
    starts = [entity.start for entity in entities]
    disjoint = [
        c
        for c in candidates
        if not (idx := bisect(starts, c.end - 1)) or entities[idx - 1].end <= c.start
    ]
    return sorted(entities + disjoint)
