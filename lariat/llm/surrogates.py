"""Pseudonymize PII with keyed surrogates that preserve entity kind, format, script and gender.

A surrogate is the next value in a keyed cyclic permutation of all values with the entity's format. Collisions are
resolved once, on a table of the corpus's distinct entities: if a surrogate matches a real entity in the same text,
its entity is reassigned an unused value across all texts. The entity-to-surrogate mapping is therefore one-to-one.
"""

import string
import unicodedata
from collections.abc import Iterator, Mapping
from datetime import date
from itertools import batched, chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lariat.llm.collisions import ENTITY_KEYS, assign_unique_surrogates
from lariat.llm.entities import (
    GIVEN_NAMES,
    HAN_SURNAMES,
    NAME_POOLS,
    PARTICLES,
    STREET_WORDS,
    PREFILTER_PATTERN,
    Entity,
    extract_date_fields,
    find_entities,
    iban_remainder,
    luhn_sum,
    parse_date,
)
from lariat.llm.keyed_cycle import KeyedCycle
from lariat.llm.texts import map_chunks, text_or_empty
from lariat.operators.joins import lookup_join
from lariat.workspace import pin

# Groups of interchangeable characters: digits, and the vowels and consonants of each script.
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöùúûü",
    "çñ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_ALPHABET_OF = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}
_HEX_DIGITS = "0123456789abcdef"
_OCTETS = (range(10), range(10, 100), range(100, 256))
_SYMBOLS_PER_CYCLE = 64

# Gendered surname suffixes, and the one- and two-digit country calling codes; all other codes have three digits.
# National numbers keep their trunk prefix 0 and the following digit.
_GENDERED_ENDING = regex.compile(
    r"(?<=...)(?:[ое]ва?|ина?|ск(?:ий|ая)|[οόηήαά]ς|ο[υύ]|sk[ia]|ová|[oe]va?)$|$"
)
_COUNTRY_CODE = regex.compile(
    r"0.|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."
)
# Tokens that make a street address recognizable: the street type and the particles in its name.
_STREET_KEYWORDS = regex.compile(
    r"\L<kinds>\b|\b\L<small> ",
    kinds=[word.lower() for word in chain(*STREET_WORDS.values())],
    small=PARTICLES,
)
_LETTERS_OR_DIGITS = regex.compile(r"\p{L}+|\p{N}+")

# Used when a primary name pool is exhausted. Each list is the same length as its primary pool and disjoint from it.
FALLBACK_NAMES = {
    ("latin", "female"): (
        "Adriana Agnes Amelia Angela Beatrice Bianca Brigitte Carla Caroline Cecilia Clara Daniela Deborah Diana "
        "Dorothy Edith Eleanor Esther Fiona Gabriela Gisela Greta Heidi Irene Joanna Judith Leila Louise Lydia Marta "
        "Melissa Miriam Nadia Naomi Natalie Nicole Nora Paula Rebecca Renate Silvia Teresa Valerie Vera Yvonne Zoe"
    ).split(),
    ("latin", "male"): (
        "Adam Adrian Albert Alfred Alberto Arthur Benjamin Bernard Brian Bruno Dennis Dieter Eduardo Emil Enrique "
        "Eric Felix Fernando Gabriel Gregory Hassan Hugo Isaac Jacob Jonathan Jorge Julian Kenneth Leonard Marcel "
        "Nathan Omar Oscar Patrick Pedro Rafael Raymond Samuel Sebastian Simon Timothy Tobias Vincent Walter Xavier"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Валентина Галина Дарья Евгения Ксения Лариса Людмила Марина Полина Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Антон Борис Василий Виктор Григорий Евгений Игорь Максим Олег Юрий".split(),
    ("greek", "female"): "Αγγελική Αναστασία Δήμητρα Ευαγγελία Ιωάννα Χριστίνα".split(),
    (
        "greek",
        "male",
    ): "Αθανάσιος Αλέξανδρος Αντώνιος Βασίλειος Παναγιώτης Στέφανος".split(),
}
_FALLBACK_HAN_SURNAMES = "梁谢宋唐许韩冯邓曹彭曾肖田董袁潘蒋蔡余杜"
_FALLBACK_POOLS = {
    name: FALLBACK_NAMES[group] for group, pool in GIVEN_NAMES.items() for name in pool
}

# Maps (kind, value) to a surrogate, for entities that do not use the default (the next value in their cycle).
SurrogateOverrides = Mapping[tuple[str, str], str]

_MENTIONS_TYPE = "array<struct<kind: string, value: string>>"
_RESULT_SCHEMA = (
    "text string, entities array<struct<start: long, end: long, kind: string>>"
)


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in `text` and add `entities`, with the `start`, `end` and `kind` of each surrogate.

    Covers names, dates of birth, street, email, IP and MAC addresses, and phone, card, bank account and
    social security numbers. A name gets the same surrogate inside and outside an email address. Anyone with `key`
    can reverse the replacement, so keep it secret. Positions are zero-based code point offsets into the new text.
    Texts without entities, including null and empty ones, are unchanged. Identical texts produce identical output.

    `docs` is read twice. Across it, entities map one-to-one to surrogates, and no surrogate matches a real entity
    in the same text. An entity reassigned to avoid a collision may get a different surrogate in another corpus.
    """
    if not key:
        raise ValueError("the key must not be empty")
    surrogates = Surrogates(key)
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def replace_entities(texts: pa.Array, overrides: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            text, entities = surrogates.rewrite(
                texts[row].as_py(), _to_override_map(overrides[row].as_py())
            )
            results[row] = (text if entities else None, entities)
        return pa.array(results, result_type)

    # Texts with colliding hashes are checked together, which at worst causes an unnecessary reassignment.
    text_key = F.xxhash64(text_or_empty("text"))
    mention_cols = F.inline(
        map_chunks(text_or_empty("text"), _extract_mentions, _MENTIONS_TYPE)
    )
    mentions = pin(docs.select(text_key.alias("text_key"), mention_cols).distinct())
    mention_overrides = pin(
        lookup_join(mentions, _compute_overrides(mentions, surrogates), ENTITY_KEYS)
    )
    overrides_by_text = mention_overrides.groupBy(
        F.col("text_key").alias("_text_key")
    ).agg(_collect_overrides().alias("_moves"))
    joined = lookup_join(
        docs.withColumn("_text_key", text_key),
        overrides_by_text,
        ["_text_key"],
        "left",
        rows=mention_overrides.count(),
    )
    result = map_chunks(
        text_or_empty("text"),
        replace_entities,
        _RESULT_SCHEMA,
        beside=[F.col("_moves")],
    )
    replaced = joined.withColumns(
        {"text": F.coalesce(result["text"], "text"), "entities": result["entities"]}
    )
    return replaced.drop("_text_key", "_moves")


def _compute_overrides(mentions: DataFrame, surrogates: "Surrogates") -> DataFrame:
    """Return `kind`, `value` and `surrogate` for entities with a non-default surrogate.

    Names are resolved first because other entities embed them.
    """

    def list_candidates(values: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (values, *extra_columns)), strict=True
        )
        candidates = [
            list(
                islice(surrogates.options(kind, value, _to_override_map(overrides)), n)
            )
            for value, kind, overrides, n in rows
        ]
        return pa.array(candidates, pa.list_(pa.string()))

    def build_candidates_col(n: Column) -> Column:
        return map_chunks(
            F.col("value"),
            list_candidates,
            "array<string>",
            4096,
            [F.col("kind"), F.col("moves"), n],
        )

    entities = mentions.select(*ENTITY_KEYS).distinct()
    entities = pin(
        entities.withColumn(
            "names",
            map_chunks(
                F.col("value"),
                _extract_embedded_names,
                _MENTIONS_TYPE,
                beside=[F.col("kind")],
            ),
        )
    )
    null_overrides = (
        F.lit(None)
        .cast("array<struct<kind: string, value: string, surrogate: string>>")
        .alias("moves")
    )
    simple = assign_unique_surrogates(
        entities.where("size(names) = 0").select(*ENTITY_KEYS, null_overrides),
        mentions,
        build_candidates_col,
    )
    simple = simple.where("rank > 0").drop("rank")

    embedded_overrides = lookup_join(
        entities.select(F.struct(*ENTITY_KEYS).alias("holder"), F.inline("names")),
        simple,
        ENTITY_KEYS,
    )
    overrides_by_parent = pin(
        embedded_overrides.groupBy("holder")
        .agg(_collect_overrides().alias("moves"))
        .select("holder.*", "moves")
    )
    parents = (
        entities.where("size(names) > 0")
        .select(*ENTITY_KEYS)
        .join(overrides_by_parent, ENTITY_KEYS, "left")
    )
    compound = (
        assign_unique_surrogates(parents, mentions, build_candidates_col)
        .join(overrides_by_parent, ENTITY_KEYS, "left")
        .where("rank > 0 OR moves IS NOT NULL")
    )
    return pin(simple.unionByName(compound.select(*simple.columns)))


def _collect_overrides() -> Column:
    return F.collect_list(F.struct(*ENTITY_KEYS, "surrogate"))


def _to_override_map(overrides: list[dict] | None) -> SurrogateOverrides:
    return {(row["kind"], row["value"]): row["surrogate"] for row in overrides or ()}


def _extract_mentions(texts: pa.Array) -> pa.Array:
    mentions = [[]] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        text = texts[row].as_py()
        mentions[row] = sorted(
            {
                (kind, _canonicalize_mention(kind, text[start:end]))
                for start, end, kind in find_entities(text)
            }
        )
    return _to_entity_array(mentions)


def _extract_embedded_names(values: pa.Array, kinds: pa.Array) -> pa.Array:
    return _to_entity_array(
        list(map(_names_in_entity, kinds.to_pylist(), values.to_pylist()))
    )


def _to_entity_array(entity_lists: list[list[tuple[str, str]]]) -> pa.Array:
    return pa.array(
        entity_lists, pa.list_(pa.struct(dict.fromkeys(ENTITY_KEYS, pa.string())))
    )


def _names_in_entity(kind: str, value: str) -> list[tuple[str, str]]:
    """Return the embedded names whose surrogates the entity must reuse: email local-part words or a Chinese surname."""
    if kind == "email":
        words = filter(
            str.isalpha, _LETTERS_OR_DIGITS.findall(value.rpartition("@")[0])
        )
        return [(_name_kind(word), word) for word in words]
    return [(kind, value[0])] if kind == "han_name" and len(value) > 1 else []


def _name_kind(word: str) -> str:
    return "given_name" if word.capitalize() in NAME_POOLS else "surname"


class Surrogates:
    """Deterministic surrogate generator for a single secret key."""

    def __init__(self, key: bytes):
        self.cycle = KeyedCycle(key)

    def rewrite(
        self, text: str, overrides: SurrogateOverrides | None = None
    ) -> tuple[str, list[Entity]]:
        """Return the text with all entities replaced, along with the surrogate spans.

        Mentions that differ only in case or separators are one entity; each keeps its own case and separators.
        `overrides` holds the corpus-level collision resolutions. If omitted, the text is treated as the whole corpus.
        """
        entities = find_entities(text)
        values = [
            _canonicalize_mention(entity.kind, text[entity.start : entity.end])
            for entity in entities
        ]
        assignments, used_values = {}, set(values)
        for kind, value in sorted(
            {
                (entity.kind, value)
                for entity, value in zip(entities, values, strict=True)
            }
        ):
            candidates = self.options(kind, value, {})
            if overrides is None:
                assignments[kind, value] = next(
                    candidate
                    for candidate in candidates
                    if candidate not in used_values
                )
                used_values.add(assignments[kind, value])
            else:
                assignments[kind, value] = overrides.get((kind, value)) or next(
                    candidates
                )

        segments = []
        spans = []
        cursor = 0
        output_length = 0
        for (start, end, kind), value in zip(entities, values, strict=True):
            surrogate = _apply_mention_format(
                text[start:end], kind, assignments[kind, value]
            )
            segments += text[cursor:start], surrogate
            output_length += start - cursor + len(surrogate)
            spans.append(Entity(output_length - len(surrogate), output_length, kind))
            cursor = end
        return "".join([*segments, text[cursor:]]), spans

    def options(
        self, kind: str, value: str, name_overrides: SurrogateOverrides
    ) -> Iterator[str]:
        """Yield candidate surrogates in priority order: cycle values, fallback names, then numbered variants.

        The first candidate applies `name_overrides` to the names embedded in the entity.
        """
        for steps in count(1):
            if (
                candidate := self._advanced(
                    kind, value, steps, name_overrides if steps == 1 else {}
                )
            ) == value:
                break
            yield candidate
        first_candidate = self._advanced(kind, value, 1, name_overrides)
        yield from _fallback_candidates(kind, first_candidate)
        yield from (f"{first_candidate}{suffix}" for suffix in count(2))

    def _advanced(
        self, kind: str, value: str, steps: int, name_overrides: SurrogateOverrides
    ) -> str:
        """Advance a canonical value by `steps` in its cycle, preserving type indicators such as a card's network."""
        if kind == "given_name":
            return self.cycle.advance(
                kind, [value.capitalize()], [NAME_POOLS[value.capitalize()]], steps
            )[0].lower()
        if kind == "surname":
            return next(islice(self._surnames_after(value), steps - 1, None))
        if kind == "han_name":
            surname = (
                name_overrides.get((kind, value[0]))
                or self.cycle.advance(kind, value[0], [HAN_SURNAMES], steps)[0]
            )
            return surname + self._respelled(kind, value[1:], steps)
        if kind == "birth_date":
            birth_date = date.fromisoformat(value)
            decade = range(
                *(
                    date(birth_date.year // 10 * 10 + years, 1, 1).toordinal()
                    for years in (0, 10)
                )
            )
            return date.fromordinal(
                *self.cycle.advance(kind, [birth_date.toordinal()], [decade], steps)
            ).isoformat()
        if kind == "street":
            return "".join(
                self.cycle.advance(kind, value, _street_alphabets(value), steps)
            )
        if kind == "email":
            local_part, domain, tld = regex.fullmatch(
                r"(.*)@(.*)\.(.*)", value
            ).groups()
            local_part = _LETTERS_OR_DIGITS.sub(
                lambda match: self._mailbox_part(
                    match[0], domain, steps, name_overrides
                ),
                local_part,
            )
            return f"{local_part}@{self._respelled(kind, domain, steps)}.{tld}"
        if kind == "phone":
            prefix = _COUNTRY_CODE.match(value)[0]
            return prefix + self._respelled(kind, value[len(prefix) :], steps)
        if kind == "card":
            number = value[0] + self._respelled(kind, value[1:-1], steps)
            return f"{number}{-luhn_sum(number + '0') % 10}"
        if kind == "iban":
            account = self._respelled(kind, value[4:], steps)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        if kind == "ipv4":
            octets = [int(octet) for octet in value.split(".")]
            alphabets = [_OCTETS[len(str(octet)) - 1] for octet in octets]
            return ".".join(
                map(str, self.cycle.advance(kind, octets, alphabets, steps))
            )
        return self._respelled(kind, value, steps)

    def _surnames_after(self, surname: str) -> Iterator[str]:
        """Yield the next surnames in the cycle, skipping any whose suffix or given-name pool membership differs."""
        stem_end = _GENDERED_ENDING.search(surname).start()
        candidates = (
            self._respelled("surname", surname[:stem_end], steps) + surname[stem_end:]
            for steps in count(1)
        )
        return (
            candidate
            for candidate in candidates
            if _name_class(candidate) == _name_class(surname)
        )

    def _mailbox_part(
        self, token: str, domain: str, steps: int, name_overrides: SurrogateOverrides
    ) -> str:
        """Replace one local-part token. Words are treated as names so the address still matches its owner."""
        if not token.isalpha():
            return self._respelled(domain, token, steps)
        return name_overrides.get((_name_kind(token), token)) or self._advanced(
            _name_kind(token), token, steps, name_overrides
        )

    def _respelled(self, context: str, value: str, steps: int) -> str:
        """Replace each letter or digit with one from the same character class."""
        symbols = []
        hex_digits = _HEX_DIGITS if context in ("ipv6", "mac") else ""
        for block in batched(value, _SYMBOLS_PER_CYCLE):
            alphabets = [
                hex_digits if symbol in hex_digits else _replacement_alphabet(symbol)
                for symbol in block
            ]
            symbols += self.cycle.advance(context, block, alphabets, steps)
        return "".join(symbols)


def _fallback_candidates(kind: str, name: str) -> list[str]:
    """Return the fallbacks for a pooled name, rotated by its index in the pool to reduce collisions."""
    if kind == "given_name":
        pool, fallbacks = (
            NAME_POOLS[name.capitalize()],
            _FALLBACK_POOLS[name.capitalize()],
        )
    elif kind == "han_name" and len(name) == 1:
        pool, fallbacks = HAN_SURNAMES, _FALLBACK_HAN_SURNAMES
    else:
        return []
    offset = pool.index(name.capitalize())
    return [fallback.lower() for fallback in fallbacks[offset:] + fallbacks[:offset]]


def _name_class(name: str) -> tuple[str, bool]:
    """Return a name's gendered suffix and whether it is a known given name."""
    return _GENDERED_ENDING.search(name)[0], name.capitalize() in NAME_POOLS


def _replacement_alphabet(char: str) -> str:
    """Return a character's allowed replacements. Other scripts use nearby code points that are not in `_ALPHABETS`."""
    if char in _ALPHABET_OF or not char.isalnum():
        return _ALPHABET_OF.get(char, char)
    start = ord(char) & ~31
    category = unicodedata.category(char)
    nearby = (
        candidate
        for candidate in map(chr, range(start, start + 32))
        if candidate not in _ALPHABET_OF
    )
    return "".join(
        candidate for candidate in nearby if unicodedata.category(candidate) == category
    )


def _street_alphabets(address: str) -> list[str]:
    """Return the replacement alphabet for each character of a street address. House numbers never start with 0."""
    alphabets = [_replacement_alphabet(char) for char in address]
    alphabets[regex.search("[1-9]", address).start()] = string.digits[1:]
    for match in _STREET_KEYWORDS.finditer(address):
        alphabets[match.start() : match.end()] = match[0]
    return alphabets


def _canonicalize_mention(kind: str, mention: str) -> str:
    """Return a mention's canonical value. Phone numbers not starting with + or 0 are assumed to be North American."""
    if kind == "birth_date":
        return parse_date(mention).isoformat()
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in mention.split("."))
    if kind not in ("phone", "card", "iban"):
        return mention.lower()
    value = "".join(filter(str.isalnum, mention.lower()))
    return f"1{value[-10:]}" if kind == "phone" and mention[0] not in "+0" else value


def _apply_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators and capitalization to a canonical surrogate."""
    if kind == "birth_date":
        new_fields = extract_date_fields(surrogate)
        separator = regex.search("[-./]", mention)[0]
        return separator.join(
            new_fields[field].lstrip("0").zfill(len(original))
            for field, original in extract_date_fields(mention).items()
        )
    if kind == "email":
        tokens = iter(_LETTERS_OR_DIGITS.findall(mention))
        return _LETTERS_OR_DIGITS.sub(
            lambda match: _apply_mention_format(next(tokens, ""), "word", match[0]),
            surrogate,
        )
    if kind in ("phone", "card", "iban"):
        symbols = iter(surrogate[-sum(map(str.isalnum, mention)) :])
        surrogate = "".join(
            next(symbols) if char.isalnum() else char for char in mention
        )
    if mention.isupper():
        return surrogate.upper()
    return "".join(
        char.upper() if mention[i : i + 1].isupper() else char
        for i, char in enumerate(surrogate)
    )
