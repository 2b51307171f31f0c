"""PII entity types: detection, normalisation, surrogate generation and formatting in Spark SQL."""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    rpad,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from shelflake.llm.names import GENDERED_ENDING, SCRIPTS


class EntityType(NamedTuple):
    """Detection and pseudonymisation rules for one type of PII.

    ``identity`` normalises a mention to its canonical value. ``invent`` generates a surrogate from
    that value and a secret seed. ``render`` formats a surrogate to match the original mention. For
    variable-length types, ``filler`` pads a canonical value whose format has no unused surrogates.
    """

    name: str
    pattern: str
    identity: Callable[[Column], Column]
    invent: Callable[[Column, Column], Column]
    render: Callable[[Column, Column], Column]
    filler: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = (
    r"(?i:(?:[a-z0-9]{1,20}+[_-]){0,4}(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key))"
    r"""["']?\h{0,4}[:=]\h{0,4}["']?"""
)
# Access key prefixes used by common services.
_KEY_PREFIX = (
    "(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|sk-|Bearer )"
)
_KEY_BLOCK = "BEGIN [A-Z ]{0,24}PRIVATE KEY-----"
_SECRET_START = f"^(?:{_SECRET_LABEL}|{_KEY_PREFIX}|{_KEY_BLOCK})"
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|\d)"
_FAMILY_NAME_SUFFIX = f"(?<=..){GENDERED_ENDING}$"

_STREET_NAME = r"(\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++){0,3})"
_NO_YEAR = r"(?!(?<=[Ii]n |[Tt]he )(?:19|20)\d\d )"
_TRAILING_HOUSE_NUMBER = r" \d{1,3}[a-z]?(?![.,-]\d)"
# English, French, Spanish and German addresses. Each has one capture group: the street name.
_STREET_FORMS = [
    rf"(?=\d){_NO_YEAR}\d{{1,5}}[A-Za-z]? {_STREET_NAME} "
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Terrace)",
    r"\d{1,4}(?: bis)?,? (?:rue|avenue|boulevard|allée|chemin|impasse|quai) "
    f"(?:de la |de l['’]|des |du |de |d['’])?{_STREET_NAME}",
    "(?:[Cc]alle|[Aa]venida|[Pp]aseo|[Pp]laza) (?:de la |de las |de los |del |de )?"
    f"{_STREET_NAME},?{_TRAILING_HOUSE_NUMBER}",
    r"(?=\p{Lu}[\p{L}.-]{2,60}+ (?:\d|Str|Allee))(\p{Lu}[\p{L}-]{1,50}?)"
    rf"(?:straße|strasse|str\.|allee|gasse|weg|[ -](?:Straße|Strasse|Str\.|Allee)){_TRAILING_HOUSE_NUMBER}",
]
_STREET = "|".join(_STREET_FORMS)


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Replace each character of ``text`` with ``func(char, position)``."""
    return array_join(transform(_split_chars(text), func), "")


def _seeded_index(seed: Column, position: Column, num_choices: int) -> Column:
    return pmod(xxhash64(seed, position), lit(num_choices)).cast("int")


def _seeded_char(alphabet: str, seed: Column, position: Column) -> Column:
    return substring(lit(alphabet), _seeded_index(seed, position, len(alphabet)) + 1, 1)


def _randomize_chars(text: Column, seed: Column) -> Column:
    """Randomize digits and letters, preserving case, script and hexadecimal format."""

    def randomize(alphabets: dict[str, str]) -> Column:
        return _map_chars(
            text,
            lambda c, i: coalesce(
                *[
                    when(c.rlike(pattern), _seeded_char(chars, seed, i))
                    for pattern, chars in alphabets.items()
                ],
                c,
            ),
        )

    digits = {r"\d": string.digits}
    letters = {"[A-Z]": string.ascii_uppercase, "[a-z]": string.ascii_lowercase}
    scripts = {
        pattern: consonants + vowels for pattern, consonants, vowels in SCRIPTS.values()
    }
    hexadecimal = randomize({**digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"})
    is_hexadecimal = text.rlike("^[0-9A-Fa-f:-]+$")
    return when(is_hexadecimal, hexadecimal).otherwise(
        randomize(digits | letters | scripts)
    )


def _match_case(mention: Column, surrogate: Column) -> Column:
    def apply_case(char: Column, position: Column) -> Column:
        is_upper = substring(mention, position + 1, 1).rlike(r"\p{Lu}")
        return when(is_upper, upper(char)).otherwise(char)

    return _map_chars(surrogate, apply_case)


def _strip_separators(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Right-align the surrogate in the mention, keeping separators and extra leading characters."""

    def replace_char(char: Column, position: Column) -> Column:
        offset_from_end = length(_strip_separators(substr(mention, position + 1)))
        should_replace = char.rlike("[0-9A-Z]") & (offset_from_end <= length(surrogate))
        return when(
            should_replace, substring(surrogate, -offset_from_end, 1)
        ).otherwise(char)

    return _map_chars(mention, replace_char)


def _generate_email(address: Column, seed: Column) -> Column:
    without_tld = regexp_replace(address, r"[^.]+$", "")
    return concat(
        _randomize_chars(without_tld, seed), substring_index(address, ".", -1)
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same length and industry digit and a valid Luhn checksum."""
    payload = concat(
        left(number, lit(1)), _randomize_chars(substr(number, lit(3)), seed)
    )
    luhn_digits = transform(
        _split_chars(reverse(payload)),
        lambda d, i: when(
            i % 2 == 0, translate(d, string.digits, "0246813579")
        ).otherwise(d),
    )
    total = aggregate(luhn_digits, lit(0), lambda acc, digit: acc + digit.cast("int"))
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(iban, lit(2))
    account = _randomize_chars(substr(iban, lit(5)), seed)
    values = transform(
        _split_chars(concat(account, country, lit("00"))),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(_: Column, seed: Column) -> Column:
    octets = [
        1 + _seeded_index(seed, lit(i), max_value)
        for i, max_value in enumerate([223, 255, 255, 254])
    ]
    return concat_ws(".", *octets)


def _generate_family_name(stem: Column, seed: Column) -> Column:
    """Generate a name of alternating consonants and vowels in the same script as ``stem``.

    Names are at least seven characters long to reduce collisions.
    """
    template = rpad(stem, greatest(length(stem), lit(7)), "x")

    def build_name(consonants: str, vowels: str) -> Column:
        return _map_chars(
            template,
            lambda c, i: when(~c.rlike(r"\p{L}"), c)
            .when(i % 2 == 0, _seeded_char(consonants, seed, i))
            .otherwise(_seeded_char(vowels, seed, i)),
        )

    return coalesce(
        *[
            when(stem.rlike(pattern), build_name(*letters))
            for pattern, *letters in SCRIPTS.values()
        ]
    )


def _extract_street_name(address: Column) -> Column:
    group_refs = "".join(f"${n + 1}" for n in range(len(_STREET_FORMS)))
    return regexp_replace(address, f"^(?:{_STREET})$", group_refs)


def _normalize_address(address: Column) -> Column:
    """Return the house number and street name without the street type, e.g. ``12/Mill``."""
    return concat_ws(
        "/", regexp_extract(address, r"\d+", 0), _extract_street_name(address)
    )


def _generate_address(house: Column, seed: Column) -> Column:
    number, street_name = (substring_index(house, "/", side) for side in (1, -1))
    return concat(
        _seeded_char(string.digits[1:], seed, lit(-1)),
        _randomize_chars(substr(number, lit(2)), seed),
        lit("/"),
        _match_case(street_name, _generate_family_name(lower(street_name), seed)),
    )


def _render_address(address: Column, house: Column) -> Column:
    number, street_name = (substring_index(house, "/", side) for side in (1, -1))
    return replace(
        regexp_replace(address, lit(r"\d+"), number),
        _extract_street_name(address),
        street_name,
    )


# Except for Spanish street addresses, no entity starts with a lowercase word followed by another
# word. These words make up most text, so excluding them first avoids trying every pattern on them.
PLAIN_WORD = r"(?!calle|avenida|paseo|plaza)\p{Ll}++ \p{L}"

# Entity types detectable by format alone. If several patterns match, the first takes precedence.
STRUCTURED_ENTITY_TYPES = [
    EntityType(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        lower,
        _generate_email,
        _match_case,
        filler="xx",
    ),
    EntityType(
        "secret",
        rf"""{_SECRET_LABEL}(?:(?<=["'])(?=[^\s"']{{0,64}}\p{{L}})|(?=[^\s"']{{0,64}}\d))"""
        r"""[^\s"',;]{7,}[^\s"',;.]"""
        rf"|{_KEY_PREFIX}(?=[\w-]{{0,64}}[\dA-Z])[\w.-]{{15,}}\w"
        rf"|{_KEY_BLOCK}\s{{0,16}}[A-Za-z\d+/=]{{16,}}+(?:[A-Za-z\d+/=\s]*+(?=-----END|\z))?",
        lambda mention: regexp_replace(mention, _SECRET_START, ""),
        _randomize_chars,
        lambda mention, surrogate: concat(
            regexp_extract(mention, _SECRET_START, 0), surrogate
        ),
        filler="xx",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        _strip_separators,
        _generate_iban,
        _match_format,
    ),
    EntityType(
        "card",
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        _strip_separators,
        _generate_card_number,
        _match_format,
    ),
    EntityType(
        "ssn", r"\d{3}-\d\d-\d{4}", _strip_separators, _randomize_chars, _match_format
    ),
    EntityType(
        "ipv4",
        rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        lambda mention: regexp_replace(mention, r"\b0+(?=\d)", ""),
        _generate_ipv4,
        lambda _, surrogate: surrogate,
    ),
    EntityType(
        "ipv6",
        rf"[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        lower,
        _randomize_chars,
        _match_case,
    ),
    EntityType(
        "mac",
        "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
        lower,
        _randomize_chars,
        _match_case,
    ),
    EntityType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ .()-]{0,2}\d){8,14}",
        lambda mention: right(
            _strip_separators(regexp_replace(mention, _COUNTRY_CODE, "")), lit(10)
        ),
        _randomize_chars,
        _match_format,
    ),
    EntityType(
        "street_address",
        _STREET,
        _normalize_address,
        _generate_address,
        _render_address,
        filler="0",
    ),
]

FAMILY_NAME = EntityType(
    "family_name",
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}",
    lambda mention: lower(regexp_replace(mention, _FAMILY_NAME_SUFFIX, "")),
    _generate_family_name,
    lambda mention, surrogate: concat(
        _match_case(mention, surrogate), regexp_extract(mention, _FAMILY_NAME_SUFFIX, 0)
    ),
    filler="xx",
)
