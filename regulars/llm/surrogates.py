"""Keyed surrogates for pseudonymising PII while preserving its type, gender, script and format."""

import hmac
import ipaddress
import string
import unicodedata
from random import Random

import regex

from regulars.llm.entities import GIVEN_NAMES, KEY_PREFIX_PATTERN, NUMERIC_KINDS

# After this many collisions, each retry lengthens the surrogate so that an unused value is found.
FORMAT_PRESERVING_ATTEMPTS = 6

# Characters are substituted within their class: digits, then vowels and consonants by script.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Suffixes of given names and surnames that indicate gender.
_GENDERED_ENDING = regex.compile(
    r"(?<=..)(?:[oe]va?|sk[aiy]|[ое]ва?|ина?|ск(?:ая|ий)|ου|[οηα]ς|[aoая])$"
)


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a canonical surrogate for a canonical value. The result depends only on the arguments."""
    rng = Random(hmac.digest(secret, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    extra_length = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
    if kind == "email":
        address, dot, tld = value.rpartition(".")
        return _randomise_characters("x" * extra_length + address, rng) + dot + tld
    if kind == "ipv4":
        return _generate_ip_address(value, extra_length, rng)
    if kind == "card":
        payload = value[0] + _randomise_characters(value[2:] + "0" * extra_length, rng)
        return payload + str((luhn_sum(value) - luhn_sum(payload + "0")) % 10)
    if kind == "iban":
        account = _randomise_characters(value[4:] + "0" * extra_length, rng)
        checksum_input = "".join(
            str(int(character, 36)) for character in f"{account}{value[:2]}00"
        )
        return f"{value[:2]}{98 - int(checksum_input) % 97:02}{account}"
    if kind in NUMERIC_KINDS:
        return _randomise_characters(value + "0" * extra_length, rng)
    if kind in ("secret", "ipv6"):
        return _generate_code(value + "0" * extra_length, rng)
    return _generate_name(kind, value, attempt, extra_length, rng)


def apply_original_format(original: str, kind: str, value: str, surrogate: str) -> str:
    """Apply the case and separators of `original` to the canonical `surrogate` for `value`."""
    if kind in NUMERIC_KINDS or kind == "iban":
        characters = list(original)
        alnum_indices = [
            i for i, character in enumerate(original) if character.isalnum()
        ]
        for i, character in zip(
            alnum_indices[len(alnum_indices) - len(value) :], surrogate
        ):
            characters[i] = character
        return "".join(characters) + surrogate[len(value) :]
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    uppercase_indices = {
        i for i, character in enumerate(original) if character.isupper()
    }
    return "".join(
        c.upper() if i in uppercase_indices else c for i, c in enumerate(surrogate)
    )


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
    )


def _generate_name(
    kind: str, value: str, attempt: int, extra_length: int, rng: Random
) -> str:
    candidates = [
        name.lower()
        for name in GIVEN_NAMES.get(kind, ())
        if _get_unicode_script(name) == _get_unicode_script(value)
    ]
    if candidates and attempt < FORMAT_PRESERVING_ATTEMPTS // 2:
        return rng.choice(candidates)
    # Fall back to a synthetic name if there are no candidates or they keep colliding.
    suffix = match[0] if (match := _GENDERED_ENDING.search(value)) else ""
    return (
        _randomise_characters(value[0] * extra_length + value.removesuffix(suffix), rng)
        + suffix
    )


def _generate_ip_address(value: str, extra_length: int, rng: Random) -> str:
    if extra_length:
        return str(ipaddress.ip_address("2001:db8::") + rng.getrandbits(96))
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.choice(ranges_by_length[len(octet)])) for octet in value.split(".")
    )


def _generate_code(value: str, rng: Random) -> str:
    if regex.fullmatch("[0-9a-f:]+", value):
        return regex.sub(r"\w", lambda _: rng.choice("0123456789abcdef"), value)
    prefix = regex.match(f"(?:{KEY_PREFIX_PATTERN})?", value)[0]
    return prefix + _randomise_characters(value.removeprefix(prefix), rng)


def _randomise_characters(text: str, rng: Random) -> str:
    return "".join(rng.choice(_get_character_class(character)) for character in text)


def _get_character_class(character: str) -> str:
    """Return the possible replacements for `character`. Punctuation maps only to itself."""
    for char_class in _CHARACTER_CLASSES:
        if character.lower() in char_class:
            return char_class.upper() if character.isupper() else char_class
    if not character.isalnum():
        return character
    category_and_script = unicodedata.category(character), _get_unicode_script(
        character
    )
    nearby_chars = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        c
        for c in nearby_chars
        if (unicodedata.category(c), _get_unicode_script(c)) == category_and_script
    )


def _get_unicode_script(word: str) -> str:
    return unicodedata.name(word[0], "").partition(" ")[0]
