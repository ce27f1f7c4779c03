"""Detect personal data (PII) in text and normalise each mention to a canonical value."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names that are not also ordinary words, in Latin, Cyrillic and Greek script.
GIVEN_NAMES = {
    "female_name": """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria María Marie Mary Monika
        Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
        Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία""".split(),
    "male_name": """Ahmed Antonio Carlos Charles Daniel David François George Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed Paul
        Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей
        Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης""".split(),
}

# Honorifics, keyed by the kind of given name they imply.
TITLES = {
    "female_name": ["Frau", "Madame", "Mme", "Mrs", "Ms", "Señora", "Sra"],
    "male_name": ["Herr", "Monsieur", "Mr", "Señor", "Sr"],
    "given_name": ["Dr", "Prof"],
}

# Self-introduction phrases in English, German, French and Spanish.
INTRODUCTION_PATTERN = (
    "my name is|ich heiße|mein name ist|je m['’]appelle|me llamo|mi nombre es"
)

# Prefixes of access keys and tokens issued by well-known services.
KEY_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[opsu]_|sk-|sk_live_|xox[abp]-"

NUMERIC_KINDS = ("card", "national_id", "phone")

_KIND_BY_NAME = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_KIND_BY_TITLE = {title: kind for kind, titles in TITLES.items() for title in titles}
_CAPITALISED = r"(?:\p{Lu}')?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*\b"
_GIVEN = "|".join(_KIND_BY_NAME)
_TITLE = "|".join(_KIND_BY_TITLE)
_PERSON_HINT = (
    rf"(?:{_GIVEN}|{_TITLE}|(?i:{INTRODUCTION_PATTERN}))\.? \p{{Lu}}|[._]\pL+[0-9]*@"
)
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? )+(?:(?P<given>{_CAPITALISED}) )?"
    rf"(?P<surname>{_CAPITALISED})"
    rf"|\b(?:(?P<given>{_GIVEN}) ){{1,2}}(?:\p{{Lu}}\. )?(?P<surname>{_CAPITALISED})"
    rf"|\b(?i:{INTRODUCTION_PATTERN}) (?!(?:{_TITLE})\b)(?P<given>{_CAPITALISED})"
    rf"(?:(?: (?P<given>{_CAPITALISED})| \p{{Lu}}\.)? (?P<surname>{_CAPITALISED}))?"
)
_NAME_IN_EMAIL = regex.compile(r"(?<!\pL)(\pL{2,}+)[._](\pL{2,}+)[0-9]*@")
_NAME_PAIR = regex.compile(rf"\b({_CAPITALISED}) (?=({_CAPITALISED}))")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = r"[0-9a-fA-F]{1,4}"
_IPV6 = rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}"
_EMAIL = r"[\pL\pN._%+-]+@[\pL\pN-]+(?:\.[\pL\pN-]+)*\.\pL{2,}"
_IBAN = r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?"
_TEN_DIGIT_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?"""


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


class _Detector(NamedTuple):
    """A regex and its lookarounds. `pattern` alone also runs in RE2 as a fast prefilter."""

    kind: str
    before: str
    pattern: str
    after: str


# Earlier detectors take precedence on overlap. A group named `value` narrows the span to replace.
_DETECTORS = (
    _Detector(
        "secret",
        "",
        r"PRIVATE KEY-----\s+(?P<value>[A-Za-z0-9+/=\s]+[A-Za-z0-9+/=])",
        "",
    ),
    _Detector(
        "secret", "", rf"""{_SECRET_NAME} ?[=:] ?["'](?P<value>[^\s"']{{4,}})""", ""
    ),
    _Detector("secret", "", rf"""{_SECRET_NAME}=(?P<value>[^\s"'&;,]{{3,}}\w)""", ""),
    _Detector(
        "secret", "", rf"{_SECRET_NAME} ?[=:] (?P<value>[\w!#$%@+-]{{3,}}[0-9]\w*)", ""
    ),
    _Detector("secret", r"\b", rf"(?:{KEY_PREFIX_PATTERN})[A-Za-z0-9_-]{{16,}}", ""),
    _Detector("email", r"(?<![\w.%+-])", _EMAIL, ""),
    _Detector("iban", r"\b", _IBAN, r"\b"),
    _Detector(
        "ipv4", r"(?<!\w|[0-9]\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\w|\.[0-9])"
    ),
    _Detector("ipv6", r"(?<![\w:])", _IPV6, r"\b"),
    _Detector("phone", r"(?<![\w+])", rf"\+1[ .-]?{_TEN_DIGIT_PHONE}", r"\b"),
    _Detector(
        "phone", r"(?<![\w+])", r"\+[0-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9]", r"\b"
    ),
    _Detector("card", r"(?<!\w|[0-9]\.)", r"[0-9]{14,19}", r"\b"),
    _Detector(
        "card",
        r"\b",
        r"[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
        r"\b",
    ),
    _Detector("national_id", r"\b", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r"\b"),
    _Detector("phone", r"(?<!\w)", _TEN_DIGIT_PHONE, r"\b"),
)


def find_mentions(texts: pa.Array) -> dict[int, list[Mention]]:
    """Return sorted, non-overlapping PII mentions by row index, omitting texts that have none.

    A capitalised name is detected as a person if it follows a known given name, a title or a
    self-introduction, or matches an email address in the same text. Standalone occurrences of the
    name's parts are then detected throughout that text.
    """
    mentions_by_row: dict[int, list[Mention]] = {}
    for kind, before, pattern, after in _DETECTORS:
        for row_idx, text in _iter_matching_texts(texts, pattern):
            for match in regex.finditer(f"{before}(?:{pattern}){after}", text):
                start, end = match.span(match.lastgroup or 0)
                mention = Mention(start, end, kind, canonical(kind, text[start:end]))
                mentions_by_row.setdefault(row_idx, []).append(mention)
    for row_idx, text in _iter_matching_texts(texts, _PERSON_HINT):
        mentions_by_row.setdefault(row_idx, []).extend(_find_name_mentions(text))
    return {
        row_idx: _remove_overlaps(mentions)
        for row_idx, mentions in mentions_by_row.items()
        if mentions
    }


def canonical(kind: str, value: str) -> str:
    """Normalise `value` by lowercasing or stripping separators and dialling prefixes, per `kind`."""
    if kind == "phone":
        value = regex.sub(r"^(?:\+(?:1|7|[0-9]{2,3}\b|[0-9]{2}))?[^0-9]*0?", "", value)
    if kind in NUMERIC_KINDS or kind == "iban":
        return regex.sub(r"\W", "", value)
    return value if kind == "secret" else value.lower()


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _find_people(text: str) -> Iterator[tuple[list[str], list[str], list[str]]]:
    """Yield (titles, given names, surnames) for each person detected in `text`."""
    for match in _PERSON.finditer(text):
        yield match.captures("title", "given", "surname")
    emails = " ".join(word for word in text.split() if "@" in word)
    if email_names := set(_NAME_IN_EMAIL.findall(emails.lower())):
        for given_name, surname in _NAME_PAIR.findall(text):
            if (given_name.lower(), surname.lower()) in email_names:
                yield [], [given_name], [surname]


def _find_name_mentions(text: str) -> Iterator[Mention]:
    name_kinds = {}
    for titles, given_names, surnames in _find_people(text):
        default_kind = _KIND_BY_TITLE[titles[0]] if titles else "given_name"
        for given_name in given_names:
            name_kinds.setdefault(
                given_name, _KIND_BY_NAME.get(given_name, default_kind)
            )
        for surname in surnames:
            name_kinds.setdefault(surname, "surname")
    if not name_kinds:
        return
    name_kinds |= {name.upper(): kind for name, kind in name_kinds.items()}
    for match in regex.finditer(rf"\b(?:{_CAPITALISED}|\p{{Lu}}+\b)", text):
        if match[0] in name_kinds:
            yield Mention(*match.span(), name_kinds[match[0]], match[0].lower())


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    covered = bytearray(max(mention.end for mention in mentions))
    non_overlapping = []
    for mention in mentions:
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            non_overlapping.append(mention)
    return sorted(non_overlapping)
