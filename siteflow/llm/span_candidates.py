"""Possible personal data without an exact rule, with the labelers' votes on each span.

A vote is 1 for, 0 against and 2 for no opinion.  Each kind has labelers for the
span's shape, for known words (a gazetteer), for the words around it, and one more
that suits it.  Features take few values, so that spans can be counted by them.
All patterns are anchored or bounded: a line takes time proportional to its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

#: Kinds that are learned, in the order in which they are reported.
LEARNED = ("secret", "password", "local_phone", "address", "name")

#: Unbroken values of eight characters and more that hold a digit.
SECRET = re.compile(r"[A-Za-z0-9_/+-]{8,}")
BEFORE = re.compile(r"([^\W\d_]+)[^\w]{0,4}$")
#: Words that announce a credential.
CREDENTIAL_WORDS = frozenset("password passwd pwd pass token secret key apikey auth bearer credential credentials pin kennwort passwort contraseña motdepasse".split())
#: Any value that is assigned to such a word.
PASSWORD = re.compile(rf"\b(?:{'|'.join(sorted(CREDENTIAL_WORDS))})\b[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?([^\s\"',;]{{4,64}})", re.IGNORECASE)
#: Values that stand for a password without being one.
PLACEHOLDERS = frozenset("none null true false required optional forgotten hidden redacted string here below".split())

#: An area code in brackets, with a leading zero or of three digits, and groups of digits after it.
LOCAL_PHONE = re.compile(r"(?<![\w+(.,/-])(?:\(0?[1-9][0-9]{1,4}\)[ -]?|0[1-9][0-9]{0,3}[ /.-]|[2-9][0-9]{2}[ .-](?=[0-9]{3}[ .-][0-9]{4}))[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,4}(?![\w/-])")
DATE = re.compile(r"[0-9]{1,2}([./ -])[0-9]{1,2}\1(?:[0-9]{2}){1,2}")
PHONE_WORDS = frozenset("phone telephone tel call mobile cell fax telefon handy anrufen téléphone portable teléfono móvil".split())

#: House number and street in English, German, French and Spanish order.
ADDRESS = re.compile(
    r"\b[0-9]{1,5} (?:[A-Z][\w'-]{0,30} ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Square)\b"
    r"|\b[A-ZÄÖÜ][\w-]{1,30}(?:straße|strasse|str\.|weg|platz|allee|gasse) [0-9]{1,4}[a-z]?\b"
    r"|\b[0-9]{1,4},? (?:rue|avenue|boulevard|place) (?:de |du |des |la ){0,2}[^\W\d_][\w'-]{1,30}"
    r"|\b(?:Calle|Avenida|Plaza) (?:de |del |la ){0,2}[^\W\d_][\w'-]{1,30},? [0-9]{1,4}\b")
POSTCODE = re.compile(r"[^\w]{1,3}(?:[^\W\d_]+[^\w]{1,3}){0,3}[0-9]{5}\b")
ADDRESS_WORDS = frozenset("address at live lives home adresse wohnt wohne anschrift habite domicilio dirección vive".split())

#: Capitalised words in a row.
CAPITALISED = re.compile(r"\b[A-ZÀ-Þ][a-zß-ÿ]{1,20}(?: [A-ZÀ-Þ][a-zß-ÿ]{1,20}){0,3}\b")
#: Frequent given names in the four languages.
GIVEN_NAMES = frozenset((
    "James John Robert Michael William David Richard Thomas Charles Daniel Matthew Mary Patricia Jennifer Linda Elizabeth Susan Jessica Sarah Karen Emily Anna "
    "Peter Hans Klaus Jürgen Wolfgang Stefan Andreas Lukas Ursula Monika Petra Sabine Claudia Julia Katharina Jean Pierre Michel Philippe Nicolas Marie Isabelle "
    "Nathalie Sophie Camille José Antonio Manuel Francisco Javier Carlos Miguel María Carmen Ana Isabel Laura Lucía").split())
#: Titles and verbs that stand before a person's name.
NAME_WORDS = frozenset("mr mrs ms dr prof herr frau monsieur madame señor señora name named heiße appelle llamo".split())
#: Last words of names that no person has.
THINGS = frozenset("License Street Road Avenue University Company Bank Foundation Institute Act".split())


class Candidate(NamedTuple):
    start: int
    end: int
    kind: str
    votes: tuple[int, ...]
    features: tuple[int, ...]


def entropy(value: str) -> float:
    """Bits per character of ``value`` under its own character counts."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def described(start: int, end: int, kind: str, value: str, votes: tuple[int, ...], *flags: bool) -> Candidate:
    """A candidate whose features are length, share of digits, entropy and two flags."""
    digits = sum(x.isdigit() for x in value)
    return Candidate(start, end, kind, votes, (min(len(value) // 4, 10), 4 * digits // len(value), int(2 * min(entropy(value), 4.9)), *map(int, flags)))


def word_before(line: str, at: int) -> str | None:
    """The word that ends at most four characters before ``at``, in lower case."""
    word = BEFORE.search(line, max(0, at - 40), at)
    return word and word.group(1).lower()


def secrets(line: str) -> Iterator[Candidate]:
    for m in SECRET.finditer(line):
        value = m.group()
        digits = sum(x.isdigit() for x in value)
        if digits:
            word = word_before(line, m.start())
            named = word in CREDENTIAL_WORDS
            assigned = line[max(0, m.start() - 3):m.start()].strip(" \"'")[-1:] in ("=", ":")
            mixed, random = digits < len(value), entropy(value)
            votes = (1 if mixed and len(value) >= 12 else 0 if not mixed else 2, 1 if named else 2 if word is None else 0, int(assigned), 1 if random >= 3 else 0 if random < 2.5 else 2)
            yield described(m.start(), m.end(), "secret", value, votes, assigned, named)


def passwords(line: str) -> Iterator[Candidate]:
    for m in PASSWORD.finditer(line):
        value = m.group(1).rstrip(".)")
        if value and value.lower() not in PLACEHOLDERS:
            odd = not value.isalpha()
            yield described(m.start(1), m.start(1) + len(value), "password", value, (1 if odd else 2, 1, 1, 1 if len(value) >= 6 else 2), odd, True)


def local_phones(line: str) -> Iterator[Candidate]:
    for m in LOCAL_PHONE.finditer(line):
        value = m.group()
        digits = sum(x.isdigit() for x in value)
        if 7 <= digits <= 12 and not DATE.fullmatch(value):
            announced, bracket = word_before(line, m.start()) in PHONE_WORDS, value[0] == "("
            yield described(m.start(), m.end(), "local_phone", value, (1 if bracket else 2, 1 if announced else 2, 1 if digits >= 10 else 2, int(len(value) > digits)), bracket, announced)


def addresses(line: str) -> Iterator[Candidate]:
    for m in ADDRESS.finditer(line):
        announced, coded = word_before(line, m.start()) in ADDRESS_WORDS, POSTCODE.match(line, m.end(), m.end() + 60) is not None
        yield described(m.start(), m.end(), "address", m.group(), (1, 1 if announced else 2, 1 if coded else 2, 1 if len(m.group()) >= 10 else 2), announced, coded)


def names(line: str) -> Iterator[Candidate]:
    for m in CAPITALISED.finditer(line):
        parts = m.group().split(" ")
        while len(parts) > 1 and parts[0].lower() in NAME_WORDS:
            parts = parts[1:]
        known = next((i for i, x in enumerate(parts[:-1]) if x in GIVEN_NAMES), None)
        parts = parts[known or 0:]
        start = m.end() - len(" ".join(parts))
        announced = word_before(line, start) in NAME_WORDS
        if len(parts) > 1 or announced:
            votes = (0 if len(set(parts)) < len(parts) else 2, 2 if known is None else 1, 1 if announced else 2, 0 if parts[-1] in THINGS else 2)
            yield described(start, m.end(), "name", " ".join(parts), votes, announced, known is not None)


def candidates(line: str, taken: list[tuple[int, int, str]]) -> Iterator[Candidate]:
    """Possible personal data in ``line``, outside ``taken`` (start, end, kind) and without overlaps."""
    used = bytearray(len(line))
    for start, end, _ in taken:
        used[start:end] = b"\1" * (end - start)
    digits = any(map(line.__contains__, "0123456789"))
    for find in [local_phones, addresses, secrets] * digits + [passwords] * (":" in line or "=" in line) + [names]:
        for x in find(line):
            if used.find(1, x.start, x.end) < 0:
                used[x.start:x.end] = b"\1" * (x.end - x.start)
                yield x
