"""Replacing personal data in texts with surrogates of the same kind.

Detected are e-mail addresses, phone, card and social security numbers, IBANs, IP
addresses, access keys, passwords and tokens that are named as such (``password=...``), and
names: after a form of address (Mr, Frau, Señora, ...), or from a known first name on.
A surrogate has the format of what it replaces: digits stay digits, capitals capitals,
vowels vowels, letters stay in their script, and card numbers keep their validity. First
names are replaced by others of the same gender, which the form of address tells if the name
is not known.

Surrogates come from a keyed permutation of all strings of one format, so one entity gets
the same surrogate everywhere and two entities never get the same one, without any table
of what was replaced. Known first names are permuted among themselves. Other first names take
one of them too, and only here two could meet: the names of each text are checked, and one
whose surrogate is taken there gets the next. No name keeps its own text. Later mentions of a
name, in part, in capitals or without the form of address, are replaced alike.

Rows are handled one by one in a single pass. A null text stays null, a text without
personal data stays as it is. Whoever holds the key can reproduce the surrogates, so keep
it secret.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import slices

ALPHABETS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ", "çñß", "ÇÑ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
LETTERS = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
HEX = {c: (a, i) for a in ("0123456789abcdef",) for i, c in enumerate(a)}
UPPER_HEX = {c: (a, i) for a in ("0123456789ABCDEF",) for i, c in enumerate(a)}

OCTETS = {chr(i): ("".join(map(chr, range(256))), i) for i in range(256)}

FEMALE = """Anna Maria Julia Laura Sofia Emma Clara Elena Marie Sarah Lucia Carmen Alice Ingrid Claire Emily Nadia Helga Paula Jane
    Fatima Aisha Mei Yuki Priya Olivia Hannah Lena Katharina Sabine Monika Ursula Isabel Pilar Dolores Camille Chloé Amélie Nathalie Sylvie
    Karen Linda Susan Patricia Jennifer Elizabeth Margaret Dorothy Nancy Rebecca Giulia Francesca Agnieszka Zofia Astrid Freja Leila Amina Rania Noor""".split()
MALE = """John Peter Thomas Paul Carlos Pierre Hans Michael David Luis James Robert Jean Martin Jorge Stefan Henri Daniel Otto Mark
    Mohammed Ahmed Wei Kenji Raj William Richard Joseph Charles Christopher Matthew Anthony Andrew Steven Kevin George Edward Klaus Jürgen Wolfgang
    Dieter Uwe Antonio Miguel Javier Diego Fernando François Olivier Laurent Philippe Giovanni Marco Piotr Tomasz Lars Erik Omar Karim Yusuf""".split()
FEMALE_CYRILLIC = "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана".split()
MALE_CYRILLIC = "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил".split()
BY_GENDER = {("she", "LATIN"): FEMALE, ("he", "LATIN"): MALE, ("she", "CYRILLIC"): FEMALE_CYRILLIC, ("he", "CYRILLIC"): MALE_CYRILLIC}
FIRST_NAMES = {n.lower(): (names, i) for names in (FEMALE, MALE, FEMALE_CYRILLIC, MALE_CYRILLIC) for i, n in enumerate(names)}

MARKS = "".join(c for c in map(chr, range(0x300, 0x1100)) if unicodedata.category(c)[0] == "M")  # vowel signs and accents
_INSIDE = rf"(?:[^\W\d_]|[{MARKS}]|['’](?!s\b)(?=[^\W\d_]))"
_NAME = rf"[^\W\d_a-zа-яα-ωß-ÿ]{_INSIDE}+"
_WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra(?=\\.)|Doña|Г-жа"
_MEN = "Mr|Herr|Monsieur|Señor|Sr(?=\\.)|Don|Г-н"
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "key": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|(?:sk|pk|gh[pousr]|xox[abp])[-_][\w-]{16,})\b",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "name": rf"\b(?:(?P<she>{_WOMEN})|(?P<he>{_MEN})|Dr|Prof)\b\.? (?P<who>{_NAME}(?:[ -]{_NAME}){{0,2}})",
}
_MAIL = re.compile(PATTERNS["email"])
_MAIL_BEFORE_AT = re.compile(r"[\w.+-]*$")
_NUMBER = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items() if kind not in ("email", "name")))
_DIGIT = re.compile("[0-9]")
_NAMED_SECRET = re.compile(r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)(?: ?= ?["']?|["']? ?: ?["']?(?=\S*\d))(?P<said>[^\s"'<>,;&]{6,})""")
_ADDRESSED = re.compile(PATTERNS["name"])
_CAPITALS = re.compile(rf"\b{_NAME}(?:[ -]{_NAME})+")
_WORD = re.compile(rf"{_INSIDE}+")
ADDRESSES = ("Mr", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Sr", "Don ", "Doña ", "Г-")


def find_names(text: str) -> tuple[list[tuple[int, str, str]], dict[str, list[str]]]:
    """Start, text and kind ``name`` of every part of a person's name, and for first names, in lower
    case, the list that surrogates of their gender come from."""
    people = []
    if any(a in text for a in ADDRESSES):
        people = [(m.start("who"), m["who"], "she" if m["she"] else m["he"] and "he") for m in _ADDRESSED.finditer(text)]
    for m in _CAPITALS.finditer(text):
        words = list(_WORD.finditer(m[0]))
        first = next((i for i, w in enumerate(words[:-1]) if w[0].lower() in FIRST_NAMES), None)
        if first is not None:
            people.append((m.start() + words[first].start(), m[0][words[first].start() : words[min(first + 2, len(words) - 1)].end()], None))
    names, lists = {}, {}
    for start, who, gender in people:
        words = [w for w in _WORD.finditer(who) if not w[0][0].islower()]
        names.update({start + w.start(): w[0] for w in words})
        script = unicodedata.name(who[0], "").split()[0]
        if len(words) > 1 and (gender, script) in BY_GENDER:
            lists[words[0][0].lower()] = BY_GENDER[gender, script]
    if names:  # the same people, mentioned otherwise
        ways = {way for n in names.values() for way in (n, n.upper(), n.capitalize())}
        spaced = sorted(w for w in ways if w != w.lower() or len(w) == 1)
        joined = sorted(w for w in ways if w == w.lower() and len(w) > 1)  # scripts without capitals may lack spaces as well
        patterns = [rf"(?<!{_INSIDE})(?:{'|'.join(map(re.escape, spaced))})(?!{_INSIDE})"] * bool(spaced) + [re.escape(w) for w in joined]
        names.update({m.start(): m[0] for m in re.finditer("|".join(patterns), text)})
    return [(start, name, "name") for start, name in names.items()], lists


def find_entities(text: str) -> tuple[list[tuple[int, str, str]], dict[str, list[str]]]:
    """Start, text and kind of every entity, in order and without overlaps, and the lists that
    ``find_names`` gives.

    Each kind is only looked for around something that it must contain, as most texts
    have little of that.
    """
    found: list[tuple[int, str, str]] = []
    at = text.find("@")
    while at >= 0:
        start = at - len(_MAIL_BEFORE_AT.search(text[max(0, at - 254) : at])[0])
        mail = _MAIL.match(text, start)
        if mail:
            found.append((start, mail[0], "email"))
        at = text.find("@", mail.end() if mail else at + 1)
    if _DIGIT.search(text):
        found += [(m.start(), m[0], m.lastgroup) for m in _NUMBER.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start("said"), m["said"], "key") for m in _NAMED_SECRET.finditer(text)]
    names, lists = find_names(text)
    found += names
    apart, end = [], 0
    for start, value, kind in sorted(found, key=lambda f: (f[0], -len(f[1]))):
        if start >= end:
            apart.append((start, value, kind))
            end = start + len(value)
    return apart, lists


@lru_cache(maxsize=10_000)
def alphabet(c: str) -> tuple[str, int] | None:
    """The letters that may replace a letter of any script, and its place among them."""
    if c in LETTERS:
        return LETTERS[c]
    if not c.isalpha():
        return None
    first, last = (0x4E00, 0x9FFF) if "一" <= c <= "鿿" else (0xAC00, 0xD7A3) if "가" <= c <= "힣" else (ord(c) & ~0x7F, ord(c) | 0x7F)
    kind = unicodedata.category(c)
    same = "".join(x for x in map(chr, range(first, last + 1)) if unicodedata.category(x) == kind)
    return same, same.index(c)


def permute(text: str, key: bytes, letters: Callable[[str], tuple[str, int] | None] = alphabet) -> str:
    """A keyed permutation of all strings that have the format of ``text``.

    The characters with an alphabet are dealt into two halves, and each half in turn is
    shifted by a keyed hash of the other (a Feistel network over mixed alphabets).
    """
    found = [(i, *letters(c)) for i, c in enumerate(text) if letters(c)]
    places, alphabets, values = ([f[n] for f in found] for n in range(3))
    shape = "".join(a[:2] for a in alphabets).encode()
    halves = [range(0, len(places), 2), range(1, len(places), 2)]
    for turn in range(8):
        changed, other = halves[turn % 2], halves[1 - turn % 2]
        said = bytes([turn]) + shape + b"\0" + b"".join(values[i].to_bytes(2) for i in other)
        noise = hashlib.shake_128(key + said).digest(4 * len(changed))
        for n, i in enumerate(changed):
            values[i] = (values[i] + int.from_bytes(noise[4 * n : 4 * n + 4], "big")) % len(alphabets[i])
    out = list(text)
    for i, a, v in zip(places, alphabets, values):
        out[i] = a[v]
    return "".join(out)


def luhn_valid(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(d // 5 + 2 * d % 10 for d in digits[1::2])) % 10 == 0


def name_surrogates(names: set[str], lists: dict[str, list[str]], key: bytes) -> dict[str, str]:
    """Surrogates of all names in one text, given in lower case; no two names share one."""
    key = hashlib.sha256(key + b"name").digest()
    out: dict[str, str] = {}
    for name in names & FIRST_NAMES.keys():
        known, i = FIRST_NAMES[name]
        out[name] = known[(i + 1 + int.from_bytes(hashlib.sha256(key + known[0].encode()).digest()[:4]) % (len(known) - 1)) % len(known)]
    taken = {n.lower() for n in out.values()} | names
    for name in sorted(names - FIRST_NAMES.keys()):
        known = lists.get(name, [])
        start = int.from_bytes(hashlib.sha256(key + name.encode()).digest()[:4])
        choice = (known[(start + i) % len(known)] for i in range(len(known)))
        new = next((n for n in choice if n.lower() not in taken), None)
        turn = 0
        while new is None or new in taken or new in FIRST_NAMES:  # another key, and at last a longer name
            new, turn = permute(name + name[-1] * (turn // 64), key + turn.to_bytes(4)), turn + 1
        out[name] = new
        taken.add(new.lower())
    return out


def like(new: str, old: str) -> str:
    """A name written as another is: in capitals, or letter by letter if it is as long."""
    if old.isupper() and len(old) > 1:
        return new.upper()
    return "".join(n.upper() if o.isupper() else n for n, o in zip(new, old)) if new.islower() and len(new) == len(old) else new


@lru_cache(maxsize=20_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The next string in the permutation's cycle that is as valid as ``value``."""
    key = hashlib.sha256(key + kind.encode()).digest()
    if kind == "ip":
        return ".".join(str(ord(c)) for c in permute("".join(chr(int(p)) for p in value.split(".")), key, OCTETS.get))
    prefix = re.match(r"\+\d{1,3}(?=\D)|[A-Z]{2}(?=\d\d)|AKIA|(?:sk|pk|gh\w|xox\w)[-_]|", value)[0] if kind in ("phone", "iban", "key") else ""
    ending = "." + value.rpartition(".")[2] if kind == "email" else ""
    body = value[len(prefix) : len(value) - len(ending)]
    letters = next((a for a in (HEX, UPPER_HEX) if kind == "key" and not prefix and set(body) <= a.keys()), None)
    letters = letters.get if letters else alphabet
    new = permute(body, key, letters)
    while kind == "card" and luhn_valid(new) != luhn_valid(body):
        new = permute(new, key, letters)
    return prefix + new + ending


def replace_entities(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many entities of each kind were replaced."""
    counts: dict[str, int] = {}
    out, at = [], 0
    entities, lists = find_entities(text)
    names = name_surrogates({value.lower() for _, value, kind in entities if kind == "name"}, lists, key)
    for start, value, kind in entities:
        new = like(names[value.lower()], value) if kind == "name" else surrogate(kind, value, key)
        out += [text[at:start], new]
        at = start + len(value)
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*out, text[at:]]), counts


def replace_personal_data(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal data in ``column`` and add ``n_replaced`` and ``replaced``, the number of
    entities of each kind; columns with these names are replaced."""
    own = [c for c in documents.columns if c.lower() not in ("n_replaced", "replaced")]
    secret = key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            at = part.schema.get_field_index(column)
            done = [(None, {}) if t is None else replace_entities(t, secret) for t in part.columns[at].to_pylist()]
            columns = list(part.columns)
            columns[at] = pa.array([t for t, _ in done], pa.string())
            counts = pa.array([list(c.items()) for _, c in done], pa.map_(pa.string(), pa.int64()))
            yield pa.record_batch([*columns, pa.array([sum(c.values()) for _, c in done], pa.int64()), counts], names=[*own, "n_replaced", "replaced"])

    rows = documents.select(*[F.col(f"`{c}`") for c in own])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "n_replaced long", "replaced map<string,bigint>"])
    return rows.mapInArrow(run, schema)
