"""Personal data replaced by keyed surrogates of the same kind.

An entity's surrogate is a keyed permutation of its characters' values: digits
become digits, vowels vowels, consonants consonants of the same script, and
punctuation and capitals stay.  A permutation gives different entities different
surrogates without a table of those seen, and one entity the same surrogate
wherever it occurs, in any document and any task.  Where a surrogate also has to
meet a rule (a card's check digit, an area code, not being a listed first name),
the permutation is applied again until it does, which keeps surrogates distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import re
import secrets
from functools import lru_cache, partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.session import stored

#: Characters that may stand for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñß",
           "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
HEX = ("0123456789abcdef",)
CLASS_OF = {c: cls for cls in CLASSES for c in cls}

#: First names by gender and script; a name is replaced by another of its list.
FIRST_NAMES = (
    ("Anna", "Clara", "Emma", "Julia", "Laura", "Lucia", "Maria", "Marie", "Nina", "Olivia", "Sarah", "Sofia"),
    ("Adam", "Carlos", "Daniel", "David", "Hugo", "James", "John", "Lukas", "Martin", "Paul", "Peter", "Thomas"),
    ("Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"),
    ("Андрей", "Борис", "Дмитрий", "Иван", "Олег", "Павел"),
)
#: More first names that show a full name; they are replaced like surnames.
MORE_FIRST_NAMES = frozenset("""
Aaron Abigail Ahmed Aisha Alan Albert Alejandro Alessandro Alex Alexander Alexandra Alfred Ali Alice Alicia Alison Amanda Amelia Amy
Ana Andrea Andreas Andrew Angela Anita Anne Annette Antoine Anthony Antonio Arthur Barbara Beatriz Benjamin Bernard Bernd Betty Brandon
Brenda Brian Bruce Camille Carl Carla Carmen Carol Caroline Catherine Cecilia Charles Chloe Christian Christina Christine Christoph
Christopher Claire Claudia Craig Cristina Cynthia Deborah Denise Dennis Diana Diego Dieter Dominique Donald Donna Dorothy Douglas Edward
Elena Eleanor Elizabeth Emily Emmanuel Enrique Eric Erik Ernst Esther Ethan Eva Evelyn Fatima Felix Fernando Florian Francesca Francisco
Frank Franz Frederic Friedrich Gabriel Gary George Gerald Gerhard Giovanni Gloria Gregory Günter Hannah Hans Harold Heather Heidi Heinz
Helen Helena Helga Henri Henry Ines Ingrid Irene Isabel Isabella Jack Jacob Jacqueline Jacques Jan Jane Janet Jason Javier Jean Jeffrey
Jennifer Jeremy Jessica Jesus Joan Johann Johannes Jonas Jonathan Jorge Jose José Joseph Joshua Juan Judith Julie Julien Jürgen Karen Karin
Karl Katharina Katherine Kathleen Kelly Kenneth Kevin Kimberly Klaus Larry Lars Laurent Lena Leonardo Leon Linda Lisa Louis Louise Luca Lucas
Luis Luise Manuel Marc Marco Margaret Marina Mario Markus Marta Martha Martina Matthew Matthias Max Megan Melissa Michael Michel Michelle
Miguel Mohamed Mohammed Monica Monika Muhammad Nancy Natalia Natalie Nathan Nicholas Nicolas Nicole Noah Omar Oliver Oscar Pablo Pamela
Patricia Patrick Paula Pedro Petra Philip Philippe Pierre Rachel Rafael Ralf Raymond Rebecca Renate Ricardo Richard Robert Roberto Roger
Ronald Ruth Ryan Sabine Samantha Samuel Sandra Sara Scott Sebastian Sergio Sharon Silvia Simon Sophia Sophie Stefan Stephanie Stephen Steven
Susan Susanne Sylvie Teresa Theresa Thierry Timothy Tobias Ursula Valentina Valerie Victor Vincent Walter Werner William Wolfgang Yves Zoe
Александр Алексей Анастасия Владимир Екатерина Михаил Наталья Николай Сергей Татьяна Юрий""".split())
LIST_OF = {name: names for names in FIRST_NAMES for name in names}

_UPPER, _LOWER = r"[^\W\d_a-zà-öø-ÿа-яα-ω]", r"[a-zà-öø-ÿа-яα-ω]+"
_NAME = rf"(?:{_UPPER}['’])?{_UPPER}{_LOWER}(?:-?{_UPPER}{_LOWER})*"
#: Two names, with a middle initial or without; the first has to be a known one.
FULL_NAME = re.compile(rf"\b({_NAME})(?: {_UPPER}\.)? (?=({_NAME}))")
#: Entities by kind, in the order in which they are looked for, each with the characters a text must have.
PATTERNS = (
    ("email", "@", re.compile(r"(?<![\w.+-])[\w+-](?:[\w.+-]{0,62}[\w+-])?@\w(?:[\w-]*\w)?(?:\.\w(?:[\w-]*\w)?)+")),
    ("secret", "=:", re.compile(
        r"(?i)(?:password|passwd|passphrase|pwd|token|secret|(?:api|access|private)[_-]?key)(?:[_-]?\d+|(?:[_-](?:access|key|value|prod|dev|test))+)?"
        r"\\?[\"']?\s*(?::=|=>|[=:])\s*(?:(\\?[\"'])((?:(?!\1)(?:\\.|[^\\\n]))+)\1"
        r"|[\"']?(?!(?:none|null|nil|true|false|str|string|int|bool)\b)([^\s\"'\\=>]\S*))")),
    ("access_key", "A", re.compile(r"\b(?:AKIA|ASIA)([0-9A-Z]{16})\b")),
    ("card", None, re.compile(r"(?<![\w.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)|(?<![\w.])3\d{3}([ -]?)\d{6}\2\d{5}(?!\w)")),
    ("ip", ".", re.compile(r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\w]|\.\d)")),
    ("ssn", "-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    ("phone", None, re.compile(r"(?<![\w+.(-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
                               r"|\(?[2-9]\d\d\)?[ .-]\d{3}[ .-]\d{4})(?!\w)")),
    ("name", None, re.compile(rf"\b(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Señora?|Madame|Monsieur)\b\.? ({_NAME}(?: {_NAME})?)")),
)
DIGIT = re.compile(r"\d")


def _next(values: list[int], sizes: list[int], label: str, key: bytes) -> list[int]:
    """The pair of numbers after ``values`` in a keyed order of all pairs; never the same pair if there are several.

    By turns, each number is shifted by a hash of the other.  That gives the pair's
    place in the order; the same turns backwards lead from the next place to its pair.
    """
    values = list(values)

    def shift(turn: int, sign: int) -> None:
        k = turn % 2
        digest = hmac.new(key, f"{label}/{turn}/{values[1 - k]}".encode(), hashlib.sha512).digest()
        values[k] = (values[k] + sign * int.from_bytes(digest, "big")) % sizes[k]

    for turn in range(6):
        shift(turn, 1)
    carry, values[0] = divmod(values[0] + 1, sizes[0])
    values[1] = (values[1] + carry) % sizes[1]
    for turn in reversed(range(6)):
        shift(turn, -1)
    return values


def permute(text: str, key: bytes, kind: str, classes: tuple[str, ...] = CLASSES) -> str:
    """A keyed permutation among all strings with the same classes at the same places.

    The places that can change are dealt to two halves, each a number whose digits
    have the sizes of their classes.  The result differs from ``text`` if any place can change.
    """
    own = CLASS_OF if classes is CLASSES else {c: cls for cls in classes for c in cls}
    places = [i for i, c in enumerate(text) if c in own]
    sides = [places[::2], places[1::2]]
    sizes, values = [1, 1], [0, 0]
    for k, side in enumerate(sides):
        for i in side:
            cls = own[text[i]]
            values[k], sizes[k] = values[k] * len(cls) + cls.index(text[i]), sizes[k] * len(cls)
    shape = "".join(own[c][0] if c in own else c for c in text)
    values = _next(values, sizes, f"{kind}/{shape}", key)
    out = list(text)
    for k, side in enumerate(sides):
        for i in reversed(side):
            cls = own[text[i]]
            values[k], at = divmod(values[k], len(cls))
            out[i] = cls[at]
    return "".join(out)


def _until(fits, step, value: str) -> str:
    """``step`` applied until the result fits; a permutation stays one on the values that fit, if ``value`` does."""
    found = step(value)
    while not fits(found):
        found = step(found)
    return found


def _refill(shape: str, letters: str) -> str:
    """``letters`` in the places of the letters and digits of ``shape``, with its capitals."""
    rest = iter(letters)
    return "".join((c2.upper() if c.isupper() and len(c2.upper()) == 1 else c2) if c.isalnum() and (c2 := next(rest)) else c
                   for c in shape)


def _check_digit(digits: str) -> int:
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _name(word: str, key: bytes) -> str:
    if names := LIST_OF.get(word):
        order = sorted(names, key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())
        return order[(order.index(word) + 1) % len(order)]
    step = partial(permute, key=key, kind="name")
    return _refill(word, "".join(c for c in _until(lambda w: w.capitalize() not in LIST_OF, step, word.lower()) if c.isalnum()))


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of one entity; spellings of it that differ in punctuation or capitals get the same letters."""
    step = partial(permute, key=key, kind=kind)
    digits = "".join(c for c in entity if c.isdecimal())
    if kind == "name":
        return " ".join(_name(word, key) for word in entity.split(" "))
    if kind == "card":
        body, off = digits[:-1], (int(digits[-1]) - _check_digit(digits[:-1])) % 10
        body = body[0] + step(body[1:])
        return _refill(entity, body + str((_check_digit(body) + off) % 10))
    if kind == "phone":
        keep = max(0, len(digits) - 10) if entity[0] != "+" or len(digits) > 10 else 2
        usual = lambda d: len(d) < 10 or (d[0] > "1" and d[3] > "1")
        number = digits[keep:]
        return _refill(entity, digits[:keep] + _until(lambda d: usual(d) == usual(number), step, number))
    if kind == "ip":
        a, b, c, d = map(int, entity.split("."))
        high, low = _next([a << 8 | b, c << 8 | d], [1 << 16, 1 << 16], "ip", key)
        return ".".join(map(str, (high << 16 | low).to_bytes(4, "big")))
    if kind == "email":
        name, _, host = entity.lower().rpartition("@")
        host, _, top = host.rpartition(".")
        return _refill(entity, "".join(c for c in step(name) + step(host) + top if c.isalnum()))
    lower, is_hex = entity.lower(), lambda w: set(w) <= set(HEX[0])
    new = permute(lower, key, kind, HEX) if is_hex(lower) else _until(lambda w: not is_hex(w), step, lower)
    return _refill(entity, "".join(c for c in new if c.isalnum()))


def replace(text: str | None, key: bytes, remembered=surrogate) -> tuple[str | None, list[tuple]]:
    """``text`` with surrogates, and (kind, start, end, entity id) of each in the new text.

    Entity ids are keyed hashes of the original without punctuation and capitals.
    After a full name, its parts are also replaced where they stand alone.
    """
    if not text:
        return text, []
    digits, found = DIGIT.search(text) is not None, []
    for kind, need, pattern in PATTERNS:
        if (kind in ("card", "ip", "ssn", "phone") and not digits) or (need and not any(c in text for c in need)):
            continue
        for match in pattern.finditer(text):
            group = match.lastindex if kind in ("secret", "access_key", "name") else 0
            found.append((*match.span(group), kind))
    for match in FULL_NAME.finditer(text):
        if match[1] in LIST_OF or match[1] in MORE_FIRST_NAMES:
            found.append((match.start(1), match.end(2), "name"))
    names = {word for a, b, kind in found if kind == "name" for word in text[a:b].split(" ") if word[-1] != "."}
    if names:
        found += [(*m.span(), "name") for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(names)))})\b", text)]
    parts, entities, at, size = [], [], 0, 0
    order = {kind: i for i, (kind, *_) in enumerate(PATTERNS)}
    for start, end, kind in sorted(found, key=lambda f: (f[0], order[f[2]], -f[1])):
        if start < at:
            continue
        new = remembered(kind, text[start:end], key)
        parts += [text[at:start], new]
        size += start - at
        plain = "".join(c for c in text[start:end].lower() if c.isalnum())
        plain = plain[-10:] if kind == "phone" else plain  # with or without the country
        entities.append((kind, size, size + len(new), hmac.new(key, f"{kind}/{plain}".encode(), hashlib.sha256).hexdigest()[:16]))
        at, size = end, size + len(new)
    return "".join(parts) + text[at:], entities


def private(text: Column, key: str) -> Column:
    """A struct for each text: ``text`` with surrogates and ``entities`` (kind, start, end, entity_id).

    NULL stays NULL and has no entities.  The same ``key`` gives the same
    surrogates in every job; who has it can test guesses, so keep it secret.
    """
    @F.pandas_udf("text string, entities array<struct<kind:string,start:int,end:int,entity_id:string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        remembered = lru_cache(maxsize=100_000)(surrogate)
        return pd.DataFrame([replace(t, key.encode(), remembered) for t in texts], columns=["text", "entities"])

    return of(text)


def clashes(rows: DataFrame) -> DataFrame:
    """Surrogates that stand for several entities: an empty table where all is well.

    ``rows`` has ``text`` and ``entities`` as :func:`private` gives them.
    """
    each = rows.select("text", F.explode("entities").alias("e")).select(
        "e.kind", "e.entity_id", F.lower(F.expr("substring(text, e.start + 1, e.end - e.start)")).alias("surrogate"))
    return each.groupBy("kind", "surrogate") \
        .agg(F.min("entity_id").alias("one"), F.max("entity_id").alias("other")).where("one != other")


def checked(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored, once no surrogate in column ``name`` (see :func:`private`) stands for several entities.

    Otherwise the job fails before anything is passed on; another key gives other surrogates.
    """
    rows = stored(rows)
    if found := clashes(rows.select(f"{name}.*")).first():
        raise RuntimeError(f"a surrogate of kind {found['kind']} stands for several entities; run again with another key")
    return rows


def job_key(key: str | None) -> str:
    """The key given, that of the environment variable SURROGATE_KEY, or a new one that nobody knows."""
    return key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def private_documents(spark, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and credentials replaced by surrogates."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return checked(docs.select("doc_id", private(F.col("text"), job_key(key)).alias("p")), "p").select("doc_id", "p.text", "p.entities")
