"""Replace personal data by keyed surrogates of the same kind and format.

Detected entities are reduced to a canonical value, so one phone number written
in two ways is one entity.  A surrogate is drawn by a keyed permutation of the values
of one format: digits stay digits, letters keep case, script and whether they are
vowels, a card's check digit stays as right as it was, and a name keeps its ending,
which carries the gender.  Each word of a name has its own surrogate, and once a name is
found, its words are replaced wherever they stand in the document.  A permutation never gives two entities one surrogate; a
surrogate that equals another entity of the corpus is drawn again, and the table of
all entities is checked until every surrogate is new and distinct.  Where a format has
too few free values, surrogates get longer.  The same entity
gets the same surrogate in all documents.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import chunks
from ledgerloom.llm.tables import likely_in, surely_not_in
from ledgerloom.sources.scratch import stored

_TITLES = r"Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Señorita"
#: North American, French, Spanish and German numbers, with or without the country's code.
_PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"(?:(?:\+|00)33[ .-]?(?:\(0\) ?)?|0)[1-9](?:[ .-]?\d{2}){4}",
    r"(?:\+|00)34[ .-]?[6-9]\d{2}(?:(?:[ .-]?\d{3}){2}|(?:[ .-]?\d{2}){3})",
    r"[6-9]\d{2}(?:([ -])\d{3}\1\d{3}|([ -])\d{2}\2\d{2}\2\d{2})",
    r"(?:(?:\+|00)49[ ./-]?(?:\(0\) ?)?\(?|\(?0)[1-9]\d{1,4}\)?(?: ?[/-] ?| )(?:\d{4,9}|\d{3,4}[ -]\d{3,5}|\d{2,3}(?: \d{2}){2,3})(?:-\d{1,4})?",
    r"(?:\+|00)49[1-9]\d{6,11}",
)
#: Codes of countries by their length, after which the number within the country follows.
_COUNTRY = re.compile(r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Kinds in order of precedence, with the expression of each and a text that any match holds.
KINDS: tuple[tuple[str, re.Pattern, str], ...] = (
    ("email", re.compile(r"[A-Za-z0-9._%+-]*[A-Za-z0-9_%+-]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"), "@"),
    ("ip", re.compile(rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"), "."),
    ("card", re.compile(r"(?<![\d-])(?:\d{4}[ -]?){3}\d{4}(?![\d-])"), ""),
    ("ssn", re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"), "-"),
    ("phone", re.compile(rf"(?<![\w+])(?:{'|'.join(_PHONES)})(?!\w)"), ""),
    ("name", re.compile(rf"\b(?:{_TITLES})\.? ([^\W\d_a-zß-ÿ][^\W\d_]+(?: [^\W\d_a-zß-ÿ][^\W\d_]+)?)"), ""),
)
#: Letters that replace one another: vowels and consonants of each script.
_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгдзклмнпрстфхцчшщ")
_CLASSES = {letter: letters for letters in (*_LETTERS, *(x.upper() for x in _LETTERS), "0123456789") for letter in letters}
ROUNDS = 3
#: Draws of the same format before surrogates get longer.
SAME_FORMAT = 20
#: From here on come scripts other than Latin, Greek and Cyrillic.
_OTHER_SCRIPTS = "\u0530"


def _class(letter: str) -> str:
    """The letters that may replace one: those of its class, or in other scripts the ones near it."""
    if letter in _CLASSES or letter < _OTHER_SCRIPTS or not letter.isalpha():
        return _CLASSES.get(letter, "")
    start, kind = ord(letter) // 128 * 128, unicodedata.category(letter)
    return "".join(x for x in map(chr, range(start, start + 128)) if unicodedata.category(x) == kind)


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the personal data in a text; earlier kinds win where two overlap."""
    found: list[tuple[int, int, str]] = []
    for kind, pattern, mark in KINDS:
        if mark in text:
            for match in pattern.finditer(text):
                start, end = match.span(1 if kind == "name" else 0)
                if all(end <= a or start >= b for a, b, _ in found):
                    found.append((start, end, kind))
    names = {word for a, b, kind in found if kind == "name" for word in text[a:b].split(" ")}
    if names:
        words = "|".join(sorted(names | {x.upper() for x in names}, key=len, reverse=True))
        taken = sorted(found)
        # The genitive may add an s.
        for match in re.finditer(rf"(?<!\w)(?:{words})(?=s?(?!\w))", text):
            start, end = match.span()
            at = bisect.bisect(taken, (start, len(text), ""))
            if (not at or taken[at - 1][1] <= start) and (at == len(taken) or taken[at][0] >= end):
                found.append((start, end, "name"))
    return sorted(found)


def canonical(kind: str, text: str) -> str:
    """What two ways of writing one entity have in common."""
    if kind == "phone":
        return re.sub(r"\D", "", _COUNTRY.sub("", re.sub(r"[^\d+]", "", text), count=1) if text[0] == "+" or text[:2] == "00" else text).removeprefix("0")
    if kind in ("card", "ssn"):
        return re.sub(r"\D", "", text)
    if kind == "name":
        return " ".join(x.capitalize() if x.isupper() else x for x in unicodedata.normalize("NFC", text).split(" "))
    return text.lower() if kind == "email" else text


def _check_digit(digits: list[int]) -> int:
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def _permute(values: list[int], sizes: list[int], key: bytes, tweak: str) -> list[int]:
    """A keyed permutation: each place moves by a hash of all other places, in turn."""
    values = list(values)
    for turn in range(ROUNDS):
        for i, size in enumerate(sizes):
            rest = f"{tweak}|{turn}|{i}|{values[:i]}|{values[i + 1:]}|{sizes}"
            move = int.from_bytes(hashlib.blake2b(rest.encode(), key=key, digest_size=8).digest(), "big")
            values[i] = (values[i] + move) % size
    return values


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of a canonical value; attempts differ.

    The first ``SAME_FORMAT`` attempts are each one to one.  Later ones add a letter or digit
    each, drawn by a hash of the value; addresses of machines have a fixed length.
    """
    new = _same_format(kind, value, key, attempt)
    more = attempt - SAME_FORMAT + 1
    if more <= 0 or kind == "ip":
        return new
    letters = "0123456789"
    if kind in ("email", "name"):
        last = value[-1].lower()
        letters = _class(last) if last >= _OTHER_SCRIPTS else next((a + b for a, b in zip(_LETTERS[::2], _LETTERS[1::2], strict=True) if last in a + b), _LETTERS[0])
    drawn = (hashlib.blake2b(f"{kind}|{value}|{attempt}|{i}".encode(), key=key, digest_size=8).digest() for i in range(more))
    added = "".join(letters[int.from_bytes(x, "big") % len(letters)] for x in drawn)
    at = {"email": 0, "name": len(new) - 1}.get(kind, len(new))
    return new[:at] + added + new[at:]


def _same_format(kind: str, value: str, key: bytes, attempt: int) -> str:
    tweak = f"{kind}|{attempt}"
    if kind == "ip":
        return ".".join(map(str, _permute([int(x) for x in value.split(".")], [256] * 4, key, tweak)))
    if kind == "card":
        digits = [int(x) for x in value]
        new = _permute(digits[:-1], [10] * (len(digits) - 1), key, tweak)
        return "".join(map(str, [*new, (_check_digit(new) + digits[-1] - _check_digit(digits[:-1])) % 10]))
    # An address keeps its top-level domain, a name the last letter of each part.
    fixed = set(range(value.rindex("."), len(value))) if kind == "email" else set()
    fixed |= {m.end() - 1 for m in re.finditer(r"\w+", value) if value[m.end() - 1] < _OTHER_SCRIPTS} if kind == "name" else set()
    places = [i for i, letter in enumerate(value) if i not in fixed and _class(letter)]
    classes = [_class(value[i]) for i in places]
    shape = "".join("\0" if i in set(places) else x for i, x in enumerate(value))
    new = _permute([c.index(value[i]) for i, c in zip(places, classes, strict=True)], list(map(len, classes)), key, f"{tweak}|{shape}")
    letters = list(value)
    for i, c, x in zip(places, classes, new, strict=True):
        letters[i] = c[x]
    return "".join(letters)


def written_like(kind: str, text: str, value: str) -> str:
    """A surrogate in the way that the text it replaces is written."""
    if kind in ("card", "ssn", "phone"):
        digits, skipped = iter(value), len(re.sub(r"\D", "", text)) - len(value)
        out = []
        for letter in text:
            if letter.isdigit() and skipped > 0:
                skipped -= 1
                out.append(letter)
            else:
                out.append(next(digits) if letter.isdigit() else letter)
        return "".join([*out, *digits])
    if kind == "name":
        return " ".join(new.upper() if old.isupper() else new for old, new in zip(text.split(" "), value.split(" "), strict=True))
    return value


def _mapped(run: Callable, frame: DataFrame, schema: str) -> DataFrame:
    return frame.mapInArrow(lambda batches: map(run, batches), schema)


def surrogate_table(entities: DataFrame, key: bytes) -> DataFrame:
    """Surrogates of the distinct ``entities`` (kind, value): new to the corpus, and no two equal."""
    def draw(attempt: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            new = [surrogate(k, v, key, attempt) for k, v in zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist(), strict=True)]
            return pa.RecordBatch.from_pydict({"kind": batch.column("kind"), "value": batch.column("value"), "surrogate": pa.array(new, pa.string())})

        return run

    schema = "kind string, value string, surrogate string"
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    pending, done, attempt = entities, None, 0
    while True:
        drawn = stored(_mapped(draw(attempt), pending, schema), "surrogates")
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        won = stored(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        pending = stored(drawn.join(won, ["kind", "value"], "left_anti").select("kind", "value"), "surrogates")
        if pending.isEmpty():
            return done
        taken = taken.unionByName(won.select("kind", "surrogate"))
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id and text with surrogates, and ``n_replaced``.

    Texts without personal data, null and empty ones stay as they are.  Rows that
    repeat an id are each replaced in full.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            texts = chunk.column("text").to_pylist()
            rows = [(i, kind, value) for i, text in enumerate(texts) if text for a, b, kind in find_entities(text) for value in canonical(kind, text[a:b]).split(" ")]
            rows = sorted(set(rows))
            owner, kinds, values = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"id": chunk.column("id").take(pa.array(owner, pa.int64())), "kind": pa.array(kinds, pa.string()), "value": pa.array(values, pa.string())})

    found = stored(source.mapInArrow(detect, f"id {id_type}, kind string, value string"), "personal-data")
    table = stored(surrogate_table(found.select("kind", "value").distinct(), key), "surrogates")
    by_document = stored(found.join(table, ["kind", "value"]).groupBy("id").agg(F.collect_set(F.struct("kind", "value", "surrogate")).alias("changes")), "surrogates")

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts = [], []
        for text, changes in zip(batch.column("text").to_pylist(), batch.column("changes").to_pylist(), strict=True):
            new = {(x["kind"], x["value"]): x["surrogate"] for x in changes or ()}
            parts, at, count = [], 0, 0
            for a, b, kind in find_entities(text) if text and new else ():
                value = " ".join(new[kind, x] for x in canonical(kind, text[a:b]).split(" "))
                parts += [text[at:a], written_like(kind, text[a:b], value)]
                at, count = b, count + 1
            texts.append(text if text is None else "".join([*parts, text[at:]]))
            counts.append(count)
        return pa.RecordBatch.from_pydict({"id": batch.column("id"), "text": pa.array(texts, pa.string()), "n_replaced": pa.array(counts, pa.int64())})

    touched = likely_in(source, "id", by_document, "id").join(by_document, "id", "left")
    changed = _mapped(replace, touched.select("id", "text", "changes"), f"id {id_type}, text string, n_replaced bigint")
    same = surely_not_in(source, "id", by_document, "id").withColumn("n_replaced", F.lit(0).cast("bigint"))
    return same.unionByName(changed).withColumnsRenamed({"id": id_column, "text": text_column})
