"""Personal data replaced by keyed surrogates of the same kind and format.

The same entity gets the same surrogate wherever it occurs, and different ones get different
surrogates: numbers and addresses are permuted within their own kind by a small Feistel network,
so two of them cannot meet. Names and e-mail addresses carry a keyed hash; those of the corpus whose
hashes meet are found first and hashed anew. Column expressions do all of it; no text leaves the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

#: What is looked for. One expression finds all kinds, so a text is searched once.
EMAIL = r"(?<![\w.%+-])[\w%+-][\w.%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
CARD = r"(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\d]|[.-]\d)"
PHONE = (
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])"
)
NATIONAL_ID = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
WOMEN, MEN = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Г-жа|Госпожа", "Mr|Herr|M|Monsieur|Sr|Señor|Г-н|Господин"
PERSON = rf"(?<![\p{{L}}-])(?:{WOMEN}|{MEN})(?:\. ?| )\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
#: A word that may be a name without its title.
NAME = r"(?<![\p{L}-])\p{Lu}\p{Ll}+(?![\p{L}-])"
ENTITY = "|".join([EMAIL, SECRET, ADDRESS, CARD, NATIONAL_ID, PHONE, PERSON])

#: Sounds of surrogate names, one for each hexadecimal digit in turn.
CONSONANTS = "b d f g h j k l m n p r s t v z".split()
VOWELS = "a e i o u ai au ei eo ia ie io oa oi ua ui".split()
LATIN, CYRILLIC = "bdfghjklmnprstvzaeiou", "бдфгхйклмнпрствзаеиоу"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


#: Names and addresses that may need another hash. With 12 digits, 2 billion of them have about 7,000.
MOST_REHASHED = 10_000


@dataclass(frozen=True)
class Codes:
    """Keyed hashes of names and e-mail addresses, in lower case, as hexadecimal digits.

    ``rehashed`` says how often a value's hash was replaced because another value has the same.
    """

    key: str
    digits: int = 12
    rehashed: dict[str, int] = field(default_factory=dict)

    def of(self, value: Column) -> Column:
        hashed = value
        if self.rehashed:
            turns = F.from_json(F.lit(json.dumps(self.rehashed)), "map<string,string>")
            hashed = F.concat_ws("|", value, turns[value])
        return F.left(_hash(f"{self.key}|code", hashed), F.lit(self.digits))


def _permuted_digits(digits: Column, key: str) -> Column:
    """A keyed permutation of the digit strings of each length up to 36.

    The halves take turns in being shifted by a hash of the other one, which can be undone.
    """
    half = F.floor(F.length(digits) / 2).cast("int")

    def shifted(part: Column, other: Column, turn: int) -> Column:
        number = F.conv(F.substring(_hash(key, F.lit(str(turn)), other), 1, 15), 16, 10)
        size = F.length(part)
        total = part.cast("decimal(19,0)") + number.cast("decimal(19,0)")
        return F.lpad(F.pmod(total, F.pow(F.lit(10), size).cast("decimal(19,0)")).cast("string"), size, "0")

    def rounds(left: Column, right: Column, turn: int) -> Column:
        if turn == 4:
            return F.concat(left, right)
        if turn % 2:
            return _let(shifted(left, right, turn), lambda new: rounds(new, right, turn + 1))
        return _let(shifted(right, left, turn), lambda new: rounds(left, new, turn + 1))

    return _let(
        F.left(digits, half), lambda left: rounds(left, F.substr(digits, half + 1), 0)
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order and everything else as it was."""
    gaps = F.split(found, r"\d")
    each = F.transform(gaps, lambda gap, i: F.concat(gap, F.substr(digits, i + 1, F.lit(1))))
    return F.array_join(each, "")


def _phone(found: Column, key: str) -> Column:
    """The last ten digits change, so a number keeps its surrogate with and without country code."""
    digits = _digits(found)
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    new = _permuted_digits(F.substr(digits, kept + 1), f"{key}|phone")
    return _let(F.concat(F.left(digits, kept), new), lambda d: _refilled(found, d))


def _address(found: Column, key: str) -> Column:
    """Permutes the 32-bit addresses: both halves are shifted in turn, modulo 65,536."""
    octet = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))

    def shifted(part: Column, other: Column, turn: int) -> Column:
        number = F.conv(F.substring(_hash(f"{key}|ip", F.lit(str(turn)), other.cast("string")), 1, 8), 16, 10)
        return (part + number.cast("long")) % 65536

    def written(a: Column, b: Column) -> Column:
        return F.concat_ws(".", *(F.floor(x / 256).cast("string") if i == 0 else (x % 256).cast("string") for x in (a, b) for i in (0, 1)))

    return _let(octet, lambda o: _let(
        shifted(o[2] * 256 + o[3], o[0] * 256 + o[1], 0), lambda low: _let(
            shifted(o[0] * 256 + o[1], low, 1), lambda high: _let(
                shifted(low, high, 2), lambda last: written(high, last)))))


def _email(found: Column, codes: Codes) -> Column:
    return F.concat(F.lit("user"), codes.of(F.lower(found)), F.lit("@example.org"))


def _secret(found: Column, key: str) -> Column:
    """Both letter cases are one secret; its surrogate is upper-case where no letter found is lower-case."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.floor(F.length(found) / 64).cast("int")),
        lambda i: _hash(f"{key}|secret", i.cast("string"), F.lower(found)),
    )
    upper = found.rlike("[A-F]") & ~found.rlike("[a-f]")
    return _let(
        F.left(F.array_join(hashes, ""), F.length(found)), lambda new: F.when(upper, F.upper(new)).otherwise(new)
    )


def _names(person: Column) -> Column:
    """The words of a person's name after the title."""
    return F.split(F.regexp_replace(person, r"^[\p{L}-]+(?:\. ?| )", ""), " ")


def _is_woman(person: Column) -> Column:
    return person.rlike(f"^(?:{WOMEN})(?![\\p{{L}}])")


def _renamed(name: Column, ending: Column, codes: Codes) -> Column:
    """Another name of the same script."""
    sounds = [F.array(*map(F.lit, each)) for each in (CONSONANTS, VOWELS)]
    letters = F.transform(F.split(codes.of(F.lower(name)), ""), lambda c, at: _let(
        F.conv(c, 16, 10).cast("int"), lambda n: F.when(at % 2 == 0, sounds[0][n]).otherwise(sounds[1][n])))
    latin = F.concat(F.array_join(letters, ""), ending)
    return F.initcap(F.when(name.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC)).otherwise(latin))


def _person(found: Column, codes: Codes) -> Column:
    """Title kept; every name becomes another name of the same script, given names by gender."""
    title = F.regexp_extract(found, r"^([\p{L}-]+(?:\. ?| ))", 1)
    names = _names(found)

    def renamed(name: Column, i: Column) -> Column:
        given = (i == 0) & (F.size(names) > 1)
        return _renamed(name, F.when(given & _is_woman(found), "na").when(given, "n").otherwise("s"), codes)

    return F.concat(title, F.array_join(F.transform(names, renamed), " "))


def surrogate(found: Column, codes: Codes) -> Column:
    """The surrogate of one detected entity."""
    key = codes.key
    return (
        F.when(found.contains("@"), _email(found, codes))
        .when(found.rlike(f"^(?:{SECRET})$") & (F.length(found) >= 32), _secret(found, key))
        .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
        .when(found.rlike(r"^\p{L}"), _person(found, codes))
        .when(
            found.rlike(f"^(?:{CARD}|{NATIONAL_ID})$"),
            _let(_permuted_digits(_digits(found), f"{key}|number"), lambda d: _refilled(found, d)),
        )
        .otherwise(_phone(found, key))
    )


def _replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by ``new`` of it."""
    between = F.split(text, pattern, -1)
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.array_join(
        F.zip_with(between, F.transform(found, new), lambda kept, each: F.concat(kept, F.coalesce(each, F.lit("")))), ""))


def _without_bare_names(text: Column, persons: Column, codes: Codes) -> Column:
    """``text`` with the names of ``persons`` replaced where they stand without a title too."""

    def given(people: Column) -> Column:
        names = F.transform(people, _names)
        return F.array_distinct(F.transform(F.filter(names, lambda n: F.size(n) > 1), lambda n: n[0]))

    known = F.struct(
        F.array_distinct(F.flatten(F.transform(persons, _names))).alias("names"),
        given(F.filter(persons, _is_woman)).alias("women"),
        given(F.filter(persons, lambda p: ~_is_woman(p))).alias("men"),
    )

    def new(word: Column, people: Column) -> Column:
        ending = F.when(F.array_contains(people["women"], word), "na").when(
            F.array_contains(people["men"], word), "n").otherwise("s")
        return F.when(F.array_contains(people["names"], word), _renamed(word, ending, codes)).otherwise(word)

    return _let(known, lambda people: _replaced(text, NAME, lambda word: new(word, people)))


def replace_personal_data(text: Column, codes: Codes) -> Column:
    """``text`` with every detected entity replaced; null and clean texts stay as they are.

    A person is found by the title before the name. The names found so are then replaced in the
    whole text, with or without a title.
    """
    entities = _replaced(text, ENTITY, lambda found: surrogate(found, codes))
    persons = F.regexp_extract_all(text, F.lit(PERSON), F.lit(0))
    return (
        F.when(text.rlike(PERSON), _without_bare_names(entities, persons, codes))
        .when(text.rlike(ENTITY), entities)
        .otherwise(text)
    )


def distinct_codes(docs: DataFrame, key: str, text_column: str = "text", digits: int = 12) -> Codes:
    """Hashes that differ for all names and e-mail addresses of a corpus.

    Of several values with one hash, the first in order keeps it and the others are hashed anew,
    until no two meet. Only those others reach the driver; more than ``MOST_REHASHED`` are an error,
    which more ``digits`` avoid.
    """
    found = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(f"{EMAIL}|{PERSON}"), F.lit(0)))
    each = F.explode(F.when(F.col("found").contains("@"), F.array("found")).otherwise(_names(F.col("found"))))
    values = stored(
        docs.select(found.alias("found")).select(each.alias("value")).select(F.lower("value").alias("value")).distinct(),
        "hashed-entities",
    )
    codes = Codes(key, digits)
    while True:
        coded = values.select("value", codes.of(F.col("value")).alias("code"))
        shared = coded.groupBy("code").agg(F.min("value").alias("first"), F.count("*").alias("n")).filter("n > 1")
        others = coded.join(shared, "code").filter("value != first").select("value").limit(MOST_REHASHED + 1).collect()
        if not others:
            return codes
        again = {row.value: codes.rehashed.get(row.value, 0) + 1 for row in others}
        codes = replace(codes, rehashed=codes.rehashed | again)
        if len(codes.rehashed) > MOST_REHASHED:
            raise ValueError(f"too many names and addresses share a hash of {digits} digits; use more digits")


def surrogate_collisions(docs: DataFrame, codes: Codes, text_column: str = "text") -> DataFrame:
    """Surrogates of a corpus that stand for several entities or equal another real one.

    Returns ``surrogate, entities`` (how many entities it stands for) and ``is_real``. An empty
    result shows that distinct entities stayed distinct; otherwise choose another key. Spellings
    that count as one entity (letter case of e-mail addresses and secrets, formats of a phone number)
    are one.
    """
    entity = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(ENTITY), F.lit(0)))
    found = docs.select(entity.alias("entity")).distinct()
    any_case = F.col("entity").contains("@") | F.col("entity").rlike(f"^(?:{SECRET})$")
    pairs = found.select(
        *(
            F.when(any_case, F.lower(each)).otherwise(each).alias(name)
            for name, each in (("entity", F.col("entity")), ("surrogate", surrogate(F.col("entity"), codes)))
        )
    ).distinct()
    real = pairs.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
    counts = pairs.groupBy("surrogate").agg(F.count("*").alias("entities"))
    return counts.join(real, "surrogate", "left").select(
        "surrogate", "entities", F.coalesce("real", F.lit(False)).alias("is_real")
    ).filter("entities > 1 or is_real")


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text column and all other columns unchanged.

    Null and empty texts stay so, repeated rows are replaced alike, and an empty table stays empty.
    """
    codes = distinct_codes(docs, key, text_column)
    return docs.withColumn(text_column, replace_personal_data(F.col(text_column), codes))
