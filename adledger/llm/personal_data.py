"""Replace personal data and credentials in texts by surrogates.

A surrogate has the type and format of what it stands for, and the same person, number or address gets
the same surrogate everywhere. It depends on the key and the entity; names also depend on how long all
invented words of the corpus must be. Numbers are permuted within
their own format, so different ones never meet. Names and mail addresses become invented words that
fit the script and the gender of the title; they are checked over the whole corpus and get longer
until no two entities share one. A person's names are also replaced where the same text has them
without a title.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .expressions import let

MALE = ["Mr", "Mister", "Herr", "Herrn", "Monsieur", "Señor", "Signor", "господин", "г-н"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Señorita", "Signora", "госпожа", "г-жа"]
NEUTRAL = ["Dr", "Prof", "Professor"]
SECRET_LABELS = ["token", "secret", "password", "passwd", "pwd", "api[_ -]?key", "access[_ -]?key", "private[_ -]?key"]

_TITLES = "|".join(sorted(MALE + FEMALE + NEUTRAL, key=len, reverse=True))
# A name in the genitive ("Smith's") ends before the apostrophe. Repetitions that may be long never give
# back what they took, since Java would need a stack frame for each turn.
_NAME_PART = r"(?:\p{Lu}\.[ -]?)*+\p{Lu}(?:[\p{L}-]|['’](?=\p{L})(?!s(?!\p{L})))++"
# Patterns of the entity types, in order of precedence.
PATTERNS = {
    "secret": rf"\b(?i:{'|'.join(SECRET_LABELS)})\b[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?(?=[^\s\"']*\d)[^\s\"']{{6,}}"
    # A password needs no digit, unless it is a word about passwords.
    r"|\b(?i:password|passwd|pwd)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?!(?i:required|protected|incorrect|invalid|optional|missing|forgotten|expired|changed)\b)[^\s\"']{6,}"
    rf"|\bAKIA[0-9A-Z]{{16}}\b|\bgh[opsu]_[A-Za-z0-9]{{36}}\b",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}",
    "person": rf"(?<!\p{{L}})(?:{_TITLES})\.? {_NAME_PART}(?: {_NAME_PART})*+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,4})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # Three groups of digits are a number if they start with a prefix, a zero or a bracket, or have the lengths 3, 3 and 4.
    "phone": r"(?<![\d+.,])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])|\(\d{2,4}\)[ .-]?|0\d{1,3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)"
    r"|(?<![\d+.,])\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)|(?<![\d+])\+\d{8,15}(?!\d)"
    # Groups of two digits, and numbers that are undivided after the area code.
    r"|(?<![\d+.,])(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d|0\d)(?:[ .-]\d{2}){4}(?!\d)"
    r"|(?<![\d+.,])(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?[1-9]\d{1,4}|\(?0\d{2,4}\)?)[ /-]{1,3}\d{5,9}(?!\d)",
}
_ANY = "|".join(PATTERNS.values())
# Every entity holds a digit or an at sign, or starts with a title or the label of a password.
_HINT = rf"[@0-9]|(?i:password|passwd|pwd)|(?:{_TITLES})\.? \p{{Lu}}"
# Consonants and vowels of invented words, then the endings of given names and of surnames: female, male and others.
_LATIN = ("bcdfghklmnprstvz", "aeio", ("na", "ro", "len"), ("", "", ""))
_CYRILLIC = ("бвгдзклмнпрстфхц", "аеио", ("на", "р", "ль"), ("ва", "в", "ко"))
_NUMBER_ROUNDS = 4


def _digest(key: str, *values: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *(value.cast("string") for value in values)), 256)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def _mix(key: str, low_size: Column, high_size: Column, high: Column, low: Column) -> Column:
    """Permute pairs of numbers below the two sizes: in turn, each half is shifted by a keyed hash of the other."""

    def turn(state: Column, i: Column) -> Column:
        shift = lambda other, size: _number(F.substring(_digest(key, i, size, other), 1, 13))
        return F.struct(
            F.when(i % 2 == 0, (state["high"] + shift(state["low"], high_size)) % high_size).otherwise(state["high"]).alias("high"),
            F.when(i % 2 == 1, (state["low"] + shift(state["high"], low_size)) % low_size).otherwise(state["low"]).alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_NUMBER_ROUNDS)), start, turn)


def _permute_digits(key: str, digits: Column) -> Column:
    """A keyed permutation of the digit strings of each length up to 30."""
    n_high = F.floor(F.length(digits) / 2).cast("int")
    n_low = F.length(digits) - n_high
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    high = F.when(n_high > 0, F.substring(digits, F.lit(1), n_high)).otherwise("0")
    mixed = _mix(key, power(n_low), power(n_high), high, F.substring(digits, n_high + 1, n_low))
    pad = lambda value, n: F.lpad(value.cast("string"), n, "0")
    return let(mixed, lambda m: F.concat(F.when(n_high > 0, pad(m["high"], n_high)).otherwise(""), pad(m["low"], n_low)))


def _fill_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits`` in order."""

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substring(digits, state["next"], F.lit(1))).otherwise(char)).alias("text"),
            (state["next"] + is_digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(text, ""), start, put, lambda state: state["text"])


def _number_surrogate(key: str, entity: Column, kept: int, changed: int) -> Column:
    """Permute up to ``changed`` last digits, leaving at least the first ``kept`` ones."""

    def build(digits: Column) -> Column:
        n = F.least(F.lit(changed), F.length(digits) - kept)
        start = F.length(digits) - n
        return _fill_digits(entity, F.concat(F.substring(digits, F.lit(1), start), _permute_digits(key, F.substring(digits, start + 1, n))))

    return let(F.regexp_replace(entity, r"\D", ""), build)


# Address ranges (first octet pair, number of such pairs) that stand for private networks and hosts themselves.
_OWN_NETWORKS = [(10 << 8, 256), ((172 << 8) + 16, 16), ((192 << 8) + 168, 1), (127 << 8, 256)]


def _ip_surrogate(key: str, entity: Column) -> Column:
    """Addresses are permuted within the private network they belong to, and the others among themselves."""

    def own_network(high: Column, choose: Callable[[int, int], object], otherwise: object) -> Column:
        found = F.when(F.lit(False), F.lit(otherwise))
        for start, size in _OWN_NETWORKS:
            found = found.when(high.between(start, start + size - 1), F.lit(choose(start, size)))
        return found.otherwise(F.lit(otherwise))

    def build(part: Column) -> Column:
        pair = lambda i: part[i].cast("long") * 256 + part[i + 1].cast("long")
        start, size = own_network(pair(0), lambda start, _: start, 0), own_network(pair(0), lambda _, size: size, 1 << 16)
        mix = lambda high, low: _mix(key, F.lit(1 << 16), size, high, low)
        # An outside address that lands in a private network is permuted on until it is out again.
        again = lambda m, _: F.when((size == 1 << 16) & own_network(m["high"], lambda *_: True, False), mix(m["high"], m["low"])).otherwise(m)
        mixed = F.aggregate(F.sequence(F.lit(1), F.lit(8)), mix(pair(0) - start, pair(2)), again)
        octets = lambda n: (F.floor(n / 256).cast("string"), (n % 256).cast("string"))
        return let(mixed, lambda m: F.concat_ws(".", *octets(m["high"] + start), *octets(m["low"])))

    return let(F.split(entity, r"\."), build)


def _word(key: str, identity: Column, syllables: int, cyrillic: Column) -> Column:
    """An invented word of the given number of syllables, 64 choices each."""

    def build(digest: Column) -> Column:
        def syllable(i: Column) -> Column:
            value = _number(F.substring(digest, 2 * i + 1, F.lit(2)))
            letter = lambda place, at: F.when(cyrillic, F.substring(F.lit(_CYRILLIC[place]), at, F.lit(1))).otherwise(F.substring(F.lit(_LATIN[place]), at, F.lit(1)))
            return F.concat(letter(0, (value % 16 + 1).cast("int")), letter(1, (F.floor(value / 16) % 4 + 1).cast("int")))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(syllables - 1)), syllable), "")

    return let(_digest(key, identity), build)


def _is_cyrillic(text: Column) -> Column:
    return text.rlike(r"\p{IsCyrillic}")


def _names(person: Column) -> Column:
    """The names and initials after the title."""
    return F.split(F.regexp_replace(person, rf"^(?:{_TITLES})\.? ", ""), r" |(?<=\.)-?(?=\p{Lu}\p{L})")


def _person_surrogate(key: str, entity: Column, syllables: int) -> Column:
    title = F.regexp_extract(entity, rf"^(?:{_TITLES})\.?", 0)
    bare = F.regexp_replace(title, r"\.$", "")
    gender = F.when(bare.isin(FEMALE), 0).when(bare.isin(MALE), 1).otherwise(2)

    def ending(cyrillic: Column, kind: int) -> Column:
        choices = lambda table: F.get(F.array(*map(F.lit, table[kind])), gender)
        return F.when(cyrillic, choices(_CYRILLIC)).otherwise(choices(_LATIN))

    def part(name: Column, is_given: Column) -> Column:
        cyrillic = _is_cyrillic(name)
        new = F.initcap(F.concat(_word(key, F.lower(name), syllables, cyrillic), F.when(is_given, ending(cyrillic, 2)).otherwise(ending(cyrillic, 3))))
        initials = F.regexp_replace(name, r"\p{Lu}(?=\.)", F.upper(F.substring(new, F.lit(1), F.lit(1))))
        return F.when(name.contains("."), initials).when(name == F.upper(name), F.upper(new)).otherwise(new)

    names = _names(entity)
    return let(names, lambda all_names: F.concat_ws(" ", title, F.transform(all_names, lambda name, i: part(name, i + 1 < F.size(all_names)))))


def _secret_surrogate(key: str, entity: Column) -> Column:
    """The label stays; the value becomes hexadecimal digits, as many as before but 16 at least."""
    label = F.regexp_extract(entity, rf"^(?i:{'|'.join(SECRET_LABELS)})\b[\"']?\s*[=:]\s*[\"']?", 0)

    def build(value: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(value) / 64)), lambda i: _digest(key, value, i))
        return F.concat(label, F.substring(F.array_join(blocks, ""), F.lit(1), F.greatest(F.length(value), F.lit(16))))

    return let(F.substring(entity, F.length(label) + 1, F.length(entity)), build)


def _is_iban(entity: Column) -> Column:
    """Whether the check digits are right: with letters as numbers and its start at the end, the rest by 97 is 1."""
    text = F.replace(entity, F.lit(" "))
    turned = F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, F.lit(1), F.lit(4)))
    add = lambda rest, char: F.when(char <= "9", rest * 10 + char.try_cast("int")).otherwise(rest * 100 + F.ascii(char) - 55) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def entity_type(entity: Column) -> Column:
    """The first type whose pattern the whole entity fits, with right check digits; null if there is none."""
    checks = {"iban": _is_iban(entity), "card": F.call_function("luhn_check", F.regexp_replace(entity, r"[ -]", ""))}
    kind = F.when(entity.isNull(), None)
    for name, pattern in PATTERNS.items():
        kind = kind.when(entity.rlike(f"^(?:{pattern})$") & checks.get(name, F.lit(True)), name)
    return kind


def _surrogate(key: str, entity: Column, syllables: int) -> Column:
    mail = F.lower(entity)
    by_type: dict[str, Column] = {
        "secret": _secret_surrogate(key, entity),
        "email": F.concat(_word(key, mail, syllables + 2, F.lit(False)), F.lit("@example.org")),
        "person": _person_surrogate(key, entity, syllables),
        "ip": _ip_surrogate(key, entity),
        "iban": _number_surrogate(key, entity, 0, 30),
        "card": _number_surrogate(key, entity, 1, 18),
        "social": _number_surrogate(key, entity, 0, 9),
        "phone": _number_surrogate(key, entity, 0, 10),
    }

    def choose(kind: Column) -> Column:
        chosen = F.when(F.lit(False), entity)
        for name, value in by_type.items():
            chosen = chosen.when(kind == name, value)
        return F.coalesce(chosen, entity)

    return let(entity_type(entity), choose)


def find_entities(text: Column) -> Column:
    """All that looks like an entity in a text, in order; none for a null text. Some may lack right check digits."""
    return F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _free_syllables(entities: DataFrame, key: str) -> int:
    """The fewest syllables with which no two names or mail addresses of ``entities`` share a surrogate."""
    kind = entity_type(F.col("entity"))
    names = F.transform(_names(F.col("entity")), F.lower)
    words = materialize(
        entities.select(kind.alias("kind"), names.alias("names"), F.lower("entity").alias("mail"))
        .where(F.col("kind").isin("email", "person"))
        .select("kind", F.explode(F.when(F.col("kind") == "email", F.array("mail")).otherwise(F.col("names"))).alias("word"))
        .distinct()
    )
    syllables = 3
    while True:
        extra = {"email": 2, "person": 0}
        shared = None
        for name, more in extra.items():
            own = words.where(F.col("kind") == name).select(_word(key, F.col("word"), syllables + more, _is_cyrillic(F.col("word")) & (F.col("kind") == "person")).alias("new"))
            clash = own.groupBy("new").count().where("count > 1").select("new")
            shared = clash if shared is None else shared.union(clash)
        if shared.isEmpty():
            return syllables
        syllables += 1


def _weave(between: Column, new: Column) -> Column:
    return F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _replace_mentions(between: Column, found: Column, surrogates: Column) -> Column:
    """The passages ``between`` entities with the names of found persons replaced as in their surrogates."""
    pair = lambda old, new: F.struct(old.alias("old"), new.alias("new"))
    of_person = lambda old, new: F.when(old.rlike(rf"^(?:{_TITLES})\.? \p{{Lu}}"), F.zip_with(_names(old), _names(new), pair))
    pairs = F.flatten(F.filter(F.zip_with(found, surrogates, of_person), lambda one: one.isNotNull()))

    def replace(names: Column) -> Column:
        # In falling order, a longer name comes before one that it starts with.
        any_name = F.array_join(F.reverse(F.array_sort(F.array_distinct(names["old"]))), "|")
        pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), any_name, F.lit(r")(?!\p{L})"))
        new_name = lambda mention: F.get(F.filter(names, lambda one: one["old"] == mention), F.lit(0))["new"]
        passage = lambda text: _weave(F.split(text, pattern), F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new_name))
        return F.when(F.size(names) > 0, F.transform(between, passage)).otherwise(between)

    return let(F.filter(pairs, lambda one: ~one["old"].contains(".")), replace)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", output: str = "entities") -> DataFrame:
    """``docs`` with surrogates in the text, and the types of what was replaced in the array ``output``.

    A text without personal data stays as it is; a null text stays null and has no entities. Phone
    numbers keep what precedes their last ten digits, so all spellings of a number with the same last ten
    agree. Mentions of a person without title are not listed in ``output``. Repeated
    rows are changed alike. A column already named ``output`` is replaced. Texts are never shuffled;
    only the distinct entities are, to check that surrogates differ.
    """
    text = F.col(text_col)
    distinct = docs.select(F.explode(find_entities(text)).alias("entity")).distinct()
    syllables = _free_syllables(distinct, key)

    def rebuild(found: Column) -> Column:
        between = F.split(text, _ANY)
        surrogates = F.transform(found, lambda entity: _surrogate(key, entity, syllables))
        joined = let(surrogates, lambda new: _weave(_replace_mentions(between, found, new), new))
        return F.when(F.size(found) > 0, joined).otherwise(text)

    result: Callable[[Column], Column] = lambda found: F.struct(rebuild(found).alias("text"), F.array_compact(F.transform(found, entity_type)).alias("types"))
    return (
        docs.withColumn("__found", let(find_entities(text), result))
        .withColumn(text_col, F.col("__found.text"))
        .withColumn(output, F.col("__found.types"))
        .drop("__found")
    )
