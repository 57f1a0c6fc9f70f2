"""Replace personal data with surrogates of the same kind.

A surrogate follows from the original and a secret key, so the same person or number
gets the same one everywhere. It keeps the original's format, and for names the
script and gender. No two originals share a surrogate, and none is itself an original
of the corpus: surrogates that clash are drawn again.

Names are found by a known given name, a title or words that introduce a name. Each of
their words has a surrogate of its own, so that a later mention by surname alone leads
to the same person. Given names change places with others of the same list.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import materialize, read_table

#: Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): """Alice Amy Ana Andrea Angela Anna Anne Barbara Camille Carmen Carol Caroline Catherine Charlotte Christine
        Claire Claudia Elena Elizabeth Emily Emma Eva Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda
        Lisa Lucy Margaret Maria María Marie Martina Mary Monika Nancy Nicole Olivia Patricia Petra Rachel Sabine Sandra Sarah
        Sophie Susan Ursula""".split(),
    ("latin", "m"): """Alexander Andreas Andrew Antoine Antonio Carlos Charles Christian Daniel David Edward Eric Francisco Frank
        François George Hans Henry Jacques James Jean Jeffrey John José Joseph Juan Jürgen Kevin Klaus Louis Luis Manuel Martin
        Matthew Michael Miguel Nicolas Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas Timothy
        Werner William Wolfgang""".split(),
    ("cyrillic", "f"): "Анастасия Анна Валентина Галина Дарья Екатерина Елена Ирина Ксения Людмила Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    ("cyrillic", "m"): "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Сергей Юрий".split(),
}
#: What stands before a name: titles, with or without a full stop, and words of introduction.
TITLES = "Mr Mrs Ms Miss Dr Prof Professor Herr Frau Monsieur Madame Mme Señor Señora Sra Don Doña Господин Госпожа".split()
INTRODUCTIONS = ["y name is", "Name:", "ch heiße", "e m'appelle", "e m’appelle", "e llamo", "еня зовут"]
#: Syllables and endings of invented surnames.
SYLLABLES = {"latin": ["bel", "dor", "fen", "gar", "hol", "kem", "lan", "mor", "nel", "par", "ros", "sten", "tal", "ver", "wil", "zan"],
             "cyrillic": ["бар", "вол", "гор", "дан", "зор", "кал", "лан", "мир", "нор", "пет", "рад", "сол", "тар", "фед", "хол", "чер"]}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Personal data with a format. Earlier kinds go first where two begin alike.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
              r"|(?<![\w-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])|\+\d(?:[ .-]?\(?\d\)?){7,14}(?!\d)"),
    "card": r"(?<!\w)(?:\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})|3[47]\d\d(?:\d{11}| \d{6} \d{5}|-\d{6}-\d{5}))(?!\w)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
FORMATTED = "|".join(PATTERNS.values())
#: One word of a name, as in Smith, O'Brien or McDonald.
WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}*\p{Ll}"
_GIVEN = f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
_SURNAME = rf"(?:(?:van|von|der|den|de|del|della|di|da|dos|la|le|bin|al) )*{WORD}(?:-{WORD})*"
_TITLE = f"(?:{'|'.join(TITLES)})"
NAME = (rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_GIVEN}(?:[ -]{_GIVEN}| \p{{Lu}}\.)* {_SURNAME}"
        rf"|(?<=(?<!\p{{L}}){_TITLE}\.? |(?:{'|'.join(INTRODUCTIONS)}) )(?!{_TITLE}\b)(?:{WORD} )?{_SURNAME})")
#: Draws that keep to the original's format; later ones are longer, so there is always room.
DRAWS_IN_FORMAT = 12


def _pick(secret: Column, place: Column | int, size: int) -> Column:
    """A number below ``size`` that follows from the secret and a place."""
    return F.pmod(F.xxhash64(secret, F.lit(place) if isinstance(place, int) else place), F.lit(size))


def _one_of(values: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), number.cast("int"))


def _same_format(value: Column, secret: Column, keep: Column | int = 0) -> Column:
    """Other digits and letters in the same places; the first ``keep`` characters
    stay. A group of digits doesn't begin with 0 or 1."""
    characters = F.split(value, "")

    def other(c: Column, i: Column) -> Column:
        first = ~F.coalesce(F.get(characters, i - 1).between("0", "9"), F.lit(False))
        digit = F.when(first, 2 + _pick(secret, i, 8)).otherwise(_pick(secret, i, 10)).cast("string")
        letter = lambda start: F.char(_pick(secret, i, 26) + start)
        return (F.when(i < keep, c).when(c.between("0", "9"), digit)
                .when(c.between("a", "z"), letter(97)).when(c.between("A", "Z"), letter(65)).otherwise(c))

    return F.array_join(F.transform(characters, other), "")


def _luhn(number: Column) -> Column:
    """Check sum of a card number, modulo 10."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10)
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, x: a + x) % 10


def _card(value: Column, secret: Column) -> Column:
    """Valid numbers stay valid, and others don't become so."""
    drawn = _same_format(value, secret, F.when(value.rlike("^3[47]"), 2).otherwise(1))
    last = F.pmod(F.right(drawn, F.lit(1)).cast("int") + _luhn(value) - _luhn(drawn), F.lit(10))
    return F.concat(F.substring(drawn, 1, F.char_length(value) - 1), last.cast("string"))


def _letters(secret: Column, size: int) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.char(_pick(secret, -i, 26) + 97)), "")


def _surname(value: Column, secret: Column, draw: int) -> Column:
    """An invented surname in the original's script, with its gender where that shows."""
    invented = lambda script: F.concat(*(_one_of(SYLLABLES[script], _pick(secret, i, 16)) for i in range(4 + draw)))
    ending = F.when(value.rlike("[ая]$"), "ова").otherwise("ов")
    return F.initcap(F.when(value.rlike(r"\p{IsCyrillic}"), F.concat(invented("cyrillic"), ending)).otherwise(F.concat(invented("latin"), F.lit("er"))))


def other_given_names(key: str) -> dict[str, str]:
    """Each known given name with the one that takes its place: the next of its list
    in an order that follows from the key."""
    replaced = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda name: sha256(f"{key}\0{name}".encode()).digest())
        replaced |= zip(order, order[1:] + order[:1])
    return replaced


def _surrogate(value: Column, kind: Column, key: str, draw: int) -> Column:
    """Replacement number ``draw`` for an original."""
    keyed = lambda text, *more: F.sha2(F.concat_ws("\0", F.lit(key), *more, text), 256)
    secret = keyed(value, F.lit(str(draw)))
    user, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    country = F.char_length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_pick(secret, i, 223) + 1).cast("string"))
    groups = F.transform(F.split(value, ""), lambda c, i: F.when(c == ":", c).otherwise(F.lower(F.hex(_pick(secret, i, 16)))))
    number = (F.when(kind == "ip", F.array_join(octets, "."))
              .when(kind == "ipv6", F.array_join(groups, ""))
              .when(kind == "phone", _same_format(value, secret, country))
              .when(kind == "card", _card(value, secret))
              .otherwise(_same_format(value, secret)))
    longer = [F.translate(_letters(secret, draw - DRAWS_IN_FORMAT + 1), "abcdefghijklmnopqrstuvwxyz", "01234567890123456789012345")] if draw >= DRAWS_IN_FORMAT else []
    return (F.when(kind == "email", F.concat(_same_format(user, secret), _letters(secret, draw + 2), F.lit("@"), _letters(keyed(domain), 8), F.lit(".example")))
            .when(kind == "name", _surname(value, secret, draw))
            .otherwise(F.concat(number, *longer)))


def draw_surrogates(originals: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate`` for each distinct ``value``: no two alike, and none
    of them an original, but for known given names, which change places."""
    given = F.create_map(*(F.lit(name) for pair in other_given_names(key).items() for name in pair))
    kind = F.coalesce(*(F.when(F.col("value").rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in PATTERNS.items()), F.lit("name"))
    originals = materialize(originals.select("value").distinct().select("value", kind.alias("kind"), given[F.col("value")].alias("surrogate")), "originals")
    settled, waiting = [originals.where("surrogate IS NOT NULL").select("value", "surrogate")], originals.where("surrogate IS NULL")
    for draw in count():
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("value"), F.col("kind"), key, draw))
        free = (drawn.groupBy("surrogate").agg(F.min("value").alias("value"))
                .join(originals.select(F.col("value").alias("surrogate")), "surrogate", "left_anti"))
        for earlier in settled:
            free = free.join(earlier, "surrogate", "left_anti")
        settled.append(materialize(free.select("value", "surrogate"), "surrogates"))
        waiting = materialize(waiting.join(settled[-1], "value", "left_anti"), "clashes")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """Texts with surrogates for e-mail and network addresses, phone, card and
    identity numbers, and names.

    A name is a known given name with a surname, or what follows a title or an
    introduction ("My name is"). Its words are replaced wherever the same document has
    them. A name that nothing of this announces stays, and so do initials.

    One row per document: ``doc_id``, ``text`` and ``n_replaced``, where a name's words
    in a row count once. The same original has the same surrogate in all documents;
    everything else stays as it is. Null texts stay null and empty ones empty; repeated
    rows each come out alike. Other columns are ignored. ``key`` is secret: who has it
    can test guesses.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    named = F.filter("seen", lambda v: ~v.rlike(r"[\d@]"))
    words = F.array_join(F.array_distinct(F.flatten(F.transform(named, lambda v: F.regexp_extract_all(v, F.lit(WORD), F.lit(0))))), "|")
    # What to replace in this document: everything with a format, and the words of its names.
    mention = lambda more: F.when(F.col("words") == "", F.lit(FORMATTED)).otherwise(
        F.concat(F.lit(rf"{FORMATTED}|(?<!\p{{L}})(?:"), "words", F.lit(r")(?!\p{L})"), *more))
    run = mention([F.lit("(?:[ -](?:"), F.col("words"), F.lit(r")(?!\p{L}))*")])
    found = (docs.withColumn("seen", F.regexp_extract_all("text", F.lit(f"{FORMATTED}|{NAME}"), F.lit(0))).where(F.size("seen") > 0)
             .withColumn("words", words).withColumn("pattern", mention([])))
    found = materialize(found.select("doc_id", "text_key", "pattern", F.regexp_count("text", run).alias("n_replaced"),
                                     F.posexplode(F.regexp_extract_all("text", "pattern", F.lit(0))).alias("place", "value")).distinct(), "private")
    chosen = (found.join(draw_surrogates(found, key), "value").groupBy("doc_id", "text_key")
              .agg(F.first("pattern").alias("pattern"), F.first("n_replaced").alias("n_replaced"),
                   F.transform(F.array_sort(F.collect_list(F.struct("place", "surrogate"))), lambda x: x["surrogate"]).alias("surrogates")))
    between = F.split("text", F.col("pattern"), -1)
    written = F.array_join(F.zip_with(between, "surrogates", lambda text, surrogate: F.concat(text, F.coalesce(surrogate, F.lit("")))), "")
    same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (docs["text_key"] == chosen["text_key"])
    return (docs.join(chosen, same, "left")
            .select(docs["doc_id"], F.when(F.col("surrogates").isNull(), F.col("text")).otherwise(written).alias("text"),
                    F.coalesce("n_replaced", F.lit(0)).alias("n_replaced")))


def run_replace_private_data(spark: SparkSession, tables_dir: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates for personal data. For a release, pass a secret
    ``key``; the default only makes runs repeatable."""
    return replace_private_data(read_table(spark, tables_dir, "documents"), key)
