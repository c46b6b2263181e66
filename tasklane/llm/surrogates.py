"""Personal data replaced by surrogates of the same kind, gender, script and format.

Every entity gets its surrogate from an HMAC of its text under a secret key, so
that equal entities stay equal everywhere in the corpus.  A check over all
distinct entities finds surrogates that two entities share, or that are
themselves entities of the corpus, and draws again for them, so that different
entities stay different.  All work is done by Spark's own functions.

A person is recognised by a title.  Each word of that name is then replaced
wherever the document repeats it, with or without the title.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.functions.signing import padded_keys, read_key
from tasklane.llm.storage import read_table, stored

KEY_FILE_SETTING = "spark.tasklane.surrogateKeyFile"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)+"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
# IPv6, whole or shortened by "::".
_HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = (rf"(?<![\p{{L}}0-9:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]{{0,39}}[0-9])(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})"
                r"(?![\p{L}0-9:]|\.[0-9])")
SOCIAL_SECURITY = r"(?<![\p{L}0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}0-9]|-[0-9])"
# An IBAN, with or without blanks.
BANK_ACCOUNT = (r"(?<![\p{L}0-9-])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?:(?: ?[A-Z0-9]{4}){1,5}(?: ?[A-Z0-9]{1,3})?| ?[A-Z0-9]{3})"
                r"(?![\p{L}0-9]|-[0-9])")
_GAP = r"[ \u00A0\u202F./-]"
_ALONE = r"(?<![\p{L}0-9+.,_/=-])", r"(?![\p{L}0-9_]|[.,][0-9])"
PHONE = "(?:" + "|".join((
    r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    # With a country code: 8 to 15 digits, in one piece or in any groups.
    r"(?<![0-9+])\+[0-9]{8,15}(?![0-9])",
    rf"(?<![0-9+])\+[0-9](?:(?:{_GAP}| ?\(|\){_GAP}?)?[0-9]){{7,14}}(?![0-9])",
    # French: ten digits in pairs.
    _ALONE[0] + "0[1-9](?:" + "|".join(f"(?:{gap}[0-9]{{2}}){{4}}" for gap in (r"[ \u00A0\u202F]", r"\.", "-", "")) + ")" + _ALONE[1],
    # Spanish: nine digits.
    _ALONE[0] + r"[6-9][0-9]{2}(?:[ \u00A0-]?[0-9]{3}[ \u00A0-]?[0-9]{3}|(?:[ \u00A0-][0-9]{2}){3})" + _ALONE[1],
    # German and British: an area code that begins with 0, and the number in up to three groups.
    _ALONE[0] + r"(?:\(0[1-9][0-9]{1,4}\)|0[1-9][0-9]{1,4})(?: ?[/-] ?| )?(?:[0-9]{5,8}|[0-9]{2,4}(?: [0-9]{2,4}){1,3})" + _ALONE[1],
    # American: ten digits.
    _ALONE[0] + r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-]?)[2-9][0-9]{2}[ .-]?[0-9]{4}" + _ALONE[1],
)) + ")"
# What a surrogate keeps of a phone number: its country code, or the 0 before an area code.
PHONE_PREFIX = r"^(?:\+(?:[17]|[0-9]{1,3}(?![0-9])|[0-9]{2})|\(?0)"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
# Honorifics tell a name's gender; its letters tell the script.
HONORIFICS = {
    "male": ("Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Господин", "г-н"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Señorita", "Госпожа", "г-жа"),
    "any": ("Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор"),
}
GIVEN_NAMES = {
    ("male", "latin"): ("Adrian", "Bruno", "Daniel", "Felix", "Hugo", "Julian", "Leon", "Martin", "Oscar", "Robin", "Simon", "Victor"),
    ("female", "latin"): ("Alma", "Bianca", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Marta", "Nora", "Sofia"),
    ("any", "latin"): ("Alex", "Charlie", "Dominique", "Jules", "Kim", "Lou", "Noel", "Sasha"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Денис", "Игорь", "Кирилл", "Максим", "Олег", "Роман", "Юрий"),
    ("female", "cyrillic"): ("Алина", "Вера", "Дарья", "Елена", "Ирина", "Ксения", "Мария", "Ольга", "Полина", "Юлия"),
    ("any", "cyrillic"): ("Валя", "Женя", "Саша", "Слава"),
}
SYLLABLES = {
    "latin": ("bar", "cor", "dan", "fel", "gar", "hol", "jor", "kel", "lan", "mar", "nor", "pel", "ran", "sol", "tor", "wen"),
    "cyrillic": ("бар", "вол", "гор", "дан", "жар", "зим", "кор", "лан", "мор", "нов", "пол", "рам", "сол", "тур", "чер", "яр"),
}
_TITLES = "(?:" + "|".join(t for titles in HONORIFICS.values() for t in titles) + r")\.? "
# A word of a name, also O'Brien and Müller-Schmidt; initials and particles before it stay as they are.
WORD = r"\p{Lu}\p{L}++(?:['’-]\p{Lu}\p{L}++)*+|\p{Lu}['’]\p{Lu}\p{L}++"
_PARTICLES = r"(?:\p{Lu}\. ?|(?:de la|de|del|della|der|den|des|di|du|la|le|van|von|zu|zum|zur) |d['’])*+"
NAME = rf"(?=[\p{{Lu}}г])(?<!\p{{L}}){_TITLES}(?:{_TITLES})*+{_PARTICLES}(?:{WORD})(?: {_PARTICLES}(?:{WORD})){{0,3}}"
# The look ahead spares most places in a text the many patterns of numbers.
OTHERS = "|".join((EMAIL, LONG_ADDRESS, BANK_ACCOUNT, f"(?=[0-9+(])(?:{'|'.join((ADDRESS, SOCIAL_SECURITY, PHONE, CARD))})"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _number(digest: Column, i: Column) -> Column:
    """The ``i``-th byte of a hexadecimal digest, starting over at its end."""
    return F.conv(F.substr(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(values: tuple[str, ...], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number % len(values) + 1)


def _scrambled(text: Column, digest: Column) -> Column:
    """Digits become digits and letters letters of the same case; all else stays."""
    def letter(first: str):
        return lambda i: F.char(F.lit(ord(first)) + _number(digest, i) % 26)

    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), (_number(digest, i) % 10).cast(
        "string")).when(c.rlike("[a-z]"), letter("a")(i)).when(c.rlike("[A-Z]"), letter("A")(i)).otherwise(c)), "")


def _with_check_digit(number: Column) -> Column:
    """The card number with its last digit set so that the Luhn sum is right."""
    body = F.reverse(F.regexp_replace(
        F.substr(number, F.lit(1), F.length(number) - 1), "[^0-9]", ""))
    total = F.aggregate(
        F.transform(F.split(body, ""), lambda d, i: F.when(
            i % 2 == 0, F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10).otherwise(d.cast("int"))),
        F.lit(0), lambda a, d: a + d)
    return F.concat(F.substr(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _name_words(text: Column) -> Column:
    """Each word of the names after titles in a text, with its kind: ``name`` for surnames, else as in ``male latin``.

    A word that is used in several ways gets one kind, surname first.
    """
    def words(mention: Column) -> Column:
        gender = F.lit("any")
        for known in ("male", "female"):
            gender = F.when(mention.rlike(rf"^(?:{'|'.join(HONORIFICS[known])})\.? "), known).otherwise(gender)
        found = F.regexp_extract_all(F.regexp_replace(mention, rf"^(?:{_TITLES})+", ""), F.lit(rf"(?<!\p{{L}})(?:{WORD})"), F.lit(0))
        return F.transform(found, lambda w, i: F.struct(w.alias("word"), F.when(i == F.size(found) - 1, "name").otherwise(F.concat_ws(
            " ", gender, F.when(w.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin"))).alias("kind")))

    mentions = F.array_distinct(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)))
    return _let(F.array_sort(F.array_distinct(F.flatten(F.transform(mentions, words)))), lambda ws: F.map_from_entries(
        F.filter(ws, lambda w, i: ~F.coalesce(F.get(ws, i + 1)["word"] == w["word"], F.lit(False)))))


def _pattern(words: Column) -> Column:
    """What to replace in a text whose names consist of ``words``; the longer of two words goes first."""
    longest = F.reverse(F.array_sort(F.transform(words, lambda w: F.struct(F.length(w), w.alias("word")))))
    return F.when(F.size(words) > 0, F.concat(F.lit(OTHERS + r"|(?<!\p{L})(?:"), F.array_join(
        F.transform(longest, lambda w: w["word"]), "|"), F.lit(r")(?!\p{L})"))).otherwise(F.lit(OTHERS))


def _kind(entity: Column, names: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.contains(":"), "long address").when(entity.rlike(rf"^{ADDRESS}$"), "address")
            .when(entity.rlike(rf"^(?:{SOCIAL_SECURITY}|{BANK_ACCOUNT})$"), "number").when(entity.rlike(r"\p{L}"), names[entity])
            .when(entity.rlike(rf"^{PHONE}$"), "phone").otherwise("card"))


def _surrogate(kind: Column, unit: Column, attempt: Column, hmac: Callable[[Column], Column]) -> Column:
    def number_of(digest: Column) -> Column:
        syllables = lambda script: F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(0), attempt + 2), lambda i: _pick(SYLLABLES[script], _number(digest, i))), ""))
        octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(digest, i) % 254 + 1).cast("string")), ".")
        prefix = F.regexp_extract(unit, PHONE_PREFIX, 0)
        # Where few texts have an entity's format, later attempts grow, so that some attempt is free.
        letters = F.left(F.translate(digest, "0123456789", "ghijklmnop"), attempt)
        digits = F.left(F.translate(digest, "abcdef", "012345"), F.greatest(attempt - 9, F.lit(0)))
        return (F.when(kind == "email", F.concat(
                    _scrambled(F.substring_index(unit, "@", 1), digest), letters, F.lit("@"),
                    _let(hmac(F.substring_index(unit, "@", -1)), lambda d: _scrambled(
                        F.regexp_extract(unit, r"@(.*)\.[^.]*$", 1), d)), F.lit(".example")))
                .when(kind == "address", octets)
                .when(kind == "long address", F.concat(F.lit("2001:db8:"), F.array_join(F.transform(
                    F.sequence(F.lit(0), F.lit(5)), lambda i: F.substr(digest, i * 4 + 1, F.lit(4))), ":")))
                .when(kind == "number", F.concat(F.regexp_extract(unit, "^[A-Z]{0,2}", 0), _scrambled(
                    F.regexp_replace(unit, "^[A-Z]{2}", ""), digest), digits))
                .when(kind == "phone", F.concat(prefix, _scrambled(F.substr(unit, F.length(prefix) + 1), digest), digits))
                .when(kind == "card", _let(F.concat(F.left(unit, F.lit(1)), _scrambled(F.substr(unit, F.lit(2)), digest), digits),
                                           _with_check_digit))
                .when(unit.rlike(r"\p{IsCyrillic}"), syllables("cyrillic")).otherwise(syllables("latin")))

    return _let(hmac(F.concat_ws("|", kind, unit, attempt.cast("string"))), number_of)


def _given_surrogate(kind: Column, given: Column, attempt: Column, hmac: Callable[[Column], Column]) -> Column:
    """A common given name at first, then made-up ones that grow with each attempt."""
    def name_of(digest: Column) -> Column:
        found = F.lit(None).cast("string")
        for (gender, script), names in GIVEN_NAMES.items():
            ending = {"latin": "ia", "cyrillic": "ия"}[script] if gender == "female" else ""
            grown = F.concat(F.initcap(F.array_join(F.transform(
                F.sequence(F.lit(0), attempt + 1), lambda i: _pick(SYLLABLES[script], _number(digest, i))), "")), F.lit(ending))
            found = F.when(kind == f"{gender} {script}", F.when(attempt == 0, _pick(names, _number(digest, F.lit(0))))
                           .otherwise(grown)).otherwise(found)
        return found

    return _let(hmac(F.concat_ws("|", kind, given, attempt.cast("string"))), name_of)


def redrawn_units(units: DataFrame, draw: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """Distinct units (kind, unit) whose first surrogate was not free, with the attempt that is.

    Of the units that draw one surrogate, the least keeps it.
    """
    drawn = stored(units.withColumn("attempt", F.lit(0)).withColumn("drawn", draw(F.col("kind"), F.col("unit"), F.lit(0))))
    while True:
        keepers = drawn.groupBy("kind", "drawn").agg(F.min("unit").alias("keeper"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        shared = drawn.join(keepers, ["kind", "drawn"]).filter("unit != keeper").select("kind", "unit")
        real = drawn.join(units.select("kind", F.col("unit").alias("drawn")), ["kind", "drawn"]).select("kind", "unit")
        again = stored(shared.unionByName(real).distinct().withColumn("_again", F.lit(1)))
        if again.isEmpty():
            return drawn.filter("attempt > 0").select("kind", "unit", "attempt")
        attempt = F.col("attempt") + F.coalesce("_again", F.lit(0))
        drawn = stored(drawn.join(again, ["kind", "unit"], "left").select("kind", "unit", attempt.alias("attempt"), F.when(
            F.col("_again") == 1, draw(F.col("kind"), F.col("unit"), attempt)).otherwise(F.col("drawn")).alias("drawn")))


def replace_personal_data(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, text with surrogates, and number of replaced pieces (each word of a name is one).

    ``keys`` holds the secret key in its only row.  Texts without entities stay
    as they are, null stays null.  Repeated rows get equal surrogates, an empty
    table gives an empty result, and other columns are ignored.
    """
    inner, outer = padded_keys(keys)
    hmac = lambda text: F.sha2(F.concat(F.col("_outer"), F.unhex(F.sha2(F.concat(F.col("_inner"), F.encode(text, "UTF-8")), 256))), 256)
    keyed = lambda df: df.withColumn("_inner", inner).withColumn("_outer", outer)
    found = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).withColumn("_names", _name_words(F.col("_text")))
             .withColumn("_pattern", _pattern(F.map_keys("_names")))
             .withColumn("_entities", F.transform(F.regexp_extract_all("_text", F.col("_pattern"), F.lit(0)), lambda e: F.struct(
                 _kind(e, F.col("_names")).alias("kind"), e.alias("unit")))))
    entities = stored(found.filter(F.size("_entities") > 0).select("_id", F.inline(F.array_distinct("_entities"))))
    units = keyed(entities.select("kind", "unit").distinct())
    draw = lambda kind, unit, attempt: F.when(kind.isin(*map(" ".join, GIVEN_NAMES)), _given_surrogate(
        kind, unit, attempt, hmac)).otherwise(_surrogate(kind, unit, attempt, hmac))
    moved = redrawn_units(units, draw)
    # Only documents that hold a redrawn entity; their table is written so that its size is known to the join.
    attempts = stored(entities.join(moved, ["kind", "unit"]).groupBy("_id").agg(F.map_from_entries(
        F.collect_set(F.struct(F.concat_ws("|", "kind", "unit").alias("k"), F.col("attempt").alias("a")))).alias("_attempts"))
        .withColumnRenamed("_id", "_of"))
    joined = keyed(found.join(attempts, F.col("_id").eqNullSafe(F.col("_of")), "left"))
    attempt = lambda kind, unit: F.coalesce(F.col("_attempts")[F.concat_ws("|", kind, unit)], F.lit(0))
    surrogates = F.transform("_entities", lambda e: draw(e["kind"], e["unit"], attempt(e["kind"], e["unit"])))
    text = F.array_join(F.zip_with(F.split("_text", F.col("_pattern"), -1), surrogates, lambda p, s: F.concat(p, F.coalesce(s, F.lit("")))), "")
    return joined.select(F.col("_id").alias(id_col), F.when(F.size("_entities") > 0, text).otherwise(F.col("_text")).alias(text_col),
                         F.greatest(F.size("_entities"), F.lit(0)).alias("n_entities"))


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Replace personal data in every row of ``documents``.

    The key is the line of the file that ``spark.tasklane.surrogateKeyFile``
    names.  Without that setting a fresh key is drawn, so that no surrogate can
    be traced across runs.
    """
    path = spark.conf.get(KEY_FILE_SETTING, None)
    keys = read_key(spark, path) if path else spark.createDataFrame([(secrets.token_hex(32),)], "key string")
    return replace_personal_data(read_table(spark, root, "documents"), keys)
