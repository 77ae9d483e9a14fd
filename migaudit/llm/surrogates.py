"""Replacing personal data by surrogates of the same kind, with Spark's own functions only.

Detected entities are e-mail addresses, telephone and card numbers, IP addresses, credentials and names after a form of
address.  A surrogate depends on the entity and a secret key, so an entity gets the same one wherever it occurs.
Numbers are permuted among the numbers of their length, so no two get the same one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.llm.stages import whole_row
from migaudit.sources.tables import read_table

EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
IP_ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
CREDENTIAL = r"\b(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{24,}\b"
# Days and spans of years are no telephone numbers.
DATE = r"(?:\d{4}-\d\d-\d\d|\d\d[.-]\d\d[.-]\d{4}|(?:1[5-9]|20)\d\d(?:[ -](?:1[5-9]|20)\d\d)+)(?![ -]?\d)"
NUMBER = rf"(?!{DATE})(?<!\d[.-])" r"(?:\+\d{1,3}[ -]?)?(?:\(\d{2,4}\)[ -]?|\b)\d(?:[ -]?\d){6,18}\b"
# Forms of address, by the gender of the names that follow them.
FEMALE = r"(?:Mrs|Ms|Miss|Mme|Madame|Frau|Sra|Señora|Signora|Г-жа|г-жа)"
MALE = r"(?:Mr|Monsieur|Herr|Herrn|Sr|Señor|Signor|Г-н|г-н)"
ANY = r"(?:Dr|Prof|Professor|Доктор|доктор)"
NAME = rf"\b(?:{FEMALE}|{MALE}|{ANY})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
ENTITY = "|".join((EMAIL, CREDENTIAL, IP_ADDRESS, NUMBER, NAME))

# The 16 consonants and vowels that names are made of: one letter of each for two digits of a hash, or 6 bits.
CONSONANTS = {"latin": "bdfghjklmnprstvz", "cyrillic": "бвгджзклмнпрстфх"}
VOWELS = {"latin": "aeio" * 4, "cyrillic": "аеио" * 4}
# As many syllables as tell apart names as safely as e-mail addresses, whose surrogates have 64 bits.
SYLLABLES = 11
GIVEN_ENDINGS = {"latin": {"female": "na", "male": "no", "any": "ni"},
                 "cyrillic": {"female": "на", "male": "н", "any": "ни"}}
SURNAME_ENDINGS = {"latin": {"female": "n", "male": "n", "any": "n"},
                   "cyrillic": {"female": "нова", "male": "нов", "any": "нко"}}
ROUNDS = 2


def _keyed(key: str, *parts: Column) -> Column:
    """A secret non-negative number of 60 bits for the parts."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _is_ip(entity: Column) -> Column:
    return entity.rlike(f"^(?:{IP_ADDRESS})$")


def _halves(entity: Column) -> Column:
    """The entity and, if it is a number or an IP address, its two halves with the number of values each can take."""
    digits = F.regexp_replace(entity, r"[^0-9]", "")
    half = F.floor(F.length(digits) / 2).cast("int")
    part = F.split(entity, r"\.")

    def of(ip: Column, number: Column) -> Column:
        return F.when(_is_ip(entity), ip).when(entity.rlike(r"^[+(\d][^a-zA-Z@]*$"), number).cast("long")

    def values(length: Column) -> Column:
        return F.rpad(F.lit("1"), length + 1, "0")

    size = F.lit("65536")
    return F.struct(
        entity.alias("entity"),
        of((part[0].cast("int") * 256 + part[1].cast("int")).cast("string"), F.substr(digits, F.lit(1), half)).alias("l"),
        of((part[2].cast("int") * 256 + part[3].cast("int")).cast("string"), F.substr(digits, half + 1)).alias("r"),
        of(size, values(half)).alias("l_values"), of(size, values(F.length(digits) - half)).alias("r_values"))


def _moved(key: str, step: int) -> Callable[[Column], Column]:
    """Moves one half on by a keyed number that depends on the other half; such steps permute the pairs."""
    own, other = ("l", "r") if step % 2 else ("r", "l")

    def moved(halves: Column) -> Column:
        by = _keyed(key, F.lit(step), halves["l_values"], halves["r_values"], halves[other])
        return halves.withField(own, F.pmod(halves[own] + by, halves[f"{own}_values"]))
    return moved


def _number(halves: Column) -> Column:
    """The permuted digits in the places of the old ones."""
    entity = halves["entity"]
    digits = F.concat(*(F.lpad(halves[h].cast("string"), F.length(halves[f"{h}_values"].cast("string")) - 1, "0")
                        for h in "lr"))
    place = F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.length(
        F.regexp_replace(F.substr(entity, F.lit(1), i + 1), r"[^0-9]", ""))))
    return F.array_join(F.zip_with(F.split(entity, ""), place, lambda c, p: F.coalesce(
        F.substr(digits, p, F.lit(1)), c)), "")


def _ip_address(halves: Column) -> Column:
    return F.concat_ws(".", *(x.cast("int").cast("string") for h in "lr" for x in (halves[h] / 256, halves[h] % 256)))


def _email(entity: Column, key: str) -> Column:
    """Sixteen letters for the person and eight for the host, in a domain that nobody can own."""
    def letters(part: Column, count: int) -> Column:
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("email"), part), 256)
        return F.translate(F.substring(digest, 1, count), "0123456789", "ghijklmnop")
    folded = F.lower(entity)
    return F.concat(letters(folded, 16), F.lit("@"), letters(F.substring_index(folded, "@", -1), 8), F.lit(".example"))


def _credential(entity: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("credential"), entity), 512)
    new = F.rpad(digest, F.length(entity), digest)
    return F.when(entity == F.upper(entity), F.upper(new)).otherwise(new)


def _name(entity: Column, key: str) -> Column:
    """The same form of address with other names of its gender and the text's script.

    Given name and surname are replaced each by its own hash, so a surname stays the same with any given name.
    """
    words = F.split(entity, " ")
    given, surname = F.when(F.size(words) > 2, words[1]), F.element_at(words, -1)

    def made_up(part: str, name: Column, script: str, ending: str) -> Column:
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(part), F.lower(name)), 256)
        consonants, vowels = (F.translate(digest, "0123456789abcdef", x[script]) for x in (CONSONANTS, VOWELS))
        letters = [F.substring(x, 2 * i + at, 1) for i in range(SYLLABLES) for at, x in ((1, consonants), (2, vowels))]
        return F.when(name.isNotNull(), F.initcap(F.concat(*letters, F.lit(ending))))

    def named(script: str, gender: str) -> Column:
        return F.concat_ws(" ", words[0], made_up("given", given, script, GIVEN_ENDINGS[script][gender]),
                           made_up("surname", surname, script, SURNAME_ENDINGS[script][gender]))

    def of_gender(script: str) -> Column:
        return (F.when(words[0].rlike(rf"^{FEMALE}\.?$"), named(script, "female"))
                .when(words[0].rlike(rf"^{ANY}\.?$"), named(script, "any")).otherwise(named(script, "male")))

    return F.when(surname.rlike(r"\p{IsCyrillic}"), of_gender("cyrillic")).otherwise(of_gender("latin"))


def _surrogate(key: str) -> Callable[[Column], Column]:
    """Gives an entity's replacement."""
    def surrogate(halves: Column) -> Column:
        entity = halves["entity"]
        return (F.when(entity.contains("@"), _email(entity, key))
                .when(entity.rlike(f"^(?:{CREDENTIAL})$"), _credential(entity, key))
                .when(_is_ip(entity), _ip_address(halves))
                .when(halves["l"].isNotNull(), _number(halves))
                .otherwise(_name(entity, key)))
    return surrogate


def _mentions(people: Column) -> Column:
    """The pattern of entities and of the names of ``people`` without a form of address: in full, then surnames."""
    def either(names: Column) -> Column:
        return F.array_join(F.array_distinct(names), "|")

    full = F.transform(people, lambda p: F.regexp_replace(p, r"^\S+ ", ""))
    surnames = F.transform(people, lambda p: F.substring_index(p, " ", -1))
    return F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), either(full), F.lit("|"), either(surnames), F.lit(r")(?!\p{L})"))


def _mentioned(people: Column, new: Column) -> Callable[[Column], Column]:
    """Gives a name without a form of address as many of the last words of its person's surrogate as it has itself."""
    def mentioned(mention: Column) -> Column:
        person = F.filter(F.arrays_zip(people.alias("old"), new.alias("new")), lambda p: F.endswith(
            p["old"], F.concat(F.lit(" "), mention)))
        name = F.get(person, F.lit(0))["new"]
        return F.when(mention.contains(" "), F.substring_index(name, " ", -2)).otherwise(F.substring_index(name, " ", -1))
    return mentioned


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs``, all rows and columns, with the personal data in ``text`` replaced, and ``n_replaced``.

    Once a text names a person with a form of address, the full name and the surname are replaced wherever they stand in
    that text.  Different entities get different surrogates, in whichever text they occur; case does not tell apart names or e-mail
    addresses.  A number's surrogate may be a number that occurs elsewhere.  Texts without an entity stay as they are,
    null ones null.  A column of ``docs`` named ``n_replaced`` is replaced.
    """
    own = [c for c in docs.columns if c != "n_replaced"]
    rows = docs.select(whole_row(own), "text").withColumn("entities", F.array_distinct(F.coalesce(
        F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>")))).withColumn(
        "halves", F.transform("entities", _halves))
    for step in range(2 * ROUNDS):
        rows = rows.withColumn("halves", F.transform("halves", _moved(key, step)))
    rows = rows.withColumn("new", F.transform("halves", _surrogate(key)))

    # A text in which a person was found is searched again for that person's name alone.
    people = F.filter("entities", lambda e: e.rlike(f"^{NAME}$"))
    rows = rows.withColumn("pattern", F.when(F.size(people) > 0, _mentions(people)).otherwise(F.lit(ENTITY)))
    rows = rows.withColumn("found", F.when(F.size("entities") > 0, F.regexp_extract_all(
        "text", F.col("pattern"), F.lit(0))).otherwise(F.array().cast("array<string>")))
    mentioned = _mentioned(F.col("entities"), F.col("new"))
    replacements = F.transform("found", lambda x: F.coalesce(
        F.get("new", (F.array_position("entities", x) - 1).cast("int")), mentioned(x)))
    text = F.array_join(F.flatten(F.zip_with(F.split("text", F.col("pattern"), -1), replacements, lambda gap, s: F.array(
        gap, F.coalesce(s, F.lit(""))))), "")
    text = F.when(F.size("found") > 0, text).otherwise(F.col("text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in own),
                       F.size("found").alias("n_replaced"))


def pseudonymised_job(spark: SparkSession, root: str, key: str = "change me") -> DataFrame:
    """The texts of the whole ``documents`` table without personal data; pass a secret ``key`` of your own."""
    return pseudonymised(read_table(spark, root, "documents").select("doc_id", "text"), key)
