"""Personal data replaced by keyed surrogates, in Spark's own expressions.

Addresses, telephone and card numbers, network addresses, secrets and names
after a title are found by one pattern. Each gets a surrogate of the same type
and format, drawn from a keyed digest of its plain form, so that a person or
number keeps one surrogate in all texts and spellings. A check over the whole
corpus gives another surrogate where two would be the same."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.sources.storage import shared_folder
from copurchase.sources.tables import table

MALE = r"Mr|Sir|Herr|Monsieur|Señor|Господин"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
NEUTRAL = r"Dr|Prof|Professor|Doctor|Doktor|Docteur|Доктор|Mx|Rev"
_OWN = r"\p{L}\p{N}"

#: One word of a name, as in Smith, McDonald, O'Brien and Smith-Jones, and one or
#: more titles before a name.
WORD = r"\p{Lu}\p{L}*+(?:['’-]\p{Lu}\p{L}*+|['’]\p{L}{3,}+)*+"
TITLES = rf"(?:(?:{MALE}|{FEMALE}|{NEUTRAL})\.? )+"

#: Words in a row that may be a name, with titles or without.
NAMES = rf"(?<![{_OWN}])(?:{TITLES})?{WORD}(?: {WORD})*+"

#: What announces a secret. As a part of other words (monkey) it doesn't.
_KEYWORD = r"(?:(?<!\p{L})(?:api|auth|access|secret)?(?:token|secret|password|key|TOKEN|SECRET|PASSWORD|KEY)|Token|Secret|Password|Key)"

#: A secret of 16 characters or more, whole: in quotes up to white space or the next
#: quote, else up to white space or a mark that the text around it needs. Marks that
#: end a sentence aren't part of it, and a ruled line is none.
_SECRET = r"(?=[_./+=-]*+[A-Za-z0-9])(?:(?<=[\"'])[^\s\"']{16,}|[^\s\"'<>&,;(){}\[\]]{16,})(?<![.!?:])"

#: What is found, by type, in the order of trial. Each starts at a boundary, and all
#: but secrets have bounded parts, so long texts without one cost a single pass.
#: Secrets come first, as one may hold what looks like an address.
PATTERNS = {
    "secret": r"(?=[A-Za-z0-9_./+=-]{16})(?<=" + _KEYWORD + r"\s{0,2}[:=]\s{0,2}[\"']?)" + _SECRET,
    "email": rf"(?<![{_OWN}._%+-])[{_OWN}._%+-]{{1,64}}+@[{_OWN}-]{{1,63}}+(?:\.[{_OWN}-]{{1,63}}+){{1,8}}",
    "ip": r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{N}]|\.[0-9])",
    "card": r"(?<![\p{L}\p{N}])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![\p{L}\p{N}])"
    r"|(?<![\p{L}\p{N}+.-])(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3,4}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}]|[.-][0-9])",
    "name": rf"(?<![{_OWN}]){TITLES}{WORD}(?: {WORD})*+",
}
ANY = "|".join(PATTERNS.values())

#: A text without any of these holds nothing that the patterns find.
HINT = rf"[0-9@]|[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Pp]assword|PASSWORD|[Kk]ey|KEY|{MALE}|{FEMALE}|{NEUTRAL}"


def entity_type(value: Column) -> Column:
    """The type of a string that the pattern found, names aside."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(value.rlike(f"^(?:{PATTERNS['email']})$"), "email")
        .when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip")
        .when((digits == 16) & value.rlike("^[0-9 -]+$"), "card")
        .when((digits < 16) & value.rlike(r"^[+(]?[0-9][0-9 .()-]*$"), "phone")
        .otherwise("secret")
    )


def entities(match: Column) -> Column:
    """What a match of the pattern consists of: value, kind and gender. A name is
    one entity for each word, so that each stays the same wherever it stands. All
    but the last word of a name take the gender of the title."""
    words = F.split(F.regexp_replace(match, f"^{TITLES}", ""), " ")
    gender = F.when(match.rlike(rf"^(?:{FEMALE})\b"), "female").when(match.rlike(rf"^(?:{MALE})\b"), "male").otherwise("")
    named = F.transform(words, lambda w, i: F.struct(w.alias("value"), F.lit("name").alias("kind"), F.when(i < F.size(words) - 1, gender).otherwise("").alias("gender")))
    other = F.array(F.struct(match.alias("value"), entity_type(match).alias("kind"), F.lit("").alias("gender")))
    return F.when(match.rlike(f"^{TITLES}"), named).otherwise(other)


def plain(value: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(value, "[^0-9]", "")).when(kind == "secret", value).otherwise(F.lower(value))


def digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\0", F.lit(key), *parts), 512)


def drawn(stream: Column, n: Column) -> Column:
    """The n-th number (from 1) of a digest, 0 to 65535; it starts anew after 31."""
    return F.conv(F.substring(stream, ((n - 1) % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def respelt() -> Column:
    """``value`` with digits and letters replaced by others of the same kind, case
    and script. Everything else stays, and so do a first digit or country code and
    the end of a domain. An address's domain has a digest of its own, so that
    colleagues keep a common one."""
    at = F.when(F.col("kind") == "email", F.instr("value", "@")).otherwise(0)
    end = F.length("value") - F.length(F.substring_index("value", ".", -1))

    def character(c: Column, before: Column) -> Column:
        i = before + 1
        # Secrets have one spelling and may be long, so their characters are not counted anew for each.
        letters_so_far = F.length(F.regexp_replace(F.substring("value", F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        rank = F.when(F.col("kind") == "secret", i).otherwise(letters_so_far)
        number = F.when((at > 0) & (i > at), drawn(F.col("domain"), i - at)).otherwise(drawn(F.col("stream"), rank))
        letter = F.substring("letters", number % F.length("letters") + 1, F.lit(1))
        stays = ((at > 0) & (i > end)) | (F.col("kind").isin("card", "phone") & (rank == 1))
        return (
            F.when(stays | ~c.rlike(r"[\p{L}\p{N}]"), c)
            .when(c.rlike(r"\p{N}"), (number % 10).cast("string"))
            .when(c.rlike(r"\p{Lu}"), F.upper(letter))
            .otherwise(letter)
        )

    return F.array_join(F.transform(F.split("value", ""), character), "")


def name_word(stream: Column, cyrillic: Column, ending: Column) -> Column:
    """A pronounceable name in Latin or Cyrillic letters."""

    def syllable(n: int) -> Column:
        a, b = drawn(stream, F.lit(2 * n - 1)), drawn(stream, F.lit(2 * n))
        latin = F.concat(F.substring(F.lit("bdfgklmnprstvz"), a % 14 + 1, F.lit(1)), F.substring(F.lit("aeiou"), b % 5 + 1, F.lit(1)))
        return F.when(cyrillic, F.translate(latin, "bdfgklmnprstvzaeiou", "бдфгклмнпрствзаеиоу")).otherwise(latin)

    return F.initcap(F.concat(*(syllable(n) for n in range(1, 5)), ending))


def with_check_digit(card: Column, value: Column) -> Column:
    """The last digit set so that the card number passes the Luhn check if ``value`` does."""

    def luhn(number: Column) -> Column:
        digits = F.regexp_replace(number, "[^0-9]", "")

        def weight(i: Column) -> Column:
            d = F.substring(digits, i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

        return F.aggregate(F.transform(F.sequence(F.lit(1), F.lit(16)), weight), F.lit(0), lambda a, b: a + b) % 10

    last = F.substring(card, -1, 1).cast("int")
    fixed = F.pmod(last - luhn(card) + luhn(value), F.lit(10)).cast("string")
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), fixed)


def with_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add to value, kind, gender, plain and attempt the entity's replacement,
    another one for each attempt."""
    value, again = F.col("value"), F.col("attempt").cast("string")
    letters = (
        F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "abcdef")
        .when(value.rlike(r"\p{IsCyrillic}"), "абвгдежзиклмнопрстуфхцчшэюя")
        .when(value.rlike(r"\p{IsGreek}"), "αβγδεζηθικλμνξοπρστυφχψω")
        .otherwise("abcdefghijklmnopqrstuvwxyz")
    )
    drawn_from = entities.withColumns(
        {
            "stream": digest(key, F.col("kind"), F.col("plain"), again),
            "domain": digest(key, F.lower(F.substring_index("value", "@", -1))),
            "letters": letters,
        }
    )
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (drawn(F.col("stream"), i) % 254 + 1).cast("string"))
    cyrillic, gender = value.rlike(r"\p{IsCyrillic}"), F.col("gender")
    ending = F.when(gender == "female", F.when(cyrillic, "на").otherwise("na")).when(gender == "male", F.when(cyrillic, "н").otherwise("n")).otherwise("")
    name = name_word(F.col("stream"), cyrillic, ending)
    special = F.when(F.col("kind") == "ip", F.array_join(octets, ".")).when(F.col("kind") == "name", name)
    made = drawn_from.withColumn("surrogate", F.coalesce(special, respelt()))
    checked = F.when(F.col("kind") == "card", with_check_digit(F.col("surrogate"), value)).otherwise(F.col("surrogate"))
    return made.select("value", "kind", "gender", "plain", "attempt", checked.alias("surrogate"))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """One surrogate for each value and kind, no two alike and none a value of the corpus.

    Spellings of one entity share a plain form and count as one. Where entities
    meet in a surrogate, the first keeps it and the others draw again."""
    value, kind = F.col("value"), F.col("kind")
    known = values.select("value", "kind", plain(value, kind).alias("plain"), F.lit(0).alias("attempt"), "gender")
    # The spellings of an entity have one gender, too.
    genders = known.groupBy("kind", "plain").agg(F.max("gender").alias("gender"))
    known = known.drop("gender").join(genders, ["kind", "plain"]).distinct().checkpoint()
    originals = known.select("kind", F.col("plain").alias("result"), F.lit(True).alias("real")).distinct()
    while True:
        made = with_surrogates(known, key).withColumn("result", plain(F.col("surrogate"), kind)).checkpoint()
        owners = made.groupBy("kind", "result").agg(F.min("plain").alias("owner"))
        judged = made.join(owners, ["kind", "result"]).join(originals, ["kind", "result"], "left")
        again = F.col("real").isNotNull() | (F.col("plain") != F.col("owner"))
        if judged.filter(again).isEmpty():
            return made.select("value", "kind", "surrogate")
        known = judged.select("value", "kind", "gender", "plain", (F.col("attempt") + again.cast("int")).alias("attempt"))


def replaced_matches(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """The text with every match of the pattern changed by a function."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by surrogates that depend on ``key``.

    A name is known by a title before it. From then on its words are replaced
    wherever the same text has them, with a title or without.

    Returns all columns of ``docs`` with the new text, and n_replaced. Texts
    without personal data stay as they are, null and empty ones included, and
    repeated rows are treated alike. An empty table gives an empty result. The
    same key gives the same surrogates; who lacks it can't link them back."""
    spark = docs.sparkSession
    shared_folder(spark)
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    found = F.when(hinted, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    # Copies of a text are one here, so a common one doesn't count many times.
    own = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(found)).alias("match"))
    own = own.select("text_hash", F.inline(entities(F.col("match")))).distinct().checkpoint()
    table_ = surrogate_table(own.select("value", "kind", "gender").distinct(), key)
    pair, named = F.struct("value", "surrogate"), F.col("kind") == "name"
    own = own.select("text_hash", "value", "kind").distinct().join(table_, ["value", "kind"]).groupBy("text_hash").agg(
        F.map_from_entries(F.collect_list(F.when(~named, pair))).alias("others"), F.map_from_entries(F.collect_list(F.when(named, pair))).alias("names")
    )
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")  # keeps other columns' names apart
    # Texts in which nothing can be found are dealt out evenly, whatever they hold.
    rows = docs.select(F.when(hinted, F.xxhash64("text")).otherwise(F.xxhash64(F.rand(3))).alias("text_hash"), row).join(own, "text_hash", "left")
    text, others, names = F.col("row.text"), F.col("others"), F.col("names")

    def renamed(run: Column) -> Column:
        return F.array_join(F.transform(F.split(run, " "), lambda w: F.coalesce(F.try_element_at(names, w), w)), " ")

    once = F.when(F.size(others) > 0, replaced_matches(text, ANY, lambda v: F.coalesce(F.try_element_at(others, v), v))).otherwise(text)
    twice = F.when(F.size(names) > 0, replaced_matches(F.col("once"), NAMES, renamed)).otherwise(F.col("once"))
    n_others = F.when(F.size(others) > 0, F.size(F.filter(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: F.map_contains_key(others, v)))).otherwise(0)
    runs = F.regexp_extract_all("once", F.lit(NAMES), F.lit(0))
    n_names = F.when(F.size(names) > 0, F.size(F.filter(runs, lambda r: F.exists(F.split(r, " "), lambda w: F.map_contains_key(names, w))))).otherwise(0)
    done = rows.withColumns({"once": once, "n_others": n_others}).withColumns({"twice": twice, "n_replaced": F.col("n_others") + n_names})
    return done.select(*(F.col("twice").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), "n_replaced")


def surrogate_key() -> str:
    """The secret in the environment variable SURROGATE_KEY, or else one for this
    run alone."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with all personal data replaced by surrogates."""
    return replace_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"), surrogate_key())
