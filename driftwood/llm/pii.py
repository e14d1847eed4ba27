"""Personal data replaced by keyed surrogates of the same kind and format.

One person's data get one surrogate wherever they occur and however they are
punctuated, and different data get different ones. A surrogate is drawn from a
keyed hash; if two originals draw the same, all but one draw again, each time
from more surrogates.

Names are found by their titles and replaced word by word, so "Mr. John Smith",
"Mr. Smith" and a bare "Smith" in the same document stay one person. A name
that is also a common word is therefore replaced there as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table, stored

MEN = r"Mr\.?|Herrn?|Monsieur|Señor|господин"
WOMEN = r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|госпожа"
#: What may stand between a title and a name's words and stays as it is.
LINKS = r"Dr\.?|Prof\.?|Professor|Doktor|President|Präsident|von|van|vom|zu|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn"
WORD = rf"(?!(?:{MEN}|{WOMEN}|{LINKS})(?!\p{{L}}))(?:\p{{Lu}}['’])?\p{{Lu}}\p{{L}}+"
_BETWEEN = rf"(?:(?:{LINKS}) |\p{{Lu}}\. ?)*+"
#: A title with up to four words of a name, initials and particles among them.
TITLED = rf"(?<!\p{{L}})(?:{MEN}|{WOMEN}) {_BETWEEN}{WORD}(?:[ -]{_BETWEEN}{WORD}){{0,3}}(?!\p{{L}})"
#: Calling codes of one and of two digits; all others have three.
CALLING = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
#: Kinds of personal data but names, in the order in which they are tried at each place.
PATTERNS: dict[str, str] = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    # With a calling code; in groups of 3, 3 and 4 digits; in five pairs; with an area code that begins with 0.
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ ./-]?\d){5,11}"
             r"|(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{5,8})(?!\d)",
}
DATA = "|".join(f"(?:{p})" for p in PATTERNS.values())
ANY = f"{DATA}|{TITLED}"
#: Sixteen syllables each, one for each hexadecimal digit of a hash.
LATIN = "ba be bo da de di la le lo ma mi mo na ne ra ro".split()
CYRILLIC = "ба бе бо да де ди ла ле ло ма ми мо на не ра ро".split()


def _entities(text: Column) -> Column:
    """The regular expression of a text's personal data: the words of its
    titled names count wherever they stand, also in capitals."""
    titled = F.regexp_extract_all(text, F.lit(TITLED), F.lit(0))
    words = F.array_distinct(F.flatten(F.transform(titled, lambda name: F.regexp_extract_all(
        name, F.lit(rf"(?<!\p{{L}}){WORD}"), F.lit(0)))))
    return F.when(F.size(words) == 0, F.lit(DATA)).otherwise(F.concat(
        F.lit(rf"{DATA}|(?<!\p{{L}})(?=\p{{Lu}})(?:"), F.array_join(F.array_union(words, F.transform(words, F.upper)), "|"),
        F.lit(r")(?!\p{L})")))


def _kind(entity: Column) -> Column:
    found = F.when(entity.rlike(f"^(?:{PATTERNS['email']})$"), "email")
    for kind, pattern in list(PATTERNS.items())[1:]:
        found = found.when(entity.rlike(f"^(?:{pattern})$"), kind)
    return found.otherwise("name")


#: The ending by which Russian family names of women differ.
_FEMININE = r"(?i)(?<=[оеё]в|[иы]н)а$"


def _core(entity: Column, kind: Column) -> Column:
    """What stays the same however the data are written: lower-case addresses
    and names, bare digits, phone numbers without calling code and first zeros."""
    digits = F.regexp_replace(entity, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(entity, rf"^\+(?:{CALLING}|\d{{3}})", ""), r"^\D*0+|\D", "")
    return (F.when(kind == "email", F.lower(entity)).when(kind == "ip", entity).when(kind == "phone", national)
            .when(kind == "name", F.lower(F.regexp_replace(entity, _FEMININE, ""))).otherwise(digits))


def _like(text: Column, digest: Column) -> Column:
    """Letters and digits replaced by others from a hexadecimal digest."""
    def other(char: Column, i: Column) -> Column:
        drawn = F.conv(F.substr(digest, i * 3 % 60 + 1, F.lit(4)), 16, 10).cast("int")
        return (F.when(char.rlike("[0-9]"), (drawn % 10).cast("string"))
                .when(char.rlike("[a-z]"), F.substr(F.lit("abcdefghijklmnopqrstuvwxyz"), drawn % 26 + 1, F.lit(1)))
                .otherwise(char))
    return F.array_join(F.transform(F.split(text, ""), other), "")


def _surrogate(kind: Column, core: Column, attempt: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, core, attempt.cast("string")), 256)
    host = F.regexp_extract(core, r"@(.*)\.[a-z]+$", 1)
    host_digest = F.sha2(F.concat_ws("\n", F.lit(key), F.lit("host"), host), 256)  # colleagues stay colleagues
    email = F.concat(_like(F.regexp_extract(core, "^[^@]*", 0), digest),
                     F.substr(F.reverse(digest), F.lit(1), attempt), F.lit("@"), _like(host, host_digest),
                     F.regexp_extract(core, r"\.[a-z]+$", 0))

    def octet(text: Column, i: Column) -> Column:  # as many digits as before, then more, in the end any octet
        drawn = F.conv(F.substr(digest, i * 4 + 1, F.lit(4)), 16, 10).cast("int")
        size = F.length(text) + attempt
        return (F.when(attempt > 2, drawn % 256).when(size >= 3, 100 + drawn % 156).when(size == 2, 10 + drawn % 90)
                .otherwise(1 + drawn % 9)).cast("string")

    def syllables(of: list[str]) -> Column:
        return F.array_join(F.transform(
            F.sequence(F.lit(1), F.least(4 + attempt, F.lit(64))), lambda i: F.get(F.array(*map(F.lit, of)), F.conv(
                F.substr(digest, i, F.lit(1)), 16, 10).cast("int"))), "")

    # Area codes don't start with 0 or 1.
    phone = F.concat((2 + F.conv(F.substr(digest, F.lit(1), F.lit(4)), 16, 10).cast("int") % 8).cast("string"),
                     _like(F.substr(core, F.lit(2)), F.substr(digest, F.lit(5))))
    return (F.when(kind == "email", email)
            .when(kind == "ip", F.array_join(F.transform(F.split(core, r"\."), octet), "."))
            .when(kind == "phone", phone)
            .when(kind == "name", F.when(core.rlike(r"\p{IsCyrillic}"), F.concat(syllables(CYRILLIC), F.lit("нов")))
                  .otherwise(syllables(LATIN)))
            .otherwise(_like(core, digest)))


def _written_like(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the original's punctuation, calling code and capitals."""
    def digit(char: Column, i: Column) -> Column:
        after = F.length(F.regexp_replace(F.substr(entity, i + 1), r"\D", ""))  # digits from here on
        place = F.length(surrogate) - after + 1
        return F.when(char.rlike("[0-9]") & (place > 0), F.substr(surrogate, place, F.lit(1))).otherwise(char)
    return (F.when(kind == "email", F.when(entity == F.upper(entity), F.upper(surrogate)).otherwise(surrogate))
            .when(kind == "ip", surrogate)
            .when(kind == "name", F.when((entity == F.upper(entity)), F.upper(surrogate)).otherwise(F.concat(
                F.initcap(surrogate), F.when(entity.rlike(_FEMININE), "а").otherwise(""))))
            .otherwise(F.array_join(F.transform(F.split(entity, ""), digit), "")))


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, core, surrogate`` for each kind and core, no surrogate twice and
    none equal to an original."""
    known = stored(entities.select("kind", "core").distinct(), "pii-entities")
    drawn = known.withColumn("attempt", F.lit(0))
    done: DataFrame | None = None
    while True:
        drawn = stored(drawn.withColumn("surrogate", _surrogate(
            F.col("kind"), F.col("core"), F.col("attempt"), key)), "pii-surrogates")
        taken = known.select("kind", F.col("core").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("core").alias("core"))
        good = first.join(taken, ["kind", "surrogate"], "left_anti")
        kept = drawn.join(good, ["kind", "surrogate", "core"], "left_semi").select("kind", "core", "surrogate")
        done = stored(kept if done is None else done.union(kept), "pii-surrogates")
        drawn = stored(drawn.join(done, ["kind", "core"], "left_anti").drop("surrogate")
                       .withColumn("attempt", F.col("attempt") + 1), "pii-surrogates")
        if drawn.isEmpty():
            return done


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` for every row of ``docs`` (doc_id, text);
    other columns are ignored.

    E-mail and IP addresses, phone, card and social security numbers, and the
    words of titled names are replaced, everything else stays as it is, initials
    included; null texts stay null. The same key gives the same surrogates for the same table. Repeated
    rows stay repeated.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(rows.filter(F.col("text").rlike(ANY))
                   .select("doc_id", F.xxhash64("text").alias("hash"),
                           F.regexp_extract_all("text", _entities(F.col("text")), F.lit(0)).alias("entities")).distinct(), "pii-found")
    each = (found.select("doc_id", "hash", F.posexplode("entities").alias("place", "entity"))
            .withColumn("kind", _kind(F.col("entity"))).withColumn("core", _core(F.col("entity"), F.col("kind"))))
    new = (each.join(_distinct_surrogates(each, key), ["kind", "core"])
           .groupBy("doc_id", "hash").agg(F.array_sort(F.collect_list(F.struct("place", _written_like(
               F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new")))).alias("new")))
    pieces = F.split("text", _entities(F.col("text")), -1)
    changed = F.array_join(F.zip_with(pieces, F.col("new.new"), lambda piece, x: F.concat(piece, F.coalesce(x, F.lit("")))), "")
    return (rows.withColumn("hash", F.xxhash64("text")).join(new, ["doc_id", "hash"], "left")
            .select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(changed).alias("text"),
                    F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_replaced")))


def pseudonymized_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with surrogates for personal data. Pass a secret key for
    data that leave the house: whoever knows it can test guesses."""
    return pseudonymized(read_table(spark, folder, "documents"), key)
