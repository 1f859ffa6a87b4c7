"""Personal data replaced by keyed surrogates of the same type and format.

Detected are e-mail addresses, phone, card, bank account and social security numbers, IPv4
addresses, access tokens and keys, and names after a title. Each has an identity (a phone number's digits, an address in lower case, a
surname), and a keyed hash of the identity gives its surrogate. One person or account therefore
has one surrogate in all documents and spellings. Surrogates that two identities share, or that
are themselves someone's identity, are drawn again until all are distinct.

Everything is done with built-in functions. Only documents with personal data are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.graph import pinned, unused_name
from martkit.sources.tables import read_table

#: Titles that introduce a name, by gender.
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
#: Given names of surrogates, by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Simon"),
    ("latin", "female"): ("Ada", "Bianca", "Clara", "Diana", "Emma", "Flora", "Helena", "Iris", "Laura", "Maria", "Nora", "Sofia"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Лев", "Олег"),
    ("cyrillic", "female"): ("Алла", "Вера", "Дарья", "Инна", "Лидия", "Мария", "Нина", "Ольга"),
}
#: Syllables of surrogate surnames, one for each hexadecimal digit.
SYLLABLES = {
    "latin": "ba be bi bo da de di do la le li lo ma me mi mo".split(),
    "cyrillic": "ба бе би бо да де ди до ла ле ли ло ма ме ми мо".split(),
}

#: Most digits of a phone number behind its country's code.
NATIONAL_DIGITS = 10

_TITLES = MALE_TITLES + FEMALE_TITLES
#: A title whose first letter is tested before anything else, as most positions of a text fail there.
_TITLE = "(?=[" + "".join(sorted({t[0] for t in _TITLES})) + r"])(?<!\p{L})(?:" + "|".join(_TITLES) + r")\.? \p{Lu}"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9][A-Za-z0-9-]{0,62}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "token": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    "account": r"(?=[A-Z]{2}[0-9]{2})(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}(?: ?[0-9]{4}){2,6}(?: ?(?=[A-Z]{0,3}[0-9])[0-9A-Z]{1,4}){0,2}(?![0-9A-Za-z])",
    "key": r"(?=AKIA|gh)(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36})(?![0-9A-Za-z])",
    "social": r"(?=[0-9]{3}-[0-9]{2}-)(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])|\+[0-9]{8,15}(?![0-9A-Za-z])",
    "name": rf"{_TITLE}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(PATTERNS.values())


def _may_hold_any(text: Column) -> Column:
    """A quick test that every text with personal data passes."""
    return F.coalesce(text.rlike("[0-9@]") | text.rlike(_TITLE), F.lit(False))


def kind_of(entity: Column) -> Column:
    """The type of a detected entity."""
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()), F.lit("token"))


def _identity(kind: Column, entity: Column) -> Column:
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return (
        # A phone number is the same with and without its country's code.
        F.when(kind == "phone", F.regexp_extract(digits, f"[0-9]{{1,{NATIONAL_DIGITS}}}$", 0))
        .when(kind.isin("card", "social"), digits)
        .when(kind == "account", F.replace(entity, F.lit(" "), F.lit("")))
        .when(kind == "name", F.regexp_extract(entity, r"(\p{L}+)$", 1))
        .when(kind.isin("ip", "key"), entity)
        .otherwise(F.lower(entity))
    )


def _check_digit(body: Column) -> Column:
    """The digit that makes a card number valid behind ``body``."""
    places = F.transform(F.split(F.reverse(body), ""), lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(places, F.lit(0), lambda t, d: t + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0))))
    return ((10 - total % 10) % 10).cast("string")


def _account(country: Column, body: Column) -> Column:
    """An account number whose two check digits are right: as a number, it leaves 1 when divided by 97."""

    def digit(rest: Column, c: Column) -> Column:
        value = F.conv(c, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    rest = F.aggregate(F.split(F.concat(body, country, F.lit("00")), ""), F.lit(0), digit)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), body)


def _drawn(key: str, kind: Column, identity: Column, attempt: Column) -> Column:
    """The surrogate of an identity at some attempt."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, attempt.cast("string")), 256)
    size = F.length(identity)
    digits = F.translate(seed, "abcdef", "135790")
    number = F.concat(F.substring(identity, 1, 1), F.substring(digits, 2, 63)).substr(F.lit(1), size)
    body, last = number.substr(F.lit(1), size - 1), identity.substr(size, F.lit(1))
    valid = last == _check_digit(identity.substr(F.lit(1), size - 1))
    octet = [F.conv(F.substring(seed, 2 * i + 1, 2), 16, 10) for i in range(4)]

    def surname(script: str) -> Column:
        table = F.array(*map(F.lit, SYLLABLES[script]))
        parts = [F.get(table, F.conv(F.substring(seed, i, 1), 16, 10).cast("int")) for i in range(1, 13)]
        # Names that keep clashing get longer, so that there are always enough.
        return F.initcap(F.concat(*parts[:6], F.when(attempt > 2, F.concat(*parts[6:])).otherwise("")))

    def alike(c: Column, i: Column) -> Column:
        letter = F.translate(seed.substr(i + 1, F.lit(1)), "0123456789abcdef", "ABCDEFGHIJKLMNOP")
        return F.when(c.rlike("[0-9]"), digits.substr(i + 1, F.lit(1))).when(c.rlike("[A-Z]"), letter).otherwise(F.lower(letter))

    # The first four characters of keys and account numbers name their kind, or the country and check digits.
    code = F.array_join(F.transform(F.split(F.substring(identity, 5, 60), ""), alike), "")

    return (
        F.when(kind == "card", F.when(valid, F.concat(body, _check_digit(body))).otherwise(number))
        .when(kind.isin("phone", "social"), number)
        .when(kind == "key", F.concat(F.substring(identity, 1, 4), code))
        .when(kind == "account", _account(F.substring(identity, 1, 2), code))
        .when(kind == "ip", F.concat_ws(".", *octet))
        .when(kind == "email", F.concat(F.translate(F.substring(seed, 1, 14), "0123456789", "ghijklmnop"), F.lit("@example.com")))
        .when(kind == "name", F.when(identity.rlike(r"^\p{IsCyrillic}"), surname("cyrillic")).otherwise(surname("latin")))
        .otherwise(F.substring(seed, 1, 64).substr(F.lit(1), size))
    )


def _rendered(kind: Column, entity: Column, drawn: Column) -> Column:
    """``drawn`` in the format of ``entity``; digits before those that ``drawn`` replaces stay."""

    def laid(replaced: str) -> Column:
        def count(text: Column) -> Column:
            return F.length(F.regexp_replace(text, f"[^{replaced}]", ""))

        code = count(entity) - F.length(drawn)

        def place(c: Column, i: Column) -> Column:
            at = count(entity.substr(F.lit(1), i + 1)) - code
            return F.when(c.rlike(f"[{replaced}]") & (at > 0), drawn.substr(at, F.lit(1))).otherwise(c)

        return F.array_join(F.transform(F.split(entity, ""), place), "")

    title, given = F.regexp_extract(entity, r"^(\S+) ", 1), F.regexp_extract(entity, r"^\S+ (\p{L}+) \p{L}+$", 1)
    gender = F.when(F.regexp_replace(title, r"\.", "").isin(*MALE_TITLES), "male").otherwise("female")
    script = F.when(entity.rlike(r"\p{IsCyrillic}+$"), "cyrillic").otherwise("latin")
    names = F.coalesce(*(F.when((script == s) & (gender == g), F.array(*map(F.lit, names))) for (s, g), names in GIVEN_NAMES.items()))
    first = F.when(given != "", F.get(names, F.pmod(F.xxhash64(drawn, given), F.size(names)).cast("int")))
    return (
        F.when(kind.isin("phone", "card", "social"), laid("0-9"))
        .when(kind == "account", laid("0-9A-Z"))
        .when(kind == "name", F.concat_ws(" ", title, first, drawn))
        .when((kind == "token") & entity.rlike("[A-F]"), F.upper(drawn))
        .otherwise(drawn)
    )


def _distinct_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """``(kind, identity, drawn)`` with no ``drawn`` twice and none that is an identity itself."""
    now = identities.withColumn("attempt", F.lit(0))
    while True:
        drawn = pinned(now.withColumn("drawn", _drawn(key, F.col("kind"), F.col("identity"), F.col("attempt"))))
        claims = drawn.select("kind", F.col("drawn").alias("value"), F.struct("attempt", "identity").alias("by"))
        own = drawn.select("kind", F.col("identity").alias("value"), F.struct(F.lit(-1).alias("attempt"), "identity").alias("by"))
        firsts = claims.union(own).groupBy("kind", "value").agg(F.count("*").alias("n"), F.min("by").alias("first"))
        clashes = pinned(firsts.where("n > 1").select("kind", F.col("value").alias("drawn"), F.col("first").alias("first")))
        if clashes.isEmpty():
            return drawn.drop("attempt")
        lost = F.col("first").isNotNull() & ((F.col("first.attempt") < 0) | (F.col("first.identity") != F.col("identity")))
        now = drawn.join(clashes, ["kind", "drawn"], "left").select("kind", "identity", (F.col("attempt") + lost.cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``; rows and columns stay as they are.

    The same ``secret`` gives the same surrogates in a corpus; without it they can't be traced
    back. Texts without personal data, empty and NULL ones included, are returned unchanged.
    """
    found = F.when(_may_hold_any(F.col(text)), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    row = F.xxhash64(key, text)
    hits = docs.select(row.alias("_row"), found.alias("_found")).where(F.size("_found") > 0)
    entities = hits.select("_row", F.explode(F.array_distinct("_found")).alias("entity"))
    entities = entities.withColumn("kind", kind_of(F.col("entity")))
    entities = pinned(entities.withColumn("identity", _identity(F.col("kind"), F.col("entity"))).distinct())
    drawn = _distinct_surrogates(entities.select("kind", "identity").distinct(), secret)
    named = entities.join(drawn, ["kind", "identity"])
    named = named.select("_row", "entity", _rendered(F.col("kind"), F.col("entity"), F.col("drawn")).alias("surrogate"))
    tables = pinned(named.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_surrogates")))

    code, surrogates = unused_name(docs, "_row"), unused_name(docs, "_surrogates")
    marked = docs.withColumn(code, row)
    touched = _may_hold_any(F.col(text))
    changed = marked.where(touched).join(tables.toDF(code, surrogates), code, "left")
    between = F.split(text, ANY, -1)
    matches = F.concat(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.array(F.lit("")))
    pieces = F.zip_with(between, matches, lambda p, m: F.concat(p, F.coalesce(F.get(F.array(F.col(surrogates)[m]), F.lit(0)), m)))
    changed = changed.withColumn(text, F.when(F.col(surrogates).isNull(), F.col(text)).otherwise(F.array_join(pieces, "")))
    return marked.where(~touched).select(*docs.columns).union(changed.select(*docs.columns))


#: Stands for a key that a production run reads from its secret store.
DEMO_SECRET = "replace-me"


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), DEMO_SECRET)
