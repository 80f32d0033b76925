"""Replaces personal data in documents by made-up data of the same kind.

Equal entities get equal replacements everywhere, also when they are written differently, and
different entities get different ones, which are checked against each other and against all real
entities.  Replacements follow from a secret key, so they can't be traced back without it.  They keep
the format (separators, lengths, letter case), card and account numbers keep valid check digits, and
names keep their title, gender and script.  Each
word of a name has its own replacement, so a full name and a later surname alone still belong together,
and people who share only a part of their names stay apart.  Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.session import scratch_path
from starmart.sinks.datasets import exists
from starmart.sources.tables import read_table

#: Titles before a name, by gender.
TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"],
    "either": ["Dr", "Prof"],
}
#: Common given names by gender, which show a name without a title; none is also a common word or place.
GIVEN_NAMES = {
    "male": "Alexander Andreas Andrew Antoine Antonio Benjamin Brian Carlos Charles Daniel David Diego Edward Emmanuel Fernando François "
            "Frank Friedrich Georg George Hans Heinrich Henri Henry Jacques James Javier Jean Johann John Jorge José Joseph Juan Julien Karl "
            "Kevin Klaus Laurent Louis Luis Manuel Matthew Matthias Michael Michel Miguel Nicolas Pablo Paul Pedro Peter Philippe Pierre "
            "Richard Robert Sebastian Stefan Stephen Steven Thomas Timothy Wilhelm William Wolfgang",
    "female": "Alice Amélie Ana Andrea Angela Anna Anne Barbara Beatriz Birgit Brigitte Camille Carmen Carolina Catherine Claudia Deborah "
              "Élise Elizabeth Emily Emma Franziska Françoise Gabriele Hannah Heike Helen Inés Isabel Isabelle Jane Jennifer Jessica Julia "
              "Karen Katharina Laura Linda Lisa Lucía Margaret María Maria Marie Martina Mary Michelle Monika Nathalie Nicole Patricia Petra "
              "Rebecca Rosa Ruth Sabine Sandra Sarah Sofía Sophie Susan Susanne Ursula Valérie",
}
_ANY_TITLE = "|".join(t for own in TITLES.values() for t in own)
#: A name's title with further titles after it, which stay as they are.
TITLE = rf"\b(?:{_ANY_TITLE})\b\.?[ \u00A0](?:(?:Dr|Prof)\b\.?[ \u00A0])*+"
#: A word of a name: no next title, no "Junior", and without a genitive's 's.
NAME_WORD = (rf"(?!(?:{_ANY_TITLE}|Dr|Prof|Jr|Sr|Junior|Senior|I{{2,3}}|IV)(?!\p{{L}}))"
             r"\p{Lu}['’]?[\p{L}\p{M}]++(?:['’-](?!s(?!\p{L}))[\p{L}\p{M}]++){0,9}+")
#: What can stand before such a word: initials, and particles of surnames.
BEFORE_WORD = (r"(?:\p{Lu}(?:\.[ \u00A0-]?|[ \u00A0])){0,9}+(?:(?:van|von|vom|zu|zur|zum|der|den|dem|ter|ten|de|del|della|di|da|do|dos|das|du"
               r"|des|la|las|le|les|los|y|e|und|al|el|bin|ibn)[ \u00A0]|[dDlL]['’](?=\p{Lu})){0,4}+")
#: Given names by their first letter, so that a pattern tries few of them at each capital.
_BY_LETTER = "|".join(f"{first}(?:{'|'.join(name[1:] for name in own)})" for first, own in groupby(
    sorted(" ".join(GIVEN_NAMES.values()).split()), key=lambda name: name[0]))
#: The place before a given name that another word of the name follows.
GIVEN = rf"(?=[A-ZÉ])\b(?=(?:{_BY_LETTER})[ \u00A0]{BEFORE_WORD}{NAME_WORD})"
#: Words that show a bare number of 9 to 12 digits after them to be somebody's.
OWNERS_WORD = r"(?<=(?i:phone|tel|call|fax|mobile|account|konto|passport|ssn|ausweis|compte|cuenta|teléfono|téléphone)(?:\.? ?:| no\.?| number|\.)? {0,2})"
#: Countries by the length of their bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: What can stand between two digits of an international phone number.
_GAP = r"[ \u00A0\u202F()./-]{0,3}"
#: Country codes of phone numbers.
COUNTRY_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Phone numbers with a country code; where all have one length, a number after them isn't taken.
INTERNATIONAL = (rf"(?=\+)(?<![\d+])\+(?:1(?:{_GAP}\d){{10}}|3[34](?:{_GAP}\(0\))?(?:{_GAP}\d){{9}}|44(?:{_GAP}\(0\))?(?:{_GAP}\d){{10}}"
                 rf"|\d(?:{_GAP}(?!(?:\d{{1,3}}\.){{3}}\d)\d){{7,14}})(?!\d)")
#: Patterns of entities, in order of preference.
KINDS = {
    "email": r"(?<![^\s@<>()\[\]\",;:=|])[^\s@<>()\[\]\",;:=|]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "address": r"(?=\d)(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]{0,31}\d)(?!\d++(?![0-9A-Za-z]))[0-9A-Fa-f]{32,}(?![0-9A-Za-z])",
    "iban": r"(?=[A-Z]{2}\d)(?<![0-9A-Za-z])(?:" + "|".join(
        rf"(?:{own.replace(' ', '|')})\d\d(?:[ \u00A0-]?[0-9A-Z]){{{n - 4}}}" for n, own in IBAN_COUNTRIES.items()) + ")(?![0-9A-Za-z])",
    "phone": r"(?=[\d+(])(?:(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\d+])0[1-9](?:[ .-]\d\d){4}(?![ .-]?\d)|" + INTERNATIONAL + ")",
    "number": rf"(?=\d)(?<![\d.])(?:\d{{3}}-\d{{2}}-\d{{4}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{13,}}+|{OWNERS_WORD}\d{{9,12}}+)(?!\d)",
    "name": f"(?=[A-ZÉА-Я])(?:{TITLE}|{GIVEN}){BEFORE_WORD}{NAME_WORD}(?:[ \\u00A0]{BEFORE_WORD}{NAME_WORD}){{0,7}}+",
}
ENTITY = "|".join(KINDS.values())
#: One of these is in every text with an entity; looking for them is much faster than a pattern.
HINTS = ["@", *"0123456789", *[t for own in TITLES.values() for t in own]]
#: Syllables of made-up names, by script.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "lu", "ma", "ne", "pi", "ro", "su", "ta", "ve", "wi", "zo", "ka", "li"],
    "cyrillic": ["ба", "де", "фи", "го", "лу", "ма", "не", "пи", "ро", "су", "та", "ве", "ви", "зо", "ка", "ли"],
}
#: Last letters of made-up names, by script and gender.
ENDINGS = {("latin", "male"): "n", ("latin", "female"): "na", ("cyrillic", "male"): "н", ("cyrillic", "female"): "на"}
#: Capital letters that replace each other as initials: plain Latin, other Latin, Greek, Cyrillic.
INITIALS = ["".join(c for c in map(chr, range(*own)) if c.isupper())
            for own in ((0x41, 0x5B), (0xC0, 0x250), (0x370, 0x400), (0x400, 0x530))]
MOST_ATTEMPTS = 50


def _has_entity(text: Column) -> Column:
    hinted = reduce(or_, [text.contains(x) for x in HINTS]) | text.rlike(GIVEN)
    return F.coalesce(hinted & text.rlike(ENTITY), F.lit(False))


def _kind(value: Column) -> Column:
    kind = F.when(value.rlike("^[0-9]"), "number").otherwise("name")  # a bare number, known by the word before it
    for name in reversed([k for k in KINDS if k != "name"]):
        kind = F.when(value.rlike(f"^(?:{KINDS[name]})$"), F.lit(name)).otherwise(kind)
    return kind


def _name_words(value: Column) -> Column:
    return F.regexp_extract_all(F.regexp_replace(value, f"^{TITLE}", ""), F.lit(NAME_WORD), F.lit(0))


def _same(kind: Column, value: Column) -> Column:
    """What all ways to write an entity have in common: one text, or one for each word of a name."""
    digits = F.regexp_replace(value, r"\D", "")
    abroad = value.startswith("+") & ~digits.rlike(r"^1\d{10}$")
    phone = F.when(abroad, F.concat(F.lit("+"), F.regexp_replace(F.replace(value, F.lit("(0)")), r"\D", ""))).otherwise(F.right(digits, F.lit(10)))
    one = (F.when(kind == "phone", phone).when(kind == "number", digits)
           .when(kind == "iban", F.regexp_replace(value, "[^0-9A-Z]", ""))
           .when(kind == "address", value).otherwise(F.lower(value)))
    return F.when(kind == "name", F.array_distinct(F.transform(_name_words(value), F.lower))).otherwise(F.array(one))


def _is_female(value: Column) -> Column:
    titled = lambda gender: value.rlike("^(?:" + "|".join(TITLES[gender]) + r")\b")
    given = F.exists(F.slice(_name_words(value), 1, 1), lambda w: w.isin(GIVEN_NAMES["female"].split()))
    return titled("female") | (~titled("male") & given)


def _luhn(digits: Column) -> Column:
    """The sum that is a multiple of 10 for card numbers: every second digit from the right counts double."""
    weighed = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.coalesce(c.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(weighed, F.lit(0), lambda done, x: (done + x - F.when(x > 9, 9).otherwise(0)).cast("int"))


def _with_check_digits(kind: Column, same: Column, drawn: Column) -> Column:
    """A drawn card number or bank account with the check digits that belong to it."""
    body = drawn.substr(F.lit(1), F.length(drawn) - 1)
    card = F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
    country, account = F.left(drawn, F.lit(2)), drawn.substr(F.lit(5), F.length(drawn))
    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda done, c: F.when(
        c.rlike("[A-Z]"), (done * 100 + F.ascii(c) - 55) % 97).otherwise((done * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97).cast("int"))
    return (F.when(kind == "iban", F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account))
            .when(_is_card(kind, same), card).otherwise(drawn))


def _is_card(kind: Column, same: Column) -> Column:
    return (kind == "number") & F.length(same).between(13, 19) & (_luhn(same) % 10 == 0)


def _drawn(kind: Column, same: Column, key: str, attempt: int) -> Column:
    """The replacement of an entity, in its common form; that of a name's word has no ending yet."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, same, F.lit(str(attempt))), 256)
    more = F.concat(seed, F.sha2(seed, 256))
    number = lambda i, size=4: F.conv(F.substring(more, i, size), 16, 10).cast("int")
    # What stays of an entity: the country of a phone number or bank account, a trunk zero, a card's network.
    country = F.when(kind == "phone", F.regexp_extract(same, rf"^(?:\+{COUNTRY_CODE}|0)", 0)).when(
        kind == "iban", F.left(same, F.lit(2))).when(_is_card(kind, same), F.left(same, F.lit(1))).otherwise(F.lit(""))
    at = lambda i: F.conv(more.substr((i - 1) % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
    digits = F.concat(country, F.array_join(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(same) - F.length(country), F.lit(1))), lambda i: F.when(
            (kind == "iban") & same.substr(i + 2, F.lit(1)).rlike("[A-Z]"), F.char(65 + at(i) % 26)).otherwise((at(i) % 10).cast("string"))), ""))
    cyrillic = same.rlike(r"\p{IsCyrillic}")

    def name(script: str) -> Column:  # later attempts are longer, so that any number of names fits
        own = F.array(*[F.lit(x) for x in SYLLABLES[script]])
        return F.concat(*[F.get(own, number(4 * i + 1) % 16) for i in range(4 + attempt // 3)])

    return (F.when(kind == "email", F.concat(F.lit("u"), F.substring(seed, 1, 14), F.lit("@mail.example")))
            .when(kind == "address", F.concat_ws(".", *[(1 + number(i) % 254).cast("string") for i in (1, 5, 9, 13)]))
            .when(kind == "secret", F.repeat(seed, F.ceil(F.length(same) / 64).cast("int")).substr(F.lit(1), F.length(same)))
            .when(kind == "name", F.when(cyrillic, name("cyrillic")).otherwise(name("latin"))).otherwise(_with_check_digits(kind, same, digits)))


def _written_name(value: Column, drawn: Column, key: str) -> Column:
    """A name with its words replaced by `drawn`, a map, and its initials by other letters.

    The letters follow from the last word, so J. and K. of one surname stay apart.
    """
    title, words = F.regexp_extract(value, f"^{TITLE}", 0), _name_words(value)
    shift = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(F.element_at(words, -1))), 256), 1, 7), 16, 10).cast("int")

    def initial(c: Column) -> Column:
        new = c
        for own in INITIALS:
            at = F.position(c, F.lit(own)) + shift % (len(own) - 1)
            new = F.when(F.lit(own).contains(c) & (c != ""), F.lit(own).substr(at % len(own) + 1, F.lit(1))).otherwise(new)
        return new

    def word(old: Column) -> Column:
        script = lambda gender: F.when(old.rlike(r"\p{IsCyrillic}"), ENDINGS["cyrillic", gender]).otherwise(ENDINGS["latin", gender])
        new = F.concat(F.initcap(drawn[F.lower(old)]), F.when(_is_female(value), script("female")).otherwise(script("male")))
        return F.when(old == F.upper(old), F.upper(new)).otherwise(new)

    between = F.split(F.regexp_replace(value, f"^{TITLE}", ""), NAME_WORD, -1)
    return F.concat(title, F.array_join(F.flatten(F.zip_with(between, words, lambda gap, old: F.array(
        F.array_join(F.transform(F.split(gap, ""), initial), ""), F.coalesce(word(old), F.lit(""))))), ""))


def _written(kind: Column, value: Column, new: Column, key: str) -> Column:
    """An entity's replacement, written as the entity was; `new` maps common forms to replacements."""
    drawn = F.get(F.map_values(new), F.lit(0))
    # A trunk zero, as in +44 (0)20, is no part of the number and stays.
    shape, signs = F.replace(value, F.lit("(0)"), F.lit("(o)")), F.ltrim(drawn, F.lit("+"))
    n = F.length(F.regexp_replace(shape, "[^0-9A-Z]", ""))
    start = F.struct(F.lit("").alias("text"), (F.length(signs) - n).alias("at"))
    filled = F.aggregate(F.split(shape, ""), start, lambda done, c: F.when(c.rlike("^[0-9A-Z]$"), F.struct(
        F.concat(done["text"], F.when(done["at"] < 0, c).otherwise(signs.substr(done["at"] + 1, F.lit(1)))).alias("text"),
        (done["at"] + 1).alias("at"))).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at"))))
    upper = (value == F.upper(value)) & kind.isin("email", "secret")
    return (F.when(value.rlike("^[0-9]+$") & (kind == "number"), drawn)
            .when(kind.isin("phone", "number", "iban"), F.replace(filled["text"], F.lit("(o)"), F.lit("(0)")))
            .when(kind == "name", _written_name(value, new, key))
            .when(upper, F.upper(drawn)).otherwise(drawn))


def _dictionary(found: DataFrame, key: str, stored: str | None) -> DataFrame:
    """(kind, same, drawn): a distinct replacement for each distinct entity.

    Entities in the `stored` dictionary keep their replacements, and new ones are added to it.

    Of entities that would get equal replacements the smallest keeps it, and the others, as well as
    those whose replacement is a real entity, draw again until nothing is left to settle.
    """
    spark = found.sparkSession
    open_path = scratch_path(spark, "entities")
    found.select("kind", "same").distinct().write.parquet(open_path)
    real = spark.read.parquet(open_path)
    taken = real.select("kind", F.when(F.col("kind") == "name", F.regexp_replace("same", "(?:na?|на?)$", ""))
                        .otherwise(F.col("same")).alias("drawn"))
    known = spark.read.parquet(stored) if stored and exists(spark, stored) else None
    waiting, settled = real if known is None else real.join(known, ["kind", "same"], "left_anti"), known
    new_paths = []
    for attempt in range(MOST_ATTEMPTS):
        drawn = waiting.withColumn("drawn", _drawn(F.col("kind"), F.col("same"), key, attempt))
        free = (drawn.groupBy("kind", "drawn").agg(F.min("same").alias("same"))
                .join(taken, ["kind", "drawn"], "left_anti"))
        if settled is not None:
            free = free.join(settled, ["kind", "drawn"], "left_anti")
        path = scratch_path(spark, f"replacements-{attempt}")
        free.select("kind", "same", "drawn").write.parquet(path)
        new_paths.append(path)
        new = spark.read.parquet(path)
        settled = new if settled is None else settled.unionByName(new)
        waiting = real.join(settled, ["kind", "same"], "left_anti")
        if waiting.isEmpty():
            if stored:
                spark.read.parquet(*new_paths).write.mode("append").parquet(stored)
            return settled
    raise RuntimeError(f"some entities have no replacement of their own after {MOST_ATTEMPTS} attempts")


def replace_private_data(docs: DataFrame, key: str, into: str | None = None, dictionary: str | None = None) -> DataFrame:
    """Documents with personal data in `text` replaced; n_chars, if there, follows.

    docs: any table with `text`.  Other columns and all rows stay as they are; null texts stay null.
    With `into`, a column of that name gives the number of replaced places (0 for null texts).
    `dictionary` is a path at which replacements are kept, so that later documents with the same key give
    the same people the same names; it links them to their replacements, so guard it like the key.
    Documents without personal data are not shuffled.  An entity in very many documents is reduced
    to one row of the dictionary before its replacement is drawn.
    """
    spark, columns = docs.sparkSession, docs.columns
    text, entity = F.col("text"), F.lit(ENTITY)
    places = F.regexp_extract_all(text, entity, F.lit(0))
    value = F.col("value")
    path = scratch_path(spark, "entity-places")
    (docs.where(_has_entity(text)).select(F.xxhash64(text).alias("hash"), F.explode(F.array_distinct(places)).alias("value"))
     .distinct().withColumn("kind", _kind(value)).withColumn("same", F.explode(_same(F.col("kind"), value))).write.parquet(path))
    found = spark.read.parquet(path)
    drawn = found.join(_dictionary(found, key, dictionary), ["kind", "same"]).groupBy("hash", "value", "kind").agg(
        F.map_from_entries(F.collect_list(F.struct("same", "drawn"))).alias("drawn"))
    pairs = drawn.select("hash", F.struct("value", _written(F.col("kind"), value, F.col("drawn"), key).alias("new")).alias("pair"))
    new_of = pairs.groupBy("hash").agg(F.map_from_entries(F.collect_list("pair")).alias("new of the text"))
    new = F.col("new of the text")
    changed = F.array_join(F.flatten(F.zip_with(F.split(text, ENTITY, -1), places, lambda gap, old: F.array(
        gap, F.coalesce(F.try_element_at(new, old), F.lit(""))))), "")
    counted = lambda n: {into: n.cast("int")} if into else {}
    length = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in columns else {}
    private = docs.where(_has_entity(text)).withColumn("hash of the text", F.xxhash64(text)).join(
        new_of, F.col("hash of the text") == new_of["hash"])
    private = private.withColumns({"text": changed} | counted(F.size(places))).withColumns(length)
    names = [f"`{c}`" for c in dict.fromkeys([*columns, *([into] if into else [])])]
    plain = docs.where(~_has_entity(text)).withColumns(counted(F.lit(0)))
    return plain.select(*names).unionAll(private.select(*names))


def private_data_report(spark: SparkSession, data_dir: str, key: str = "report") -> DataFrame:
    """Every document with its personal data replaced, and how many places that changed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_private_data(docs, key, into="n_replaced")
