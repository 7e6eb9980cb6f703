"""Personal data replaced by surrogates of the same type.

E-mail and IP addresses, phone, card, account and social-security numbers, and names behind
a title are found by pattern. Where a text names a person with a title, the words of the name are
replaced in all of that text, so that a later mention doesn't give the person away. Each distinct entity gets a surrogate derived from a secret
key: digits for digits, letters for letters, a valid card number for a valid one, a name of
the same gender, script and word count. The same entity gets the same surrogate in every
document and in whatever format it is written, and two entities never share one:
candidates are checked against each other, against earlier surrogates and against every
real entity, and those that collide are derived anew until none is left.

Everything runs as SQL expressions. Texts are only shuffled if they hold an entity, and then
by a key that spreads equal texts; the entity table holds each entity once.

Defined results: null and empty texts stay as they are. All columns are kept, only the text
changes. Repeated rows get equal texts. Column names that begin with ``_pii`` are reserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Госпожа"
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|Господин"
OTHER_TITLES = "Dr|Prof|Professor|Доктор"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}"
#: A word of a name: a hyphen or an apostrophe goes on only before a capital letter.
NAME_WORD = r"\p{L}+(?:['-]\p{Lu}\p{L}*)*"
#: Kind and pattern, the first that fits wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,6}\.\p{L}{2,24}",
    "ip": rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])",
    "ipv6": r"(?<![\p{L}0-9:])(?=[0-9a-fA-F:]*[0-9])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}0-9:])",
    "card": r"(?<![0-9+.,-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "phone": r"\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}(?![0-9])|(?<![0-9.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])|(?<![0-9.,] ?)[0-9]{3} [0-9]{3} [0-9]{4}(?! ?[0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "account": r"(?<![\p{L}0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}0-9])",
    "name": rf"(?<!\p{{L}})(?:{TITLES})\.? \p{{Lu}}[\p{{L}}'-]{{1,30}}(?: \p{{Lu}}[\p{{L}}'-]{{1,30}}){{0,2}}",
}
ENTITY = "|".join(PATTERNS.values())
TITLE = rf"^(?:{TITLES})\.? "

#: Given names by script and gender; "n" fits any.
GIVEN = {
    "latin": {
        "f": "Alice Bella Clara Diana Elena Flora Greta Helena Irene Julia Karla Laura Marta Nora Olivia Paula Rita Sofia Teresa Vera".split(),
        "n": "Alex Andrea Charlie Chris Dominique Jamie Kim Luca Mika Noa Robin Sam Sascha Toni".split(),
        "m": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Kurt Leon Martin Nils Oscar Paul Ralf Simon Tomas Victor".split(),
    },
    "cyrillic": {
        "f": "Алиса Вера Галина Дарья Елена Ирина Марина Нина Ольга Софья".split(),
        "n": "Саша Женя Валя Шура Слава".split(),
        "m": "Антон Борис Виктор Глеб Денис Иван Максим Олег Павел Роман".split(),
    },
}
#: First, middle and last parts of surnames by script.
SURNAME = {
    "latin": ("Bar Cor Dal Fen Gar Hol Kel Lam Mar Nor Pel Ros Sel Tor Val Wes".split(), "a e i o en el er in or un".split(), "by dale den ford land ley man son ton well".split()),
    "cyrillic": ("Бар Вор Гал Дем Зор Кал Лаз Мор Нар Пол".split(), "а е и о ан ар ен ин он ор".split(), "к л м н р с т ш".split()),
}


def _array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _code(digest: Column, at: Column) -> Column:
    """A number below 4096 from the hexadecimal digest; ``at`` counts from 0."""
    return F.conv(F.substring(digest, (at % 61 + 1).cast("int"), F.lit(3)), 16, 10).cast("int")


def _pick(words: Column, digest: Column, at: int) -> Column:
    return F.element_at(words, (_code(digest, F.lit(at)) % F.size(words) + 1).cast("int"))


def _reshape(value: Column, digest: Column) -> Column:
    """Digits for digits and letters for letters of either case; the rest stays."""
    letter = lambda code, first: F.char(F.lit(ord(first)) + code % 26)
    return F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when(c.rlike("[0-9]"), (_code(digest, i) % 10).cast("string"))
            .when(c.rlike("[A-Z]"), letter(_code(digest, i), "A"))
            .when(c.rlike(r"\p{L}"), letter(_code(digest, i), "a"))
            .otherwise(c),
        ),
        "",
    )


def _check_sum(digits: Column) -> Column:
    """The card-number check sum modulo 10; 0 if the last digit is right."""
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))),
        F.lit(0), lambda total, d: total + d,
    ) % 10


def may_hold_entities(text: Column) -> Column:
    """A cheap test that every text with an entity passes, so that most texts skip the patterns."""
    hint = text.contains("@") | text.rlike(r"[0-9]{3}|[0-9]\.[0-9]{1,3}\.[0-9]|[0-9]{2}-[0-9]|\([0-9]{2}|\+[0-9]|[0-9a-fA-F]::?[0-9a-fA-F]{1,4}")
    for title in TITLES.split("|"):
        hint = hint | text.contains(title)
    return hint


def kind_of(hit: Column) -> Column:
    """The kind of a match: the first pattern that fits it whole."""
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(hit.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def canonical(hit: Column, kind: Column) -> Column:
    """What all spellings of an entity share. Names keep their gender in front."""
    bare = F.regexp_replace(hit, TITLE, "")
    gender = F.when(hit.rlike(rf"^(?:{FEMALE_TITLES})\.? "), "f").when(hit.rlike(rf"^(?:{MALE_TITLES})\.? "), "m").otherwise("n")
    return (
        F.when(kind.isin("email", "ip", "ipv6"), F.lower(hit))
        .when(kind == "name", F.concat_ws(" ", gender, F.lower(bare)))
        .otherwise(F.upper(F.regexp_replace(hit, r"[^\p{L}0-9]", "")))
    )


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The candidate that ``key`` gives an entity at an attempt."""
    digest = lambda of: F.sha2(F.concat_ws("\x1f", F.lit(key), kind, of, attempt.cast("string")), 256)
    own = digest(entity)
    number = lambda at: _code(own, F.lit(at)) % 256
    # Addresses come from the reserved range, beyond a few attempts from any.
    first = F.when(attempt < 4, number(0) % 15 + 240).otherwise(number(0) % 223 + 1)
    ip = F.concat_ws(".", first.cast("string"), *[number(at).cast("string") for at in (4, 8, 12)])
    # From the range of local addresses.
    ipv6 = F.concat_ws(":", F.concat(F.lit("fd"), F.substring(own, 1, 2)), *[F.substring(own, 3 + 4 * n, 4) for n in range(7)])
    mail = F.concat(_reshape(F.substring_index(entity, "@", 1), own), F.lit("@"), _reshape(F.lit("aaaaaaa"), F.reverse(own)), F.lit(".example.com"))
    body = _reshape(entity, own)
    short = F.substring(body, F.lit(1), F.length(body) - 1)
    card = F.concat(short, ((10 - _check_sum(F.concat(short, F.lit("0"))) + F.when(_check_sum(entity) == 0, 0).otherwise(1)) % 10).cast("string"))
    # The country code of a phone number, of one digit as it is unknown, and of an account stay.
    phone = F.concat(F.substring(entity, 1, 1), F.substring(body, F.lit(2), F.length(body)))
    account = F.concat(F.substring(entity, 1, 2), F.substring(body, F.lit(3), F.length(body)))

    def name(script: str) -> Column:
        words = F.slice(F.split(entity, " "), F.lit(2), F.size(F.split(entity, " ")) - 1)
        names = {gender: _array(words) for gender, words in GIVEN[script].items()}
        given = F.when(entity.startswith("f "), names["f"]).when(entity.startswith("m "), names["m"]).otherwise(names["n"])
        part = lambda d, at: F.concat(*[_pick(_array(parts), d, at + 3 * i) for i, parts in enumerate(SURNAME[script])])
        ending = F.lit("ова") if script == "cyrillic" else F.lit("")
        male = F.lit("ов") if script == "cyrillic" else F.lit("")
        last = lambda d: F.concat(part(d, 0), F.when(attempt > 0, F.concat(F.lit("-"), part(d, 20))).otherwise(""), F.when(attempt > 1, part(d, 40)).otherwise(""), F.when(entity.startswith("f "), ending).otherwise(male))
        return F.array_join(F.transform(words, lambda w, i: F.when(i == F.size(words) - 1, last(digest(w))).otherwise(_pick(given, digest(w), 0))), " ")

    return (
        F.when(kind == "ip", ip).when(kind == "ipv6", ipv6).when(kind == "email", mail).when(kind == "card", card).when(kind == "phone", phone)
        .when(kind == "account", account).when(kind == "social", body)
        .when(entity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    )


def render(hit: Column, kind: Column, chosen: Column) -> Column:
    """The surrogate in the format of the match: its separators, or its title."""
    place = lambda i: F.length(F.regexp_replace(F.substring(hit, F.lit(1), i + 1), r"[^\p{L}0-9]", ""))
    filled = F.array_join(
        F.transform(F.split(hit, ""), lambda c, i: F.when(c.rlike(r"[\p{L}0-9]"), F.substring(chosen, place(i), F.lit(1))).otherwise(c)), ""
    )
    return F.when(kind.isin("email", "ip", "ipv6"), chosen).when(kind == "name", F.concat(F.regexp_extract(hit, TITLE, 0), chosen)).otherwise(filled)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)`` for distinct ``(kind, entity)``, no surrogate twice."""
    waiting, settled, attempt = entities, None, 0
    while True:
        candidates = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.lit(attempt), key))
        taken = entities.select("kind", F.regexp_replace("entity", "^[fmn] ", "").alias("_low"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", F.lower("surrogate").alias("_low")))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity")) == 1
        real = taken.distinct().withColumn("_taken", F.lit(True))
        judged = (
            candidates.withColumns({"_first": first, "_low": F.lower("surrogate")})
            .join(real, ["kind", "_low"], "left")
            .withColumn("_fits", F.col("_first") & F.col("_taken").isNull())
            .drop("_low", "_first", "_taken").checkpoint()
        )
        fits = judged.where("_fits").drop("_fits")
        settled = fits if settled is None else settled.unionByName(fits)
        waiting = judged.where("NOT _fits").select("kind", "entity")
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_personal_data(df: DataFrame, key: str, text: str = "text", spread: str = "doc_id") -> DataFrame:
    """``df`` with every entity in ``text`` replaced by its surrogate under ``key``.

    ``spread`` names a column that differs between most rows; it keeps copies of one text from
    meeting in one task."""
    hits = F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))
    marked = df.withColumn("_pii_key", F.md5(F.concat_ws("\x1f", F.col(spread).cast("string"), F.col(text))))
    has = may_hold_entities(F.col(text)) & F.col(text).rlike(ENTITY)
    found = marked.where(has).select("_pii_key", F.explode(F.array_distinct(hits)).alias("hit"))
    found = found.withColumn("kind", kind_of(F.col("hit"))).withColumn("entity", canonical(F.col("hit"), F.col("kind"))).checkpoint()
    chosen = assign_surrogates(found.select("kind", "entity").distinct(), key)
    news = found.join(chosen, ["kind", "entity"]).withColumn("new", render(F.col("hit"), F.col("kind"), F.col("surrogate"))).checkpoint()

    def per_text(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.groupBy("_pii_key").agg(F.map_from_entries(F.collect_set(F.struct("hit", "new"))).alias(name))

    # Words of the names in a text, each with one surrogate there.
    bare = lambda c: F.split(F.regexp_replace(c, TITLE, ""), " ")
    words = news.where("kind = 'name'").select("_pii_key", F.explode(F.arrays_zip(bare(F.col("hit")).alias("hit"), bare(F.col("new")).alias("new"))).alias("pair"))
    words = words.select("_pii_key", "pair.*").groupBy("_pii_key", "hit").agg(F.min("new").alias("new"))
    whole = per_text(news, "_pii_new").join(per_text(words, "_pii_words"), "_pii_key", "left")

    pieces = F.arrays_zip(F.split(F.col(text), ENTITY).alias("gap"), hits.alias("hit"))
    parts = lambda gap: F.regexp_extract_all(gap, F.lit(rf"{NAME_WORD}|[^\p{{L}}]+"), F.lit(0))
    renamed = lambda gap: F.array_join(F.transform(parts(gap), lambda w: F.coalesce(F.element_at("_pii_words", w), w)), "")
    gap = lambda p: F.when(F.col("_pii_words").isNull(), p["gap"]).otherwise(renamed(p["gap"]))
    rebuilt = F.array_join(F.transform(pieces, lambda p: F.concat(gap(p), F.coalesce(F.element_at("_pii_new", p["hit"]), F.lit("")))), "")
    changed = marked.where(has).join(whole, "_pii_key").withColumn(text, rebuilt)
    return changed.select(*df.columns).unionByName(df.where(~has | F.col(text).isNull()))
