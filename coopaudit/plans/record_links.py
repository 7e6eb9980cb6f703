"""People registered twice under differing national IDs, found by probabilistic record linkage.

Records that may be one person meet in two passes, so that an error in one field can't hide
them: by national ID with any one digit masked, and by birth date with two words of the name.
At most ten IDs share a masked ID, so these blocks don't grow with the number of members.

Each pair that meets is reduced to how its fields agree. Expectation-maximisation learns how
often each field agrees for one person and for two, without any known pairs. It learns from the
pairs that met by ID, since those who met by name and birth date agree in these by design. The
result gives every pattern of agreement its probability. Only the patterns' counts reach the
driver, and there are fewer than a hundred patterns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopaudit.functions import normalize_id
from coopaudit.plans.common import conform

MEMBER_RECORD_LINKS = "record_a bigint, record_b bigint, probability double"

#: An ID that more records share was made up to fill the field, and counts as missing.
MOST_SHARING = 10

#: Levels of agreement per field, the best first, with the share of pairs expected at each: for
#: records of one person, then for those of two who happened to meet.
FIELDS = {
    "name": {"equal": (0.45, 0.001), "one letter": (0.5, 0.001), "other": (0.05, 0.998)},
    "birth": {"equal": (0.95, 0.05), "other": (0.05, 0.95)},
    "gender": {"equal": (0.95, 0.5), "other": (0.05, 0.5)},
}
#: How much likelier one person is than two at each agreement of the IDs, against IDs that differ
#: in one digit.
ID_ODDS = {"equal": 15.0, "one digit": 1.0, "other": 0.1, None: 0.3}
#: Pairs that the expectations above count for.
PRIOR_PAIRS = 20
#: Share of pairs that is one person, before any is seen.
PRIOR_SHARE = 0.05
ROUNDS = 200

ACCENTED, PLAIN = "áàäâãéèëêíìïîóòöôõúùüûñç", "aaaaaeeeeiiiiooooouuuunc"


def plain_name(name: Column) -> Column:
    """Lower case, without accents and repeated spaces."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), r"\s+", " "))


def one_digit_masked(number: Column) -> Column:
    """The ID once per digit, with that digit hidden."""
    places = F.sequence(F.lit(1), F.length(number))
    return F.transform(places, lambda n: F.concat(F.substring(number, F.lit(1), n - 1), F.lit("?"), F.substring(number, n + 1, F.length(number))))


def word_pairs(name: Column) -> Column:
    """Every two different words of a name, or the name itself if it has only one."""
    words = F.array_sort(F.array_distinct(F.split(name, " ")))
    pairs = F.flatten(F.transform(words, lambda a: F.transform(F.filter(words, lambda b: b > a), lambda b: F.concat_ws(" ", a, b))))
    return F.when(F.size(words) > 1, pairs).otherwise(words)


def comparable(records: DataFrame) -> DataFrame:
    """Records with normalized fields and the hashed keys under which they meet others."""
    rows = records.select(
        F.col("record_id").cast("long").alias("record"), normalize_id("identification").alias("id"), plain_name(F.col("full_name")).alias("name"),
        F.col("birth_date").alias("birth"), F.lower("gender").alias("gender"),
    )
    shared = rows.groupBy("id").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > MOST_SHARING).select("id", F.lit(True).alias("made_up"))
    rows = rows.join(shared, "id", "left").withColumn("id", F.when(F.col("made_up").isNull(), F.col("id"))).drop("made_up")
    by_id = F.transform(one_digit_masked(F.col("id")), lambda k: F.xxhash64(k))
    by_birth = F.transform(word_pairs(F.col("name")), lambda k: F.xxhash64("birth", k))
    none = F.array().cast("array<bigint>")
    known_birth = F.when(F.col("birth").isNotNull() & (F.col("name") != ""), by_birth)
    return rows.withColumn("keys", F.array_distinct(F.concat(F.coalesce(by_id, none), F.coalesce(known_birth, none))))


def agreement(field: str) -> Column:
    """Level at which a pair agrees in ``field``; NULL when either side is missing."""
    a, b = F.col(f"{field}_a"), F.col(f"{field}_b")
    near = {"id": "one digit", "name": "one letter"}.get(field)
    level = F.when(a == b, "equal")
    if near:
        # A wrong letter on either side makes two.
        level = level.when(F.levenshtein(a, b, 1 if field == "id" else 2) >= 0, near)
    return F.when(a.isNotNull() & b.isNotNull(), level.otherwise("other"))


def learn_probabilities(patterns: list[tuple[tuple, int]]) -> list[float]:
    """Probability of one person for each pattern of agreement (ID first, then ``FIELDS``), from
    the patterns' counts. A missing field tells nothing."""
    by_id = np.array([n if p[0] in ("equal", "one digit") else 0 for p, n in patterns], float)
    columns = list(zip(*[p for p, _ in patterns]))
    odds = np.log([ID_ODDS[level] for level in columns[0]])
    seen = [np.array([[level == name for name in levels] for level in column], float) for levels, column in zip(FIELDS.values(), columns[1:])]
    expected = [np.array(list(levels.values())).T for levels in FIELDS.values()]
    rates, share = expected, PRIOR_SHARE
    for _ in range(ROUNDS):
        evidence = odds + np.log(share / (1 - share)) + sum(s @ np.log(r[0] / r[1]) for s, r in zip(seen, rates))
        chance = 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))
        share = (by_id @ chance + PRIOR_PAIRS * PRIOR_SHARE) / (by_id.sum() + PRIOR_PAIRS)
        found = [np.stack([(by_id * chance) @ s, (by_id * (1 - chance)) @ s]) + PRIOR_PAIRS * e for s, e in zip(seen, expected)]
        rates = [f / f.sum(1, keepdims=True) for f in found]
    return chance.tolist()


def link_records(records: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of records held to be one person with a probability of at least ``least``.

    ``records`` has ``record_id`` (unique), ``identification``, ``full_name``, ``gender`` and
    ``birth_date``; ids only name the pairs."""
    compared_fields = ["id", *FIELDS]
    rows = comparable(records).checkpoint()
    met = rows.select(F.explode("keys").alias("key"), F.struct(*rows.columns).alias("row"))
    pairs = met.withColumnRenamed("row", "a").join(met.withColumnRenamed("row", "b"), "key").where("a.record < b.record")
    # A pair may share several keys; it counts under the lowest.
    pairs = pairs.where(F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("key"))
    sides = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("record", *compared_fields)]
    levels = [agreement(field).alias(field) for field in compared_fields]
    compared = pairs.select(*sides).select("record_a", "record_b", *levels).checkpoint()
    counted = [(tuple(r[f] for f in compared_fields), r["count"]) for r in compared.groupBy(*compared_fields).count().collect()]
    counted.sort(key=str)
    likely = {p: c for (p, _), c in zip(counted, learn_probabilities(counted) if counted else []) if c >= least}
    if not likely:
        return conform(compared.limit(0).withColumn("probability", F.lit(0.0)), MEMBER_RECORD_LINKS)
    name = F.concat_ws("|", *[F.coalesce(f, F.lit("-")) for f in compared_fields])
    known = F.create_map(*[F.lit(x) for p, c in likely.items() for x in ("|".join(level or "-" for level in p), c)])
    return conform(compared.withColumn("probability", known[name]).where("probability IS NOT NULL"), MEMBER_RECORD_LINKS)
