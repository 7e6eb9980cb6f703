"""Credentials in texts: known shapes, and random-looking strings found by entropy.

Known shapes are assignments of a password-like name, access keys and long hexadecimal
runs. Besides them, every candidate string (a long unbroken run of key characters) is
scanned with a sliding window: the counts of the characters in the window are updated as
one character enters and one leaves, and the Shannon entropy follows from those counts. The
candidate counts as a secret if some window reaches the threshold of the candidate's
character class, and no allow-list pattern covers it.

Everything runs as SQL expressions. Spans are ``kind:start:end`` in code points, end
exclusive. Offsets come from splitting a text at its matches: a match starts after all
earlier pieces and matches.

Defined results: null and empty texts have no spans. Input columns are kept; the new ones
replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with one start.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGN_LEAST = 6

#: Matches whose places are added up at once.
BLOCK = 256

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy in bits of a 20-character window, by character class. Twenty random
#: characters reach about 3.3 (hexadecimal) and 4.0 bits (letters and digits) on average;
#: words and numbers written together stay below.
CLASSES = (("hex", r"^[0-9a-fA-F]+$", 3.0), ("base36", r"^([0-9A-Z]+|[0-9a-z]+)$", 3.6), ("base64", r".", 3.8))
#: Strings that look random and are no secrets: anything without digits or without letters
#: (words, rulers, numbers), universally unique identifiers, and paths.
ALLOWED = (r"^[^0-9]+$", r"^[^A-Za-z]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^/?([a-z0-9_-]+/)+[a-z0-9_-]*$")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _spans(text: Column, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Array of ``(start, rank, kind, end, match)`` for the matches of ``pattern``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("hit")), lambda p: F.struct(F.length(p["gap"]).alias("gap"), p["hit"].alias("hit")))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,match:string>>")
    start = lambda state, p: (state["at"] + p["gap"]).cast("int")
    end = lambda state, p: (start(state, p) + F.length(p["hit"])).cast("int")
    span = lambda state, p: F.struct(start(state, p).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end(state, p).alias("end"), p["hit"].alias("match"))
    add = lambda state, p: F.struct(end(state, p).alias("at"), F.concat(state["found"], F.array(span(state, p))).alias("found"))
    after = lambda at: F.struct(at.cast("int").alias("at"), empty.alias("found"))

    def placed(pairs: Column) -> Column:
        """Adding to a list copies it, so matches are added in blocks, and the blocks joined once."""
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(pairs) - 1, F.lit(0)) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda n: F.slice(pairs, n * BLOCK + 1, F.lit(BLOCK)))
        one = lambda done, block: F.concat(done, F.array(F.aggregate(block, after(F.element_at(done, -1)["at"]), add)))
        return F.flatten(F.transform(F.aggregate(blocks, F.array(after(F.lit(0))), one), lambda done: done["found"]))

    # Bound by a lambda, the pairs are taken from the text once and not once a block.
    found = F.transform(F.array(F.filter(sizes, lambda p: p["hit"].isNotNull())), placed)[0]
    found = F.filter(found, keep) if keep else found
    return F.when(text.rlike(pattern), found).otherwise(empty)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters.

    Keeps the count of each character in the window and ``total``, the sum of
    ``c * log2(c)`` over the counts; a step changes two counts, and the entropy is
    ``log2(window) - total / window``, so the least total gives the highest entropy."""
    weight = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))

    def enter(state: Column, at: Column) -> Column:
        code = F.get(state["codes"], at)
        count = F.get(state["counts"], code)
        return F.struct(
            state["codes"].alias("codes"),
            F.transform(state["counts"], lambda c, i: F.when(i == code, c + 1).otherwise(c)).alias("counts"),
            (state["total"] + weight(count + 1) - weight(count)).alias("total"),
            state["least"].alias("least"),
        )

    def leave(state: Column, at: Column) -> Column:
        code = F.get(state["codes"], at)
        count = F.get(state["counts"], code)
        return F.struct(
            state["codes"].alias("codes"),
            F.transform(state["counts"], lambda c, i: F.when(i == code, c - 1).otherwise(c)).alias("counts"),
            (state["total"] + weight(count - 1) - weight(count)).alias("total"),
            state["least"].alias("least"),
        )

    note = lambda state: F.struct(
        state["codes"].alias("codes"), state["counts"].alias("counts"), state["total"].alias("total"),
        F.least(state["least"], state["total"]).alias("least"),
    )
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.struct(
        codes.alias("codes"), F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
        F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"),
    )
    filled = F.aggregate(F.sequence(F.lit(0), F.lit(window - 1)), start, enter)
    steps = F.filter(F.sequence(F.lit(window), F.greatest(F.length(value), F.lit(window))), lambda at: at < F.length(value))
    # note() reads its state more than once, so each step is bound by a fold of its own.
    moved = lambda state, at: F.aggregate(F.array(at - window), F.aggregate(F.array(at), state, enter), leave, note)
    least = F.aggregate(steps, F.aggregate(F.array(F.lit(0)), filled, lambda state, _: note(state)), moved)["least"]
    return F.log2(F.lit(float(window))) - least / F.lit(float(window))


def _random_looking(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    least = F.lit(CLASSES[-1][2])
    for _, pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(value) >= least)


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known`` and ``spans``: arrays of ``(start, rank, kind, end, match)`` ordered by
    start, then kind. ``known`` holds the known shapes; ``spans`` adds random-looking strings
    that no known span touches."""
    whole = F.coalesce(F.col(text), F.lit(""))
    value = lambda s: F.regexp_extract(s["match"], ASSIGN, 2)
    known = F.array_sort(
        F.concat(
            _spans(whole, ASSIGN, "assign", 0, lambda s: F.length(value(s)) >= ASSIGN_LEAST),
            _spans(whole, ACCESS, "access", 1),
            _spans(whole, HEX, "hex", 2),
        )
    )
    random = _spans(whole, CANDIDATE, "entropy", 3, lambda s: _random_looking(s["match"]))
    return (
        df.withColumn("known", known)
        .withColumn("_random", random)
        .withColumn(
            "spans",
            F.array_sort(F.concat("known", F.filter("_random", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))),
        )
        .drop("_random")
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
