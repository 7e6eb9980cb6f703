"""Vector codes, language prediction and conversation tries against plain Python versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from coopaudit.llm import language, prefix_trie, vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, code string, error long"


def codes_by_brute_force(vectors, parts, entries, rounds):
    """Codebooks and ``(code, error)`` per vector, with Python's own integers."""
    whole = [[[int(np.floor(1024 * x)) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)] for v in vectors]
    books = [[row[p] for row in whole[:entries]] for p in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [closest(row[p], book)[1] for row in whole]
            books[p] = [
                [sum(column) // held.count(n) for column in zip(*[row[p] for row, h in zip(whole, held) if h == n])] if n in held else entry
                for n, entry in enumerate(book)
            ]
    found = [[closest(row[p], book) for p, book in enumerate(books)] for row in whole]
    return books, [("".join(f"{n:02x}" for _, n in row), sum(d for d, _ in row)) for row in found]


@pytest.mark.parametrize("size", [1, 90_000])  # the larger one needs several limbs
def test_vector_codes_equal_plain_integer_arithmetic(spark, size):
    draw = random.Random(3)
    vectors = [[draw.uniform(-size, size) for _ in range(8)] for _ in range(40)]
    vectors += [vectors[0], [0.0] * 8, [-0.0001] * 8]
    odd = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 4]
    rows = [(n, v, 1, "x", 7) for n, v in enumerate([*vectors, *odd])]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, VECTORS).repartition(5)
    books = vector_codes.fit(df, parts=4, entries=6, rounds=3)
    expected, codes = codes_by_brute_force(vectors, 4, 6, 3)
    assert books.tolist() == expected
    found = vector_codes.encode(df, books).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == dict(enumerate(codes))
    assert found[0].label == 1
    decoded = vector_codes.decode(codes[3][0], books) * 1024
    assert ((decoded - np.floor(1024 * np.array(vectors[3]))) ** 2).sum() == codes[3][1]


def test_exact_products_beyond_the_range_of_floats():
    a = np.array([[2**30 + 1, -(2**30) - 3], [5, -7]])
    b = np.array([[2**29 + 1, 2**29 - 1], [-(2**30), 1]])
    assert vector_codes.exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]


def test_vector_codes_of_an_empty_table(spark):
    df = spark.createDataFrame([(1, None, None, None, None)], VECTORS)
    for table in (df, df.limit(0)):
        books = vector_codes.fit(table)
        assert vector_codes.encode(table, books).collect() == []


# Made-up languages: each draws its words from letters of its own mixture.
LETTERS = {"aa": "abcdea", "bb": "abfghb", "cc": "жзикла", "dd": "漢字仮名交"}


def text_in(lang, draw, words=30):
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 7))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    draw = random.Random(5)
    rows = [(n, text_in(lang, draw), lang, "x", True) for n, lang in enumerate(list(LETTERS) * 40)]
    schema = "doc_id long, text string, lang string, score string, ambiguous boolean"
    model = language.fit(spark.createDataFrame([*rows, (900, None, "aa", "", False), (901, "abc", None, "", False)], schema))
    tests = [(n, text_in(lang, draw), lang, "x", True) for n, lang in enumerate(list(LETTERS) * 10)]
    odd = [(100, None), (101, ""), (102, " 12 !? "), (103, text_in("bb", draw, 200_000)), (104, "漢" * 3), (104, "漢" * 3)]
    found = language.predict(spark.createDataFrame([*tests, *[(i, t, None, None, None) for i, t in odd]], schema), model).collect()
    assert all(r.language == r.lang and 0.5 < r.score <= 1 for r in found if r.doc_id < 100)
    assert {r.doc_id: r.language for r in found if r.doc_id >= 100} == {100: "und", 101: "und", 102: "und", 103: "bb", 104: "dd"}
    assert len(found) == 46
    # Half of one language and half of another is a close call.
    mixed = text_in("aa", draw, 300) + " " + text_in("bb", draw, 300)
    assert model.predict(mixed)[1] < model.predict(text_in("aa", draw, 600))[1]


def test_languages_when_little_is_known(spark):
    schema = "text string, lang string"
    nothing = language.fit(spark.createDataFrame([("words", None)], schema))
    single = language.fit(spark.createDataFrame([("words", "en")], schema))
    assert nothing.predict("words") == ("und", 0.0, False) and single.predict("mots") == ("en", 1.0, False)
    assert language.predict(spark.createDataFrame([], schema), single).collect() == []


@pytest.mark.parametrize("languages", [2, 4, 5, 6, 40])
def test_codewords_differ_enough_to_mend_wrong_bits(languages):
    code = language.codewords(languages)
    apart = [(code[i] != code[j]).sum() for i in range(languages) for j in range(i)]
    assert min(apart) >= max(1, code.shape[1] // 4) and all(len(set(column)) == 2 for column in code.T)


def trie_by_brute_force(rows):
    talks = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            key = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
            talks.setdefault(conv, []).append((turn is not None, turn or 0, key, role, text))
    talks = {c: [t[3:] for t in sorted(turns)] for c, turns in talks.items()}
    members, below = {}, {}
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members.setdefault(tuple(talks[conv][:depth]), []).append(conv)
    done = {}
    for node in sorted(members, key=len, reverse=True):
        held, under = members[node], below.get(node, [])
        if node:
            below.setdefault(node[:-1], []).append(node)
        saved = (len(held) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c in held if len(talks[c]) == len(node))
        done[node] = (
            held[0], len(node), members[node[:-1]][0] if node else None, len(held), len(under), sum(done[n][5] for n in under) or 1,
            saved + sum(done[n][6] for n in under), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(done.values(), key=str)


TURNS = "conv_id long, turn long, role string, text string, depth string"


def test_tries_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 4)  # many pieces per list of ids
    draw = random.Random(9)
    rows = []
    for conv in range(60):
        rows += [(conv, turn, draw.choice(["user", None]), draw.choice(["", "yes", "no é😀"]), "x") for turn in range(draw.choice([1, 2, 3, 4, 9]))]
    rows += [(conv, turn, "user", "common", "x") for conv in range(60, 90) for turn in range(3)]  # one very common conversation
    rows += [(90, turn, "user", str(turn // 40), "x") for turn in range(130)] + [(91, turn, "user", str(turn // 40), "x") for turn in range(101)]
    rows += [(92, None, "user", "first", "x"), (92, 0, "a", "b", "x"), (92, 0, "a", "b", "x"), (-7, 5, "ab", "", "x"), (-8, 5, "a", "b", "x"), (None, 1, "a", "b", "x")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(7))
    assert sorted(map(tuple, found.collect()), key=str) == trie_by_brute_force([r[:4] for r in rows])


def test_tries_without_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(empty).collect() == []
    turns = prefix_trie.number_turns(prefix_trie.digest_turns(empty))
    root = prefix_trie.build(turns, spark.createDataFrame([(3,), (1,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(1, 0, None, 2, 0, 1, 0)]
    assert root[0].ends_sha256 == hashlib.sha256(b"1,3").hexdigest()
