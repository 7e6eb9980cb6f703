"""Operators that compare rows with each other, and archives of repeated pages."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from coopaudit.llm import near_duplicates, vector_duplicates, warc


def groups_by_brute_force(texts):
    """Smallest id reachable over links of at least 0.75."""
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("leaf", [2000, 8])
def test_near_duplicates_equal_a_full_comparison(spark, monkeypatch, leaf):
    monkeypatch.setattr(near_duplicates, "LEAF", leaf)
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    texts = {}
    for start in range(0, 60, 20):
        words = [word() for _ in range(120)]
        for i in range(start, start + 20):
            texts[i] = " ".join(words)
            words = [word() if draw.random() < 0.02 else w for w in words]  # each copy drifts on
    texts |= {60: None, 61: "", 62: "one two", 63: "One  TWO", 64: "one", 65: " \t", 66: "big " + "word " * 50_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(62, "one two", "x")]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(texts)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id >= 60} == {60: 0, 61: 0, 62: 1, 63: 1, 64: 1, 65: 0, 66: 2}


def test_copies_linked_only_to_their_original_are_grouped_in_a_large_node(spark, monkeypatch):
    for name, value in (("LEAF", 8), ("DEPTH", 0), ("SHARED", 1)):
        monkeypatch.setattr(near_duplicates, name, value)
    draw = random.Random(3)
    original = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = {0: " ".join(original)}
    for i in range(1, 60):
        places = {8 * n for n in draw.sample(range(50), 10)}  # each edit changes five shingles
        texts[i] = " ".join(f"edit{i}" if at in places else word for at, word in enumerate(original))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(texts) == dict.fromkeys(texts, 0)


def test_one_row_of_each_group_stays(spark):
    words = [f"word{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join(words[:-1]), " ".join(words[::-1])
    rows = [(1, text, "b"), (1, text, "a"), (1, near, "c"), (2, text, "d"), (1, other, "e"), (3, None, "f"), (3, None, "g"), (4, None, "h")]
    rows += [(None, "no id " * 9, "i"), (None, "no id " * 9, "j"), (None, "another text", "k"), (5, "alone", "l")]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    sources = sorted(r.source for r in kept)
    assert sources in (["a", "e", "f", "h", "i", "k", "l"], ["c", "e", "f", "h", "i", "k", "l"])


def test_vector_links_equal_a_full_comparison(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 16))
    vectors = np.concatenate([centres + 0.03 * draw.standard_normal((30, 16)) for _ in range(5)] + [draw.standard_normal((100, 16))])
    vectors[149] = vectors[0]
    labels = [int(i % 30 % 3) for i in range(150)] + [0] * 100
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0].tolist(), None), (905, [], 1), (906, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    assert [found[i].n_links for i in range(250)] == (linked.sum(1) - 1).tolist()
    root = np.arange(250)
    for _ in range(250):
        root = np.where(linked, root[None, :], 999).min(1)
    assert [found[i].component_id for i in range(250)] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 907))


def test_links_between_crowded_clusters_are_counted(spark):
    draw = np.random.default_rng(4)
    first, aside = np.eye(16)[:2]
    second = 0.985 * first + np.sqrt(1 - 0.985**2) * aside
    vectors = np.concatenate([c + 1e-4 * draw.standard_normal((40, 16)) for c in (first, second, -first)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i].n_links for i in range(120)] == [79] * 80 + [39] * 40
    assert [found[i].component_id for i in range(120)] == [0] * 80 + [80] * 40


def test_vectors_are_all_compared_if_the_search_misses_links(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "audit", lambda vectors, graph: 0.0)
    monkeypatch.setattr(vector_duplicates, "ROUNDS", 1)
    monkeypatch.setattr(vector_duplicates, "_pairs", lambda graph, pairs=vector_duplicates._pairs: pairs(graph).where("id % 2 = 0 AND other % 2 = 0"))
    rows = [(i, [1.0, i / 1000, 0.0], i // 20) for i in range(40)]
    found = vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert all(r.n_links == 19 and r.component_id == r.vec_id // 20 * 20 for r in found)


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 100
    rows = [(1, "http://a/ü x", page), (5, None, page), (3, "http://b", page), (7, "http://c", "short"), (8, "http://d", "short"), (9, "http://e", None), (None, "http://f", "")]
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.record_id: r for r in warc.read_archives(spark, archives, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        "1": ("revisit", "5"), "3": ("revisit", "5"), "5": ("response", None), "7": ("response", None), "8": ("response", None), "9": ("response", None), None: ("response", None)}
    assert bytes(found["5"].payload).decode() == page and found["1"].payload_bytes == len(page.encode())
    assert all(r.problem is None for r in found.values())
    assert warc.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")["problem"] == "length differs from the header"
