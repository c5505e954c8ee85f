"""Similarity operators against brute force, on small made-up rows with odd ones among them."""

import random

import numpy as np

from pointerflow.llm import embedding_links, shingle_join
from pointerflow.llm.components import components


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 130)}


def test_no_links_have_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def made_up_documents():
    """Texts of made-up words: copies, near copies on both sides of the limit, a line that all share."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    common = " ".join(word() for _ in range(12))
    texts = [None, "", " \n\t ", "one", "ONE", "two words", "a b c d", "a b c d e", "x" * 20_000]
    for _ in range(12):
        original = [word() for _ in range(rng.choice([7, 30, 80, 400]))]
        texts += [" ".join(original), "\n".join(original).upper(), common + " " + " ".join(original)]
        for changes in (1, 2, 3, 5, 8):
            copy = list(original)
            for at in rng.sample(range(len(copy)), min(changes, len(copy))):
                copy[at] = word()
            texts.append(" ".join(copy))
    cluster = [word() for _ in range(60)]
    for _ in range(40):
        copy = list(cluster)
        copy[rng.randrange(60)] = word()
        texts.append(" ".join(copy))
    return [(3 * i + 1, text, "clash") for i, text in enumerate(texts)]


def word_runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_brute_force(spark):
    rows = made_up_documents()
    runs = {i: word_runs(text) for i, text, _ in rows}
    links = [(a, b) for a in runs for b in runs if a < b and runs[a]
             and 100 * len(runs[a] & runs[b]) >= 75 * len(runs[a] | runs[b])]
    expected = smallest_reachable(runs, links)
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string, size string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(runs[i]), expected[i]) for i in runs}
    assert len(found) == len(rows)


def test_no_documents(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bit_sketches_never_reject_similar_sets():
    rng = np.random.default_rng(3)
    for size in (4, 20, 130, 700):
        a = rng.integers(1, 2 ** 62, size).astype(np.uint64)
        b = np.r_[a[size // 7:], rng.integers(1, 2 ** 62, size // 9).astype(np.uint64)]
        common = size - size // 7
        if 100 * common >= 75 * (len(a) + len(b) - common):
            assert shingle_join.may_be_similar(
                shingle_join.bit_sketch(a), shingle_join.bit_sketch(b), len(a), len(b))


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(1, None, 0), (2, [0.0] * 16, 0), (3, [float("nan")] + [1.0] * 15, 0), (4, [None] + [1.0] * 15, 0),
            (5, [1.0] * 16, None), (6, [1.0] * 16, None), (7, [1.0] * 3, 0), (8, [2.0] * 3, 0), (9, [], 0)]
    for label in range(3):
        for centre in rng.standard_normal((12, 16)):
            spread = rng.uniform(0, 0.35)
            near = centre + spread * rng.standard_normal((9, 16))
            rows += [(len(rows) + 10 + i, v.tolist(), label) for i, v in enumerate([*near, centre, centre])]
    found = embedding_links.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93)
    found = {r.vec_id: r for r in found.collect()}

    links = []
    usable = [(i, np.array(v), label) for i, v, label in rows[6:] if v]
    for n, (a, v, label) in enumerate(usable):
        for b, w, other in usable[n + 1:]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links.append((a, b))
    counts = {i: sum(i in pair for pair in links) for i, *_ in rows}
    assert len(found) == len(rows)
    assert all(r.n_links <= counts[i] for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(counts.values()) > 0
    expected = smallest_reachable([i for i, *_ in rows], links)
    assert np.mean([found[i].component_id == expected[i] for i in found]) >= 0.98
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_no_embeddings(spark):
    assert embedding_links.link(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.9).count() == 0


def test_sets_just_similar_share_a_key():
    """Of pairs exactly at the limit, whatever their size, hardly any have no key in common."""
    rng = np.random.default_rng(6)
    for size in (4, 9, 33, 120, 260, 900, 3000):
        missed = 0
        for _ in range(300):
            larger = size + int(rng.integers(0, size // 3 + 1))
            common = -(-75 * (size + larger) // 175)
            values = rng.integers(1, 2 ** 62, size + larger - common).astype(np.uint64)
            a, b = np.unique(values[:size]), np.unique(values[size - common:])
            if common <= size and 100 * common >= 75 * (size + larger - common):
                missed += not set(shingle_join.part_keys(a)) & set(shingle_join.part_keys(b))
        assert missed == 0, (size, missed)


def test_large_groups_are_linked_across_blocks(spark, monkeypatch):
    """Near copies of several made-up texts, all with one long passage in common, in many small blocks."""
    monkeypatch.setattr(shingle_join, "SMALL_GROUP", 2)
    monkeypatch.setattr(shingle_join, "BLOCK", 600)
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage, originals, rows = [word() for _ in range(40)], [[word() for _ in range(30)] for _ in range(6)], []
    for i in range(90):
        copy = list(originals[i % 6])
        for at in rng.sample(range(30), 2):
            copy[at] = word()
        rows.append((i, " ".join(passage + copy)))
    runs = {i: word_runs(text) for i, text in rows}
    links = [(a, b) for a in runs for b in runs if a < b and 100 * len(runs[a] & runs[b]) >= 75 * len(runs[a] | runs[b])]
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(runs, links)
