"""Mixes of small made-up sources: targets, places and repeats."""

from collections import Counter, defaultdict

import pytest

from pointerflow.llm import mixing

SCHEMA = "doc_id long, source string, size long, slot string"


def filled_up(sizes):
    """Targets by the rule itself: whoever is above its limit is set to it, and the rest is shared again."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weights = {n: i % 3 + 1 for i, n in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[n] for n in full)
        level = rest / max(1, sum(weights[n] for n in names if n not in full))
        above = {n for n in names if n not in full and level * weights[n] > 3 * sizes[n]}
        if not above:
            return {n: 3 * sizes[n] if n in full else level * weights[n] for n in names}
        full |= above


@pytest.fixture
def small_slots(monkeypatch):
    monkeypatch.setattr(mixing, "SLOT", 100)
    monkeypatch.setattr(mixing, "LISTED", 7)


def made_up():
    """A source with half of all words, small ones that must repeat, one without a name, one without words."""
    sizes = {"big": [40] * 200, "b": [7, 0, 13], "c": [1], "d": [2500, 30], None: [5] * 60, "empty": [0, 0], "é": [90] * 40}
    rows = [(source, size) for source, found in sizes.items() for size in found]
    return [(i, source, size, "clash") for i, (source, size) in enumerate(rows)]


def test_targets_places_and_repeats(spark, small_slots):
    rows = made_up() + [(3, "big", 40, "repeated row")]
    pieces = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, taken, documents = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size
    targets = filled_up(sizes)
    for p in pieces:
        assert p.source_size == sizes[p.source] and p.target == pytest.approx(targets[p.source])
        taken[p.source] += p.length if p.slot is not None else 0
        documents[p.source, p.number, p.doc_id, p.size] += p.length if p.slot is not None else 0
    assert all(targets[n] - 1 < taken[n] <= targets[n] + 1e-6 for n in sizes)
    assert all(words <= 3 * size for (*_, size), words in documents.items())
    assert Counter((d, s, n) for s, _, d, n in documents) == Counter((d, s, n) for d, s, n, _ in rows)

    # Pieces fill their slot from the start, without gaps, and never mix sources.
    slots = defaultdict(list)
    for p in pieces:
        if p.length and p.slot is not None:
            slots[p.slot].append((p.offset, p.length, p.source))
    for found in slots.values():
        ends = [0, *(offset + length for offset, length, _ in sorted(found, key=lambda f: f[0]))]
        assert [offset for offset, *_ in sorted(found, key=lambda f: f[0])] == ends[:-1] and ends[-1] <= 100
        assert len({source for *_, source in found}) == 1


def test_every_stretch_holds_the_sources_in_proportion(spark, small_slots):
    sources = spark.createDataFrame([("=a", 64), ("=b", 128), ("=c", 64), ("=none", 0)], "_name string, _slots long")
    slots = sorted(mixing.schedule(sources).collect(), key=lambda r: r.slot)
    assert [r.slot for r in slots] == list(range(256))
    for start in range(0, 256, 16):
        names = [r._name for r in slots[start:start + 16]]
        assert (names.count("=a"), names.count("=b"), names.count("=c")) == (4, 8, 4)
    assert [r._turn for r in slots if r._name == "=b"] == list(range(128))


def test_mixes_are_repeatable(spark):
    rows = spark.createDataFrame(made_up(), SCHEMA)
    again = [sorted(mixing.mix(df).collect(), key=str) for df in (rows, rows.repartition(5))]
    assert again[0] == again[1]


def test_words(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \t\n",), ("a b c\x0bd",), ("w " * 50_000,)], "text string")
    assert [r[0] for r in texts.select(mixing.words(texts.text)).collect()] == [0, 0, 0, 3, 50_000]


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_without_words(spark):
    found = mixing.mix(spark.createDataFrame([(1, "a", 0, ""), (2, None, 0, "")], SCHEMA)).collect()
    assert [(r.target, r.length) for r in found] == [(0, 0)] * 2
