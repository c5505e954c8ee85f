"""The corpus pipeline, stage by stage, on made-up documents with odd ones among them."""

import random

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, known string"
SYLLABLES = {"aa": ["ka", "ro", "mi", "tun", "sel"], "bb": ["che", "lü", "wor", "sti", "and"], None: ["жи", "зна", "мо"]}


@pytest.fixture(scope="module")
def made_up():
    """Rows of documents, and the ids of what each stage has to drop."""
    rng = random.Random(12)

    def text(lang, words=60):
        return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))

    texts = [(text(lang), lang) for lang in ["aa", "bb"] * 60]
    shouted = range(len(texts), len(texts) + 60)
    texts += [(text("aa").upper().replace(" ", "!!! "), "aa") for _ in shouted]
    foreign = range(len(texts), len(texts) + 5)
    texts += [(text(None), None) for _ in foreign]
    copies = range(len(texts), len(texts) + 6)
    texts += [(texts[i % 3][0] + " " + text("aa", 1), None) for i in copies]
    empty = range(len(texts), len(texts) + 3)
    texts += [(None, "aa"), ("", "bb"), ("12 34", None)]
    rows = [(i, t, lang, None, len(t or ""), "clash") for i, (t, lang) in enumerate(texts)]
    return rows, set(shouted), {*foreign, *empty}, set(copies)


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path, made_up):
    rows, shouted, unknown, copies = made_up
    folder = write(spark, tmp_path, rows, [(i, int(i not in shouted), 0) for i, *_ in rows[:170]])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = ids(docs)
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns and everything - ids(good) - unknown == shouted
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns and everything - ids(known) == unknown
    single = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert sorted(single.columns) == sorted(docs.columns) and everything - ids(single) == copies
    assert ids(corpus_pipeline.run(spark, folder)) == everything - shouted - unknown - copies


def test_empty_tables_and_missing_labels(spark, tmp_path, made_up):
    rows, shouted, unknown, copies = made_up
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "none", [], [])).count() == 0
    unlabelled = corpus_pipeline.run(spark, write(spark, tmp_path / "unlabelled", rows, []))
    assert ids(unlabelled) == {i for i, *_ in rows} - unknown - copies
    nameless = [(i, text, None, *rest) for i, text, _, *rest in rows]
    docs = spark.createDataFrame(nameless, DOCUMENT)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(rows)
