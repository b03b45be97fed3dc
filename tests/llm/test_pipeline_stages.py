"""Each stage of the corpus pipeline on documents made up for the test, with columns named like those of its operators."""

import numpy as np
import pytest

import corpus_pipeline

ENGLISH, GERMAN = ("the cat and dog with this thing that was here for you".split(), "der hund und die katze mit einer sache das war hier".split())


def text(words, seed, length=40):
    return " ".join(np.random.default_rng(seed).choice(words, length))


PASSAGE = "one question with more than ten words that nobody should learn by heart at all"
TEXTS = [*[text(w, i) for i in range(20) for w in (ENGLISH, GERMAN)], text(ENGLISH, 0), text(ENGLISH, 0) + " dog", None, "", "12 34 !!", f"{text(GERMAN, 90)} {PASSAGE}"]
NAMES = ["score", "size", "lang_pred", "text_hash", "n_words", "n_hit", "items", "passages", "source_size", "target", "taken", "positions", "document", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de"][i % 2], ["a", "b", None][i % 3], *[f"{name} {i}" for name in NAMES]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in NAMES))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


GONE = [{42, 43, 44}, {40, 41}, {45}, {42, 43}]


@pytest.mark.parametrize("number", range(4))
def test_stage_keeps_columns(spark, docs, tables, number):
    name, stage = corpus_pipeline.STAGES[number]
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns + (["position"] if number == 3 else [])
    rows = {r.doc_id: r for r in found.collect()}
    given = {r.doc_id: r for r in docs.collect()}
    assert all(tuple(r)[:len(docs.columns)] == tuple(given[i]) for i, r in rows.items())
    if number < 3:
        assert set(given) - set(rows) == GONE[number], name
    else:
        assert GONE[number] <= set(given) - set(rows)
    assert stage(spark, docs.limit(0), tables).count() == 0
