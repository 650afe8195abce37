"""Each pipeline stage on odd documents made up for the test, and the named queries over small tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docrecon.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id int, node string, ids string"


def odd_documents():
    """Two made-up languages; copies, near copies, a shared passage, odd texts and repeated rows."""
    draw = random.Random(1)

    def prose(lang, n):
        return ["".join(draw.choices("abcdefg" if lang == "a" else "stuvwxy", k=5)) for _ in range(n)]

    base, shared = prose("a", 200), prose("a", 60)
    texts = {i: (" ".join(prose("ab"[i % 2], 80)), "ab"[i % 2]) for i in range(20, 60)}
    texts |= {1: (" ".join(base), "a"), 2: (" ".join(base), "a"), 3: (" ".join([*base[:99], "changed", *base[100:]]), None),
              4: (" ".join(prose("a", 70) + shared), "a"), 5: ("\n".join(shared + prose("a", 70)), "a"),
              6: (None, "a"), 7: ("", None), 8: ("12 ½ !", "b"), 9: (" ".join(prose("b", 60_000)), "b")}
    rows = [(i, t, lang, None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "r", i, "n", "x") for i, (t, lang) in texts.items()]
    return rows + [rows[0], rows[-1]]


@pytest.fixture(scope="module")
def staged(spark):
    """Input and result of every stage, each working on what the one before kept."""
    docs = spark.createDataFrame(odd_documents(), SCHEMA).repartition(3).cache()
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.saved(stage(spark, docs, ""), "stage")
        out[name] = (docs, result)
        docs = result
    return out


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_keep_the_columns_and_take_empty_tables(spark, staged):
    *first, last = staged.values()
    assert all(result.columns == docs.columns for docs, result in first)
    assert set(last[1].columns) == {*last[0].columns, "n_tokens"}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_language_drops_texts_without_letters_and_fills_gaps(staged):
    docs, kept = staged["language"]
    assert ids(docs) - ids(kept) == {6, 7, 8}
    assert kept.where("doc_id = 3").first().lang == "a"


def test_one_of_each_group_of_duplicates_stays(staged):
    docs, kept = staged["near-duplicates"]
    assert ids(docs) - ids(kept) == {2, 3} and kept.count() == len(ids(kept))


def test_repeated_passages_go(staged):
    docs, kept = staged["repeated passages"]
    words = {r.doc_id: len((r.text or "").split()) for r in kept.collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert words[5] == 70 and {i for i, n in words.items() if n != len(before[i].text.split())} == {5}


def test_mix_takes_whole_documents_or_parts_of_them(staged):
    docs, mixed = staged["mix"]
    whole = {r.doc_id: r.text.split() for r in docs.collect()}
    taken = mixed.collect()
    assert all(set(r.text.split()) <= set(whole[r.doc_id]) and r.n_chars == len(r.text) for r in taken)
    total = sum(map(len, whole.values()))
    assert sum(len(r.text.split()) for r in taken) == pytest.approx(1.5 * total, rel=0.01)


def test_tokens_are_counted(staged):
    docs, encoded = staged["tokens"]
    assert encoded.count() == docs.count() and encoded.where("n_tokens <= 0 OR length(ids) <> 4 * n_tokens").count() == 0


def test_named_queries_give_a_row_per_document(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    documents = queries.table(spark, folder, "documents")
    for query in (queries.document_language, queries.document_quality, queries.byte_token_round_trip, queries.dataset_manifest,
                  queries.source_mix):
        rows = query(spark, folder)
        assert rows.count() == rows.select("doc_id").distinct().count() == documents.count()
    held_out = queries.document_language(spark, folder).join(documents.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert held_out.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.9
    manifest = queries.dataset_manifest(spark, folder)
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    assert manifest.join(documents, "doc_id").where(F.col("verified") == tampered).count() == 0
