import os

import pytest
from pyspark.sql import functions as F

from landverdict.llm import language


@pytest.fixture(scope="module")
def model(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    return language.train_text_model(docs.where("doc_id % 2 = 0"))


def test_text_alone_tells_held_out_documents(spark, data_root, model):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("doc_id % 2 = 1")
    found = language.identify(docs, model, declared_col=None, host_col=None, suffix_col=None).join(docs, "doc_id")
    right, kept, count = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int")), F.count("*")).first()
    assert right > 0.97 and kept > 0.97 and count == docs.count()


def test_declared_language_and_host_decide_where_the_text_does_not(spark, model):
    clear = {"en": "the house and the garden that was there", "de": "und die der ist nicht mit einer schlich"}
    rows = [(k, clear["de"], "de", "a.example.de", "de", 0) for k in range(40)] + [(100 + k, clear["en"], "en", "b.example.com", "com", 0) for k in range(40)]
    rows += [(200, "x", None, "a.example.de", "de", 0), (201, "x", None, "b.example.com", "com", 0), (202, "x", "de-AT", None, None, 0)]
    rows += [(300, None, "de", None, None, 0), (301, "", None, None, None, 0), (302, "12 34", None, None, None, 0), (None, clear["en"], "de", None, None, 0), (100, clear["en"], "en", "b.example.com", "com", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string, language int")
    found = language.identify(table, model).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[k].language for k in (200, 201, 202, None)] == ["de", "en", "de", "en"]
    assert not any(by_id[k].accepted for k in (300, 301, 302))
    assert language.identify(table.where("false"), model).count() == 0


def test_page_evidence_reads_markup_and_address(spark):
    html = '<!DOCTYPE html><HTML class=x lang="fr-CA"><style>p{}</style><script>var t="</p>";</script><!-- ad --><p>un&amp;deux</p>'
    pages = spark.createDataFrame([(1, "https://user@www.Example.fr:80/a?b", html), (2, None, None), (3, "no address", "<p>x")], "page_id long, url string, html string")
    found = {r.doc_id: r for r in language.page_evidence(pages).collect()}
    assert (found[1].declared, found[1].host, found[1].suffix, found[1].text.split()) == ("fr", "www.example.fr", "fr", ["un", "deux"])
    assert found[2][1:] == ("", None, None, None) and found[3].host is None


def test_a_rare_language_is_known_in_a_large_table(spark):
    common = spark.range(3000).selectExpr("concat('the house and the garden number ', id) text", "'en' lang")
    copies = spark.range(500).selectExpr("'und die der ist nicht mit einer' text", "'de' lang")
    rare = spark.createDataFrame([("le chat est dans la maison avec les enfants", "FR"), ("das haus und der garten", "de")], "text string, lang string")
    model = language.train_text_model(common.union(copies).union(rare), max_rows=20)
    assert model.languages == ["de", "en", "fr", language.UNKNOWN]
    assert [model.languages[model.score(text).argmax()] for text in (b"les enfants dans la maison", b"das haus und der garten")] == ["fr", "de"]
