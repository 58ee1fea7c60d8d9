import datetime as dt

from pyspark.sql import functions as F

from landverdict.functions.text import br_number, date_cascade, norm_key, number_text, strip_accents
from landverdict.operators.dedup import best_per_key, latest_per_key


def test_brazilian_numbers(spark):
    df = spark.createDataFrame([("1.234,56",), ("12,5",), ("12.5",), ("",), ("abc",), (None,)], "t string")
    got = [r[0] for r in df.select(br_number("t")).collect()]
    assert got == [1234.56, 12.5, 125.0, None, None, None]


def test_date_cascade_first_ten_characters(spark):
    rows = [("31/12/2020",), ("2020-12-31",), ("2020-12-31 10:00:00",), ("31-12-2020",), ("x",), ("31/02/2019",), (None,), (" 01/02/2003 ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(date_cascade("t")).collect()]
    d = dt.date(2020, 12, 31)
    assert got == [d, d, d, None, None, None, None, dt.date(2003, 2, 1)]


def test_accents_precomposed_and_decomposed_agree(spark):
    # "SÍTIO SÃO JOÃO" typed precomposed and with combining marks
    df = spark.createDataFrame([("S\u00cdTIO S\u00c3O JO\u00c3O",), ("SI\u0301TIO SA\u0303O JOA\u0303O",)], "t string")
    got = {r[0] for r in df.select(strip_accents(F.col("t"))).collect()}
    assert got == {"SITIO SAO JOAO"}


def test_key_and_number_text(spark):
    df = spark.createDataFrame([(" mt-1 ", -12.0), ("MT-1", -12.5)], "k string, v double")
    got = df.select(norm_key("k"), number_text(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("MT-1", "-12"), ("MT-1", "-12.5")]


def test_latest_per_key_ties_nulls_and_hot_key(spark):
    ts1, ts2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("a", 1, ts1), ("a", 2, ts2), ("a", 3, ts2), ("b", 5, ts1), (None, 7, ts1), (None, 8, ts2)]
    rows += [("hot", i, ts1) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, ingested_at timestamp")
    got = {r.k: r.v for r in latest_per_key(df, ["k"]).collect()}
    assert got == {"a": 3, "b": 5, None: 8, "hot": 499}
    low = {r.k: r.v for r in best_per_key(df, ["k"], ["v"]).collect()}
    assert low["a"] == 1 and low["hot"] == 0


def test_accents_of_all_latin_letters_are_removed(spark):
    row = spark.createDataFrame([("ĨŨẼỸŠŽ ção São", "a\u0303o")], "a string, b string").select(strip_accents("a"), strip_accents("b")).first()
    assert tuple(row) == ("IUEYSZ cao Sao", "ao")
