from pyspark.sql import functions as F

from kindred.functions import text as T

STOPS = ["the", "and", "of", "i", "s", "t", "do", "a", "don", "can", "not"] + T.CUSTOM_STOP_WORDS

# (description, post, expected tokens before the term filters); all invented.
GOLDEN = [
    (None, "RT @Bob: Loving #Spark http://t.co/Ab1", ["bob", "loving", "spark", "tcoab1"]),
    ("http://me.io/x Data nerd", "see https://t.co/Zz", ["data", "nerd", "see", "https", "tcozz"]),
    (None, "http://me.io/x hi", ["meiox", "hi"]),
    ("Café ☕", "naïve e-mail foo_bar", ["caf", "nave", "email", "foobar"]),
    (None, "I'll go, don't stop. Let's win", ["go", "nt", "stop", "win"]),
    (None, "cats &amp; dogs 1,000 a,b 10:30", ["cats", "amp", "dogs", "1000", "b", "1030"]),
    (None, "gonna wait...ok cannot", ["gon", "na", "wait", "ok"]),
    (None, "x y z", ["x", "y", "z"]),
    (None, "the and of", []),
    (None, "tconnect spark spark", ["tconnect", "spark", "spark"]),
]


def test_golden_tokens(spark):
    rows = [(i, d, t) for i, (d, t, _) in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "i int, d string, t string")
    out = df.select("i", T.tokens(F.col("d"), F.col("t"), STOPS).alias("tok")).collect()
    got = {r.i: list(r.tok) for r in out}
    for i, (_, _, want) in enumerate(GOLDEN):
        assert got[i] == want, (GOLDEN[i], got[i])


def test_null_post_gives_null_tokens(spark):
    df = spark.createDataFrame([(None, None)], "d string, t string")
    assert df.select(T.tokens(F.col("d"), F.col("t"), STOPS).alias("x")).first().x is None


def test_clean_text_leading_link_only(spark):
    df = spark.createDataFrame(
        [("http://a.b/c Hi", "X"), (None, "http://a.b/c keep"), ("Café", "Ünï ☕")],
        "d string, t string",
    )
    got = [r.c for r in df.select(T.clean_text(F.col("d"), F.col("t")).alias("c")).collect()]
    assert got == [" hi x", " http://a.b/c keep", "caf n "]


def test_terms_and_bigrams(spark):
    df = spark.createDataFrame([(["ab", "x", "tcoq", "cd", "ef"],), ([],), (["ab"],)], "a array<string>")
    out = df.select(T.bigrams(T.terms(F.col("a"))).alias("b")).collect()
    assert [list(r.b) for r in out] == [["ab cd", "cd ef"], [], []]
