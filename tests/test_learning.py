"""Word polarity and lexicon expansion on made-up posts."""

from tonality.operators import learning as LR
from tonality.sources.lexicon import Lexicons


def test_expansion_follows_its_neighbours(spark):
    # Made-up posts: 'sunny' only appears next to positive seeds, 'gloomy'
    # only next to negative ones.
    posts = ["good sunny great", "great sunny good", "sunny good day"] * 3 + [
        "bad gloomy awful",
        "awful gloomy bad",
        "gloomy bad night",
    ] * 3
    df = spark.createDataFrame([(i, p) for i, p in enumerate(posts)], "id bigint, keywords string")
    lex = Lexicons.of(["good", "great"], ["bad", "awful"], [])
    out = {r["word"]: r for r in LR.lexicon_expansion(df, lex, cut=0.3, min_degree=1).collect()}
    assert out["sunny"]["score"] > 0.3 and out["sunny"]["proposed"] == "positive"
    assert out["gloomy"]["score"] < -0.3 and out["gloomy"]["proposed"] == "negative"
    assert out["good"]["seed"] and out["good"]["proposed"] is None


def test_expansion_keeps_one_letter_words(spark):
    # Made-up posts: 'x' is a seed, 'q' a word beside it.
    df = spark.createDataFrame([(i, p) for i, p in enumerate(["x q", "bad gloomy"])], "id bigint, keywords string")
    out = {r["word"]: r for r in LR.lexicon_expansion(df, Lexicons.of(["x"], ["bad"], []), min_degree=1).collect()}
    assert out["x"]["seed"] and out["q"]["proposed"] == "positive"


def test_word_polarity_signs(spark):
    keyed = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["lovely day", "lovely view", "awful day", "awful rain", "plain day"])],
        "id bigint, clean_text string",
    )
    consensus = spark.createDataFrame(
        [(0, "positive"), (1, "positive"), (2, "negative"), (3, "negative"), (4, "neutral")],
        "status_id bigint, consensus string",
    )
    out = {r["word"]: r for r in LR.word_polarity(keyed, consensus, Lexicons.of([], ["awful"], [])).collect()}
    assert out["lovely"]["weight"] > 0 > out["awful"]["weight"]
    assert out["lovely"]["positive_posts"] == 2 and out["awful"]["in_negative"]
