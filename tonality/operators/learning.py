"""Learning from human labels and from the posts themselves.

* ``sentiment_classifier``: multinomial naive Bayes over hashed word and
  symbol counts plus the lexicon comparison, trained on consensus labels
  (posts whose id is divisible by 5 are held out for evaluation) and applied
  to every post.  Spark ML trains it in one distributed pass.
* ``word_polarity``: a polarity weight per word from consensus labels, the
  log-odds ratio with an informative Dirichlet prior (Monroe, Colaresi and
  Quinn, 2008), with a proposed list for strong words not yet listed.
* ``lexicon_expansion``: random walks with restart from the positive and
  the negative seed entries over a word co-occurrence graph built from
  neighbouring tokens, iterated until the masses settle.  Each round is checkpointed to the session's checkpoint
  folder, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.operators.parse import barrier
from tonality.session import ensure_checkpoint_dir
from tonality.sources.lexicon import Lexicons

CLASSES = ("positive", "negative", "neutral")


def _labelled(keyed: DataFrame, consensus: DataFrame) -> DataFrame:
    c = consensus.where(F.col("consensus").isNotNull()).select(
        F.col("status_id").alias("id"), "consensus"
    )
    return keyed.join(c, "id")


def held_out(id_col="id"):
    return F.col(id_col) % F.lit(5) == F.lit(0)


def _features(df: DataFrame) -> DataFrame:
    """Text-derived features: the raw lowercased text (for the hashed word
    and symbol counts) and the lexicon comparison as indicators and counts."""
    p, n = F.col("positive_hits"), F.col("negative_hits")
    return df.select(
        "*",
        F.lower(F.col("text")).alias("f_text"),
        (p > n).cast("double").alias("f_more_pos"),
        (p < n).cast("double").alias("f_more_neg"),
        ((p == n) & (p > 0)).cast("double").alias("f_tie"),
        ((p == 0) & (n == 0)).cast("double").alias("f_no_hits"),
        p.cast("double").alias("f_pos_hits"),
        n.cast("double").alias("f_neg_hits"),
        F.log1p(F.col("token_count").cast("double")).alias("f_length"),
    )


FEATURE_COLUMNS = (
    "tf", "f_more_pos", "f_more_neg", "f_tie", "f_no_hits", "f_pos_hits", "f_neg_hits", "f_length",
)


def sentiment_classifier(
    keyed: DataFrame, consensus: DataFrame, num_features: int = 1 << 12, smoothing: float = 1.0
) -> DataFrame:
    """(id, predicted, confidence) for every keyed post.

    A multinomial naive Bayes model over hashed counts of words and symbol
    runs (emoji, punctuation) of the text plus the lexicon comparison, with
    classes weighted to balance the training labels.  Training is a single
    aggregation pass, and the same input gives the same model.
    """
    labelled = _features(_labelled(keyed, consensus))
    train = labelled.where(~held_out())
    counts = {r["consensus"]: r["n"] for r in train.groupBy("consensus").agg(F.count("*").alias("n")).collect()}
    total = float(sum(counts.values())) or 1.0
    weight = F.create_map(
        *[x for c in CLASSES for x in (F.lit(c), F.lit(total / (len(CLASSES) * max(counts.get(c, 0), 1))))]
    )
    label_index = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(float(i)))])
    train = train.select(
        "*", label_index[F.col("consensus")].alias("label"), weight[F.col("consensus")].alias("w")
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="f_text", outputCol="words", pattern=r"[a-z]+|[^a-z\s]+", gaps=False),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", weightCol="w", smoothing=smoothing),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(_features(keyed))
    names = F.array(*[F.lit(c) for c in CLASSES])
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        "id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(probs).cast("double").alias("confidence"),
    )


def macro_f1(pairs: DataFrame, truth: str, guess: str) -> float:
    """Macro-averaged F1 over the three classes of a (truth, guess) frame."""
    rows = pairs.groupBy(truth, guess).agg(F.count("*").alias("n")).collect()
    cm = {(r[truth], r[guess]): r["n"] for r in rows}
    f1s = []
    for c in CLASSES:
        tp = cm.get((c, c), 0)
        fp = sum(n for (t, g), n in cm.items() if g == c and t != c)
        fn = sum(n for (t, g), n in cm.items() if t == c and g != c)
        f1s.append(0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn))
    return sum(f1s) / len(f1s)


def word_polarity(keyed: DataFrame, consensus: DataFrame, lex: Lexicons, prior: float = 100.0, z_cut: float = 1.96) -> DataFrame:
    """Per word: labelled post counts per class, log-odds weight, z-score and
    a proposed list ('positive', 'negative' or null)."""
    words = keyed.select("id", F.array_distinct(F.regexp_extract_all("clean_text", F.lit("[a-z]+"), 0)).alias("ws"))
    background = words.select(F.explode("ws").alias("word")).groupBy("word").agg(F.count("*").alias("bg"))
    bg_total = background.agg(F.sum("bg")).first()[0] or 1
    labelled = _labelled(words, consensus).select("consensus", F.explode("ws").alias("word"))
    per_word = labelled.groupBy("word").agg(
        *[F.sum(F.when(F.col("consensus") == c, 1).otherwise(0)).cast("bigint").alias(f"{c}_posts") for c in CLASSES]
    )
    totals = per_word.agg(F.sum("positive_posts"), F.sum("negative_posts")).first()
    n_pos, n_neg = float(totals[0] or 0), float(totals[1] or 0)
    joined = background.join(per_word, "word", "left").fillna(0, subset=[f"{c}_posts" for c in CLASSES])
    a_w = F.lit(prior) * F.col("bg") / F.lit(float(bg_total))
    yp, yn = F.col("positive_posts"), F.col("negative_posts")
    delta = F.log((yp + a_w) / (F.lit(n_pos + prior) - yp - a_w)) - F.log((yn + a_w) / (F.lit(n_neg + prior) - yn - a_w))
    var = F.lit(1.0) / (yp + a_w) + F.lit(1.0) / (yn + a_w)
    out = lex.flags(
        joined.select(
            "word",
            "positive_posts",
            "negative_posts",
            "neutral_posts",
            delta.alias("weight"),
            (delta / F.sqrt(var)).alias("z_score"),
        ),
        "word",
    )
    proposed = (
        F.when((F.col("z_score") >= z_cut) & ~F.col("in_positive"), F.lit("positive"))
        .when((F.col("z_score") <= -z_cut) & ~F.col("in_negative"), F.lit("negative"))
    )
    return out.select("*", proposed.alias("proposed"))


def cooccurrence_edges(keyed: DataFrame, window: int = 2) -> DataFrame:
    """Weighted undirected edges between words at most ``window`` tokens
    apart in a post.  Pairs come from array slices per row, so a long post
    yields O(length * window) pairs, never all pairs of its words."""
    toks = barrier(
        keyed,
        F.regexp_extract_all("keywords", F.lit("[a-z]+"), 0).alias("t"),
    )
    parts = []
    for k in range(1, window + 1):
        pairs = F.arrays_zip(
            F.slice(F.col("t"), 1, F.greatest(F.size("t") - k, F.lit(0))).alias("a"),
            F.slice(F.col("t"), k + 1, F.greatest(F.size("t") - k, F.lit(0))).alias("b"),
        )
        parts.append(toks.where(F.size("t") > k).select(F.explode(pairs).alias("p")).select("p.a", "p.b"))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    pairs = pairs.where(F.col("a") != F.col("b"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.count("*").cast("double").alias("w"))


def lexicon_expansion(
    keyed: DataFrame,
    lex: Lexicons,
    max_rounds: int = 40,
    tolerance: float = 1e-5,
    restart: float = 0.3,
    cut: float = 0.5,
    min_degree: float = 3.0,
) -> DataFrame:
    """Spread polarity from the seed entries over the co-occurrence graph.

    Two random walks with restart run side by side, one restarting at the
    positive seeds and one at the negative seeds, each seed set carrying a
    total mass of one so that a longer list does not outweigh a shorter one.
    A word's score is (positive - negative) / (positive + negative) of the
    settled masses.  Rounds stop when no mass moves by more than
    ``tolerance``; each shrinks the movement by ``1 - restart``, so 40 are
    enough for the defaults, and too few are an error.  Returns word, score, degree, seed, rounds and a proposed
    list for non-seed words with at least ``min_degree`` co-occurrences and
    ``|score| >= cut``; collapsed links (words starting with ``http``) are
    never proposed.
    """
    spark = keyed.sparkSession
    ensure_checkpoint_dir(spark)
    edges = cooccurrence_edges(keyed).checkpoint()
    degree = edges.groupBy("src").agg(F.sum("w").alias("degree"))
    flows = (
        edges.join(degree, "src").select("src", "dst", (F.col("w") / F.col("degree")).alias("share")).checkpoint()
    )
    flagged = lex.flags(degree, "src")
    nodes = flagged.select(
        F.col("src").alias("word"),
        "degree",
        (F.col("in_positive") & ~F.col("in_negative")).alias("seed_pos"),
        (F.col("in_negative") & ~F.col("in_positive")).alias("seed_neg"),
    )
    counts = nodes.agg(
        F.sum(F.col("seed_pos").cast("int")).alias("np"), F.sum(F.col("seed_neg").cast("int")).alias("nn")
    ).first()
    n_pos, n_neg = max(counts["np"] or 0, 1), max(counts["nn"] or 0, 1)
    base = nodes.select(
        "word",
        "degree",
        (F.col("seed_pos") | F.col("seed_neg")).alias("seed"),
        F.when(F.col("seed_pos"), F.lit(1.0 / n_pos)).otherwise(F.lit(0.0)).alias("rp"),
        F.when(F.col("seed_neg"), F.lit(1.0 / n_neg)).otherwise(F.lit(0.0)).alias("rn"),
    ).checkpoint()
    mass = base.select("word", F.col("rp").alias("p"), F.col("rn").alias("n")).checkpoint()
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        spread = (
            flows.join(mass.withColumnRenamed("word", "src"), "src")
            .groupBy(F.col("dst").alias("word"))
            .agg(F.sum(F.col("share") * F.col("p")).alias("sp"), F.sum(F.col("share") * F.col("n")).alias("sn"))
        )
        nxt = (
            base.join(spread, "word", "left")
            .select(
                "word",
                (F.lit(restart) * F.col("rp") + F.lit(1 - restart) * F.coalesce("sp", F.lit(0.0))).alias("p"),
                (F.lit(restart) * F.col("rn") + F.lit(1 - restart) * F.coalesce("sn", F.lit(0.0))).alias("n"),
            )
            .checkpoint()
        )
        moved = (
            nxt.join(mass.withColumnRenamed("p", "op").withColumnRenamed("n", "on"), "word")
            .agg(F.max(F.greatest(F.abs(F.col("p") - F.col("op")), F.abs(F.col("n") - F.col("on")))))
            .first()[0]
        )
        mass = nxt
        if moved is None or moved < tolerance:
            break
    else:
        raise RuntimeError(f"the walks did not settle within {max_rounds} rounds; allow more or a larger tolerance")
    total = F.col("p") + F.col("n")
    score = F.when(total > 0, (F.col("p") - F.col("n")) / total).otherwise(F.lit(0.0))
    scored = base.join(mass, "word").select("word", "degree", "seed", score.alias("score"))
    eligible = ~F.col("seed") & (F.col("degree") >= min_degree) & ~F.col("word").startswith("http")
    proposed = (
        F.when(eligible & (F.col("score") >= cut), F.lit("positive"))
        .when(eligible & (F.col("score") <= -cut), F.lit("negative"))
    )
    return scored.select("word", "score", "degree", "seed", F.lit(rounds).alias("rounds"), proposed.alias("proposed"))
