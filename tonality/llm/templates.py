"""Documents that hold benchmark questions, re-parameterised ones included.

Texts are read as templates: numbers, names and units of measure become typed
placeholders and all other words stay, in lower case.  A name is a run of
capitalised words, so that one of two words can stand for one of a single word.
The first word of a sentence counts as a name too, unless it is a common English
word that begins many.  Windows of template words are hashed and joined with those of the benchmark.  So a question
is found even when its numbers or names were changed; what stood in the
placeholders is then compared, and a window with changes counts only if each of
its benchmark values became the same document value throughout.

Windows of few words besides placeholders, and texts shorter than a window, say
too little as templates.  They are sought word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.frames import broadcast_if_small
from tonality.operators.parse import barrier
from tonality.session import ensure_checkpoint_dir

#: Letters of scripts written without spaces: each is a word of its own.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\u30FC\uFF70"
LETTERS = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]*"
#: A number with its separators, or letters.  Repeated groups are possessive
#: (``*+``): Java matches other ones by recursion, and a text with thousands of
#: names or numbers in a row would overflow the stack, which ends an executor.
WORD = rf"\p{{N}}+(?:[.,:/]\p{{N}}+)*+|[\p{{L}}&&[^{UNSPACED}]]{LETTERS}|[\p{{L}}&&[{UNSPACED}]]\p{{M}}*"
#: Common English words that are no names, though they begin sentences.
OPENERS = (
    "the this that these those there he she it they we you his her its their our your my "
    "an and but or nor so if as at by for from in into of on to with without after before during since until "
    "when while where who whose what which why how is are was were be been do does did has have had "
    "can could may might must shall should will would not no all any both each every few many more most some such then"
).split()
NO_OPENER = rf"(?!(?:{'|'.join(w.capitalize() for w in OPENERS)})(?![\p{{L}}\p{{M}}]))"
CAPITALISED = rf"(?=\p{{Lu}}\p{{Ll}}){NO_OPENER}{LETTERS}"
#: The same, but with neighbouring capitalised words as one.
PHRASE = rf"{CAPITALISED}(?: {CAPITALISED})*+|{WORD}"
#: Units of measure, read as such after a number only.
UNITS = (
    "mm cm dm m km in ft yd mi mg g kg t oz lb ml cl dl l s sec min h hr hrs ms d "
    "metre metres meter meters kilometre kilometres kilometer kilometers mile miles foot feet inch inches "
    "gram grams kilogram kilograms tonne tonnes ounce ounces pound pounds litre litres liter liters "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
WINDOW = 8
#: Least words of a window that are no placeholders.
LITERALS = 4
#: Least share of a benchmark text's windows that a document must hold, or
#: else least words that it must hold unchanged and in place.
COVERED = 0.5
VERBATIM = 20


def _split(pattern: str) -> Column:
    """The words of a text as written."""
    return F.regexp_extract_all(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(pattern), F.lit(0))


def _is_number(word: Column) -> Column:
    return word.rlike(r"^\p{N}")


def _typed(words: Column) -> Column:
    """The template: placeholders, and all other words in lower case."""

    def one(word: Column, at: Column) -> Column:
        return (
            F.when(_is_number(word), NUMBER)
            .when(word.rlike(r"^\p{Lu}\p{Ll}") & word.rlike(f"^{NO_OPENER}"), NAME)
            .when(F.lower(word).isin(UNITS) & (at > 0) & _is_number(F.get(words, at - 1)), UNIT)
            .otherwise(F.lower(word))
        )

    return F.transform(words, one)


def _templates(texts: DataFrame, key: str, pattern: str = PHRASE) -> DataFrame:
    """(key, words, template) of every row.  Each column is behind a
    generator, so that no later expression reads the text a second time."""
    words = barrier(texts, F.col(key), _split(pattern).alias("words"))
    return barrier(words, F.col(key), F.col("words"), _typed(F.col("words")).alias("template"))


def _windows(templates: DataFrame, key: str, place: str, window: int) -> DataFrame:
    """(key, place, window hash) for every run of ``window`` template words."""
    last = F.size("template") - window
    hashes = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice("template", i, window))),
    )
    return templates.select(key, F.posexplode(hashes).alias(place, "hash"))


def _placed(templates: DataFrame, window: int) -> DataFrame:
    """Every window of ``templates``, or all of a shorter text, by its first
    word, with how many of its words are no placeholders."""
    size = F.least(F.size("words"), F.lit(window))
    placed = templates.where(F.size("words") > 0).select(
        "*", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("item_place")
    )
    some = F.slice("template", F.col("item_place") + 1, window)
    return placed.withColumn("plain", F.size(F.filter(some, lambda w: ~w.isin(NUMBER, NAME, UNIT))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, literals: int = LITERALS) -> DataFrame:
    """(item_id, item_place, size, hash) of every window.  ``size`` is 0 for
    templates, which have at least ``literals`` words that are no placeholders.
    Windows of fewer, and those of texts too short for a template, are of
    ``size`` literal words: ``window``, or all words of a shorter text."""
    at = F.col("item_place") + 1
    typed = _placed(_templates(benchmark, "item_id"), window).where((F.col("size") == window) & (F.col("plain") >= literals))
    typed = typed.select("item_id", "item_place", F.lit(0).alias("size"), F.xxhash64(F.slice("template", at, window)).alias("hash"))
    # A name of several words counts as several here.
    words = _placed(_templates(benchmark, "item_id", WORD), window)
    rest = words.where(F.col("plain") < literals).unionByName(
        words.where(F.col("plain") >= literals).join(typed.select("item_id").distinct(), "item_id", "left_anti")
    )
    literal = F.transform(F.slice("words", at, F.col("size")), F.lower)
    rest = rest.select("item_id", "item_place", "size", F.xxhash64("size", literal).alias("hash"))
    return typed.unionByName(rest).distinct()


def _literal_windows(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(doc_id, place, hash) for every run of literal words of the given sizes."""
    words = barrier(docs, F.col("doc_id"), _split(WORD).alias("words"))
    literal = barrier(words, F.col("doc_id"), F.transform("words", F.lower).alias("literal"))
    # Runs cut short by the end of a text are hashed with the full size, which
    # no benchmark window has with so few words.
    hashes = F.transform(
        F.sequence(F.lit(1), F.size("literal")),
        lambda i: F.array(*(F.xxhash64(F.lit(size), F.slice("literal", i, size)) for size in sizes)),
    )
    placed = literal.where(F.size("literal") > 0).select("doc_id", F.posexplode(hashes).alias("place", "hashes"))
    return placed.select("doc_id", "place", F.explode("hashes").alias("hash"))


def _changes(hits: DataFrame, docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame | None:
    """(doc_id, item_id, shift, changed, uneven) of runs with changed values:
    the places in the benchmark text where the document has another value, and
    those of values that became different document values.  None if no window
    found has a placeholder."""
    items = _templates(benchmark, "item_id").select("item_id", F.posexplode("template").alias("slot", "type"), "words")
    slots = items.where(F.col("type").isin(NUMBER, NAME, UNIT)).select(
        "item_id", "slot", F.lower(F.get("words", F.col("slot"))).alias("value")
    )
    filled = (
        hits.join(slots, "item_id")
        .where((F.col("slot") >= F.col("item_place")) & (F.col("slot") < F.col("item_place") + window))
        .select("doc_id", "item_id", "shift", "slot", "value")
        .distinct()
        .checkpoint()
    )
    if filled.isEmpty():
        return None
    some = broadcast_if_small(filled.select("doc_id").distinct().checkpoint())
    words = barrier(docs.join(some, "doc_id", "left_semi"), F.col("doc_id"), _split(PHRASE).alias("words"))
    now = F.lower(F.get("words", F.col("slot") + F.col("shift")))
    slots = F.collect_list("slot")
    return (
        filled.join(words, "doc_id")
        .select("doc_id", "item_id", "shift", "slot", "value", now.alias("now"))
        .groupBy("doc_id", "item_id", "shift", "value")
        .agg(
            F.min("now").alias("least"),
            F.max("now").alias("most"),
            slots.alias("slots"),
            F.collect_list(F.when(F.col("now") != F.col("value"), F.col("slot"))).alias("changed"),
        )
        .where(F.size("changed") > 0)
        .groupBy("doc_id", "item_id", "shift")
        .agg(
            F.flatten(F.collect_list("changed")).alias("changed"),
            F.flatten(F.collect_list(F.when(F.col("least") != F.col("most"), F.col("slots")))).alias("uneven"),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    literals: int = LITERALS,
    covered: float = COVERED,
    verbatim: int = VERBATIM,
) -> DataFrame:
    """(doc_id, item_id, windows, found, share): documents of ``docs`` (doc_id,
    text) that hold at least ``covered`` of the windows of a benchmark text of
    ``benchmark`` (item_id, text), or at least ``verbatim`` of its words
    unchanged and in place.

    Windows sought word for word count in the share only if the text has no
    others.  So a text of fewer than ``window`` words is found wherever all its
    words stand in a row, however common they are.  Null texts and texts
    without a letter or number are not sought.  A passage held twice counts
    once, and so do repeated rows.  Rows without an id are not reported.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.where("doc_id is not null")
    sought = benchmark_windows(benchmark.where("item_id is not null"), window, literals).checkpoint()

    def found_in(windows: DataFrame, some: DataFrame) -> DataFrame:
        shift = (F.col("place") - F.col("item_place")).alias("shift")
        return windows.join(broadcast_if_small(some), "hash").select("doc_id", "item_id", "item_place", shift, "size")

    read = _templates(docs, "doc_id").select("doc_id", "template")
    hits = found_in(_windows(read, "doc_id", "place", window), sought.where("size = 0")).checkpoint()
    changes = _changes(hits, docs, benchmark, window)
    hits = hits.withColumn("same", F.lit(True))
    if changes is not None:

        def holds(slots: str) -> Column:
            first = F.col("item_place")
            return F.coalesce(F.exists(slots, lambda s: (s >= first) & (s < first + window)), F.lit(False))

        hits = (
            hits.drop("same")
            .join(changes, ["doc_id", "item_id", "shift"], "left")
            .where(~holds("changed") | ~holds("uneven"))
            .select("doc_id", "item_id", "item_place", "shift", "size", (~holds("changed")).alias("same"))
        )
    sizes = [r["size"] for r in sought.where("size > 0").select("size").distinct().collect()]
    if sizes:
        exact = found_in(_literal_windows(docs, sizes), sought.where("size > 0"))
        hits = hits.unionByName(exact.withColumn("same", F.lit(True)))
    hits = hits.checkpoint()

    typed, place = F.col("size") == 0, F.col("item_place")
    totals = sought.groupBy("item_id").agg(
        F.count_distinct(F.when(typed, place)).alias("typed"), F.count_distinct(place).alias("all")
    ).select("item_id", (F.col("typed") > 0).alias("by_template"), F.when(F.col("typed") > 0, F.col("typed")).otherwise(F.col("all")).alias("windows"))
    copied = (
        hits.where("same")
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.count_distinct("item_place").alias("run"))
        .where(F.col("run") > verbatim - window)
        .select("doc_id", "item_id", F.lit(True).alias("copied"))
        .distinct()
    )
    return (
        hits.groupBy("doc_id", "item_id")
        .agg(F.count_distinct(F.when(typed, place)).alias("typed"), F.count_distinct(place).alias("all"))
        .join(totals, "item_id")
        .join(copied, ["doc_id", "item_id"], "left")
        .withColumn("found", F.when(F.col("by_template"), F.col("typed")).otherwise(F.col("all")))
        .where((F.col("found") >= covered * F.col("windows")) | F.col("copied"))
        .select("doc_id", "item_id", "windows", "found", (F.col("found") / F.col("windows")).alias("share"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text, columns unchanged."""
    leaks = find_leaks(docs, benchmark, **options).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(docs.columns)
