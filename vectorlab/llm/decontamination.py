"""Find benchmark questions in a corpus, also with changed numbers, names or units.

Texts become templates: numbers, units and capitalised words, names among them, are
typed slots; every other word stands for itself. Windows of template words are
joined by hash. A window counts for a document only if its slots are filled consistently:
wherever the question repeats a value, the document repeats the value that replaced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Template words in a window, and how many of them must be plain words.
WINDOW, PLAIN_WORDS = 5, 2
#: Share of a question's windows that a document must have.
LEAST_SHARE = 0.8
#: Windows in a row that are enough whatever their share; together they span 13 words or more.
LONG_RUN = 9
#: Rows of ids or hashes up to which the smaller side of a join is sent to all executors.
BROADCAST_ROWS = 500_000
#: The same for the windows of questions, whose words take about 200 bytes a row.
BROADCAST_WINDOWS = 100_000

UNITS = (
    "mm cm m km inches inch feet foot ft yards yard miles mile mg g kg grams gram pounds pound lbs lb "
    "ounces ounce oz tons ton ml l liters liter litres litre gallons gallon seconds second minutes minute "
    "hours hour days day weeks week months month years year dollars dollar cents cent euros euro percent"
).split()
_BETWEEN = r"[\s\p{Punct}\u2010-\u2027\u00A1\u00AB\u00BB\u00BF]+"


def text_words(text: str | Column) -> Column:
    """The words and numbers of a text; punctuation at its ends adds no empty word."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def template_word(word: Column) -> Column:
    """``0`` for a number, ``A`` for a name or other capitalised word, ``U`` for a unit, else the word.

    The comparisons follow the order of UTF-8: digits, then capitals, then small letters.
    """
    return (
        F.when(word < "0", word)
        .when(word < ":", "0")
        .when((word < "[") | ((word >= "\u00c0") & (word < "\u00df")), "A")
        .when(word.isin(UNITS), "U")
        .otherwise(word)
    )


def _is_slot(word: Column) -> Column:
    return template_word(word).isin("0", "A", "U")


def _windows(rows: DataFrame, at: str, given: str) -> DataFrame:
    """A row with position, template hash and words for every window of the column ``words``."""
    hashed = rows.withColumn("_template", F.transform("words", lambda w: F.xxhash64(template_word(w))))
    opened = hashed.select("*", F.posexplode("_template").alias(at, "_first"))
    rest = [F.get("_template", F.col(at) + i) for i in range(1, WINDOW)]
    whole = opened.where(F.col(at) <= F.size("_template") - WINDOW)
    window = F.slice("words", F.col(at) + 1, WINDOW).alias(given)
    return whole.select(*[c for c in rows.columns if c != "words"], at, F.xxhash64("_first", *rest).alias("hash"), window)


def _sized(side: DataFrame) -> DataFrame:
    """Marks a checkpointed side for broadcast when it is small enough."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def _with_questions(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of documents joined to the checkpointed windows of questions that have their hash.

    The words of many questions do not fit into the memory of one process. Then only the hashes
    are sent out, and the few windows that have one of them are moved to where the words are.
    """
    if items.count() <= BROADCAST_WINDOWS:
        return windows.join(_sized(items), "hash")
    asked = items.select("hash").distinct().checkpoint()
    # Shuffled words are small when compressed, which alone would get them sent out after all.
    return windows.join(_sized(asked), "hash", "left_semi").join(items.hint("merge"), "hash")


def find_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark questions.

    Returns ``doc_id, item_id, n_windows, n_found, share`` for every pair with at least
    ``LEAST_SHARE`` of the question's windows, or with ``LONG_RUN`` of them in a row: a long
    passage gives a question away even when the rest is missing. A question of fewer than
    five words, or of little more than slots, has no windows and is not found; null texts
    count as empty, rows without an id are passed over, and repeated rows count once.
    """
    asked = benchmark.where("item_id is not null").select("item_id", "text", F.lit(True).alias("written"))
    # Copies in small letters show no names; the few questions are put in both forms.
    asked = asked.unionByName(asked.select("item_id", F.lower("text").alias("text"), F.lit(False).alias("written")))
    items = _windows(asked.select("item_id", "written", text_words("text").alias("words")), "item_at", "item_words")
    plain = F.size(F.filter("item_words", lambda w: ~_is_slot(w)))
    # A run passes over windows of little more than slots, as no document is compared with those.
    counted = F.max("written").over(Window.partitionBy("item_id", "item_at"))
    place = F.dense_rank().over(Window.partitionBy("item_id", "counted").orderBy("item_at"))
    items = items.where(plain >= PLAIN_WORDS).withColumn("counted", counted)
    items = items.withColumn("place", F.when(F.col("counted"), place)).drop("written", "counted").distinct().checkpoint()
    texts = documents.where("doc_id is not null").select("doc_id", text_words("text").alias("words"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))
    # The words that fill the slots come along with each match, so that texts are read once and
    # the matches, whose number grows with the documents, stay where they are grouped.
    met = _with_questions(_windows(texts, "doc_at", "doc_words"), items)
    by_document = (
        met.groupBy("doc_id", "item_id")
        .agg(F.collect_set(F.struct("doc_at", "item_at", "place", "item_words", "doc_words")).alias("met"), F.countDistinct("item_at").alias("n"))
        .join(_sized(sizes.checkpoint()), "item_id")
        .where((F.col("n") >= LEAST_SHARE * F.col("n_windows")) | (F.col("n") >= LONG_RUN))
    )
    window = by_document.select("doc_id", "item_id", "n_windows", F.explode("met").alias("met")).select(
        "doc_id", "item_id", "n_windows", "met.item_at", "met.place", (F.col("met.doc_at") - F.col("met.item_at")).alias("shift"),
        F.arrays_zip(
            F.transform("met.item_words", F.lower).alias("asked"),
            F.transform("met.doc_words", F.lower).alias("given"),
            F.transform("met.item_words", _is_slot).alias("slot"),
        ).alias("pairs"),
    )
    slots = window.withColumn("slot", F.explode_outer(F.filter("pairs", lambda p: p["slot"])))
    asked = ["doc_id", "item_id", "shift", "slot.asked"]
    times = F.count("*").over(Window.partitionBy(*asked, "slot.given"))
    agreed = slots.withColumn("times", times).withColumn("most", F.max("times").over(Window.partitionBy(*asked)))
    consistent = agreed.groupBy("doc_id", "item_id", "n_windows", "shift", "item_at", "place").agg(
        F.bool_and(F.col("slot").isNull() | (F.col("times") == F.col("most"))).alias("agrees")
    )
    # Within a run, place and row number grow together.
    shifted = ["doc_id", "item_id", "shift"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*shifted).orderBy(F.asc_nulls_last("place")))
    runs = consistent.where("agrees").withColumn("run", F.when(F.col("place").isNotNull(), run))
    runs = runs.withColumn("in_run", F.count("place").over(Window.partitionBy(*shifted, "run")))
    found = runs.groupBy("doc_id", "item_id", "n_windows").agg(
        F.countDistinct("item_at").alias("n_found"), F.max("in_run").alias("longest")
    )
    share = F.col("n_found") / F.col("n_windows")
    return (
        found.withColumn("share", share)
        .where((F.col("share") >= LEAST_SHARE) | (F.col("longest") >= LONG_RUN))
        .drop("longest")
    )


def drop_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark question, all columns unchanged."""
    leaks = find_questions(documents, benchmark).select("doc_id").distinct().checkpoint()
    return documents.join(_sized(leaks), "doc_id", "left_anti").select(documents.columns)


def leaked_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark question that it holds."""
    return find_questions(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
