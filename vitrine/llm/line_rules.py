"""Line-first cleaning: drop bad lines, then texts that lose too much.

Only Spark SQL functions are used.  A line fails if it does not end like a
sentence, if it looks like a menu or a banner, or if it holds a stock phrase of
web pages.  A text is rejected if failed lines hold over ``MOST_LOST`` of its
characters, or if it is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
MOST_LOST = 0.5
#: Marks that end sentences in Latin, Chinese, Japanese, Indic, Arabic, Armenian, Ethiopic and Tibetan script.
SENTENCE_END = r"""[.!?:;…。．｡！？：；।॥؟۔؛։።፧།]["'”’»)\]」』）】》]*\s*$"""
#: Bars or arrows between entries, or words that each end in exclamation marks.
NAVIGATION = r"\s[|»›•]\s.*\s[|»›•](\s|$)|(!!\s+\S+){3}"
#: Stock phrases of web pages and licence headers.
BOILERPLATE = (
    r"(?i)all rights reserved|cookie policy|privacy policy|terms of (use|service)|subscribe to our|"
    r"sign up for|click here|lorem ipsum|javascript|licensed under|copyright \(c\)|©"
)


def line_passes(line: Column) -> Column:
    """Whether a line is worth keeping; lines without a word are."""
    blank = ~line.rlike(WORD)
    return blank | (line.rlike(SENTENCE_END) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE))


def clean_lines(text: Column) -> Column:
    """The text without its bad lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document; a null text has no words and is rejected.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (words in three-word runs that occur again in the text), base_failed, kept and
    lost, the share of characters in failed lines.  Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = documents.select(
        "doc_id", F.array_remove(F.split(text, BLANK), "").alias("words"), lines.alias("lines"),
        F.length(text).alias("n_chars"), F.length(clean_lines(text)).alias("clean_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))
    # A run's hash and place share one number, so that sorting brings equal runs together.
    runs = (counted.withColumn("bits", F.expr("cast(ceil(log2(size(words) + 1)) as int)"))
            .withColumn("runs", F.expr("""
                if(size(words) < 3, cast(array() as array<bigint>), sort_array(transform(
                    sequence(0, greatest(size(words) - 3, 0)),
                    i -> shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i)))""")))
    repeated = runs.withColumn("repeated", F.expr("""
        filter(runs, (run, k) -> exists(array(get(runs, k - 1), get(runs, k + 1)), other ->
            shiftright(run, bits) = shiftright(other, bits)
            and get(words, cast(run & (shiftleft(1L, bits) - 1) as int)) = get(words, cast(other & (shiftleft(1L, bits) - 1) as int))))"""))
    judged = repeated.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""cast(size(array_distinct(flatten(transform(repeated, run ->
            transform(array(0, 1, 2), k -> (run & (shiftleft(1L, bits) - 1)) + k))))) as bigint)""").alias("n_repeat_words"),
        (1 - F.col("clean_chars") / F.greatest("n_chars", F.lit(1))).alias("lost"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MOST_LOST))
            .select(*(c for c in judged.columns if c != "lost"), "base_failed", "kept", "lost"))
