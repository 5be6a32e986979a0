"""Judging documents by what is left after their bad lines are removed.

Every line is tested for stray punctuation, navigation, boilerplate phrases
and repetition; runs of short titles without closing marks are menus too.  Lines
that fail are removed; a document that loses too much of its text this way is
rejected, and so is one that fails the base rules on length and repeated passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.shared import BLANKS, bind, read_corpus, words_of

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST = 0.3
SYMBOLS = "#*$%&|<>"
# Marks that prose rarely holds; commas, stops, quotes, dashes and brackets are left out.
STRAY_MARKS = "!#$%&*|<>~^=_{}[]\\@+"
MAX_MARKS = 0.1
# Marks that end a sentence or a part of one; menu entries go without.
CLOSING = ".!?…:;,\"'”’)]。！？؟।"
# What stands between the entries of a menu: marks, slashes between words, tabs and wide gaps.
DIVIDER = r"[|·•»›]| / |(?<=\p{L})/(?=\p{L})|(?<=[^\s|·•»›/])(?:\t| {2,})(?=[^\s|·•»›/])"
ENTRY_WORDS = 4
ENTRY_CHARS = 40
MENU_LINES = 4
# Phrases of notices and page frames.  Longer lines may be prose that mentions one.
BOILERPLATE = ("all rights reserved", "use cookies", "uses cookies", "use of cookies", "accept cookies",
               "accept all cookies", "cookie policy", "cookie settings", "cookie preferences", "cookies help us",
               "terms of use", "terms of service", "privacy policy",
               "enable javascript", "subscribe to our", "sign in", "log in", "licensed under")
NOTICE_WORDS = 20
_WHOLE_PHRASE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"


def _occurrences(text: Column, marks: str) -> Column:
    return F.length(text) - F.length(F.translate(text, marks, ""))


def _is_open(line: Column) -> Column:
    """Whether a line with words ends without a closing mark."""
    return ~F.contains(F.lit(CLOSING), F.substring(F.btrim(line, F.lit(BLANKS)), -1, 1))


def _in_menu(lines: Column) -> Column:
    """For each of ``lines`` "m" if it stands in a run of ``MENU_LINES`` or more short open lines.

    Entries start with a capital letter, which verse and lists of ingredients mostly don't.
    """
    def is_title(line: Column) -> Column:
        return bind(F.substring(F.btrim(line, F.lit(BLANKS)), 1, 1), lambda first: F.lower(first) != first)

    entry = F.transform(lines, lambda line: F.when(
        (F.length(line) <= ENTRY_CHARS) & _is_open(line) & is_title(line) & (F.size(words_of(line)) <= ENTRY_WORDS),
        "e").otherwise("-"))
    more = MENU_LINES - 1
    places = "|".join(f"(?<=e{{{n}}})e(?=e{{{more - n}}})" for n in range(MENU_LINES))
    return F.split(F.regexp_replace(F.array_join(entry, ""), places, "m"), "")


def _is_notice(line: Column, words: Column) -> Column:
    """Whether a short line holds a boilerplate phrase, or a longer one little else."""
    phrase = F.lower(line)
    found = F.reduce(F.array(*map(F.lit, BOILERPLATE)), F.lit(False), lambda seen, p: seen | F.contains(phrase, p))
    rest = F.length(F.regexp_replace(phrase, _WHOLE_PHRASE, ""))
    return found & F.when(F.size(words) <= NOTICE_WORDS, F.rlike(phrase, F.lit(_WHOLE_PHRASE))).otherwise(
        2 * rest < F.length(phrase))


def line_fails(line: Column) -> Column:
    """Whether a line with words is stray marks, navigation, boilerplate or repetition."""
    bare = F.translate(line, BLANKS, "")
    return bind(words_of(line), lambda words: (
        (_occurrences(line, STRAY_MARKS) > MAX_MARKS * F.length(bare))  # punctuation
        | (_occurrences(line, "|") * ENTRY_WORDS >= F.size(words))      # navigation
        & (_occurrences(line, "|") > 0)
        | _is_open(line) & bind(F.regexp_count(line, F.lit(DIVIDER)), lambda dividers: (
            (dividers >= 2) & (dividers * ENTRY_WORDS >= F.size(words))))
        | _is_notice(line, words)                                       # boilerplate
        | (F.size(words) >= 10)                                         # repetition
        & (F.size(F.array_distinct(words)) < 2 * F.sqrt(F.size(words)))))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that the array holds at least twice."""
    def tail(items: Column) -> Column:
        return F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda p: F.flatten(F.filter(
            F.zip_with(p, tail(p), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
            lambda pair: pair.isNotNull())))
        at = F.sort_array(F.array_distinct(twice))
        return bind(at, lambda p: F.aggregate(
            F.zip_with(p, tail(p), lambda a, b: F.least(F.lit(window), F.coalesce(b - a, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1),
                       lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) > window, bind(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))).otherwise(0)


def judge_lines(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """(doc_id, measures, verdict, cleaned text) of every row of ``docs`` (doc_id, text).

    ``lost`` is the share of the characters in words that stood in failed lines;
    ``text`` is what the other lines leave.  Null, empty and blank texts have
    no words and fail the base rules.  Each row is judged alone, so ties and
    repeated rows need no rule; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    measured = docs.select(
        "doc_id", F.col("text").alias("raw"), F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        _occurrences(text, SYMBOLS).cast("long").alias("n_symbols"),
        bind(with_words, lambda lines: F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            bind(_in_menu(lines), lambda menu: F.filter(
                lines, lambda line, i: (F.get(menu, i) != "m") & ~line_fails(line))).alias("kept"))).alias("lines"),
        bind(words_of(F.col("text")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"))).alias("words"))
    left = F.length(F.translate(F.array_join("lines.kept", ""), BLANKS, ""))
    return (measured.select("doc_id", "words.n_words", "word_chars", "n_symbols", "lines.n_dup_lines",
                            "words.n_repeat_words", F.array_join("lines.kept", "\n").alias("text"),
                            F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars"))
                            .otherwise(0.0).alias("lost"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)))


def document_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-based quality measures and verdict of every document."""
    return judge_lines(read_corpus(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost")
