"""Removing the lines a site repeats on many of its pages.

Menus, notices and licence lines recur across the pages of one site.  For each
host the share of its pages that hold a line is its number of pages with the
line divided by its number of pages; lines above a ratio are boilerplate there
and are dropped from every page of that host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.links import components
from thali.llm.shared import BROADCAST_ROWS, bind, read_corpus, words_of

RATIO = 0.01
# A line on fewer pages than this is boilerplate only where most pages of the host have it.
FEW_PAGES = 5
# Pages with less than this share of their characters in repeated lines are no copies.
COPIED_SHARE = 0.2
# Pages with nine in ten words in common agree on one of BANDS runs of BAND_HASHES
# smallest hashes in 96% of cases, pages with half their words in common in 0.02%.
BANDS = 16
BAND_HASHES = 16
SAMPLE_WORDS = 256
# Of what a copy has besides repeated lines, at least this share stands in other copies too.
SHARED_REST = 0.5


def _line_keys(text: Column) -> Column:
    """A 64-bit key for each line of ``text``, null for lines without a visible character."""
    return F.transform(F.split(text, "\n"), lambda line: bind(
        F.btrim(line, F.lit(" \t\r\x0b\x0c")), lambda bare: F.when(bare != "", F.xxhash64(bare))))


def _without(text: Column, keys: Column) -> Column:
    """The lines of ``text`` whose keys are not among ``keys``."""
    return F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(
        F.array_contains(keys, F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))), F.lit(False)))


def _with_lines(docs: DataFrame, site: Column, found: DataFrame) -> DataFrame:
    """``docs`` with the ``lines`` that ``found`` (site, lines) has for their site."""
    size = found.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    return docs.join(F.broadcast(found) if size <= BROADCAST_ROWS else found, site == found["site"], "left")


def _repeated(counts: DataFrame, totals: DataFrame, ratio: float) -> DataFrame:
    """The lines of each site on more than ``ratio`` of its pages: at least two, and most of them if they are few."""
    n, pages = F.col("n"), F.col("pages")
    return (counts.join(totals, "site").where((n > 1) & (n > ratio * pages) & ((n >= FEW_PAGES) | (2 * n > pages)))
            .groupBy("site").agg(F.collect_list("line").alias("lines")).checkpoint())


def _word_pairs(text: Column) -> Column:
    """Hashes of the neighbouring words on each line of ``text``, each once."""
    return F.array_distinct(F.flatten(F.transform(F.split(text, "\n"), lambda line: bind(
        words_of(line), lambda words: F.when(F.size(words) > 1, F.zip_with(
            F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
            lambda one, other: F.xxhash64(one, other))).otherwise(F.array().cast("array<long>"))))))


def _copy_groups(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """(page, component): groups of pages of one site that are copies of each other but for small changes.

    Only pages with a good part of their text in ``repeated`` lines are compared.
    Each is linked to a few hashes of its words, and pages with a hash in common
    form a group, so the work grows with the number of pages, not of pairs.
    Pages that are little else than a menu have nearly all words in common too.
    What tells copies from them is the rest: where a copy was changed, most pairs
    of neighbouring words still stand in other pages of the group.
    """
    text = F.col("text")
    sample = F.slice(F.sort_array(F.transform(F.array_distinct(words_of(text)), lambda word: F.xxhash64(word))),
                     1, SAMPLE_WORDS)
    least = bind(sample, lambda words: F.transform(
        F.sequence(F.lit(1), F.lit(BANDS * BAND_HASHES)),
        lambda seed: F.array_min(F.transform(words, lambda word: F.xxhash64(word, seed)))))
    marks = bind(least, lambda hashes: F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(F.col("host"), band, F.slice(hashes, band * BAND_HASHES + 1, BAND_HASHES))))
    held = F.array_compact(F.array_intersect(_line_keys(text), F.col("lines")))
    copied = bind(held, lambda keys: (F.size(keys) > 0) & (
        F.length(F.array_join(_without(text, keys), "\n")) <= (1 - COPIED_SHARE) * F.length(text)))
    marked = (_with_lines(docs, F.xxhash64("host"), repeated)
              .select(F.xxhash64("host", "text").alias("page"), "host", "text", held.alias("held"), copied.alias("copied"))
              .where("copied").dropDuplicates(["page"])
              .select("page", marks.alias("marks"), _word_pairs(text).alias("pairs"),
                      _word_pairs(F.array_join(_without(text, F.col("held")), "\n")).alias("rest")).checkpoint())
    groups = (components(marked.select(F.col("page").alias("src"), F.explode("marks").alias("dst")))
              .withColumnRenamed("node", "page"))
    grouped = marked.join(groups, "page").select("page", "component", "pairs", "rest").checkpoint()
    common = (grouped.select("component", F.explode("pairs").alias("pair")).groupBy("component", "pair")
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component", "pair"))
    shared = (grouped.select("page", "component", F.explode("rest").alias("pair")).join(common, ["component", "pair"])
              .groupBy("page").agg(F.count(F.lit(1)).alias("shared")))
    return (grouped.join(shared, "page", "left")
            .where(F.coalesce("shared", F.lit(0)) >= SHARED_REST * F.size("rest")).select("page", "component"))


def site_boilerplate(docs: DataFrame, ratio: float = RATIO) -> DataFrame:
    """(site, lines): keys of the lines on more than ``ratio`` of a host's pages.

    ``docs`` has host and text; ``site`` is the hash of the host.  Pages of a
    host with equal text count as one page, and so do near copies, so copies of
    a page don't make its lines boilerplate.  A line on fewer than ``FEW_PAGES``
    pages must stand on most pages of the host, or small hosts would lose lines
    by chance.  A page brings its number of lines to the counts, so a host has at
    most its mean lines per page divided by ``ratio`` such lines.
    """
    docs = docs.where(F.col("text").isNotNull())
    pages = (docs.select(F.xxhash64("host").alias("site"), F.xxhash64("host", "text").alias("page"), F.array_compact(
                 F.array_distinct(_line_keys(F.col("text")))).alias("lines"))
             .groupBy("site", "page").agg(F.first("lines").alias("lines")).checkpoint())
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    counts = (pages.select("site", F.explode("lines").alias("line"))
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint())
    repeated = _repeated(counts, totals, ratio)
    if repeated.isEmpty():
        return repeated
    copies = pages.join(_copy_groups(docs, repeated), "page").checkpoint()

    def surplus(rows: DataFrame, *keys: str) -> DataFrame:
        """How many rows too many the groups bring to each of ``keys``."""
        return (rows.groupBy(*keys, "component").agg((F.count(F.lit(1)) - 1).alias("more")).where("more > 0")
                .groupBy(*keys).agg(F.sum("more").alias("more")))

    more = F.coalesce("more", F.lit(0))
    totals = (totals.join(surplus(copies, "site"), "site", "left")
              .select("site", (F.col("pages") - more).alias("pages")))
    lines = copies.select("site", "component", F.explode("lines").alias("line"))
    counts = (counts.join(surplus(lines, "site", "line"), ["site", "line"], "left")
              .select("site", "line", (F.col("n") - more).alias("n")))
    return _repeated(counts, totals, ratio)


def drop_site_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO) -> DataFrame:
    """``docs`` as struct ``doc`` with cleaned ``text``, ``n_lines`` and ``n_dropped``.

    Lines are compared without the white space around them; blank lines stay.
    Every page loses its site's boilerplate, however little text it has besides.
    Null texts stay null with 0 lines; pages with a null host
    form one site; repeated rows are cleaned alike.  Any other columns, of any
    name, pass through in ``doc``.
    """
    found = site_boilerplate(docs.select(F.col(host).alias("host"), "text"), ratio)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = _with_lines(rows, F.xxhash64(F.col(f"doc.{host}")), found)
    text = F.col("doc.text")
    split = F.split(text, "\n")

    def clean(drop: Column) -> Column:
        return bind(_without(text, drop), lambda lines: F.struct(
            F.array_join(lines, "\n").alias("text"), (F.size(split) - F.size(lines)).alias("n_dropped")))

    drop = F.array_compact(F.array_intersect(_line_keys(text), F.col("lines")))
    result = bind(drop, lambda keys: F.when(F.size(keys) > 0, clean(keys)))
    return (joined.select("doc", result.alias("cleaned"))
            .select("doc", F.coalesce("cleaned.text", "doc.text").alias("text"),
                    F.when(text.isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
                    F.coalesce("cleaned.n_dropped", F.lit(0)).cast("long").alias("n_dropped")))


def without_site_boilerplate(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with cleaned texts and, where it has one, n_chars brought in line."""
    done = drop_site_boilerplate(docs, **settings)
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*[fresh[c].alias(c) if c in fresh else F.col(f"doc.`{c}`") for c in docs.columns])


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines its source repeats, with the number of lines dropped."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "source", "text")
    return drop_site_boilerplate(docs).select("doc.doc_id", "doc.source", "text", "n_lines", "n_dropped")
