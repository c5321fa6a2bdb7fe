"""Quality rules: per-text measures, and lines that too many documents of one host share.

Site furniture (menus, notices, slogans) shows up as lines, short or long, that recur
across the documents of one host.  Lines are normalised (lower case, single spaces,
numbers alike) and hashed; a line is furniture and is removed when more than the share
``max_share`` of its host's distinct documents hold it, and more than ``max_documents``
of them, so that a few documents of a small host do not decide.  With a share, ordinary
sentences that recur by chance stay however many documents a host has.  Copies of one
text count as one document, so a much-copied page does not turn its own lines into
furniture.  A document that loses more than ``max_removed`` of its words is depleted and rejected.

Everything is built-in expressions.  Lines travel as hashes and word counts, copies
merge before the shuffle, and a line's documents are counted map-side first, so
neither a much-copied text nor a ubiquitous line gathers in one task.

Edge cases: a NULL text has no words and fails the base rule; a NULL host counts as
the host ''.  Repeated rows each get the same result.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.llm.texts import WHITE_RUN, WHITE_SPACE, put_back, set_aside, words

SYMBOLS = "#*$%&|<>"
# A word is repeated when it lies in a window of this many words found twice or more in its text.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, given the window hashes in text order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_windows: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        found = F.filter(
            sorted_windows,
            lambda w, n: same(w, F.get(sorted_windows, n - 1)) | same(w, F.get(sorted_windows, n + 1)),
        )
        return F.array_sort(F.transform(found, lambda w: w["i"]))

    def total(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, n: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, n + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    return _let(_let(placed, repeated), total)


def repeated_words(text_words: Column) -> Column:
    """How many words lie in ``WINDOW``-word windows found twice or more, the first one included."""

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
        )
        # Most texts repeat no window; only the others pay for sorting them.
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))

    return _let(F.transform(text_words, lambda w: F.xxhash64(w)), count)


def measures(text: Column) -> dict[str, Column]:
    """The base measures of a text, all BIGINT."""
    text = F.coalesce(text, F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    both = _let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    return {
        "_words": both,
        "word_chars": without(WHITE_SPACE).cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "n_dup_lines": _let(lines, repeated_lines).cast("long"),
    }


def _normalised_line(line: Column) -> Column:
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(line), WHITE_RUN, " ")), "(?<![^ ])[0-9]+(?![^ ])", "0")


def _lines(text: Column) -> Column:
    """Hash and word count of every line with words."""
    counted = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: _let(
            _normalised_line(line),
            lambda l: F.struct(
                F.xxhash64(l).alias("line"),
                F.when(l == "", 0).otherwise(F.length(l) - F.length(F.translate(l, " ", "")) + 1).alias("n"),
            ),
        ),
    )
    return F.filter(counted, lambda l: l["n"] >= 1)


def _host(host: str) -> Column:
    return F.coalesce(F.col(host), F.lit(""))


def furniture(docs: DataFrame, host: str, max_share: float, max_documents: int) -> DataFrame:
    """Per host and distinct text, the furniture lines it holds: ``_host, _text_key, _removed, _removed_words``.

    Only texts with such lines appear.  ``_removed`` lists line hashes and is as long
    as the text has distinct lines at most.
    """
    lines = (
        docs.select(
            _host(host).alias("_host"),
            F.xxhash64("text").alias("_text_key"),
            _lines(F.col("text")).alias("_lines"),
        )
        .groupBy("_host", "_text_key")
        .agg(F.first("_lines").alias("_lines"))
        .select("_host", "_text_key", F.explode("_lines").alias("_l"))
        .groupBy("_host", "_text_key", F.col("_l.line").alias("_line"))
        .agg(F.sum("_l.n").alias("_n"))
    )
    # Below this many documents the share asks for no more than ``max_documents`` does, so only larger hosts are looked up.
    sizes = (
        docs.select(_host(host).alias("_host"), F.xxhash64("text").alias("_text_key"))
        .distinct()
        .groupBy("_host")
        .agg(F.count("*").alias("_all"))
        .where(max_share * F.col("_all") > max_documents)
    )
    shared = (
        lines.groupBy("_host", "_line")
        .agg(F.count("*").alias("_documents"))
        .where(F.col("_documents") > max_documents)
        .join(sizes, "_host", "left")
        .where(F.col("_documents") > max_share * F.coalesce("_all", F.lit(0)))
        .select("_host", "_line")
    )
    return (
        lines.join(shared, ["_host", "_line"])
        .groupBy("_host", "_text_key")
        .agg(F.collect_list("_line").alias("_removed"), F.sum("_n").alias("_removed_words"))
    )


def judge(
    docs: DataFrame,
    host: str = "source",
    max_share: float = 0.05,
    max_documents: int = 10,
    max_removed: float = 0.7,
) -> DataFrame:
    """``docs`` with the base measures, ``removed_words``, ``base_failed``, ``kept`` and ``furniture_lines``.

    ``furniture_lines`` holds the hashes of the lines to remove (NULL for none).
    """
    measured = docs.withColumns({"_host": _host(host), "_text_key": F.xxhash64("text"), **measures(F.col("text"))})
    found = furniture(docs, host, max_share, max_documents)
    judged = measured.join(found, ["_host", "_text_key"], "left").withColumns(
        {
            "n_words": F.col("_words.n").cast("long"),
            "n_repeat_words": F.col("_words.repeated").cast("long"),
            "removed_words": F.coalesce("_removed_words", F.lit(0)),
            "furniture_lines": F.col("_removed"),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    depleted = F.col("removed_words") > max_removed * F.col("n_words")
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~depleted}).drop(
        "_host", "_text_key", "_words", "_removed", "_removed_words"
    )


def clean(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass, without their furniture lines; columns as in ``docs``.

    ``n_chars``, where present, follows the new text.
    """
    named = set_aside(docs, ["text"]).withColumn("host", F.col("document")[host])
    judged = judge(named, "host", **limits).where("kept")

    def stays(line: Column) -> Column:
        return ~F.array_contains(F.col("furniture_lines"), F.xxhash64(_normalised_line(line)))

    text = F.when(F.col("furniture_lines").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    )
    return put_back(judged.select(text.alias("text"), "document"), docs, ["text"], new_text=True)
