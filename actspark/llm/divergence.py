"""Quality rules by distribution: does a document read like its language?

Every language has two references, taken from all its documents: the usual shares of
kinds of characters, and the shares of its most common words. A document is compared
with both by Jensen-Shannon distance, 0 for equal shares and 1 for disjoint ones.
Short texts stray by chance, so a document may differ by what sampling explains, and
only texts of a least length are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actspark.llm.columns import bind, words_of
from actspark.session import bounded_broadcast, checkpoint

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words that may stand in repeated windows
WINDOW = 3  # words of a window
FEW = 32  # repeated windows that are looked up one by one; more are found by sorting

SYMBOL = "[#*$%&|<>]"
# Kinds of characters that are counted apart, beside blanks and letters with accents; all others are one more.
KINDS = [SYMBOL, "[A-Z]"]
COMMON_WORDS = 10  # of a language that are counted apart; all others are one more kind
# Greatest distances, beyond what sampling explains; they part labelled good and bad documents.
MAX_CHARACTER_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.2
COMPARED_CHARACTERS = 300
COMPARED_WORDS = 100
MAX_LANGUAGES = 10_000  # whose references, under 1 KB each, are sent to every task


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def character_counts(text: Column, words: Column) -> Column:
    """Characters of each kind as ``array<double>``; a letter with an accent counts by its further bytes."""
    blanks = F.char_length(text) - F.char_length(F.array_join(words, ""))
    kinds = [blanks, F.octet_length(text) - F.char_length(text), *[F.regexp_count(text, F.lit(k)) for k in KINDS]]
    counts = F.array(*[n.cast("double") for n in kinds])
    return bind(counts, lambda found: F.concat(found, F.array(F.greatest(F.char_length(text) - _total(found), F.lit(0.0)))))


def shares(counts: Column) -> Column:
    return bind(counts, lambda c: bind(_total(c), lambda total: F.transform(c, lambda n: n / total)))


def divergence(left: Column, right: Column) -> Column:
    """Square of the Jensen-Shannon distance (base 2) of two arrays of shares."""

    def part(share: Column, other: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(0.0)

    return _total(F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))) / 2


def by_chance(kinds: int, size: Column) -> Column:
    """The divergence expected of a sample of ``size`` from the reference itself."""
    return F.lit(kinds / (8 * math.log(2))) / size


def window_hashes(words: Column, window: int = WINDOW) -> Column:
    """A 64-bit hash of each window of words."""
    n = F.greatest(F.size(words) - window + 1, F.lit(0))
    ahead = [F.slice(words, k + 1, n).alias(str(k)) for k in range(window)]
    return F.transform(F.arrays_zip(*ahead), lambda several: F.xxhash64(several))


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """Words that stand in a window found at least twice in the text, given all windows' hashes."""

    def twice(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, i: h == F.get(ordered, i - 1)))

    def places(again: Column) -> Column:
        few = F.transform(hashes, lambda h, i: F.when(F.array_contains(again, h), i))
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(again) <= FEW, F.filter(few, lambda i: i.isNotNull())).otherwise(bind(pairs, neighbours))

    def neighbours(seen: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(seen, i)["hash"] == F.get(seen, j)["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(seen, lambda w, i: same(i, i - 1) | same(i, i + 1)), lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    found = bind(bind(bind(F.sort_array(hashes), twice), places), covered)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def references(documents: DataFrame) -> DataFrame:
    """``lang``, ``usual`` (median shares of characters), ``common`` (words of letters) and ``portions`` (their shares).

    ``documents`` has ``lang`` and ``text``, neither null. Shares are rounded to a
    thousandth, so that a median keeps at most 1001 counts.
    """
    long = documents.where(F.char_length("text") >= COMPARED_CHARACTERS)
    long = long.withColumn("words", words_of(F.col("text")))
    long = long.select("lang", shares(character_counts(F.col("text"), F.col("words"))).alias("s"))
    middle = F.array(*[F.median(F.round(F.get("s", F.lit(i)), 3)) for i in range(len(KINDS) + 3)])
    usual = long.groupBy("lang").agg(middle.alias("_middle")).select("lang", shares(F.col("_middle")).alias("usual"))
    words = documents.select("lang", F.explode(words_of(F.col("text"))).alias("word"))
    counts = checkpoint(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.where(F.col("word").rlike(r"^\p{L}+$")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "word"))
    )
    top = ranked.where(F.col("_rank") <= COMMON_WORDS).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("_rank", "word", "n"))).alias("_top"))
    total = counts.groupBy("lang").agg(F.sum("n").alias("_all"))
    portions = F.transform("_top", lambda w: w["n"] / F.col("_all"))
    top = top.join(total, "lang").select("lang", F.col("_top.word").alias("common"), portions.alias("_known"))
    top = top.select("lang", "common", F.concat("_known", F.array(1 - _total(F.col("_known")))).alias("portions"))
    return usual.join(top, "lang", "full")


def word_counts(words: Column, common: Column) -> Column:
    """How often each of the ``common`` words occurs among ``words``, then all others."""
    each = [F.coalesce(F.size(words) - F.size(F.array_remove(words, F.get(common, F.lit(i)))), F.lit(0)) for i in range(COMMON_WORDS)]
    known = F.slice(F.array(*[n.cast("double") for n in each]), F.lit(1), F.size(common))
    return bind(known, lambda n: F.concat(n, F.array(F.size(words) - _total(n))))


def judge(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether it is ``kept``.

    ``base_failed`` marks documents with under ``MIN_WORDS`` words or over
    ``MAX_REPEATED`` percent of them in repeated windows. The others are kept unless
    their characters or words stray from their language. Null texts are empty; null
    languages count as one. Where a language has no reference, nothing strays from it.
    """
    texts = documents.select(key, F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    known = checkpoint(references(texts.select("lang", "text")))
    rows = texts.join(bounded_broadcast(known, MAX_LANGUAGES), "lang", "left").withColumn("_words", words_of(F.col("text")))
    rows = rows.withColumn("_windows", window_hashes(F.col("_words")))
    length, words = F.char_length("text"), F.col("_words")
    characters = divergence(shares(character_counts(F.col("text"), words)), F.col("usual")) - by_chance(len(KINDS) + 3, length)
    spread = divergence(shares(word_counts(words, F.col("common"))), F.col("portions")) - by_chance(COMMON_WORDS, F.size(words))
    strays = [
        F.when(length >= COMPARED_CHARACTERS, characters > MAX_CHARACTER_DISTANCE**2),
        F.when(F.size(words) >= COMPARED_WORDS, spread > MAX_WORD_DISTANCE**2),
    ]
    measured = rows.select(
        key,
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
        (F.coalesce(strays[0], F.lit(False)) | F.coalesce(strays[1], F.lit(False))).alias("_strays"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("_strays")).drop("_strays")
