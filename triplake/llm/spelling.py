"""Spelling variants: which rare spellings of a corpus belong to which common ones.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Near words are found by asymmetric chunks: the shorter word
of a pair is cut into two disjoint chunks, the longer one gives its grams at the
places that a chunk can have there. One edit leaves one of the chunks whole and
moves it by one place at most, so the pair meets there; the join then checks
the whole words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.session import materialize

LETTERS = "A-Za-zÀ-ÿ"  # Latin letters with and without accents
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame, text: str, key: str, least: int = 5) -> DataFrame:
    """(key, word) for every run of at least `least` Latin letters, A-Z in lower case.

    A text without such a run, or without any text, gives no rows.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{int(least)},}}"), F.lit(0))
    found = docs.select(F.col(key).alias("key"), F.explode(runs).alias("word"))
    return found.select("key", F.translate("word", UPPER, LOWER).alias("word"))


def _signs(sized: DataFrame, size: Column, added: Column) -> DataFrame:
    """(sign, added, word, n): what a word shares with a near word of its pair, for each place of the edit.

    `size` is the length of the pair's shorter word and `added` what the longer
    one has more. The first chunk keeps its place, the second one moves by
    `added`. Half a word is common in a large vocabulary, so the half of the
    edited chunk that stays whole goes into the sign as well.
    """
    half, quarter = F.floor(size / 2), F.floor(size / 4)
    cuts = F.array(F.lit(0), quarter, half, F.floor((size + half) / 2), size)
    found = sized.select("word", "n", added.alias("added"), size.alias("size"), cuts.alias("cuts"))
    found = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("edited"))
    move = F.when(F.char_length("word") > F.col("size"), 1).otherwise(0)
    before = F.col("word").substr(F.lit(1), F.col("cuts")[F.col("edited")].cast("int"))
    after = F.col("word").substr((F.col("cuts")[F.col("edited") + 1] + move + 1).cast("int"), F.char_length("word"))
    return found.select(F.xxhash64(before, after, "edited", "size", "added").alias("sign"), "word", "n", "added")


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n), both ways round, for every near pair of `words` (word, n)."""
    sized = words.select("word", "n", F.char_length("word").alias("length"))
    added = sized.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("added"))
    short = _signs(added, F.col("length"), F.col("added")).alias("short")
    long = _signs(added, F.col("length") - F.col("added"), F.col("added")).alias("long")
    one, two = F.col("short.word"), F.col("long.word")
    near = (F.col("short.sign") == F.col("long.sign")) & ((F.col("long.added") == 1) | (one < two)) & (F.levenshtein(one, two, 1) == 1)
    ends = F.array(
        F.struct(one.alias("word"), two.alias("other"), F.col("long.n").alias("other_n")),
        F.struct(two.alias("word"), one.alias("other"), F.col("short.n").alias("other_n")),
    )
    # Spark sizes the signs by the few words they come from and would broadcast them.
    # Doubled letters let a pair share more than one sign.
    return short.hint("merge").join(long, near).select(F.explode(ends).alias("end")).select("end.*").repartition("word").dropDuplicates(["word", "other"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of `forms` (word, form).

    Each round jumps twice as far. A form occurs twice as often as its word at
    least, so chains are short and have no loops.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.hint("merge").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = materialize(moved, "spelling-roots")
        if moved.where("moved").limit(1).count() == 0:
            return moved.drop("moved")
        links = moved.drop("moved")


def spelling_forms(occurrences: DataFrame, word: str, least: int = 5, often: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that occurs `often` times or more.

    n counts the rows of `occurrences` that hold the word; words of fewer than
    `least` characters and null words are left out, other columns play no part.
    n_near counts its near words. Its form is the most frequent of them, of
    equally frequent ones the first in code-point order, if that occurs `times`
    as often as the word, which must be 2 or more; else it has none. Its root
    is found by following forms to the last. No rows give no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    words = occurrences.select(F.col(word).alias("word")).where(F.char_length("word") >= least)
    words = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= often), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.minus"))
    common = F.col("form_n") >= times * F.col("n")
    known = materialize(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"),
        ), "spelling-forms",
    )
    roots = _roots(known.where("form is not null"))
    return known.hint("merge").join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
