"""Grouping of spelling variants: words of a corpus that are one letter away from a more frequent one.

Two words within one edit share all letters before it and after it. So each word is
filed by what surrounds either half of its letters, and only words filed together
are compared, on the half that is left. Those halves are scanned in sorted order:
the rows of the edit matrix that belong to letters shared with the word before are
kept, and words that share a beginning already more than one edit away are skipped.
Where too many words are filed together, their halves are halved again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kg_audit.llm.corpus import store

LETTER_RUNS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, RAREST = 5, 3  # letters and occurrences that a word needs
GROUP_WORDS = 4000  # beyond so many words filed together, the compared part is halved
FAR = 1 << 30  # more edits, or letters, than any word has
FOUND = "word string, n_near long, n long, near string"


def letter_runs(text: Column) -> Column:
    """The longest runs of letters in ``text``, with A-Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTER_RUNS), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, UPPER, LOWER))


def vocabulary(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """(word, n): how often each word of the column ``word`` occurs, without short and rare ones."""
    counts = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= rarest)


def _filed(parts: DataFrame) -> DataFrame:
    """Adds the letters of ``word`` from ``start`` to ``end``, and as ``shared`` what surrounds them.

    Both are places in the longer word of a pair, which has ``size`` letters; a word
    with one letter less has one less in between.
    """
    after = F.length("word") - (F.col("size") - F.col("end"))
    between = F.substring("word", F.col("start") + 1, after - F.col("start"))
    around = F.concat(F.substring("word", F.lit(1), F.col("start")), F.lit(" "), F.substring("word", after + 1, F.col("size")))
    return parts.withColumn("part", between).withColumn("shared", F.concat_ws(" ", "size", "start", "end", around))


def _halves(parts: DataFrame) -> DataFrame:
    """Each row twice, once for either half of its places."""
    middle = F.ceil((F.col("start") + F.col("end")) / 2).cast("int")
    halves = F.array(F.struct(F.col("start"), middle.alias("end")), F.struct(middle.alias("start"), F.col("end")))
    return _filed(parts.select("word", "n", "size", F.explode(halves).alias("half")).select("word", "n", "size", "half.*"))


def filed_words(words: DataFrame, limit: int = GROUP_WORDS) -> DataFrame:
    """Every word under each ``shared`` where words one edit away can stand.

    Of two such words the longer decides, so a word is filed for its own length and for one
    letter more. Parts of two letters are not halved again: the alphabet bounds how many there are.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1))
    parts = words.select("word", "n", sizes.alias("size")).select("*", F.lit(0).alias("start"), F.col("size").alias("end"))
    parts, done = _halves(parts), []
    while True:
        parts = store(parts, "filed-words")
        large = parts.filter("end - start > 2").groupBy("shared").count().filter(F.col("count") > limit).select("shared")
        large = store(large, "large-groups")
        if large.isEmpty():
            break
        done.append(parts.join(large, "shared", "left_anti"))
        parts = _halves(parts.join(large, "shared", "left_semi"))
    for other in done:
        parts = parts.unionByName(other)
    return parts


def within_one_edit(word: str, others: list[str], shared: list[int]) -> list[int]:
    """Places in the sorted ``others`` of those exactly one edit from ``word``.

    ``shared`` says how many letters each has in common with the one before. A row of the
    edit matrix holds the three cells around the diagonal; the rest are above one.
    """
    letters, found = word + "\0" * 3, []
    rows, skipped = [(FAR, 0, 1)], FAR
    for place, (other, common) in enumerate(zip(others, shared)):
        if common >= skipped:
            continue
        skipped = FAR
        del rows[common + 1 :]
        for depth in range(len(rows), len(other) + 1):
            letter, (left, middle, right) = other[depth - 1], rows[-1]
            left = min(left + (letter != letters[depth - 2]), middle + 1)
            middle = min(middle + (letter != letters[depth - 1]), right + 1, left + 1)
            right = min(right + (letter != letters[depth]), middle + 1)
            if min(left, middle, right) > 1 or depth > len(word) + 1:
                skipped = depth
                break
            rows.append((left, middle, right))
        else:
            longer = len(word) - len(other)
            if abs(longer) <= 1 and rows[-1][longer + 1] == 1:
                found.append(place)
    return found


def _common(one: str, other: str) -> int:
    """How many letters both begin with."""
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _compare(rows: list[tuple]) -> Iterator[tuple]:
    """For the words filed under one ``shared``: how many are near each, and the most frequent of those."""
    _, size, start, end, _, _, _ = rows[0]
    parts = [row[4] for row in rows]
    common = [0, *map(_common, parts, parts[1:])]
    for _, _, _, _, part, word, _ in rows:
        near = []
        for place in within_one_edit(part, parts, common):
            other, n = rows[place][5:]
            # A pair may be filed together more than once; it counts where its first difference lies.
            if max(len(word), len(other)) == size and start <= _common(word, other) < end:
                near.append((-n, other))
        if near:
            n, other = min(near)
            yield word, len(near), -n, other


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs ``_compare`` on each group of sorted rows; a group may go on in the next batch."""
    group: list[tuple] = []
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False, name=None):
            if group and row[0] != group[0][0]:
                found += _compare(group) if len(group) > 1 else ()
                group = []
            group.append(row)
        yield pd.DataFrame(found, columns=["word", "n_near", "n", "near"])
    if len(group) > 1:
        yield pd.DataFrame(list(_compare(group)), columns=["word", "n_near", "n", "near"])


def near_words(words: DataFrame, limit: int = GROUP_WORDS) -> DataFrame:
    """(word, n_near, form, form_n): for words with others one edit away, how many, and the most frequent of them.

    Of equally frequent ones the smallest in code-point order is taken.
    """
    columns = ["shared", "size", "start", "end", "part", "word", "n"]
    filed = filed_words(words, limit).select(columns).repartition("shared").sortWithinPartitions("shared", "part", "word")
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    found = filed.mapInPandas(_near, FOUND).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends. Each round doubles the steps taken."""
    now = store(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        now = store(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def group_variants(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST, ratio: int = 2) -> DataFrame:
    """Every word of the column ``word`` with the word it is probably a variant of.

    ``form`` is the most frequent word one edit away, if that is at least ``ratio`` times as
    frequent, and ``root`` the last word reached by following forms. Null words are ignored.
    """
    known = store(vocabulary(words, shortest, rarest), "vocabulary")
    found = known.join(near_words(known), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = found.withColumn("form", F.when(is_form, F.col("form"))).withColumn("form_n", F.when(is_form, F.col("form_n")))
    found = store(found, "word-forms")
    return found.join(roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def text_variants(docs: DataFrame) -> DataFrame:
    """``group_variants`` for the runs of letters in the column ``text``."""
    return group_variants(docs.select(F.explode(letter_runs(F.col("text"))).alias("word")))
