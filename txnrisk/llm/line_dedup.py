"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

The earliest occurrence of a line stays. Near repeats differ by one inserted, deleted or
replaced character: two such lines become equal once at most one character is deleted from
each, so all single deletions of a line are hashed, equal hashes are joined, and the edit
distance of what meets is computed. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnrisk.llm.common import cut_lineage, read_documents

#: Edits within which two lines count as the same.
MAX_EDITS = 1

#: Least characters in the blocks' measure; lines of no more characters are all compared by their deletions.
LEAST_STEP = 8

#: Blocks of the finer search for lines that may be one edit apart.
SMALL_BLOCKS = 32

#: Character hashes are cut to this many bits, so that the sum over a line stays a long.
CHAR_HASH_BITS = 40


def corpus_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(a, b, place, words)`` for each line that is not blank.

    ``a`` and ``b`` are a 128-bit hash of the line's text ``words``; ``place`` orders the lines of the corpus by
    document id, then by a hash of the document's text (which tells rows with the same id apart), then by line number.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"),
                       F.posexplode(F.split(text_col, "\n")).alias("number", "words"))
    return rows.filter(F.trim("words") != "").select(
        F.xxhash64("words").alias("a"), F.xxhash64(F.lit("line"), "words").alias("b"),
        F.struct("id", "mark", "number").alias("place"), "words")


def intact_keys(words: str, blocks: int) -> Column:
    """Hashes of a line without one of its blocks, for each block; lines one edit apart share at least one.

    The edit lies in one block, and the text before and behind that block is the same in both lines. Blocks are
    measured on the line's length rounded down to a multiple of ``blocks`` (of 8, if that is more). A line whose
    length is such a multiple also offers the keys of lines with one character less, unless those are too short.
    """
    length, step = F.char_length(words), max(LEAST_STEP, blocks)
    sizes = F.array_distinct(F.array(*(((length - less) / step).cast("int") * step for less in (0, 1))))
    sizes = F.filter(sizes, lambda size: size > 0)
    return F.flatten(F.transform(sizes, lambda size: F.array(*(
        F.xxhash64(size, F.lit(block), F.left(F.col(words), (size / blocks).cast("int") * block),
                   F.right(F.col(words), size - (size / blocks).cast("int") * (block + 1)))
        for block in range(blocks)))))


def with_partner(lines: DataFrame, blocks: int) -> DataFrame:
    """Distinct hashes ``a`` of lines that share a key of ``intact_keys`` with a different line."""
    keys = cut_lineage(lines.select("a", F.explode(intact_keys("words", blocks)).alias("key")))
    shared = cut_lineage(keys.groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high"))
                         .filter("low <> high").select("key"))
    return cut_lineage(keys.join(shared, "key", "left_semi").select("a").distinct())


def deletion_keys(lines: DataFrame) -> DataFrame:
    """``(a, key)``: a hash of each line and of the line without each one of its characters.

    The hash of a string is the sum of hashes of its characters with their positions. After a deletion the
    characters behind it stand one position earlier, so running sums give all variants' hashes in one pass.
    """
    chars = lines.select("a", F.posexplode(F.regexp_extract_all("words", F.lit("(?s)."), F.lit(0))).alias("at", "char"))
    here, moved = (F.xxhash64("char", F.col("at") - back).bitwiseAND(F.lit(2**CHAR_HASH_BITS - 1)) for back in (0, 1))
    whole = Window.partitionBy("a").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = Window.partitionBy("a").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    without = F.sum(here).over(so_far) - here + F.sum(moved).over(whole) - F.sum(moved).over(so_far)
    # The whole line rides along with its first character.
    keys = F.when(F.col("at") == 0, F.array(without, F.sum(here).over(whole))).otherwise(F.array(without))
    return chars.select("a", keys.alias("keys")).select("a", F.explode("keys").alias("key")).distinct()


def near_repeats(lines: DataFrame, min_chars: int) -> DataFrame:
    """Hashes ``(a, b)`` of distinct lines of at least ``min_chars`` for which an earlier such line lies one edit away.

    A line with such a neighbour shares a half with it, and of many small blocks all but one; the deletions are made
    only for lines that do. Lines that share a deletion number at most a line's length times the alphabet, however
    often each repeats, since repeats of a line count once.
    """
    length = F.char_length("words")
    long = lines.filter(length >= max(min_chars, LEAST_STEP))
    found = long.join(with_partner(long, 2), "a", "left_semi")
    if min_chars <= LEAST_STEP:
        found = found.filter(length > LEAST_STEP).unionByName(lines.filter(length.between(min_chars, LEAST_STEP)))
    texts = cut_lineage(found.groupBy("a", "b").agg(F.min("place").alias("place"), F.first("words").alias("words")))
    is_short = F.char_length("words") < 2 * SMALL_BLOCKS
    # The only neighbour of the shortest of the other lines may have one character less.
    partners = texts.filter(F.char_length("words") >= 2 * SMALL_BLOCKS - 1)
    close = texts.filter(~is_short).join(with_partner(partners, SMALL_BLOCKS), "a", "left_semi")
    texts = cut_lineage(close.union(texts.filter(is_short).select(close.columns)))
    keys = deletion_keys(texts)
    pairs = keys.join(keys.select(F.col("a").alias("other"), "key"), "key").filter("other <> a").select("other", "a").distinct()
    others = texts.select(F.col("a").alias("other"), F.col("place").alias("other_place"), F.col("words").alias("other_words"))
    return (pairs.join(others, "other").join(texts, "a").filter("other_place < place")
            .filter(F.levenshtein("other_words", "words", MAX_EDITS) >= 0).select("a", "b").distinct())


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers.

    Lines and numbers are sorted together, so a line is dropped if its number follows it.
    """
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("number"), F.lit(0).alias("drop"), x.alias("words")))
    drops = F.transform(numbers, lambda n: F.struct(n.alias("number"), F.lit(1).alias("drop"), F.lit("").alias("words")))
    merged = F.array_sort(F.concat(lines, drops))
    marked = F.zip_with(merged, F.slice(merged, F.lit(2), F.size(merged)), lambda x, after: F.when(
        (x["drop"] == 0) & ~F.coalesce(after["number"] == x["number"], F.lit(False)), x["words"]))
    return F.array_join(F.filter(marked, lambda x: x.isNotNull()), "\n")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", near_min_chars: int = 1) -> DataFrame:
    """All rows and columns of ``docs`` with repeated lines cut from the text, and ``removed_lines``, their number.

    Blank lines always stay, and a null text stays null. A null id comes before all others. Rows that are equal in
    id and text count as one document: each gets the same text back. A column named ``removed_lines`` is replaced.
    Lines of fewer than ``near_min_chars`` characters, such as numbered headings, repeat only if they are equal.
    """
    lines = corpus_lines(docs, id_col, text_col)
    repeated = cut_lineage(lines.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
                           .filter("copies > 1").select("a", "b", "first"))
    near = cut_lineage(near_repeats(lines, near_min_chars))
    # Near repeats have no place at which they may stay.
    rules = cut_lineage(repeated.join(near, ["a", "b"], "left_anti").union(
        near.select("a", "b", F.lit(None).cast(repeated.schema["first"].dataType))))
    cuts = (lines.select("a", "b", "place").join(rules, ["a", "b"]).filter("first is null or place <> first")
            .groupBy(F.col("place.id").alias("cut_id"), F.col("place.mark").alias("cut_mark"))
            .agg(F.collect_set("place.number").alias("cut_numbers")))
    kept = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"))
    joined = rows.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("mark") == F.col("cut_mark")), "left")
    text = F.col("row").getField(text_col)
    new_text = F.when(F.col("cut_numbers").isNull(), text).otherwise(without_lines(text, F.col("cut_numbers")))
    return joined.select(*((new_text if c == text_col else F.col("row").getField(c)).alias(c) for c in kept),
                         F.coalesce(F.size("cut_numbers"), F.lit(0)).alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier place of the corpus already has."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
