"""Fuzzy line de-duplication across documents.

Lines that are equal but for case and punctuation share an id. The others meet by the blocks
of their SimHash, see :mod:`.simhash`. The lines of a block are compared with one of them
first. Only where that leaves several groups, each line is also compared with the first of
every other group. Lines of any length are similar by the same edit distance. Of each
connected group one occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.simhash import SIMILARITY, line_keys
from encore.llm.tables import components, stored
from encore.llm.texts import flat, slices

#: Lines of fewer bytes are only equal if their punctuation is too.
PLAIN = 20
#: Documents are told apart by this many values when only some of them are needed.
_MARKS = 1 << 20


def _normal(line: Column) -> Column:
    """Small letters and digits, with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _identity(line: Column, normal: Column) -> Column:
    """Equal for lines that count as equal. In very short lines, punctuation matters."""
    whole = (F.octet_length(line) >= PLAIN) & (normal != "")
    return F.xxhash64(whole, F.when(whole, normal).otherwise(F.regexp_replace(F.lower(line), r"^\s+|\s+$", "")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _alike(left: str, right: str) -> int:
    """How many characters the texts have in common at the start."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if left[low:middle] == right[low:middle] else (low, middle - 1)
    return low


def edits_within(left: str, right: str, most: int) -> bool:
    """Whether at most ``most`` characters have to be put in, left out or replaced to make one
    text from the other. Each bit of the integers stands for a character of ``left`` (the
    bit-parallel method of Myers)."""
    start = _alike(left, right)
    left, right = left[start:], right[start:]
    end = _alike(left[::-1], right[::-1])
    left, right = left[: len(left) - end], right[: len(right) - end]
    if not left or not right:
        return len(left) + len(right) <= most
    codes = np.frombuffer(left.encode("utf-32-le"), np.uint32)
    places = {chr(c): int.from_bytes(np.packbits(codes == c, bitorder="little").tobytes(), "little") for c in np.unique(codes)}
    every, last = (1 << len(left)) - 1, len(left) - 1
    up, down, distance = every, 0, len(left)
    for done, char in enumerate(right, 1):
        same = places.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (every & ~(level | up)), level & up
        distance += (right_up >> last & 1) - (right_down >> last & 1)
        if distance - (len(right) - done) > most:
            return False
        right_up, right_down = (right_up << 1 | 1) & every, right_down << 1 & every
        up, down = right_down | (every & ~(level | right_up)), level & right_up
    return distance <= most


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``id`` (equal for lines that count as equal) and ``keys`` of
    each line that isn't blank. Lines without a letter or digit have no keys."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(r"\S")).withColumn("normal", _normal(F.col("line")))
    lines = lines.select("doc_id", "line_no", _identity(F.col("line"), F.col("normal")).alias("id"), "normal")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "normal")):
            line, key = line_keys(*flat(part.column("normal")))
            bounds = pa.array(np.searchsorted(line, np.arange(len(part) + 1)).astype(np.int32))
            keys = pa.ListArray.from_arrays(bounds, pa.array(key.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "line_no", "id")), keys], ["doc_id", "line_no", "id", "keys"])

    return lines.mapInArrow(hashed, "doc_id long, line_no int, id long, keys array<long>")


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and ``normal`` text of the lines at ``places``."""
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(_MARKS))
    marks = places.select(mark.alias("mark")).distinct()  # at most _MARKS rows, so that these can be broadcast
    texts = docs.select("doc_id", "text", mark.alias("mark")).join(F.broadcast(marks), "mark", "left_semi")
    places = places.groupBy("doc_id").agg(F.collect_list(F.struct("id", "line_no")).alias("places"))

    def placed(lines: Column) -> Column:
        return F.transform("places", lambda place: F.struct(place["id"].alias("id"), F.get(lines, place["line_no"]).alias("line")))

    found = texts.join(places, "doc_id").select(F.explode(_with(F.split("text", "\n"), placed)).alias("found")).select("found.*")
    # rows that share an id may have another line at this place
    found = found.withColumn("normal", _normal(F.col("line"))).where(_identity(F.col("line"), F.col("normal")) == F.col("id"))
    return stored(found.select("id", "normal").dropDuplicates(["id"]), "lines")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` of ids ``a`` and ``b`` whose lines are similar."""
    pairs = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    short, long = F.least(F.char_length("left"), F.char_length("right")), F.greatest(F.char_length("left"), F.char_length("right"))
    pairs = pairs.withColumn("most", F.floor(F.round(long * (1 - SIMILARITY), 6)).cast("int"))
    # lines too short for an edit that have the same letters differ in punctuation, which counts there
    pairs = pairs.where((F.col("most") > 0) & (long - short <= F.col("most")))
    return pairs.where(F.udf(lambda *line: edits_within(*line), "boolean")("left", "right", "most")).select("a", "b")


def similar_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id that similar lines lead to, of all lines that
    are similar to a line with a smaller id."""
    key = Window.partitionBy("key")
    keyed = lines.select("id", "keys").dropDuplicates(["id"]).select("id", F.explode("keys").alias("key"))
    keyed = keyed.withColumn("first", F.min("id").over(key)).withColumn("last", F.max("id").over(key))
    shared = stored(keyed.where("first < last").drop("last"), "line-keys")
    places = lines.join(shared.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("place"))
    texts = _texts(docs, stored(places.select("id", "place.*"), "line-places"))
    near = stored(_similar(shared.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(), texts), "similar-lines")
    groups = components(near).toDF("id", "group")
    # lines of a key that are not yet in one group
    shared = shared.join(groups, "id", "left").select("key", "id", F.coalesce("group", "id").alias("group"))
    several = shared.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    shared = stored(shared.join(several, "key"), "line-groups")
    others = shared.groupBy("key", "group").agg(F.min("id").alias("b")).withColumnRenamed("group", "other")
    pairs = shared.join(others, "key").where("group <> other").select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
    return components(groups.toDF("a", "b").union(_similar(pairs, texts))).toDF("id", "group")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of each line that is a copy, but for small edits,
    of one that comes earlier by document and line."""
    lines = stored(hashed_lines(docs), "hashed-lines")
    grouped = lines.join(similar_lines(docs, lines), "id", "left").select(
        F.coalesce("group", "id").alias("group"), F.struct("doc_id", "line_no").alias("place")
    )
    firsts = grouped.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return grouped.join(firsts, "group").where("place <> first").select("place.*")


def without_repeated_lines(docs: DataFrame, own: float = 0.0) -> DataFrame:
    """``docs`` with each group of similar lines reduced to its first occurrence. A text that
    loses lines and is left with less than the share ``own`` of its characters is emptied.

    Only ``text`` changes, and ``n_chars``, if there is such a column. Blank lines stay, as
    do null texts and rows without an id. A document whose lines are all copies is left
    with an empty text. Rows that share an id are treated as one document: a line that
    goes from one goes from all.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    out = docs.join(gone, "doc_id", "left").withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
    left = F.when(F.char_length("_kept") >= own * F.char_length("text"), F.col("_kept")).otherwise("")
    out = out.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return out.select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each line that repeats an earlier one removed."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
