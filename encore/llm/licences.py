"""Licence scans: texts that are a known licence or notice, whatever their typography.

A text is brought to a canonical form (small letters, no punctuation, no copyright
statements, one spelling of equivalent words) and its digest is joined to the digests of
known licences. Only whole texts match: a document, or a line of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.licence_texts import DIGESTS, EQUIVALENT, TEXTS

#: A copyright statement starts a line and names a year or holder. Licences also speak of
#: copyright, where a line may break before the word, and such text has to stay.
_START = (
    r"(?im)^[^\p{L}\p{N}\n(©]*(?:portions )?(?:©|\(c\) *(?:copyright *)?(?:19|20)\d\d|copyright[ :]*(?:\(c\)|©|[<\[]?(?:(?:19|20)\d\d|year)"
    r"|(?-i:(?<=Copyright )(?:by )?(?!Licen|Holder|Owner|Notice|Law|Act)\p{Lu})))"
)
#: It ends with the line, its sentence, or where a licence begins.
_END = (
    r"[^\n]*?(?:$|(?=\b(?:permission (?:is|to)|redistribution and|licen[cs]ed under|released under|everyone is permitted)\b)"
    r"|(?<=[\p{L}\p{N}]{2}|\d\d [\p{L}\p{N}])\.(?= +(?-i:\p{Lu}\p{Ll}* \p{Ll})))(?:\s*all rights reserved\b\.?)?"
)


def canonical(text: Column) -> Column:
    """Small letters and digits in single spaces, line feeds kept, without copyright statements."""
    text = F.lower(F.regexp_replace(text, _START + _END, ""))
    text = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT, text)
    return F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", "\n")


def digest(canonical_text: Column) -> Column:
    """Digest of a whole canonical text; null if nothing is left of it."""
    text = F.trim(F.regexp_replace(canonical_text, r"\n+", " "))
    return F.when(text != "", F.sha2(text, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``digest`` of the licences and notices that come with the library."""
    texts = spark.createDataFrame(TEXTS, "licence string, text string")
    return texts.select("licence", digest(canonical(F.col("text"))).alias("digest")).union(
        spark.createDataFrame(DIGESTS, "licence string, digest string")
    )


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per ``doc_id``: ``digest`` of the whole canonical text, the ``licence`` that it is,
    if any, and ``notices``, the known texts that make up a whole line of it.

    Documents without text, or of copyright statements alone, have a null digest. Rows that
    share an id count as one document, those without an id too. Of licences with equal
    digests the first by name is reported. Other columns are ignored.
    """
    known = known.groupBy("digest").agg(F.min("licence").alias("known"))
    text = docs.select("doc_id", canonical(F.col("text")).alias("text"))
    parts = text.select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(digest(F.col("text")).alias("digest"), F.lit(True).alias("whole"))),
                F.coalesce(
                    F.transform(
                        F.array_distinct(F.split("text", "\n")),
                        lambda line: F.struct(F.sha2(F.trim(line), 256).alias("digest"), F.lit(False).alias("whole")),
                    ),
                    F.array(),
                ),
            )
        ).alias("part"),
    ).select("doc_id", "part.*")
    return (
        parts.join(known, "digest", "left")
        .where("whole or known is not null")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
            F.min(F.when(F.col("whole"), F.col("known"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("known")))).alias("notices"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents consist of, or name in a line of their own."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licences(spark))
