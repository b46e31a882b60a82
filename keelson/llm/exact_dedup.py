"""Exact duplicates by two-pass Bloom filtering, in DataFrame functions only.

The first pass hashes every text into the cells of a bitmap and marks those that two or more rows hit.
The second pass tests every row against that bitmap: a row with a cell of its own is certainly unique
and passes straight through with all its columns; only the others are shuffled and compared by their
full SHA-256 digest. The bitmap grows with the rows, so the share of unique rows that are shuffled stays
at about 5% at most, up to 32 MB for 33 million rows. Beyond that it gets crowded, which sends more rows through
the shuffle and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 64
#: Words of a bitmap that are gathered in one array.
CHUNK = 4096


def bitmap_bits(rows: int, most: int = 28) -> int:
    """Bits of a cell number: 8 to 16 cells for each of ``rows``, but at most 2**``most`` cells."""
    return min(most, max(8, (8 * rows).bit_length()))


def _cells(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(1 << bits)) for seed in (1, 2)]


def shared_cells(digests: DataFrame, column: str, bits: int) -> DataFrame:
    """One row with ``words``: a bitmap of the cells hit twice or more, as arrays of ``CHUNK`` longs."""
    spark = digests.sparkSession
    hit = (digests.select(F.explode(F.array(*_cells(F.col(column), bits))).alias("cell"))
           .groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("cell") % WORD).cast("int"))
    words = hit.select(F.expr(f"cell div {WORD}").alias("word"), set_bit.alias("bits"))
    blank = spark.range((1 << bits) // WORD).select(F.col("id").alias("word"),
                                                    F.lit(0).cast("long").alias("bits"))

    def in_order(key: str, value: str):
        return F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value])

    chunks = (blank.unionByName(words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
              .groupBy(F.expr(f"word div {CHUNK}").alias("chunk")).agg(in_order("word", "bits").alias("part")))
    return chunks.agg(in_order("chunk", "part").alias("words"))


def _marked(rows: DataFrame, id_col: str, text_col: str, bits: int | None) -> tuple[DataFrame, DataFrame]:
    """The rows of ``mark_duplicates`` that may repeat a text, and those that certainly do not."""
    added = ("text_sha256", "keep_id", "group_size", "kept")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    base = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c not in added],
                       F.sha2(text, 256).alias("text_sha256"))
    bits = bits or bitmap_bits(rows.count())
    words = shared_cells(base.select("text_sha256"), "text_sha256", bits).scalar()
    repeated = F.lit(True)
    for cell in _cells(F.col("text_sha256"), bits):
        chunk = F.get(words, F.floor(cell / (WORD * CHUNK)).cast("int"))
        word = F.get(chunk, (F.floor(cell / WORD) % CHUNK).cast("int"))
        repeated = repeated & (F.getbit(word, (cell % WORD).cast("int")) == 1)

    maybe, single = base.where(repeated), base.where(~repeated)
    groups = (maybe.groupBy(F.col("text_sha256").alias("group_digest"))
              .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .repartition("group_digest"))  # lets Spark split a text with very many copies
    joined = (maybe.alias("m").join(groups.alias("g"), F.col("m.text_sha256") == F.col("g.group_digest"))
              .select("m.*", "g.keep_id", "g.group_size")
              .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))
    return joined, single.withColumns({
        "keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})


def mark_duplicates(rows: DataFrame, id_col: str, text_col: str, bits: int | None = None) -> DataFrame:
    """All rows and columns of ``rows`` with their group of equal texts.

    Adds ``text_sha256`` (lower-case hex of the UTF-8 text), ``keep_id`` (largest id of the
    group), ``group_size`` (its rows) and ``kept`` (this row has that id). ``bits`` sets the
    bitmap to 2**bits cells; without it the number of rows does.

    A null text counts as empty. Texts are compared unchanged. Null ids are never kept while the
    group has another id; in a group of null ids only, ``keep_id`` is null and all rows are kept,
    since nothing tells them apart. Rows that repeat both id and text share one verdict. Columns of
    the input with one of the added names are replaced. An empty table gives an empty result.
    """
    maybe, single = _marked(rows, id_col, text_col, bits)
    return maybe.unionByName(single)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct text, with the columns of ``docs``.

    It has the largest id of its text. Of several such rows, also of those with null ids only, any one
    stays. Columns of any name keep their values.
    """
    rows = docs.select(F.struct("*").alias("row"))
    maybe, single = _marked(rows, f"row.`{id_col}`", f"row.`{text_col}`", None)
    return maybe.where("kept").dropDuplicates(["text_sha256"]).unionByName(single).select("row.*")
