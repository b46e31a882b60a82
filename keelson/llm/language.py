"""Identify languages by compression.

A text compresses best beside text of its own language. Each language has a Zstandard dictionary
of raw sample text; a document is compressed with each, and the smallest result names its language.
Long texts are compressed in blocks, so that the dictionary matters to every part of them. When the
two best results lie close together the document is rejected.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import bound_batches

UNKNOWN = "und"
#: Bytes of text compressed at once.
BLOCK = 8192
#: Score below which a document is rejected.
LEAST_MARGIN = 0.002
LETTER = re.compile(r"[^\W\d_]")
#: Single-byte characters other than letters say little about a language.
BLANKS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def plain(text: str) -> bytes:
    """``text`` in lower case, with single blanks for what is not a letter."""
    return b" ".join(text.lower().encode().translate(BLANKS).split())


def learn(labelled: DataFrame, most_docs: int = 200, most_bytes: int = 96_000) -> dict[str, bytes]:
    """Sample text of each language from rows (``doc_id``, ``text``, ``lang``).

    Takes the ``most_docs`` documents of each language whose ids have the smallest hashes, and an
    equal share of ``most_bytes`` from each, so the size of the model does not depend on the data.
    Rows without text or language are left out. Languages come in order of falling frequency.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= most_docs)
    texts = rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select(
        "lang", "turn", F.substring("text", 1, most_bytes // 16).alias("text"))
    counted = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    samples: dict[str, list[bytes]] = {r[0]: [] for r in counted}
    for lang, _, text in sorted(tuple(r) for r in texts.distinct().collect()):
        samples[lang].append(plain(text))
    out = {}
    for lang, parts in samples.items():
        share = max(most_bytes // len(parts), 200)
        out[lang] = b"\n".join(p[:share] for p in parts)[:most_bytes]
    return out


@lru_cache(maxsize=2)
def _compressors(model: tuple[tuple[str, bytes], ...]):
    """A compressor for each language that finds matches of three bytes and more."""
    import zstandard as zstd

    made = []
    for lang, sample in model:
        words = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        how = zstd.ZstdCompressionParameters.from_level(
            5, source_size=BLOCK, dict_size=len(sample), write_content_size=0, min_match=3,
            strategy=zstd.STRATEGY_GREEDY)
        words.precompute_compress(compression_params=how)
        made.append((lang, zstd.ZstdCompressor(dict_data=words, compression_params=how)))
    return made


def judge(text: str | None, compressors) -> tuple[str, float]:
    """The language of ``text`` and by which share its best result is below the second best."""
    if not text or not LETTER.search(text) or not compressors:
        return UNKNOWN, 0.0
    data = plain(text)
    blocks = [data[k:k + BLOCK] for k in range(0, len(data), BLOCK)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in compressors]
    best, *others = sorted(sizes)
    return compressors[sizes.index(best)][0], 1.0 - best / others[0] if others else 1.0


def _judged(docs: DataFrame, model: dict[str, bytes], make, schema) -> DataFrame:
    """Run ``make(batch, languages, scores)`` on every batch of ``docs``."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model.items()))

    def run(batches):
        compressors = _compressors(shared.value)
        for batch in batches:
            found = [judge(t.as_py(), compressors) for t in batch.column("text")]
            yield make(batch, pa.array([x for x, _ in found], pa.string()),
                       pa.array([y for _, y in found], pa.float64()))

    return docs.mapInArrow(run, schema)


def identify(docs: DataFrame, model: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` (how much smaller the best result is than the second
    best, 0 to 1) and ``rejected`` (no language, or a score below ``least_margin``). A null text or
    one without a letter is ``und``; so is every text if the model is empty. Ties go to the more
    frequent language. Repeated rows come back as often as given; extra columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def report(batch, langs, scores):
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), langs, scores],
                                          names=["doc_id", "lang_pred", "score"])

    out = _judged(docs.select("doc_id", "text"), model, report,
                  f"doc_id {kind}, lang_pred string, score double")
    return out.withColumn("rejected", (F.col("lang_pred") == UNKNOWN)
                          | (F.col("score") < least_margin))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def keep_identified(docs: DataFrame, model: dict[str, bytes],
                    least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``docs`` with all columns, without the rows that :func:`identify` rejects."""
    def keep(batch, langs, scores):
        clear = zip(langs.to_pylist(), scores.to_pylist())
        return batch.filter(pa.array([x != UNKNOWN and y >= least_margin for x, y in clear],
                                     pa.bool_()))

    return _judged(docs, model, keep, docs.schema)
