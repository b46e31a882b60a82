"""Pack documents into as few fixed-length sequences as possible.

Documents are encoded and, only where one is longer than a sequence, cut into pieces. How pieces
fill sequences depends on their lengths alone, and there are no more lengths than tokens in a
sequence. So the packing is solved on the number of pieces of each length, by bin completion: the
longest remaining piece opens a sequence, a branch-and-bound search enumerates the fillings that no
other filling dominates, and the best-fit filling is the first incumbent. Each solved pattern is
used for as many sequences as the remaining counts allow. The packing of all pieces by best fit is the
incumbent of the whole: it stays unless the search needs fewer sequences. Spark then hands every piece its
place from its rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.store import stored

PIECES = "piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first long, last long, copies int, sequence long, base long"


#: The tokenizer's own division of words, for lower-case words of these letters.
SIMPLE = re.compile(r"[!-~ß-öø-ÿ]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


class WordIds:
    """Ids of texts, as 32-bit little-endian integers, with every distinct word encoded once.

    For a tokenizer that drops white space and case and closes each part of a word with a ``</w>``
    token, the ids of a text are those of its words' parts in turn. New parts are encoded many at a
    time, and unusual words each by itself. The tables are emptied at ``most`` entries.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core for each task
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        vocabulary = self.tokenizer.get_vocab()
        self.closes = bytearray(max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.closes[i] = token.endswith("</w>")
        self.words, self.parts = {}, {}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        simple, other = {}, []
        for word in words:
            text = word.decode()
            if SIMPLE.fullmatch(text) and "<|" not in text and text == text.lower():
                simple[word] = PARTS.findall(text)
            else:
                other.append((word, text))
        new = list({p for parts in simple.values() for p in parts if p not in self.parts})
        for at in range(0, len(new), 100):
            some = iter(new[at:at + 100])
            ids, start = self._encode([" ".join(new[at:at + 100])])[0], 0
            for end, i in enumerate(ids, 1):
                if self.closes[i]:
                    self.parts[next(some)] = array("I", ids[start:end]).tobytes()
                    start = end
        known = self.parts
        self.words.update((w, b"".join([known[p] for p in parts])) for w, parts in simple.items())
        for (word, _), ids in zip(other, self._encode([text for _, text in other])):
            self.words[word] = array("I", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.words) + len(self.parts) > self.most:
            self.words, self.parts = {}, {}
        plain = [(t or "").encode() for t in texts]
        # Special tokens are matched before case is dropped.
        split = [(t if b"<|" in t else t.lower()).split() for t in plain]
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table for each Python worker, shared by the tasks that it runs in turn."""
    return WordIds(path)


def cut(ids: bytes, size: int):
    """Pieces of at most ``size`` ids: number, ids before it, ids, and CRC-32 of its bytes."""
    for k, at in enumerate(range(0, len(ids), 4 * size)):
        part = ids[at:at + 4 * size]
        yield k, at // 4, len(part) // 4, zlib.crc32(part)


def encode_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id``, ``text``), each text closed by ``end_id``."""
    import pyarrow as pa

    kind = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        table = word_ids(tokenizer)
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            rows = []
            for i, ids in zip(batch.column(0).to_pylist(), table.encode(batch.column(1).to_pylist())):
                rows += [(i, *piece) for piece in cut(ids + end, size)]
            columns = list(zip(*rows)) or [()] * 5
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, {PIECES}")


def complete(room: int, counts: dict[int, int], effort: int = 2000) -> list[int]:
    """Lengths that fill ``room`` with the least waste, from ``counts`` pieces of each length.

    Depth-first over fillings in order of falling length. The first filling reached is best fit,
    the incumbent. A branch is cut when even all pieces it may still use leave as much waste as the incumbent,
    and a filling is dominated, and left out, when a longer unused piece would still fit in place of
    its next one with nothing left over for others. Stops at no waste or after ``effort`` steps.
    """
    lengths = sorted((n for n, c in counts.items() if c > 0 and n <= room))
    usable = list(accumulate(n * counts[n] for n in lengths))
    best, best_waste, steps = [], room, 0
    if not lengths:
        return best
    stack = [(room, len(lengths) - 1, ())]
    while stack and best_waste and steps < effort:
        left, top, chosen = stack.pop()
        steps += 1
        if left < best_waste:
            best, best_waste = list(chosen), left
        top = min(top, bisect_right(lengths, left) - 1)
        while top >= 0 and chosen.count(lengths[top]) >= counts[lengths[top]]:
            top -= 1
        if top < 0 or left - usable[top] + lengths[top] * chosen.count(lengths[top]) >= best_waste:
            continue
        n = lengths[top]
        # Without n, what is left can only be filled with shorter pieces; one piece shorter than n
        # alone would be dominated by n itself, so at least two of them must fit.
        if top > 0 and 2 * lengths[0] <= left:
            stack.append((left, top - 1, chosen))
        stack.append((left - n, top, (*chosen, n)))
    return best


def best_fit(counts: dict[int, int], size: int) -> tuple[int, list[tuple[int, int, int, int, int, int]]]:
    """Number of sequences and places, as of ``solve``, when each piece goes where it leaves least room.

    Pieces come in order of falling length. Sequences with equal room are handled together.
    """
    slots, sequences = [], 0
    with_room = defaultdict(list)  # room left: first sequence and number of sequences
    for n in sorted((n for n, c in counts.items() if c > 0), reverse=True):
        left, used = counts[n], 0
        while left:
            room = min((r for r, found in with_room.items() if r >= n and found), default=size)
            if with_room[room]:
                first, number = with_room[room].pop()
            else:
                first, number = sequences, -(-left // (size // n))
                sequences += number
            for copies, times in ((room // n, min(number, left // (room // n))), (left % (room // n), 1)):
                if copies and min(times, number, left // copies):
                    slots.append((n, used, used + copies * times, copies, first, size - room))
                    with_room[room - copies * n].append((first, times))
                    used, left = used + copies * times, left - copies * times
                    first, number = first + times, number - times
            if number:
                with_room[room].append((first, number))
    return sequences, slots


def solve(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places (rows of ``SLOTS``) for ``counts`` pieces of each length in sequences of ``size``.

    Pieces of ``length`` ranked from ``first`` up to ``last`` (excluded) lie ``copies`` to a
    sequence, from sequence number ``sequence`` on, at offset ``base`` in each.
    """
    most, incumbent = best_fit(counts, size)
    left = {n: c for n, c in counts.items() if c > 0}
    used, slots, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = [longest, *complete(size - longest, left)]
        left[longest] += 1
        each = {n: pattern.count(n) for n in pattern}
        times, base = min(left[n] // c for n, c in each.items()), 0
        for n, c in each.items():
            slots.append((n, used[n], used[n] + times * c, c, sequence, base))
            used[n] += times * c
            base += n * c
            left[n] -= times * c
            if not left[n]:
                del left[n]
        sequence += times
    return slots if sequence < most else incumbent


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0,
         lanes: int = 256) -> DataFrame:
    """Where each piece of ``docs`` (``doc_id``, ``text``) lies: one row a piece.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``; each sequence is filled from 0 without gaps. ``tokenizer`` is the path of a
    tokenizer file on every machine. ``lanes`` is how many tasks may rank pieces of one length.

    A null text is an empty one and takes one place, for its end id. Repeated rows are packed as
    often as they come. A null doc_id is packed like any other. Extra columns are ignored. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(encode_pieces(docs, tokenizer, size, end_id), "packing-pieces")
    lane = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes))
    pieces = pieces.withColumn("lane", lane)
    # At most size * lanes rows; the driver sees one count for each length.
    before = Window.partitionBy("length").orderBy("lane").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = stored(pieces.groupBy("length", "lane").agg(F.count(F.lit(1)).alias("n")),
                    "packing-counts")
    ranks = counts.select("length", "lane", F.coalesce(F.sum("n").over(before), F.lit(0))
                          .alias("earlier"))
    by_length = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    slots = spark.createDataFrame(solve(by_length, size), SLOTS)
    place = F.row_number().over(Window.partitionBy("length", "lane").orderBy(
        "doc_id", "piece", "ids_crc32")) - 1
    ranked = (pieces.withColumn("place", place)
              .join(ranks, ["length", "lane"])  # by the keys that the ranking has already dealt by
              .withColumn("rank", F.col("earlier") + F.col("place")))
    fits = ((F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("s.first"))
            & (F.col("rank") < F.col("s.last")))
    within = F.col("rank") - F.col("s.first")
    return (ranked.alias("p").join(F.broadcast(slots).alias("s"), fits)
            .select("doc_id", "piece", "start", "p.length", "ids_crc32",
                    (F.col("s.sequence") + F.floor(within / F.col("s.copies"))).alias("sequence_id"),
                    (F.col("s.base") + within % F.col("s.copies") * F.col("p.length"))
                    .cast("long").alias("offset")))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
