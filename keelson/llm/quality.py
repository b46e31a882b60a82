"""Quality rules: plain text statistics, then line labelling by a conditional random field.

A linear-chain model reads the lines of a document in order and marks each as content or
boilerplate; Viterbi decoding finds the most likely marks. A document stays when enough of its words
lie in content lines. The model learns on the driver from a bounded sample of labelled documents. Its training
sequences join short runs of lines from good and bad ones, so that it learns to mark lines and where marks change.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelson.llm.shingles import ODD, SHIFT

SYMBOLS = b"#*$%&|<>"
#: Character classes whose share of a line is a feature.
CLASSES = {"symbols": SYMBOLS, "capitals": bytes(range(65, 91)), "digits": b"0123456789",
           "marks": b"!?=_{}[]()/\\~^+", "stops": b".,;:"}
FEATURES = ("bias", *CLASSES, "repeated", "short", "very short", "ends")
REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


# ------------------------------------------------------------------------------- statistics

def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a ``width``-word window that the text has twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    windows = hashes[:n]
    for k in range(1, width):
        windows = (windows ^ (windows >> SHIFT)) * ODD + hashes[k:n + k]
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    twice, covered = times[where] > 1, np.zeros(len(words), bool)
    for k in range(width):
        covered[k:n + k] |= twice
    return int(covered.sum())


def duplicate_lines(lines: list[bytes]) -> int:
    """How many lines with a word are equal to an earlier one."""
    worded = [line for line in lines if line.split()]
    return len(worded) - len(set(worded))


# ------------------------------------------------------------------------------- the model

def line_features(line: bytes, words: list[bytes]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a line with at least one word."""
    size, n = len(line), len(words)
    shares = [(size - len(line.translate(None, chars))) / size for chars in CLASSES.values()]
    repeated = sum(map(eq, words, words[1:])) / n
    return (1.0, *shares, repeated, float(n < 6), float(n < 3), float(words[-1][-1:] in b".!?"))


def _emissions(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and word counts of the lines that have words."""
    found = [(line, words) for line in text.split(b"\n") if (words := line.split())]
    return (np.array([line_features(*x) for x in found]).reshape(-1, len(FEATURES)),
            np.array([len(words) for _, words in found]))


def decode(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Viterbi marks (1 content) from ``scores`` (a line's score for content over boilerplate).

    ``steps[i, j]`` is the score of mark j after mark i.
    """
    best, back = (0.0, float(scores[0])), []
    (s00, s01), (s10, s11) = steps.tolist()
    for score in scores[1:].tolist():
        to0, to1 = (best[0] + s00, best[1] + s10), (best[0] + s01, best[1] + s11)
        back.append((to0[1] > to0[0], to1[1] >= to1[0]))
        best = (max(to0), max(to1) + score)
    mark = best[1] >= best[0]
    marks = [mark]
    for choice in reversed(back):
        mark = choice[mark]
        marks.append(mark)
    return np.array(marks[::-1], bool)


def fit(texts: list[tuple[str, int]], lines: int = 64, rounds: int = 200,
        penalty: float = 1e-3, run: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Weights and steps of the model from texts with labels (1 content, 0 boilerplate).

    Raises the mean log-likelihood by gradient steps that adapt to each weight. Runs of up to ``run`` lines of all
    texts are dealt at random, by a fixed seed, into sequences of up to ``lines`` lines; each line keeps the label of
    its text. Without texts of both labels everything counts as content.
    """
    weights, steps = np.zeros(len(FEATURES)), np.zeros((2, 2))
    runs = [(x[k:k + run], y) for t, y in texts for x in [_emissions(t.encode())[0]]
            for k in range(0, len(x), run)]
    if len({y for _, y in runs}) < 2:
        return weights, steps
    sequences, filled = [[]], 0
    for i in np.random.default_rng(0).permutation(len(runs)):
        if filled + len(runs[i][0]) > lines:
            sequences.append([])
            filled = 0
        sequences[-1].append(runs[i])
        filled += len(runs[i][0])
    n = len(sequences)
    x, here, y = np.zeros((n, lines, len(FEATURES))), np.zeros((n, lines), bool), np.zeros((n, lines), int)
    for i, sequence in enumerate(sequences):
        found = np.concatenate([part for part, _ in sequence])
        x[i, :len(found)], here[i, :len(found)] = found, True
        y[i, :len(found)] = np.repeat([label for _, label in sequence], [len(part) for part, _ in sequence])
    both = here[:, 1:]
    wanted_x = np.einsum("nlf,nl->f", x, here * y)
    wanted_steps = np.bincount((2 * y[:, :-1] + y[:, 1:])[both], minlength=4).reshape(2, 2).astype(float)
    speed, memory = 0.1, np.zeros(len(FEATURES) + 4)
    for _ in range(rounds):
        emit = np.stack([np.zeros((n, lines)), x @ weights], axis=2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, lines):
            moved = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + emit[:, t]
            forward[:, t] = np.where(here[:, t, None], moved, forward[:, t - 1])
        for t in range(lines - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (emit + backward)[:, t + 1, None, :], axis=2)
            backward[:, t] = np.where(here[:, t + 1, None], moved, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * here
        pair = np.exp(forward[:, :-1, :, None] + steps + (emit + backward)[:, 1:, None, :]
                      - total[:, None, None, None]) * both[:, :, None, None]
        slope = np.concatenate([(wanted_x - np.einsum("nlf,nl->f", x, content)),
                                (wanted_steps - pair.sum(axis=(0, 1))).ravel()]) / here.sum()
        slope -= penalty * np.concatenate([weights, steps.ravel()])
        memory = 0.9 * memory + 0.1 * slope ** 2
        change = speed * slope / (np.sqrt(memory) + 1e-6)
        weights, steps = weights + change[:-4], steps + change[-4:].reshape(2, 2)
    return weights, steps


def learn(docs: DataFrame, labels: DataFrame, most_docs: int = 600, most_chars: int = 20_000):
    """The model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Reads the ``most_docs`` documents of each label whose ids have the smallest hashes, and no more
    than ``most_chars`` of each, so the sample does not grow with the data.
    """
    turn = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labels.where("quality in (0, 1)").select("doc_id", "quality")
              .withColumn("turn", turn).where(F.col("turn") <= most_docs))
    texts = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .select("turn", "quality", F.substring("text", 1, most_chars)).distinct().collect())
    return fit([(text, int(quality)) for _, quality, text in sorted(texts)])


# ------------------------------------------------------------------------------- the rules

def assess(text: str | None, model, least_words: int, most_repeated: int, least_content: float):
    """The values of ``REPORT`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    repeated = repeated_words(words)
    failed = len(words) < least_words or 100 * repeated > most_repeated * len(words)
    features, sizes = _emissions(data)
    share = 0.0
    if len(sizes):
        weights, steps = model
        share = float(sizes[decode(features @ weights, steps)].sum() / sizes.sum())
    word_bytes = b"".join(words)
    return (len(words), len(word_bytes.decode()), len(data) - len(data.translate(None, SYMBOLS)),
            duplicate_lines(data.split(b"\n")), repeated, failed, share,
            not failed and share >= least_content)


def apply_rules(docs: DataFrame, model, least_words: int = 50, most_repeated: int = 50,
                least_content: float = 0.5) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space. ``base_failed``: fewer than ``least_words`` words, or
    more than ``most_repeated`` percent of them in repeated three-word windows. ``kept``: not failed,
    and ``least_content`` of the words in content lines. A null or wordless text has zeros and fails.
    Repeated rows come back as often as given; extra columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c.split()[0] for c in REPORT.split(", ")]
    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]

    def run(batches):
        for batch in batches:
            found = [assess(t.as_py(), shared.value, least_words, most_repeated, least_content)
                     for t in batch.column(1)]
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {REPORT}")
