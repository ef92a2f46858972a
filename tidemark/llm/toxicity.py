"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents, one on toxic and
one on ordinary text.  A window of text that the toxic dictionary compresses
better than the ordinary one is closer to toxic text.  A window is one word,
written a few times in a row: the frame and block overheads are then the same
under both dictionaries, and what differs is how many of the word's letters
had to be spelled out.  A document scores by its most toxic window against a
threshold calibrated on the training documents.

- Toxic dictionary: word beginnings that toxic documents use after many
  different words and ordinary ones hardly ever.  Counting the words before
  them, not documents, keeps passages that were merely copied out.
- Ordinary dictionary: the ordinary words that the toxic dictionary would
  otherwise compress best, found in a few passes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored, worker_state
from tidemark.sources.tables import spread_narrow_input

_WORD = re.compile(r"[^\W\d_]+")
# Lengths of word beginnings considered for the toxic dictionary.
_STEMS = range(4, 11)
_REPEATS = 3
_LEVEL = 13
# Words whose result a worker remembers before it starts afresh.
MAX_KNOWN = 1_000_000
# Labelled texts cut into words at a time within a task.
TEXTS_AT_ONCE = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the bytes a toxic window must save."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 1


class Windows:
    """Bytes that words save under the toxic dictionary compared with the ordinary one."""

    def __init__(self, model: ToxicityModel, known: dict[str, int] | None = None):
        self.known = {} if known is None else known
        self.compressors = []
        width = max(len(model.toxic), len(model.ordinary), 8)
        # A dictionary with loosely similar words can cost more than it saves; the blank one is the bound for that.
        for content in (model.toxic, model.ordinary, b""):
            # Equal lengths keep distances, and so their cost, alike.
            trained = zstandard.ZstdCompressionDict(content.rjust(width), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=_LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=_LEVEL, dict_data=trained, write_content_size=False, write_checksum=False, write_dict_id=False))

    def saved(self, words: set[str]) -> dict[str, int]:
        """The known savings, extended by ``words``."""
        new = [w for w in words if w not in self.known]
        if new:
            if len(self.known) > MAX_KNOWN:
                self.known.clear()
                new = list(words)
            windows = [_spelled(w) * _REPEATS for w in new]
            toxic, ordinary, blank = (c.multi_compress_to_buffer(windows, threads=1) for c in self.compressors)
            self.known.update((w, min(len(ordinary[i]), len(blank[i])) - len(toxic[i])) for i, w in enumerate(new))
        return self.known


def _spelled(word: str) -> bytes:
    """A word with each letter written around its place, so that only letters in equal places match."""
    return "".join(f"{letter}{chr(0x21 + place % 90)}{letter}" for place, letter in enumerate(word)).encode()


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def _words_by_text(texts: DataFrame) -> DataFrame:
    """``(text, toxic, words)`` of every labelled text, numbered by ``text``; all words in their order."""
    def cut(batches):
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                words = pa.array([words_of(t) for t in part.column("text").to_pylist()], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), words], names=["toxic", "words"])

    cut_up = spread_narrow_input(texts.select("toxic", "text")).mapInArrow(cut, "toxic boolean, words array<string>")
    return stored(cut_up.select(F.monotonically_increasing_id().alias("text"), "toxic", "words"), "labelled-words")


def _stems(words: DataFrame) -> DataFrame:
    """``(stem, previous)``: every word beginning with each different word that it occurs after."""
    after = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("previous"), F.col("words").alias("word"))
    pairs = (words.select(F.explode(after).alias("pair")).select("pair.previous", "pair.word")
             .where(F.length("word") >= _STEMS[0]).distinct())
    lengths = F.sequence(F.lit(_STEMS[0]), F.least(F.lit(_STEMS[-1]), F.length("word")))
    return pairs.select("previous", "word", F.explode(lengths).alias("n")).select(
        F.expr("substring(word, 1, n)").alias("stem"), "previous").distinct()


def _savings(words: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(word, texts, saved)``: the bytes that each word saves under ``model``."""
    def measure(batches):
        windows = Windows(model)
        for batch in batches:
            names = batch.column("word").to_pylist()
            saved = windows.saved(set(names))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("texts"),
                                              pa.array([saved[w] for w in names], pa.int32())],
                                             names=["word", "texts", "saved"])

    return words.select("word", "texts").mapInArrow(measure, "word string, texts bigint, saved int")


def train(toxic: DataFrame, ordinary: DataFrame, least_share: float = 0.015, least_ratio: float = 20.0,
          passes: int = 4, hard_words: int = 100,
          hard_bytes: int = 8, wrong_weight: float = 10.0) -> ToxicityModel:
    """Train both dictionaries and the threshold on tables with a column ``text``, one of each kind.

    The threshold maximises the share of toxic texts found minus
    ``wrong_weight`` times the share of ordinary ones flagged, as most text is
    ordinary.  Without texts of both kinds nothing can be learnt, and no text will be
    called toxic.  The driver receives only the words chosen for the
    dictionaries and a histogram.
    """
    texts = _words_by_text(toxic.select("text", F.lit(True).alias("toxic"))
                           .unionByName(ordinary.select("text", F.lit(False).alias("toxic"))))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(b"", b"", threshold=1)
    inside = (_stems(texts.where("toxic")).groupBy("stem").agg(F.count(F.lit(1)).alias("inside"))
              .where(F.col("inside") >= max(4.0, least_share * sizes[True])))
    inside = stored(inside, "toxic-stems")
    outside = (_stems(texts.where("not toxic")).join(F.broadcast(inside.select("stem")), "stem", "left_semi")
               .groupBy("stem").agg(F.count(F.lit(1)).alias("outside")))
    support = inside.join(outside, "stem", "left").withColumn("outside", F.coalesce("outside", F.lit(0)))
    telling = {r["stem"]: r["inside"] - least_ratio * r["outside"] * sizes[True] / sizes[False] for r in support.where(
        F.col("inside") / sizes[True] >= least_ratio * (F.col("outside") + 0.5) / sizes[False]).collect()}
    least = max(4.0, least_share * sizes[True])
    chosen: list[str] = []
    for stem in sorted(telling, key=lambda s: (-round(telling[s] / least), -len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    dictionary = b"".join(map(_spelled, reversed(chosen)))
    held = texts.select("text", "toxic", F.explode(F.array_distinct("words")).alias("word"))
    vocabulary = spread_narrow_input(stored(
        held.groupBy("word").agg(F.count_if(~F.col("toxic")).alias("texts")), "labelled-vocabulary"))
    against: list[str] = []
    for _ in range(passes):
        saved = _savings(vocabulary.where("texts > 0"), ToxicityModel(dictionary, b"".join(map(_spelled, against))))
        hard = (saved.where(F.col("saved") >= hard_bytes).orderBy(F.desc("saved"), F.desc("texts"), "word")
                .limit(hard_words // passes).collect())
        if not hard:
            break
        against += [r["word"] for r in hard]
    model = ToxicityModel(dictionary, b"".join(map(_spelled, against)))
    strongest = (held.join(_savings(vocabulary, model).where("saved > 0"), "word")
                 .groupBy("text", "toxic").agg(F.max("saved").alias("most")))
    best = strongest.groupBy("toxic", "most").count().collect()

    def accuracy(threshold: int) -> float:
        found, wrong = (sum(r["count"] for r in best if r["toxic"] == kind and r["most"] >= threshold) / sizes[kind]
                        for kind in (True, False))
        return found - wrong_weight * wrong

    return ToxicityModel(model.toxic, model.ordinary, max(range(1, 30), key=lambda t: (accuracy(t), t)))


def _strongest(windows: Windows, words: set[str], threshold: int = 1) -> tuple[int, int]:
    """The most bytes saved by a word, and how many words save ``threshold`` or more."""
    if not words:
        return 0, 0
    saved = windows.saved(words)
    found = [saved[w] for w in words]
    return max(0, max(found)), sum(n >= threshold for n in found)


def toxicity_score(windows: Windows, text: str | None, threshold: int) -> float:
    """0 to 1; at least 0.5 if some window reaches the threshold, more with further such windows."""
    most, count = _strongest(windows, set(words_of(text)), threshold)
    if count == 0:
        return 0.5 * most / threshold
    return 1 - 0.5 / (1 + 0.1 * (most - threshold) + 0.5 * count)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 3000, max_chars: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> tuple[DataFrame, DataFrame]:
    """Toxic and ordinary training texts (``text``): up to ``rows`` of each, chosen by a hash of their ids.

    Only texts of up to ``max_chars`` characters are taken.
    """
    picked = None
    for value in (1, 0):
        own = (labels.where(F.col(label_col) == value).select(F.col(id_col).alias("_id")).where("_id is not null")
               .distinct().orderBy(F.xxhash64("_id"), "_id").limit(rows).withColumn("_toxic", F.lit(value)))
        picked = own if picked is None else picked.unionByName(own)
    text = F.col(text_col).cast("string")
    found = stored(docs.where(F.length(text) <= max_chars).select(F.col(id_col).alias("_id"), text.alias("text"))
                   .join(F.broadcast(picked), "_id").select("_id", "text", "_toxic").distinct(), "labelled-texts")
    return found.where("_toxic = 1").select("text"), found.where("_toxic = 0").select("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every row of ``docs``; null and empty texts score 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def score(batches):
        kept = worker_state("toxic windows")
        if model not in kept:
            kept.clear()  # results under an earlier model are of no more use
        known = kept.setdefault(model, {})
        windows = Windows(model, known)
        for batch in batches:
            scores = [toxicity_score(windows, t, model.threshold) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores],
                                                                              pa.int32())],
                names=["id", "score", "predicted"])

    return (rows.mapInArrow(score, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_col))
