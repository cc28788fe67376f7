"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two words are similar if they share many three-letter subsequences; letters in
between only lower a subsequence's weight, so an insult is still found with
characters inserted, marked with signs, or inflected (least surely a short one).  An
insult spelt with spaces between its letters is read as one word too.  A text is as
similar to a landmark word as its most similar words.  The landmarks are the words
that best tell the labelled texts apart, and their Nystrom map turns similarities
into coordinates for a linear machine.

The machine is fitted to a bounded number of labelled texts, each read whole: tasks
count their words and compute their similarities, and the driver gets only the most
telling words and one row of similarities per text.  Every text is scored whole.
Missing and empty texts match no landmark and get the score of such a text.  Without
labels of both kinds every score is the share of toxic labels.

Letters outside the Latin script share four codes, so changed insults in other
scripts are told apart poorly.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.common import written
from sensorstats.llm.tokenizer_files import text_slices
from sensorstats.sources.tables import read_table

#: Labelled texts to learn from, of each kind at most.
TEXTS_PER_LABEL = 1500
LANDMARKS = 96
#: Similarities up to here count as none.
FLOOR = 0.5
#: Landmarks are less similar to each other than this.
ALIKE = 0.85
#: Offsets of a subsequence's second and third letter, and its weight: 0.7 for each letter skipped.
SUBSEQUENCES = tuple((a, b, 0.7 ** (b - 2)) for b in (2, 3, 4) for a in range(1, b))
#: Characters handled at a time inside a task.
SLICE = 500_000
#: Words a task keeps before it starts afresh.
KEPT = 100_000
_BLOCK = 2000

#: Three or more single letters in a row, set apart by white space.
_SPACED = re.compile(r"(?<!\S)[^\W\d_](?:\s+[^\W\d_]){2,}(?![^\s.,;:!?])")
#: Letters of such a row that are read as one word, and the step from one word to the next.
SPACED_WORD, SPACED_STEP = 12, 4

#: Signs read as the letter they resemble.
_LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "ß": "s"}


def _letter(code: int) -> int:
    """1 to 26 for Latin letters without their accents, 0 for other signs."""
    base = unicodedata.normalize("NFKD", _LOOKALIKES.get(chr(code), chr(code))).lower()[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 0


_LETTERS = np.array([_letter(c) for c in range(0x250)], np.int32)


def spelled(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers of all words and the word each belongs to.

    Letters of other scripts share 27 to 30; 31 stands before every word, so that
    words with the same beginning are more alike than words that share a middle.
    """
    points = np.frombuffer("".join(["\n" + w for w in words]).encode("utf-32-le"), np.uint32)
    word = np.cumsum(points == 10) - 1
    letters = np.where(points < 0x250, _LETTERS[np.minimum(points, 0x24F)], 27 + points % 4).astype(np.int32)
    letters[points == 10] = 31
    return letters[letters > 0], word[letters > 0]


class Landmarks:
    """Kernel values between words and a fixed list of landmark words."""

    def __init__(self, words: Sequence[str]) -> None:
        letters, owner = spelled(words)
        found = [self._codes(letters, owner, a, b) for a, b, _ in SUBSEQUENCES]
        codes = np.unique(np.concatenate([c for c, _ in found]))
        self._row = np.full(1 << 15, -1, np.int32)
        self._row[codes] = np.arange(len(codes))
        self._weights = np.zeros((len(codes), len(words)), np.float32)
        for (code, at), (_, _, weight) in zip(found, SUBSEQUENCES, strict=True):
            np.add.at(self._weights, (self._row[code], owner[at]), weight)
        self._weights /= np.sqrt((self._weights**2).sum(0)).clip(1e-9)

    @staticmethod
    def _codes(letters: np.ndarray, owner: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The subsequences with these offsets inside one word, and where they start."""
        at = np.flatnonzero(owner[b:] == owner[:-b])
        return letters[at] << 10 | letters[at + a] << 5 | letters[at + b], at

    def similar(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that may be similar to a landmark, and their similarities above FLOOR to each landmark.

        A word can only come close to a landmark with the part of its weight that
        lies on landmark subsequences, which rules most words out beforehand.
        """
        letters, owner = spelled(words)
        whole, shared, hits = np.zeros(len(words)), np.zeros(len(words)), []
        for a, b, weight in SUBSEQUENCES:
            code, at = self._codes(letters, owner, a, b)
            word, row = owner[at], self._row[code]
            whole += weight**2 * np.bincount(word, minlength=len(words))
            word, row = word[row >= 0], row[row >= 0]
            shared += weight**2 * np.bincount(word, minlength=len(words))
            hits.append((word, row, np.full(len(word), weight, np.float32)))
        word, row, weight = (np.concatenate(x) for x in zip(*hits, strict=True))
        close = shared > FLOOR**2 * whole
        word, row, weight = word[close[word]], row[close[word]], weight[close[word]]
        if not len(word):
            return np.empty(0, np.int64), np.empty((0, self._weights.shape[1]), np.float32)
        words_left, place = np.unique(word, return_inverse=True)
        rows, near = len(self._weights), np.empty((len(words_left), self._weights.shape[1]), np.float32)
        order = np.argsort(place, kind="stable")
        place, row, weight = place[order], row[order], weight[order]
        for start in range(0, len(words_left), _BLOCK):
            low, high = np.searchsorted(place, [start, start + _BLOCK])
            size = min(_BLOCK, len(words_left) - start)
            cells = (place[low:high] - start) * rows + row[low:high]
            counts = np.bincount(cells, weight[low:high], minlength=size * rows).astype(np.float32)
            near[start : start + size] = counts.reshape(size, rows) @ self._weights
        near /= np.sqrt(whole[words_left])[:, None].astype(np.float32)
        near = np.maximum(np.minimum(near, 1) - np.float32(FLOOR), 0)
        some = near.any(1)
        return words_left[some], near[some]

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Similarities above FLOOR of all words to all landmarks."""
        out = np.zeros((len(words), self._weights.shape[1]))
        word, near = self.similar(words)
        out[word] = near
        return out


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, with those spelt letter by letter joined as well."""
    text = text.lower()
    words = text.split()
    for row in _SPACED.finditer(text):
        joined = "".join(row[0].split())
        last = max(1, len(joined) - SPACED_WORD + SPACED_STEP)
        parts = [joined[i : i + SPACED_WORD] for i in range(0, last, SPACED_STEP)]
        words += [part[i:j] for part in parts for i in (0, 1) for j in (None, -1)]  # "a" or "I" may stand next to it
    return words


class TextSimilarities:
    """Each text's highest similarity to every landmark, then the mean of its three highest.

    The words met so far are remembered.
    """

    def __init__(self, landmarks: Sequence[str]) -> None:
        self._landmarks, self._width = Landmarks(landmarks), len(landmarks)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._place = np.empty(0, np.int64)
        self._near = np.zeros((1, self._width), np.float32)

    def of(self, texts: Sequence[str]) -> np.ndarray:
        if len(self._numbers) > KEPT:
            self._forget()
        numbers, known, documents = self._numbers, len(self._numbers), []
        for text in texts:
            words = words_of(text)
            for word in set(words).difference(numbers):
                numbers[word] = len(numbers)
            documents.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        if len(numbers) > known:
            new = list(numbers)[known:]
            place = np.zeros(len(new), np.int64)
            word, near = self._landmarks.similar(new)
            place[word] = len(self._near) + np.arange(len(word))
            self._place, self._near = np.r_[self._place, place], np.concatenate([self._near, near])
        out = np.zeros((len(texts), 2 * self._width), np.float32)
        for i, document in enumerate(documents):
            places = self._place[document]
            places = places[places > 0]
            if len(places):
                near = self._near[places]
                best = np.partition(near, len(near) - 3, 0)[-3:] if len(near) > 3 else near
                out[i, : self._width], out[i, self._width :] = best.max(0), best.sum(0) / 3
        return out


class ToxicityModel:
    """A fitted machine: landmarks, their weights and an offset.

    ``near`` holds a row of similarities to the landmarks for every labelled text, ``toxic`` their labels.
    """

    def __init__(self, landmarks: Sequence[str], near: np.ndarray, toxic: np.ndarray, share: float) -> None:
        self.landmarks, self.share = list(landmarks), share
        if self.landmarks:
            self._fit(near, np.where(toxic, 1.0, -1.0))

    def _fit(self, near: np.ndarray, y: np.ndarray) -> None:
        """Squared hinge loss by Newton steps over the texts inside the margin, both labels weighing the same."""
        kernel = Landmarks(self.landmarks).matrix(self.landmarks)
        values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
        keep = values > 1e-3 * values.max()
        nystrom = np.kron(np.eye(2), vectors[:, keep] / np.sqrt(values[keep]))
        x = np.c_[near @ nystrom, np.ones(len(y))]
        cost = np.where(y > 0, 1 / (y > 0).sum(), 1 / (y < 0).sum()) * len(y) / 2
        ridge = np.eye(x.shape[1])
        ridge[-1, -1] = 1e-6
        w = np.zeros(x.shape[1])
        for _ in range(50):
            inside = y * (x @ w) < 1
            a = x[inside] * cost[inside, None]
            new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
            if np.allclose(new, w, atol=1e-7):
                break
            w = new
        self._weights, self._offset = nystrom @ w[:-1], w[-1]

    def scores(self, texts: Sequence[str], known: TextSimilarities | None = None) -> np.ndarray:
        """Between 0 and 1; 0.5 is the machine's boundary.  ``known`` remembers words from call to call."""
        if not self.landmarks:
            return np.full(len(texts), self.share)
        margin = (known or TextSimilarities(self.landmarks)).of(texts) @ self._weights + self._offset
        return 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept out of the fit to measure it."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """doc_id, text and toxic of at most ``per_label`` labelled texts of each kind, chosen by a hash of their ids."""
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    chosen = [known.filter(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for kind in ("toxic", "NOT toxic")]
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    return written(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "labelled-texts")  # 2 * per_label rows at most


def telling_words(texts: DataFrame, toxic: int, clean: int, count: int) -> list[str]:
    """Words whose document frequency differs most between toxic and other texts, in standard deviations."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_slices(batches, chars=SLICE):
            for text, label in zip(own, rows.column("toxic"), strict=True):
                found = sorted({w.strip(".,;:!?") for w in text.lower().split() if len(w) < 40})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.repeat(label, len(found))], ["word", "toxic"])

    counts = texts.select("text", "toxic").mapInArrow(words, "word string, toxic boolean").groupBy("word")
    counts = counts.agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")).filter("a > 0")
    share = (F.col("a") + F.col("b") + 1) / F.lit(toxic + clean + 2)
    telling = (F.col("a") / toxic - F.col("b") / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    # short words have too few subsequences; there is room to leave them out
    best = [r[0] for r in counts.orderBy(telling.desc(), "word").limit(10 * count).select("word").collect()]
    best = [w for w in best if len(spelled([w])[0]) > 3][: 5 * count]
    alike = Landmarks(best).matrix(best) + FLOOR if best else np.empty((0, 0))
    chosen: list[int] = []
    for i in range(len(best)):
        if len(chosen) < count and not (chosen and alike[i, chosen].max() > ALIKE):
            chosen.append(i)
    return [best[i] for i in chosen]


def changed(text: str) -> str:
    """The text with a letter inserted into each word, to learn how near a changed insult is."""
    return " ".join(w[: len(w) // 2] + "x" + w[len(w) // 2 :] for w in text.split())


def fitted_model(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit to at most ``per_label`` labelled texts of each kind, and to a changed copy of every fourth."""
    texts = labelled_texts(docs, labels, per_label)
    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    share = toxic / max(1, toxic + clean)
    words = telling_words(texts, toxic, clean, landmarks) if toxic and clean else []
    if not words:
        return ToxicityModel([], np.empty((0, 0)), np.empty(0), share)

    def similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TextSimilarities(words)
        for rows, own in text_slices(batches, chars=SLICE):
            near = known.of([changed(t) if c else t for t, c in zip(own, rows.column("changed").to_pylist(), strict=True)])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * near.shape[1]), pa.array(near.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], lists], ["doc_id", "changed", "toxic", "near"])

    fourth = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    copies = F.explode(F.when(fourth, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", copies.alias("changed"), "toxic", "text")
    found = rows.mapInArrow(similarities, f"doc_id {kind}, changed boolean, toxic boolean, near array<float>").toPandas()
    found = found.sort_values(["doc_id", "changed"], kind="stable")  # the same sums in every run
    return ToxicityModel(words, np.stack(found["near"].to_list()), found["toxic"].to_numpy(bool), share)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """The model's score of every text.  Only the texts travel to Python workers."""
    shared = spark.sparkContext.broadcast(model)  # a hundred words and as many weights

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = TextSimilarities(shared.value.landmarks)
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [shared.value.scores(texts, known) for _, texts in text_slices(iter([batch]), chars=SLICE)]
            yield pa.array(np.concatenate([*parts, np.empty(0)]))

    return score(F.col(text))


def civil_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not find toxic, with all their columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and which documents the fit has not seen."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = docs.select("doc_id", toxicity_score(spark, fitted_model(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
