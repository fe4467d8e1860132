"""Toxicity by a string-kernel support vector machine.

A subsequence kernel compares two words by the letter sequences they share,
with gaps, where longer gaps count less. An insult thus stays close to itself
when letters are put in, left out or set apart. Nyström landmarks stand for all
words, so scoring a word takes a fixed number of comparisons.

Labelled documents are learnt from in two ways. The evidence of all different
words of a document adds up, with weights fitted to whole documents: words that
mean little alone can mark it together. A machine for single words learns those
that set toxic documents apart, against words of clean ones: one clear insult
is enough, however much else a document says.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridor.llm.common import in_parts, keeps_extra_columns, read_table, settled

DECAY = 0.5  # weight of each letter that a shared sequence spans
SEQUENCE = 4  # letters of the longest shared sequence that counts; those one shorter count too
LONGEST_WORD = 24  # longer words are compared in overlapping parts
SHORTEST_WORD = 3

LABELLED = 30_000  # labelled documents that the machine is trained on, at most
TRAINING_WORDS = 6_000  # of each label, at most
LANDMARKS = 28
LANDMARK_LETTERS = 8
GRAM = 4
EVIDENCE = 30.0  # likelihood ratio from which a word or sequence counts as typical of toxic documents
THRESHOLD = 0.7
REFITS = 4  # times that words on the wrong side are given more weight

KNOWN_WORDS = 1_500_000  # scores that a worker remembers
CHARACTERS_AT_ONCE = 4_000_000

NOISE = r"[^\pL\pM\pN\s\v]+"
SPACED = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points of words, filled up with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def subsequence_kernel(words: np.ndarray, others: np.ndarray, fill: int = 0) -> np.ndarray:
    """Weighted number of common sequences of SEQUENCE and SEQUENCE - 1 letters, gaps allowed.

    `words` has shape (n, letters); `others` (n or 1, m, letters). The result
    has shape (n, m). Letters are code points; those equal to `fill` match none.
    """
    length = others.shape[2]
    apart = np.arange(length)[None, :] - np.arange(length)[:, None]
    # From a match at letter j of the other word to each later letter, decayed by the letters between.
    onward = np.where(apart > 0, DECAY ** np.maximum(apart - 1, 0), 0).astype(np.float32) * DECAY**2
    shape = (len(words), others.shape[1], length)
    # open[i]: sequences of i letters that end before letter j of the other word, decayed up to both ends.
    open_ = [np.ones(1, np.float32)] + [np.zeros(shape, np.float32) for _ in range(SEQUENCE - 1)]
    total = np.zeros(shape, np.float32)
    for p in range(words.shape[1]):
        letter = words[:, p][:, None, None]
        same = ((others == letter) & (letter != fill)).astype(np.float32)
        for i in range(SEQUENCE - 1, -1, -1):
            met = same * open_[i] if i else same
            if i >= SEQUENCE - 2:
                total += met
            if i < SEQUENCE - 1:
                open_[i + 1] *= DECAY
                open_[i + 1] += (met.reshape(-1, length) @ onward).reshape(shape)
    return total.sum(2)


def similarity(words: list[str], landmarks: list[str], at_once: int = 256) -> np.ndarray:
    """Kernel between words and landmarks, scaled so that a word and itself give 1."""
    other = _codes(landmarks, LONGEST_WORD)[:, : max(map(len, landmarks))]
    own = np.sqrt(subsequence_kernel(other, other[:, None, :])[:, 0])
    found = np.zeros((len(words), len(landmarks)), np.float32)
    order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
    for at in range(0, len(words), at_once):
        part = order[at : at + at_once]
        chosen = [words[i] for i in part]
        codes = _codes(chosen, len(chosen[-1]))
        scale = np.sqrt(subsequence_kernel(codes, codes[:, None, :]))
        found[part] = subsequence_kernel(codes, other[None]) / np.maximum(scale * own, 1e-9)
    return found


def word_parts(word: str) -> list[str]:
    if len(word) <= LONGEST_WORD:
        return [word]
    return [word[i : i + LONGEST_WORD] for i in range(0, len(word) - LONGEST_WORD // 2, LONGEST_WORD // 2)]


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Lower-case words of each text without signs; single letters set apart by spaces are joined."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), NOISE, "")
    spaced = pc.match_substring_regex(texts, r"(^|\s)[\pL\pN]( [\pL\pN]){3,}(\s|$)").to_numpy(zero_copy_only=False)
    if spaced.any():
        joined = [SPACED.sub(lambda m: m[0].replace(" ", ""), t) if s else t for t, s in zip(texts.to_pylist(), spaced)]
        texts = pa.array(joined, pa.string())
    return pc.utf8_split_whitespace(texts)


@dataclass
class Machine:
    """Decision value of a word: weights times its similarities to the landmarks, plus an offset."""

    landmarks: list[str]
    weights: np.ndarray
    offset: float
    slope: float = 1.0  # from the highest decision value of a document to its log odds
    shift: float = 0.0
    evidence: np.ndarray | None = None  # weights of the powers of a word's similarities, which add up to a document's log odds
    start: float = 0.0  # log odds of a document without words

    def compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Similarities of all parts of `words`, and where each word's parts begin."""
        parts = [word_parts(w) for w in words]
        counts = np.fromiter(map(len, parts), np.int64, len(words))
        return similarity([p for w in parts for p in w], self.landmarks), np.cumsum(counts) - counts

    def judge(self, words: list[str]) -> np.ndarray:
        """Decision value and evidence of each word."""
        if not words:
            return np.zeros((0, 2))
        found, first = self.compare(words)
        highest = np.maximum.reduceat(found @ self.weights + self.offset, first)
        # A few words at a time use the same memory again.
        evidence = [powers(found[i : i + 512]) @ self.evidence for i in range(0, len(found), 512)]
        return np.c_[highest, np.add.reduceat(np.concatenate(evidence), first)]


def powers(similarities: np.ndarray) -> np.ndarray:
    """Second and eighth powers: broad likeness and near equality. In double precision, as the eighth are very small."""
    second = np.square(similarities, dtype=np.float64)
    return np.concatenate([second, np.square(np.square(second))], axis=1)


def logistic(x: np.ndarray, target: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of log odds, both labels with equal weight; the last column of `x` is the constant."""
    weight = np.where(target, 0.5 / target.mean(), 0.5 / (1 - target.mean()))
    line = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (target - p)) - ridge * line
        line += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(line)), slope)
    return line


def _newton(features: np.ndarray, target: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss; the last feature is the constant."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        active = target * (features @ weights) < 1
        x, c = features[active], cost[active][:, None]
        new = np.linalg.solve(x.T @ (c * x) + ridge * np.eye(len(weights)), x.T @ (c[:, 0] * target[active]))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def landmark_of(word: str, telling: set[str]) -> str:
    """LANDMARK_LETTERS letters of a word, from its first telling sequence on if it has one."""
    at = next((i for i in range(len(word) - GRAM + 1) if word[i : i + GRAM] in telling), 0)
    at = max(0, min(at, len(word) - LANDMARK_LETTERS))
    return word[at : at + LANDMARK_LETTERS]


def choose_landmarks(words: list[str], count: int, telling: set[str]) -> list[str]:
    """The first `count` words, or their telling letters, that are not much like an earlier one."""
    words = list(dict.fromkeys(landmark_of(w, telling) for w in words))
    chosen, nearest = [], np.zeros(len(words))
    while len(chosen) < count and (nearest < 0.6).any():
        chosen.append(words[int((nearest < 0.6).argmax())])
        nearest = np.maximum(nearest, similarity(words, chosen[-1:])[:, 0])
    return chosen


def fit_words(toxic: dict[str, int], clean: dict[str, int], telling: set[str], typical: list[str], landmarks: int = LANDMARKS) -> Machine:
    """Support vector machine over the Nyström features of the given words, the most frequent first; numbers of documents are weights.

    Landmarks are `typical` words of toxic documents, then toxic and clean ones.
    """
    chosen = choose_landmarks([*typical, *toxic], landmarks * 3 // 4, telling)
    chosen += choose_landmarks(list(clean), landmarks - len(chosen), telling)
    among = similarity(chosen, chosen).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    features = similarity([*toxic, *clean], chosen) @ root
    features = np.c_[features, np.ones(len(features))]
    target = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    share = lambda counts, all_: all_ * np.sqrt(list(counts.values())) / np.sqrt(list(counts.values())).sum()
    cost = np.r_[share(toxic, 2000.0), share(clean, 8000.0)]
    weights = _newton(features, target, cost)
    for _ in range(REFITS):
        # Ordinary words that are much like an insult would end up on its side for being few.
        wrong = target * (features @ weights) < 0
        if not wrong.any():
            break
        cost[wrong] *= 10
        weights = _newton(features, target, cost)
    return Machine(chosen, (root @ weights[:-1]).astype(np.float32), float(weights[-1]))


def without_forms(words: list[str]) -> list[str]:
    """`words` without those that begin an earlier one or continue it."""
    kept: list[str] = []
    for word in words:
        if not any(word.startswith(k) or k.startswith(word) for k in kept):
            kept.append(word)
    return kept


def training_words(labelled: DataFrame) -> tuple[dict[str, int], dict[str, int], set[str]]:
    """Toxic words, clean words and telling sequences of `learnt_words`."""
    return learnt_words(labelled)[:3]


def learnt_words(labelled: DataFrame) -> tuple[dict[str, int], dict[str, int], set[str], list[str]]:
    """Words that set toxic documents apart, and words of clean ones, from rows (text, toxic), with their numbers of documents; telling sequences.

    Each part of a long word counts as a word, as in scoring: without spaces
    between words, a word is a whole sentence.
    A word is taken as toxic if it is far more frequent in toxic documents, or
    in no clean one, and holds a sequence of GRAM letters that is far more
    frequent there too; a word of up to GRAM letters needs no such sequence.
    Shares of documents are compared, so a quoted insult or a wrong label does
    not make a word clean. Clean words with such a sequence are the hard cases
    and come first; the others are the most frequent ones.
    Last come the typical words and stems of toxic documents, with or without
    such a sequence. A stem begins several different words of a document: an
    insult that is inflected or compounded has a word for every form, each rare.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            seen = (Counter(), Counter())
            words = split_words(rows["text"])
            flat, ends = words.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.list_value_length(words).to_numpy())
            for part, toxic in zip(np.split(flat, ends[:-1]), rows["toxic"].to_pylist()):
                distinct = {p for w in part.tolist() if len(w) >= SHORTEST_WORD for p in word_parts(w)}
                seen[toxic].update({(w[i : i + GRAM], "letters") for w in distinct for i in range(len(w) - GRAM + 1)})
                seen[toxic].update((w, "word") for w in distinct)
                starts = Counter(w[:i] for w in distinct for i in range(GRAM, min(len(w), LANDMARK_LETTERS) + 1))
                seen[toxic].update((s, "stem") for s, n in starts.items() if n > 1)
            found = list(seen[0].keys() | seen[1].keys())
            columns = [[f for f, _ in found], [k for _, k in found], [seen[1][f] for f in found], [seen[0][f] for f in found]]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["word", "kind", "toxic", "clean"])

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}, {}, set(), []
    counted = labelled.select("text", "toxic").mapInArrow(count, "word string, kind string, toxic long, clean long")
    counted = settled(counted.groupBy("word", "kind").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    more = F.log((F.col("toxic") / sizes[1] + 1e-9) / ((F.col("clean") + 0.5) / sizes[0]))
    # Likelihood ratio against chance. Labels are often wrong, so rare words that only toxic documents have are many.
    seen, part = F.col("toxic") + F.col("clean"), sizes[1] / (sizes[0] + sizes[1])
    against_chance = 2 * (F.col("toxic") * F.log((F.col("toxic") + 1e-9) / (seen * part)) + F.col("clean") * F.log((F.col("clean") + 1e-9) / (seen * (1 - part))))
    frequent = (against_chance > EVIDENCE) & (more > 3) & (F.col("clean") / sizes[0] * 100 < F.col("toxic") / sizes[1])
    telling = counted.where((F.col("kind") == "letters") & frequent)
    telling = [r["word"] for r in telling.orderBy(F.desc(F.col("toxic") * more), "word").limit(2000).collect()]
    words = counted.where("kind = 'word'")
    holds = F.col("word").rlike("|".join(telling)) if telling else F.lit(False)
    insult = (frequent & (holds | (F.length("word") <= GRAM))) | (holds & (F.col("clean") == 0))

    def taken(rows: DataFrame, label: str, *order: Column) -> dict[str, int]:
        first = rows.orderBy(*order, F.desc(label), F.xxhash64("word")).limit(TRAINING_WORDS)
        return {r["word"]: r[label] for r in first.select("word", label).collect()}

    typical = counted.where((F.col("kind") != "letters") & (against_chance > EVIDENCE) & (more > 2))
    typical = typical.orderBy(F.desc(F.col("toxic") * more), F.desc(F.length("word")), "word").limit(2000)
    typical = without_forms([r["word"] for r in typical.select("word").collect()])
    return taken(words.where(insult), "toxic"), taken(words.where(~insult & (F.col("clean") > 0)), "clean", F.desc(holds)), set(telling), typical


def different_words(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of all texts; then text and place among these words for each different word of a text, by text."""
    words = split_words(texts)
    coded = words.flatten().dictionary_encode()
    kinds = len(coded.dictionary) or 1
    held = np.unique(np.repeat(np.arange(len(texts)) * kinds, pc.list_value_length(words).to_numpy()) + coded.indices.to_numpy())
    return coded.dictionary.to_pylist(), held // kinds, held % kinds


class WordScores:
    """Highest word decision and evidence of each text; a worker process remembers words for its next tasks."""

    def __init__(self, machine: Machine):
        self.machine = machine
        self.known: dict[str, complex] = {}  # decision value and evidence in one number

    @classmethod
    def of_worker(cls, machine: Machine) -> WordScores:
        kept = getattr(cls, "kept", None)
        same = lambda a, b: a.landmarks == b.landmarks and (a.weights == b.weights).all() and (a.evidence == b.evidence).all()
        if kept is None or not same(kept.machine, machine):
            kept = cls.kept = cls(machine)
        return kept

    def judge(self, texts: pa.StringArray) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        distinct, text, word = different_words(texts)
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, map(complex, *self.machine.judge(new).T.tolist())))
        values = np.fromiter(map(self.known.__getitem__, distinct), np.complex128, len(distinct))[word]
        found = np.tile([-2.0, self.machine.start], (len(texts), 1))  # a text without words
        first = np.flatnonzero(np.diff(text, prepend=-1))
        if len(first):
            found[text[first], 0] = np.maximum.reduceat(values.real, first)
            found[text[first], 1] += np.add.reduceat(values.imag, first)
        return found


def _judged(docs: DataFrame, machine: Machine) -> DataFrame:
    """`docs` without text, with `highest`, the highest decision value among each text's words, and `evidence`, the log odds of all together."""
    rest = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores.of_worker(machine)
        for rows in batches:
            parts = [scores.judge(rows["text"][a:b]) for a, b in in_parts(rows["text"], CHARACTERS_AT_ONCE)]
            found = np.concatenate([np.zeros((0, 2)), *parts])
            yield pa.RecordBatch.from_arrays([*map(rows.column, rest), *map(pa.array, found.T.copy())], names=[*rest, "highest", "evidence"])

    schema = docs.select(rest).withColumns({"highest": F.lit(0.0), "evidence": F.lit(0.0)}).schema
    return docs.select(*rest, "text").mapInArrow(score, schema)


def _evidence(sample: DataFrame, machine: Machine) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label, highest word decision and summed powers of the similarities of all different words, for each row of `sample`."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for a, b in in_parts(rows["text"], CHARACTERS_AT_ONCE):
                distinct, text, word = different_words(rows["text"][a:b])
                found = np.zeros((b - a, 1 + 2 * len(machine.landmarks)))
                found[:, 0] = -2.0
                if distinct:
                    similar, parts = machine.compare(distinct)
                    highest = np.maximum.reduceat(similar @ machine.weights + machine.offset, parts)
                    sums, ends = np.add.reduceat(powers(similar), parts), np.searchsorted(text, np.arange(b - a + 1))
                    for i in np.flatnonzero(np.diff(ends)):
                        own = word[ends[i] : ends[i + 1]]
                        found[i] = np.r_[highest[own].max(), sums[own].sum(0)]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows["toxic"][a:b], lists], names=["toxic", "found"])

    rows = sample.select("text", "toxic").mapInArrow(add_up, "toxic int, found array<double>").toPandas()
    found = np.stack(rows["found"].to_list())
    return rows["toxic"].to_numpy() == 1, found[:, 0], found[:, 1:]


def fit_toxicity(labelled: DataFrame) -> Machine | None:
    """Train on all rows (text, toxic). None if a label is missing."""
    sample = settled(labelled.select("text", F.col("toxic").cast("int")))
    toxic, clean, telling, typical = learnt_words(sample)
    if not toxic or not clean:
        return None
    machine = fit_words(toxic, clean, telling, typical)
    target, highest, sums = _evidence(sample, machine)
    constant = np.ones(len(target))
    machine.slope, machine.shift = map(float, logistic(np.c_[highest, constant], target, 0.1))
    spread = sums.std(0) + 1e-9
    *evidence, machine.start = map(float, logistic(np.c_[sums / spread, constant], target, 1.0))
    machine.evidence = np.array(evidence) / spread
    return machine


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """text and toxic of at most `most` labelled documents, picked by the hash of their ids; only their ids are sent to all tasks."""
    picked = labels.where("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(picked.select("doc_id", "toxic")), "doc_id").select("text", "toxic")


@keeps_extra_columns
def toxicity_scores(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """`docs` without text, with score (0 to 1) and predicted (1 from THRESHOLD on).

    A text is as toxic as all its words together, or as its most toxic word if
    that one is an insult. Null and empty texts have no evidence either way.
    Without a machine every score is 0.
    """
    if machine is None:
        scored = docs.drop("text").withColumn("score", F.lit(0.0))
    else:
        insult = F.when(F.col("highest") > 0, machine.slope * F.col("highest") + machine.shift)
        odds = F.greatest("evidence", insult)
        scored = _judged(docs, machine).withColumn("score", 1 / (1 + F.exp(-odds))).drop("highest", "evidence")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training, by the hash of the id."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    machine = fit_toxicity(labelled_sample(docs, labels))
    scored = toxicity_scores(docs, machine)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
