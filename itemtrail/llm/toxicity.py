"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole, so labels of single words are derived first:
in toxic documents, the words whose spelling or beginning hardly occurs in clean
ones. All labelled texts are counted for this. A two-tag random field then learns from these labelled words, with weights
for words, for beginnings of words and for the step from one tag to the next.
Forward-backward passes give each word's probability of being toxic; the
strongest one, calibrated on labelled documents, is the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemtrail.llm.storage import stored, text_slices, with_columns

#: Whole documents that the field's weights are fitted on at most, and their characters in all; half for each label.
FIT_DOCS = 3000
FIT_CHARS = 6_000_000
#: A word's spelling and its beginnings of these lengths are its features.
PREFIXES = (3, 4, 5, 6, 7)
#: Share of toxic documents among those that hold a feature, before it can mark words as toxic.
LEAST_SHARE = 0.9
#: Further evidence asked of such a feature, in natural logarithms.
CAUTION = 1.0
_WORD = re.compile(r"[^ \t-\r]+")
_BOUND = 30.0
_TOGETHER = 8 << 20
#: Hash slots by which the texts asked for are found among all texts.
_SLOTS = 1 << 20


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word as a number, the distinct words in lower case without outer punctuation, and the texts' bounds."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    spelled = pc.replace_substring_regex(coded.dictionary, r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    return coded.indices.to_numpy(), spelled, np.concatenate(([0], np.cumsum(filled)))[bounds]


def _features(words: pa.Array, marked: pa.Array | None = None) -> Iterator[pa.Array]:
    """The features of each distinct word, one array for each kind; null where a word is too short.

    With ``marked``, words that hold a feature listed there have the feature ``!`` too.
    """
    if marked is not None:
        found = [pc.is_in(kind, marked).to_numpy(zero_copy_only=False) for kind in _features(words)]
        yield pc.if_else(np.any(found, axis=0), "!", pa.scalar(None, pa.string()))
    yield pc.binary_join_element_wise("=", words, "")
    long = pc.utf8_length(words)
    for n in PREFIXES:
        yield pc.if_else(pc.greater(long, n), pc.utf8_slice_codeunits(words, 0, n), None)


def chain(odds: np.ndarray, bounds: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic tag at each word; their product is the odds of its marginal.

    ``odds`` are those of the words by themselves, ``steps`` the weights of the
    tag pairs. All texts advance by one word at a time.
    """
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    start, length = bounds[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    (cc, ct), (tc, tt) = steps
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    state = np.ones(len(start))
    for step, k in enumerate(active):
        at = start[:k] + step
        state = odds[at] * ((ct + tt * state[:k]) / (cc + tc * state[:k]) if step else 1.0)
        forward[at] = state
    state = np.ones(len(start))
    for step in range(len(active) - 1, -1, -1):
        at = start[: active[step]] + step
        backward[at] = state[: len(at)]
        ahead = odds[at] * state[: len(at)]
        state[: len(at)] = (tc + tt * ahead) / (cc + ct * ahead)
    return forward, backward


@dataclass
class ToxicTagger:
    """Weights of the random field and of the document score."""

    names: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0
    steps: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    scale: tuple[float, float] = (0.0, 0.0)
    marked: pa.Array | None = None

    def word_odds(self, words: pa.Array) -> np.ndarray:
        total = np.full(len(words), self.bias)
        for kind in _features(words, self.marked):
            place = pc.fill_null(pc.index_in(kind, self.names), len(self.weights)).to_numpy(zero_copy_only=False)
            total += np.append(self.weights, 0.0)[place]
        return np.exp(np.clip(total, -_BOUND, _BOUND))

    def marginals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each word's toxic tag, and the texts' bounds."""
        code, words, bounds = words_of(texts)
        forward, backward = chain(self.word_odds(words)[code], bounds, self.steps)
        return np.log(forward * backward), bounds

    def strongest(self, logit: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The highest log odds in each text; minus infinity without words."""
        top = np.full(len(bounds) - 1, -np.inf)
        filled = np.diff(bounds) > 0
        if filled.any():
            top[filled] = np.maximum.reduceat(logit, bounds[:-1][filled])
        return top

    def scores(self, top: np.ndarray) -> np.ndarray:
        a, b = self.scale
        known = np.where(np.isinf(top), 0.0, top)
        return np.where(np.isinf(top), 0.0, 1 / (1 + np.exp(-np.clip(a + b * known, -_BOUND, _BOUND))))


def fit_tagger(
    texts: list[str], toxic: list[int], rounds: int = 40, marked: pa.Array | None = None, usual_share: float | None = None
) -> ToxicTagger:
    """Fit on whole documents with labels 0 and 1; without both classes, all scores are 0.5 or the one class's.

    ``marked`` are the features that mark words as toxic, found in these documents if not given.
    ``usual_share`` is the share of toxic documents where the scores will be used, if it differs from that in ``toxic``.
    """
    label = np.array(toxic, bool)
    if label.all() or not label.any():
        level = 0.0 if not len(label) else _BOUND if label.all() else -_BOUND
        return ToxicTagger(scale=(level, 0.0))
    code, words, bounds = words_of(pa.array(texts, pa.string()))
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    kinds = [k.dictionary_encode() for k in _features(words, marked)]
    names = pa.concat_arrays([k.dictionary for k in kinds])
    # Feature numbers of each distinct word; the last number stands for none.
    shift = np.cumsum([0, *(len(k.dictionary) for k in kinds)])
    of_word = np.stack(
        [pc.fill_null(pc.add(k.indices.cast(pa.int64()), int(s)), len(names)).to_numpy(zero_copy_only=False)
         for k, s in zip(kinds, shift)], axis=1,
    )
    # Words that always follow the same word come from copied passages, which count once for each class.
    before = np.append(-1, code[:-1]).astype(np.int64) + 1
    fresh = np.unique((before * len(words) + code) * 2 + label[doc], return_index=True)[1]
    # Which document holds which feature, each pair once.
    pairs = np.unique(doc[fresh] * len(words) + code[fresh])
    width = len(names) + 1
    held = np.concatenate([np.unique(pairs // len(words) * width + kind[pairs % len(words)]) for kind in of_word.T])
    holder, held = (held // width).astype(np.int32), (held % width).astype(np.int32)
    in_toxic, in_all = np.bincount(held, label[holder], width), np.bincount(held, minlength=width)
    marks, open_ = np.zeros(width, bool), np.ones(len(texts), bool)
    if marked is not None:
        marks[:-1] = pc.equal(names, "!").to_numpy(zero_copy_only=False)
    while marked is None:
        # Features whose share of toxic documents would be too surprising by chance, for any of so many features.
        toxic_now, all_now = (np.bincount(held, w[holder], width) for w in (label & open_, open_))
        share = np.clip(toxic_now / np.maximum(all_now, 1), 1e-9, 1 - 1e-9)
        usual = np.clip(label[open_].mean(), 1e-9, 1 - 1e-9)
        surprise = all_now * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual)))
        new = (share >= LEAST_SHARE) & (surprise >= np.log(width) + CAUTION) & ~marks
        new[-1] = False
        if not new.any():
            break
        marks |= new
        # Toxic documents that hold a marked word are explained; the next pass looks at the others.
        open_[holder[marks[held]]] = False
        open_ |= ~label
    tag = marks[of_word].any(axis=1)[code] & label[doc]
    # Features seen in one document alone teach nothing about others.
    used = np.flatnonzero((in_all[:-1] >= 2) & (in_toxic[:-1] > 0))
    place = np.full(len(names) + 1, len(used))
    place[used] = np.arange(len(used))
    of_word = place[of_word]
    model = ToxicTagger(names.take(pa.array(used)), np.zeros(len(used)), -3.0, np.ones((2, 2)), marked=marked)
    inner = np.flatnonzero(np.diff(doc) == 0) if len(doc) else np.zeros(0, int)
    seen_steps = np.bincount(2 * tag[inner] + tag[inner + 1], minlength=4).reshape(2, 2)
    flat = np.zeros(len(used) + 5)
    flat[-5] = model.bias
    first, second = np.zeros_like(flat), np.zeros_like(flat)
    for i in range(1, rounds + 1):
        total = flat[-5] + np.append(flat[: len(used)], 0.0)[of_word].sum(axis=1)
        odds, steps = np.exp(np.clip(total, -_BOUND, _BOUND))[code], np.exp(flat[-4:]).reshape(2, 2)
        forward, backward = chain(odds, bounds, steps)
        both = forward * backward
        surprise = tag - both / (1 + both)
        by_word = np.bincount(code, surprise, len(words))
        slope = np.bincount(of_word.ravel(), np.repeat(by_word, of_word.shape[1]), len(used) + 1)[:-1]
        ahead = odds[inner + 1] * backward[inner + 1]
        joint = np.stack([steps[0, 0] + 0 * ahead, steps[0, 1] * ahead, steps[1, 0] * forward[inner], steps[1, 1] * forward[inner] * ahead])
        pair = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slope = np.concatenate([slope - 0.1 * flat[: len(used)], [surprise.sum()], (seen_steps - pair).ravel() - flat[-4:]])
        # Adam steps.
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        flat += 0.3 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
    model.weights, model.bias, model.steps = flat[: len(used)], float(flat[-5]), np.exp(flat[-4:]).reshape(2, 2)
    kept = np.abs(model.weights) > 0.01
    model.names, model.weights = model.names.filter(pa.array(kept)), model.weights[kept]
    top = model.strongest(*model.marginals(pa.array(texts, pa.string())))
    here = label.mean()
    there = here if usual_share is None else usual_share
    weight = np.where(label, there / here, (1 - there) / (1 - here))
    known = np.isfinite(top)
    model.scale = _calibrate(top[known], label[known], weight[known])
    return model


def _calibrate(top: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through the labels, by Newton steps with a small penalty."""
    x = np.stack([np.ones(len(top)), top / 10], axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -_BOUND, _BOUND)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (weight * (label - p)) - 0.01 * w)
    return float(w[0]), float(w[1] / 10)


def _passages(rows: DataFrame, only: pa.Array | None = None) -> DataFrame:
    """Words of all texts with the word before them, or after the first one; ``doc`` says where.

    With ``only``, words that hold none of these features are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1, _TOGETHER):
                code, words, bounds = words_of(batch.column(1))
                if not len(code):
                    continue
                row = np.repeat(np.arange(len(batch)), np.diff(bounds))
                near = np.append(-1, code[:-1]).astype(np.int64)
                first = bounds[:-1][np.diff(bounds) > 0]
                alone = first + 1 == bounds[1:][np.diff(bounds) > 0]
                near[first] = np.where(alone, -1, code[np.minimum(first + 1, len(code) - 1)])
                if only is not None:
                    held = np.any([pc.is_in(kind, only).to_numpy(zero_copy_only=False) for kind in _features(words)], axis=0)
                    asked = np.flatnonzero(held[code])
                    row, near, code = row[asked], near[asked], code[asked]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)),
                        words.take(pa.array(near, mask=near < 0)), words.take(pa.array(code)),
                    ],
                    ["doc", "near", "word"],
                )

    return rows.select("doc", "text").mapInArrow(scan, "doc long, near string, word string")


def _held_features(passages: DataFrame) -> DataFrame:
    """The features of each document of a class (``doc``, ``feature``).

    Words next to the same word come from copied passages, which count once: for the document of lowest hash.
    """
    once = passages.groupBy(F.xxhash64("near", "word").alias("pair"), "word").agg(F.min("doc").alias("doc"))
    spelled = F.array(
        F.concat(F.lit("="), "word"), *[F.when(F.length("word") > n, F.substring("word", 1, n)) for n in PREFIXES]
    )
    return (
        once.select("doc", "word").distinct().select("doc", F.explode(spelled).alias("feature"))
        .filter("feature is not null").distinct()
    )


def find_marks(texts: DataFrame, labelled: DataFrame, toxic: int, clean: int) -> list[str]:
    """Features that mark words as toxic, by the rule of ``fit_tagger`` over all labelled documents.

    ``texts`` holds ``doc`` and ``text`` of all documents and ``labelled`` the small table of ``doc`` and ``label``;
    ``toxic`` and ``clean`` are the numbers of its rows with these labels.

    Only toxic texts are searched for features. Most of these are common words, which the clean texts of lowest hash,
    twice as many as the toxic ones, already prove harmless. The rest are counted in all clean texts.
    """
    spark = texts.sparkSession
    share_of_clean = min(1.0, 2 * toxic / clean)
    first = F.col("doc") < int(-(2**63) + share_of_clean * (2**64 - 2**12))
    asked = stored(labelled.filter((F.col("label") == 1) | first), "toxic-asked")
    # A bounded set of hash slots keeps most other texts out of the join with the documents asked for.
    slot = F.pmod("doc", F.lit(_SLOTS)).cast("int")
    near = texts.withColumn("slot", slot).join(F.broadcast(asked.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    some = stored(near.drop("slot").join(asked, "doc").dropDuplicates(["doc"]), "toxic-texts", "zstd")
    held = stored(_held_features(_passages(some.filter("label = 1"))), "toxic-features")
    counts = held.groupBy("feature").agg(F.count("*").alias("toxic"))
    enough = math.log(max(counts.count(), 1)) + CAUTION
    seen = _held_features(_passages(some.filter("label = 0"))).groupBy("feature").agg(F.count("*").alias("clean"))

    def able(found: DataFrame, clean_counts: DataFrame) -> DataFrame:
        """Those of ``found`` that can mark; shares only fall while documents are explained. One document proves nothing."""
        both = found.join(clean_counts, "feature", "left").withColumn("clean", F.coalesce("clean", F.lit(0)))
        return both.filter((F.col("toxic") >= 2) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))))

    open_ = stored(able(counts, seen).select("feature", "toxic"), "toxic-open")
    names = pa.array([r["feature"] for r in open_.select("feature").collect()], pa.string())
    harmless = labelled.filter("label = 0").select("doc")
    counted = _held_features(_passages(texts, names).join(harmless, "doc", "left_semi"))
    final = able(open_, counted.groupBy("feature").agg(F.count("*").alias("clean")))
    left = stored(held.join(final.select("feature", "clean"), "feature"), "toxic-open")
    marks: list[str] = []
    while toxic:
        usual = min(max(toxic / (toxic + clean), 1e-9), 1 - 1e-9)
        total = F.col("count") + F.col("clean")
        share = F.least(F.col("count") / total, F.lit(1 - 1e-9))
        surprise = total * (share * F.log(share / usual) + (1 - share) * F.log((1 - share) / (1 - usual)))
        new = [r["feature"] for r in left.groupBy("feature", "clean").count().filter((share >= LEAST_SHARE) & (surprise >= enough)).collect()]
        if not new:
            break
        marks += new
        # Documents that hold a marked word are explained; the next pass looks at the others.
        named = spark.createDataFrame([(f,) for f in new], "feature string")
        explained = stored(left.join(named, "feature", "left_semi").select("doc").distinct(), "toxic-explained")
        toxic -= explained.count()
        left = stored(left.join(explained, "doc", "left_anti"), "toxic-open")
    return sorted(marks)


def train_tagger(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    fit_docs: int = FIT_DOCS, fit_chars: int = FIT_CHARS,
) -> ToxicTagger:
    """Find toxic words in all labelled texts, and fit the field's weights on some of them.

    These are at most ``fit_docs`` whole texts of ``fit_chars`` characters in all, half for each label, chosen by hash.
    Null labels and texts are left out, and so are documents that are labelled both toxic and clean.
    """
    named = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
        .groupBy("key").agg(F.min("label").alias("label"), F.max("label").alias("high")).filter("label = high")
    )
    texts = docs.filter(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("doc"), F.col(text).alias("text")
    )
    # Only hashes and lengths meet the labels, so texts stay where they are.
    sizes = texts.select("key", "doc", F.length("text").alias("size")).join(named, "key")
    sizes = stored(sizes.select("doc", "label", "size").dropDuplicates(["doc"]), "toxic-sizes")
    count = {r["label"]: r["count"] for r in sizes.groupBy("label").count().collect()}
    chosen = {}
    for value in count:
        room = fit_chars // 2
        for r in sizes.filter(F.col("label") == value).orderBy("doc").limit(fit_docs // 2).collect():
            if r["size"] <= room:
                room -= r["size"]
                chosen[r["doc"]] = value
    texts = texts.select("doc", "text")
    some = docs.sparkSession.createDataFrame([(d,) for d in chosen], "doc long")
    rows = texts.join(F.broadcast(some), "doc").dropDuplicates(["doc"]).orderBy("doc").collect()
    toxic, clean = count.get(1, 0), count.get(0, 0)
    marks = pa.array(find_marks(texts, sizes.select("doc", "label"), toxic, clean) if toxic and clean else [], pa.string())
    return fit_tagger(
        [r["text"] for r in rows], [chosen[r["doc"]] for r in rows], marked=marks, usual_share=toxic / max(toxic + clean, 1)
    )


def score_toxicity(docs: DataFrame, model: ToxicTagger, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity`` and ``toxic_spans`` (columns of those names are replaced).

    ``toxicity`` lies between 0 and 1; null texts and texts without words get 0. ``toxic_spans``
    lists ``[start, end)`` in characters for runs of words more likely toxic than not.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    schema = with_columns(docs, toxicity="double", toxic_spans="array<array<int>>")
    column = docs.columns.index(text)

    def spans(value: str, toxic: np.ndarray) -> list[list[int]]:
        out: list[list[int]] = []
        for i, word in enumerate(_WORD.finditer(value)):
            if toxic[i]:
                if i and toxic[i - 1]:
                    out[-1][1] = word.end()
                else:
                    out.append([word.start(), word.end()])
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, column, _TOGETHER):
                texts = batch.column(column)
                logit, bounds = model.marginals(texts)
                top = model.strongest(logit, bounds)
                found = [
                    spans(texts[i].as_py(), logit[bounds[i] : bounds[i + 1]] > 0) if top[i] > 0 else []
                    for i in range(len(texts))
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(model.scores(top)), pa.array(found, pa.list_(pa.list_(pa.int32())))],
                    [*batch.schema.names, "toxicity", "toxic_spans"],
                )

    return docs.mapInArrow(scan, schema)
