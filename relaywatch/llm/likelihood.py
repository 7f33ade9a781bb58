"""Log-likelihood of texts under a small causal self-attention model.

A text is its words, A-Z taken as a-z, then an end.  The most frequent words
have an id each; the others share the id of their ending, and are told apart
within it by their frequency.  The model reads overlapping windows of ids with
masked attention and predicts each next id in two steps, its class and its
place in the class.  Every word is scored once, in the first window that
reaches it, and a text's score is the sum over its words.

Counts and attention weights are learned from all training texts.  Partitions
train on their texts in numpy, and the mean of their weights is where all go on.

For comparison each text also gets the score of a smoothed word-frequency
model.  Frequent words, of which there can be at most ``FREQUENT``, are looked
up in memory; the others are joined to their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.session import shared_dir

#: Rounds of training, each on its share of the texts.
ROUNDS = 4
_SUMS = 8  # tasks that add up weights
FREQUENT = 2**20
SMOOTHING = 0.1
#: Ids in a window, and how many of them only give context after the first window.
WINDOW, OVERLAP = 24, 6
WIDTH = 16
#: The most frequent ids have a class each.  The others are dealt to shared classes, whose members
#: are told apart by a second choice; only the rarest ids of a class are one member together.
OWN_CLASSES, SHARED_CLASSES, MEMBERS = 80, 16, 64
#: Endings that words without an own id are told by, and words that have one: as many ids in all as the model tells apart.
ENDINGS = 16
OWN_IDS = OWN_CLASSES + SHARED_CLASSES * MEMBERS - ENDINGS
_END = b" "  # no word holds a blank
_NEVER = -1e4  # logit of a member that no id has, and of a look ahead
_AHEAD = np.triu(np.full((WINDOW, WINDOW), _NEVER, np.float32), 1)
_BATCH_WINDOWS = 128
#: Ids whose windows are mixed in training, but for a longer text.
_PORTION_IDS = 500_000
_HELD_WORDS = 400_000
#: Bytes of text scored at a time, but for a longer text.
_PORTION = 250_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text and the end."""
    return [*(text or "").encode().lower().split(), _END]


class WordIds(dict):
    """Ids by word: ``frequent`` words have their own, others that of their last byte."""

    def __init__(self, frequent: list[bytes]):
        super().__init__(zip(frequent, range(OWN_IDS)))

    def __missing__(self, word: bytes) -> int:
        return OWN_IDS + word[-1] % ENDINGS

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Exponentials of ``logits`` less a number for each row; returns them, their sums and that number.

    The number is zero unless a sum would come out too small or too large: however strong logits grow, none is zero or infinite.
    """
    ones, highest = np.ones(logits.shape[-1], logits.dtype), 0.0
    with np.errstate(over="ignore"):
        found = np.exp(logits)
        total = found @ ones
    if total.size and not 1e-20 < total.min() <= total.max() < 1e30:
        highest = logits.max(axis=-1, keepdims=True)
        found = np.exp(logits - highest)
        total = found @ ones
    return found, total[..., None], highest


@dataclass
class AttentionModel:
    classes: np.ndarray  # place of each id among those that the model tells apart
    shares: np.ndarray  # natural logarithm of each id's share in its place
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray) -> AttentionModel:
        """An untrained model for ids that occur ``counts`` times."""
        order, rank = np.argsort(-counts, kind="stable"), np.arange(len(counts))
        shared, nth = (rank - OWN_CLASSES) % SHARED_CLASSES, (rank - OWN_CLASSES) // SHARED_CLASSES
        classes = np.empty(len(counts), np.int64)
        classes[order] = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + shared * MEMBERS + np.minimum(nth, MEMBERS - 1))
        size = OWN_CLASSES + SHARED_CLASSES * MEMBERS
        total = np.bincount(classes, counts + SMOOTHING, size)
        members = total[OWN_CLASSES:].reshape(SHARED_CLASSES, MEMBERS)
        firsts = np.append(total[:OWN_CLASSES], members.sum(axis=1))
        seconds = members / np.maximum(members.sum(axis=1, keepdims=True), SMOOTHING)
        chances = np.append(firsts / firsts.sum(), seconds)
        pick = np.random.default_rng(0)
        shapes = {"ids": (size, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, len(chances))}
        weights = {name: (pick.normal(size=shape) * 0.2).astype(np.float32) for name, shape in shapes.items()}
        weights["bias"] = np.where(chances > 0, np.log(np.maximum(chances, 1e-30)), _NEVER).astype(np.float32)
        return cls(classes, np.log((counts + SMOOTHING) / total[classes]), weights)

    def read(self, inputs: np.ndarray) -> tuple:
        """What the model holds after each position of windows of classes, and what training needs."""
        w, shape = self.weights, (*inputs.shape, WIDTH)
        x = w["ids"].take(inputs, axis=0)
        x += w["places"]
        x = x.reshape(-1, WIDTH)
        query, key, value = ((x @ w[name]).reshape(shape) for name in ("query", "key", "value"))
        looks = query @ key.transpose(0, 2, 1)
        looks *= WIDTH**-0.5
        looks += _AHEAD
        looks, total, _ = exponentials(looks)
        looks /= total
        hidden = looks @ value
        hidden += x.reshape(shape)
        return hidden, looks, query, key, value, x

    def choices(self, hidden: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """The choice of a class for all rows, then that of a member for the rows of shared classes.

        Each has its rows and their places among ``held``, which is their
        ``hidden``; its output weights and the places chosen; the natural
        logarithm of their probabilities; and the probabilities of all that
        could be chosen times a total.  Rows of a shared class lie together
        in ``held``, filled up with zeros to the length of the longest class.
        """
        out, bias, n = self.weights["out"], self.weights["bias"], OWN_CLASSES + SHARED_CLASSES
        shared, member = np.divmod(targets - OWN_CLASSES, MEMBERS)
        classes = np.where(shared < 0, targets, OWN_CLASSES + shared)
        yield slice(None), slice(None), hidden, out[:, :n], *self._chosen(hidden, out[:, :n], bias[:n], slice(None), (np.arange(len(targets)), classes))
        rows = np.flatnonzero(shared >= 0)
        if len(rows):
            rows = rows[np.argsort(shared[rows].astype(np.uint8), kind="stable")]
            own = shared[rows]
            sizes = np.bincount(own, minlength=SHARED_CLASSES)
            places = own, np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[own]
            held = np.zeros((SHARED_CLASSES, sizes.max(), WIDTH), hidden.dtype)
            held[places] = hidden[rows]
            members = out[:, n:].reshape(WIDTH, SHARED_CLASSES, MEMBERS).transpose(1, 0, 2)
            yield rows, places, held, members, *self._chosen(held, members, bias[n:].reshape(SHARED_CLASSES, 1, MEMBERS), places, (*places, member[rows]))

    @staticmethod
    def _chosen(held: np.ndarray, out: np.ndarray, bias: np.ndarray, places: slice | tuple, chosen: tuple) -> tuple:
        logits = held @ out
        logits += bias
        chances, total, highest = exponentials(logits)
        logs = logits[chosen] - (np.log(total) + highest)[..., 0][places]
        return chosen, logs, chances, total

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-probability of ``targets`` where ``counted``."""
        w, (hidden, looks, query, key, value, x) = self.weights, self.read(inputs)
        found = {"out": np.zeros_like(w["out"]), "bias": np.zeros_like(w["bias"])}
        at = np.flatnonzero(counted)
        asked = hidden.reshape(-1, WIDTH).take(at, axis=0)
        to_asked = np.zeros_like(asked)
        outs, biases = [], []
        for rows, places, held, out, chosen, _, error, total in self.choices(asked, targets[counted]):
            share = np.zeros_like(total)
            share[places] = 1 / len(asked)
            error *= share / total
            error[chosen] -= 1 / len(asked)
            outs.append(np.moveaxis(held.swapaxes(-1, -2) @ error, -2, 0).reshape(WIDTH, -1))
            biases.append((np.ones(error.shape[-2], error.dtype) @ error).ravel())
            to_asked[rows] += (error @ out.swapaxes(-1, -2))[places]
        for name, parts in (("out", outs), ("bias", biases)):
            learned = np.concatenate(parts, axis=-1)
            found[name][..., : learned.shape[-1]] = learned
        to_hidden = np.zeros_like(hidden)
        to_hidden.reshape(-1, WIDTH)[at] = to_asked
        to_looks = to_hidden @ value.transpose(0, 2, 1)
        to_looks -= ((to_looks * looks) @ np.ones(WINDOW, looks.dtype))[..., None]
        to_looks *= looks
        to_looks *= WIDTH**-0.5
        to = {"query": to_looks @ key, "key": to_looks.transpose(0, 2, 1) @ query, "value": looks.transpose(0, 2, 1) @ to_hidden}
        to = {name: slope.reshape(-1, WIDTH) for name, slope in to.items()}
        to_x = to_hidden.reshape(-1, WIDTH)  # in place: no longer needed as it is
        for name, slope in to.items():
            found[name] = x.T @ slope
            to_x += slope @ w[name].T
        cells = (inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
        found["ids"] = np.bincount(cells, to_x.ravel(), w["ids"].size).astype(to_x.dtype).reshape(w["ids"].shape)
        found["places"] = to_hidden.sum(axis=0)
        return found

    def train(self, texts: Iterable[np.ndarray], passes: int = 1, rate: float = 0.02) -> int:
        """Gradient steps with momentum over the windows of ``texts``, mixed within portions; returns the number of ids."""
        flat = np.concatenate([value.ravel() for value in self.weights.values()])
        cuts = np.cumsum([value.size for value in self.weights.values()])[:-1]
        # The weights are views of one array, which a step changes as a whole.
        self.weights = {name: part.reshape(value.shape) for (name, value), part in zip(self.weights.items(), np.split(flat, cuts))}
        mean, square = np.zeros_like(flat), np.zeros_like(flat)
        pick, step, read = np.random.default_rng(0), 0, 0
        for portion in _gathered(texts):
            classes, starts = self.classes[np.concatenate(portion)], window_starts(np.array([len(ids) for ids in portion]))
            read += len(classes)
            for order in (pick.permutation(len(starts[0])) for _ in range(passes)):
                for at in np.array_split(order, -(-len(order) // _BATCH_WINDOWS)):
                    step += 1
                    slopes = self.slopes(*cut_windows(classes, *(column[at] for column in starts)))
                    slope = np.concatenate([slopes[name].ravel() for name in self.weights])
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                    flat -= np.float32(rate) * move
        return read

    def target_logs(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each class of ``targets`` where ``counted``."""
        hidden = self.read(inputs)[0].reshape(-1, WIDTH).take(np.flatnonzero(counted), axis=0)
        found = np.zeros(len(hidden), hidden.dtype)
        for rows, _, _, _, _, logs, _, _ in self.choices(hidden, targets[counted]):
            found[rows] += logs
        return found

    def id_logs(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of every id of texts of ``sizes`` ids, one text after another."""
        classes, starts = self.classes[ids], window_starts(sizes)
        found = [np.empty(0)]
        for at in range(0, len(starts[0]), _BATCH_WINDOWS):
            found.append(self.target_logs(*cut_windows(classes, *(column[at : at + _BATCH_WINDOWS] for column in starts))))
        return np.concatenate(found) + self.shares[ids]


def _gathered(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts in portions of about ``_PORTION_IDS`` ids."""
    portion, size = [], 0
    for ids in texts:
        portion.append(ids)
        size += len(ids)
        if size >= _PORTION_IDS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def window_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window over texts of ``sizes`` ids: its start, the end of its text, and ids that only give context."""
    ends = np.cumsum(sizes)
    n = np.maximum(1, -(-(sizes - OVERLAP) // (WINDOW - OVERLAP)))
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(ends - sizes, n) + nth * (WINDOW - OVERLAP), np.repeat(ends, n), np.where(nth > 0, OVERLAP, 0)


def cut_windows(classes: np.ndarray, starts: np.ndarray, ends: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, next classes and which of them count, for the windows at ``starts``.

    Before the first class of a text stands the end, which is the last of the text before it (or of all).
    """
    places = starts[:, None] + np.arange(WINDOW)
    counted = (places < ends[:, None]) & (np.arange(WINDOW) >= context[:, None])
    places = np.minimum(places, ends[:, None] - 1)
    return classes.take(places - 1), classes.take(places), counted


def windows(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows over texts of ``sizes`` classes."""
    return cut_windows(classes, *window_starts(sizes))


class _Codes(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def _portions(texts: pa.Array) -> Iterator[slice]:
    """Consecutive rows of about ``_PORTION`` bytes."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths + 64) // _PORTION)) + 1
    edges = [0, *cuts.tolist(), len(lengths)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all words and ends of column ``text``."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in stream:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > _HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return texts.select("text").mapInArrow(batches, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> list[bytes]:
    """The words that have their own id, from (word, n)."""
    return [bytes(row.word) for row in counts.orderBy(F.desc("n"), "word").limit(OWN_IDS).collect()]


def id_counts(counts: DataFrame, frequent: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How often each id occurs, and how many different words have it, from (word, n)."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, total, words = WordIds(frequent), np.zeros(OWN_IDS + ENDINGS, np.int64), np.zeros(OWN_IDS + ENDINGS, np.int64)
        for batch in stream:
            found = ids.ids(batch.column(0).to_pylist())
            np.add.at(total, found, batch.column(1).to_numpy())
            np.add.at(words, found, 1)
        found = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found]), pa.array(words[found])], ["id", "n", "words"])

    total, words = np.zeros(OWN_IDS + ENDINGS), np.zeros(OWN_IDS + ENDINGS)
    parts = counts.select("word", "n").mapInArrow(batches, "id long, n long, words long")
    for at, n, different in parts.groupBy("id").agg(F.sum("n"), F.sum("words")).collect():  # a row for each id at most
        total[at], words[at] = n, different
    return total, words


def _learned(texts: DataFrame, model: AttentionModel, frequent: list[bytes], passes: int, rate: float) -> DataFrame:
    """(part, n, weights): the weights after training on each partition's ``texts`` (text) alone, and its ids."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(frequent)
        own = AttentionModel(model.classes, model.shares, {name: value.copy() for name, value in model.weights.items()})
        n = own.train((ids.ids(words_of(text.as_py())) for batch in stream for text in batch.column(0)), passes, rate)
        if n:
            packed = np.concatenate([value.ravel() for value in own.weights.values()]).astype(np.float32).tobytes()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([n]), pa.array([packed], pa.binary())], ["part", "n", "weights"])

    return texts.select("text").mapInArrow(batches, "part long, n long, weights binary")


def _summed(learned: DataFrame) -> tuple[int, np.ndarray | None]:
    """All ids of ``learned`` and the mean of its weights, each counted by its ids."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, total, ids = None, 0.0, 0
        for batch in stream:
            for part, n, weights in zip(*(column.to_pylist() for column in batch.columns)):
                first = part if first is None else first
                total, ids = total + n * np.frombuffer(weights, np.float32).astype(float), ids + n
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([ids]), pa.array([total.tobytes()], pa.binary())], ["part", "n", "weights"])

    # In the order of partitions, so that equal runs give equal sums.
    dealt = learned.repartition(_SUMS, "part").sortWithinPartitions("part")
    sums = sorted(dealt.mapInArrow(batches, "part long, n long, weights binary").collect())
    n = sum(row.n for row in sums)
    return n, sum(np.frombuffer(row.weights) for row in sums) / n if n else None


def train_model(
    training: DataFrame, counts: np.ndarray, frequent: list[bytes], passes: int = 1
) -> tuple[AttentionModel, int]:
    """A model trained on every text of ``training`` (doc_id, text), whose ids occur ``counts`` times, and the ids it read.

    In each round all partitions go on from the same weights, in smaller steps,
    with their share of the round's texts, read ``passes`` times; the next round starts from the mean of their weights.
    """
    model, read = AttentionModel.start(counts), 0
    for k in range(ROUNDS):
        texts = training.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == k)
        n, mean = _summed(_learned(texts, model, frequent, passes, 0.02 / (1 + k)).checkpoint())
        if n:
            cuts = np.cumsum([value.size for value in model.weights.values()])[:-1]
            parts = zip(model.weights.items(), np.split(mean.astype(np.float32), cuts))
            model.weights = {name: part.reshape(value.shape) for (name, value), part in parts}
            read += n
    return model, read


def score_texts(docs: DataFrame, training: DataFrame, passes: int = 1) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from ``training`` (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (word frequencies) and score (attention model),
    both log10 probabilities.  Training reads each text ``passes`` times; a
    small corpus gains from more.  A null text is empty: its only token is the end.
    """
    shared_dir(docs.sparkSession)
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    total, scale = total or 0, np.log10((total or 0) + SMOOTHING * (distinct + 1))
    known_counts = {bytes(word): n for word, n in counts.where(F.col("n") * FREQUENT >= total).collect()} if total else {}
    frequent = frequent_words(counts)
    of_id, different = id_counts(counts, frequent)
    model, _ = train_model(training, of_id, frequent, passes)
    # All words of an id, and one unseen word for each ending, share its probability by frequency.
    different[OWN_IDS:] += 1
    id_scale = scale - np.log10(np.maximum(of_id + SMOOTHING * different, SMOOTHING))

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(frequent)
        for batch in stream:
            for rows in _portions(batch.column(1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts = [words_of(text) for text in part.column(1).to_pylist()]
                sizes = np.array([len(text) for text in texts])
                starts, numbers = np.cumsum(sizes) - sizes, _Codes()
                codes = np.fromiter((numbers[word] for text in texts for word in text), np.int64, sizes.sum())
                words = list(numbers)
                read = ids.ids(words)[codes]
                # To this comes the word-frequency score, which holds each word's share of its id.
                score = np.add.reduceat(model.id_logs(read, sizes) / np.log(10) + id_scale[read], starts)
                n = np.fromiter((known_counts.get(word, 0) for word in words), float, len(words))
                base, known = (np.log10(n + SMOOTHING) - scale)[codes], (n > 0)[codes]
                others = pa.array(words, pa.binary()).take(pa.array(codes[~known]))
                ends = np.append(0, np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64)))
                sums = [np.add.reduceat(np.where(known, value, 0.0), starts) for value in (known, base)]
                columns = [pa.array(sizes), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(score)]
                others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, others], ["doc_id", "n_tokens", "known", "base", "score", "others"])

    schema = "doc_id long, n_tokens long, known long, base double, score double, others array<binary>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, schema)
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = counts.where(F.col("n") * FREQUENT < total)
    log = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) - float(scale)
    others = scored.select("row", F.explode("others").alias("word")).join(rare, "word", "left").select("row", "n", log.alias("log"))
    others = others.groupBy("row").agg(F.count("n").alias("more_known"), F.sum("log").alias("more_base"))
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + base).alias("score"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str, passes: int = 1) -> DataFrame:
    """Score every document, learning from nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, docs.where(~held_out), passes=passes).withColumn("held_out", held_out)
