"""Log-likelihood of documents under a small recurrent language model.

Word counts over the whole training part of the corpus give each word its smoothed share. A
gated recurrent network then tells from the words before how likely each class of words is,
and each word within its class. It learns from all training texts, each once. The most frequent words have classes of similar weight; all
others form one class, within which the counts decide. An untrained network gives every word
just its smoothed share, and training can only start from there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.common import cut_lineage, fold_of, read_documents, text_rows

FOLDS, HELD_OUT_FOLD = 7, 2

#: The end of a text is a token of its own; no word is empty.
END = b""

#: Most words with counts in every task, and words that the network predicts one by one. All others are joined with their
#: counts, so the first number changes no result.
KNOWN_WORDS, NETWORK_WORDS = 262_144, 4096
HIDDEN, CLASSES = 32, 64

#: Parts of the training texts, after each of which the tasks' weights are averaged; tokens below which a part is not
#: split over more tasks; tokens of texts that a task lays out at once; blocks in which weights are averaged.
ROUNDS, TASK_TOKENS, STREAM_TOKENS, BLOCKS = 4, 500_000, 2_000_000, 64
TRAIN_LANES, TRAIN_WINDOW, RATE, SEED = 512, 16, 0.012, 3

#: The network's arrays that training changes.
WEIGHTS = ("enter", "turn", "to_class", "class_offset", "to_word", "word_offset")

#: Texts scored side by side, and words after which their probabilities are taken.
LANES, SCORED_WORDS = 384, 8192

#: Rows and weights worked on at once, so that they stay in the processor's cache; they change no result.
CACHED_ROWS, CACHED_WEIGHTS = 1024, 32_768
TINY = np.finfo(np.float32).tiny


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def add_by_word(sums: np.ndarray, words: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to its word's sum: a frequent word's rows at once, of all other words one row each at a time."""
    order = np.argsort(words.astype(np.min_scalar_type(len(sums))), kind="stable")  # short numbers are sorted faster
    counts = np.bincount(words, minlength=len(sums))
    starts = np.cumsum(counts) - counts
    frequent = np.flatnonzero(counts > 16)
    for word in frequent:
        sums[word] += rows[order[starts[word]:starts[word] + counts[word]]].sum(axis=0)
    counts[frequent] = 0
    for k in range(counts.max()):
        left = np.flatnonzero(counts > k)
        sums[left] += rows[order[starts[left] + k]]


@dataclass
class Network:
    """Weights: ``enter`` per input word, ``turn`` from state to gates, ``to_class`` and ``to_word`` with their offsets.

    Words are numbered by falling count; ``starts`` holds the first word of each class. The last word and class stand
    for all words that the network does not know by themselves.
    """

    starts: np.ndarray
    end: int
    enter: np.ndarray
    turn: np.ndarray
    to_class: np.ndarray
    class_offset: np.ndarray
    to_word: np.ndarray
    word_offset: np.ndarray

    @classmethod
    def untrained(cls, weights: np.ndarray, end: int) -> Network:
        """Network that gives each word its share of ``weights``, whatever comes before."""
        known = np.sqrt(weights[:-1])
        group = np.minimum((np.cumsum(known) - known) / known.sum() * CLASSES, CLASSES - 1).astype(int)
        starts = np.append(np.unique(group, return_index=True)[1], len(weights) - 1)
        random = np.random.default_rng(SEED)
        return cls(starts, end, random.normal(0, 0.3, (len(weights), 3 * HIDDEN)).astype(np.float32),
                   random.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
                   np.zeros((HIDDEN, len(starts)), np.float32), np.log(np.add.reduceat(weights, starts)).astype(np.float32),
                   np.zeros((HIDDEN, len(weights)), np.float32), np.log(weights).astype(np.float32))

    def weights(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([getattr(self, n).ravel() for n in WEIGHTS])

    def with_weights(self, row: np.ndarray) -> Network:
        """The same network with a copy of other ``weights``."""
        parts = np.split(row, np.cumsum([getattr(self, n).size for n in WEIGHTS])[:-1])
        return replace(self, **{n: x.reshape(getattr(self, n).shape).copy() for n, x in zip(WEIGHTS, parts, strict=True)})

    def step(self, state: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state, and what the way back needs. A text starts from an empty state."""
        state = state.copy()
        state[inputs == self.end] = 0
        entering, turned = self.enter.take(inputs, axis=0), state @ self.turn
        # The gates lie apart, as unbroken memory is worked through several times faster than parts of rows.
        gates = np.empty((2, *state.shape), state.dtype)
        for k, gate in enumerate(gates):
            part = slice(k * HIDDEN, (k + 1) * HIDDEN)
            np.add(entering[:, part], turned[:, part], out=gate)
        # The logistic function by way of tanh, which takes a third of the time.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates
        new = reset * turned[:, 2 * HIDDEN:]
        new += entering[:, 2 * HIDDEN:]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, state, keep, reset, new, turned[:, 2 * HIDDEN:]

    def losses(self, states: np.ndarray, targets: np.ndarray, gradients: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target; with ``gradients``, adds to them and returns the states' gradient."""
        sizes = np.diff(self.starts, append=self.starts[-1] + 1)
        groups = np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)[targets]
        # Sorted by class, the rows of a class are a slice.
        order = np.argsort(groups, kind="stable")
        groups, targets, states = groups[order], targets[order], states[order]
        found = np.zeros(len(states), states.dtype)
        back = None if gradients is None else np.zeros_like(states)
        ones, numbers = np.ones(max(len(states), len(sizes), sizes.max()), states.dtype), np.arange(len(states))

        def choose(rows: slice, weights: str, offsets: str, part: slice, chosen: np.ndarray) -> None:
            own, matrix, at = states[rows], getattr(self, weights)[:, part], numbers[:len(chosen)]
            shares = own @ matrix
            shares += getattr(self, offsets)[part]
            # States lie between -1 and 1, so one maximum serves all rows; a row far below it must not divide by zero.
            shares -= shares.max()
            wanted = shares[at, chosen]
            np.exp(shares, out=shares)
            total = np.maximum(shares @ ones[:shares.shape[1]], TINY)
            found[rows] += wanted - np.log(total)
            if gradients is not None:
                shares /= total[:, None]
                shares[at, chosen] -= 1
                gradients[weights][:, part] += own.T @ shares
                gradients[offsets][part] += ones[:len(own)] @ shares
                back[rows] += shares @ matrix.T

        for start in range(0, len(states), CACHED_ROWS):
            rows = slice(start, start + CACHED_ROWS)
            choose(rows, "to_class", "class_offset", slice(None), groups[rows])
        ends = np.searchsorted(groups, np.arange(len(sizes) + 1))
        for k, low in enumerate(self.starts[:-1]):
            if ends[k] < ends[k + 1] and sizes[k] > 1:
                rows = slice(ends[k], ends[k + 1])
                choose(rows, "to_word", "word_offset", slice(low, low + sizes[k]), targets[rows] - low)
        result = np.empty_like(found)
        result[order] = found
        if back is not None:
            back[order] = back.copy()
        return result, back

    def train(self, streams: Iterable[np.ndarray], rate: float) -> None:
        """One pass over streams of texts. Each is dealt over lanes of nearly equal length, which go on side by side;
        the way back takes ``TRAIN_WINDOW`` steps at a time, and the state is carried on."""
        means = {n: (np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))) for n in WEIGHTS}
        number = 0
        for tokens in streams:
            lanes = max(1, min(TRAIN_LANES, len(tokens) // TRAIN_WINDOW))
            length = -(-len(tokens) // lanes)
            full = len(tokens) - (length - 1) * lanes  # the other lanes are one token shorter
            targets = np.full((length, lanes), self.end, np.int32)
            targets[:, :full] = tokens[:full * length].reshape(full, length).T
            targets[:-1, full:] = tokens[full * length:].reshape(lanes - full, length - 1).T
            inputs = np.vstack([np.full((1, lanes), self.end, np.int32), targets[:-1]])
            state = np.zeros((lanes, HIDDEN), np.float32)
            for start in range(0, length, TRAIN_WINDOW):
                number += 1
                part = slice(start, start + TRAIN_WINDOW)
                state, gradients = self.slopes(state, inputs[part], targets[part], len(tokens) - start * lanes)
                for name, averages in means.items():
                    arrays = [x.reshape(-1) for x in (*averages, gradients[name], getattr(self, name))]
                    for first in range(0, len(arrays[0]), CACHED_WEIGHTS):
                        mean, square, slope, weights = (x[first:first + CACHED_WEIGHTS] for x in arrays)
                        slope /= lanes
                        mean += 0.1 * (slope - mean)
                        slope *= slope
                        square += 0.01 * (slope - square)
                        np.sqrt(square, out=slope)
                        slope *= (1 - 0.99**number) ** -0.5
                        slope += 1e-6
                        np.divide(mean, slope, out=slope)
                        slope *= rate / (1 - 0.9**number)
                        weights -= slope

    def slopes(self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, count: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """State after a window of steps, and the gradients of the first ``count`` targets' log-loss."""
        trace, first = [], state
        for row in inputs:
            trace.append(self.step(state, row))
            state = trace[-1][0]
        gradients = {n: np.zeros_like(getattr(self, n)) for n in WEIGHTS}
        back = np.zeros((targets.size, HIDDEN), np.float32)
        back[:count] = self.losses(np.concatenate([x[0] for x in trace])[:count], targets.ravel()[:count], gradients)[1]
        back = back.reshape(*targets.shape, HIDDEN)
        later, entered = np.zeros_like(first), np.empty((*targets.shape, 3 * HIDDEN), np.float32)
        for t in reversed(range(len(inputs))):
            _, before, keep, reset, new, turned = trace[t]
            wanted = back[t] + later
            later = wanted * keep
            wanted -= later
            to_keep = before - new
            to_keep *= keep
            to_keep *= wanted
            to_new = new * new
            to_new *= wanted
            np.subtract(wanted, to_new, out=to_new)
            entered[t, :, 2 * HIDDEN:] = to_new
            to_new *= reset
            to_reset = 1 - reset
            to_reset *= to_new
            to_reset *= turned
            to_turned = np.concatenate([to_keep, to_reset, to_new], axis=1)
            entered[t, :, :2 * HIDDEN] = to_turned[:, :2 * HIDDEN]
            gradients["turn"] += before.T @ to_turned
            later += to_turned @ self.turn.T
            later[inputs[t] == self.end] = 0
        add_by_word(gradients["enter"], inputs.ravel(), entered.reshape(-1, 3 * HIDDEN))
        return state, gradients

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text, given as its words' numbers with the end. Texts run side by side in lanes,
        one after the other in each; the state goes on from window to window, so a text is scored as a whole."""
        lanes: list[list[int]] = [[] for _ in range(min(LANES, len(texts)))]
        filled = np.zeros(len(lanes), dtype=np.int64)
        for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
            lane = int(filled.argmin())
            lanes[lane].append(k)
            filled[lane] += len(texts[k])
        order = np.argsort(-filled, kind="stable")
        filled = filled[order]
        targets = np.zeros((int(filled.max(initial=0)), len(lanes)), dtype=np.int32)
        owners = np.zeros_like(targets)
        for column, lane in enumerate(order):
            targets[:filled[column], column] = np.concatenate([texts[k] for k in lanes[lane]])
            owners[:filled[column], column] = np.repeat(lanes[lane], [len(texts[k]) for k in lanes[lane]])
        totals = np.zeros(len(texts))
        state, inputs = np.zeros((len(lanes), HIDDEN), np.float32), np.full(len(lanes), self.end)
        widths = np.searchsorted(-filled, -np.arange(len(targets)), side="left")  # the longest lanes come first
        blocks = np.flatnonzero(np.diff(np.cumsum(widths) // SCORED_WORDS)) + 1
        for start, stop in zip([0, *blocks], [*blocks, len(targets)], strict=True):
            states = []
            for t in range(start, stop):
                state = self.step(state[:widths[t]], inputs[:widths[t]])[0]
                inputs = targets[t, :widths[t]]
                states.append(state)
            if states:
                used = np.arange(len(lanes)) < widths[start:stop, None]
                found, _ = self.losses(np.concatenate(states), targets[start:stop][used])
                totals += np.bincount(owners[start:stop][used], weights=found, minlength=len(texts))
        return totals


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, count)`` over all texts, the texts' ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                              names=["word", "count"])

        for batch in text_rows(batches):
            for text in batch.column(0).to_pylist():
                found.update(words_of(text))
                found[END] += 1
            if len(found) > 500_000:
                yield rows()
                found.clear()
        yield rows()

    return docs.select(text_col).mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most ``KNOWN_WORDS`` of them, and the end.

    Words are taken by bands of counts two hundredths apart, so equally frequent words stay together and nothing is sorted.
    """
    band = F.floor(F.log2("count") * 32)
    sizes = counts.groupBy(band.alias("band")).agg(F.count("*").alias("words")).collect()  # under 2,048 bands
    room, lowest = KNOWN_WORDS, float("inf")
    for row in sorted(sizes, key=lambda r: -r["band"]):
        room -= row["words"]
        if room < 0:
            break
        lowest = row["band"]
    return counts.filter((band >= F.lit(lowest)) | (F.col("word") == F.lit(END)))


def trained(network: Network, texts: DataFrame, streams: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], rate: float) -> Network:
    """The network after one pass over all texts: each task trains on its own rows, and the results are averaged by
    their numbers of tokens. ``streams`` turns a task's rows into words' numbers."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sizes = network.with_weights(network.weights()), []

        def counted() -> Iterator[np.ndarray]:
            for tokens in streams(batches):
                sizes.append(len(tokens))
                yield tokens

        own.train(counted(), rate)
        if sizes:
            blocks = [x.tobytes() for x in np.array_split(own.weights(), BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([TaskContext.get().partitionId()] * BLOCKS, pa.int32()),
                                              pa.array([sum(sizes)] * BLOCKS, pa.int64()), pa.array(blocks, pa.binary())],
                                             names=["block", "task", "tokens", "data"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        sizes: Counter[int] = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["block"]] = sums.get(row["block"], 0) + np.frombuffer(row["data"], np.float32) * float(row["tokens"])
                sizes[row["block"]] += row["tokens"]
        data = [(x / sizes[k]).astype(np.float32).tobytes() for k, x in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(data, pa.binary())], names=["block", "data"])

    learned = texts.mapInArrow(learn, "block int, task int, tokens long, data binary")
    # Sums in the order of the tasks come out the same each time.
    found = learned.repartition("block").sortWithinPartitions("block", "task").mapInArrow(average, "block int, data binary").collect()
    return network.with_weights(np.frombuffer(b"".join(r["data"] for r in sorted(found)), np.float32)) if found else network


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``; scores are log10-probabilities.

    ``base_score`` takes each word by its smoothed share in the training texts, ``score`` is the network's. Null and
    empty texts consist of their end. Repeated rows stay repeated. Without training texts both scores are those
    of a corpus in which nothing has been seen.
    """
    counts = cut_lineage(word_counts(training, text_col))
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    room = total + kinds + 1
    top = {bytes(r["word"]): r["count"] for r in frequent_words(counts).collect()}
    # The end is always among the words that the network knows.
    top.setdefault(END, 0)
    words = sorted(top, key=lambda w: (w != END, -top[w], w))
    network_words = sorted(words[:NETWORK_WORDS], key=lambda w: (-top[w], w))
    words = network_words + words[NETWORK_WORDS:]
    known = np.array([top[w] for w in words], dtype=np.float64)
    own = len(network_words)
    weights = np.append(known[:own] + 1, max(1.0, room - (known[:own] + 1).sum()))

    def numbers(text: str | None, index: dict[bytes, int]) -> tuple[np.ndarray, list[bytes]]:
        """A text's words with its end as numbers, words outside the index by the next free one; and the words."""
        found = [*words_of(text), END]
        return np.fromiter(map(index.get, found, repeat(len(index))), np.int32, len(found)), found

    network = Network.untrained(weights, words.index(END))

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        index = {w: k for k, w in enumerate(network_words)}
        texts, size = [], 0
        for batch in text_rows(batches, 100):
            for text in batch.column(0).to_pylist():
                texts.append(numbers(text, index)[0])
                size += len(texts[-1])
                if size >= STREAM_TOKENS:
                    yield np.concatenate(texts)
                    texts, size = [], 0
        if texts:
            yield np.concatenate(texts)

    part = F.pmod(F.xxhash64(F.lit("round"), id_col, text_col), F.lit(ROUNDS))
    for number in range(ROUNDS):
        texts = training.filter(part == number).select(text_col).coalesce(max(1, total // (ROUNDS * TASK_TOKENS)))
        network = trained(network, texts, streams, RATE * (1 - 0.9 * number / (ROUNDS - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, without a word, and one for each of its words that are not among ``words``."""
        index = {w: k for k, w in enumerate(words)}
        shares = np.append(np.log10(known + 1), 0.0)
        seen = np.append(known > 0, False)
        texts: list[np.ndarray] = []
        sums: list[pa.RecordBatch] = []

        def scored() -> pa.RecordBatch:
            """The texts' rows. Long texts take as many steps as they have words, so many texts are scored at once."""
            rows = pa.Table.from_batches(sums).combine_chunks()
            score = rows["score"].to_numpy() + network.score(texts) / np.log(10)
            return rows.set_column(rows.num_columns - 1, "score", pa.array(score)).to_batches()[0]

        for batch in text_rows(batches, 500):
            found = [numbers(t, index) for t in batch.column(1).to_pylist()]
            if not found:
                continue
            sizes = np.array([len(t) for t, _ in found])
            starts = np.cumsum(sizes) - sizes
            flat = np.concatenate([t for t, _ in found])
            # Words outside the network's vocabulary share their class by their counts.
            by_count = np.add.reduceat(np.where(flat >= own, shares[flat] - np.log10(weights[-1]), 0), starts)
            columns = [batch.column(0), batch.column(2), pa.nulls(len(sizes), pa.binary()), pa.array(sizes),
                       pa.array(np.add.reduceat(seen[flat].astype(np.int64), starts)), pa.array(np.add.reduceat(shares[flat], starts)), pa.array(by_count)]
            sums.append(pa.RecordBatch.from_arrays(columns, names=names))
            texts += [np.minimum(t, own) for t, _ in found]
            missing = [np.flatnonzero(t == len(words)) for t, _ in found]
            rare = pa.array([found[k][1][i] for k, at in enumerate(missing) for i in at.tolist()], pa.binary())
            if len(rare):
                whose = pa.array(np.repeat(np.arange(len(missing)), [len(at) for at in missing]))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(whose), batch.column(2).take(whose), rare,
                                                  *(pa.nulls(len(rare), c.type) for c in columns[3:])], names=names)
            if sum(map(len, texts)) >= STREAM_TOKENS:
                yield scored()
                texts.clear()
                sums.clear()
        if texts:
            yield scored()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("mark", T.LongType()), T.StructField("word", T.BinaryType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType())])
    names = schema.names
    # No word has a space: keys with one find no count and spread the texts' own rows over the tasks.
    key = F.coalesce("word", F.concat(F.lit(" "), F.xxhash64("id", "mark").cast("string")).cast("binary"))
    found = rows.mapInArrow(run, schema).join(counts.withColumnRenamed("word", "counted"), key == F.col("counted"), "left")
    rare = F.sum(F.when(F.col("word").isNotNull(), F.log10(F.coalesce("count", F.lit(0)) + 1)))
    # Rows equal in id and text are scored together and then repeated.
    copies = F.count_if(F.col("word").isNull())
    texts = found.groupBy("id", "mark").agg(
        copies.alias("copies"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + (F.count_if(F.col("word").isNotNull() & (F.col("count") > 0)) / copies).cast("long")).alias("n_known"),
        (F.coalesce(rare, F.lit(0.0)) / copies).alias("rare"), F.max("base").alias("base"), F.max("score").alias("score"))
    return texts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare") - F.col("n_tokens") * F.lit(float(np.log10(room)))).alias("base_score"),
        (F.col("score") + F.col("rare")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model of the documents outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    training = docs.filter(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD)
    return score_texts(docs, training).select(
        F.col("id").alias("doc_id"), (fold_of("id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")
