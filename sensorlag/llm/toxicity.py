"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters of one, two and three words slide over the text,
and each keeps its largest response.  A logistic layer turns these into a score, whose
threshold is then set for each language and moved to 0.5.  The network learns from every
labelled document, each as a whole: in each round all tasks start from the same network and
go through their own documents, and the next round starts from the mean of their networks.
Only networks and counts by word or score, whose sizes are fixed, pass through the driver.

Filters are linear, so each word's part in each filter is looked up in a table made once
after training, and a text costs a few additions per word.  The language is guessed from
common words of the text itself; no other column enters a score.

Defined cases: an empty or null text is scored like any text without known words; without
labels of both classes every score is the share of toxic labels (0 if there is none); of
several texts with one id one is learnt from, and each is scored.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.words import find_words, pieces, text_buffer
from sensorlag.plans.common import write_table

ROUNDS = 5
BUCKET_BITS = 18
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
PADDING = max(WIDTHS)
ALL_FILTERS = FILTERS * len(WIDTHS)
# What a network has beside its embeddings: filters by place in a run of words, their biases, output weights and offset.
SHAPES = [(max(WIDTHS), ALL_FILTERS, DIMENSIONS), (ALL_FILTERS,), (ALL_FILTERS,), (1,)]
TEXTS_A_STEP = 16
STEPS_A_UNIT = 100  # scores are counted by hundredths to set thresholds

# Common words that tell the languages of the corpus apart.
COMMON_WORDS = {
    "de": "der die das und ist nicht ein eine von mit sich auf für den dem auch",
    "en": "the of and to is that for with was this are be by from it an",
    "es": "el los las del por con una para su como más y está pero al lo",
    "fr": "le les des est dans une pour qui pas au sur avec ce et du cette",
}


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _language_table() -> np.ndarray:
    table = np.zeros(1 << BUCKET_BITS, np.uint8)
    for number, words in enumerate(COMMON_WORDS.values(), 1):
        raw = np.frombuffer(words.encode(), np.uint8)
        table[_buckets(find_words(raw, np.array([0, len(raw)])).hashes)] = number
    return table


def guess_languages(buckets: np.ndarray, rows: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """Number of the language whose common words each text has most of; 0 if it has none."""
    kinds = len(COMMON_WORDS) + 1
    seen = np.bincount(rows * kinds + table[buckets], minlength=count * kinds).reshape(count, kinds)
    seen[:, 0] = 0
    return np.where(seen.any(axis=1), seen.argmax(axis=1), 0)


class ConvolutionalClassifier:
    """Hashed embeddings, several filter widths, maximum over the text, logistic output.

    All that is learnt lies in one table, ``state``, so that networks can be averaged row by row: a row
    for each known word, its embedding before the squared slope that sets its pace, then the rest.
    """

    def __init__(self, seen: np.ndarray, texts: np.ndarray, least_texts: int = 3, seed: int = 1):
        """``seen`` counts the texts of either class that hold each word, ``texts`` all texts of either class."""
        pick = np.random.default_rng(seed)
        known = np.flatnonzero(seen.sum(axis=0) >= least_texts)
        self.row_of = np.zeros(1 << BUCKET_BITS, np.int32)  # row 0: words seen too rarely, and padding
        self.row_of[known] = np.arange(1, len(known) + 1)
        self.words = len(known) + 1
        rest = 2 * sum(int(np.prod(s)) for s in SHAPES)
        self.state = np.zeros((self.words - rest // -(DIMENSIONS + 1), DIMENSIONS + 1), np.float32)
        (embedding, filters, _, output, offset), speed = self._parts()
        for s in speed:
            s[...] = 1e-2
        embedding[1:] = pick.normal(0, 0.05, (len(known), DIMENSIONS))
        # A start that training refines: how much oftener toxic texts use the word than others.
        share = (seen[:, known] + 5) / (texts[:, None] + 10)
        embedding[1:, 0] = np.log(share[1] / share[0]) / 2
        for w, own in zip(WIDTHS, self._columns()):
            f = pick.normal(0, 0.2, (w, FILTERS, DIMENSIONS))
            f[:, ::2, 0] = np.abs(f[:, ::2, 0]) + 0.5 / w
            filters[:w, own] = f
        output[...], offset[...] = 0.1, -1.0
        self.thresholds = np.zeros(len(COMMON_WORDS) + 1)

    @staticmethod
    def _columns() -> list[slice]:
        """Where the filters of each width are among all filters."""
        return [slice(i * FILTERS, (i + 1) * FILTERS) for i in range(len(WIDTHS))]

    def _parts(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Views into ``state``: embeddings, then arrays of ``SHAPES``; and the squared slopes of each."""
        sizes = [int(np.prod(s)) for s in SHAPES] * 2
        flat = np.split(self.state[self.words:].reshape(-1), np.cumsum(sizes))
        arrays = [a.reshape(s) for a, s in zip(flat, SHAPES * 2)]
        return ([self.state[:self.words, :DIMENSIONS], *arrays[:len(SHAPES)]],
                [self.state[:self.words, DIMENSIONS], *arrays[len(SHAPES):]])

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, pick: np.random.Generator) -> None:
        """Go through ``texts``, lists of words, once, a few of them at each step."""
        order = pick.permutation(len(texts))
        for start in range(0, len(order), TEXTS_A_STEP):
            own = order[start:start + TEXTS_A_STEP]
            self._step([texts[i] for i in own], labels[own])

    def _step(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        (embedding, filters, bias, output, offset), speed = self._parts()
        gap = np.zeros(PADDING, np.int32)
        words = np.concatenate([x for text in texts for x in (self.row_of[text], gap)])
        vectors = embedding[words]
        response = vectors @ filters[0].T
        for k in range(1, len(filters)):
            longer = k * FILTERS  # filters of more than k words
            response[:-k, longer:] += vectors[k:] @ filters[k, longer:].T
        places, begin = np.empty((len(texts), ALL_FILTERS), np.int64), 0
        for i, text in enumerate(texts):
            places[i] = begin + response[begin:begin + len(text) + 1].argmax(axis=0)
            begin += len(text) + PADDING
        pool = np.maximum(response[places, np.arange(ALL_FILTERS)] + bias, 0)
        error = (1 / (1 + np.exp(-(pool @ output + offset[0]))) - labels).astype(np.float32)[:, None]
        back = error * output * (pool > 0)

        run = np.arange(len(filters))[:, None]
        used = run < np.repeat(WIDTHS, FILTERS)
        at = words[places[:, None, :] + run]
        for_filters = (back[:, None, :] * used)[..., None] * embedding[at]
        moved = np.nonzero((back[:, None, :] != 0) & used & (at > 0))
        for_words = back[moved[0], moved[2]][:, None] * filters[moved[1:]]

        def change(target: np.ndarray, pace: np.ndarray, slopes: np.ndarray) -> None:
            pace += (slopes**2).sum(axis=0)
            target -= 0.05 * slopes.sum(axis=0) / np.sqrt(pace)

        change(filters, speed[1], for_filters)
        change(bias, speed[2], back)
        change(output, speed[3], error * pool + 1e-4 * output)
        offset -= 0.02 * error.sum()
        if len(for_words):
            order = np.argsort(at[moved], kind="stable")
            row, first = np.unique(at[moved][order], return_index=True)
            speed[0][row] += np.add.reduceat((for_words[order]**2).mean(axis=1), first)
            embedding[row] -= 0.05 * np.add.reduceat(for_words[order], first) / np.sqrt(speed[0][row])[:, None]

    def finish(self) -> None:
        """Make the tables that :meth:`logits` looks words up in."""
        (embedding, filters, bias, output, offset), _ = self._parts()
        self.tables = [[embedding @ filters[k, own].T for k in range(w)] for w, own in zip(WIDTHS, self._columns())]
        self.bias, self.output, self.offset = [bias[own] for own in self._columns()], output, float(offset[0])
        self.state = None

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One number per text; words ``first[r]:first[r + 1]`` belong to text ``r``."""
        count = np.diff(first)
        begins = first[:-1] + PADDING * np.arange(len(count))
        words = np.zeros(len(buckets) + PADDING * len(count), np.int32)
        words[np.arange(len(buckets)) + PADDING * np.repeat(np.arange(len(count)), count)] = self.row_of[buckets]
        edges = np.column_stack([begins, begins + count + 1]).ravel()
        logit = np.full(len(count), self.offset)
        for w, (tables, bias) in enumerate(zip(self.tables, self.bias)):
            response = tables[0][words]
            for k in range(1, len(tables)):
                response[:-k] += tables[k][words[k:]]
            pooled = np.maximum.reduceat(response, edges[:-1], axis=0)[::2] + bias
            logit += np.maximum(pooled, 0) @ self.output[w * FILTERS:(w + 1) * FILTERS]
        return logit

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, languages: np.ndarray, texts: np.ndarray, least_texts: int = 20) -> None:
        """Set each language's threshold where it separates the classes best; ``texts`` counts equal cases.

        Languages with fewer than ``least_texts`` texts of a class take the common threshold; if all
        texts together are too few, that is the network's own, 0."""
        enough = lambda own: min(np.bincount(labels[own], texts[own], minlength=2)) >= least_texts
        best = lambda own: _best_threshold(logits[own], labels[own], texts[own])
        common = best(slice(None)) if enough(slice(None)) else 0.0
        for number in range(len(self.thresholds)):
            own = languages == number
            self.thresholds[number] = best(own) if enough(own) else common


def _best_threshold(logits: np.ndarray, labels: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The middle of the widest gap among the cuts with the highest F1 of the toxic class.

    A few texts labelled toxic without a toxic word cannot pull the cut below many clean ones.
    """
    values, place = np.unique(logits, return_inverse=True)
    if len(values) == 1:
        return float(values[0])
    texts = np.ones(len(logits)) if texts is None else texts
    every, toxic = np.bincount(place, texts), np.bincount(place, texts * (labels == 1))
    above = lambda counts: counts.sum() - np.cumsum(counts)[:-1]
    f1 = 2 * above(toxic) / (above(every) + toxic.sum())
    gaps = np.where(f1 >= f1.max() - 1e-12, np.diff(values), -1)
    cut = int(gaps.argmax())
    return float((values[cut] + values[cut + 1]) / 2)


def _word_lists(docs: DataFrame) -> DataFrame:
    """The words of each text by number, three bytes each: these lists are what is shuffled most."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                words = find_words(*text_buffer(piece.column(1)))
                packed = _buckets(words.hashes).astype("<i4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
                lists = pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(3 * words.first.astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([piece.column(0), lists], ["doc_id", "words"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, words binary")


def _examples(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Words, label and whether it is set aside for the thresholds, of each text."""
    raw, at = text_buffer(batch.column("words"))
    words = np.zeros((len(raw) // 3, 4), np.uint8)
    words[:, :3] = raw.reshape(-1, 3)
    texts = np.split(words.view("<i4").ravel(), at[1:-1] // 3)
    return texts, batch.column("label").to_numpy(), batch.column("aside").to_numpy(zero_copy_only=False)


def _count_words(examples: DataFrame) -> np.ndarray:
    """Number of texts with each word, by whether they are set aside and by class; the last column counts all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((4, (1 << BUCKET_BITS) + 1), np.int64)
        for batch in batches:
            for words, label, aside in zip(*_examples(batch)):
                seen[2 * aside + label, np.append(np.unique(words), 1 << BUCKET_BITS)] += 1
        word = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(word), *map(pa.array, seen[:, word])], ["word", *names])

    names = ["n0", "n1", "n2", "n3"]
    found = examples.mapInArrow(count, f"word long, {', '.join(f'{n} long' for n in names)}").groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    seen = np.zeros((4, (1 << BUCKET_BITS) + 1), np.int64)
    seen[:, found["word"].to_numpy()] = [found[n].to_numpy() for n in names]
    return seen.reshape(2, 2, -1)


def _learn_round(examples: DataFrame, networks: list[ConvolutionalClassifier]) -> None:
    """Every task goes through its texts once; then ``networks`` become the means of the tasks' networks.

    The second network does not see the texts set aside.  A row that a task left as it was does not count.
    """
    shared, values = examples.sparkSession.sparkContext.broadcast(networks), [f"v{i}" for i in range(DIMENSIONS + 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pick, count = copy.deepcopy(shared.value), np.random.default_rng(1), [0, 0]
        for batch in batches:
            texts, labels, aside = _examples(batch)
            for k, network in enumerate(own):
                use = np.flatnonzero(~aside) if k else np.arange(len(texts))
                network.learn([texts[i] for i in use], labels[use], pick)
                count[k] += len(use)
        for k, (network, before) in enumerate(zip(own, shared.value)):
            row = np.flatnonzero((network.state != before.state).any(axis=1))
            fixed = [pa.array(np.full(len(row), v)) for v in (k, count[k])]
            yield pa.RecordBatch.from_arrays([fixed[0], pa.array(row), fixed[1], *map(pa.array, network.state[row].T.copy())], ["network", "row", "texts", *values])

    learnt = examples.mapInArrow(learn, f"network long, row long, texts long, {', '.join(f'{v} float' for v in values)}")
    means = [(F.sum(F.col(v) * F.col("texts")) / F.sum("texts")).cast("float").alias(v) for v in values]
    found = learnt.groupBy("network", "row").agg(*means).toArrow()
    for k, network in enumerate(networks):
        own = found["network"].to_numpy() == k
        network.state[found["row"].to_numpy()[own]] = np.column_stack([found[v].to_numpy()[own] for v in values])
    shared.unpersist()


def _count_scores(examples: DataFrame, judge: ConvolutionalClassifier) -> list[np.ndarray]:
    """Logit, label, language and number of the texts set aside, logits to the hundredth."""
    shared, table = examples.sparkSession.sparkContext.broadcast(judge), _language_table()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels, _ = _examples(batch)
            words, first = np.concatenate([np.empty(0, np.int32), *texts]), np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
            spoken = guess_languages(words, np.repeat(np.arange(len(texts)), np.diff(first)), len(texts), table)
            logits = np.rint(shared.value.logits(words, first) * STEPS_A_UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(logits), pa.array(labels.astype(np.int64)), pa.array(spoken.astype(np.int64))], ["logit", "label", "language"])

    found = examples.filter("aside").mapInArrow(rate, "logit long, label long, language long").groupBy("logit", "label", "language").count().toArrow()
    logits, *others = (found[c].to_numpy() for c in ("logit", "label", "language", "count"))
    return [logits / STEPS_A_UNIT, *others]


def train(docs: DataFrame, labels: DataFrame) -> ConvolutionalClassifier | float:
    """Fit on every ``(doc_id, text)`` with a ``(doc_id, label)``; the share of toxic labels if there is only one class."""
    place = F.xxhash64("doc_id").alias("place")  # texts are learnt from in this order, which no id or date can slant
    known = labels.filter((F.col("label") == 0) | (F.col("label") == 1)).select(place, "doc_id", F.col("label").cast("int").alias("label"))
    lists = _word_lists(docs.filter("text IS NOT NULL")).select(place, "doc_id", "words")
    examples = lists.join(known.hint("merge"), ["place", "doc_id"]).groupBy("place", "doc_id", "label").agg(F.min("words").alias("words"))
    # Thresholds come from a quarter of the texts, judged by a network that has not seen it.
    examples = write_table(docs.sparkSession, examples.select("label", (F.pmod("place", F.lit(4)) == 0).alias("aside"), "words"), "toxicity_examples")
    seen = _count_words(examples)
    counts = [seen.sum(axis=0), seen[0]]
    clean, toxic = counts[0][:, -1]
    if not (clean and toxic):
        return float(toxic / max(clean + toxic, 1))
    networks = [ConvolutionalClassifier(c[:, :-1], c[:, -1]) for c in counts if c[:, -1].all()]
    for _ in range(ROUNDS):
        _learn_round(examples, networks)
    for network in networks:
        network.finish()
    if len(networks) == 2:
        networks[0].calibrate(*_count_scores(examples, networks[1]))
    return networks[0]


def score(docs: DataFrame, model: ConvolutionalClassifier | float) -> DataFrame:
    """``(doc_id, score)`` for every ``(doc_id, text)``."""
    shared, languages = docs.sparkSession.sparkContext.broadcast(model), _language_table()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for piece in pieces(batch, 1):
                if isinstance(net, float):
                    scores = np.full(piece.num_rows, net)
                else:
                    words = find_words(*text_buffer(piece.column(1)))
                    buckets = _buckets(words.hashes)
                    spoken = guess_languages(buckets, words.rows(), piece.num_rows, languages)
                    scores = 1 / (1 + np.exp(net.thresholds[spoken] - net.logits(buckets, words.first)))
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                    held_out: Column | None = None) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; labels of held-out documents are not used."""
    held_out = held_out if held_out is not None else F.lit(False)
    picked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).alias("label")).filter(~held_out)
    scored = score(picked, train(picked, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
