"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight, every term has a small vector; the product of two terms' vectors is the
weight of their meeting in one text.  An insult beside a group's name can so count for more
than either alone, which a linear model cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import BYTE_VALUES, LOWER, RunningHash, slices, text_bytes
from ledgerline.session import materialize

HASH_BITS = 22
STEM_BYTES = 5  # a word's first bytes are a term too, for inflected and run-together forms
LETTER = np.zeros(256, bool)
LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows first to last, the hashed terms of their texts, and the row of each term."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        part, begins = LOWER[data[offsets[a]: offsets[b]]], offsets[a: b + 1] - offsets[a]
        letter = LETTER[part]
        joined = np.zeros(len(part) + 1, bool)
        joined[1:-1] = letter[1:] & letter[:-1]
        joined[begins] = False
        starts, ends = np.flatnonzero(letter & ~joined[:-1]), np.flatnonzero(letter & ~joined[1:]) + 1
        running = RunningHash(BYTE_VALUES[part])
        row = np.searchsorted(begins, starts, "right") - 1
        long = ends - starts > STEM_BYTES
        stems = running.spans(starts[long], starts[long] + STEM_BYTES) + np.uint64(1 << 63 | 1)
        terms = np.concatenate([running.spans(starts, ends), stems]) >> np.uint64(64 - HASH_BITS)
        yield a, b, terms.astype(np.int64), np.concatenate([row, row[long]])


def _distinct(terms: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows << HASH_BITS | terms)
    return pairs & ((1 << HASH_BITS) - 1), pairs >> HASH_BITS


@dataclass
class FactorizationMachine:
    """``index`` gives each hashed term's place among the weights, or -1."""

    index: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        place = self.index[terms]
        terms, rows = _distinct(place[place >= 0].astype(np.int64), rows[place >= 0])
        total = self.bias + np.bincount(rows, self.weights[terms], count)
        for factor in self.factors.T:
            value = factor[terms]
            total += 0.5 * (np.bincount(rows, value, count) ** 2 - np.bincount(rows, value * value, count))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, size: int, rank: int = 4, epochs: int = 60, decay: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors that minimize logistic loss, by AdaGrad over small batches."""
    random = np.random.default_rng(7)
    rate = np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99)
    weights, factors = np.zeros(size + 1), random.normal(0, 0.05, (size, rank))
    weights[size] = np.log(rate / (1 - rate))  # the last weight is the bias
    squares, factor_squares = np.full(size + 1, 1e-2), np.full((size, rank), 1e-2)
    begins = np.searchsorted(rows, np.arange(len(labels) + 1))
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 256)):
            counts = begins[batch + 1] - begins[batch]
            of = np.repeat(np.arange(len(batch)), counts)
            term = terms[np.repeat(begins[batch] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            value = factors[term]
            sums = np.stack([np.bincount(of, v, len(batch)) for v in value.T], axis=1)
            own = np.bincount(of, (value ** 2).sum(axis=1), len(batch))
            total = weights[size] + np.bincount(of, weights[term], len(batch)) + 0.5 * ((sums ** 2).sum(axis=1) - own)
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[batch]) / max(1, len(batch))
            slope = np.append(np.bincount(term, error[of], size), error.sum())
            slope[:size] += decay * weights[:size]
            bends = error[of, None] * (sums[of] - value)
            bend = np.stack([np.bincount(term, b, size) for b in bends.T], axis=1) + decay * factors
            squares += slope ** 2
            factor_squares += bend ** 2
            weights -= 0.2 * slope / np.sqrt(squares)
            factors -= 0.02 * bend / np.sqrt(factor_squares)
    return float(weights[size]), weights[:size], factors


def _surprise(toxic: np.ndarray, n: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """How many standard deviations the toxic ones of ``n`` texts are off what ``rates`` suggest."""
    return np.abs(toxic - n * rates) / np.sqrt(n * rates * (1 - rates) + 0.5)


def _spread(begins: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all terms of ``texts``, one text after another, and the number of each text's."""
    counts = begins[texts + 1] - begins[texts]
    return np.repeat(begins[texts] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), counts


def _terms_beside(seen: DataFrame, telling: np.ndarray, least: float, buckets: int = 64) -> DataFrame:
    """Terms that stand out among the texts that hold one of the ``telling`` terms.

    Returns term and surprise.  The texts' telling terms are few and go to every task; all
    other terms are dealt into buckets with the texts that hold them.
    """
    index = np.full(1 << HASH_BITS, -1, np.int16)
    index[telling] = np.arange(len(telling))
    held = _known_terms(seen, index).orderBy("number").toArrow().combine_chunks()
    numbers, labels = held.column("number").to_numpy(), held.column("label").to_numpy().astype(float)
    lists = held.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    begins, places = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64), lists.flatten().to_numpy().astype(np.int16)
    size = len(telling)
    rates = np.bincount(places, np.repeat(labels, np.diff(begins)), size) / np.maximum(1, np.bincount(places, minlength=size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            terms = lists.flatten().to_numpy()
            texts = np.repeat(np.searchsorted(numbers, batch.column("number").to_numpy()), lists.value_lengths().to_numpy()).astype(np.int32)
            terms, texts = terms[index[terms] < 0], texts[index[terms] < 0]
            by = np.argsort((terms % buckets).astype(np.uint8), kind="stable")
            ends = pa.array(np.searchsorted((terms % buckets)[by], np.arange(buckets + 1)), pa.int32())
            columns = [pa.ListArray.from_arrays(ends, pa.array(x[by], pa.int32())) for x in (terms, texts)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), *columns], ["bucket", "terms", "texts"])

    def judge(table: pa.Table) -> pa.Table:
        terms, texts = (np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks]) for name in ("terms", "texts"))
        by = np.argsort(terms, kind="stable")
        terms, texts = terms[by], texts[by]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(terms)) + 1, [len(terms)]])
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > least * 0.5 ** 0.5:  # fewer texts can't surprise so much
                at, counts = _spread(begins, texts[a:b])
                near = places[at]
                surprise = _surprise(np.bincount(near, np.repeat(labels[texts[a:b]], counts), size), np.bincount(near, minlength=size), rates).max()
                if surprise >= least:
                    found.append((terms[a], surprise))
        return pa.table({"term": pa.array([t for t, _ in found], pa.int32()), "surprise": pa.array([x for _, x in found], pa.float64())})

    dealt = seen.select("number", "terms").mapInArrow(deal, "bucket int, terms array<int>, texts array<int>")
    return dealt.groupBy("bucket").applyInArrow(judge, "term int, surprise double")


def _known_terms(seen: DataFrame, index: np.ndarray) -> DataFrame:
    """The texts with the places of those of their terms that ``index`` knows."""

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            place = index[lists.flatten().to_numpy()]
            before = np.concatenate([[0], np.cumsum(place >= 0)])
            ends = before[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
            yield pa.RecordBatch.from_arrays([batch.column("number"), batch.column("label"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place[place >= 0], pa.int32()))], ["number", "label", "terms"])

    return seen.mapInArrow(known, "number bigint, label int, terms array<int>")


def train(documents: DataFrame, labels: DataFrame, most_documents: int = 20_000, most_terms: int = 4096, least_surprise: float = 4.0, least_beside: float = 6.0) -> FactorizationMachine:
    """Fit on a sample of at most ``most_documents`` labelled documents, chosen by hash of the id.

    ``documents`` has doc_id and text, ``labels`` doc_id and label (0 or 1); rows with a null
    id or label are ignored, and of labels that disagree about an id the greater counts.  A term
    is kept if its count among toxic texts is ``least_surprise`` standard deviations off what
    its frequency suggests, or ``least_beside`` among the texts that hold such a term, and at
    most the ``most_terms`` that tell the classes apart best.  The second kind is for common
    names, which say nothing by themselves and still decide whether an insult is meant; it
    takes more surprise, since so many pairs are tried.
    """
    sample = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, terms, rows in _terms(batch.column("text")):
                terms, rows = _distinct(terms, rows)
                ends = np.searchsorted(rows, np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays([batch.column("number").slice(a, b - a), batch.column("label").slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms, pa.int32()))], ["number", "label", "terms"])

    seen = materialize(documents.join(F.broadcast(sample), "doc_id").select(F.monotonically_increasing_id().alias("number"), "text", "label").mapInArrow(terms_of, "number bigint, label int, terms array<int>"), "terms")
    n, toxic = seen.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = seen.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("n >= 3")
    rate = toxic / max(1, n)
    surprise = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 0.5)
    telling = counts.select("term", F.abs(surprise).alias("surprise")).where(F.col("surprise") >= least_surprise).orderBy(F.desc("surprise"), "term").limit(most_terms).collect()
    if telling:
        telling += _terms_beside(seen, np.array([r.term for r in telling], np.int64), least_beside).orderBy(F.desc("surprise"), "term").limit(most_terms).collect()
    chosen = np.sort(np.array([r.term for r in sorted(telling, key=lambda r: (-r.surprise, r.term))[:most_terms]], np.int64))
    index = np.full(1 << HASH_BITS, -1, np.int16)
    index[chosen] = np.arange(len(chosen))

    rows = _known_terms(seen, index).select("label", "terms").orderBy("label", "terms").toArrow()
    lists = rows.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) if len(lists) else np.zeros(0, np.int64)
    return FactorizationMachine(index, *fit(lists.flatten().to_numpy().astype(np.int64), row, rows.column("label").to_numpy().astype(float), len(chosen)))


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and ``score``, the chance from 0 to 1 that ``text`` is toxic; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed table of terms and at most most_terms weights

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch, "text", shared.value))], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")


def keep_clean(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, text_column, shared.value) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def _scores(batch: pa.RecordBatch, text_column: str, model: FactorizationMachine) -> np.ndarray:
    scores = [model.score(terms, rows, b - a) for a, b, terms, rows in _terms(batch.column(text_column))]
    return np.concatenate(scores) if scores else np.zeros(0)


def classify(documents: DataFrame, labels: DataFrame, held_out: Column | None = None, threshold: float = 0.3,
             id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Toxicity of every document, learned from ``labels`` (the same id column and 0 or 1).

    Returns one row per input row: doc_id, score and predicted (1 from ``threshold`` on).
    ``held_out``, a condition on ``doc_id``, keeps labels out of training.  Only the text is
    scored.  Null ids and null or empty texts get a score; other columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    marks = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).alias("label"))
    model = train(docs, marks if held_out is None else marks.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
