"""Language of words and texts by a linear-chain conditional random field.

Each word has scores for all languages from its character n-grams (bytes, with the word's
edges marked, so that those at the edges are its affixes), its ending and, for frequent
words, an entry in a lexicon. Learned transitions tie neighbouring words together, and
the forward-backward algorithm gives each word's language distribution in its context.
A text that switches between languages is thus labelled word by word.

The model is fitted on at most ``SAMPLE_TEXTS`` labelled texts of each language (expected
number; a hash of the id picks them). Training sequences switch between texts, so that the
transitions are learned too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.llm.words import hash_spans, lower_bytes, text_blocks, word_hashes, word_spans

SAMPLE_TEXTS = 500
LEXICON_WORDS = 10_000
BUCKETS = 1 << 16
SEQUENCES, SEQUENCE_WORDS, SPAN_WORDS = 8_000, 48, 16
EPOCHS, BATCH, RATE = 3, 250, 0.05
RUN = 64
UNKNOWN = "und"


def _features(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, given with their hashes, one after the other, and where each word's begin."""
    lengths = ends - starts
    # Each word with two marks in front and one behind, all in one row; a trigram ends at every byte after the first two.
    room = lengths + 3
    first = np.concatenate([[0], np.cumsum(room)])
    marked = np.full(first[-1], 32, dtype=np.uint32)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    marked[np.repeat(first[:-1] + 2, lengths) + inside] = lower_bytes(raw)[np.repeat(starts, lengths) + inside]
    grams = np.zeros(len(marked), dtype=np.int64)
    three = (marked[:-2] << np.uint32(16)) | (marked[1:-1] << np.uint32(8)) | marked[2:]
    grams[2:] = (three * np.uint32(2_654_435_761)) >> np.uint32(16)
    # The places of the marks in front hold the word's ending of four bytes and its lexicon entry.
    last = first[1:] - 1
    four = sum(np.where(lengths >= k, marked[np.maximum(last - k, 0)], 0).astype(np.uint32) << np.uint32(8 * k - 8) for k in range(1, 5))
    grams[first[:-1]] = BUCKETS + ((four * np.uint32(2_246_822_519)) >> np.uint32(16))
    places = np.minimum(np.searchsorted(lexicon, words), len(lexicon) - 1)
    grams[first[:-1] + 1] = 2 * BUCKETS + np.where(lexicon[places] == words, places, len(lexicon))
    return grams, first[:-1]


def forward_backward(scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label distribution of each word, and the expected number of each pair of labels in a row.

    ``scores`` are logarithmic, one row a word; sequences begin at ``offsets``. All
    sequences are cut into runs of 64 words that are worked through side by side; the
    product of a run's steps carries a sequence from one run into the next.
    """
    labels = scores.shape[1]
    lengths = np.diff(offsets)
    runs = -(-lengths // RUN)
    rank = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    begin = np.repeat(offsets[:-1], runs) + rank * RUN
    size = np.minimum(np.repeat(offsets[1:], runs) - begin, RUN)
    at = np.minimum(begin + np.arange(RUN)[:, None], max(len(scores) - 1, 0))
    here = (np.arange(RUN)[:, None] < size)[:, :, None]
    move = np.exp(transitions - transitions.max())
    weight = np.where(here, np.exp(scores - scores.max(axis=1, keepdims=True))[at] + 1e-30, 1.0)

    entry, leave = np.ones((len(begin), labels)), np.ones((len(begin), labels))
    if runs.max(initial=0) > 1:
        whole = np.broadcast_to(np.eye(labels), (len(begin), labels, labels)).copy()
        for t in range(RUN):
            step = (whole @ move) * weight[t][:, None, :]
            whole = np.where(here[t][:, :, None], step / step.max(axis=(1, 2), keepdims=True), whole)
        by_rank = [np.flatnonzero(rank == r) for r in range(runs.max())]
        for r in by_rank[1:]:
            entry[r] = np.einsum("ci,cij->cj", entry[r - 1], whole[r - 1])
            entry[r] /= entry[r].sum(axis=1, keepdims=True)
        for r in by_rank[:0:-1]:
            leave[r - 1] = np.einsum("cij,cj->ci", whole[r], leave[r])
            leave[r - 1] /= leave[r - 1].sum(axis=1, keepdims=True)

    forward = np.empty((RUN + 1, len(begin), labels))
    forward[0] = entry
    for t in range(RUN):
        step = (forward[t] @ move) * weight[t]
        forward[t + 1] = np.where(here[t], step / step.sum(axis=1, keepdims=True), forward[t])
    out, pairs = np.empty_like(scores), np.zeros((labels, labels))
    backward = leave
    for t in reversed(range(RUN)):
        some = here[t][:, 0]
        both = forward[t + 1] * backward
        out[at[t][some]] = (both / both.sum(axis=1, keepdims=True))[some]
        ahead = weight[t] * backward
        inner = some & ((rank > 0) | (t > 0))
        joint = forward[t][inner][:, :, None] * move * ahead[inner][:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        step = ahead @ move.T
        backward = np.where(here[t], step / step.sum(axis=1, keepdims=True), backward)
    return out, pairs


@dataclass
class LanguageModel:
    labels: list[str]
    lexicon: np.ndarray      # sorted word hashes
    weights: np.ndarray      # features by labels; the last row is for words outside the lexicon
    transitions: np.ndarray

    def words(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Language distribution of each word."""
        features, first = _features(raw, starts, ends, hash_spans(raw, starts, ends), self.lexicon)
        scores = np.add.reduceat(self.weights[features], first, axis=0).astype(np.float64)
        return forward_backward(scores, offsets, self.transitions)[0]


def _fit(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit on whole texts with one language each, by stochastic gradient steps of the log-likelihood."""
    labels = sorted(set(languages))
    raw_texts = pa.array(texts, pa.large_string())
    (_, _, raw, offsets), = text_blocks(raw_texts, limit=1 << 62)
    starts, ends, at = word_spans(raw, offsets)
    truth = np.repeat([labels.index(x) for x in languages], np.diff(at))
    # Hashed block by block, as a hash needs several times the memory of the bytes around it.
    hashes = np.concatenate([word_hashes(part, own)[0] for _, _, part, own in text_blocks(raw_texts)])
    words, counts = np.unique(hashes, return_counts=True)
    lexicon = np.sort(words[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]])
    weights = np.zeros((2 * BUCKETS + len(lexicon) + 1, len(labels)))
    transitions = np.zeros((len(labels), len(labels)))
    squares, squares_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)

    # Every language gives the same number of spans, from any place of its texts.
    rng = np.random.default_rng(seed)
    of_label = [np.flatnonzero(truth == k) for k in range(len(labels))]
    spans = SEQUENCES * SEQUENCE_WORDS // SPAN_WORDS
    kind = rng.integers(0, len(labels), spans)
    # Two spans of three go on in the language before.
    for k in range(1, spans):
        if rng.random() < 2 / 3:
            kind[k] = kind[k - 1]
    begin = np.array([rng.choice(of_label[k]) for k in kind])
    # Only the words of these spans need features, however long the texts are.
    used, picked = np.unique(np.minimum(begin[:, None] + np.arange(SPAN_WORDS), len(starts) - 1), return_inverse=True)
    picked, truth = picked.reshape(SEQUENCES, SEQUENCE_WORDS), truth[used]
    features, first = _features(raw, starts[used], ends[used], hashes[used], lexicon)
    features, after = features.astype(np.int32), np.append(first[1:], len(features))
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(SEQUENCES), SEQUENCES // BATCH):
            chosen = picked[rows].ravel()
            sizes = (after - first)[chosen]
            begins = np.cumsum(sizes) - sizes
            active = features[np.repeat(first[chosen] - begins, sizes) + np.arange(sizes.sum())]
            scores = np.add.reduceat(weights[active], begins, axis=0)
            sequence = np.arange(0, len(chosen) + 1, SEQUENCE_WORDS)
            found, pairs = forward_backward(scores, sequence, transitions)
            error = -found
            error[np.arange(len(chosen)), truth[chosen]] += 1
            inner = np.arange(len(chosen)) % SEQUENCE_WORDS > 0
            np.add.at(pairs, (truth[chosen][:-1][inner[1:]], truth[chosen][1:][inner[1:]]), -1)
            for k in range(len(labels)):
                step = np.bincount(active, np.repeat(error[:, k], sizes), len(weights)) / BATCH
                squares[:, k] += step ** 2
                weights[:, k] += RATE * step / np.sqrt(squares[:, k])
            squares_t += (pairs / BATCH) ** 2
            transitions -= RATE * (pairs / BATCH) / np.sqrt(squares_t)
    return LanguageModel(labels, lexicon, weights.astype(np.float32), transitions)


def fit_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang") -> LanguageModel | None:
    """Fit on a bounded sample of the rows that have a text with words and a language; None if the sample is empty."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    part = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000.0
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))])
    sample = rows.where(part < share[F.col("lang")]).select("lang", "text").toArrow()
    if not len(sample):
        return None
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    return _fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def _spans(best: np.ndarray, labels: list[str]) -> list[dict]:
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(best)) + 1, [len(best)]]) if len(best) else np.zeros(1, int)
    return [{"first": int(a), "end": int(b), "lang": labels[best[a]]} for a, b in zip(cuts[:-1], cuts[1:])]


def tag_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text",
                  spans: bool = True) -> DataFrame:
    """Each document's id, ``lang_pred``, ``score`` and, with ``spans``, its runs of words in one language.

    ``lang_pred`` is the language with most of the text's words, weighed by probability,
    and ``score`` its share (0 to 1). Words without letters don't count. A text that is
    null or has no letter is 'und' with score 0, and so is every text if there is no
    model. Rows are independent: repeated and null ids are kept. Other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for first, end, raw, offsets in text_blocks(batch.column(1)):
                n = end - first
                names, scores, runs = [UNKNOWN] * n, np.zeros(n), [[]] * n
                starts, ends, at = word_spans(raw, offsets)
                if own and len(starts):
                    found = own.words(raw, starts, ends, at)
                    low = lower_bytes(raw)
                    letters = np.concatenate([[0], np.cumsum((low >= 97) & (low != 123) & (low != 124) & (low != 125) & (low != 126))])
                    counted = letters[ends] > letters[starts]
                    sums = np.concatenate([np.zeros((1, len(own.labels))), np.cumsum(found * counted[:, None], axis=0)])
                    mass = sums[at[1:]] - sums[at[:-1]]
                    share = mass / np.maximum(mass.sum(axis=1, keepdims=True), 1e-12)
                    lettered = batch.column(2).slice(first, n).to_numpy(zero_copy_only=False).astype(bool)
                    for i in np.flatnonzero(lettered):
                        names[i] = own.labels[share[i].argmax()]
                    scores = np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)
                    if spans:
                        best = found.argmax(axis=1)
                        runs = [_spans(best[a:b], own.labels) for a, b in zip(at[:-1], at[1:])]
                columns = [batch.column(0).slice(first, n), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(runs, span_type)] * spans,
                                                 names=["id", "lang_pred", "score", "spans"][:3 + spans])

    schema = "id long, lang_pred string, score double" + ", spans array<struct<first: int, end: int, lang: string>>" * spans
    text = F.col(text_column)
    return (docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"),
                        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
            .mapInArrow(tag, schema).withColumnRenamed("id", id_column))


def held_out(key: Column) -> Column:
    """One id in three, by a checksum of its digits, is kept from training."""
    return F.crc32(key.cast("string")) % 3 == 1


def document_languages(spark, data_dir: str) -> DataFrame:
    """Fit on the labelled ``documents`` that aren't held out and tag all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return tag_languages(docs, model, spans=False).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
