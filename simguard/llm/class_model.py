"""A class-based bigram language model with classes found by exchange.

Every word belongs to one class, and P(word | previous word) is the probability of its
class after the previous word's class, times that of the word within its class.

As a word before another one, each of the 49,152 most frequent words stands for itself,
and all others for their last two bytes. This gives every word a list of neighbours of two
bytes each, which is gathered once. Exchange clustering then moves words to the class that
makes the corpus most likely, given the classes of all neighbours. Each round reads the
lists where they are: only the class totals and the classes of the neighbours travel. The
frequent words take turns, half of them a round, and the others move in every third. Every word of the vocabulary, however
rare, gets the class that suits its own neighbours best. A word not seen in training takes
the class that most words with its last two bytes have.

Words that make up a 1/2,000,000 of the corpus or more, thus 2,000,000 at most, are sent
to the tasks with their counts and classes; all other words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simguard.functions.columns import one_row
from simguard.llm.storage import discard, save
from simguard.llm.words import hash_spans, text_blocks, word_endings, word_spans

CLASSES = 64
ROUNDS = 8
SENT_SHARE = 2_000_000
CONTEXTS = 49_152   # words that stand for themselves; the other codes of two bytes are for endings
MOST_NEIGHBOURS = 1_000_000  # of a word with one row
DISCOUNT = 0.6
PRIOR = 5.0
END = np.uint64(1)  # the end of a text, a word of its own
ENDINGS = 1 << 16
SOME_TOKENS = 1 << 21


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first, end, word hashes, endings, offsets) of runs of texts, each text with its end as last token."""
    for first, end, raw, offsets in text_blocks(texts):
        starts, ends, at = word_spans(raw, offsets)
        words = np.insert(hash_spans(raw, starts, ends), at[1:], END)
        endings = np.insert(word_endings(raw, starts, ends), at[1:], 0)
        yield first, end, words, endings, at + np.arange(len(at))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [(words, endings) for _, _, words, endings, _ in _tokens(batch.column(0))]
        if parts:
            words, where, counts = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.concatenate([p[1] for p in parts])[where]),
                                              pa.array(counts)], names=["word", "ending", "n"])


def _lookup(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    places = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return places, table[places] == words


def _ending_codes(endings: np.ndarray) -> np.ndarray:
    return CONTEXTS + (endings.astype(np.int64) * 40_503 >> 2) % (ENDINGS - CONTEXTS)


@dataclass
class Contexts:
    """What words stand for as neighbours: codes below ``CONTEXTS`` are words, all others endings."""

    words: np.ndarray    # hashes of the most frequent words, sorted
    divided: np.ndarray  # whether a word's neighbours are too many for one task
    classes: np.ndarray  # class of each code

    def codes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        places, found = _lookup(self.words, words)
        return np.where(found, places, _ending_codes(endings))


@dataclass
class ClassModel:
    """Fitted probabilities; logarithms are decimal."""

    transitions: np.ndarray  # log P(class | class of the word before)
    sizes: np.ndarray        # tokens of each class
    unseen: np.ndarray       # log P(a word not seen in training | class)
    endings: np.ndarray      # class of unseen words by their last two bytes
    contexts: Contexts
    sent: np.ndarray         # hashes of the more frequent words, sorted
    sent_counts: np.ndarray
    sent_classes: np.ndarray
    tokens: int
    vocabulary: int


def _neighbours(texts: DataFrame, contexts: Contexts) -> DataFrame:
    """(word, ending, n, codes): each word's tokens and the codes before and after each of them, two bytes each.

    A word has one row, but for the divided ones, which have many. The end of a text stands before its first word too.
    """
    shared = texts.sparkSession.sparkContext.broadcast(contexts)

    def gathered(parts: list[tuple]) -> pa.RecordBatch:
        words, endings, pairs = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(words, kind="stable")
        words, endings, pairs = words[order], endings[order], pairs[order]
        new = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        ends = np.append(new, len(words))
        lists = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(pairs)])
        places, found = _lookup(shared.value.words, words[new])
        return pa.RecordBatch.from_arrays([pa.array(words[new].view(np.int64)), pa.array(endings[new].astype(np.int32)), pa.array(np.diff(ends)), lists,
                                           pa.array(found & shared.value.divided[places])], names=["word", "ending", "n", "codes", "divided"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, _, words, endings, at in _tokens(batch.column(0)):
                codes = shared.value.codes(words, endings).astype(np.uint16)
                before, after = np.concatenate([codes[-1:], codes[:-1]]), np.concatenate([codes[1:], codes[:1]])
                before[at[:-1]], after[at[1:] - 1] = codes[at[1:] - 1], codes[at[:-1]]
                parts.append((words, endings, before.astype(np.uint32) | after.astype(np.uint32) << np.uint32(16)))
                size += len(words)
                if size >= SOME_TOKENS:
                    yield gathered(parts)
                    parts, size = [], 0
        if parts:
            yield gathered(parts)

    rows = texts.mapInArrow(neighbours, "word long, ending int, n long, codes binary, divided boolean")
    salt = F.when(F.col("divided"), F.xxhash64("codes"))
    one = F.when(~F.col("divided"), F.lit(0))
    # Rows of a divided word stay apart wherever they are; those of any other word become one.
    whole = rows.groupBy("word", "divided", F.coalesce(salt, one).alias("salt")).agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"), F.listagg("codes").alias("codes"))
    return save(whole.select("word", "ending", "n", "codes"), "neighbours")


def _pairs(rows: pa.RecordBatch, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the neighbours before and after each token of the rows."""
    codes = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint32)
    return classes[codes & np.uint32(0xFFFF)], classes[codes >> np.uint32(16)]


def _tables(rows: pa.RecordBatch, classes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first, end, tokens of each class before (0 to 63) and after (64 to 127) each word) of runs of rows."""
    sizes = np.concatenate([[0], np.cumsum(rows.column(2).to_numpy())])
    first = 0
    while first < rows.num_rows:
        end = min(first + 4_096, max(first + 1, int(np.searchsorted(sizes, sizes[first] + SOME_TOKENS, side="right")) - 1))
        before, after = _pairs(rows.slice(first, end - first), classes)
        row = np.repeat(np.arange(end - first) * 2 * CLASSES, np.diff(sizes[first:end + 1]))
        cells = np.concatenate([row + before, row + CLASSES + after])
        yield first, end, np.bincount(cells, minlength=(end - first) * 2 * CLASSES).reshape(-1, 2 * CLASSES).astype(np.float64)
        first = end


def _best(tables: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The class that suits each word's neighbours best; the end of a text has a class of its own."""
    log, size = np.log(follows + 0.1), np.log(np.maximum(follows.sum(axis=1), follows.sum(axis=0)) + 1)
    gain = tables @ np.concatenate([log, log.T]) - tables.sum(axis=1)[:, None] * size
    return 1 + gain[:, 1:].argmax(axis=1)


def _exchange(neighbours: DataFrame, contexts: Contexts, rounds: int) -> tuple[DataFrame, np.ndarray, Contexts]:
    """Moves words between classes. Returns (word, ending, n, class) of all words, how often classes follow each other, and the contexts' classes."""
    context = neighbours.sparkSession.sparkContext
    pairs, of_codes, follows = CLASSES * CLASSES, ENDINGS * CLASSES, None
    divided = np.flatnonzero(contexts.divided)
    for k in range(rounds + 2):
        shared = context.broadcast((contexts, follows))

        def step(batches: Iterator[pa.RecordBatch], k: int = k, shared=shared) -> Iterator[pa.RecordBatch]:
            """Rows of words with their classes, and of (cell, total): class pairs, classes of codes and tables of divided words."""
            now, follows = shared.value
            after, by_code = np.zeros((CLASSES, CLASSES)), np.zeros(of_codes, np.int64)
            apart_tables = np.zeros((len(divided), 2 * CLASSES))
            for batch in batches:
                words = batch.column(0).to_numpy().view(np.uint64)
                endings, n = batch.column(1).to_numpy(), batch.column(2).to_numpy()
                places, known = _lookup(now.words, words)
                apart = known & now.divided[places]
                codes = np.where(known, places, _ending_codes(endings))
                classes = now.classes[codes]
                # Half of the frequent words keep their class, and in the last round all of them. The others wait for every third round.
                turn = np.where(known, ((words >> np.uint64(7)) % np.uint64(2) == k % 2) & (k <= rounds), k % 3 == 2 or k >= rounds)
                free = turn & ~apart & (words != END) & (follows is not None)
                some = np.flatnonzero(free | apart)
                for first, end, tables in _tables(batch.take(pa.array(some)), now.classes):
                    own = some[first:end]
                    if follows is not None:
                        classes[own] = np.where(free[own], _best(tables, follows), classes[own])
                    after += tables[:, :CLASSES].T @ (classes[own][:, None] == np.arange(CLASSES))
                    np.add.at(apart_tables, np.searchsorted(divided, codes[own][apart[own]]), tables[apart[own]])
                others = np.flatnonzero(~(free | apart))
                before, _ = _pairs(batch.take(pa.array(others)), now.classes)
                after += np.bincount(before * CLASSES + np.repeat(classes[others], n[others]), minlength=pairs).reshape(CLASSES, CLASSES)
                np.add.at(by_code, codes * CLASSES + classes, n)
                if k > rounds:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(classes.astype(np.int32)), pa.nulls(len(words), pa.int64())],
                                                     names=["word", "ending", "n", "class", "cell"])
            totals = np.concatenate([after.ravel(), by_code, apart_tables.ravel()]).astype(np.int64)
            cells = np.flatnonzero(totals)
            none = pa.nulls(len(cells), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none.cast(pa.int32()), pa.array(totals[cells]), none.cast(pa.int32()), pa.array(cells)],
                                             names=["word", "ending", "n", "class", "cell"])

        found = neighbours.mapInArrow(step, "word long, ending int, n long, class int, cell long")
        if k > rounds:
            found = save(found, "classes")
        # Bounded by the numbers of codes and classes, however many words there are.
        rows = found.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        totals = np.bincount(rows["cell"].to_numpy(), rows["n"].to_numpy(), pairs + of_codes + len(divided) * 2 * CLASSES)
        follows = totals[:pairs].reshape(CLASSES, CLASSES)
        if 0 < k <= rounds:
            by_code = totals[pairs:pairs + of_codes].reshape(ENDINGS, CLASSES)
            classes = np.where(by_code.any(axis=1), by_code.argmax(axis=1), contexts.classes)
            if len(divided):
                tables = totals[pairs + of_codes:].reshape(-1, 2 * CLASSES)
                turn = ((contexts.words[divided] >> np.uint64(7)) % np.uint64(2) == k % 2) & (contexts.words[divided] != END)
                classes[divided[turn]] = _best(tables[turn], follows)
            contexts = replace(contexts, classes=classes)
    words = found.where("cell is null").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"), F.min("class").alias("class"))
    return words, follows, contexts


def fit_class_model(texts: DataFrame, rounds: int = ROUNDS, sent_share: int = SENT_SHARE) -> tuple[ClassModel, DataFrame]:
    """Learn from all rows of ``texts``, a table with one text column; null counts as empty.

    Returns the model and the table of the whole vocabulary (word, ending, n, class).
    ``sent_share`` sets how many words are sent to the tasks, not what is learnt.
    """
    counts = save(texts.mapInArrow(_word_counts, "word long, ending int, n long").groupBy("word")
                  .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words")
    whole = one_row(counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")))
    rows = counts.orderBy((F.col("word") == int(END)).desc(), F.col("n").desc(), "word").limit(CONTEXTS).toArrow()
    words = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    classes = 1 + np.arange(ENDINGS) % (CLASSES - 1)
    classes[:len(words)] = np.where(words[order] == END, 0, 1 + _ending_codes(rows["ending"].to_numpy()[order]) % (CLASSES - 1))
    contexts = Contexts(words[order], rows["n"].to_numpy()[order] > MOST_NEIGHBOURS, classes)
    neighbours = _neighbours(texts, contexts)
    found, follows, contexts = _exchange(neighbours, contexts, rounds)
    vocabulary = save(found, "vocabulary")
    discard(counts, neighbours)

    sizes = np.zeros(CLASSES)
    by_class = vocabulary.groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    sizes[by_class["class"].to_numpy()] = by_class["n"].to_numpy()
    prior = (sizes + 1) / (sizes.sum() + CLASSES)
    transitions = np.log10((follows + PRIOR * prior) / (follows.sum(axis=1, keepdims=True) + PRIOR))
    types = vocabulary.groupBy("ending", "class").agg(F.count("*").alias("n")).toArrow()  # bounded: endings by classes
    ending, of, n = (types[c].to_numpy() for c in ("ending", "class", "n"))
    unseen = np.log10(np.where(sizes > 0, DISCOUNT * np.maximum(np.bincount(of, n, CLASSES), 1) / np.maximum(sizes, 1), 1.0))
    by_ending = np.full(ENDINGS, max(1, int(np.bincount(of, n * (of > 0), CLASSES).argmax())), np.int32)
    order = np.lexsort((-of, n))
    by_ending[ending[order]] = of[order]  # the last one stays, which has the most words
    by_ending[0] = 0
    # At most ``sent_share`` words can make up 1 / sent_share of all tokens each; the end of a text is always sent.
    rows = vocabulary.where((F.col("n") * sent_share >= whole["n"]) | (F.col("word") == int(END))).toArrow()
    sent = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(sent)
    return ClassModel(transitions, sizes, unseen, by_ending, contexts, sent[order], rows["n"].to_numpy()[order],
                      rows["class"].to_numpy()[order], whole["n"], whole["v"]), vocabulary


def score_texts(texts: DataFrame, model: ClassModel, vocabulary: DataFrame) -> DataFrame:
    """(id, n_tokens, n_known, score, base_score) for rows of (id, text).

    ``score`` is the decimal logarithm of the text's probability, its end included;
    ``base_score`` that of a model of single words with one added to every count. Each
    class keeps a part of its probability for words not seen in training. Rows that
    repeat an id are scored as one text, and so are all rows without an id.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kind = dict(texts.dtypes)[texts.columns[0]]
    names = ["id", "n_tokens", "n_known", "score", "base_score", "word", "before", "plain"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        total, log_sizes = np.log10(m.tokens + m.vocabulary + 1.0), np.log10(np.maximum(m.sizes, 1))
        for batch in batches:
            for first, end, words, endings, at in _tokens(batch.column(1)):
                ids = batch.column(0).slice(first, end - first)
                codes = m.contexts.classes[m.contexts.codes(words, endings)]
                before = np.concatenate([codes[-1:], codes[:-1]])
                before[at[:-1]] = 0
                places, sent = _lookup(m.sent, words)
                n = np.where(sent, m.sent_counts[places], 0) if len(m.sent) else np.zeros(len(words))
                classes = np.where(sent, m.sent_classes[places], m.endings[endings]) if len(m.sent) else m.endings[endings]
                log = np.where(sent, np.log10(np.maximum(n - DISCOUNT, 0.1)) - log_sizes[classes], m.unseen[classes]) + m.transitions[before, classes]
                sums = [np.diff(at), *(np.add.reduceat(x, at[:-1]) for x in (sent.astype(np.int64), log * sent, np.log10(n + 1.0) - total))]
                none = [pa.nulls(len(ids), t) for t in (pa.int64(), pa.int32(), pa.float64())]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, sums), *none], names=names)
                # Words that weren't sent are looked up; until then, they count as unseen.
                some = ~sent
                of = pa.array(np.repeat(np.arange(len(ids)), np.diff(at))[some])
                empty = [pa.nulls(len(of), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([ids.take(of), *empty, pa.array(words[some].view(np.int64)), pa.array(before[some].astype(np.int32)), pa.array(log[some])],
                                                 names=names)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        log_sizes = np.log10(np.maximum(m.sizes, 1))
        for batch in batches:
            before, plain = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            n, classes = (batch.column(k).fill_null(0).to_numpy() for k in (3, 4))
            log = np.where(n > 0, np.log10(np.maximum(n - DISCOUNT, 0.1)) - log_sizes[classes] + m.transitions[before, classes], plain)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.zeros(len(n), np.int64)), pa.array((n > 0).astype(np.int64)), pa.array(log),
                                              pa.array(np.log10(n + 1.0))], names=names[:5])

    sums = f"id {kind}, n_tokens long, n_known long, score double, base_score double"
    parts = save(texts.mapInArrow(score, sums + ", word long, before int, plain double"), "scores")
    rare = parts.where("word is not null").select("id", "word", "before", "plain").join(vocabulary.select("word", "n", "class"), "word", "left")
    looked_up = rare.select("id", "before", "plain", "n", "class").mapInArrow(found, sums)
    return parts.where("word is null").select(*names[:5]).union(looked_up).groupBy("id").agg(*[F.sum(c).alias(c) for c in names[1:5]])


def held_out(key: Column) -> Column:
    """One id in seven, by a checksum of its digits, is kept from training."""
    return F.crc32(key.cast("string")) % 7 == 2


def document_scores(spark, data_dir: str) -> DataFrame:
    """Fit on the ``documents`` that aren't held out and score all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model, counts = fit_class_model(docs.where(~held_out(F.col("doc_id"))).select("text"))
    return score_texts(docs, model, counts).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
