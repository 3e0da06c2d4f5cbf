"""Language-model scores from a weighted backoff automaton.

The model is a character n-gram model of the texts' tokens, each followed by a
space, and an end.  A state stands for the characters just read.  It has an arc
for every character that followed in training, with a smoothed probability, and
a failure arc to the state with one character less for those that did not.

Every state that training has seen is kept, however rare, so the automaton grows
with the corpus and lies in tables instead of in memory.  Documents are handled
in parts: each part sends every distinct n-gram once, and gets back the arcs that
the automaton has for it.  They make up the piece of the automaton that the part
needs.  Every text is then read once from left to right: the state is carried
from character to character, and the logarithms of all arcs on the way are added.

Beside it stands a plain base: each word's own frequency.  Counts of words are
exact and never gathered in one place either: each block of documents sends its
distinct words, and gets back their counts in the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from itertools import count as counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from flightlake.llm.common import fold, limit_batches, pieces, text_bytes, written

#: Characters that the model looks at together, the last of which it predicts.
ORDER = 6
#: Taken from counts of 1, 2 and more, and given to the failure arc.
DISCOUNTS = (0.6, 1.0, 1.4)
#: A-Z to a-z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = 10  # white space is never part of a token, so a line feed is free to end a text
#: Text whose n-grams are looked up together.
PART_BYTES = 32 << 20
#: An arc's code is what its state has read and the arc's own character, with their number from this bit on.
SIZE_BIT = 48
#: Set in the code of a failure arc, which holds only what its state has read.
FAILS = 1 << 52
#: Characters of a text that are read in one go.
STRETCH = 1 << 13
ARCS = "array<struct<code: bigint, log: double>>"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written and read back; the files of its shuffles are removed as soon as it is written."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return written(df, label)
    finally:
        conf.set(name, before)


def tokens(data: np.ndarray, at: np.ndarray) -> list[list[bytes]]:
    """Lower-cased words of texts that lie end to end."""
    whole = data.tobytes().translate(LOWER)
    return [whole[a:b].split() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def streams(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """What the model reads, text after text, and the offsets of the texts; each begins with ORDER - 1 ends as its past."""
    past = bytes([END]) * (ORDER - 1)
    held = [past + b" ".join([*w, b"\n"]) for w in words]
    return np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def gram_codes(stream: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Every character with the ORDER - 1 before it, as one number; the last character is its lowest byte."""
    codes = stream[ORDER - 1 :].astype(np.uint64)
    for back in range(1, ORDER):
        codes |= stream[ORDER - 1 - back : len(stream) - back].astype(np.uint64) << np.uint64(8 * back)
    own = np.ones(len(stream), bool)
    own[(at[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
    return codes[own[ORDER - 1 :]]


def gram_uses(stream: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of texts in order, where the uses of each begin, and the text of every use."""
    owner = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at) - (ORDER - 1))
    uses = np.sort(gram_codes(stream, at) << np.uint64(16) | owner)
    grams = (uses >> np.uint64(16)).astype(np.int64)
    starts = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[starts], starts, (uses & np.uint64(65535)).astype(np.int64)


def merged_counts(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of several lists, with their summed counts."""
    grams, counts = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(grams, kind="stable")
    starts = np.flatnonzero(np.diff(grams[order], prepend=-1))
    return grams[order][starts], np.add.reduceat(counts[order], starts)


def path_logs(grams: DataFrame) -> DataFrame:
    """The automaton's path for the last character of each ``gram`` after the others, from counts ``n`` of training.

    ``log`` is the log10 probability of the path.  Where training has not seen
    the n-gram (a count of 0), ``arcs`` lists the path: the failure arcs taken, and
    the arc of the first state that knows the character, if any does.  Otherwise
    it is null, since the path is the n-gram's own arc.

    At full size an arc weighs as often as it was seen.  Below, it weighs as
    many characters as were seen before it (Kneser-Ney), since shorter states
    are asked only about what the longer ones have not seen.
    """
    ending = lambda size: F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1).cast("long"))
    levels = [written_once(grams.groupBy("gram").agg(F.sum("n").alias("weight")), "arcs")]
    for size in range(ORDER - 1, 0, -1):
        levels.append(written_once(levels[-1].groupBy(ending(size).alias("gram")).agg(F.count_if(F.col("weight") > 0).alias("weight")), "arcs"))
    state = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 arcs
    weight, less = F.col("weight"), F.col("less")
    taken = F.when(weight > 2, DISCOUNTS[2]).when(weight == 2, DISCOUNTS[1]).when(weight == 1, DISCOUNTS[0]).otherwise(0.0)
    chances = None
    for size, arcs in enumerate(reversed(levels), 1):
        arcs = arcs.withColumn("less", taken).select("gram", "weight", ending(size - 1).alias("shorter"), (weight - less).alias("own"), F.sum(less).over(state).alias("failing"), F.sum(weight).over(state).alias("held"))
        if chances is None:
            arcs = arcs.withColumn("back", F.lit(1 / 256)).withColumn("rest", F.array().cast(ARCS))
        else:
            back = chances.select(F.col("gram").alias("shorter"), F.col("chance").alias("back"), own_arc(size - 1).alias("rest"))
            arcs = arcs.join(back, "shorter")
        failure = F.struct((F.shiftright("gram", 8) + F.lit(FAILS | size - 1 << SIZE_BIT)).alias("code"), F.log10(F.col("failing") / F.col("held")).alias("log"))
        chances = arcs.select(
            "gram",
            F.when(F.col("held") > 0, (F.col("own") + F.col("failing") * F.col("back")) / F.col("held")).otherwise(F.col("back")).alias("chance"),
            F.when(weight > 0, None).when(F.col("held") > 0, F.concat(F.array(failure), "rest")).otherwise(F.col("rest")).alias("arcs"),
        )
    return chances.select("gram", F.log10("chance").alias("log"), "arcs")


def own_arc(size: int) -> Column:
    """``arcs`` of an n-gram of ``size`` characters, or where it is null, the n-gram's own arc with its ``chance``."""
    return F.coalesce("arcs", F.array(F.struct((F.col("gram") + F.lit(size << SIZE_BIT)).alias("code"), F.log10("chance").alias("log"))))


@dataclass
class Automaton:
    """The states that some arcs connect, as tables; a state is its place in ``read``.

    ``read`` holds what each state has read.  Arc ``i`` has the key ``arcs[i]`` (its
    state and character), a log10 weight ``logs[i]`` and the next state ``to[i]``,
    which stands for the most characters just read that any state stands for.
    ``failing`` and ``fallback`` are weight and next state of each state's failure arc.
    """

    read: np.ndarray
    arcs: pd.Index
    logs: np.ndarray
    to: np.ndarray
    failing: np.ndarray
    fallback: np.ndarray

    def after(self, past: np.ndarray) -> np.ndarray:
        """The states in which texts are after ``past``, their last ORDER - 1 characters as one number."""
        found = np.zeros(len(past), np.int64)
        for size in range(1, ORDER):
            code = past & (1 << 8 * size) - 1 | size << SIZE_BIT
            at = np.minimum(np.searchsorted(self.read, code), len(self.read) - 1)
            found = np.where(self.read[at] == code, at, found)
        return found


def automaton(codes: np.ndarray, logs: np.ndarray) -> Automaton:
    """The automaton of some arcs.  Its last state has read nothing that helps and knows all characters."""
    codes, first = np.unique(codes, return_index=True)
    logs = logs[first]
    size, fails, read = codes >> SIZE_BIT & 15, codes >= FAILS, codes & (1 << SIZE_BIT) - 1
    ending = lambda size: read & (1 << 8 * size) - 1 | size << SIZE_BIT
    owners, owner = np.unique(np.where(fails, read | size << SIZE_BIT, read >> 8 | size - 1 << SIZE_BIT), return_inverse=True)
    if not len(owners) or owners[0]:
        owners, owner = np.append(0, owners), owner + 1  # the state that has read nothing
    target = np.searchsorted(owners, ending(np.where(fails, size - 1, np.minimum(size, ORDER - 1))))
    unknowing = len(owners)
    failing, fallback = np.zeros(unknowing + 1), np.full(unknowing + 1, unknowing)
    failing[owner[fails]] = logs[fails]
    fallback[owner[fails]] = np.where(size[fails] == 0, unknowing, target[fails])
    known = ~fails
    return Automaton(
        owners,
        pd.Index(np.append(owner[known] << 8 | read[known] & 255, unknowing << 8 | np.arange(256))),
        np.append(logs[known], np.full(256, np.log10(1 / 256))),
        np.append(target[known], np.zeros(256, np.int64)),
        failing,
        fallback,
    )


def walk(stream: np.ndarray, at: np.ndarray, states: Automaton) -> np.ndarray:
    """The log10 probability of each text, read from left to right with its state carried along.

    All texts take a step at a time.  A very long one is read in stretches, each from the
    state that the characters before it lead to.
    """
    begins, ends = at[:-1] + ORDER - 1, at[1:]
    stretches = -(-(ends - begins) // STRETCH)
    text = np.repeat(np.arange(len(begins)), stretches)
    begin = begins[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    length = np.minimum(ends[text] - begin, STRETCH)
    order = np.argsort(-length, kind="stable")
    text, begin, length = text[order], begin[order], length[order]
    past = np.zeros(len(begin), np.int64)
    for back in range(1, ORDER):
        past |= stream[begin - back].astype(np.int64) << 8 * (back - 1)
    state, total = states.after(past), np.zeros(len(begin))
    reading = np.searchsorted(-length, -np.arange(length.max(initial=0)))
    for step, count in enumerate(reading.tolist()):
        char, now, sums = stream[begin[:count] + step], state[:count], total[:count]
        arc = states.arcs.get_indexer(now << 8 | char)
        lost = np.flatnonzero(arc < 0)
        while len(lost):
            sums[lost] += states.failing[now[lost]]
            now[lost] = states.fallback[now[lost]]
            arc[lost] = states.arcs.get_indexer(now[lost] << 8 | char[lost])
            lost = lost[arc[lost] < 0]
        sums += states.logs[arc]
        now[:] = states.to[arc]
    return np.bincount(text, total, len(begins))


def _read(key: tuple, arcs: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """The score of each document of a part."""
    ends = [np.frombuffer(at, np.int64) for at in held["at"]]
    stream = b"".join(pa.decompress(x, int(at[-1]), "zstd", asbytes=True) for x, at in zip(held["stream"], ends))
    before = np.cumsum([0, *(at[-1] for at in ends)])
    at = np.concatenate([[0], *(at[1:] + start for at, start in zip(ends, before))])
    scores = walk(np.frombuffer(stream, np.uint8), at, automaton(arcs["code"].to_numpy(), arcs["log"].to_numpy()))
    sizes = [len(at) - 1 for at in ends]
    place = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
    return pd.DataFrame({"block": np.repeat(held["block"].to_numpy(), sizes), "place": place, "score": scores})


def blocks(rows: DataFrame) -> DataFrame:
    """Documents in blocks, with the distinct words of each block and the distinct n-grams of each part, some blocks in a row.

    Rows with a ``word`` (a hash) hold its count ``n`` among the block's training
    texts.  Rows with a ``place`` hold a document: its id and tokens.  One more row
    for each block has ``postings`` (documents) of all its words in the order of their
    hashes, how many ``times`` each document has the word, and ``uses``, how many
    postings each word has; another has what the model reads, ``stream``
    (compressed), and ``at``, the offsets of its texts.  Rows with a ``gram`` hold its
    count ``n`` among the part's training texts.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = part = TaskContext.get().partitionId() << 32
        grams, size_read = [], 0

        def filled(**held: pa.Array) -> pa.RecordBatch:
            length = len(next(iter(held.values())))
            held |= {"block": pa.array(np.full(length, block)), "part": pa.array(np.full(length, part))}
            return pa.RecordBatch.from_arrays([held.get(f.name, pa.nulls(length, f.type)) for f in layout], schema=layout)

        def gram_rows() -> Iterator[pa.RecordBatch]:
            codes, counts = merged_counts(grams)
            for a in range(0, len(codes), 100_000):
                yield filled(gram=pa.array(codes[a : a + 100_000]), n=pa.array(counts[a : a + 100_000]))

        for batch in batches:
            for piece in pieces(batch, most=6 << 20):
                words = tokens(*text_bytes(piece.column("text")))
                stream, at = streams(words)
                count = len(words)
                size = np.array([len(w) + 1 for w in words], np.int64)
                number: dict[bytes, int] = defaultdict(counter().__next__)
                ids = np.fromiter(map(number.__getitem__, chain.from_iterable((*w, b"") for w in words)), np.int64, int(size.sum()))
                hashes, rank = np.unique(np.array([xxhash.xxh64_intdigest(x) for x in number], np.uint64).view(np.int64), return_inverse=True)
                pairs, times = np.unique(rank[ids] << 16 | np.repeat(np.arange(count), size), return_counts=True)
                starts = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
                learns = ~np.asarray(piece.column("held_out").to_numpy(zero_copy_only=False), bool)
                trained = np.add.reduceat(times * learns[pairs & 65535], starts)
                uses = np.diff(np.append(starts, len(pairs))).astype("<u4")
                codes, first, docs = gram_uses(stream, at)
                grams.append((codes, np.add.reduceat(learns[docs].astype(np.int64), first)))
                yield filled(word=pa.array(hashes), n=pa.array(trained))
                yield filled(n=pa.array(size), place=pa.array(np.arange(count, dtype=np.int32)), held_out=piece.column("held_out"), id=piece.column("id"))
                yield filled(postings=pa.array([(pairs & 65535).astype("<u2").tobytes()], pa.binary()), times=pa.array([times.astype("<u4").tobytes()], pa.binary()), uses=pa.array([uses.tobytes()], pa.binary()))
                yield filled(stream=pa.array([pa.compress(stream.tobytes(), "zstd", asbytes=True)], pa.binary()), at=pa.array([at.astype(np.int64).tobytes()], pa.binary()))
                size_read += len(stream)
                if size_read >= PART_BYTES:
                    yield from gram_rows()
                    grams, size_read, part = [], 0, block + 1
                block += 1
        if grams:
            yield from gram_rows()

    layout = pa.schema([("block", pa.int64()), ("word", pa.int64()), ("n", pa.int64()), ("postings", pa.binary()), ("times", pa.binary()), ("uses", pa.binary()), ("place", pa.int32()), ("part", pa.int64()), ("gram", pa.int64()), ("stream", pa.binary()), ("at", pa.binary()), ("held_out", pa.bool_()), ("id", to_arrow_type(rows.schema["id"].dataType))])
    return rows.mapInArrow(run, f"block long, word long, n long, postings binary, times binary, uses binary, place int, part long, gram long, stream binary, at binary, held_out boolean, id {kind}")


def _gather(key: tuple, words: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """Known tokens and the summed log10(count + 0.5) of each document of a block; place -1 has the words first seen here."""
    words = words.sort_values("word")
    doc, times = np.frombuffer(held["postings"].iloc[0], "<u2"), np.frombuffer(held["times"].iloc[0], "<u4")
    corpus = np.repeat(words["corpus"].to_numpy(), np.frombuffer(held["uses"].iloc[0], "<u4"))
    size = int(doc.max()) + 1
    known = np.bincount(doc, times * (corpus > 0), size).astype(np.int64)
    logs = np.bincount(doc, times * np.log10(corpus + 0.5), size)
    new = int((words["is_first"] & (words["corpus"] > 0)).sum())
    return pd.DataFrame({"block": key[0], "place": np.arange(-1, size, dtype=np.int32), "known": [new, *known], "logs": [0.0, *logs]})


def score_texts(docs: DataFrame, folds: int = 5, held_out: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the model's ``score``, the log10 probability of its text, and the word base.

    Both learn from all texts outside the held-out fold.  A text is its words
    and one end.  ``n_tokens`` counts them, ``n_known`` those seen in training,
    ``train_tokens`` all of training; ``base_score`` sums the words' own log10
    frequencies, with 0.5 added to every count.  Null texts count as empty.
    Repeated rows stay and count each time.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), (fold(id_column, folds) == held_out).alias("held_out"))
    found = written(blocks(rows), "blocks")
    grams = found.where("gram is not null").select("part", "gram", "n")
    paths = path_logs(grams).withColumn("arcs", F.coalesce("arcs", F.array(F.struct((F.col("gram") + F.lit(ORDER << SIZE_BIT)).alias("code"), "log"))))
    arcs = grams.select("part", "gram").join(paths, "gram").select("part", F.inline("arcs"))
    streamed = found.where("stream is not null").select(F.col("part").alias("of_part"), "block", "stream", "at")
    scores = arcs.groupBy("part").cogroup(streamed.groupBy("of_part")).applyInPandas(_read, "block long, place int, score double")
    of_word = Window.partitionBy("word")
    words = found.where("word is not null").select("block", "word", F.sum("n").over(of_word).alias("corpus"), (F.min("block").over(of_word) == F.col("block")).alias("is_first"))
    postings = found.where("postings is not null").select("block", "postings", "times", "uses")
    sums = written_once(words.groupBy("block").cogroup(postings.groupBy("block")).applyInPandas(_gather, "block long, place int, known long, logs double"), "word-sums")
    texts = found.where("place is not null").select("block", "place", "n", "held_out", "id")
    train = texts.where(~F.col("held_out")).agg(F.sum("n")).first()[0] or 0
    distinct = sums.where("place = -1").agg(F.sum("known")).first()[0] or 0
    below = float(np.log10(train + 0.5 * (distinct + 1)))
    scored = texts.join(sums, ["block", "place"]).join(scores, ["block", "place"])
    return scored.select(F.col("id").alias(id_column), "held_out", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(train).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n") * below).alias("base_score"), "score")
