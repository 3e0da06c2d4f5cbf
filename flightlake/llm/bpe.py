"""Byte-level BPE encoding and decoding with a public vocabulary.

The encoder takes the longest vocabulary entry at each position and checks it
against the entry before it: two neighbours may stand together only if no merge
of the training order would have joined across their border.  Where the check
fails it tries the next shorter entry, and steps back one entry when none is
left.  Positions found to be dead ends are not tried again, so the work is
linear in the text, and the result is the one that merging by rank gives.

Decoding looks up each id in a table of offsets into one byte string.
"""

from __future__ import annotations

import functools
import json
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import with_results

#: Split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LONE_SPACE = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
#: A space beside other white space, or at the start or end.
UNEVEN_SPACE = re.compile(r" \s|\s |^ | \Z")
#: Encoded words that a worker keeps before it starts afresh.
KEPT_WORDS = 250_000
#: Longer parts, such as texts written without spaces, are encoded anew each time.
KEPT_LENGTH = 100


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes texts with a tokenizer file's vocabulary and merges."""

    def __init__(self, tokenizer_json: str) -> None:
        held = json.loads(tokenizer_json)
        to_byte = byte_of_character()
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        vocabulary = held["model"]["vocab"]
        spelled = {text: bytes(to_byte[c] for c in text) for text in vocabulary if text not in self.special}
        self.id_of = {spelled[text]: i for text, i in vocabulary.items() if text in spelled}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.order: dict[int, int] = {}
        for rank, pair in enumerate(held["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair_ids = (vocabulary[left], vocabulary[right])
            self.rank[pair_ids] = rank
            whole = vocabulary[left + right]
            if whole not in self.parts:
                self.parts[whole], self.order[whole] = pair_ids, rank
        self.words = ahocorasick.Automaton()
        for text, i in self.id_of.items():
            if len(text) > 1:
                self.words.add_word(text.decode("latin-1"), (len(text) - 1, i))
        #: Entries of one byte, which are looked up without the automaton.
        self.single = [self.id_of.get(bytes([b])) for b in range(256)]
        self.words.make_automaton()
        #: The longest entry that begins each entry and is shorter than it.
        self.shorter = {i: next((self.id_of[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.id_of), None) for text, i in self.id_of.items()}
        self.sizes = {i: len(text) for text, i in self.id_of.items()}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        by_id = {i: text for text, i in self.id_of.items()} | {i: text.encode() for text, i in self.special.items()}
        entries = [by_id.get(i, b"") for i in range(size)]
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.spelling = np.frombuffer(b"".join(entries), np.uint8)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.compatible: dict[int, bool] = {}
        self.cache: dict[str, bytes] = {}

    def may_stand(self, left: int, right: int) -> bool:
        """Whether merging by rank can leave ``left`` and ``right`` side by side.

        The border between them is followed down: the later-made side is taken
        apart first, and a merge across the border that comes before the merge
        which closed that side would have happened.
        """
        key = left << 32 | right
        fits = self.compatible.get(key)
        if fits is None:
            a, b, closed, fits = left, right, float("inf"), True
            while True:
                joined = self.rank.get((a, b), float("inf"))
                if joined < closed:
                    fits = False
                    break
                made_a, made_b = self.order.get(a, -1), self.order.get(b, -1)
                if made_a < 0 and made_b < 0:
                    break
                if made_a > made_b:
                    closed, a = made_a, self.parts[a][1]
                else:
                    # A merge to the right of the border runs after an equal one across it.
                    closed, b = made_b + 0.5, self.parts[b][0]
            if len(self.compatible) > 2_000_000:
                self.compatible.clear()
            self.compatible[key] = fits
        return fits

    def encode_bytes(self, word: bytes) -> list[int]:
        """Ids of one word."""
        if (whole := self.id_of.get(word)) is not None:
            return [whole]
        longest = [self.single[b] for b in word]
        for end, (back, i) in self.words.iter(word.decode("latin-1")):
            longest[end - back] = i  # a longer entry ends later
        taken: list[int] = []
        dead: set[int] = set()
        lengths, shorter, may_stand, known = self.sizes, self.shorter, self.may_stand, self.compatible.get
        at, i, size = 0, longest[0], len(word)
        while at < size:
            while i is not None:
                if not (dead and at + lengths[i] in dead):
                    if not taken:
                        break
                    fits = known(taken[-1] << 32 | i)
                    if may_stand(taken[-1], i) if fits is None else fits:
                        break
                i = shorter[i]
            if i is None:  # nothing fits here: take back the entry before and try a shorter one in its place
                dead.add(at)
                i = taken.pop()
                at -= lengths[i]
                i = shorter[i]
            else:
                taken.append(i)
                at += lengths[i]
                i = longest[at] if at < size else None
        return taken

    def packed(self, part: str) -> bytes:
        """Ids of a part of a text that no word crosses, as little-endian 32-bit integers."""
        words = (part,) if part[1:].isalpha() and part[0] == " " else WORDS.findall(part)
        ids = [i for word in words for i in self.encode_bytes(word.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def spaced(self, part: str) -> bytes:
        """Ids of a space and ``part``, kept for the next time."""
        ids = self.packed(" " + part)
        if len(part) <= KEPT_LENGTH:
            if len(self.cache) >= KEPT_WORDS:
                self.cache.clear()
            self.cache[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; special entries are found first, as whole strings."""
        known, spaced = self.cache.get, self.spaced
        out: list[bytes] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                # A word starts at every space between two characters that are not white space.
                first, *rest = LONE_SPACE.split(part) if UNEVEN_SPACE.search(part) else part.split(" ")
                out.append(self.packed(first))
                out += [known(p) or spaced(p) for p in rest]
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` spell."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends) or not ends[-1]:
            return b""
        shift = np.repeat(self.offsets[ids] - (ends - lengths), lengths)
        return self.spelling[shift + np.arange(ends[-1])].tobytes()


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """The codec of a tokenizer file's content, made once in each worker."""
    return BytePairCodec(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``token_ids`` (little-endian 32-bit), ``n_tokens`` and ``decoded`` text.

    ``tokenizer_file`` is read once where the job is started.  A null text is
    treated as empty: no ids and an empty decoded text.  Repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts: pa.Array) -> list[pa.Array]:
        bpe = codec(model.value)
        ids = [bpe.encode(t or "") for t in texts.to_pylist()]
        decoded = [bpe.decode(np.frombuffer(i, "<u4")).decode("utf-8", "replace") for i in ids]
        return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(decoded, pa.string())]

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = with_results(rows, "text", "token_ids binary, n_tokens long, decoded string", work, 4 << 20, drop_text=True)
    return found.withColumnRenamed("id", id_column)
