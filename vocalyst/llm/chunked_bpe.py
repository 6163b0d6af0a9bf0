"""BPE encoding that reuses the tokens of text shared between documents.

A rolling hash over the characters cuts each text into chunks, so the same passage gives
the same chunks wherever it stands. A chunk is encoded once and its tokens are reused. The
cut may fall inside a word, where the tokens of two chunks differ from those of the whole
text. Each join is therefore encoded again over a few words on both sides, and further out
until the new tokens agree exactly with the chunks' own at both ends.

Documents with a line in common are sent to the same task first. A worker process keeps the
tokenizer and the chunks it has seen from task to task, up to a fixed amount of text;
forgetting them costs time, never a token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.llm.common import map_batches, texts_of

WINDOW = 16  # characters the rolling hash sees
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunk_cuts(text: str, bits: int = 11) -> list[int]:
    """Chunk borders of ``text``, about 2**``bits`` characters apart, decided by the 16 characters before each."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) <= WINDOW:
        return [0, len(text)]
    mixed = (codes + np.uint64(1)) * FACTOR
    mixed ^= mixed >> np.uint64(29)
    rolled = np.zeros(len(codes) - WINDOW, np.uint64)
    for k in range(WINDOW):  # a sum of rotated values: each border depends on its own window only
        part = mixed[k:k + len(rolled)]
        rolled += (part << np.uint64(k)) | (part >> np.uint64(64 - k)) if k else part
    found = np.flatnonzero((rolled * FACTOR) >> np.uint64(64 - bits) == 0) + WINDOW
    return [0, *found.tolist(), len(text)]


#: White space every tokenizer agrees on, and characters that str.split() would also cut at.
BLANK = re.compile(r"[ \t-\r]+")
ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def reach(text: str, at: int, words: int) -> tuple[int, int]:
    """The span that holds ``words`` whole words on each side of ``at`` (to the text's ends where it has fewer)."""
    size = 24 * words
    before = [m.end() for m in BLANK.finditer(text, max(0, at - size), at)]
    after = [m.start() for m in BLANK.finditer(text, at, at + size)]
    left = before[-words - 1] if len(before) > words else 0
    right = after[words] if len(after) > words else len(text)
    return left, right


class ChunkEncoder:
    """Exact ``tokenizer.encode(text).ids`` of whole texts, with chunks and words remembered.

    For tokenizers that drop white space and never join words across it.
    """

    def __init__(self, tokenizer, separator: str = "<|endoftext|>", memory: int = 128_000_000):
        self.tokenizer, self.separator, self.memory = tokenizer, separator, memory
        self.separator_id = tokenizer.token_to_id(separator)
        self.chunks: dict[str, np.ndarray] = {}
        self.words: dict[str, bytes] = {}
        self.held = self.encoded = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def direct(self, text: str) -> np.ndarray:
        """Tokens of ``text``; new words go to the tokenizer in one call, set apart by the separator token."""
        words = [w for w in BLANK.split(text) if w] if ODD_SPACE.search(text) else text.split()
        new = [w for w in dict.fromkeys(words) if w not in self.words]
        for w in [w for w in new if "<|" in w]:
            self.words[w] = self._ids(w).tobytes()
        if new := [w for w in new if "<|" not in w]:
            ids = self._ids(self.separator.join(new))
            ends = np.flatnonzero(ids == self.separator_id).tolist()
            for w, a, b in zip(new, [-1, *ends], [*ends, len(ids)], strict=True):
                self.words[w] = ids[a + 1:b].tobytes()
            self.held += 250 * len(new)
        return np.frombuffer(b"".join([self.words[w] for w in words]), "<u4")

    def chunk(self, text: str) -> np.ndarray:
        ids = self.chunks.get(text)
        if ids is None:
            ids = self.chunks[text] = self.direct(text)
            self.held += 2 * len(text) + ids.nbytes + 200
            self.encoded += 1
        return ids

    def encode(self, text: str) -> np.ndarray:
        if self.held > self.memory:
            self.chunks, self.words, self.held = {}, {}, 0
        words = 2
        while True:
            ids = self._joined(text, words)
            if ids is not None:
                return ids
            words *= 2

    def _joined(self, text: str, words: int) -> np.ndarray | None:
        """Chunk tokens with every join encoded again over ``words`` words a side; None if an end disagrees."""
        borders, last = [], 0
        for at in chunk_cuts(text)[1:-1]:
            a, c = reach(text, at, words)
            if a > last and c < len(text):  # else the join would reach into the one before: no cut here
                borders.append((a, at, c))
                last = c
        parts, start, skip = [], 0, 0
        for a, at, c in borders:
            left, tail, head = self.chunk(text[start:at]), self.direct(text[a:at]), self.direct(text[at:c])
            middle, right = self.direct(text[a:c]), self.chunk(text[at:self._next(borders, at, len(text))])
            first, last_word = self.direct(BLANK.split(text[a:at], maxsplit=1)[0]), self.direct(text[at:c].rsplit(None, 1)[-1])
            agree = (
                np.array_equal(left[len(left) - len(tail):], tail) and np.array_equal(right[:len(head)], head)
                and np.array_equal(middle[:len(first)], tail[:len(first)])
                and np.array_equal(middle[len(middle) - len(last_word):], head[len(head) - len(last_word):])
            )
            if not agree:
                return None
            parts += [left[skip:len(left) - len(tail)], middle]
            start, skip = at, len(head)
        return np.concatenate([*parts, self.chunk(text[start:])[skip:]])

    @staticmethod
    def _next(borders: list[tuple[int, int, int]], at: int, end: int) -> int:
        return next((b[1] for b in borders if b[1] > at), end)


@lru_cache(maxsize=1)
def process_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this worker process; loading a tokenizer takes longer than many a small task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkEncoder(tokenizer)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``ids`` (array of int) and ``decoded``, the text the ids decode to.

    A null or empty text has no ids and decodes to an empty text. Repeated rows give repeated results.
    """
    rows = texts_of(docs, id_col, text_col)
    # Rows that share their smallest line hash meet in one task; large groups are split again.
    route = F.array_min(F.transform(F.split("text", "\n"), lambda x: F.xxhash64(x)))
    routed = rows.withColumn("route", route).hint("rebalance", "route").drop("route")
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = process_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [coder.encode(t) for t in part.column("text").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array([coder.tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in ids], pa.string()),
                ], ["id", "ids", "decoded"])

    return map_batches(routed, encode, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
