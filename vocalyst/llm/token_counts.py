"""Token counts under a unigram vocabulary, with the work shared between words of one prefix.

The count of a word is the number of pieces in its best segmentation (the largest sum of
piece scores). The forward pass that finds it needs, at every character, only the best
scores before it, so two words with a common beginning share all of them. The distinct
words of a batch are put into a trie; each node's forward score is computed once, and a
word's count is stored at the node where it ends. The trie is walked in order, so only
the path to the current word is held.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vocalyst.llm.common import map_batches, texts_of

MARK = "▁"  # pieces write the space before a word as this character
UNKNOWN = -1e4


@lru_cache(maxsize=1)
def piece_scores(model_file: str) -> dict[str, float]:
    """Scores of a sentencepiece vocabulary's text pieces, as log-probabilities would order them; read once a process."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): -10.0 + model.get_score(i) / model.get_piece_size()
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def word_counts(words: list[str], scores: dict[str, float], longest: int) -> dict[str, int]:
    """Pieces in the best segmentation of each word; a character outside the vocabulary is one piece a byte."""
    terminal: dict[str, int] = {}
    path: list[tuple[float, int]] = [(0.0, 0)]  # best score and its piece count after each character
    last = ""
    for word in sorted(words):
        shared = len(commonprefix((last, word)))
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            best = (path[end - 1][0] + UNKNOWN * size, -path[end - 1][1] - size)
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    best = max(best, (path[start][0] + score, -path[start][1] - 1))
            path.append((best[0], -best[1]))
        terminal[word] = path[-1][1]
        last = word
    return terminal


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 memory: int = 1_000_000) -> DataFrame:
    """Per row: ``id_col``, ``n_words`` and ``n_tokens``. A null or empty text has none.

    A task remembers up to ``memory`` words; beyond that it starts anew, which changes no count.
    """
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(model_file)
        longest = max(map(len, scores))
        known: dict[str, int] = {}
        for batch in batches:
            texts = [Counter(t.split()) for t in batch.column("text").to_pylist()]
            if len(known) > memory:
                known = {}
            new = {MARK + w for words in texts for w in words if w not in known}
            known |= {w[1:]: n for w, n in word_counts(list(new), scores, longest).items()}
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.array([sum(words.values()) for words in texts], pa.int64()),
                pa.array([sum(known[w] * n for w, n in words.items()) for words in texts], pa.int64()),
            ], ["id", "n_words", "n_tokens"])

    return map_batches(rows, count, f"id {id_type}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document, for budgeting a training run."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), file)
