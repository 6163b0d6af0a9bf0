"""Pack tokenised documents into fixed-length sequences that keep a mixture of sources.

Every source is a queue. Its token stream is cut into slots (a power-of-two share of a
sequence), and the slots of all queues are merged by deficit round-robin: with every slot
served, each queue earns credit in proportion to its share of the mixture, and the queue
that has waited longest for its next slot comes first. A queue's deficit is thus never
above one slot, and it carries over from sequence to sequence and from task to task,
because a slot's turn follows from its number in the queue alone: slot ``j`` of a queue
with share ``p`` is due at ``(j + 1/2) / p``.

Each task cuts its own documents, so token ids never move before they are packed. What
is left of the queues at the end of a task is joined into mixed slots; only one slot per
task can stay short.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.llm.common import map_batches, stored, texts_of
from vocalyst.operators.ordinal import with_ordinal

#: Byte-level BPE splits text at these places before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MIXED = "\0mixed"  # the queue of what the sources' own slots leave over


def byte_bpe(folder: str, end_id: int = 1, name: str = "byte_bpe_50k") -> Callable[[], Callable[[str], np.ndarray]]:
    """A factory of encoders: text to token ids, followed by ``end_id``.

    ``folder`` holds the vocabulary as ranks (``<name>.tiktoken``); the text ``<|endoftext|>`` is a token of its own.
    A text with hundreds of thousands of white-space characters in a row is too much for the splitter of the fast
    encoder. The slower one, which reads ``<name>.json``, gives the same ids and takes over.
    """

    def open_encoder() -> Callable[[str], np.ndarray]:
        import tiktoken

        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        coder = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks,
                                  special_tokens={"<|endoftext|>": len(ranks)})

        @cache
        def patient() -> Callable[[str], list[int]]:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

        def encode(text: str) -> np.ndarray:
            try:
                ids = coder.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                ids = patient()(text)
            return np.append(ids, end_id).astype("<u4")

        return encode

    return open_encoder


def _slots(open_encoder: Callable, slot: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the documents of one task into slots of ``slot`` tokens per source."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = open_encoder(), TaskContext.get().partitionId()
        open_slots: dict = {}  # source: (number of its slot here, tokens in it, pieces waiting)
        names = ["id", "start", "ids", "doc_tokens", "source", "task", "slot", "at", "slot_tokens"]
        types = [None, pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]

        def batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t or id_type) for c, t in zip(columns, types, strict=True)], names)

        def add(rows: list, source: str, piece: tuple, tokens: np.ndarray, start: int) -> None:
            number, used, waiting = open_slots.get(source, (0, 0, []))
            taken = 0
            while taken < len(tokens):
                part = tokens[taken:taken + slot - used]
                waiting.append((piece[0], start + taken, part.tobytes(), piece[1], source, task, number, used))
                taken, used = taken + len(part), used + len(part)
                if used == slot:
                    rows.extend((*x, slot) for x in waiting)
                    number, used, waiting = number + 1, 0, []
            open_slots[source] = (number, used, waiting)

        id_type = pa.int64()
        for b in batches:
            id_type, rows = b.schema.field("id").type, []
            for key, text, source in zip(*(b.column(c).to_pylist() for c in ("id", "text", "source")), strict=True):
                tokens = encode(text)
                add(rows, source, (key, len(tokens)), tokens, 0)
                if len(rows) > 20_000:
                    yield batch(rows, id_type)
                    rows = []
            if rows:
                yield batch(rows, id_type)
        rows, rest = [], [x for s in sorted(open_slots) for x in open_slots[s][2]]
        for key, start, data, doc_tokens, *_ in rest:
            add(rows, MIXED, (key, doc_tokens), np.frombuffer(data, "<u4"), start)
        _, used, waiting = open_slots.get(MIXED, (0, 0, []))
        rows.extend((*x, used) for x in waiting)
        if rows:
            yield batch(rows, id_type)

    return cut


def pack(docs: DataFrame, open_encoder: Callable, keep: dict[str, Column] | None = None, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source", targets: dict[str, float] | None = None,
         length: int = 2048, slots_per_sequence: int = 8) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``keep``.

    ``keep`` says what to return of a piece's ``ids`` (little-endian unsigned 32-bit), by default the ids themselves.
    ``targets`` gives the sources' shares in the mixture; without it each has its share of all tokens,
    so that all queues end together; sources it does not name are served after the others.
    A null text is empty and still has its end token; a null source is a source named "".
    Repeated rows are packed once each.
    """
    slot = length // slots_per_sequence
    keep = keep or {"ids": F.col("ids")}
    rows = texts_of(docs, id_col, text_col, source=F.coalesce(F.col(source_col).cast("string"), F.lit("")))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, start long, ids binary, doc_tokens long, source string, task int, slot long, at int, "
              "slot_tokens int")
    cut = map_batches(rows, _slots(open_encoder, slot), schema)
    pieces = stored(cut.select(
        "id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "doc_tokens", "source", "task", "slot",
        "at", "slot_tokens", *[c.alias(f"keep_{n}") for n, c in keep.items()]), "token-slots")

    slots = pieces.where("at = 0").select("source", "task", "slot", "slot_tokens")
    full = F.col("slot_tokens") == slot
    # Per task and source how many slots it cut: numbers the slots of a queue across tasks.
    cuts = slots.where(full).groupBy("source", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("task")
    carried = cuts.select(
        "source", "task", (F.sum("n").over(before) - F.col("n")).alias("earlier"),
        F.sum("n").over(Window.partitionBy("source")).alias("queue"))
    share = F.col("queue").cast("double")
    if targets:
        share = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("source")]
    due = F.coalesce((F.col("earlier") + F.col("slot") + 0.5) / share, F.lit(float("inf")))
    turns = slots.join(carried, ["source", "task"], "left").select(
        "source", "task", "slot", "slot_tokens", F.when(full, due).alias("due"), (~full).alias("short"))
    # Short slots, at most one per task, come last, so that no full slot is cut by a sequence's end.
    served = with_ordinal(turns, ["short", "due", "source", "task", "slot"], "turn")
    in_sequence = Window.partitionBy("sequence_id").orderBy("turn")
    served = served.withColumn("sequence_id", F.floor(F.col("turn") / slots_per_sequence)).withColumn(
        "slot_offset", F.sum("slot_tokens").over(in_sequence) - F.col("slot_tokens")).drop("slot_tokens")
    return pieces.join(served, ["source", "task", "slot"]).select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens", "sequence_id",
        (F.col("slot_offset") + F.col("at")).cast("long").alias("offset"),
        *[F.col(f"keep_{n}").alias(n) for n in keep])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    encoder = byte_bpe(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    packed = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), encoder,
                  keep={"ids_crc32": F.crc32(F.col("ids"))})
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed pieces with their token ids, ready for a training loader."""
    return pack(docs, byte_bpe(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
