"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel pieces.

A text is split into pre-tokens by a pattern, and each pre-token is encoded by
itself.  A long text is therefore safe to cut between two pre-tokens, but only
there.  To find such cuts in parallel, the text is dealt out in chunks that
overlap.  Each chunk is pre-tokenised from its own first character, which may
be the middle of a pre-token.  The first border that two neighboring chunks
both see in their overlap is a true one: from a common border on, the pattern
gives both the same pre-tokens.  The text is cut at these borders, and the
pieces are encoded in parallel.  Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Pre-tokens: contractions, words, numbers and signs with one leading space, and runs of white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pattern that takes a whole text as one pre-token.
ANYTHING = r"(?s).+"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
SAFE_CHARS = 2 * CHUNK_CHARS


def read_ranks(path: str) -> bytes:
    """The rank file (a line per token: its bytes in base64, then its id), a few hundred kB."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def _codec(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _splitter(pattern: str):
    import regex

    return regex.compile(pattern)


def _borders(pattern: str, text: str) -> list[int]:
    """Where pre-tokens of ``text`` end and the text can be cut.

    Two kinds of ends are left out.  The last pre-token may go on beyond the
    text, so its end proves nothing.  And how white space is split depends on
    what follows, so a piece must not end in it.
    """
    return [m.end() for m in _splitter(pattern).finditer(text)
            if m.end() < len(text) and not text[m.end() - 1].isspace()]


def _seams(overlap: int, pattern: str):
    """Per chunk ``(row, start, stop, text)``: the borders near its start, and those behind its stop."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, stop, text in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                ends = [start + e for e in _borders(pattern, text)]
                heads.append([e for e in ends if e < start + overlap])
                tails.append([e for e in ends if e > stop])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(heads, kind), pa.array(tails, kind)],
                                             ["row", "start", "stop", "head", "tail"])
    return run


def _cut(texts: DataFrame, chunk: int, overlap: int, pattern: str) -> DataFrame:
    """Pieces ``(row, begin, end)`` of long texts, cut at the first border that each chunk shares with the next.

    Where two chunks share no border, as in a long run of white space, they
    are joined to one and looked at again, so the text behind is still cut.
    """
    n_chunks = F.ceil((F.length("text") - overlap) / chunk).cast("int")
    spans = (texts.select("row", F.length("text").alias("n"), F.posexplode(F.sequence(F.lit(1), n_chunks)).alias("k", "next"))
             .select("row", (F.col("k") * chunk).alias("start"),
                     F.when(F.lead("k").over(Window.partitionBy("row").orderBy("k")).isNull(), F.col("n"))
                     .otherwise(F.col("next") * chunk).alias("stop")))
    in_text = Window.partitionBy("row").orderBy("start")
    pieces = []
    while True:
        text = F.substring("text", F.col("start") + 1, F.col("stop") - F.col("start") + overlap)
        seen = (texts.join(spans, "row").select("row", "start", "stop", text.alias("text")).repartition("row", "start")
                .mapInArrow(_seams(overlap, pattern), "row string, start int, stop int, head array<int>, tail array<int>"))
        shared = F.array_min(F.array_intersect("tail", F.lead("head").over(in_text)))
        linked = (cut_lineage(seen).withColumn("cut", shared)
                  .withColumn("stuck", F.col("cut").isNull() & F.lead("start").over(in_text).isNotNull())
                  .withColumn("any_stuck", F.max("stuck").over(Window.partitionBy("row"))))
        pieces.append(linked.where("not any_stuck").select(
            "row", F.coalesce(F.lag("cut").over(in_text), F.lit(0)).alias("begin"), F.coalesce("cut", "stop").alias("end")))
        goes_on = F.coalesce(F.lag("stuck").over(in_text), F.lit(False))
        spans = cut_lineage(linked.where("any_stuck").withColumn("part", F.sum((~goes_on).cast("int")).over(in_text))
                            .groupBy("row", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("part"))
        if spans.isEmpty():
            return reduce(DataFrame.unionByName, pieces)


def _encode_text(codec, whole, splitter, text: str) -> list[int]:
    """Token ids of a text.

    The codec's own pattern matcher fails on very long runs of white space, so
    longer texts are split before it sees them; ``whole`` takes each pre-token as it is.
    """
    if len(text) <= SAFE_CHARS:
        return codec.encode_ordinary(text)
    return [i for m in splitter.finditer(text) for i in whole.encode_ordinary(m.group())]


def _encoder(ranks: bytes, pattern: str):
    """Per row with the text last: its token ids as little-endian 32-bit numbers instead of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        tools = _codec(ranks, pattern), _codec(ranks, ANYTHING), _splitter(pattern)
        for batch in batches:
            *keys, texts = batch.columns
            for first in range(0, batch.num_rows, 256):
                ids = [np.array(_encode_text(*tools, t or ""), dtype="<u4").tobytes() for t in texts.slice(first, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, 256) for c in keys), pa.array(ids, pa.binary())],
                                                 names=batch.schema.names)
    return run


def encode(docs: DataFrame, ranks: bytes, *, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``(id_col, ids)``: the token ids of every text, as little-endian 32-bit numbers in one binary.

    One row per row of ``docs``; a null text counts as empty and has no
    tokens.  Rows that repeat an id or a text are encoded each by itself.
    Strings that look like special tokens are ordinary text.  Other columns
    are ignored.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("chunks must be longer than their overlap")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > chunk_chars + overlap_chars, F.lit(False))
    short = rows.where(~is_long).mapInArrow(_encoder(ranks, pattern), f"id {id_type}, ids binary")

    # Equal long texts have equal tokens, so they are cut and encoded once and joined back.
    long = rows.where(is_long).withColumn("row", F.sha2("text", 256))
    texts = long.groupBy("row").agg(F.first("text").alias("text"))
    pieces = (texts.join(_cut(texts, chunk_chars, overlap_chars, pattern), "row")
              .select("row", F.col("begin").alias("k"),
                      F.substring("text", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("text")))
    encoded = pieces.repartition("row", "k").mapInArrow(_encoder(ranks, pattern), "row string, k int, ids binary")
    joined = (encoded.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("p"))
              .select("row", F.aggregate("p.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids")))
    return short.unionByName(long.select("id", "row").join(joined, "row").select("id", "ids")) \
        .withColumnRenamed("id", id_col)


def _decoder(ranks: bytes, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        codec = _codec(ranks, pattern)
        piece = [codec.decode_single_token_bytes(i) for i in range(codec.n_vocab)]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = [np.frombuffer(x, "<u4").tolist() for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([" ".join(map(str, x)) for x in ids], pa.string()),
                     pa.array([b"".join(map(piece.__getitem__, x)) for x in ids], pa.binary())],
                    ["id", "ids", "ids_text", "decoded"])
    return run


def decode(encoded: DataFrame, ranks: bytes, *, id_col: str = "doc_id", pattern: str = PATTERN) -> DataFrame:
    """``(id_col, ids, ids_text, decoded)`` of the result of :func:`encode`.

    ``decoded`` joins the raw bytes of the tokens; ``ids_text`` lists the ids
    in decimal, separated by one space.  No tokens give empty values.
    """
    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decoder(ranks, pattern), f"id {id_type}, ids binary, ids_text string, decoded binary") \
        .withColumnRenamed("id", id_col)
