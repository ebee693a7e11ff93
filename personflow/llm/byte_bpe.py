"""Byte-level BPE encoding and decoding with a given vocabulary.

A long text is cut into overlapping chunks, which are pre-tokenised in
parallel. Where the pre-tokens of two neighbours start at the same place they
have resynchronised, and there the text is cut for good. The pieces between
these cuts are encoded in parallel as well and their ids put together again.
Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from functools import lru_cache

import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personflow.llm.support import whole_text

# Pre-tokens: contractions, words, numbers and signs with the space before
# them, and white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters by which a pre-token may depend on what follows it.
LOOKAHEAD = 2

CHUNK = 1 << 16
OVERLAP = 1 << 10


def read_ranks(path: str) -> bytes:
    """A vocabulary file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for a vocabulary file's content, built once per process."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKENS, mergeable_ranks=tokens, special_tokens={})


def pre_token_starts(text: str, begin: int = 0) -> list[int]:
    return [m.start() for m in regex.finditer(PRE_TOKENS, text, pos=begin)]


def overlapping_chunks(text: str, chunk: int, overlap: int) -> list[str]:
    return [text[at : at + chunk + overlap] for at in range(0, len(text), chunk)]


def chunk_starts(text: str, chunk: int, overlap: int) -> list[int]:
    """Starts of pre-tokens in the parts that a chunk shares with its two
    neighbours, without those that the end of the chunk may have changed."""
    sure = len(text) - LOOKAHEAD if len(text) > chunk else len(text)
    return [at for at in pre_token_starts(text) if at < overlap or chunk <= at < sure]


def stitched_pieces(chunks: list[str], starts: list[list[int]], chunk: int) -> list[str]:
    """Cut a text where neighbouring chunks agree on the start of a pre-token
    that follows a visible character, so that each piece gives the same
    pre-tokens alone. Chunks that never agree are scanned on from the last
    cut, and only such a scan decides."""
    text = "".join(part[:chunk] for part in chunks)
    cuts = [0]
    in_step = True  # whether the scan of the chunk before is that of the whole text
    for k in range(1, len(chunks)):
        edge = k * chunk
        mine = {edge + at for at in starts[k]}
        if in_step:
            before = [edge - chunk + at for at in starts[k - 1] if at >= chunk]
        else:
            before = [at for at in pre_token_starts(text[: edge + chunk], cuts[-1]) if at >= edge]
            before = before[: bisect_left(before, edge + chunk - LOOKAHEAD)]
        shared = next((at for at in before if at in mine and at > cuts[-1] and not text[at - 1].isspace()), None)
        in_step = shared is not None
        if in_step:
            cuts.append(shared)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def encode_documents(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """The id of every row and the ``token_ids`` of its whole text, without
    special tokens. Null counts as empty, and an empty text has no tokens;
    repeated rows appear as often as they came. An empty table gives an
    empty result."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)  # the size of one vocabulary file

    @F.udf("array<int>")
    def encode(text):
        return encoding_of(vocabulary.value).encode_ordinary(text)

    @F.udf("array<string>")
    def chunks_of(text):
        return overlapping_chunks(text, chunk, overlap)

    @F.udf("array<int>")
    def starts_of(part):
        return chunk_starts(part, chunk, overlap)

    @F.udf("array<string>")
    def pieces_of(parts):
        return stitched_pieces([p["part"] for p in parts], [p["starts"] for p in parts], chunk)

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(F.col(f"`{text_col}`")).alias("text"))
    one_chunk = F.length("text") <= chunk
    short = rows.where(one_chunk).select("id", encode("text").alias("token_ids"))

    key = ["id", "digest", "copies"]
    long = rows.where(~one_chunk).groupBy("id", "text").agg(F.count("*").cast("int").alias("copies"))
    parts = long.select("id", F.sha2("text", 256).alias("digest"), "copies", F.posexplode(chunks_of("text")).alias("at", "part"))
    scanned = parts.repartition("id", "digest", "at").select(*key, "at", "part", starts_of("part").alias("starts"))
    # A group is one document, cut where its chunks agree.
    whole = scanned.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("at", "part", "starts"))).alias("parts"))
    pieces = whole.select(*key, F.posexplode(pieces_of("parts")).alias("at", "piece")).repartition("id", "digest", "at")
    encoded = pieces.select(*key, "at", encode("piece").alias("ids"))
    joined = encoded.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"))
    long_ids = joined.select("id", F.flatten("parts.ids").alias("token_ids"), F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("id", "token_ids")
    return short.unionByName(long_ids).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of every row's ids in order.
    Null ids give null, no ids give no bytes; an id outside the vocabulary
    stops the job."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.udf("binary")
    def decode(ids):
        return None if ids is None else encoding_of(vocabulary.value).decode_bytes(ids)

    return encoded.select(id_col, ids_col, decode(F.col(f"`{ids_col}`")).alias("decoded"))


def encoded_digests(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every document's number of tokens with SHA-256 digests of its ids and
    of the bytes that they decode to, to compare runs and find losses."""
    ranks = read_ranks(ranks_path or default_ranks_path())
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
