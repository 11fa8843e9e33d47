"""BPE encoding that reuses the encodings of chunks shared across documents.

A rolling hash cuts each text into chunks where the content says so, so copied
passages give the same chunks wherever they stand.  Documents are brought
together by their smallest chunk hash, which puts most documents with common
chunks into one task; there every different chunk is encoded once.  Documents
with one hash may be any share of the corpus: Spark splits such a partition.

A chunk encoded alone can differ from the whole text near its ends.  Each joint
is therefore re-encoded, from the last point before the cut to the first point
after it at which the encoding can't depend on what lies on the other side.
Such a point is a single space between two visible ASCII characters: no word
that the tokenizer merges within, and no special token, reaches across it.  The
result is exactly what encoding the whole text gives.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanwatch.llm.common import map_rows, text_or_empty
from spanwatch.llm.rolling import rolling_hashes
from spanwatch.sources.tables import read_table

#: One position in 2**CHUNK_BITS ends a chunk.
CHUNK_BITS = 11
#: A task forgets its chunks when they and their tokens take more memory than this.
DICTIONARY_BYTES = 48 << 20
#: Memory of a remembered chunk beside its text and its 4-byte tokens.
CHUNK_OVERHEAD = 200
#: The splitting rule of byte-level BPE vocabularies of this family.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AGREEMENT = re.compile(rb"(?<=[!-~]) (?=[!-~])")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(tokenizer_file: str) -> bytes:
    """Token bytes and special tokens of a byte-level BPE file, packed for the executors."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    as_byte = _byte_characters()
    ranks = {bytes(as_byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    return pickle.dumps((ranks, special))


def cut_points(data: bytes) -> np.ndarray:
    """Where the chunks of a text end."""
    return np.flatnonzero(rolling_hashes(data) >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def pieces(data: bytes) -> Iterator[tuple[bytes, bool]]:
    """The text in order: the reusable inside of each chunk (True), and the joints between (False)."""
    done = 0
    for cut in cut_points(data).tolist():
        if cut < done:
            continue  # the last joint reached over this cut
        left = data.rfind(b" ", done, cut)
        while left > done and not AGREEMENT.match(data, left):
            left = data.rfind(b" ", done, left)
        left = max(left, done)
        after = AGREEMENT.search(data, cut)
        right = after.start() if after else len(data)
        if left > done:
            yield data[done:left], True
        yield data[left:right], False
        done = right
    if done < len(data):
        yield data[done:], True


class Codec:
    """Encodes texts chunk by chunk, remembering the chunks that it has seen."""

    def __init__(self, vocabulary: bytes):
        ranks, self.special = pickle.loads(vocabulary)
        self.encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in self.special.items()}
        self.seen: dict[bytes, array] = {}
        self.held = 0

    def encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if any(token in text for token in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def encode(self, text: str) -> array:
        ids = array("i")
        for piece, reusable in pieces(text.encode()):
            known = self.seen.get(piece)
            if known is None:
                known = array("i", self.encode_piece(piece))
                if reusable:
                    if self.held > DICTIONARY_BYTES:
                        self.seen, self.held = {}, 0
                    self.seen[piece] = known
                    self.held += len(piece) + 4 * len(known) + CHUNK_OVERHEAD
            ids += known
        return ids

    def encode_batches(self, batches: Iterable[list[tuple]], describe: Callable[[Codec, array], tuple]) -> Iterator[list[tuple]]:
        """doc_id and what ``describe`` makes of the tokens, for each doc_id and text.

        The chunks are forgotten at the end: the worker goes on to other tasks, which need its memory.
        """
        try:
            for batch in batches:
                yield [(doc_id, *describe(self, self.encode(text))) for doc_id, text in batch]
        finally:
            self.seen, self.held = {}, 0

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> Codec:
    """The codec of this worker; building it takes longer than encoding many documents."""
    return Codec(vocabulary)


def smallest_chunk(texts: pd.Series) -> pd.Series:
    """The smallest hash of a chunk of the text."""

    def smallest(text: str) -> int:
        data = text.encode()
        ends = [0, *cut_points(data).tolist(), len(data)]
        return min(xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)) - 2**63

    return texts.map(smallest)


def map_encoded(docs: DataFrame, tokenizer_file: str, schema: str, describe: Callable[[Codec, array], tuple]) -> DataFrame:
    """Encode every text and return doc_id with what ``describe`` makes of its tokens, as ``schema`` says."""
    shipped = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))  # as large as the tokenizer file
    together = docs.select("doc_id", text_or_empty().alias("text")).withColumn("chunk", F.pandas_udf(smallest_chunk, "long")("text")).hint("rebalance", "chunk")

    def encode(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        yield from codec(shipped.value).encode_batches(batches, describe)

    return map_rows(together.select("doc_id", "text"), encode, f"doc_id long, {schema}")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and token_ids of every document, one row for each row of ``docs``.

    Special tokens written out in a text become those tokens; none are added.  A
    missing or empty text has no tokens.  Other columns of ``docs`` play no part.
    """
    return map_encoded(docs, tokenizer_file, "token_ids array<int>", lambda _, ids: (ids.tolist(),))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and text of every row of doc_id and token_ids; missing tokens give an empty text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        own = codec(shipped.value)
        return rows.map(lambda ids: own.decode(() if ids is None else ids))

    return encoded.select("doc_id", decode("token_ids").alias("text"))


def token_digests(own: Codec, ids: array) -> tuple[int, str, str]:
    """Number of tokens, SHA-256 of the ids joined by commas, and SHA-256 of the text that they decode to."""
    return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()


def document_tokens(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of every document, to compare encodings without storing them.

    The tokenizer defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables, "documents")
    return map_encoded(docs, path, "n_tokens long, ids_sha256 string, decoded_sha256 string", token_digests)
