"""How the tokens of two tokenizers correspond over a corpus.

Documents are shuffled by their full text, so each different text is tokenized and
aligned once, however often it occurs.  Both encodings spell the same bytes; where
tokens of both end at the same byte, they cut the text into groups, and the two
tokens that end there are linked.  How often two ids are linked counts every copy of a
text.  What this says about each text goes back to all of its documents.

Of two linked tokens one always ends with the bytes of the other.  So there are no
more different pairs than the two vocabularies have token endings, and the table of
pair counts can be broadcast whatever the corpus holds.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.chunked_bpe import WORDS, read_vocabulary
from spanwatch.llm.common import stored
from spanwatch.sources.tables import read_table

#: Texts whose alignments are given out together, so that a task holds few at a time.
TEXTS_OUT = 256


def _lengths(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens], np.int64)


class Aligner:
    """Encodes texts with both tokenizers and compares where their tokens end."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        ranks, _ = pickle.loads(byte_vocabulary)
        self.bytewise = tiktoken.Encoding("alignment", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_tokens[i] = token
        ids = range(self.pieces.get_piece_size())
        b_tokens = [bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.tokens = a_tokens, b_tokens
        self.lengths = _lengths(a_tokens), _lengths(b_tokens)
        # each id written out with the mark that follows it inside a group and at the end of its side
        written = [f"{i}{mark}" for size, marks in ((len(a_tokens), ",|"), (len(b_tokens), ",;")) for i in range(size) for mark in marks]
        self.written = np.array(written, object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both, or None where either doesn't spell the text after a space."""
        if not text:
            return None
        spaced = " " + text
        both = self.bytewise.encode_ordinary(spaced), self.pieces.encode(text, num_threads=1)
        want = spaced.encode()
        if any(b"".join(map(tokens.__getitem__, ids)) != want for tokens, ids in zip(self.tokens, both, strict=True)):
            return None
        return np.array(both[0]), np.array(both[1])

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``a`` and in ``b`` the last token of each group stands."""
        _, last_a, last_b = np.intersect1d(self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum(), assume_unique=True, return_indices=True)
        return last_a, last_b

    def groups_text(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(a) + len(b), np.int64)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = 2 * a + ends_a
        out[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = 2 * (b + len(self.tokens[0])) + ends_b
        return "".join(self.written[out].tolist())[:-1]


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: bytes, piece_model: bytes) -> Aligner:
    """The aligner of this worker."""
    return Aligner(byte_vocabulary, piece_model)


def align_texts(texts: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """For each row of text_id, copies and text: numbers of tokens and groups, the groups' digest, and different links with their numbers."""
    with open(piece_tokenizer, "rb") as file:
        shipped = texts.sparkSession.sparkContext.broadcast((read_vocabulary(byte_tokenizer), file.read()))  # as large as the two files
    schema = pa.schema(
        [("text_id", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
        + [("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])))]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shipped.value)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_OUT):
                some = batch.slice(first, TEXTS_OUT)
                facts, links = [], []
                for text in some.column(2):
                    ids = own.encode(text.as_py())
                    if ids is None:
                        facts.append((0, 0, 0, ""))
                        links.append(np.zeros((3, 0), np.int64))
                        continue
                    last_a, last_b = own.align(*ids)
                    digest = hashlib.sha256(own.groups_text(*ids, last_a, last_b).encode()).hexdigest()
                    facts.append((len(ids[0]), len(ids[1]), len(last_a), digest))
                    pairs, times = np.unique(ids[0][last_a] << 32 | ids[1][last_b], return_counts=True)
                    links.append(np.stack([pairs >> 32, pairs & 0xFFFFFFFF, times]))
                ends = np.cumsum([0, *(one.shape[1] for one in links)])
                a, b, times = (pa.array(c, pa.int32()) for c in np.concatenate(links, axis=1))
                listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([a, b, times], ["a", "b", "times"]))
                made = [pa.array(c, f.type) for c, f in zip(zip(*facts, strict=True), list(schema)[2:6], strict=True)]
                yield pa.RecordBatch.from_arrays([some.column(0).cast(pa.binary()), some.column(1), *made, listed], schema=schema)

    return texts.select("text_id", "copies", "text").mapInArrow(
        align, "text_id binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int, times: int>>"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best) for every linked pair of ids: its links in the corpus, and whether no other a has more with this b."""
    links = aligned.select("copies", F.inline("links")).groupBy("a", "b").agg(F.sum(F.col("times") * F.col("copies")).alias("n"))
    links = stored(links, "linked-ids")
    most = links.groupBy("b").agg(F.max("n").alias("most"))
    return links.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))  # one row for each token of a vocabulary


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Compare a byte-level BPE file (a) with a SentencePiece model (b) on every row of doc_id and text.

    Returns for each document the numbers of tokens, groups and links; n_best, the
    links whose b is linked with no other a more often in the corpus; count_sum, the
    corpus-wide counts summed over its links; and the SHA-256 of its groups.  Special
    tokens written out in a text are ordinary text.  Missing and empty texts, and those
    that either tokenizer alters, have no tokens: zeros and an empty digest.  Repeated rows each
    get a row and count each time.
    """
    text_id = F.unhex(F.sha2("text", 256))
    different = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(text_id.alias("text_id"), "copies", "text")
    aligned = stored(align_texts(different, byte_tokenizer, piece_tokenizer), "aligned-texts")
    # no more pairs than the vocabularies have token endings, so both sides of the bound are known
    counts = F.broadcast(pair_counts(aligned))
    sums = aligned.select("text_id", F.inline("links")).join(counts, ["a", "b"]).groupBy("text_id").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    measures = stored(aligned.drop("links", "copies").join(sums, "text_id", "left"), "text-measures")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (
        docs.select("doc_id", text_id.alias("text_id"))
        .join(measures, "text_id", "left")
        .select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    )


def document_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of byte_bpe_50k.json and piece_bpe_32k.model over all documents.

    The files are looked for in ``tokenizers``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
