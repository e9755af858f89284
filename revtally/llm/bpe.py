"""Byte-pair encoding and decoding of whole texts, with encoded parts used again.

A text is cut into chunks where a rolling hash of the bytes before a white space says so, so
documents that share a passage share its chunks, and a chunk met before in a task is not
encoded again.  A new chunk is put together from its words, each with the white space before
it, and only words not met before go to the tokenizer.  Words are cut before marks that the
tokenizer separates from letters, so a word is the same one whatever mark follows it.  A chunk
ends at white space, but that
alone does not make a join exact.  So the words on both sides of each join are encoded
together; where that does not agree with the end of one chunk and the start of the next, the
two are merged and encoded as one, join after join, until it does.

Tokenizers must separate text wherever ASCII white space follows another character.  Those that
drop white space always do; byte-level ones do unless that character is white space beyond
ASCII, such as a no-break space.  Null texts have no tokens and decode to an empty text.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from revtally.llm.tables import give_memory_back, packed_rows, read_table, unpacked_rows

# Words with the ASCII white space before them; white space at the end stands alone.
WORDS = re.compile(rb"\s*\S+|\s+")
# One in so many word ends is a chunk end.
WORDS_PER_CHUNK = 128
# Bytes in a task's tables, with those that each entry takes besides its content; a full table is
# emptied and fills again with what is in use.  Text without white space makes very long words.
CHUNK_BYTES_KEPT, WORD_BYTES_KEPT, ENTRY_BYTES = 40_000_000, 80_000_000, 200
# Bytes of words or chunks whose encodings, which take far more memory than their ids, are held at a
# time; each counts at least ``SHORTEST`` bytes.
BYTES_AT_ONCE, SHORTEST = 400_000, 40
# Bytes of text in one batch of results, unless a single document is longer.
BATCH_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_parts(marks: str) -> re.Pattern[bytes]:
    """Finds words as ``WORDS`` does, but cut wherever one of the marks follows an ASCII letter."""
    if not marks:
        return WORDS
    mark, other = f"[{re.escape(marks)}]", rf"[^\s{re.escape(marks)}]"
    return re.compile(rf"(?!\Z)\s*{mark}*+{other}*+(?:(?<![A-Za-z]){mark}++{other}*+)*+".encode())


def content_chunks(data: bytes) -> list[bytes]:
    """The UTF-8 text in pieces that depend on nearby characters only."""
    b = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(_SPACE[b[1:]] & ~_SPACE[b[:-1]]) + 1
    ends = ends[ends >= 8]
    rolling = np.zeros(len(ends), np.uint32)
    for back in range(8, 0, -1):
        rolling = rolling * np.uint32(0x01000193) + b[ends - back]
    ends = ends[(rolling ^ rolling >> np.uint32(15)) % np.uint32(WORDS_PER_CHUNK) == 0].tolist()
    return [data[at:to] for at, to in zip([0, *ends], [*ends, len(data)])]


class ChunkEncoder:
    """Encodes and decodes texts as ``tokenizer`` does, using encoded chunks and words again."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.parts = word_parts("".join(m for m in string.punctuation if self._separates(m)))
        self.chunks: dict[bytes, tuple[bytes, str]] = {}  # token ids, 32 bits each, and decoded text
        self.words: dict[bytes, bytes] = {}  # token ids
        self.chunk_bytes = self.word_bytes = 0
        one = self._ids([b"a"])
        once, twice = self._decoded(one)[0], self._decoded([one[0] * 2])[0]
        # What the decoder puts between two words: a space or nothing.
        self.glue = twice[len(once): -len(once)] if once else ""

    def _separates(self, mark: str) -> bool:
        """Whether the tokenizer always begins a new token at this mark after a letter."""
        before = self.tokenizer.pre_tokenizer
        if before is None or any(re.search("[A-Za-z]" + re.escape(mark), t.content) for t in self.tokenizer.get_added_tokens_decoder().values()):
            return False
        for rest in (mark, f"{mark}a", f"{mark}1", mark * 2):
            whole, letter, other = self._ids([f" a{rest}".encode(), b" a", rest.encode()])
            if whole != letter + other or all(start != 1 for _, (start, _) in before.pre_tokenize_str(f"a{rest}")):
                return False
        return True

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        sizes = np.cumsum(np.maximum(SHORTEST, np.fromiter(map(len, texts), np.int64, len(texts))))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1).tolist(), len(texts)]
        return [ids for at, to in zip(cuts, cuts[1:]) for ids in self._few_ids(texts[at:to])]

    def _few_ids(self, texts: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = [e.ids for e in encoded]
        ends = np.cumsum([len(i) * 4 for i in ids]).tolist()
        packed = np.fromiter(chain.from_iterable(ids), np.uint32).tobytes()
        return [packed[at:to] for at, to in zip([0, *ends], ends)]

    def _decoded(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(i, np.uint32).tolist() for i in ids], skip_special_tokens=False)

    def _learn(self, chunks: list[bytes], joins: set[bytes]) -> None:
        """Encodes new chunks, and the two words at each join, from words that are known or new."""
        if self.word_bytes > WORD_BYTES_KEPT:
            self.words.clear()
            self.word_bytes = 0
        words = [self.parts.findall(c) for c in chunks]
        new = list(joins.union(*words).difference(self.words))
        ids = self._ids(new)
        self.words.update(zip(new, ids))
        self.word_bytes += ENTRY_BYTES * len(new) + sum(map(len, new)) + sum(map(len, ids))
        ids = [b"".join(map(self.words.__getitem__, some)) for some in words]
        decoded = self._decoded(ids)
        self.chunks.update(zip(chunks, zip(ids, decoded)))
        self.chunk_bytes += sum(ENTRY_BYTES + len(c) + len(i) + len(d) for c, i, d in zip(chunks, ids, decoded))

    def run(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Token ids (32 bits each) and decoded text of each text."""
        if self.chunk_bytes > CHUNK_BYTES_KEPT:
            self.chunks.clear()
            self.chunk_bytes = 0
        cut = [content_chunks(t.encode()) for t in texts]
        joins = [[_last_word(a) + WORDS.match(b)[0] for a, b in zip(chunks, chunks[1:])] for chunks in cut]
        new = {c for chunks in cut for c in chunks}.difference(self.chunks)
        self._learn(list(new), {j for some in joins for j in some})
        return [self._joined(chunks, some) for chunks, some in zip(cut, joins)]

    def _joined(self, chunks: list[bytes], joins: list[bytes]) -> tuple[bytes, str]:
        parts, last, encoded = [], chunks[0], self.chunks[chunks[0]]
        for chunk, join in zip(chunks[1:], joins):
            following, around = self.chunks[chunk], self.words[join]
            if any(encoded[0].endswith(around[:i]) and following[0].startswith(around[i:]) for i in range(0, len(around) + 1, 4)):
                parts.append(encoded)
                last, encoded = chunk, following
            else:
                last += chunk
                ids = self._ids([last])
                encoded = ids[0], self._decoded(ids)[0]
        ids, decoded = zip(*parts, encoded)
        return b"".join(ids), self.glue.join(filter(None, decoded))


def _last_word(chunk: bytes) -> bytes:
    """The last word of a chunk that ends in one, with the white space before it."""
    word = chunk.rsplit(None, 1)[-1]
    before = chunk[: -len(word)]
    return chunk[len(before.rstrip()):]


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``BATCH_BYTES`` of text each."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = (np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist()
        for at, to in zip([0, *cuts], [*cuts, batch.num_rows]):
            if to > at:
                yield batch.slice(at, to - at)


def id_arrays(encoded: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (what the tokenizer gives without special tokens added) and
    ``decoded`` (those ids as text); they replace columns of these names."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encoded(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = ChunkEncoder(tokenizer)
        for batch in text_batches(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids, decoded = zip(*encoder.run(texts))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], id_arrays(ids), pa.array(decoded, pa.string())],
                ["row", "text", "token_ids", "decoded"])

    def run(batches):
        yield from encoded(batches)
        give_memory_back()  # the encoder is gone by now, and the process goes on to other tasks

    rows = packed_rows(docs, text_col)
    schema = T.StructType([*rows.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return unpacked_rows(rows.mapInArrow(run, schema), docs, text_col, token_ids=F.col("token_ids"), decoded=F.col("decoded"))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text they decode to.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file))
