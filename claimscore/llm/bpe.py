"""Byte-level BPE over a table of distinct words: each word is encoded once, however often it occurs.

Texts are split into words and packed into blocks that hold word numbers in
place of words. The blocks' word lists meet in a table of distinct words, where
each word gets its ids and bytes, and return to their blocks, where the word
numbers put them back in position.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from claimscore.session import work_dir

# The white space of the split pattern of byte-level BPE (Unicode's White_Space).
_SPACES = "\t-\r \x85\xa0  -     　"
# Letters and digits up to another mark, or all up to the next space; no token crosses the end of either.
_WORD = re.compile(f"[{_SPACES}]*+[^\\W_]++(?=[^\\w{_SPACES}])|[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_BLOCK = "block long, part int, words binary, texts binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _pack(**columns: np.ndarray | str | pa.Array) -> bytes:
    """Named columns, compressed. Numbers are laid out byte by byte, so that their leading zeros take no room."""

    def laid_out(values: np.ndarray | str | pa.Array) -> pa.Array:
        if isinstance(values, np.ndarray):
            return pa.array([values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()])
        return pa.array([values.encode()]) if isinstance(values, str) else pa.array([values.to_pylist()], pa.list_(values.type))

    sink, table = pa.BufferOutputStream(), pa.table({name: laid_out(values) for name, values in columns.items()})
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> dict:
    table = pa.ipc.open_stream(packed).read_all()
    return {name: column[0].as_py() for name, column in zip(table.column_names, table.columns)}


def _numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _pieces(joined: str, lengths: np.ndarray) -> list[str]:
    ends = np.cumsum(lengths).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def piece_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id: the vocabulary writes a byte as a printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, i in tokenizer.get_vocab().items():
        pieces[i] = bytes(byte_of[c] for c in piece)
    for i, token in tokenizer.get_added_tokens_decoder().items():
        pieces[i] = token.content.encode()
    return pieces


def _block(keys: list, known: dict[str, int], texts: list[np.ndarray], parts: int) -> list[tuple]:
    """Rows (part, words, texts) of a block: the words of each part, and all texts as word numbers.

    The i-th word of part p has the number i x parts + p. Frequent words come
    first, so that most numbers are small.
    """
    words, numbers, sizes = np.array([*known, None], object)[:-1], np.concatenate(texts), np.array(list(map(len, texts)))
    texts.clear()
    part = (pd.util.hash_array(words, categorize=False) % parts).astype(np.int64) if len(words) else np.zeros(0, np.int64)
    order = np.lexsort((-np.bincount(numbers, minlength=len(words)), part))
    starts = np.searchsorted(part[order], np.arange(parts + 1))
    number = np.empty(len(words), np.int32)
    number[order] = (np.arange(len(words)) - starts[part[order]]) * parts + part[order]
    rows = []
    for p in np.flatnonzero(np.diff(starts)).tolist():
        own = words[order[starts[p] : starts[p + 1]]].tolist()
        rows.append((p, _pack(words="".join(own), lengths=np.array(list(map(len, own)))), None))
    return [*rows, (-1, None, _pack(keys=pa.concat_arrays(keys), sizes=sizes, numbers=number[numbers]))]


@lru_cache(maxsize=1)
def _worker_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer that a worker keeps for all its parts, in one thread: a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_part(tokenizer: Tokenizer, asked: Iterator[pa.RecordBatch], known_words: int) -> Iterator[pa.RecordBatch]:
    """The ids of each block's words of one part, every distinct word encoded once.

    The word lists come in batches, so that a task holds the ids of the part's distinct
    words and one batch. Beyond ``known_words`` it starts afresh, and words that come again are encoded again.
    """
    ids: dict[str, list[int]] = {}
    for batch in asked:
        answers = []
        for packed in batch.column("words"):
            own = _unpack(packed.as_py())
            words = _pieces(own["words"].decode(), _numbers(own["lengths"]))
            if len(ids) > known_words:
                ids.clear()
            new = [w for w in words if w not in ids]
            for at in range(0, len(new), 10_000):
                some = new[at : at + 10_000]
                ids.update(zip(some, (e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))))
            found = [ids[w] for w in words]
            flat = np.fromiter(chain.from_iterable(found), np.int64)
            answers.append(_pack(ids=flat, lengths=np.array(list(map(len, found)))))
        columns = [batch.column("block"), batch.column("part"), pa.array(answers, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "part", "ids"])


class _BlockWords:
    """What the words of a block stand for, by word number: ids, decimal ids and bytes."""

    def __init__(self, answers: pa.Table, parts: int, pieces: list[bytes]) -> None:
        found = [(part, _unpack(ids)) for part, ids in zip(answers.column("part").to_pylist(), answers.column("ids").to_pylist())]
        found = [(part, _numbers(own["ids"]), _numbers(own["lengths"])) for part, own in found]
        size = parts * max((len(lengths) for _, _, lengths in found), default=0)
        self.size, self.start = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.decimal, self.spelt, at = [""] * size, [b""] * size, 0
        self.ids = np.concatenate([ids for _, ids, _ in found]) if found else np.zeros(0, np.int32)
        for part, ids, lengths in found:
            ends = np.cumsum(lengths)
            places = slice(part, part + parts * len(lengths), parts)
            self.size[places], self.start[places] = lengths, at + ends - lengths
            at, own, spans = at + len(ids), ids.tolist(), list(zip((ends - lengths).tolist(), ends.tolist()))
            self.decimal[places] = [",".join(map(str, own[a:b])) for a, b in spans]
            self.spelt[places] = [b"".join([pieces[i] for i in own[a:b]]) for a, b in spans]

    def ids_of(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.size[numbers]
        shift = self.start[numbers] - np.cumsum(sizes) + sizes
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def encode_and_decode(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    tokenizer_path: str | None = None,
    full: bool = True,
    block_chars: int = 1 << 25,
    parts: int | None = None,
    known_words: int = 1 << 20,
) -> DataFrame:
    """Ids of each text and the text that they decode to, one row per row of ``docs``.

    Returns the key with ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` and, if ``full``, ``ids`` and ``decoded``. Results equal
    the tokenizer's own on whole texts: words end where no token of its
    split pattern goes on, and its special tokens are words of their own. A null text counts as empty. Key values may repeat or be null.

    ``block_chars`` bounds the texts that one task holds at a time, ``parts`` is
    the number of tasks that share the distinct words, and ``known_words`` bounds
    the distinct words whose ids such a task keeps.
    """
    spark = docs.sparkSession
    work_dir(spark)
    with open(tokenizer_path or default_tokenizer()) as file:
        tokenizer_json = file.read()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    signs = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    special = re.compile(f"({signs})") if signs else None
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = spark.sparkContext.broadcast(piece_bytes(tokenizer))

    def split(value: str) -> list[str]:
        if not special or not special.search(value):
            return _WORD.findall(value)
        between = special.split(value)
        return [w for i, part in enumerate(between) for w in ([part] if i % 2 else _WORD.findall(part))]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, types = TaskContext.get().partitionId() << 32, [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        keys, known, texts, chars = [], {}, [], 0

        def full_block() -> pa.RecordBatch:
            columns = zip(*((number, *row) for row in _block(keys, known, texts, parts)))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "part", "words", "texts"])

        for batch in batches:
            start = 0
            for at, value in enumerate(batch.column(1)):
                value = value.as_py() or ""
                texts.append(np.array([known.setdefault(w, len(known)) for w in split(value)], np.int32))
                chars += len(value)
                if chars >= block_chars:
                    keys.append(batch.column(0)[start : at + 1])
                    done = full_block()
                    keys, known, texts, chars, start, number = [], {}, [], 0, at + 1, number + 1
                    yield done
            keys.append(batch.column(0)[start:])
        if texts:
            yield full_block()

    def encode(asked: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_part(_worker_tokenizer(tokenizer_json), asked, known_words)

    def restore(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The texts of one block: word numbers select ids, and ids the bytes of pieces."""
        block, words = _unpack(texts.column("texts")[0].as_py()), _BlockWords(answers, parts, pieces.value)
        numbers, ends = _numbers(block["numbers"]), np.cumsum(_numbers(block["sizes"]))
        n_tokens, digests, ids, decoded = [], ([], []), [], []
        for a, b in zip([0, *ends.tolist()], ends.tolist()):
            own = numbers[a:b].tolist()
            text = b"".join([words.spelt[n] for n in own]).decode("utf-8", "replace")
            for to, value in zip(digests, (",".join([words.decimal[n] for n in own]), text)):
                to.append(hashlib.sha256(value.encode()).hexdigest())
            n_tokens.append(int(words.size[numbers[a:b]].sum()))
            if full:
                ids.append(words.ids_of(numbers[a:b]))
                decoded.append(text)
        columns = [pa.array(block["keys"], texts_key), pa.array(n_tokens, pa.int64()), *(pa.array(d, pa.string()) for d in digests)]
        if full:
            places = pa.array(np.concatenate([[0], np.cumsum(n_tokens)]), pa.int32())
            columns += [pa.ListArray.from_arrays(places, pa.array(np.concatenate(ids), pa.int32())), pa.array(decoded, pa.string())]
        return pa.table(columns, names=[key, "n_tokens", "ids_sha256", "decoded_sha256", *["ids", "decoded"][: 2 * full]])

    texts_key = to_arrow_type(docs.schema[key].dataType)
    blocks = docs.select(key, text).mapInArrow(pack_blocks, _BLOCK).checkpoint()
    asked = blocks.where("texts IS NULL").select("block", "part", "words")
    answers = asked.groupBy("part").applyInArrow(encode, "block long, part int, ids binary")
    types = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * full
    return (
        blocks.where("texts IS NOT NULL")
        .select("block", "texts")
        .groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(restore, f"`{key}` {docs.schema[key].dataType.simpleString()}, {types}")
    )
