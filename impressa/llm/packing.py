"""Packing tokenised documents into training sequences of equal length.

Harmonic packing: a text that fits k times, but not k + 1 times, into a sequence
belongs to class k, and every sequence of a class holds k of them.  Such
sequences need no search, so each worker packs the documents it reads and
nothing is shuffled.

The room that is left in them is filled with the texts of a few opened
sequences, which are cut to measure.  What then remains is less than a sequence;
it is cut into powers of two.  So no sequence needs padding, and about one text
is cut for every sequence, as if all texts were simply strung together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load
from impressa.llm.words import text_parts

CAPACITY = 2048
#: Id that ends every document.
END = 1
#: Tokens that are packed together; each such group ends in less than one sequence of small pieces.
TOKENS_AT_ONCE = 1 << 20
#: Bytes of text whose words are encoded together.
TEXT_AT_ONCE = 1 << 22
#: Words of Latin letters, each one character, and ASCII signs other than an apostrophe after them.
PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"
TOKENIZER = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer that takes every run of letters and of signs by itself.

    The definition must be a byte-level one that marks the ends of such runs,
    lower-cases, composes accents and joins nothing across white space.  Each
    distinct word is then encoded once; plain words also skip the clean-up,
    which only lower-cases them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_str(definition)
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_run[[k for token, k in vocabulary.items() if token.endswith(self.full.model.end_of_word_suffix)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; null has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        spelled = split.flatten().dictionary_encode()
        parts = pc.extract_regex(spelled.dictionary, PLAIN)
        # Every word is a unit of letters and one of signs; a word that is not plain is one unit, with an empty one.
        stems, signs = (pc.utf8_lower(pc.fill_null(part, "")) for part in parts.flatten())
        plain = pa.concat_arrays([stems, signs]).dictionary_encode()
        units = plain.dictionary
        lines = pa.ListArray.from_arrays(pa.array([*range(0, len(units), 1000), len(units)], pa.int32()), units)
        joined = pc.binary_join(lines, " ").to_pylist()
        ids = [np.array(e.ids, dtype=np.uint32) for k in range(0, len(joined), 20)
               for e in self.plain.encode_batch_fast(joined[k:k + 20], add_special_tokens=False)]
        ids = np.concatenate(ids or [np.empty(0, np.uint32)])
        sizes = np.zeros(len(units), dtype=np.int64)
        sizes[pc.not_equal(units, "").to_numpy(zero_copy_only=False)] = np.diff(np.flatnonzero(self.ends_run[ids]), prepend=-1)
        odd = np.flatnonzero(parts.is_null())
        others = self.full.encode_batch_fast(spelled.dictionary.take(pa.array(odd)).to_pylist(), add_special_tokens=False)
        ids = np.concatenate([ids, *[np.array(e.ids, dtype=np.uint32) for e in others]])
        sizes = np.concatenate([sizes, np.array([len(e.ids) for e in others], dtype=np.int64)])
        unit = plain.indices.to_numpy().reshape(2, -1).astype(np.int64)
        unit[0, odd] = len(units) + np.arange(len(odd))
        begins = np.cumsum(sizes) - sizes

        used = unit[:, spelled.indices.to_numpy()].T.ravel()
        length = sizes[used]
        ends = np.cumsum(length)
        place = np.repeat((begins[used] - ends + length).astype(np.int32), length)
        place += np.arange(len(place), dtype=np.int32)
        out = ids[place]
        totals = np.append(0, ends[1::2])[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
        return out, np.diff(totals)


def places(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, ...]:
    """Cut texts of the given lengths and give every piece a place.

    Returns, per piece, the text's position, where the piece starts in it, its
    length, its sequence and its offset there.  The pieces of a text cover it,
    and every sequence is full or holds a power of two.
    """
    # Whole sequences of long texts; the rest of each text is shorter than a sequence.
    whole = lengths // capacity
    rest = lengths % capacity
    text = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    pieces = [(text, start, np.full(len(text), capacity), np.arange(len(text)), np.zeros(len(text), np.int64))]

    # Texts by class; each class's sequences hold as many as fit of its longest possible text.
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    if not len(order):
        return pieces[0]
    fits = capacity // rest[order]
    begins = np.flatnonzero(np.append(True, fits[1:] != fits[:-1]))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    opens = np.flatnonzero(rank % fits == 0)
    held = np.diff(np.append(opens, len(order)))
    filled = np.add.reduceat(rest[order], opens)

    # Sequences that lack texts are opened, and as many others with the most room as it takes to fill the rest.
    room = capacity - filled
    lacking = held < fits[opens]
    short = int(room[~lacking].sum() - filled[lacking].sum())
    by_room = np.flatnonzero(~lacking)[np.argsort(-room[~lacking], kind="stable")]
    opened = lacking.copy()
    opened[by_room[:max(0, -(-short // capacity))]] = True
    kept = np.flatnonzero(~opened)
    sequence = np.full(len(opens), -1)
    sequence[kept] = len(text) + np.arange(len(kept))
    of = np.repeat(np.arange(len(opens)), held)
    before = np.cumsum(rest[order]) - rest[order]
    stays = ~opened[of]
    pieces.append((order[stays], whole[order[stays]] * capacity, rest[order[stays]], sequence[of[stays]],
                   (before - before[opens][of])[stays]))

    # Texts of opened sequences, laid end to end, meet the free places, laid end to end.
    loose = order[~stays]
    gaps, after = room[kept], len(text) + len(kept)
    left = int(rest[loose].sum() - gaps.sum())
    more = [capacity] * (left // capacity) + [1 << k for k in range(capacity.bit_length(), -1, -1)
                                              if left % capacity >> k & 1]
    size = np.concatenate([gaps, np.array(more, dtype=np.int64)])
    target = np.concatenate([sequence[kept], after + np.arange(len(more))])
    offset = np.concatenate([filled[kept], np.zeros(len(more), np.int64)])
    target, offset, size = target[size > 0], offset[size > 0], size[size > 0]
    text_ends, place_ends = np.cumsum(rest[loose]), np.cumsum(size)
    cuts = np.union1d(text_ends, place_ends)
    first = np.append(0, cuts[:-1])[:len(cuts)]
    t, p = np.searchsorted(text_ends, first, side="right"), np.searchsorted(place_ends, first, side="right")
    inside = first - (text_ends - rest[loose])[t]
    pieces.append((loose[t], whole[loose[t]] * capacity + inside, cuts - first, target[p],
                   offset[p] + first - (place_ends - size)[p]))
    return tuple(np.concatenate(column) for column in zip(*pieces))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Tokenise ``(doc_id, text)`` and pack all ids into sequences of at most ``capacity``.

    ``tokenizer`` is the definition of a tokenizer that treats words apart (its
    JSON text).  Every document ends with the id ``end``, so null and empty texts
    have one token.  Returns a row per piece: ``doc_id, start`` (ids of the
    document before the piece), ``length, ids`` (binary, little-endian unsigned
    32-bit), ``doc_tokens, sequence_id, offset``.

    Sequence ids are unique, not consecutive.  Rows that repeat an id are packed
    as documents of their own; other columns are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
              "offset bigint")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(definition.value)
        # Sequence ids count up from a start that no other partition reaches.
        number = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0

        def finished() -> pa.RecordBatch:
            nonlocal number, waiting, tokens
            ids, counts = np.concatenate([w[1] for w in waiting]), np.concatenate([w[2] for w in waiting])
            doc_ids = pa.concat_arrays([w[0] for w in waiting])
            text, start, length, sequence, offset = places(counts, capacity)
            order = np.lexsort((offset, sequence))
            text, start, length, sequence, offset = (c[order] for c in (text, start, length, sequence, offset))
            begins = ((np.cumsum(counts) - counts)[text] + start) * 4
            ends = np.append(0, np.cumsum(length * 4))
            data = ids.astype("<u4").view(np.uint8)
            joined = b"".join([data[a:b] for a, b in zip(begins, begins + length * 4)])
            pieces = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(joined)])
            out = pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(text)), pa.array(start), pa.array(length), pieces.cast(pa.binary()),
                 pa.array(counts[text]), pa.array(sequence + number), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            number += int(sequence.max()) + 1
            waiting, tokens = [], 0
            return out

        for batch in batches:
            for part in text_parts(batch, size=TEXT_AT_ONCE):
                ids, counts = encoder.encode(part.column("text"))
                ended = np.insert(ids, np.cumsum(counts), end).astype(np.uint32)
                waiting.append((part.column("doc_id"), ended, counts + 1))
                tokens += len(ended)
                if tokens >= TOKENS_AT_ONCE:
                    yield finished()
        if waiting:
            yield finished()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(packed, schema)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: the place and a checksum of every piece.

    ``tokenizer_dir`` holds the tokenizer's file; the environment variable
    TOKENIZER_DIR names it by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    pieces = packed_documents(load(spark, data_dir, "documents"), definition)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
