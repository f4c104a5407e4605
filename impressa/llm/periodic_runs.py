"""Finding stretches of a text that repeat themselves, word for word.

A run is a stretch of consecutive words that keeps a smallest period and that no
neighbouring word extends.  Its second half copies its first, so every word of it
lies in a group of words that the stretch holds twice.  All other words end a
stretch; most texts have none left after that.

The stretches that are left go through a suffix automaton.  Its suffix links form
a tree in which the strings that end at a word are a path from the root.  Every
node remembers where its strings ended last.  Appending a word gives its whole
path the new end, as the access step of a link-cut tree does, and meets the old
ends in a few segments.  If the new end of a segment is no further from the old
one than its longest string is long, the two copies touch: that is a run, and the
segment gives its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.llm.words import mixed, text_parts

#: Words of the shortest run.
SHORTEST = 12


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest string of every state, and the state of every prefix."""
    link, longest, following, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(link)
        link.append(0)
        longest.append(longest[last] + 1)
        following.append({})
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if longest[target] > longest[at] + 1:
                split = len(link)
                link.append(link[target])
                longest.append(longest[at] + 1)
                following.append(following[target].copy())
                link[target] = split
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = split
                    at = link[at]
                target = split
            link[state] = target
        prefixes.append(state)
        last = state
    return link, longest, prefixes


def _chains(link: list[int], longest: list[int]) -> tuple[list[int], list[int]]:
    """Chain of every state, and the state above each chain; any path meets few chains.

    A chain goes on to the child with the most states below it.
    """
    order = np.argsort(longest, kind="stable")[1:].tolist()
    below = [1] * len(link)
    for state in reversed(order):
        below[link[state]] += below[state]
    ranked = np.lexsort((below, link))
    parents = np.array(link)[ranked]
    heavy = np.zeros(len(link), dtype=bool)
    heavy[ranked[np.append(parents[1:] != parents[:-1], True)]] = True
    heavy = heavy.tolist()
    chain, above = [0] * len(link), [-1]
    for state in order:
        if heavy[state]:
            chain[state] = chain[link[state]]
        else:
            chain[state] = len(above)
            above.append(link[state])
    return chain, above


def stretch_runs(words: list[int], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``shortest`` words and two periods."""
    link, longest, prefixes = _automaton(words)
    chain, above = _chains(link, longest)
    # Segments of each chain from the deepest to the topmost: longest string, and where it ended last.
    segments: list[tuple[list[int], list[int]]] = [([], []) for _ in above]
    last_word: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        below = -1
        while state > 0:
            place, depth = chain[state], longest[state]
            deep, ended = segments[place]
            topmost = ended[-1] if ended else -1
            while deep and deep[-1] < depth:
                length, period = deep.pop(), end - ended.pop()
                if period <= length:
                    last_word[end - length - period + 1, period] = end
            if deep:
                period = end - ended[-1]
                # A segment that goes on from the chain below has been seen there with its longest string.
                if period <= depth and ended[-1] != below:
                    last_word[end - depth - period + 1, period] = end
                if deep[-1] == depth:
                    deep.pop()
                    ended.pop()
            deep.append(depth)
            ended.append(end)
            below, state = topmost, above[place]
    return [(start, end - start + 1, period) for (start, period), end in last_word.items()
            if end - start + 1 >= shortest]


def _stretches(word: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """First word and end of all stretches that may hold a run; ``text`` tells texts apart."""
    width = (shortest + 1) // 2
    at, group = np.arange(len(word)), text
    while len(at) >= shortest:
        count = len(at) - width + 1
        gram = mixed(group[:count].astype(np.uint64), 1)
        for k in range(width):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + word[at[k:k + count]].astype(np.uint64)
        gram = mixed(gram)
        order = np.argsort(gram)
        same = gram[order[1:]] == gram[order[:-1]]
        twice = np.zeros(count, dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        twice &= group[:count] == group[width - 1:]
        change = np.zeros(len(at) + 1, dtype=np.int8)
        change[:count] += twice
        change[width:] -= twice
        held = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int32) > 0)
        # Neighbours in one group stay together; short stretches hold no run.
        cut = np.append(True, (held[1:] != held[:-1] + 1) | (group[held[1:]] != group[held[:-1]]))[:len(held)]
        number = np.cumsum(cut) - 1
        long = np.bincount(number)[number] >= shortest if len(held) else np.empty(0, bool)
        if len(held) == len(at) and number[-1] == len(np.unique(group)) - 1:
            begins = np.flatnonzero(cut)
            return list(zip(at[begins].tolist(), (at[np.append(begins[1:], len(at)) - 1] + 1).tolist()))
        at, group = at[held[long]], number[long]
    return []


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Runs of every text of ``(doc_id, text)``, and the text with each run cut down to one period.

    Words are what ASCII white space separates.  Returns ``doc_id, n_words, runs``
    (``start, length, period`` in words, by start and period) and ``collapsed``, the
    words that are in no run or in the first period of all their runs, joined by
    one space.  Null and empty texts have no words.  Rows that repeat an id each
    get a row; other columns are left out.
    """
    schema = ("doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
              "collapsed string")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                split = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
                text = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
                spelled = split.flatten()
                full = pc.not_equal(spelled, "")
                spelled, text = spelled.filter(full), text[full.to_numpy(zero_copy_only=False)]
                begins = np.searchsorted(text, np.arange(len(split) + 1))
                word = spelled.dictionary_encode().indices.to_numpy()
                runs = []
                for first, end in _stretches(word, text, shortest):
                    runs += [(int(text[first]), first + start, length, period)
                             for start, length, period in stretch_runs(word[first:end].tolist(), shortest)]
                runs.sort(key=lambda r: (r[1], r[3]))
                owner, start, length, period = np.array(runs, dtype=np.int64).reshape(-1, 4).T
                change = np.zeros(len(word) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = np.cumsum(change[:-1]) == 0
                ends = np.append(0, np.cumsum(kept))[begins].astype(np.int32)
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), spelled.filter(pa.array(kept))), " ")
                of_text = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(start - begins[owner]), pa.array(length), pa.array(period)],
                                               ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(begins)), of_text, collapsed],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(found, schema)
