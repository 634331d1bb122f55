"""Find all word pairs at edit distance 1, using search schemes on FM-indexes (Kucherov et al., 2016).

In each pair, the query is the shorter word, or the one that sorts first if the lengths are equal. The *edit position*
is where the words first differ, from 0 to the query length. It lies in one half of the query, so the other half
matches exactly. Each word therefore runs two searches: match one half exactly from the middle outward, then reverse
direction and extend across the other half, allowing one edit.

No task loads the whole vocabulary. A search allows its edit within a *window* of positions, and every match equals the
query outside that window. Those characters form a blocking key that puts queries and their candidates in the same
block, and each block is indexed separately. If too many words share a key, their window is halved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.fm_index import DELIMITER, LEFT, RIGHT, WordIndex
from wardlens.llm.storage import Store, broadcast_if_small, store

# Target number of characters per index, and the size above which a key is split. Does not affect results.
BLOCK_LETTERS = 400_000
PAIR_SCHEMA = "word string, n long, other string, other_n long"


def find_near_pairs(vocabulary: DataFrame, materialise: Store = store) -> DataFrame:
    """Return each pair of ``word`` and ``other`` at edit distance 1 exactly once, with their counts.

    An edit is the insertion, deletion or substitution of one code point.

    ``vocabulary`` is a materialised table of distinct, non-null ``word`` values and their counts ``n``. A word has at
    most about 2 * length * alphabet size neighbours, so the output grows linearly with the vocabulary.
    """
    # A word is a candidate for queries of the same length and for queries one character shorter.
    query_lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias(
        "length"
    )
    windows = vocabulary.select("word", "n", query_lengths).where("length >= 0")
    windows = windows.withColumns({"low": F.lit(0), "high": F.col("length") + 1})
    unskewed_dfs = []
    while True:
        windows = _split_windows(windows)
        hot_keys = materialise(_find_hot_keys(windows))
        if hot_keys.isEmpty():
            break
        unskewed_dfs.append(
            windows.join(broadcast_if_small(hot_keys), "key", "left_anti")
        )
        windows = materialise(
            windows.join(broadcast_if_small(hot_keys), "key", "left_semi")
        )
    sorted_df = (
        reduce(DataFrame.unionByName, unskewed_dfs, windows)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return sorted_df.mapInArrow(_search_blocks, PAIR_SCHEMA)


def _split_windows(windows: DataFrame) -> DataFrame:
    """Split each ``[low, high)`` window in two, returning one row per non-empty half with its blocking key."""
    halves = F.expr(
        "inline(array(named_struct('low', low, 'high', shiftright(low + high, 1)),"
        " named_struct('low', shiftright(low + high, 1), 'high', high)))"
    )
    key = F.xxhash64(
        "length",
        "low",
        "high",
        F.expr("left(word, low)"),
        F.expr("right(word, length - high)"),
    )
    return (
        windows.select("word", "n", "length", halves)
        .where("low < high")
        .withColumn("key", key)
    )


def _find_hot_keys(windows: DataFrame) -> DataFrame:
    key_sizes = (
        windows.where("high - low > 1")
        .groupBy("key")
        .agg(F.expr("sum(length) - max(length)").alias("letters"))
    )
    return key_sizes.where(F.col("letters") > BLOCK_LETTERS).select("key")


def _iter_key_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted batches into blocks, never splitting a key across blocks."""
    buffered, n_chars = [], 0
    for batch in batches:
        last_key_start = int(np.searchsorted(keys := batch["key"].to_numpy(), keys[-1]))
        n_chars += pc.sum(batch["length"]).as_py()
        if n_chars >= BLOCK_LETTERS and last_key_start:
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
            n_chars = 0
            batch = batch[last_key_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each block. Rows with a unique key have no candidates and are not indexed."""
    for block in _iter_key_blocks(batches):
        if (same_key := np.diff(block["key"].to_numpy()) == 0).any():
            yield _find_block_pairs(
                block.filter(np.append(same_key, False) | np.append(False, same_key))
            )


def _find_block_pairs(block: pa.RecordBatch) -> pa.RecordBatch:
    words = block["word"].unique().sort()
    index = WordIndex(words.to_pylist())
    word_ids = pc.index_in(block["word"], words).to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = block["n"].to_numpy()

    length, low, high = (block[name].to_numpy() for name in ("length", "low", "high"))
    queries = np.stack([word_ids, low, high])
    sides = np.where(low < (length + 1) // 2, LEFT, RIGHT)
    pairs = [np.zeros((2, 0), np.int64)]
    for side in (LEFT, RIGHT):
        pairs += _search(
            index,
            *queries[:, (length == index.lengths[word_ids]) & (sides == side)],
            side,
        )
    word, other = np.hstack(pairs)
    is_canonical = (word < other) | (index.lengths[word] < index.lengths[other])
    word = word[is_canonical]
    other = other[is_canonical]
    columns = {
        "word": words.take(word),
        "n": counts[word],
        "other": words.take(other),
        "other_n": counts[other],
    }
    return pa.record_batch(columns)


def _search(
    index: WordIndex,
    query_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    side: int,
) -> Iterator[np.ndarray]:
    """Run the search scheme for edits in the ``side`` half of each query, yielding query and match word ids."""
    starts = index.starts[query_ids]
    # Convert positions to offsets in the index text. `cursor` is the next symbol to match, starting beside the middle.
    low = starts + low
    high = starts + high
    cursor = starts + (index.lengths[query_ids] + 1) // 2 - (side == LEFT)
    _, intervals = index.match(index.everywhere(len(query_ids)), cursor - side, -side)
    while len(query_ids):
        query_rows, letters = index.letters_beside(intervals, side)
        pos = cursor[query_rows]
        # A letter either replaces the symbol at `pos` or is inserted before it in the search direction.
        for edit_pos, resume_pos, is_allowed in (
            (pos, pos + side, index.text[pos] != DELIMITER),
            (pos + (side == LEFT), pos, True),
        ):
            is_candidate = (
                is_allowed
                & (low[query_rows] <= edit_pos)
                & (edit_pos < high[query_rows])
                & (letters != index.text[edit_pos])
            )
            if is_candidate.any():
                edited_intervals = index.extend(
                    intervals[:, query_rows[is_candidate]], letters[is_candidate], side
                )
                hits, match_intervals = index.match(
                    edited_intervals, resume_pos[is_candidate], side
                )
                yield np.stack(
                    [query_ids[query_rows[is_candidate][hits]], match_intervals[0]]
                )
        is_active = index.text[cursor] != DELIMITER
        query_ids = query_ids[is_active]
        low = low[is_active]
        high = high[is_active]
        cursor = cursor[is_active]
        intervals = index.extend(intervals[:, is_active], index.text[cursor], side)
        cursor = cursor + side
