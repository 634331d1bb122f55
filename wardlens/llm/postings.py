"""Build and intersect the posting lists for one segment of the phrase index.

Within a task, each occurrence is packed into one integer: the term id in the high bits, the position in the low 32.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.batches import balanced_slices, sizes_to_offsets, concat_ranges
from wardlens.llm.words import split_words

CANDIDATES_AT_ONCE = 500_000
_POSITION_MASK = (1 << 32) - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def invert(documents: pa.RecordBatch, segment: int) -> pa.RecordBatch:
    """Build a segment's inverted index as one row: sorted, space-separated ``terms``, posting list ``sizes``,
    delta-encoded positions in ``gaps``, and ``documents`` with their ``start`` positions.

    One padding position follows each document, so that documents without words still have a unique start.
    """
    words = split_words(documents["text"])
    n_words = np.diff(words.offsets)
    doc_indices = np.arange(len(documents))
    term_order = pc.sort_indices(words.terms).to_numpy()
    term_ids = np.argsort(term_order)[words.codes]
    positions = np.arange(len(words.codes)) + np.repeat(doc_indices, n_words)
    positions = np.sort(term_ids << 32 | positions) & _POSITION_MASK
    sizes = np.bincount(term_ids)
    gaps = np.diff(positions, prepend=0)
    list_starts = sizes_to_offsets(sizes)[:-1]
    gaps[list_starts] = positions[list_starts]
    id_columns = {name: documents[name] for name in ("doc_id", "text_hash")}
    doc_metadata = pa.record_batch(
        {"start": words.offsets[:-1] + doc_indices, **id_columns, "n_words": n_words}
    )
    return pa.record_batch(
        {
            "segment": [segment],
            "terms": [
                b" ".join(words.terms.take(term_order).to_numpy(zero_copy_only=False))
            ],
            "sizes": [sizes.astype("<u4").tobytes()],
            "gaps": [gaps.astype("<u4").tobytes()],
            "documents": pa.ListArray.from_arrays(
                [0, len(doc_metadata)], doc_metadata.to_struct_array()
            ),
        }
    )


def term_sizes(row: pa.StructScalar) -> pa.RecordBatch:
    """Return each ``term`` in a segment row with the ``size`` of its posting list."""
    sizes = np.frombuffer(row["sizes"].as_py(), "<u4").astype(np.int64)
    return pa.record_batch(
        {"term": pa.array(row["terms"].as_py().split(), pa.binary()), "size": sizes}
    )


class PhraseBlock:
    """A block of query phrases, stored as ``starts`` and ``lengths`` in ``words``, a flat array of ``terms`` indices."""

    def __init__(
        self, texts: pa.Table, window: int | None, frequencies: pa.Table | None
    ):
        words = texts["words"].combine_chunks()
        sizes = words.value_lengths().to_numpy()
        encoded = words.flatten().fill_null("").dictionary_encode()
        self.terms = encoded.dictionary.cast(pa.binary())
        self.words = encoded.indices.to_numpy()
        items = (
            texts["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        lengths = np.minimum(sizes, window or sizes)
        n_phrases = sizes - lengths + 1
        starts = concat_ranges(sizes_to_offsets(sizes)[:-1], n_phrases)
        phrases = np.stack(
            [starts, np.repeat(lengths, n_phrases), np.repeat(items.indices, n_phrases)]
        )
        self.starts, self.lengths, self.items = (
            self._distinct(phrases, window) if window else phrases
        )
        self.item_ids = items.dictionary
        self.frequencies = None
        if frequencies is not None:
            term_indices = pc.index_in(self.terms, frequencies["term"].combine_chunks())
            self.frequencies = (
                frequencies["size"]
                .take(term_indices)
                .fill_null(0)
                .to_numpy()[self.words]
            )

    def none_within(self, is_flagged: np.ndarray, spared: int = 0) -> np.ndarray:
        """Return a mask of phrases with no flagged words, ignoring the last ``spared`` words of each."""
        prefix_sums = sizes_to_offsets(is_flagged)
        return (
            prefix_sums[self.starts]
            == prefix_sums[self.starts + np.maximum(self.lengths - spared, 0)]
        )

    def _distinct(self, phrases: np.ndarray, window: int) -> np.ndarray:
        """Deduplicate each item's windows to avoid repeated searches. Sorting by hash makes duplicates adjacent."""

        def get_words_at(offset: int) -> np.ndarray:
            return self.words[phrases[0] + np.minimum(offset, phrases[1] - 1)]

        phrases = phrases[
            :, np.argsort(_hash_rows([phrases[2], *map(get_words_at, range(window))]))
        ]
        is_distinct = np.diff(phrases[1:], prepend=-1).any(axis=0)
        for offset in range(window):
            is_distinct[1:] |= np.diff(get_words_at(offset)) != 0
        return phrases[:, is_distinct][:, np.argsort(phrases[0, is_distinct])]


@dataclass(frozen=True)
class Segment:
    """A decoded index segment: documents ordered by ``start``, and terms with offsets into the sorted occurrences."""

    documents: pa.RecordBatch
    terms: pa.Array
    offsets: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> Segment:
        """Decode a row produced by ``invert``."""
        documents = pa.RecordBatch.from_struct_array(
            row["documents"].values
        ).drop_columns("n_words")
        documents = documents.add_column(
            0, "segment", pa.repeat(row["segment"], len(documents))
        )
        term_stats = term_sizes(row)
        sizes = term_stats["size"].to_numpy()
        offsets = sizes_to_offsets(sizes)
        gap_sums = sizes_to_offsets(np.frombuffer(row["gaps"].as_py(), "<u4"))
        occurrences = gap_sums[1:] + np.repeat(
            (np.arange(len(term_stats)) << 32) - gap_sums[offsets[:-1]], sizes
        )
        return cls(
            documents,
            term_stats["term"],
            offsets,
            np.append(occurrences, np.iinfo(np.int64).max),
        )

    def spans(self, phrases: PhraseBlock, slop: int) -> pa.RecordBatch:
        """Return the spans matching a block of phrases, with overlaps merged per item."""
        term_ids = (
            pc.index_in(phrases.terms, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[phrases.words]
        )
        is_candidate = phrases.none_within(term_ids < 0)
        if not slop:
            is_candidate &= phrases.none_within(self._lacks_triple(term_ids), spared=2)
        candidates = np.flatnonzero(is_candidate)
        matches = np.zeros((2, 0), np.int64)
        for batch in map(
            candidates.__getitem__,
            balanced_slices(phrases.lengths[candidates], CANDIDATES_AT_ONCE),
        ):
            bounds, terms, shifts = self._rarest_first(phrases, batch, term_ids)
            for chunk in balanced_slices(
                np.diff(self.offsets)[terms[bounds[:-1]]], CANDIDATES_AT_ONCE
            ):
                phrase, first, last = self._intersect(
                    np.arange(len(batch))[chunk], bounds, terms, shifts, slop
                )
                matches = _merge_spans(
                    np.hstack(
                        [
                            matches,
                            phrases.items[batch[phrase]] << 32
                            | np.stack([first, last]),
                        ]
                    )
                )

        doc_starts = self.documents["start"].to_numpy()
        doc_indices = (
            np.searchsorted(doc_starts, matches[0] & _POSITION_MASK, "right") - 1
        )
        first_word, last_word = (matches & _POSITION_MASK) - doc_starts[doc_indices]
        spans = {
            "item_id": phrases.item_ids.take(matches[0] >> 32),
            "first_word": first_word,
            "last_word": last_word,
        }
        return pa.record_batch(
            dict(
                zip(
                    self.documents.column_names,
                    self.documents.take(doc_indices).columns,
                )
            )
            | spans
        )

    def _lacks_triple(self, term_ids: np.ndarray) -> np.ndarray:
        """Use a hash bitmap to flag words that start a trigram definitely absent from this segment.

        This prunes nearly all non-matching phrases, at a cost independent of any posting list's length.
        """
        terms_by_position = np.zeros(
            len(self.occurrences) + len(self.documents), np.int64
        )
        terms_by_position[self.occurrences[:-1] & _POSITION_MASK] = (
            self.occurrences[:-1] >> 32
        )
        bits = len(terms_by_position).bit_length() + 2

        def hash_trigrams(words: np.ndarray) -> np.ndarray:
            return (
                _hash_rows([words, np.roll(words, -1), np.roll(words, -2)])
                >> np.uint64(64 - bits)
            ).view(np.int64)

        is_absent = np.ones(1 << bits, bool)
        is_absent[hash_trigrams(terms_by_position)] = False
        return is_absent[hash_trigrams(term_ids)]

    def _rarest_first(
        self, phrases: PhraseBlock, phrase_indices: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort each phrase's words rarest first; return phrase bounds, term ids and shifts from the rarest word."""
        lengths = phrases.lengths[phrase_indices]
        bounds = sizes_to_offsets(lengths)
        words = concat_ranges(phrases.starts[phrase_indices], lengths)
        frequencies = (
            np.diff(self.offsets)[term_ids[words]]
            if phrases.frequencies is None
            else phrases.frequencies[words]
        )
        words = words[np.lexsort((frequencies, np.repeat(phrase_indices, lengths)))]
        return bounds, term_ids[words], words - np.repeat(words[bounds[:-1]], lengths)

    def _intersect(
        self,
        phrase_indices: np.ndarray,
        bounds: np.ndarray,
        terms: np.ndarray,
        shifts: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Filter anchor occurrences by each remaining term; return each match's phrase, first and last position."""
        anchors = terms[bounds[phrase_indices]]
        sizes = self.offsets[anchors + 1] - self.offsets[anchors]
        pos = (
            self.occurrences[concat_ranges(self.offsets[anchors], sizes)]
            & _POSITION_MASK
        )
        starts = np.append(self.documents["start"].to_numpy(), _POSITION_MASK)
        next_doc = np.searchsorted(starts, pos, "right")
        candidates = np.stack(
            [
                np.repeat(phrase_indices, sizes),
                pos,
                pos,
                pos,
                starts[next_doc - 1],
                starts[next_doc] - 1,
            ]
        )

        matches, step = [candidates[:3, :0]], 1
        while candidates.size:
            is_complete = bounds[candidates[0]] + step == bounds[candidates[0] + 1]
            matches.append(candidates[:3, is_complete])
            phrase, first, last, pos, doc_start, doc_end = candidates = candidates[
                :, ~is_complete
            ]
            term = terms[bounds[phrase] + step] << 32
            expected = pos + shifts[bounds[phrase] + step]
            actual = (
                self.occurrences[
                    np.searchsorted(
                        self.occurrences, term + np.maximum(expected - slop, doc_start)
                    )
                ]
                - term
            )
            candidates[1], candidates[2] = np.minimum(first, actual), np.maximum(
                last, actual
            )
            candidates = candidates[:, actual <= np.minimum(expected + slop, doc_end)]
            step = step + 1
        return np.hstack(matches)


def _hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from integer columns. The high bits depend on every column."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as a (2, n) array of first and last positions."""
    first, last = spans[:, np.argsort(spans[0])]
    running_max = np.maximum.accumulate(last)
    is_new_span = first > np.append(-1, running_max)[:-1]
    return np.stack([first[is_new_span], running_max[np.roll(is_new_span, -1)]])
