"""Single-machine reference implementations of the corpus operators, written directly from their definitions."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor


def connected_components(n_nodes: int, edges) -> list[int]:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    neighbours = defaultdict(list)
    component_ids = [None] * n_nodes
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in range(n_nodes):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def min_component_ids(ids: list[int | None], edges) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component, or None if there is none."""
    components = connected_components(len(ids), edges)
    members = defaultdict(list)
    for component, row_id in zip(components, ids):
        members[component] += [] if row_id is None else [row_id]
    return [min(members[component], default=None) for component in components]


def simhash(text: str | None, length: int = 3) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def signed(bits: int) -> int:
    """Interpret a 64-bit value as a signed long."""
    return (bits + (1 << 63)) % (1 << 64) - (1 << 63)


def find_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return all index pairs whose fingerprints have a Hamming distance of at most ``max_distance``."""
    pairs = itertools.combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def tokenize_for_index(text: str | None) -> list[bytes]:
    """Split text into words using the same rules as the phrase index."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def overlap(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words covered by benchmark n-grams, and the matching item ids."""
    words = tokenize_for_index(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_for_index(item)
        length = min(window, len(item))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
            if item
        }
        for start in range(len(words) - length + 1):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def remove_repeated_lines(
    rows: list[tuple], min_documents: int = 2, min_length: int = 10
) -> list[tuple]:
    """Deduplicate lines across (id, text) rows, returning (id, remaining text, line count, dropped line count)."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    def should_keep(doc_id: int | None, line: str) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(ids) < min_documents
            or doc_id == min(ids - {None}, default=None)
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    deduplicated = [
        [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in doc_lines
    ]
    return [
        (i, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        for (i, lines), kept_lines in zip(doc_lines, deduplicated)
    ]


def filter_audit(documents: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Audit (id, text, language) rows by applying every permutation of the five standard filters."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[label_index] == 1} - {None}
        for label_index in (1, 2)
    )
    min_id_by_text = defaultdict(lambda: math.inf)
    docs_by_lang = defaultdict(list)
    for doc_id, text, _ in documents:
        min_id_by_text[text or ""] = min(
            min_id_by_text[text or ""], math.inf if doc_id is None else doc_id
        )
    for doc_id, text, lang in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
        failures = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text),
            min_id_by_text[text] < (math.inf if doc_id is None else doc_id),
        ]
        docs_by_lang[lang or ""].append(
            (doc_id, set(itertools.compress("ABCDE", failures)))
        )
    rows, shapley = [], Counter()
    for (language, docs), order in itertools.product(
        docs_by_lang.items(), itertools.permutations("ABCDE")
    ):
        remaining = docs
        for step, name in enumerate(order, 1):
            dropped_ids, remaining = [
                i for i, failures in remaining if name in failures
            ], [row for row in remaining if name not in row[1]]
            failure_sets = [failures for _, failures in docs if name in failures]
            counts = (
                len(remaining),
                len(dropped_ids),
                len(failure_sets) - len(dropped_ids),
                failure_sets.count({name}),
            )
            dropped_by_label = (
                sum(i in ids for i in dropped_ids) for ids in (good_ids, toxic_ids)
            )
            rows.append(
                (language, "".join(order), step, *counts, *dropped_by_label, name)
            )
            shapley[language, name] += len(dropped_ids)
    return [(*row, shapley[row[0], name], name) for *row, name in rows]


def is_one_edit_apart(a: str, b: str) -> bool:
    """Return whether two words differ by exactly one insertion, deletion or substitution."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def spelling_groups(counts: dict[str, int]) -> list[tuple]:
    """Compare all word pairs and return (word, correction, root, count, neighbour count, correction count) rows."""
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


class ReferenceViterbiEncoder:
    """Viterbi segmentation of full texts over a BPE vocabulary, with pieces scored by rank using Zipf's law."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        ]
        ranked_pieces = model.id_to_piece(
            sorted(ids, key=lambda i: -model.get_score(i))
        )
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
        self.scores = {
            piece: round(2**16 * math.log(1 / rank / harmonic_sum))
            for rank, piece in enumerate(ranked_pieces, 1)
        }
        self.longest = max(map(len, ranked_pieces))

    def __call__(self, text: str) -> list[int]:
        normalized = self.model.normalize(text)
        best = [(0, 0)]
        ids = []
        for end in range(1, len(normalized) + 1):
            piece_lengths = [
                n
                for n in range(1, min(end, self.longest) + 1)
                if n == 1 or normalized[end - n : end] in self.scores
            ]
            best.append(
                max(
                    (
                        best[end - n][0]
                        + self.scores.get(normalized[end - n : end], -(10**9)),
                        n,
                    )
                    for n in piece_lengths
                )
            )
        end = len(normalized)
        while end:
            piece, end = normalized[end - best[end][1] : end], end - best[end][1]
            pieces = (
                [piece]
                if piece in self.scores
                else [f"<0x{byte:02X}>" for byte in piece.encode()]
            )
            ids += self.model.piece_to_id(pieces[::-1])
        return ids[::-1]

    def segmentations(self, word: str) -> list[list[str]]:
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in self.scores
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in self.segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )


class KneserNey:
    """Interpolated modified Kneser-Ney language model, implemented from its recursive definition."""

    def __init__(
        self, texts: list[list[int]], order: int, vocab_size: int, collect_ngrams=list
    ):
        self.order = order
        self.n_ids = vocab_size
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in collect_ngrams(self.grams(text))
        )
        for length in range(order, 0, -1):
            self.discounts[length] = self._discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: list[int]) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + text + ["end"]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (self.n_ids + 1)
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not any(next_counts.values()):
            return self.probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        discount, *context_discounts = np.interp(
            [count, *next_counts.values()], range(4), discounts
        ).tolist()
        return (
            count - discount + sum(context_discounts) * self.probability(ngram[1:])
        ) / sum(next_counts.values())

    def log_likelihood(self, text: list[int]) -> float:
        return sum(
            n * math.log(self.probability(ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]


def fit_class_models(
    toxic: list[list[int]], non_toxic: list[list[int]], vocab_size: int
) -> list[KneserNey]:
    """Fit the toxic and non-toxic trigram models with the default evidence weighting."""
    models = [KneserNey(toxic + non_toxic, 3, vocab_size, set) for _ in range(2)]
    toxic_counts = Counter()
    pooled_counts = Counter()
    for counter, texts in ((toxic_counts, toxic), (pooled_counts, toxic + non_toxic)):
        counter.update(
            ngram[offset:]
            for text in texts
            for ngram in set(models[0].grams(text))
            for offset in range(4)
        )
    baseline_rate = 3 * toxic_counts[()] / (2 * toxic_counts[()] + pooled_counts[()])

    def get_interpolation_weight(ngram: tuple) -> float:
        n_toxic = toxic_counts[ngram]
        n = pooled_counts[ngram]
        cells = (
            [(n_toxic, baseline_rate), (n - n_toxic, 1 - baseline_rate)]
            if n_toxic / n > baseline_rate
            else []
        )
        log_likelihood_ratio = sum(
            k * math.log(k / n / expected_rate) for k, expected_rate in cells if k
        )
        return (
            max(
                round(64 / (1 + math.exp(7 - log_likelihood_ratio))) / 64,
                get_interpolation_weight(ngram[1:]),
            )
            if ngram
            else 0
        )

    def sum_counts_by_order(model: KneserNey) -> list[int]:
        return [
            sum(
                sum(counts.values())
                for context, counts in model.followers.items()
                if len(context) == n
            )
            for n in range(3)
        ]

    for model, class_model in zip(
        models, (KneserNey(texts, 3, vocab_size, set) for texts in (toxic, non_toxic))
    ):
        scales = np.divide(
            sum_counts_by_order(model), sum_counts_by_order(class_model)
        ).tolist()
        for context, next_counts in model.followers.items():
            for token, pooled_count in next_counts.items():
                class_count = scales[len(context)] * class_model.followers[context].get(
                    token, 0
                )
                next_counts[token] += get_interpolation_weight((*context, token)) * (
                    class_count - pooled_count
                )
    return models
