"""BM25 inverted index with block-max WAND search (Ding and Suel, 2011)."""

import numpy as np

from shelflake.llm.arrays import change_mask

_SCORE_TOLERANCE = 1e-9
_FILTER_SHIFT = 42


class Bm25Index:
    """Posting lists for a bounded set of documents, with the maximum impact stored per block.

    Scores are normalized by each document's score against itself, so they lie between 0 and 1
    and one threshold works for all document lengths. Repeated query terms are counted once.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 32,
    ):
        """Build the index, where document ``doc_ids[i]`` contains the hashed term ``terms[i]``."""
        doc_lengths = np.bincount(doc_ids)
        self._size = len(doc_lengths)
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._maybe_known = np.zeros(1 << 64 - _FILTER_SHIFT, bool)
        self._maybe_known[self._terms >> _FILTER_SHIFT] = True
        # Encode each posting's term id and document id as a single sort key.
        postings, term_freq = np.unique(
            term_ids * self._size + doc_ids, return_counts=True
        )
        term, doc = np.divmod(postings, self._size)
        doc_freq = np.bincount(term)
        idf = np.log1p((self._size - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = k1 * (1 - b + b * doc_lengths / doc_lengths.mean())
        impacts = idf[term] * term_freq * (k1 + 1) / (term_freq + length_norm[doc])
        self._impacts = impacts / np.bincount(doc, impacts)[doc]
        self._firsts = np.flatnonzero(change_mask(term))
        self._term_max = np.maximum.reduceat(self._impacts, self._firsts)
        blocks = np.flatnonzero(
            (np.arange(len(term)) - self._firsts[term]) % block_size == 0
        )
        sentinel = (len(self._terms) + 1) * self._size
        self._postings = np.append(postings, sentinel)
        self._block_last = self._postings[
            np.append(blocks[1:] - 1, [len(term) - 1, len(term)])
        ]
        self._block_max = np.append(np.maximum.reduceat(self._impacts, blocks), 0)

    def known_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the hashed terms found in the index."""
        candidates = np.flatnonzero(
            self._maybe_known.take((terms >> _FILTER_SHIFT).view(np.int64))
        )
        term_ids = np.minimum(
            np.searchsorted(self._terms, terms[candidates]), len(self._terms) - 1
        )
        is_indexed = self._terms[term_ids] == terms[candidates]
        return candidates[is_indexed], term_ids[is_indexed]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return each ``(query, doc, score)`` at or above ``threshold``, which must be positive.

        Query ``query_ids[i]`` contains term ``term_ids[i]``. All queries advance together, with one
        cursor per query term, so each WAND iteration is vectorized across the whole batch.
        """
        n_docs = self._size
        min_score = threshold - _SCORE_TOLERANCE
        matches = []
        cursors = np.sort(query_ids * len(self._terms) + term_ids)
        query, term = np.divmod(cursors[change_mask(cursors)], len(self._terms))
        doc = self._postings[self._firsts[term]] - term * n_docs
        while len(query):
            order = np.argsort(query * n_docs + doc, kind="stable")
            query = query[order]
            term = term[order]
            doc = doc[order]
            is_start = change_mask(query)
            starts = np.flatnonzero(is_start)
            group = np.cumsum(is_start) - 1
            # The pivot is the first document where the cumulative max impact reaches the threshold.
            max_impact = self._term_max[term]
            cumulative = np.cumsum(max_impact)
            meets_threshold = (
                cumulative - (cumulative - max_impact)[starts][group] >= min_score
            )
            pivots = np.minimum.reduceat(np.where(meets_threshold, doc, n_docs), starts)
            to_advance = np.flatnonzero(
                (doc <= pivots[group]) & (pivots < n_docs)[group]
            )
            base = term[to_advance] * n_docs
            query_idx = group[to_advance]
            # Block maxima give a tighter upper bound on the pivot's score.
            block = np.searchsorted(self._block_last, base + pivots[query_idx])
            block_end = self._block_last[block] - base
            upper_bound = np.bincount(
                query_idx, self._block_max[block] * (block_end < n_docs), len(starts)
            )
            is_candidate = upper_bound >= min_score
            mask = is_candidate[query_idx]
            scores = self._scores(
                (base + pivots[query_idx])[mask], query_idx[mask], len(starts)
            )
            hits = np.flatnonzero(scores >= min_score)
            matches += zip(
                query[starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )
            # If the pivot was pruned, nothing can match until a block ends or another term starts.
            limits = doc.copy()
            limits[to_advance] = np.minimum(block_end + 1, n_docs)
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(limits, starts)
            )
            next_positions = np.searchsorted(self._postings, base + targets[query_idx])
            doc[to_advance] = self._postings[next_positions] - base
            is_active = (doc < n_docs) & (pivots < n_docs)[group]
            query = query[is_active]
            term = term[is_active]
            doc = doc[is_active]
        return matches

    def _scores(
        self, keys: np.ndarray, query_idx: np.ndarray, n_queries: int
    ) -> np.ndarray:
        positions = np.searchsorted(self._postings, keys)
        is_present = self._postings[positions] == keys
        return np.bincount(
            query_idx[is_present], self._impacts[positions[is_present]], n_queries
        )
