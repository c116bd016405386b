"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random access via expansion lengths."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cohortwise.llm.batches import lengths_to_offsets

# Storing a rule and its length costs as much as four symbols, so a pair must occur more often to be worth replacing.
MIN_PAIR_FREQUENCY = 5

# Pairs are looked up in a hash table with 2^20 slots, using multiplicative hashing.
_SLOT_BITS = 20
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of symbols that expands to a sequence of token ids.

    The lowest-numbered symbols map to the token ids in ``terminals``; the rest are nonterminals that map to pairs in
    ``rules``. ``lengths`` holds the expansion length of each symbol.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each symbol in the expanded sequence, followed by the final end offset."""
        return lengths_to_offsets(self.lengths.take(self.sequence))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [``start``, ``stop``), expanding only the symbols that overlap that range."""
        first = np.searchsorted(self.offsets, start, "right") - 1
        last = np.searchsorted(self.offsets, stop)
        base = self.offsets[first]
        symbols = self.sequence[first:last]
        starts = self.offsets[first:last] - base
        leaves = np.empty(self.offsets[last] - base, self.sequence.dtype)
        while len(symbols):
            leaves[starts] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols.take(nonterminal_idx) - len(self.terminals), axis=0
            ).T
            starts = starts.take(nonterminal_idx)
            symbols = np.concatenate((left, right))
            starts = np.concatenate((starts, starts + self.lengths.take(left)))
        return self.terminals.take(leaves[start - base : stop - base])


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by replacing adjacent pairs with new symbols until none occurs ``MIN_PAIR_FREQUENCY`` times.

    Each pass replaces all frequent pairs at once. When two overlap, the more frequent one takes priority, as it
    would with sequential replacement. Symbols are stored in 16 bits and widened to 32 when needed.

    No pair that spans the boundary inside an infrequent pair can ever become frequent. A symbol between two
    infrequent pairs is therefore final and is skipped in later passes.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    active = (
        (np.cumsum(is_present) - 1).astype(_get_symbol_dtype(len(terminals))).take(ids)
    )
    rules = np.empty((0, 2), active.dtype)
    lengths = np.ones(len(terminals), "<u4")

    # Track each active symbol's start offset in the input and whether it can still merge with the next symbol.
    starts = np.arange(len(ids), dtype=np.uint32)
    mergeable = np.ones(len(ids), bool)
    mergeable[-1:] = False
    sequence = active.astype("<u4")
    output_mask = np.ones(len(ids), bool)
    while mergeable.any():
        ranks, pairs, mergeable = _rank_pairs_by_frequency(active, mergeable)
        positions, symbols, pairs = _select_replacements(ranks, pairs, len(lengths))
        rules = np.concatenate((rules, pairs))
        lengths = np.append(lengths, lengths[pairs].sum(axis=1, dtype="<u4"))
        sequence[starts.take(positions)], output_mask[starts.take(positions + 1)] = (
            symbols,
            False,
        )
        active = active.astype(_get_symbol_dtype(len(lengths)), copy=False)
        active[positions], mergeable[positions] = symbols, mergeable.take(positions + 1)
        is_active = mergeable | np.roll(mergeable, 1)
        is_active[positions + 1] = False
        active_idx = np.flatnonzero(is_active)
        active = active.take(active_idx)
        starts = starts.take(active_idx)
        mergeable = mergeable.take(active_idx)
    return Grammar(
        terminals,
        rules.astype(active.dtype),
        lengths,
        sequence.compress(output_mask).astype(active.dtype),
    )


def _get_symbol_dtype(n_symbols: int) -> np.dtype:
    return np.dtype("<u2" if n_symbols <= 1 << 16 else "<u4")


def _select_replacements(
    ranks: np.ndarray, pairs: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions to replace in this pass, the new symbol for each, and the pairs that become rules."""
    padded_ranks = np.pad(ranks, 1)
    positions = np.flatnonzero(ranks > np.maximum(padded_ranks[:-2], padded_ranks[2:]))
    candidate_ranks = ranks.take(positions)
    selected_ranks = np.flatnonzero(np.bincount(candidate_ranks) >= MIN_PAIR_FREQUENCY)
    symbols = np.zeros(len(pairs), "<u4")
    symbols[selected_ranks] = first_symbol + np.arange(len(selected_ranks))
    replacements = symbols.take(candidate_ranks)
    replace_idx = np.flatnonzero(replacements != 0)
    return (
        positions.take(replace_idx),
        replacements.take(replace_idx),
        pairs[selected_ranks],
    )


def _rank_pairs_by_frequency(
    symbols: np.ndarray, mergeable: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the pair at each position by frequency; more frequent pairs rank higher and infrequent pairs get 0.

    Also return the pair for each rank and a mask of the positions that remain mergeable. Pairs overlap within a run
    of the same symbol, so only every other one is counted and ranked.
    """
    key_bits = 16 * symbols.itemsize
    key_type = np.dtype(f"<u{key_bits // 8}")
    next_symbols = np.roll(symbols, -1)
    keys = next_symbols.astype(key_type) << key_bits // 2 | symbols
    run_positions = np.flatnonzero(mergeable & (symbols == next_symbols))
    run_starts = np.maximum.accumulate(
        run_positions * (np.diff(run_positions, prepend=-2) > 1)
    )
    is_counted = mergeable.copy()
    is_counted[run_positions] = (run_positions - run_starts) % 2 == 0
    unique_keys, counts = np.unique(keys[is_counted], return_counts=True)
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    unique_keys = unique_keys.take(frequent_idx)
    counts = counts.take(frequent_idx)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * key_type.type(_GOLDEN_RATIO >> 64 - key_bits)
            >> key_bits - _SLOT_BITS
        )

    # Break ties randomly: in symbol order, a sequence of increasing ids would have only one pair replaced per pass.
    order = np.argsort(
        counts * len(counts) + np.random.default_rng(0).permutation(len(counts))
    )
    key_by_rank = np.append(key_type.type(0), unique_keys.take(order))
    rank_by_key = np.empty(len(order), np.int32)
    rank_by_key[order] = np.arange(1, len(key_by_rank))
    hash_table = np.zeros(1 << _SLOT_BITS, np.int32)
    np.maximum.at(hash_table, hash_to_slots(unique_keys), rank_by_key)
    ranks = hash_table.take(hash_to_slots(keys)) * mergeable

    # Resolve hash collisions with a binary search.
    collisions = np.flatnonzero((ranks > 0) & (key_by_rank.take(ranks) != keys))
    candidate_ranks = rank_by_key.take(
        np.searchsorted(unique_keys, keys.take(collisions)), mode="clip"
    )
    ranks[collisions] = candidate_ranks * (
        key_by_rank.take(candidate_ranks) == keys.take(collisions)
    )
    return ranks * is_counted, key_by_rank.view(symbols.dtype).reshape(-1, 2), ranks > 0
